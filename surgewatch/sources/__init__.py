"""Sources and sinks: table readers, the paged API scan, CSV exports and the warehouse tables."""
