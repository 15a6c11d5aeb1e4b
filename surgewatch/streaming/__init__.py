"""Structured Streaming jobs: page ingest, trend alerts and article coverage.

Each job reads a stream and writes through ``foreachBatch``.  A batch recomputes whole
partitions (days of facts, days of the daily roll-up, onset dates of the gap table) from the
state seen so far and replaces them with a dynamic partition overwrite, so replaying a batch
after a failure rewrites the same rows: the stream's checkpoint plus idempotent partition
writes give exactly-once tables.
"""
