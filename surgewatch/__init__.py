"""surgewatch: find surges in search demand and measure how fast published content answers them.

The library is a set of Spark DataFrame transformations:

* ``sources``   read the search facts, CMS articles, paged API responses and CSV exports,
                and write the partitioned fact and gap tables;
* ``functions`` column expressions (keyword tokens, Jaccard score, Python-style rounding,
                timing buckets, prompts and verdicts);
* ``operators`` table operators (daily roll-up, trailing baseline, spike runs, the
                inverted-index similarity join, model confirmation, reports, sketches);
* ``plans``     the composed jobs (trend detection, coverage matching, the daily run,
                ingest and export seeding) and one entry point per named query;
* ``streaming`` Structured Streaming versions of ingest, alerting and coverage.
"""

from surgewatch.config import Settings, DEFAULT_SETTINGS

__all__ = ["Settings", "DEFAULT_SETTINGS"]
