"""The fact and gap tables, their two report views, and the writes that keep reruns idempotent.

Both tables are partitioned Parquet tables in a catalog database:

* ``search_facts`` is partitioned by ``date``.  A load replaces whole days with a *dynamic*
  partition overwrite: only the dates present in the new rows are replaced, so a day whose pull
  came back empty keeps its earlier rows.
* ``gap_history`` is partitioned by ``run_date``.  A run replaces its own day with a *static*
  ``INSERT OVERWRITE ... PARTITION (run_date = d)``, which clears the day even when the run
  found nothing.  The rows are materialised first, so the day is rewritten in one step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.session import materialize, staged
from surgewatch.sources.tables import FACT_COLUMNS, GAP_COLUMNS, STORED_GAP_COLUMNS

FACTS_DDL = """(
  query STRING NOT NULL, page STRING NOT NULL, clicks BIGINT, impressions BIGINT,
  ctr DOUBLE, position DOUBLE, ingested_at TIMESTAMP, date DATE NOT NULL
) USING parquet PARTITIONED BY (date)"""

GAP_DDL = """(
  query STRING, trend_onset_date DATE, spike_ratio DOUBLE, peak_impressions BIGINT,
  article_id STRING, headline STRING, primary_section STRING, author_bylines STRING,
  canonical_url STRING, publish_date TIMESTAMP, gap_hours DOUBLE, match_score DOUBLE,
  gap_status STRING, calculated_at TIMESTAMP, run_date DATE
) USING parquet PARTITIONED BY (run_date)"""

# Storage order: partition columns last.
FACT_STORAGE = [c for c in FACT_COLUMNS if c != "date"] + ["date"]
GAP_STORAGE = GAP_COLUMNS + ["calculated_at", "run_date"]

BEST_MATCH_VIEW = """SELECT {cols} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY query, trend_onset_date
    ORDER BY match_score DESC NULLS LAST, gap_hours ASC NULLS LAST,
             calculated_at DESC NULLS LAST, article_id ASC NULLS LAST) AS rn
  FROM {gap} WHERE gap_status IS NOT NULL AND gap_status <> 'no_coverage') WHERE rn = 1"""

NOT_COVERED_VIEW = """SELECT query, trend_onset_date, spike_ratio, peak_impressions,
  floor(unix_seconds(current_timestamp()) / 3600) - unix_date(trend_onset_date) * 24L
    AS hours_since_onset,
  calculated_at,
  CAST(rank() OVER (ORDER BY trend_onset_date DESC, peak_impressions DESC NULLS LAST) AS INT)
    AS story_rank
FROM {gap}
WHERE gap_status = 'no_coverage'
  AND unix_date(trend_onset_date) >= floor(unix_seconds(current_timestamp()) / 86400) - 14"""


def _by_partition(rows: DataFrame, column: str) -> DataFrame:
    """Cluster rows by the table's partition column before a partitioned write.

    A rebalance lets adaptive execution size the write tasks: rows of one partition value go to
    few tasks (few files per partition), and a hot value is split rather than sent to one task.
    """
    return rows.hint("rebalance", column)


class Warehouse:
    """The publication's stored tables in one catalog database."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database
        self.facts = f"{database}.search_facts"
        self.gaps = f"{database}.gap_history"
        self.best_match_view = f"{database}.best_match"
        self.not_covered_view = f"{database}.not_covered"

    # -- schema -------------------------------------------------------------------------------

    def ensure_tables(self) -> DataFrame:
        """Create both tables if absent and (re)create both views; stored rows are untouched.

        Returns one row per object: (object_name, kind, created).
        """
        spark = self.spark
        created = []
        for name, ddl in ((self.facts, FACTS_DDL), (self.gaps, GAP_DDL)):
            existed = spark.catalog.tableExists(name)
            if not existed:
                spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {ddl}")
            created.append((name.split(".")[-1], "table", not existed))
        views = (
            (self.best_match_view, BEST_MATCH_VIEW.format(
                cols=", ".join(GAP_COLUMNS + ["calculated_at"]), gap=self.gaps)),
            (self.not_covered_view, NOT_COVERED_VIEW.format(gap=self.gaps)),
        )
        for name, body in views:
            existed = spark.catalog.tableExists(name)
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS {body}")
            created.append((name.split(".")[-1], "view", not existed))
        return spark.createDataFrame(created, "object_name string, kind string, created boolean")

    def fact_table(self) -> DataFrame:
        return self.spark.table(self.facts).select(*FACT_COLUMNS)

    def gap_table(self) -> DataFrame:
        return self.spark.table(self.gaps).select(*STORED_GAP_COLUMNS)

    # -- progress of a load in several commits ---------------------------------------------------

    def progress(self, load: str) -> str | None:
        """How far an unfinished load of the fact table has come, as it was last noted."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.facts}").where(F.col("key") == f"progress.{load}")
        return next((r.value for r in rows.collect()), None)

    def note_progress(self, load: str, value: str | None) -> None:
        """Note how far a load has come, with the table itself; None once it is done."""
        change = (f"UNSET TBLPROPERTIES IF EXISTS ('progress.{load}')" if value is None
                  else f"SET TBLPROPERTIES ('progress.{load}' = '{value}')")
        self.spark.sql(f"ALTER TABLE {self.facts} {change}")

    # -- writes -------------------------------------------------------------------------------

    @contextmanager
    def _overwriting(self, mode: str) -> Iterator[None]:
        """Overwrite whole tables ("static") or only the partitions written to ("dynamic")."""
        conf, name = self.spark.conf, "spark.sql.sources.partitionOverwriteMode"
        previous = conf.get(name)
        conf.set(name, mode)
        try:
            yield
        finally:
            conf.set(name, previous)

    def replace_days(self, rows: DataFrame) -> None:
        """Replace the fact days present in ``rows``; other days, and days absent from ``rows``
        (an empty pull), keep their rows."""
        with self._overwriting("dynamic"):
            _by_partition(rows.select(*FACT_STORAGE), "date").write.insertInto(self.facts,
                                                                                overwrite=True)

    def append_facts(self, rows: DataFrame) -> None:
        _by_partition(rows.select(*FACT_STORAGE), "date").write.insertInto(self.facts)

    def reload_facts(self, rows: DataFrame | None) -> None:
        """Make ``rows`` the whole fact table in one overwrite; None empties it.

        The rows are complete in the shared folder before the table changes, so a load that fails
        leaves the earlier rows in place.
        """
        self.note_progress("backfill", None)
        if rows is None:
            self.spark.sql(f"TRUNCATE TABLE {self.facts}")
            return
        with staged(rows.select(*FACT_STORAGE), "reload") as complete, self._overwriting("static"):
            _by_partition(complete, "date").write.insertInto(self.facts, overwrite=True)

    def append_gap_rows(self, rows: DataFrame) -> None:
        _by_partition(rows.select(*GAP_STORAGE), "run_date").write.insertInto(self.gaps)

    def write_run_snapshot(self, rows: DataFrame, run_date: dt.date, calculated_at: dt.datetime) -> None:
        """Replace the ``run_date`` partition with ``rows`` (13 gap columns) stamped with
        ``calculated_at``; an empty result leaves the day empty.

        The rows are written to the shared folder first, so the partition is cleared only once
        the new result is complete.
        """
        stamped = materialize(rows.select(*GAP_COLUMNS)
                              .withColumn("calculated_at", F.lit(calculated_at).cast("timestamp")),
                              "run-rows")
        view = f"run_rows_{self.database}"
        stamped.createOrReplaceTempView(view)
        cols = ", ".join(GAP_COLUMNS + ["calculated_at"])
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.gaps} PARTITION (run_date = DATE'{run_date}') "
                       f"SELECT {cols} FROM {view}")
        self.spark.catalog.dropTempView(view)

    def write_run_snapshots(self, rows: DataFrame, first_run: dt.date, last_run: dt.date) -> None:
        """Replace the run dates from ``first_run`` to ``last_run`` with ``rows`` (gap columns,
        ``calculated_at`` and ``run_date``); a date without rows is left empty."""
        with staged(rows.select(*GAP_STORAGE), "run-rows") as complete:
            filled = {r.run_date for r in complete.select("run_date").distinct().collect()}
            with self._overwriting("dynamic"):
                _by_partition(complete, "run_date").write.insertInto(self.gaps, overwrite=True)
        days = (first_run + dt.timedelta(days=n) for n in range((last_run - first_run).days + 1))
        if empty := [f"PARTITION (run_date = DATE'{d}')" for d in days if d not in filled]:
            self.spark.sql(f"ALTER TABLE {self.gaps} DROP IF EXISTS {', '.join(empty)}")
