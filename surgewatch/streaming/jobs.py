"""The three streaming jobs.

* ``ingest_pages``: API pages arrive as fetched; each batch stores its pages, then rebuilds the
  fact days it touched from every page of those days seen so far (latest re-fetch wins, chain
  rules of the paged pull), with ``ingested_at`` the latest fetch time of the pages read.
* ``trend_alerts``: search facts arrive in load order, late rows included; each batch adds its
  rows to the daily roll-up of the days it touched, then re-derives trends from the roll-up:
  only for the queries it touched, unless it added a new observed date (which moves every
  query's baseline) -- then for all.  Alerts that late rows invalidate disappear; an alert keeps the load
  time after which it first held.
* ``article_coverage``: articles arrive as published; each batch matches its eligible articles
  to the static trends and rewrites the gap rows of the onset dates it touched: new matches
  are added and a trend's no-coverage row is retracted once it has a match.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgewatch.config import DEFAULT_SETTINGS, NO_COVERAGE, Settings
from surgewatch.operators import articles as art
from surgewatch.operators import matching, series
from surgewatch.sources import pages as api_pages
from surgewatch.sources.tables import (ARTICLE_SCHEMA, FACT_COLUMNS, GAP_SCHEMA,
                                       SEARCH_FACT_SCHEMA, SEARCH_PAGE_SCHEMA)
from surgewatch.session import materialize
from surgewatch.streaming.state import PartitionedStore, days_of

ROLLUP_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("query", T.StringType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("n_values", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])
ALERT_SCHEMA = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("trend_onset_date", T.DateType()),
    T.StructField("peak_impressions", T.LongType()),
    T.StructField("spike_ratio", T.DoubleType()),
    T.StructField("first_alerted_at", T.TimestampType()),
])


def _arriving(spark: SparkSession, schema, landing: str, max_files_per_trigger: int | None) -> DataFrame:
    """Stream of the rows of ``landing``: a partitioned table, a folder with files at any depth, or one
    file.

    A stream can't be opened on a single file by name, but on a pattern that only that file matches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = spark._jvm.org.apache.hadoop.fs.Path(landing)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isFile():
        landing = f"{landing[:-1]}[{landing[-1]}]"
    elif not (files.exists(path) and any("=" in f.getPath().getName() for f in files.listStatus(path))):
        reader = reader.option("recursiveFileLookup", True)  # partition columns are in folder names
    return reader.parquet(landing)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# -- pages -> facts ---------------------------------------------------------------------------


def ingest_pages(spark: SparkSession, landing: str, root: str, available_now: bool = True,
                 max_files_per_trigger: int | None = None):
    """Load API page files landing in ``landing`` into the fact table at ``root``/facts.

    ``landing`` is a folder of Parquet files, which may be partitioned, or a single file.
    """
    pages_store = PartitionedStore(spark, f"{root}/pages", "pull_date", SEARCH_PAGE_SCHEMA)
    facts_store = PartitionedStore(spark, f"{root}/facts", "date", SEARCH_FACT_SCHEMA)
    stream = _arriving(spark, SEARCH_PAGE_SCHEMA, landing, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = days_of(batch, "pull_date")
        pages_store.replace_days(
            pages_store.read(days).unionByName(batch).dropDuplicates(["fetch_id"]), days)
        day_pages = pages_store.read(days)
        chosen = api_pages.paged_search_scan(day_pages)
        loaded_at = (day_pages.join(chosen.select("fetch_id"), "fetch_id", "left_semi")
                     .groupBy("site_url", F.col("pull_date").alias("date"))
                     .agg(F.max("fetched_at").alias("ingested_at")))
        rows = (api_pages.search_response_flatten(day_pages, chosen)
                .join(loaded_at, ["site_url", "date"]).select(*FACT_COLUMNS))
        # A day whose latest fetch is empty has no rows left; its old ones go with the others'.
        facts_store.replace_days(rows, days)

    return _start(stream, handle, f"{root}/_checkpoints/pages", available_now)


# -- facts -> alerts --------------------------------------------------------------------------


def _window_start(settings: Settings, dates: list[dt.date]) -> dt.date:
    """First day that detection looks back to.  The window moves on with the newest search day."""
    lag = dt.timedelta(days=settings.reporting_lag_days)
    today = max([settings.today, *(d + lag for d in dates)])
    return today - dt.timedelta(days=settings.search_lookback_days)


def trend_alerts(spark: SparkSession, landing: str, root: str,
                 settings: Settings = DEFAULT_SETTINGS, available_now: bool = True,
                 max_files_per_trigger: int | None = None):
    """Keep the alert table at ``root``/alerts current as fact files land in ``landing``."""
    rollup = PartitionedStore(spark, f"{root}/rollup", "date", ROLLUP_SCHEMA)
    alerts = PartitionedStore(spark, f"{root}/alerts", "trend_onset_date", ALERT_SCHEMA)
    stream = _arriving(spark, SEARCH_FACT_SCHEMA, landing, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        loaded_until = batch.select(F.max("ingested_at")).scalar()
        fresh = batch.where(F.col("date").isNotNull()).groupBy(
            "date", F.lower("query").alias("query")).agg(
            F.sum("impressions").alias("impressions"),
            F.count("impressions").alias("n_values")).withColumn("batch_id", F.lit(batch_id))
        # Sums are kept per batch, so a batch that is run again replaces its own.
        stored = rollup.read().where(F.col("batch_id") != batch_id)
        held, days = days_of(stored, "date"), days_of(fresh, "date")
        window_start = _window_start(settings, [*held, *days])
        days = [d for d in days if d >= window_start]
        fresh = fresh.where(F.col("date") >= F.lit(window_start))
        observed = stored.where(F.col("n_values") > 0).select("date").distinct()
        new_dates = (fresh.where(F.col("n_values") > 0).select("date").distinct()
                     .join(observed, "date", "left_anti").limit(1).count() > 0)
        first_batch = alerts.read().limit(1).count() == 0
        expired = [d for d in held if d < window_start]
        rollup.replace_days(rollup.read(days).where(F.col("batch_id") != batch_id)
                            .unionByName(fresh), days)
        rollup.replace_days(fresh.limit(0), expired)
        daily = (rollup.read().where((F.col("n_values") > 0)
                                     & (F.col("date") >= F.lit(window_start)))
                 .groupBy("date", "query").agg(F.sum("impressions").alias("impressions")))
        axis = daily.select(F.array_sort(F.collect_set("date"))).scalar()
        previous = alerts.read()
        if new_dates or first_batch or expired:
            # A new observed date shifts every query's baseline: re-derive all trends.
            touched = None
            trends = series.trends_from_series(daily, settings, axis)
        else:
            # Only the queries this batch touched can change.
            touched = fresh.select("query").distinct()
            trends = series.trends_from_series(daily.join(touched, "query", "left_semi"),
                                               settings, axis)
        current = (trends.join(previous.select("query", "trend_onset_date", "first_alerted_at"),
                               ["query", "trend_onset_date"], "left")
                   .withColumn("first_alerted_at",
                               F.coalesce(F.col("first_alerted_at"), loaded_until)))
        if touched is not None:
            current = previous.join(touched, "query", "left_anti").unionByName(
                current.select(*ALERT_SCHEMA.fieldNames()))
        alerts.overwrite(current)

    return _start(stream, handle, f"{root}/_checkpoints/alerts", available_now)


# -- articles -> gap rows ---------------------------------------------------------------------


def article_coverage(spark: SparkSession, landing: str, root: str, trends: DataFrame,
                     settings: Settings = DEFAULT_SETTINGS, available_now: bool = True,
                     max_files_per_trigger: int | None = None):
    """Keep the gap table at ``root``/gaps current as article files land in ``landing``."""
    gap_schema = T.StructType(GAP_SCHEMA.fields)
    gaps = PartitionedStore(spark, f"{root}/gaps", "trend_onset_date", gap_schema)
    matchable = materialize(matching.matchable_trends(trends, settings), "stream-trends")
    if gaps.read().limit(1).count() == 0:
        gaps.replace_days(matching.uncovered_trends(matchable, matchable.limit(0)),
                          days_of(matchable, "trend_onset_date"))
    stream = _arriving(spark, ARTICLE_SCHEMA, landing, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = batch.dropDuplicates(["article_id"])
        fresh = art.eligible_articles(art.article_scan(latest, settings), settings)
        candidates = matching.similarity_candidates(matchable, fresh, settings)
        confirmed = matching.jaccard_only_matches(candidates, settings)
        # Written once, as both the days to rewrite and their rows are taken from them.
        new_rows = materialize(matching.matched_gap_rows(confirmed, matchable, fresh), "stream-matches")
        # A corrected article loses its old matches first, then gets those of its new text.
        arrived = batch.select("article_id").distinct()
        outdated = gaps.read().join(arrived, "article_id", "left_semi")
        onsets = days_of(outdated.select("trend_onset_date").union(
            new_rows.select("trend_onset_date")), "trend_onset_date")
        kept = (gaps.read(onsets).where(F.col("gap_status") != NO_COVERAGE)
                .join(arrived, "article_id", "left_anti").select(*gap_schema.fieldNames()))
        matched = kept.unionByName(new_rows)
        open_trends = matchable.where(F.col("trend_onset_date").isin(onsets))
        gaps.replace_days(matched.unionByName(matching.uncovered_trends(open_trends, matched)), onsets)

    return _start(stream, handle, f"{root}/_checkpoints/coverage", available_now)
