"""Entry points of the streaming jobs: run the stream over a table until it has all arrived
(an available-now trigger), then return the table the stream keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgewatch.config import Settings
from surgewatch.operators import series
from surgewatch.plans.common import open_tables, settings_or_default
from surgewatch.plans.coverage import MATCH_COVERAGE_SQL
from surgewatch.plans.loads import PAGE_CHAIN_WITH
from surgewatch.session import fresh_folder, materialize
from surgewatch.sources.tables import FACT_COLUMNS, GAP_COLUMNS, GAP_SCHEMA, SEARCH_FACT_SCHEMA
from surgewatch.streaming import jobs
from surgewatch.streaming.state import PartitionedStore


def stream_ingest_search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table kept by streaming the API pages."""
    t = open_tables(spark, tables_dir)
    root = fresh_folder(spark, "stream-pages")
    jobs.ingest_pages(spark, t.path("search_pages"), root).awaitTermination()
    return PartitionedStore(spark, f"{root}/facts", "date", SEARCH_FACT_SCHEMA).read() \
        .select(*FACT_COLUMNS)


def stream_trend_alerts(spark: SparkSession, tables_dir: str,
                        settings: Settings | None = None) -> DataFrame:
    """The alert table kept by streaming the search facts."""
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    root = fresh_folder(spark, "stream-alerts")
    jobs.trend_alerts(spark, t.path("search_facts"), root, s).awaitTermination()
    return PartitionedStore(spark, f"{root}/alerts", "trend_onset_date", jobs.ALERT_SCHEMA).read() \
        .select("query", "trend_onset_date", "peak_impressions", "spike_ratio", "first_alerted_at")


def stream_article_coverage(spark: SparkSession, tables_dir: str,
                            settings: Settings | None = None) -> DataFrame:
    """The gap table kept by streaming the articles against the detected trends."""
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    root = fresh_folder(spark, "stream-coverage")
    trends = materialize(series.detect_trends(t.search_facts(), s))
    jobs.article_coverage(spark, t.path("articles"), root, trends, s).awaitTermination()
    return PartitionedStore(spark, f"{root}/gaps", "trend_onset_date", GAP_SCHEMA).read() \
        .select(*GAP_COLUMNS)


# Plain-SQL statements of the tables the streams leave once everything has arrived.
STREAM_INGEST_SEARCH_PAGES_SQL = PAGE_CHAIN_WITH + """SELECT f.date, f.query, f.page, f.clicks,
       f.impressions, f.ctr, f.position, m.ingested_at
FROM flat f JOIN (SELECT site_url, pull_date AS date, max(fetched_at) AS ingested_at
                  FROM chain GROUP BY 1, 2) m USING (site_url, date)"""
STREAM_ARTICLE_COVERAGE_SQL = MATCH_COVERAGE_SQL
