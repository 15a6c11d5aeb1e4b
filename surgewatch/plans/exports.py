"""Entry points of export reading, seeding and the uplift back-test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.config import UTC, Settings
from surgewatch.operators import exports, series
from surgewatch.plans.common import open_tables, settings_or_default
from surgewatch.plans.sql_fragments import AS_OF, series_ctes, strip_sql
from surgewatch.session import materialize
from surgewatch.sources import exports as export_files
from surgewatch.sources.tables import TableSet

# Clock of the uplift back-test: a day after the chart's last date.
BACKTEST_AS_OF = dt.datetime(2024, 12, 29, 6, 0, tzinfo=UTC)


def _totals(t: TableSet) -> DataFrame:
    return export_files.export_queries_scan(t.query_totals())


def _kept(t: TableSet) -> DataFrame:
    return exports.exclude_brand_terms(_totals(t), t.brand_terms())


def _dates(t: TableSet) -> DataFrame:
    return export_files.export_calendar_scan(t.chart_days()).select("date")


def export_queries_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-query totals export, cleaned and coerced."""
    return _totals(open_tables(spark, tables_dir))


def export_calendar_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chart export's dates with their count."""
    return export_files.export_calendar_scan(open_tables(spark, tables_dir).chart_days())


def exclude_brand_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export totals without the rows that are exactly a brand term."""
    return _kept(open_tables(spark, tables_dir))


def top_queries(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    """The names among the top-N export rows by impressions."""
    s = settings_or_default(settings)
    return exports.top_queries(_kept(open_tables(spark, tables_dir)), s.uplift_top_n)


def calendar_bounds(spark: SparkSession, tables_dir: str,
                    settings: Settings | None = None) -> DataFrame:
    """First and last chart date, the count and the uplift start."""
    s = settings_or_default(settings)
    return exports.calendar_bounds(_dates(open_tables(spark, tables_dir)), s.uplift_days)


def spread_totals_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export totals spread evenly over the chart's dates, without uplift."""
    t = open_tables(spark, tables_dir)
    return exports.spread_totals_daily(_kept(t), _dates(t)).select(
        "date", "query", "clicks", "impressions")


def inject_uplift(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    """Spread rows with the top queries multiplied on the last calendar dates."""
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    kept, dates = _kept(t), _dates(t)
    return exports.inject_uplift(exports.spread_totals_daily(kept, dates),
                                 exports.top_queries(kept, s.uplift_top_n), dates,
                                 s.uplift_factor, s.uplift_days
                                 ).select("date", "query", "clicks", "impressions", "uplifted")


def seed_rows_of(t: TableSet, s: Settings) -> DataFrame:
    return exports.seed_rows(_totals(t), _dates(t), t.brand_terms(), s)


def uplift_detection_backtest(spark: SparkSession, tables_dir: str,
                              settings: Settings | None = None) -> DataFrame:
    """Seed facts with planted uplift, run detection, and report which top queries trend."""
    s = settings_or_default(settings).with_(uplift=True)
    t = open_tables(spark, tables_dir)
    facts = seed_rows_of(t, s)
    trends = materialize(series.detect_trends(facts, s.with_(as_of=BACKTEST_AS_OF)))
    latest = trends.groupBy("query").agg(
        F.max_by(F.struct("trend_onset_date", "peak_impressions", "spike_ratio"),
                 "trend_onset_date").alias("t"))
    names = exports.top_queries(_kept(t), s.uplift_top_n)
    return (names.join(latest, "query", "left")
            .select("query", F.col("t").isNotNull().alias("detected"),
                    "t.trend_onset_date", "t.peak_impressions", "t.spike_ratio"))


# Plain-SQL statements of the export queries.
_PLAIN = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"


def _count_sql(c: str) -> str:
    t = strip_sql(c)
    return (f"CASE WHEN regexp_full_match({t}, {_PLAIN}) "
            f"THEN CAST(trunc(CAST({t} AS DECIMAL(38,6))) AS BIGINT) ELSE 0 END")


_TOTALS = f"""totals AS (
  SELECT lower({strip_sql('query')}) AS query,
         {_count_sql('clicks')} AS clicks,
         {_count_sql('impressions')} AS impressions,
         CASE WHEN regexp_full_match({strip_sql('position')}, {_PLAIN})
              THEN CAST({strip_sql('position')} AS DOUBLE) END AS position
  FROM query_totals
), scanned AS (
  SELECT * FROM totals WHERE query IS NOT NULL AND query <> ''
), kept AS (
  SELECT * FROM scanned WHERE query NOT IN (SELECT term FROM brand_terms WHERE term IS NOT NULL)
), cal AS (
  SELECT CAST(trim(date) AS DATE) AS date FROM chart_days
  WHERE regexp_full_match(trim(date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
), n AS (SELECT count(*) AS n FROM cal)"""

EXPORT_QUERIES_SCAN_SQL = "WITH " + _TOTALS + "\nSELECT * FROM scanned"
EXPORT_CALENDAR_SCAN_SQL = "WITH " + _TOTALS + \
    "\nSELECT date, CAST((SELECT n FROM n) AS INTEGER) AS n_days FROM cal"
EXCLUDE_BRAND_TERMS_SQL = "WITH " + _TOTALS + "\nSELECT * FROM kept"
TOP_QUERIES_SQL = "WITH " + _TOTALS + """
SELECT DISTINCT query FROM (SELECT query FROM kept ORDER BY impressions DESC, query ASC LIMIT 30)"""
CALENDAR_BOUNDS_SQL = "WITH " + _TOTALS + """
SELECT min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS INTEGER) AS n_days,
       CASE WHEN count(*) >= 3 THEN list_sort(list(date))[-3] END AS uplift_start FROM cal"""
SPREAD_TOTALS_DAILY_SQL = "WITH " + _TOTALS + """
SELECT c.date, k.query,
       greatest(0, CAST(round_even(k.clicks / (SELECT n FROM n), 0) AS BIGINT)) AS clicks,
       greatest(1, CAST(round_even(k.impressions / (SELECT n FROM n), 0) AS BIGINT)) AS impressions
FROM kept k, cal c"""
_SPREAD = """, spread AS (
  SELECT c.date, k.query,
         greatest(0, CAST(round_even(k.clicks / (SELECT n FROM n), 0) AS BIGINT)) AS clicks,
         greatest(1, CAST(round_even(k.impressions / (SELECT n FROM n), 0) AS BIGINT)) AS impressions,
         k.position
  FROM kept k, cal c
), top AS (
  SELECT DISTINCT query FROM (SELECT query FROM kept ORDER BY impressions DESC, query ASC LIMIT 30)
), start AS (
  SELECT CASE WHEN count(*) >= 3 THEN list_sort(list(date))[-3] END AS d FROM cal
), up AS (
  SELECT s.*, coalesce(s.query IN (SELECT query FROM top) AND s.date >= (SELECT d FROM start), false)
           AS uplifted
  FROM spread s
), seeded AS (
  SELECT date, query, CASE WHEN uplifted THEN clicks * 5 ELSE clicks END AS clicks,
         CASE WHEN uplifted THEN impressions * 5 ELSE impressions END AS impressions,
         position, uplifted
  FROM up
), seed AS (
  SELECT date, query, 'https://www.hvcourier.example/' AS page, clicks, impressions,
         CAST(printf('%.4f', clicks / impressions) AS DOUBLE) + 0.0 AS ctr,
         coalesce(position, 0.0) AS position, """ + AS_OF + """ AS ingested_at
  FROM seeded
)"""
INJECT_UPLIFT_SQL = "WITH " + _TOTALS + _SPREAD + \
    "\nSELECT date, query, clicks, impressions, uplifted FROM seeded"
UPLIFT_DETECTION_BACKTEST_SQL = "WITH " + _TOTALS + _SPREAD + ",\n" + \
    series_ctes("seed", "DATE '2024-12-29'") + """
SELECT t.query, l.query IS NOT NULL AS detected, l.trend_onset_date, l.peak_impressions, l.spike_ratio
FROM top t LEFT JOIN (
  SELECT query, max(trend_onset_date) AS trend_onset_date,
         arg_max(peak_impressions, trend_onset_date) AS peak_impressions,
         arg_max(spike_ratio, trend_onset_date) AS spike_ratio
  FROM trends GROUP BY query) l USING (query)"""
SEED_FROM_EXPORT_SQL = "WITH " + _TOTALS + _SPREAD + "\nSELECT * FROM seed"
