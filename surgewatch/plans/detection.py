"""Entry points of trend detection: roll-up, baseline, spikes, runs and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.config import Settings
from surgewatch.operators import series
from surgewatch.plans.common import open_tables, settings_or_default
from surgewatch.plans.sql_fragments import SERIES, with_ctes


def _series(spark: SparkSession, tables_dir: str, settings: Settings) -> DataFrame:
    return series.daily_series(open_tables(spark, tables_dir).search_facts(), settings)


def daily_query_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and impressions per date and lower-cased query over all search facts."""
    return series.daily_query_rollup(open_tables(spark, tables_dir).search_facts())


def densify_series(spark: SparkSession, tables_dir: str,
                   settings: Settings | None = None) -> DataFrame:
    """Every query of the search window on every observed date, 0 where absent."""
    s = settings_or_default(settings)
    return series.densify_series(_series(spark, tables_dir, s))


def trailing_baseline(spark: SparkSession, tables_dir: str,
                      settings: Settings | None = None) -> DataFrame:
    """Dense grid with the number of prior observed dates and the trailing mean."""
    s = settings_or_default(settings)
    return series.trailing_baseline(_series(spark, tables_dir, s), s, dense=True)


def spike_ratio(spark: SparkSession, tables_dir: str,
                settings: Settings | None = None) -> DataFrame:
    """Dense grid with impressions / baseline, NULL on a missing or zero baseline."""
    s = settings_or_default(settings)
    return (series.spike_metrics(_series(spark, tables_dir, s), s, dense=True)
            .select("query", "date", "impressions", "baseline", "spike_ratio"))


def spike_day_metrics(spark: SparkSession, tables_dir: str,
                      settings: Settings | None = None) -> DataFrame:
    """Query-days with positive impressions: baseline, ratio and the spike flag."""
    s = settings_or_default(settings)
    return (series.spike_metrics(_series(spark, tables_dir, s), s)
            .where(F.col("impressions") > 0)
            .select("query", "date", "impressions", "baseline", "spike_ratio", "is_spike"))


def spike_days(spark: SparkSession, tables_dir: str,
               settings: Settings | None = None) -> DataFrame:
    """Query-days whose impressions reach the ratio threshold and the noise floor."""
    s = settings_or_default(settings)
    return series.spike_days(_series(spark, tables_dir, s), s)


def consecutive_runs(spark: SparkSession, tables_dir: str,
                     settings: Settings | None = None) -> DataFrame:
    """Spike days grouped into runs of adjacent calendar days."""
    s = settings_or_default(settings)
    return (series.consecutive_runs(series.spike_days(_series(spark, tables_dir, s), s))
            .select("query", "date", "run_start", "day_in_run", "run_days"))


def trend_episodes(spark: SparkSession, tables_dir: str,
                   settings: Settings | None = None) -> DataFrame:
    """Runs of two or more spike days with onset, end, length and peaks."""
    s = settings_or_default(settings)
    return series.trend_episodes(series.spike_days(_series(spark, tables_dir, s), s), s)


def detect_trends(spark: SparkSession, tables_dir: str,
                  settings: Settings | None = None) -> DataFrame:
    """Queries whose impressions spike to 3x their baseline on 2+ consecutive days."""
    s = settings_or_default(settings)
    return series.detect_trends(open_tables(spark, tables_dir).search_facts(), s)


# Plain-SQL statements of the same results over the dense grid.

DAILY_QUERY_ROLLUP_SQL = """SELECT date, lower(query) AS query, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(impressions) AS BIGINT) AS impressions
FROM search_facts GROUP BY 1, 2"""
DENSIFY_SERIES_SQL = with_ctes(SERIES) + "SELECT query, date, impressions FROM grid"
TRAILING_BASELINE_SQL = with_ctes(SERIES) + \
    "SELECT query, date, impressions, prior_dates, baseline FROM base"
SPIKE_RATIO_SQL = with_ctes(SERIES) + \
    "SELECT query, date, impressions, baseline, spike_ratio FROM metrics"
SPIKE_DAY_METRICS_SQL = with_ctes(SERIES) + """SELECT query, date, impressions, baseline, spike_ratio,
       coalesce(spike_ratio >= 3.0 AND impressions >= 50, false) AS is_spike
FROM metrics WHERE impressions > 0"""
SPIKE_DAYS_SQL = with_ctes(SERIES) + "SELECT * FROM spikes"
CONSECUTIVE_RUNS_SQL = with_ctes(SERIES) + """SELECT query, date, min(date) OVER r AS run_start,
       CAST(date - min(date) OVER r + 1 AS INTEGER) AS day_in_run,
       CAST(count(*) OVER r AS INTEGER) AS run_days
FROM runs WINDOW r AS (PARTITION BY query, run_key)"""
TREND_EPISODES_SQL = with_ctes(SERIES) + "SELECT * FROM episodes"
DETECT_TRENDS_SQL = with_ctes(SERIES) + "SELECT * FROM trends"
