"""Entry points of the reports read from the stored gap table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgewatch.config import Settings
from surgewatch.operators import reports
from surgewatch.plans.common import open_tables, settings_or_default
from surgewatch.plans.sql_fragments import AS_OF, TODAY


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_tables(spark, tables_dir).gap_history()


def best_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stored trend, its best covering article over all run days."""
    return reports.best_match(_history(spark, tables_dir))


def best_match_latest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best match per trend using only the most recent run day."""
    return reports.best_match(_history(spark, tables_dir), latest_run_only=True)


def not_covered_recent(spark: SparkSession, tables_dir: str,
                       settings: Settings | None = None) -> DataFrame:
    """Uncovered trends of the last 14 days with hours since onset, newest first."""
    return reports.not_covered_recent(_history(spark, tables_dir), settings_or_default(settings))


def hours_since_onset(spark: SparkSession, tables_dir: str,
                      settings: Settings | None = None) -> DataFrame:
    """Whole hours from onset midnight to the clock for each uncovered stored trend."""
    return reports.hours_since_onset(_history(spark, tables_dir), settings_or_default(settings))


def ranked_story_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncovered stored trends ranked as story leads."""
    return reports.ranked_story_gaps(_history(spark, tables_dir))


def gap_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored match's signed publishing gap, exact and rounded."""
    return reports.stored_gap_hours(_history(spark, tables_dir))


def coverage_rate_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of stored trends that got any coverage, per onset week."""
    return reports.coverage_rate_by_week(_history(spark, tables_dir))


def section_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week and section, the share of trends it covered best and the share nobody covered."""
    return reports.section_coverage_gaps(_history(spark, tables_dir))


def section_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-match counts and median gap per newsroom section."""
    return reports.section_response_times(reports.best_match(_history(spark, tables_dir)))


def late_covered_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trends reported uncovered first and matched by a later run."""
    return reports.late_covered_trends(_history(spark, tables_dir))


# Plain-SQL statements over the stored gap table.
_COVERED = "gap_status IS NOT NULL AND gap_status <> 'no_coverage'"
_GAP_COLS = ("query, trend_onset_date, spike_ratio, peak_impressions, article_id, headline, "
             "primary_section, author_bylines, canonical_url, publish_date, gap_hours, "
             "match_score, gap_status, calculated_at")
_BEST_ORDER = ("match_score DESC NULLS LAST, gap_hours ASC NULLS LAST, "
               "calculated_at DESC NULLS LAST, article_id ASC NULLS LAST, "
               "primary_section ASC NULLS LAST")

BEST_MATCH_SQL = f"""SELECT {_GAP_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY query, trend_onset_date ORDER BY {_BEST_ORDER}) AS rn
  FROM gap_history WHERE {_COVERED}) WHERE rn = 1"""
BEST_MATCH_LATEST_RUN_SQL = f"""SELECT {_GAP_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY query, trend_onset_date ORDER BY {_BEST_ORDER}) AS rn
  FROM gap_history WHERE {_COVERED} AND run_date = (SELECT max(run_date) FROM gap_history))
WHERE rn = 1"""
NOT_COVERED_RECENT_SQL = f"""SELECT query, trend_onset_date, spike_ratio, peak_impressions,
       CAST((epoch_us(date_trunc('hour', {AS_OF})) - epoch_us(CAST(trend_onset_date AS TIMESTAMP)))
            // 3600000000 AS BIGINT) AS hours_since_onset,
       calculated_at,
       CAST(rank() OVER (ORDER BY trend_onset_date DESC, peak_impressions DESC NULLS LAST) AS INTEGER)
         AS story_rank
FROM gap_history
WHERE gap_status = 'no_coverage' AND trend_onset_date >= {TODAY} - INTERVAL 14 DAY"""
HOURS_SINCE_ONSET_SQL = f"""SELECT DISTINCT query, trend_onset_date,
       CAST((epoch_us(date_trunc('hour', {AS_OF})) - epoch_us(CAST(trend_onset_date AS TIMESTAMP)))
            // 3600000000 AS BIGINT) AS hours_since_onset
FROM gap_history WHERE gap_status = 'no_coverage'"""
RANKED_STORY_GAPS_SQL = """WITH u AS (SELECT * FROM gap_history WHERE gap_status = 'no_coverage'),
per AS (
  SELECT query, trend_onset_date,
         arg_max(peak_impressions, calculated_at) AS peak_impressions,
         arg_max(spike_ratio, calculated_at) AS spike_ratio,
         CAST(count(DISTINCT run_date) AS INTEGER) AS n_runs
  FROM u GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER (ORDER BY trend_onset_date DESC, peak_impressions DESC NULLS LAST,
                                  query ASC) AS INTEGER) AS story_rank
FROM per"""
GAP_HOURS_SQL = """SELECT run_date, query, trend_onset_date, article_id, g AS gap_exact,
       CAST(printf('%.1f', g) AS DOUBLE) + 0.0 AS gap_rounded
FROM (SELECT *, (epoch_us(publish_date) - epoch_us(CAST(trend_onset_date AS TIMESTAMP))) / 1e6 / 3600.0 AS g
      FROM gap_history WHERE publish_date IS NOT NULL)"""
COVERAGE_RATE_BY_WEEK_SQL = f"""WITH t AS (
  SELECT query, trend_onset_date, max(CASE WHEN {_COVERED} THEN 1 ELSE 0 END) AS covered
  FROM gap_history GROUP BY 1, 2)
SELECT CAST(date_trunc('week', trend_onset_date) AS DATE) AS week_start, count(*) AS n_trends,
       CAST(sum(covered) AS BIGINT) AS n_covered, sum(covered) / count(*) AS coverage_rate
FROM t GROUP BY 1"""
SECTION_COVERAGE_GAPS_SQL = f"""WITH best AS ({BEST_MATCH_SQL}), t AS (
  SELECT CAST(date_trunc('week', trend_onset_date) AS DATE) AS week_start, b.primary_section,
         b.query IS NOT NULL AS covered
  FROM (SELECT DISTINCT query, trend_onset_date FROM gap_history) g
  LEFT JOIN best b USING (query, trend_onset_date)
), c AS (
  SELECT t.week_start, s.primary_section, count(*) AS n_trends,
         count(*) FILTER (WHERE covered AND t.primary_section IS NOT DISTINCT FROM s.primary_section) AS n_section,
         count(*) FILTER (WHERE NOT covered) AS n_uncovered
  FROM t CROSS JOIN (SELECT DISTINCT primary_section FROM t WHERE covered) s GROUP BY 1, 2)
SELECT *, n_section / n_trends AS section_share, n_uncovered / n_trends AS uncovered_share FROM c"""
SECTION_RESPONSE_TIMES_SQL = f"""WITH best AS ({BEST_MATCH_SQL})
SELECT primary_section, count(*) AS n_trends, median(gap_hours) AS median_gap_hours,
       count(*) FILTER (WHERE gap_hours < 0) AS n_before_onset,
       count(*) FILTER (WHERE gap_hours >= 0 AND gap_hours <= 24) AS n_within_24h
FROM best GROUP BY primary_section"""
LATE_COVERED_TRENDS_SQL = f"""WITH f AS (
  SELECT query, trend_onset_date,
         min(run_date) FILTER (WHERE gap_status = 'no_coverage') AS first_uncovered_run,
         min(run_date) FILTER (WHERE {_COVERED}) AS first_covered_run
  FROM gap_history GROUP BY 1, 2),
runs AS (SELECT DISTINCT run_date FROM gap_history)
SELECT query, trend_onset_date, first_uncovered_run, first_covered_run,
       CAST((SELECT count(*) FROM runs r WHERE r.run_date >= f.first_uncovered_run
                                         AND r.run_date < f.first_covered_run) AS INTEGER) AS runs_waited
FROM f WHERE first_covered_run > first_uncovered_run"""
