"""Entry points of reports on the audience of trends: what it read, how long it stayed, what it
would have clicked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgewatch.config import Settings
from surgewatch.operators import audience, confirm, matching, series
from surgewatch.plans.common import open_tables, settings_or_default
from surgewatch.plans.coverage import candidates_of, eligible_of, trends_of
from surgewatch.plans.sql_fragments import (ARTICLES, MATCHING, MODEL_VERDICTS, SERIES, with_ctes)
from surgewatch.session import materialize
from surgewatch.sources.tables import TableSet


def _run(t: TableSet, s: Settings) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(facts of the window, spike days, episodes, gap rows); all but the facts are small and
    written once, as every report joins them to the facts."""
    facts = audience.recent_facts(t.search_facts(), s)
    spikes = materialize(series.spike_days(series.daily_series(facts, s), s,
                                           axis=series.fact_date_axis(facts, s)), "spike-days")
    episodes = materialize(series.trend_episodes(spikes, s), "episodes")
    trends = episodes.select("query", "trend_onset_date", "peak_impressions", "spike_ratio")
    return facts, spikes, episodes, materialize(
        matching.match_coverage(trends, eligible_of(t, s), s), "gap-rows")


def page_to_article_attribution(spark: SparkSession, tables_dir: str,
                                settings: Settings | None = None) -> DataFrame:
    """Search traffic of each covering article's own page while its trend lasted."""
    facts, _, episodes, rows = _run(open_tables(spark, tables_dir), settings_or_default(settings))
    return audience.article_traffic(facts, episodes, rows)


def story_gap_cost(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    """Clicks each uncovered trend would have had at the click rate of the covered ones."""
    facts, _, episodes, rows = _run(open_tables(spark, tables_dir), settings_or_default(settings))
    return audience.missed_clicks(facts, episodes, rows)


def trend_decay(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    """Days until each trend fell under twice its baseline, and the audience left for its first article."""
    s = settings_or_default(settings)
    facts, spikes, episodes, rows = _run(open_tables(spark, tables_dir), s)
    return audience.trend_decay(series.daily_series(facts, s), series.fact_date_axis(facts, s),
                                spikes, episodes, rows)


def breakout_queries(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    """Queries that leap from silence over the noise floor, which detection can't flag that day."""
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    facts = t.search_facts()
    return audience.breakout_queries(series.daily_series(facts, s), series.fact_date_axis(facts, s),
                                     trends_of(t, s), s)


def match_threshold_calibration(spark: SparkSession, tables_dir: str,
                                settings: Settings | None = None) -> DataFrame:
    """Precision and recall of the keyword score against the model's replies, per threshold."""
    t = open_tables(spark, tables_dir)
    return confirm.threshold_agreement(candidates_of(t, settings_or_default(settings)),
                                       t.model_answers())


# Plain-SQL statements.
_BASE = with_ctes(SERIES, ARTICLES, MATCHING).rstrip()

PAGE_TO_ARTICLE_ATTRIBUTION_SQL = _BASE + """, covering AS (
  SELECT DISTINCT query, trend_onset_date, last_spike_date, article_id
  FROM coverage JOIN episodes USING (query, trend_onset_date) WHERE gap_status <> 'no_coverage')
SELECT c.query, c.trend_onset_date, c.article_id,
       CAST(coalesce(sum(f.impressions) FILTER (WHERE lower(f.query) = c.query), 0) AS BIGINT) AS trend_impressions,
       CAST(coalesce(sum(f.clicks) FILTER (WHERE lower(f.query) = c.query), 0) AS BIGINT) AS trend_clicks,
       CAST(coalesce(sum(f.impressions), 0) AS BIGINT) AS all_impressions,
       CAST(coalesce(sum(f.clicks), 0) AS BIGINT) AS all_clicks
FROM covering c LEFT JOIN search_facts f
  ON f.date BETWEEN c.trend_onset_date AND c.last_spike_date AND c.article_id <> ''
 AND regexp_extract(lower(f.page), '/story/([^/?#]*)', 1) = lower(c.article_id)
GROUP BY 1, 2, 3"""
STORY_GAP_COST_SQL = _BASE + """, traffic AS (
  SELECT e.query, e.trend_onset_date, s.covered,
         CAST(coalesce(sum(f.impressions), 0) AS BIGINT) AS impressions,
         CAST(coalesce(sum(f.clicks), 0) AS BIGINT) AS clicks
  FROM episodes e
  JOIN (SELECT DISTINCT query, trend_onset_date, gap_status <> 'no_coverage' AS covered FROM coverage) s
    USING (query, trend_onset_date)
  JOIN search_facts f ON lower(f.query) = e.query AND f.date BETWEEN e.trend_onset_date AND e.last_spike_date
  GROUP BY 1, 2, 3
), rate AS (SELECT sum(clicks) / nullif(sum(impressions), 0) AS covered_ctr FROM traffic WHERE covered)
SELECT query, trend_onset_date, impressions, clicks, covered_ctr,
       impressions * covered_ctr AS expected_clicks
FROM traffic CROSS JOIN rate WHERE NOT covered"""
TREND_DECAY_SQL = _BASE + """, decayed AS (
  SELECT e.query, e.trend_onset_date, any_value(s.baseline) AS baseline, min(g.date) AS decay_date
  FROM episodes e JOIN spikes s ON s.query = e.query AND s.date = e.trend_onset_date
  LEFT JOIN grid g ON g.query = e.query AND g.date > e.last_spike_date AND g.impressions < 2 * s.baseline
  GROUP BY 1, 2
), published AS (
  SELECT query, trend_onset_date, min(publish_date) AS first_publish_date FROM coverage GROUP BY 1, 2)
SELECT d.query, d.trend_onset_date, d.baseline, d.decay_date,
       CAST(d.decay_date - d.trend_onset_date AS INTEGER) AS days_to_decay, p.first_publish_date,
       CASE WHEN p.first_publish_date IS NOT NULL
            THEN CAST(coalesce(sum(g.impressions), 0) AS BIGINT) END AS audience_impressions
FROM decayed d LEFT JOIN published p USING (query, trend_onset_date)
LEFT JOIN grid g ON g.query = d.query AND g.date >= d.trend_onset_date
 AND g.date >= CAST(p.first_publish_date AT TIME ZONE 'UTC' AS DATE)
 AND (d.decay_date IS NULL OR g.date < d.decay_date)
GROUP BY d.query, d.trend_onset_date, d.baseline, d.decay_date, p.first_publish_date"""
BREAKOUT_QUERIES_SQL = with_ctes(SERIES) + """SELECT b.query, b.date, b.impressions,
       t.query IS NOT NULL AS became_trend
FROM base b LEFT JOIN trends t ON t.query = b.query AND t.trend_onset_date = b.date + 1
WHERE b.prior_dates >= 3 AND b.baseline = 0 AND b.impressions >= 50"""
MATCH_THRESHOLD_CALIBRATION_SQL = with_ctes(SERIES, ARTICLES, MATCHING, MODEL_VERDICTS).rstrip() + """, judged AS (
  SELECT v.score, v.verdict FROM verdicts v JOIN latest l USING (query, trend_onset_date, article_id)
  WHERE NOT v.trend_failed AND l.answer IS NOT NULL)
SELECT CAST(p AS INTEGER) AS threshold_pct, count(j.score) AS n_accepted,
       count(*) FILTER (WHERE j.verdict) AS n_relevant,
       count(*) FILTER (WHERE j.verdict) / nullif(count(j.score), 0) AS precision,
       count(*) FILTER (WHERE j.verdict) / nullif((SELECT count(*) FROM judged WHERE verdict), 0) AS recall
FROM range(5, 51, 5) t(p) LEFT JOIN judged j ON j.score >= p / 100 GROUP BY p"""
