"""Entry points on how demand and coverage develop over time."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.config import Settings
from surgewatch.operators import click_appeal, demand, matching, positions, series, waiting, word_groups
from surgewatch.plans.common import open_tables, settings_or_default
from surgewatch.plans.coverage import eligible_of, trends_of
from surgewatch.plans.sql_fragments import ARTICLES, MATCHING, SERIES, tokens_sql, with_ctes
from surgewatch.session import materialize


def weekday_adjusted_spikes(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    """Spike days compared with each query's weekly rhythm."""
    s = settings_or_default(settings)
    facts = open_tables(spark, tables_dir).search_facts()
    daily, axis = series.daily_series(facts, s), series.fact_date_axis(facts, s)
    spikes = materialize(series.spike_days(daily, s, axis=axis), "spike-days")
    spiking = daily.join(spikes.select("query").distinct(), "query", "left_semi")
    return demand.weekday_adjusted_spikes(
        spikes, demand.weekday_forecasts(demand.dense_values(spiking, axis)), s.min_spike_ratio)


def lasting_demand_changes(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    """Queries whose daily demand has a level worth noting, and when it last changed for good."""
    s = settings_or_default(settings)
    facts = open_tables(spark, tables_dir).search_facts()
    return demand.lasting_changes(demand.dense_values(series.daily_series(facts, s),
                                                      series.fact_date_axis(facts, s)))


def time_until_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long trends wait for their first article, counting fairly those still waiting."""
    return waiting.time_until_coverage(open_tables(spark, tables_dir).gap_history())


def open_trends_at_once(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    """How many trends were waiting for an article at the same time."""
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    facts = t.search_facts()
    episodes = materialize(series.trend_episodes(series.spike_days(
        series.daily_series(facts, s), s, axis=series.fact_date_axis(facts, s)), s), "episodes")
    rows = matching.match_coverage(episodes.drop("last_spike_date", "run_days"), eligible_of(t, s), s)
    return waiting.open_at_once(episodes.select(*matching.TREND_KEY, "last_spike_date"), rows)


def position_before_publication(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    """Where a trending query stood in the results just before and just after a matching article."""
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    rows = materialize(matching.match_coverage(trends_of(t, s), eligible_of(t, s), s)
                       .where("article_id IS NOT NULL"), "gap-rows")
    return positions.around_publication(rows, t.search_facts())


def words_that_trend_together(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    """Groups of words that keep turning up together in trending queries."""
    s = settings_or_default(settings)
    return word_groups.closed_groups(matching.query_tokens(trends_of(open_tables(spark, tables_dir), s), s))


def headline_click_appeal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which articles searchers see but don't click, compared with the normal rate at their place."""
    t = open_tables(spark, tables_dir)
    return click_appeal.click_appeal(t.search_facts(), t.articles())


RATIOS, FLOORS, RUN_DAYS = (2, 3, 4, 5), (20, 50, 100), (2, 3)


def detection_settings_comparison(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    """Trends and story gaps that the daily job would report under other spike settings.

    Ratios are worked out once, under the loosest settings; a trend that several settings find is
    looked up among the articles once, and its matches are not listed.
    """
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    facts = t.search_facts()
    loosest = s.with_(min_spike_ratio=float(min(RATIOS)), min_impressions=min(FLOORS), min_run_days=min(RUN_DAYS))
    spikes = materialize(series.spike_days(series.daily_series(facts, s), loosest,
                                           axis=series.fact_date_axis(facts, s)), "spike-days")
    chosen = F.explode(F.array(*[F.struct(F.lit(r).alias("min_ratio"), F.lit(i).alias("min_impressions"))
                                 for r, i in product(RATIOS, FLOORS)])).alias("chosen")
    marked = (spikes.select("*", chosen)
              .where("spike_ratio >= chosen.min_ratio AND impressions >= chosen.min_impressions")
              .withColumn("query", F.struct("chosen.*", "query")).drop("chosen"))
    runs = materialize(series.trend_episodes(marked, loosest).select("query.*", "trend_onset_date", "run_days"), "runs")
    trends = matching.matchable_trends(runs.select(*matching.TREND_KEY).distinct(), s)
    state = matching.with_coverage(trends, eligible_of(t, s), s).select(*matching.TREND_KEY, "covered")
    days = F.explode(F.array(*[F.lit(n) for n in RUN_DAYS])).alias("min_days")
    setting = ["min_ratio", "min_impressions", "min_days"]
    counts = (runs.select("*", days).where("run_days >= min_days").join(state, matching.TREND_KEY, "left")
              .groupBy(*setting).agg(F.count(F.lit(1)).alias("n_trends"), F.countDistinct("query").alias("n_queries"),
                                     F.count_if("covered").alias("n_covered"), F.count_if(~F.col("covered")).alias("n_uncovered")))
    every = spark.createDataFrame([*product(RATIOS, FLOORS, RUN_DAYS)], "min_ratio int, min_impressions int, min_days int")
    return every.join(counts, setting, "left").fillna(0)


# Plain-SQL statements.
LASTING_DEMAND_CHANGES_SQL = with_ctes(SERIES).rstrip() + """, busy AS (
  SELECT * FROM grid WHERE query IN (SELECT query FROM grid WHERE impressions >= 50 GROUP BY 1 HAVING count(*) >= 7)
), cuts AS (
  SELECT g.query, c.date AS change_date, median(g.impressions) FILTER (WHERE g.n < c.n) AS old_level,
         median(g.impressions) FILTER (WHERE g.n >= c.n) AS new_level
  FROM busy g, dates c WHERE c.n >= 14 AND c.n <= (SELECT count(*) FROM dates) - 14 GROUP BY 1, 2
), costs AS (
  SELECT c.*, sum(abs(g.impressions - CASE WHEN g.date < c.change_date THEN old_level ELSE new_level END)) AS cost
  FROM cuts c JOIN busy g USING (query) GROUP BY ALL)
SELECT query, change_date, old_level, new_level,
       CASE WHEN new_level >= 3 * old_level THEN 'up' WHEN old_level >= 3 * new_level THEN 'down' ELSE 'none' END AS direction
FROM (SELECT *, row_number() OVER (PARTITION BY query ORDER BY cost, change_date) AS rn FROM costs)
WHERE rn = 1 AND greatest(old_level, new_level) >= 50"""
TIME_UNTIL_COVERAGE_SQL = """WITH t AS (
  SELECT query, trend_onset_date, min(gap_hours) FILTER (WHERE gap_status <> 'no_coverage') AS covered_after,
         max((epoch_us(calculated_at) - epoch_us(CAST(trend_onset_date AS TIMESTAMP))) / 3600000000.0) AS so_far
  FROM gap_history WHERE gap_status = 'no_coverage' OR gap_hours IS NOT NULL GROUP BY 1, 2
), w AS (
  SELECT covered_after IS NOT NULL AS covered,
         CAST(greatest(0, floor(coalesce(covered_after, least(so_far, 336)))) AS INTEGER) AS wait_hours FROM t
), s AS (
  SELECT a.wait_hours, (SELECT count(*) FROM w WHERE wait_hours >= a.wait_hours) AS n_waiting, count(*) AS n_covered
  FROM w a WHERE covered GROUP BY 1)
SELECT wait_hours, n_waiting, n_covered,
       product(1 - n_covered / n_waiting) OVER (ORDER BY wait_hours) AS share_waiting FROM s"""
_BASE = with_ctes(SERIES, ARTICLES, MATCHING).rstrip()
OPEN_TRENDS_AT_ONCE_SQL = _BASE + """, waits AS (
  SELECT CAST(e.trend_onset_date AS TIMESTAMPTZ) AS opens,
         least(min(c.publish_date), CAST(e.last_spike_date + 1 AS TIMESTAMPTZ)) AS closes
  FROM episodes e JOIN coverage c USING (query, trend_onset_date)
  GROUP BY e.query, e.trend_onset_date, e.last_spike_date
), kept AS (SELECT * FROM waits WHERE closes > opens
), instants AS (SELECT opens AS at_time FROM kept UNION SELECT closes FROM kept)
SELECT at_time, (SELECT count(*) FROM kept WHERE opens = at_time) AS n_opened,
       (SELECT count(*) FROM kept WHERE closes = at_time) AS n_closed,
       (SELECT count(*) FROM kept WHERE opens <= at_time AND closes > at_time) AS n_open FROM instants"""
POSITION_BEFORE_PUBLICATION_SQL = _BASE + """, places AS (
  SELECT lower(query) AS query, date, sum(position * impressions) / sum(impressions) AS position
  FROM search_facts WHERE position >= 1 AND impressions > 0 GROUP BY 1, 2
), matched AS (SELECT *, CAST(publish_date AS DATE) AS day FROM coverage WHERE article_id IS NOT NULL)
SELECT m.query, m.trend_onset_date, m.article_id, m.publish_date,
       max(p.date) FILTER (WHERE p.date < m.day) AS date_before,
       arg_max(p.position, p.date) FILTER (WHERE p.date < m.day) AS position_before,
       min(p.date) FILTER (WHERE p.date > m.day) AS date_after,
       arg_min(p.position, p.date) FILTER (WHERE p.date > m.day) AS position_after
FROM matched m LEFT JOIN places p USING (query) GROUP BY 1, 2, 3, 4"""
WORDS_THAT_TREND_TOGETHER_SQL = "WITH RECURSIVE " + SERIES + f""", t AS (
  SELECT {tokens_sql('query')} AS w, trend_onset_date FROM trends
), closed AS (
  SELECT DISTINCT w FROM t WHERE len(w) >= 2
  UNION
  SELECT list_sort(list_intersect(c.w, t.w)) FROM closed c, t WHERE len(list_intersect(c.w, t.w)) >= 2)
SELECT array_to_string(c.w, ' ') AS words, CAST(len(c.w) AS INTEGER) AS n_words, count(*) AS n_trends,
       min(trend_onset_date) AS first_onset, max(trend_onset_date) AS last_onset
FROM closed c JOIN t ON list_has_all(t.w, c.w) GROUP BY c.w HAVING count(*) >= 2"""
HEADLINE_CLICK_APPEAL_SQL = """WITH used AS (
  SELECT a.article_id, a.headline, f.impressions, f.clicks, CAST(floor(f.position) AS BIGINT) AS p
  FROM search_facts f JOIN articles a ON a.article_id <> ''
   AND regexp_extract(lower(f.page), '/story/([^/?#]*)', 1) = lower(a.article_id)
  WHERE f.clicks IS NOT NULL AND f.impressions > 0 AND f.position >= 1
), places AS (SELECT p, sum(impressions) AS i, sum(clicks) AS c FROM used GROUP BY 1
), spans AS (
  SELECT a.p AS a, b.p AS b, sum(x.c) / sum(x.i) AS rate
  FROM places a JOIN places b ON a.p <= b.p JOIN places x ON x.p BETWEEN a.p AND b.p GROUP BY 1, 2
), rates AS (
  SELECT p, max(low) AS rate FROM (
    SELECT x.p, s.b, min(s.rate) AS low FROM places x JOIN spans s ON s.a <= x.p AND s.b >= x.p GROUP BY 1, 2)
  GROUP BY 1)
SELECT article_id, headline, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       sum(impressions * rate) AS expected_clicks,
       CASE WHEN sum(impressions * rate) > 0 THEN sum(clicks) / sum(impressions * rate) END AS click_index
FROM used JOIN rates USING (p) GROUP BY 1, 2"""
