"""Entry points of article preparation and trend-to-article matching (no model)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.config import Settings
from surgewatch.functions.numeric import gap_status as gap_status_expr
from surgewatch.functions.numeric import round_half_even_exact
from surgewatch.functions.text import keyword_tokens as keyword_tokens_expr
from surgewatch.operators import articles as art
from surgewatch.operators import matching, series
from surgewatch.plans.common import open_tables, settings_or_default
from surgewatch.session import materialize
from surgewatch.plans.sql_fragments import (ARTICLES, MATCHING, SERIES, instant_sql, round_sql,
                                            status_sql, tokens_sql, with_ctes)
from surgewatch.sources.tables import TableSet


def trends_of(tables: TableSet, settings: Settings) -> DataFrame:
    """Detected trends, materialised once: they are small and every matching branch reuses
    them (and a filter on their query must not be pushed down into the fact scan)."""
    return materialize(series.detect_trends(tables.search_facts(), settings))


def eligible_of(tables: TableSet, settings: Settings) -> DataFrame:
    return art.eligible_articles(art.article_scan(tables.articles(), settings), settings)


def _inputs(spark, tables_dir, settings):
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    return s, t


def normalize_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article's publish time as a UTC instant, its UTC date and the date's text."""
    return art.normalize_times(open_tables(spark, tables_dir).articles())


def article_scan(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    """Articles of the last 120 days with publish times parsed to UTC instants."""
    s, t = _inputs(spark, tables_dir, settings)
    return art.article_scan(t.articles(), s).drop("published_status")


def eligible_articles(spark: SparkSession, tables_dir: str,
                      settings: Settings | None = None) -> DataFrame:
    """Recent published articles with a headline outside the evergreen sections."""
    s, t = _inputs(spark, tables_dir, settings)
    return eligible_of(t, s)


def keyword_tokens(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    """Keyword tokens of each distinct query text of the search facts."""
    s, t = _inputs(spark, tables_dir, settings)
    return (t.search_facts().select("query").distinct()
            .withColumn("tokens", keyword_tokens_expr(F.col("query"), s.stop_words))
            .withColumn("n_tokens", F.size("tokens")))


def article_tokens(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    """Keyword tokens of each article's headline and URL slug."""
    s, t = _inputs(spark, tables_dir, settings)
    return art.article_tokens(t.articles(), s)


def matchable_trends(spark: SparkSession, tables_dir: str,
                     settings: Settings | None = None) -> DataFrame:
    """Trends whose query yields at least one keyword token."""
    s, t = _inputs(spark, tables_dir, settings)
    return (matching.matchable_trends(trends_of(t, s), s)
            .select("query", "trend_onset_date", "peak_impressions", "spike_ratio", "n_tokens"))


def publish_window_join(spark: SparkSession, tables_dir: str,
                        settings: Settings | None = None) -> DataFrame:
    """Each matchable trend with every eligible article of its publish window."""
    s, t = _inputs(spark, tables_dir, settings)
    return (matching.publish_window_join(matching.matchable_trends(trends_of(t, s), s),
                                         eligible_of(t, s), s)
            .select("query", "trend_onset_date", "article_id", "gap_hours_raw"))


def jaccard_score(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    """Keyword Jaccard score of every pair in the publish window, zeros included."""
    s, t = _inputs(spark, tables_dir, settings)
    return (matching.window_pair_scores(matching.matchable_trends(trends_of(t, s), s),
                                        eligible_of(t, s), s)
            .select("query", "trend_onset_date", "article_id", "score"))


def gap_status(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    """Timing bucket of every pair in the publish window."""
    s, t = _inputs(spark, tables_dir, settings)
    return (matching.publish_window_join(matching.matchable_trends(trends_of(t, s), s),
                                         eligible_of(t, s), s)
            .select("query", "trend_onset_date", "article_id",
                    gap_status_expr(F.col("gap_hours_raw")).alias("gap_status")))


def candidates_of(t: TableSet, s: Settings, trends: DataFrame | None = None,
                  carry: Sequence[str] = ()) -> DataFrame:
    trends = trends_of(t, s) if trends is None else trends
    return matching.similarity_candidates(matching.matchable_trends(trends, s),
                                          eligible_of(t, s), s, carry=carry)


def similarity_candidates(spark: SparkSession, tables_dir: str,
                          settings: Settings | None = None) -> DataFrame:
    """Pairs in the publish window with keyword Jaccard >= 0.05."""
    s, t = _inputs(spark, tables_dir, settings)
    return candidates_of(t, s).select("query", "trend_onset_date", "article_id",
                                      "shared_tokens", "score")


def rounded_metrics(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    """Candidate scores to 3 places and gaps to 1, rounded as the stored table shows them."""
    s, t = _inputs(spark, tables_dir, settings)
    gap = (F.unix_micros("display_date") - F.unix_date("trend_onset_date").cast("long")
           * F.lit(86_400_000_000)) / F.lit(1e6) / F.lit(3600.0)
    return candidates_of(t, s).select(
        "query", "trend_onset_date", "article_id",
        round_half_even_exact(F.col("score"), 3).alias("score_3"),
        round_half_even_exact(gap, 1).alias("gap_1"))


def jaccard_only_matches(spark: SparkSession, tables_dir: str,
                         settings: Settings | None = None) -> DataFrame:
    """Candidates whose unrounded score reaches the fallback threshold 0.15."""
    s, t = _inputs(spark, tables_dir, settings)
    return (matching.jaccard_only_matches(candidates_of(t, s), s)
            .select("query", "trend_onset_date", "article_id", "score"))


def matched_gap_rows(spark: SparkSession, tables_dir: str,
                     settings: Settings | None = None) -> DataFrame:
    """Gap rows of the threshold matches, without no-coverage rows."""
    s, t = _inputs(spark, tables_dir, settings)
    trends = trends_of(t, s)
    confirmed = matching.jaccard_only_matches(candidates_of(t, s, trends), s)
    return matching.matched_gap_rows(confirmed, trends, eligible_of(t, s))


def uncovered_trends(spark: SparkSession, tables_dir: str,
                     settings: Settings | None = None) -> DataFrame:
    """One no-coverage row per matchable trend without a threshold match."""
    s, t = _inputs(spark, tables_dir, settings)
    trends = trends_of(t, s)
    confirmed = matching.jaccard_only_matches(candidates_of(t, s, trends), s)
    return matching.uncovered_trends(matching.matchable_trends(trends, s), confirmed)


def gap_table_union(spark: SparkSession, tables_dir: str,
                    settings: Settings | None = None) -> DataFrame:
    """Matched rows plus no-coverage rows of one run."""
    s, t = _inputs(spark, tables_dir, settings)
    trends = trends_of(t, s)
    matchable = matching.matchable_trends(trends, s)
    confirmed = matching.jaccard_only_matches(candidates_of(t, s, trends), s)
    articles = eligible_of(t, s)
    return matching.gap_table_union(matching.matched_gap_rows(confirmed, matchable, articles),
                                    matching.uncovered_trends(matchable, confirmed))


def match_coverage(spark: SparkSession, tables_dir: str,
                   settings: Settings | None = None) -> DataFrame:
    """Trends matched to articles near onset by keyword overlap, plus uncovered trends."""
    s, t = _inputs(spark, tables_dir, settings)
    return matching.match_coverage(trends_of(t, s), eligible_of(t, s), s)


def gap_status_summary(spark: SparkSession, tables_dir: str,
                       settings: Settings | None = None) -> DataFrame:
    """This run's gap rows counted per status, largest first (rank 1), ties sharing a rank."""
    from surgewatch.operators.reports import gap_status_summary as summary
    return summary(match_coverage(spark, tables_dir, settings))


def run_metrics(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    """Headline counts of one run: trends, trending queries, matched pairs, uncovered, tokenless."""
    from surgewatch.operators.reports import run_metrics as metrics
    s, t = _inputs(spark, tables_dir, settings)
    trends = trends_of(t, s)
    return metrics(trends, matching.match_coverage(trends, eligible_of(t, s), s), s)


# Plain-SQL statements: every pair of the publish window scored directly.
_BASE = with_ctes(SERIES, ARTICLES, MATCHING)

NORMALIZE_TIMES_SQL = f"""SELECT article_id, i AS display_instant, CAST(i AS DATE) AS display_day,
       strftime(CAST(i AS DATE), '%Y-%m-%d') AS display_day_text
FROM (SELECT article_id, timezone('UTC', {instant_sql('display_date')}) AS i FROM articles)"""
ARTICLE_SCAN_SQL = with_ctes(ARTICLES) + "SELECT * EXCLUDE (published_status) FROM recent"
ELIGIBLE_ARTICLES_SQL = with_ctes(ARTICLES) + "SELECT * FROM eligible"
KEYWORD_TOKENS_SQL = f"""SELECT query, t AS tokens, CAST(len(t) AS INTEGER) AS n_tokens
FROM (SELECT query, {tokens_sql('query')} AS t FROM (SELECT DISTINCT query FROM search_facts))"""
ARTICLE_TOKENS_SQL = f"""SELECT article_id, t AS tokens, CAST(len(t) AS INTEGER) AS n_tokens FROM (
  SELECT article_id,
         {tokens_sql("coalesce(headline, '') || ' ' || replace(coalesce(url_slug, ''), '-', ' ')")} AS t
  FROM articles)"""
MATCHABLE_TRENDS_SQL = _BASE + """SELECT query, trend_onset_date, peak_impressions, spike_ratio,
       CAST(n_tokens AS INTEGER) AS n_tokens FROM matchable"""
PUBLISH_WINDOW_JOIN_SQL = _BASE + \
    "SELECT query, trend_onset_date, article_id, gap_hours_raw FROM window_pairs"
JACCARD_SCORE_SQL = _BASE + "SELECT query, trend_onset_date, article_id, score FROM scored"
GAP_STATUS_SQL = _BASE + f"""SELECT query, trend_onset_date, article_id,
       {status_sql('gap_hours_raw')} AS gap_status FROM window_pairs"""
SIMILARITY_CANDIDATES_SQL = _BASE + \
    "SELECT query, trend_onset_date, article_id, shared_tokens, score FROM candidates"
ROUNDED_METRICS_SQL = _BASE + f"""SELECT query, trend_onset_date, article_id,
       {round_sql('score', 3)} AS score_3, {round_sql('gap_hours_raw', 1)} AS gap_1 FROM candidates"""
JACCARD_ONLY_MATCHES_SQL = _BASE + \
    "SELECT query, trend_onset_date, article_id, score FROM matches"
MATCHED_GAP_ROWS_SQL = _BASE + "SELECT * FROM matched_rows"
UNCOVERED_TRENDS_SQL = _BASE + "SELECT * FROM uncovered"
GAP_TABLE_UNION_SQL = _BASE + "SELECT * FROM coverage"
MATCH_COVERAGE_SQL = _BASE + "SELECT * FROM coverage"
GAP_STATUS_SUMMARY_SQL = _BASE + """SELECT gap_status, count(*) AS n_rows,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS status_rank
FROM coverage GROUP BY gap_status"""
RUN_METRICS_SQL = _BASE + f"""SELECT (SELECT count(*) FROM trends) AS n_trends,
       (SELECT count(DISTINCT query) FROM trends) AS n_trending_queries,
       (SELECT count(*) FROM coverage WHERE gap_status <> 'no_coverage') AS n_matched_pairs,
       (SELECT count(*) FROM coverage WHERE gap_status = 'no_coverage') AS n_uncovered,
       (SELECT count(*) FROM trends WHERE len({tokens_sql('query')}) = 0) AS n_tokenless"""
