"""Entry points that find queries of the same meaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.config import Settings
from surgewatch.functions.text import strip_unicode
from surgewatch.operators import confirm, matching, nicknames, reports, series, similar_queries
from surgewatch.operators.ranking import rank_in_order
from surgewatch.plans.common import open_tables, settings_or_default
from surgewatch.plans.coverage import eligible_of, trends_of
from surgewatch.plans.loads import gap_warehouse, report_run, run_day_rows
from surgewatch.plans.sql_fragments import WS_CLASS, strip_sql
from surgewatch.session import materialize


def queries_with_same_meaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries that lead to the same pages, such as nicknames, even if they share no word."""
    facts = open_tables(spark, tables_dir).search_facts()
    return similar_queries.same_pages(materialize(similar_queries.query_pages(facts), "query-pages"))


def misspelt_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rare queries that are misspellings of common ones, each with its best correction."""
    spelt = strip_unicode(F.regexp_replace(F.lower("query"), r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]+", " "))
    totals = (open_tables(spark, tables_dir).search_facts().groupBy("query")
              .agg(F.coalesce(F.sum("impressions"), F.lit(0)).alias("impressions"))
              .groupBy(spelt.alias("query")).agg(F.sum("impressions").alias("impressions"))
              .where("query != ''"))
    return similar_queries.misspelt(materialize(totals, "query-totals"))


def coverage_run_with_nicknames(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    """Today's gap rows after a daily run that also matches articles naming a trend differently."""
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    trends, answers = trends_of(t, s), t.model_answers()
    pages = materialize(similar_queries.query_pages(t.search_facts()), "query-pages")
    same = similar_queries.same_pages(pages, of=trends.select("query").distinct())
    asked, articles = confirm.mark_asked(trends, eligible_of(t, s), answers)
    named = materialize(nicknames.trend_names(asked, same, s), "trend-names")
    candidates = nicknames.named_candidates(named, articles, s, carry=confirm.ASKED)
    confirmed = materialize(confirm.confirm_with_fallback(
        confirm.recorded_verdicts(candidates, answers, carry=["matched_name"]), s, carry=["matched_name"]), "confirmed")
    matchable = trends.join(named.select(*matching.TREND_KEY).distinct(), matching.TREND_KEY, "left_semi")
    warehouse = gap_warehouse(spark, t, "nicknames")
    warehouse.write_run_snapshot(matching.gap_rows(matchable, confirmed, articles), s.today, s.as_of_utc)
    stored = run_day_rows(warehouse, s)
    report_run(reports.gap_status_summary(stored), reports.run_metrics(trends, stored, s))
    names = confirmed.select(*matching.PAIR_KEY, "matched_name")
    return stored.join(names, matching.PAIR_KEY, "left").select(*stored.columns, "matched_name")


def uncovered_stories(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    """One lead per story nobody covered, whatever its phrasings, newest first."""
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    facts = t.search_facts()
    spikes = materialize(series.spike_days(series.daily_series(facts, s), s, axis=series.fact_date_axis(facts, s)), "spike-days")
    trends = materialize(matching.matchable_trends(series.trend_episodes(spikes, s), s), "trends")
    matches = matching.jaccard_only_matches(matching.similarity_candidates(trends, eligible_of(t, s), s), s)
    pages = similar_queries.query_pages(facts).join(trends.select("query").distinct(), "query", "left_semi")
    same = similar_queries.same_pages(materialize(pages, "query-pages")).select("query_a", "query_b")
    pairs = same.union(nicknames.similar_wording(trends.select("query", "tokens").distinct()))
    daily = (trends.select(*matching.TREND_KEY, "last_spike_date").join(spikes.select("query", "date", "impressions"), "query")
             .where("date BETWEEN trend_onset_date AND last_spike_date")
             .groupBy(*matching.TREND_KEY).agg(F.sum("impressions").alias("impressions")))
    stories = nicknames.uncovered_stories(trends, pairs, matches, daily)
    order = [F.col("first_onset").desc(), F.col("peak_impressions").desc(), F.col("lead_query"), F.col("lead_onset")]
    return rank_in_order(stories, order, "story_rank", ties="row_number")


# Plain-SQL statements: every pair of queries compared.
QUERIES_WITH_SAME_MEANING_SQL = """WITH p AS (
  SELECT DISTINCT lower(query) AS query, page FROM search_facts WHERE impressions > 0
), n AS (SELECT query, count(*) AS n FROM p GROUP BY 1
), s AS (
  SELECT a.query AS query_a, b.query AS query_b, count(*) AS n_shared
  FROM p a JOIN p b ON a.page = b.page AND a.query < b.query GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT query_a, query_b, n_shared, a.n AS n_pages_a, b.n AS n_pages_b,
       n_shared / (a.n + b.n - n_shared) AS similarity
FROM s JOIN n a ON a.query = query_a JOIN n b ON b.query = query_b
WHERE n_shared / (a.n + b.n - n_shared) >= 0.5"""
_SPELT = strip_sql(f"regexp_replace(lower(query), '{WS_CLASS}+', ' ', 'g')")
MISSPELT_QUERIES_SQL = f"""WITH q AS (
  SELECT {_SPELT} AS query, CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions
  FROM search_facts GROUP BY 1 HAVING {_SPELT} <> ''
), pairs AS (
  SELECT a.query, b.query AS correction, a.impressions, b.impressions AS correction_impressions,
         damerau_levenshtein(a.query, b.query) AS edits
  FROM q a JOIN q b ON a.query <> b.query AND b.impressions > 0 AND b.impressions >= 10 * a.impressions
   AND abs(length(a.query) - length(b.query)) <= 2
   AND regexp_replace(a.query, '[^0-9]', '', 'g') = regexp_replace(b.query, '[^0-9]', '', 'g'))
SELECT query, correction, CAST(edits AS INTEGER) AS edits, impressions, correction_impressions
FROM (SELECT *, row_number() OVER (PARTITION BY query ORDER BY edits, correction_impressions DESC, correction) AS rn
      FROM pairs WHERE edits <= 2 AND edits <= length(query) / 5) WHERE rn = 1"""
