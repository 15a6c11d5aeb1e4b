"""Entry points that explain and group matches: token overlap, story groups, a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.config import NO_COVERAGE, Settings
from surgewatch.functions.model import parse_verdict
from surgewatch.functions.text import keyword_tokens
from surgewatch.functions.times import parse_instant
from surgewatch.operators import articles as art
from surgewatch.operators import classifier, graph, matching
from surgewatch.operators.confirm import latest_replies
from surgewatch.plans.common import open_tables, settings_or_default
from surgewatch.plans.coverage import candidates_of, eligible_of, trends_of
from surgewatch.plans.sql_fragments import ARTICLES, MATCHING, SERIES, with_ctes
from surgewatch.session import materialize, shared_root


def trend_query_article_overlap(spark: SparkSession, tables_dir: str,
                                settings: Settings | None = None) -> DataFrame:
    """Per candidate pair: the shared tokens, the query's unmatched tokens and the count of
    article tokens not in the query."""
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    q, a = "query_tokens", "article_tokens"
    return (candidates_of(t, s, carry=[q, a])
            .select("query", "trend_onset_date", "article_id",
                    F.array_sort(F.array_intersect(q, a)).alias("shared"),
                    F.array_sort(F.array_except(q, a)).alias("query_only"),
                    F.size(F.array_except(a, q)).cast("int").alias("article_only_count")))


def trend_topic_groups(spark: SparkSession, tables_dir: str,
                       settings: Settings | None = None) -> DataFrame:
    """Matchable trends grouped into stories through shared matched articles."""
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    trends = trends_of(t, s)
    coverage = matching.match_coverage(trends, eligible_of(t, s), s)
    matches = coverage.where(F.col("gap_status") != NO_COVERAGE)
    nodes = matching.matchable_trends(trends, s)
    shared_root(spark)
    return graph.trend_topic_groups(nodes, matches)


def relevance_classifier(spark: SparkSession, tables_dir: str,
                         settings: Settings | None = None, holdout_fraction: float = 0.2) -> DataFrame:
    """Fit a relevance classifier on the recorded replies and score this run's candidates.

    Missing replies are no examples.  Examples are split by query, so that no trend is on both
    sides; the held-out area under the ROC curve is
    returned on every row as ``held_out_auc``.
    """
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    shared_root(spark)
    answers = t.model_answers()
    labelled = (latest_replies(answers.where(~F.col("failed") & F.col("answer").isNotNull()))
                .select("query", "trend_onset_date", "article_id",
                        parse_verdict(F.col("answer")).cast("double").alias("label")))
    all_articles = art.with_article_tokens(
        t.articles().withColumn("display_date", parse_instant(F.col("display_date"))), s)

    def tokens_of(df):
        return df.select("query").distinct().withColumn(
            "tokens", keyword_tokens(F.col("query"), s.stop_words))

    examples = materialize(classifier.pair_features(labelled, tokens_of(labelled), all_articles),
                           "relevance-examples")
    bucket = F.pmod(F.xxhash64("query"), F.lit(100))
    train = examples.where(bucket >= int(holdout_fraction * 100))
    test = examples.where(bucket < int(holdout_fraction * 100))
    model = classifier.fit_relevance(train)
    auc = classifier.held_out_auc(model, test)
    cands = candidates_of(t, s, carry=["primary_section", "query_tokens", "article_tokens"])
    features = classifier.features_of(
        cands.withColumnsRenamed({"query_tokens": "q_tokens", "article_tokens": "a_tokens"}), classifier.PAIR_KEY)
    return classifier.score_pairs(model, features).withColumn("held_out_auc", F.lit(auc))


TREND_QUERY_ARTICLE_OVERLAP_SQL = with_ctes(SERIES, ARTICLES, MATCHING) + """SELECT query, trend_onset_date, article_id,
       list_sort(list_filter(q_tokens, lambda x: list_contains(a_tokens, x))) AS shared,
       list_sort(list_filter(q_tokens, lambda x: NOT list_contains(a_tokens, x))) AS query_only,
       CAST(len(list_filter(a_tokens, lambda x: NOT list_contains(q_tokens, x))) AS INTEGER)
         AS article_only_count
FROM candidates"""
TREND_TOPIC_GROUPS_SQL = "WITH RECURSIVE " + with_ctes(SERIES, ARTICLES, MATCHING)[len("WITH "):] + \
    """, links AS (
  SELECT DISTINCT a.query AS q1, a.trend_onset_date AS d1, b.query AS q2, b.trend_onset_date AS d2
  FROM matched_rows a JOIN matched_rows b USING (article_id)
), reach(q1, d1, q2, d2) AS (
  SELECT query, trend_onset_date, query, trend_onset_date FROM matchable
  UNION
  SELECT r.q1, r.d1, l.q2, l.d2 FROM reach r JOIN links l ON l.q1 = r.q2 AND l.d1 = r.d2
)
SELECT q1 AS query, d1 AS trend_onset_date,
       min(struct_pack(d := d2, q := q2)).q AS group_query,
       min(d2) AS group_onset, CAST(count(*) AS INTEGER) AS group_size
FROM reach GROUP BY q1, d1"""
