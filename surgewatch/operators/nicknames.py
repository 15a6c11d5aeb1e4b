"""Trends under other names: queries that lead to the same pages stand for one another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.config import DEFAULT_SETTINGS, Settings
from surgewatch.functions.text import jaccard
from surgewatch.operators.components import connected_components
from surgewatch.operators.matching import TREND_KEY, pairs_sharing_words, query_tokens
from surgewatch.operators.similar_queries import same_pages


def trend_names(trends: DataFrame, pairs: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each trend with the names that have keyword tokens: its query and those paired with it."""
    partners = pairs.select(F.col("query_a").alias("query"), F.col("query_b").alias("name")).union(
        pairs.select(F.col("query_b").alias("query"), F.col("query_a").alias("name")))
    own = trends.select("query").distinct().withColumn("name", F.col("query"))
    names = own.union(own.select("query").join(partners, "query"))
    spelt = query_tokens(names.select(F.col("name").alias("query")).distinct(), settings)
    return (trends.join(names, "query").join(spelt.withColumnRenamed("query", "name"), "name")
            .where("n_tokens > 0"))


def named_candidates(named: DataFrame, articles: DataFrame, settings: Settings = DEFAULT_SETTINGS,
                     carry: Sequence[str] = ()) -> DataFrame:
    """Candidates with the best score that any name of the trend has, and that name.

    Each trend brings all its names to the join, so its best name is chosen where a pair is found.  Of names
    with the same tokens only the one that wins a tie is kept.  ``carry`` names columns of the trends or articles.
    """
    of_trends = [c for c in carry if c in named.columns]
    name = F.struct((F.col("name") != F.col("query")).alias("other"), "name")
    trends = (named.groupBy(*TREND_KEY, *of_trends, "tokens").agg(F.min(name).alias("name"))
              .groupBy(*TREND_KEY, *of_trends).agg(F.collect_list(F.struct("name", "tokens")).alias("names"))
              .withColumn("query_tokens", F.array_sort(F.array_distinct(F.flatten("names.tokens")))))
    best = F.array_min(F.transform("names", lambda n: F.struct(
        (-jaccard(n["tokens"], F.col("article_tokens"))).alias("rest"), n["name"].alias("name"))))
    return (pairs_sharing_words(trends, articles, settings, [c for c in carry if c not in of_trends])
            .withColumn("best", best).withColumn("score", -F.col("best.rest"))
            .where(F.col("score") >= settings.candidate_threshold)
            .select(*TREND_KEY, "article_id", "score", F.col("best.name.name").alias("matched_name"), *carry))


def similar_wording(queries: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of queries that have at least half of their keyword tokens in common."""
    words = queries.select("query", F.explode("tokens").alias("page"))
    return same_pages(words, least_similarity=least, least_shared=1).select("query_a", "query_b")


def uncovered_stories(trends: DataFrame, pairs: DataFrame, covered: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per story that nobody covered, named after its largest trend; without ranks.

    ``trends`` are the matchable ones with their last spike day; ``pairs`` the queries that mean the
    same; ``covered`` the trends with an article; ``daily`` the summed impressions of the trends' days.
    Trends of paired queries belong together if their spike periods share a day.
    """
    node = F.struct("trend_onset_date", "query")
    period = trends.select("query", node.alias("node"), F.col("trend_onset_date").alias("first"),
                           F.col("last_spike_date").alias("last"))
    a, b = ({c: f"{c}_{side}" for c in period.columns} for side in "ab")
    links = (pairs.distinct().join(period.withColumnsRenamed(a), "query_a").join(period.withColumnsRenamed(b), "query_b")
             .where("first_a <= last_b AND first_b <= last_a"))
    rows = (trends.withColumn("node", node).join(connected_components(links, "node_a", "node_b"), "node", "left")
            .withColumn("story", F.coalesce("component", "node"))
            .join(covered.select(*TREND_KEY).distinct().withColumn("covered", F.lit(True)), TREND_KEY, "left")
            .join(daily, TREND_KEY))
    lead = F.min(F.struct((-F.col("peak_impressions")).alias("rest"), "trend_onset_date", "query"))
    return (rows.groupBy("story")
            .agg(lead.alias("lead"), F.min("trend_onset_date").alias("first_onset"),
                 F.max("last_spike_date").alias("last_spike_date"), F.array_sort(F.collect_set("query")).alias("queries"),
                 F.sum("impressions").alias("impressions"), F.count("covered").alias("n_covered"))
            .where("n_covered = 0")
            .select(F.col("lead.query").alias("lead_query"), F.col("lead.trend_onset_date").alias("lead_onset"),
                    "first_onset", "last_spike_date", "queries", (-F.col("lead.rest")).alias("peak_impressions"),
                    "impressions"))
