"""Story groups: trends linked through shared matched articles.

Trends and articles form a graph; a story is one of its connected components, however long the
chain of articles between two trends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.operators.components import connected_components

TREND_KEY = ["query", "trend_onset_date"]


def _trend() -> F.Column:
    """A trend as a graph node; nodes sort by onset, then query."""
    return F.struct(F.col("trend_onset_date"), F.col("query"))


def trend_topic_groups(trends: DataFrame, matches: DataFrame) -> DataFrame:
    """(query, trend_onset_date, group_query, group_onset, group_size) for every trend.

    ``trends`` holds the trend keys (the nodes); ``matches`` the (trend key, article_id) pairs.  A
    group is named after its first trend.
    """
    pairs = matches.select(_trend().alias("trend"), "article_id").distinct()
    hubs = pairs.groupBy("article_id").agg(F.min("trend").alias("hub"))
    stories = connected_components(pairs.join(hubs, "article_id"), "trend", "hub")
    labels = (trends.select(*TREND_KEY).distinct().withColumn("node", _trend())
              .join(stories, "node", "left")
              .select(*TREND_KEY, F.coalesce("component", "node").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("group_size"))
    return (labels.join(sizes, "label")
            .select(*TREND_KEY, F.col("label.query").alias("group_query"),
                    F.col("label.trend_onset_date").alias("group_onset"), "group_size"))
