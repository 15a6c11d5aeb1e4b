"""Search positions of trending queries around the publication of matching articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_positions(facts: DataFrame) -> DataFrame:
    """(query, date, position): mean position of each lower-cased query and day, by impressions.

    Unknown positions (under 1 or NULL) and rows without impressions don't count.
    """
    weight = F.sum("impressions")
    return (facts.where((F.col("position") >= 1) & (F.col("impressions") > 0))
            .groupBy(F.lower("query").alias("query"), "date")
            .agg((F.sum(F.col("position") * F.col("impressions")) / weight).alias("position")))


def around_publication(matches: DataFrame, facts: DataFrame) -> DataFrame:
    """The last known position before the day of publication and the first one after it (an as-of join).

    Only the facts of matched queries are read on; each of these queries carries its known days as one
    sorted array, at most one entry per calendar day, in which every match looks up its neighbours.
    """
    wanted = matches.select("query").distinct()
    known = (daily_positions(facts.withColumn("query", F.lower("query")).join(wanted, "query", "left_semi"))
             .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("date", "position"))).alias("days")))
    day = F.to_date("publish_date")
    after = F.get(F.filter("days", lambda d: d["date"] > day), F.lit(0))
    return (matches.join(known, "query", "left")
            .withColumns({"before": F.try_element_at(F.filter("days", lambda d: d["date"] < day), F.lit(-1)),
                          "after": after})
            .select("query", "trend_onset_date", "article_id", "publish_date",
                    F.col("before.date").alias("date_before"), F.col("before.position").alias("position_before"),
                    F.col("after.date").alias("date_after"), F.col("after.position").alias("position_after")))
