"""Complete groups of words that several trends contain (closed frequent itemsets)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgewatch.session import materialize


def _by_pair(words: DataFrame) -> DataFrame:
    """Each set once for every two of its words, under which sets that share them meet."""
    pairs = F.flatten(F.transform("words", lambda a, i: F.transform(
        F.slice("words", i + 2, F.size("words")), lambda b: F.array(a, b))))
    return words.withColumn("pair", F.explode(pairs))


def _meeting(group: Column, words: Column) -> Column:
    return F.array_sort(F.array_intersect(group, words))


def closed_groups(trends: DataFrame, least_trends: int = 2) -> DataFrame:
    """Word groups with the number of trends that contain them and the span of their onsets.

    A group is complete if it is all that some trends have in common.  So the groups are found by
    intersecting: first the trends' word sets with one another, then every new group with the sets
    again, until nothing new turns up.  Sets are joined on their first two common words, which brings
    each intersection about once, whatever other words they share.
    """
    sets = materialize(
        trends.where(F.size("tokens") >= 2).groupBy(F.col("tokens").alias("words"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("trend_onset_date").alias("first_onset"),
             F.max("trend_onset_date").alias("last_onset")), "word-sets")
    indexed = _by_pair(sets)
    groups = new = sets.select("words")
    while not new.isEmpty():
        met = (_by_pair(new).join(indexed.select("pair", F.col("words").alias("other")), "pair")
               .select("pair", _meeting(F.col("words"), F.col("other")).alias("words"))
               .where(F.slice("words", 1, 2) == F.col("pair")).select("words").distinct())
        new = materialize(met.join(groups, "words", "left_anti"), "word-groups")
        groups = groups.union(new)
    holding = (groups.select(F.col("words").alias("group_words"), F.slice("words", 1, 2).alias("pair"))
               .join(indexed, "pair").where(F.size(F.array_except("group_words", "words")) == 0))
    return (holding.groupBy("group_words")
            .agg(F.sum("n").alias("n_trends"), F.min("first_onset").alias("first_onset"),
                 F.max("last_onset").alias("last_onset"))
            .where(F.col("n_trends") >= least_trends)
            .select(F.array_join("group_words", " ").alias("words"), F.size("group_words").alias("n_words"),
                    "n_trends", "first_onset", "last_onset"))
