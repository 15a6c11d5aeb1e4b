"""Connected components of a graph given as a table of links.

Alternating large-star and small-star steps re-hang every node below the smallest node it can
see, so a chain of n nodes settles in a number of rounds that grows with log n, not with n.  Each
step is an aggregate of the smallest neighbour (combined before the shuffle, however many links a
node has) and a join back to the links; links and labels never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.session import materialize


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("m"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with a link to another; component is its smallest node.

    ``a`` and ``b`` are columns of one orderable type.  Links to itself and links with a null end
    are ignored.
    """
    links = materialize(
        links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where("a != b").distinct(),
        "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.where("b > a").join(_lowest(both), "a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        below = large.join(_lowest(large), "a")
        small = (below.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(below.select("a", F.col("m").alias("b"))).distinct())
        links = materialize(small, "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
