"""Global ranks without a single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row into one task.  Here the rows are
range-partitioned by the full order, so that each partition holds a contiguous part of it and equal
keys share one.  A row's rank is its rank inside its partition plus the rows of the partitions
before; only the partitions' sizes meet in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.session import materialize


def rank_in_order(df: DataFrame, order: list[Column], name: str, ties: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``ties`` is ``"rank"`` (equal keys share a rank and the next rank skips) or
    ``"row_number"`` (no shared ranks; ``order`` must then break every tie).
    """
    parts = materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()),
                        "ranked")
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    position = F.rank() if ties == "rank" else F.row_number()
    within = position.over(Window.partitionBy("_part").orderBy(*order))
    return (parts.join(F.broadcast(before), "_part")
            .withColumn(name, (F.col("_before") + within).cast("int")).drop("_before", "_part"))


def running_sum(df: DataFrame, order: Column, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to each one, in ``order`` (without ties)."""
    parts = materialize(df.repartitionByRange(order).withColumn("_part", F.spark_partition_id()), "running-sum")
    totals = parts.groupBy("_part").agg(F.sum(value).alias("_n"))
    before = totals.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    within = F.sum(value).over(Window.partitionBy("_part").orderBy(order))
    return (parts.join(F.broadcast(before), "_part")
            .withColumn(name, F.col("_before") + within).drop("_before", "_part"))
