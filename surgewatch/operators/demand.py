"""How the demand for a query behaves over its whole series: weekly rhythm and lasting levels.

A series has one value per observed date, zero where the query is absent.  It is held as one array per
query, never longer than the search window has dates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def dense_values(series: DataFrame, axis: Column) -> DataFrame:
    """(query, dates, values): the observed dates and the query's value on each of them."""
    return (series.groupBy("query").agg(F.map_from_entries(F.collect_list(F.struct("date", "impressions"))).alias("known"))
            .withColumn("dates", axis)
            .select("query", "dates", F.transform("dates", lambda d: F.coalesce(F.col("known")[d], F.lit(0)))
                    .alias("values")))


def weekday_forecasts(dense: DataFrame, level_rate: float = 0.1, weekday_rate: float = 0.3) -> DataFrame:
    """(query, date, forecast): the logarithm of 1 + value expected before each date's value is known.

    Exponential smoothing with a level and one term per weekday, both carried along the series.
    """
    start = F.struct(F.log1p(F.element_at("values", 1)).alias("level"),
                     F.array_repeat(F.lit(0.0), 7).alias("weekday"),
                     F.array().cast("array<double>").alias("forecasts"))

    def step(state: Column, day: Column) -> Column:
        place = F.weekday(day["dates"])
        forecast = state["level"] + F.get(state["weekday"], place)
        error = F.log1p(day["values"]) - forecast
        return F.struct((state["level"] + level_rate * error).alias("level"),
                        F.transform(state["weekday"], lambda s, i: F.when(i == place, s + weekday_rate * error)
                                    .otherwise(s)).alias("weekday"),
                        F.concat(state["forecasts"], F.array(forecast)).alias("forecasts"))

    forecasts = F.aggregate(F.arrays_zip("dates", "values"), start, step, lambda state: state["forecasts"])
    return (dense.withColumn("forecasts", forecasts)
            .select("query", F.inline(F.arrays_zip(F.col("dates").alias("date"), F.col("forecasts").alias("forecast")))))


def weekday_adjusted_spikes(spikes: DataFrame, forecasts: DataFrame, min_ratio: float = 3.0) -> DataFrame:
    """Spike days compared with what the query's weekly rhythm led one to expect."""
    adjusted = (1 + F.col("impressions")) / F.exp("forecast")
    return (spikes.join(forecasts, ["query", "date"])
            .select("query", "date", "impressions", "spike_ratio", adjusted.alias("adjusted_ratio"),
                    (adjusted >= min_ratio).alias("remains")))


def best_cut(values: np.ndarray, shortest: int) -> tuple[int, float, float]:
    """Where to cut a series so that its values lie closest to the medians of both parts.

    Returns the first place of the later part and both medians; the earliest cut on ties.
    """
    cuts = []
    for cut in range(shortest, len(values) - shortest + 1):
        old, new = np.median(values[:cut]), np.median(values[cut:])
        cuts.append((np.abs(values[:cut] - old).sum() + np.abs(values[cut:] - new).sum(), cut, old, new))
    return min(cuts)[1:]


def lasting_changes(dense: DataFrame, shortest: int = 14, least_level: int = 50, factor: int = 3) -> DataFrame:
    """The date on which each query's demand changed its level, with both levels.

    Only series with ``least_level`` on at least half of ``shortest`` dates can have such a level, so
    the others are dropped before any cut is tried.
    """
    shape = T.StructType([T.StructField("cut", T.IntegerType()), T.StructField("old_level", T.DoubleType()),
                          T.StructField("new_level", T.DoubleType())])

    @F.arrow_udf(shape)
    def cut(rows: pa.Array) -> pa.Array:
        found = [best_cut(np.array(row, float), shortest) for row in rows.to_pylist()]
        return pa.array([dict(zip(shape.names, f)) for f in found],
                        pa.struct([("cut", pa.int32()), ("old_level", pa.float64()), ("new_level", pa.float64())]))

    busy = dense.where((F.size("values") >= 2 * shortest)
                       & (F.size(F.filter("values", lambda v: v >= least_level)) >= (shortest + 1) // 2))
    old, new = F.col("c.old_level"), F.col("c.new_level")
    return (busy.withColumn("c", cut("values"))
            .where(F.greatest(old, new) >= least_level)
            .select("query", F.get("dates", F.col("c.cut")).alias("change_date"), old, new,
                    F.when(new >= factor * old, "up").when(old >= factor * new, "down").otherwise("none")
                    .alias("direction")))
