"""Seeding daily facts from the console exports, and planting uplift to back-test detection.

Period totals are spread evenly over the chart's dates: daily impressions are
max(1, round(total / n)) and clicks max(0, round(total / n)), rounding half to even, so the
totals are not preserved exactly.  The calendar is a few hundred dates at most; it is attached
to every totals row as a sorted array (a scalar subquery) and exploded, rather than joined.

Uplift multiplies the clicks and impressions of the top-N export queries on the last few
calendar dates.  It fabricates trends on purpose, so it is only for back-testing detection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.config import DEFAULT_SETTINGS, Settings
from surgewatch.functions.numeric import round_half_even_exact


def exclude_brand_terms(totals: DataFrame, brand_terms: DataFrame) -> DataFrame:
    """Drop totals rows whose query equals a brand term exactly (terms used as stored)."""
    terms = brand_terms.select(F.col("term").alias("query")).where(F.col("query").isNotNull())
    return totals.join(terms.distinct(), "query", "left_anti")


def top_queries(totals: DataFrame, n: int) -> DataFrame:
    """Distinct names among the n rows with most impressions, ties by query (byte order)."""
    return (totals.orderBy(F.col("impressions").desc(), F.col("query").asc()).limit(n)
            .select("query").distinct())


def calendar_bounds(dates: DataFrame, uplift_days: int = 3) -> DataFrame:
    """First and last date, row count, and the uplift start (the n-th latest date)."""
    return dates.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.array_sort(F.collect_list("date")).alias("_sorted"),
    ).select("first_date", "last_date", "n_days",
             F.when(F.size("_sorted") >= uplift_days,
                    F.element_at("_sorted", -uplift_days)).alias("uplift_start"))


def spread_totals_daily(totals: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per totals row and calendar date with the evenly spread counts."""
    calendar = dates.select(F.array_sort(F.collect_list("date"))).scalar()
    n = F.size(F.col("_calendar"))
    spread = (totals.withColumn("_calendar", calendar)
              .select("query", "clicks", "impressions", "position", "_calendar",
                      F.explode("_calendar").alias("date")))
    return spread.select(
        "date", "query",
        F.greatest(F.lit(0), F.bround(F.col("clicks") / n, 0).cast("long")).alias("clicks"),
        F.greatest(F.lit(1), F.bround(F.col("impressions") / n, 0).cast("long")).alias("impressions"),
        "position")


def inject_uplift(daily: DataFrame, names: DataFrame, dates: DataFrame,
                  factor: int, days: int) -> DataFrame:
    """Multiply clicks and impressions by ``factor`` for the named queries from the
    ``days``-th latest calendar date on; ``uplifted`` marks the changed rows.

    ``names`` is the top-N set, at most N rows, so it is broadcast.
    """
    start = calendar_bounds(dates, days).select("uplift_start").scalar()
    flagged = (daily.join(F.broadcast(names.select("query").distinct()
                                      .withColumn("_top", F.lit(True))), "query", "left")
               .withColumn("uplifted", F.coalesce(F.col("_top"), F.lit(False))
                           & F.coalesce(F.col("date") >= start, F.lit(False))))
    return (flagged
            .withColumn("clicks", F.when(F.col("uplifted"), F.col("clicks") * factor)
                        .otherwise(F.col("clicks")))
            .withColumn("impressions", F.when(F.col("uplifted"), F.col("impressions") * factor)
                        .otherwise(F.col("impressions")))
            .drop("_top"))


def seed_rows(totals: DataFrame, dates: DataFrame, brand_terms: DataFrame,
              settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Daily fact rows built from the exports (eight fact columns)."""
    kept = exclude_brand_terms(totals, brand_terms)
    daily = spread_totals_daily(kept, dates)
    if settings.uplift:
        daily = inject_uplift(daily, top_queries(kept, settings.uplift_top_n), dates,
                              settings.uplift_factor, settings.uplift_days)
    rate = round_half_even_exact(F.col("clicks") / F.col("impressions"), 4)
    return daily.select(
        "date", "query", F.lit(settings.export_page).alias("page"), "clicks", "impressions",
        rate.alias("ctr"), F.coalesce(F.col("position"), F.lit(0.0)).alias("position"),
        F.lit(settings.as_of_utc).cast("timestamp").alias("ingested_at"))
