"""How long trends wait for an article, and how many wait at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.config import NO_COVERAGE
from surgewatch.functions.numeric import gap_hours
from surgewatch.operators.matching import TREND_KEY
from surgewatch.operators.ranking import running_sum


def time_until_coverage(history: DataFrame, longest: int = 336) -> DataFrame:
    """Share of trends still without an article after each number of hours (Kaplan-Meier estimate).

    Trends still waiting count for as long as they were seen to wait.  There are at most
    ``longest`` + 1 or so different waits, so the steps of the curve fit in one window.
    """
    open_row = F.col("gap_status") == NO_COVERAGE
    so_far = gap_hours(F.col("calculated_at"), F.col("trend_onset_date"))
    waits = (history.where(open_row | F.col("gap_hours").isNotNull()).groupBy(*TREND_KEY)
             .agg(F.min(F.when(~open_row, F.col("gap_hours"))).alias("covered_after"), F.max(so_far).alias("so_far"))
             .select(F.col("covered_after").isNotNull().alias("covered"),
                     F.greatest(F.lit(0), F.floor(F.coalesce("covered_after", F.least("so_far", F.lit(longest)))))
                     .cast("int").alias("wait_hours")))
    steps = waits.groupBy("wait_hours").agg(F.count(F.lit(1)).alias("n"), F.count_if("covered").alias("n_covered"))
    longer = Window.orderBy(F.col("wait_hours").desc())
    shorter = Window.orderBy("wait_hours")
    return (steps.withColumn("n_waiting", F.sum("n").over(longer)).where("n_covered > 0")
            .withColumn("share_waiting", F.product(1 - F.col("n_covered") / F.col("n_waiting")).over(shorter))
            .select("wait_hours", "n_waiting", "n_covered", "share_waiting"))


def open_at_once(episodes: DataFrame, rows: DataFrame) -> DataFrame:
    """Number of trends waiting for an article after each instant at which one opens or closes.

    ``episodes`` gives each trend's last spike day, ``rows`` the gap rows of its run.  Starts and ends
    are swept in order of time instead of comparing trends with one another.
    """
    first = rows.groupBy(*TREND_KEY).agg(F.min("publish_date").alias("first_article"))
    opens = F.col("trend_onset_date").cast("timestamp")
    closes = F.least("first_article", F.date_add("last_spike_date", 1).cast("timestamp"))
    waits = (first.join(episodes, TREND_KEY).select(opens.alias("opens"), closes.alias("closes"))
             .where("closes > opens"))
    events = waits.select(F.explode(F.array(
        F.struct(F.col("opens").alias("at_time"), F.lit(1).alias("step")),
        F.struct(F.col("closes").alias("at_time"), F.lit(-1).alias("step")))).alias("e")).select("e.*")
    instants = events.groupBy("at_time").agg(F.count_if(F.col("step") > 0).alias("n_opened"),
                                             F.count_if(F.col("step") < 0).alias("n_closed"))
    return running_sum(instants, F.col("at_time"), F.col("n_opened") - F.col("n_closed"), "n_open")
