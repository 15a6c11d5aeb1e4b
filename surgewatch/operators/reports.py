"""Reports over one run's gap rows and over the stored gap table (all run days)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.config import DEFAULT_SETTINGS, NO_COVERAGE, Settings
from surgewatch.functions.numeric import gap_hours, hours_since, round_half_even_exact
from surgewatch.operators.ranking import rank_in_order
from surgewatch.session import materialize
from surgewatch.sources.tables import GAP_COLUMNS

TREND_KEY = ["query", "trend_onset_date"]


def _covered(status_col: str = "gap_status"):
    return F.col(status_col).isNotNull() & (F.col(status_col) != NO_COVERAGE)


def gap_status_summary(gap_rows: DataFrame) -> DataFrame:
    """Rows per gap_status, with status_rank 1 for the largest count (ties share a rank).

    The statuses are at most eight, so the ranking window over the aggregate is tiny.
    """
    counts = gap_rows.groupBy("gap_status").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn("status_rank",
                             F.rank().over(Window.orderBy(F.col("n_rows").desc())).cast("int"))


def run_metrics(trends: DataFrame, gap_rows: DataFrame,
                settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row of headline counts; the gap-row counts arrive as scalar subqueries."""
    from surgewatch.functions.text import keyword_tokens
    tokens = F.size(keyword_tokens(F.col("query"), settings.stop_words))
    gap_counts = gap_rows.agg(
        F.count_if(F.col("gap_status") != NO_COVERAGE).alias("matched"),
        F.count_if(F.col("gap_status") == NO_COVERAGE).alias("uncovered"))
    return trends.agg(
        F.count(F.lit(1)).alias("n_trends"),
        F.countDistinct("query").alias("n_trending_queries"),
        F.count_if(tokens == 0).alias("n_tokenless"),
    ).select(
        "n_trends", "n_trending_queries",
        gap_counts.select("matched").scalar().alias("n_matched_pairs"),
        gap_counts.select("uncovered").scalar().alias("n_uncovered"),
        "n_tokenless")


def best_match(history: DataFrame, latest_run_only: bool = False) -> DataFrame:
    """One covering article per trend: highest stored score, then the smallest signed gap
    (earliest article), then the latest calculated_at, then the smallest article_id and section.

    ``row_number() == 1`` plans as a WindowGroupLimit that also runs before the shuffle, so a
    trend listed on many run days does not send all its rows to one task.
    """
    rows = history.where(_covered())
    if latest_run_only:
        rows = rows.where(F.col("run_date") == history.select(F.max("run_date")).scalar())
    w = Window.partitionBy(*TREND_KEY).orderBy(
        F.col("match_score").desc_nulls_last(), F.col("gap_hours").asc_nulls_last(),
        F.col("calculated_at").desc_nulls_last(), F.col("article_id").asc_nulls_last(),
        F.col("primary_section").asc_nulls_last())
    return (rows.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .select(*GAP_COLUMNS, "calculated_at"))


def _uncovered(history: DataFrame) -> DataFrame:
    return history.where(F.col("gap_status") == NO_COVERAGE)


def not_covered_recent(history: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Stored no-coverage rows with onset in the last 14 days, once per stored row, ranked by
    onset then peak impressions, both descending (ties share a rank)."""
    since = settings.today - dt.timedelta(days=settings.not_covered_days)
    rows = (_uncovered(history)
            .where(F.col("trend_onset_date") >= F.lit(since))
            .select("query", "trend_onset_date", "spike_ratio", "peak_impressions",
                    hours_since(F.col("trend_onset_date"), F.lit(settings.as_of_utc))
                    .alias("hours_since_onset"),
                    "calculated_at"))
    return rank_in_order(rows, [F.col("trend_onset_date").desc(),
                                F.col("peak_impressions").desc_nulls_last()], "story_rank")


def hours_since_onset(history: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct uncovered trends with whole hours from onset midnight to the clock."""
    return (_uncovered(history).select(*TREND_KEY).distinct()
            .withColumn("hours_since_onset",
                        hours_since(F.col("trend_onset_date"), F.lit(settings.as_of_utc))))


def ranked_story_gaps(history: DataFrame) -> DataFrame:
    """Uncovered trends as story leads: newest onset first, then largest peak, then query.

    Peak and ratio come from the trend's latest stored row; n_runs counts its run days.
    """
    latest = F.struct(F.col("calculated_at"), F.col("peak_impressions"), F.col("spike_ratio"))
    per_trend = (_uncovered(history)
                 .groupBy(*TREND_KEY)
                 .agg(F.max_by(F.struct("peak_impressions", "spike_ratio"), latest).alias("_l"),
                      F.countDistinct("run_date").cast("int").alias("n_runs"))
                 .select(*TREND_KEY, "_l.peak_impressions", "_l.spike_ratio", "n_runs"))
    return rank_in_order(per_trend, [F.col("trend_onset_date").desc(),
                                     F.col("peak_impressions").desc_nulls_last(), F.col("query").asc()],
                         "story_rank", ties="row_number")


def stored_gap_hours(history: DataFrame) -> DataFrame:
    """Signed publishing gap of each stored match, exact and rounded to 1 place."""
    return (history.where(F.col("publish_date").isNotNull())
            .select("run_date", "query", "trend_onset_date", "article_id",
                    gap_hours(F.col("publish_date"), F.col("trend_onset_date")).alias("gap_exact"))
            .withColumn("gap_rounded", round_half_even_exact(F.col("gap_exact"), 1)))


def coverage_rate_by_week(history: DataFrame) -> DataFrame:
    """Share of stored trends covered in any run, by the Monday of the onset week."""
    trends = (history.groupBy(*TREND_KEY)
              .agg(F.max(_covered().cast("int")).alias("covered")))
    return (trends.groupBy(F.to_date(F.date_trunc("week", "trend_onset_date")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("n_trends"),
                 F.sum("covered").cast("long").alias("n_covered"))
            .withColumn("coverage_rate", F.col("n_covered") / F.col("n_trends")))


def section_coverage_gaps(history: DataFrame) -> DataFrame:
    """Per onset week and section: the share of trends whose best match came from the section,
    beside the share that nobody covered.

    Every section that ever had a best match gets a row in every week; a missing section name is
    one of them.
    """
    best = best_match(history).select(*TREND_KEY, "primary_section", F.lit(True).alias("covered"))
    week = F.to_date(F.date_trunc("week", "trend_onset_date")).alias("week_start")
    counts = materialize(
        history.select(*TREND_KEY).distinct().join(best, TREND_KEY, "left")
        .groupBy(week, "primary_section", F.coalesce("covered", F.lit(False)).alias("covered"))
        .agg(F.count(F.lit(1)).alias("n")), "section-weeks")
    sections = counts.where("covered").select(F.collect_set(F.struct("primary_section"))).scalar()
    own = counts.where("covered").select(F.col("week_start").alias("w"),
                                         F.col("primary_section").alias("s"), "n")
    uncovered = F.sum(F.when(~F.col("covered"), F.col("n")).otherwise(0))
    return (counts.groupBy("week_start")
            .agg(F.sum("n").alias("n_trends"), uncovered.alias("n_uncovered"))
            .withColumn("sections", sections).select("*", F.inline("sections"))
            .join(own, (F.col("week_start") == F.col("w")) & F.col("primary_section").eqNullSafe(F.col("s")),
                  "left")
            .select("week_start", "primary_section", "n_trends",
                    F.coalesce("n", F.lit(0)).cast("long").alias("n_section"), "n_uncovered")
            .withColumn("section_share", F.col("n_section") / F.col("n_trends"))
            .withColumn("uncovered_share", F.col("n_uncovered") / F.col("n_trends")))


def section_response_times(best: DataFrame) -> DataFrame:
    """Per primary section (NULL is its own group): trends, median gap, early and 24 h counts.

    The exact median keeps a map of distinct values; stored gaps have one decimal place within
    the match window, so its size is bounded whatever the row count.
    """
    return best.groupBy("primary_section").agg(
        F.count(F.lit(1)).alias("n_trends"),
        F.median("gap_hours").alias("median_gap_hours"),
        F.count_if(F.col("gap_hours") < 0).alias("n_before_onset"),
        F.count_if((F.col("gap_hours") >= 0) & (F.col("gap_hours") <= 24)).alias("n_within_24h"))


def late_covered_trends(history: DataFrame) -> DataFrame:
    """Trends first listed uncovered and covered by a later run, with the runs waited.

    runs_waited counts the run days in [first uncovered, first covered); the run days form a
    sorted array of at most one entry per calendar day, attached as a scalar subquery.
    """
    run_days = history.select(F.array_sort(F.collect_set("run_date"))).scalar()
    firsts = history.groupBy(*TREND_KEY).agg(
        F.min(F.when(F.col("gap_status") == NO_COVERAGE, F.col("run_date"))).alias("first_uncovered_run"),
        F.min(F.when(_covered(), F.col("run_date"))).alias("first_covered_run"))
    return (firsts
            .where(F.col("first_covered_run") > F.col("first_uncovered_run"))
            .withColumn("_run_days", run_days)
            .withColumn("runs_waited", F.size(F.filter(
                "_run_days", lambda d: (d >= F.col("first_uncovered_run"))
                & (d < F.col("first_covered_run")))).cast("int"))
            .drop("_run_days"))
