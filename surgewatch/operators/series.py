"""Daily search series and spike detection.

Two notions of time meet here.  The *baseline* counts observed dates: the dates on which any
query has a row, so a date missing for everyone is skipped and 14 baseline dates may span more
than 14 days.  *Runs* count calendar days, so a missing date splits a run.

The detection path never materialises the dense query x date grid.  A query absent on an
observed date counts as 0, and a zero cannot pass a positive impression floor, so the trailing
mean is a sum over the query's present rows within the 14 preceding date indexes divided by the
number of preceding dates.  The date axis itself is a sorted array of at most a few hundred
dates (the calendar span of the search window), attached to every row by a scalar subquery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.config import DEFAULT_SETTINGS, Settings
from surgewatch.functions.numeric import round_half_even_exact, safe_ratio


def daily_query_rollup(facts: DataFrame) -> DataFrame:
    """Sum clicks and impressions per date and lower-cased (untrimmed) query.

    Pages and case variants merge; repeated rows count each time; all-NULL groups give NULL.
    The hash aggregate combines map-side, so a hot query costs one row per task in the shuffle.
    """
    return (facts
            .groupBy("date", F.lower("query").alias("query"))
            .agg(F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions")))


def search_window(facts: DataFrame, today: dt.date, lookback_days: int) -> DataFrame:
    """Facts dated on or after ``today - lookback_days``; no upper bound.  Pushed to the scan."""
    return facts.where(F.col("date") >= F.lit(today - dt.timedelta(days=lookback_days)))


def daily_series(facts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """(date, query, impressions) of the search window; pairs whose impressions are all NULL
    are dropped before the date axis is formed."""
    window = search_window(facts, settings.today, settings.search_lookback_days)
    return (window
            .groupBy("date", F.lower("query").alias("query"))
            .agg(F.sum("impressions").alias("impressions"))
            .where(F.col("impressions").isNotNull()))


def observed_dates(series: DataFrame) -> Column:
    """Scalar subquery: the sorted array of dates present in the series."""
    return series.select(F.array_sort(F.collect_set("date"))).scalar()


def fact_date_axis(facts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """The same axis read from the facts: a (date, query) pair has a non-NULL sum exactly
    when one of its rows has non-NULL impressions, so the axis is the dates of the window with
    such a row.  A two-column scan with a tiny partial aggregate, instead of a second roll-up.
    """
    window = search_window(facts, settings.today, settings.search_lookback_days)
    return (window.where(F.col("impressions").isNotNull())
            .select(F.array_sort(F.collect_set("date"))).scalar())


def with_date_index(series: DataFrame) -> DataFrame:
    """Add ``n``, the 0-based position of each row's date on the observed-date axis."""
    return series.withColumn("n", F.array_position(observed_dates(series), F.col("date")) - 1)


def densify_series(series: DataFrame) -> DataFrame:
    """Every query on every observed date, 0 where the query had no row.

    Each distinct query explodes the (bounded) date axis; the sparse values are joined back on
    (query, date).  The output is the full query x date product by definition.
    """
    axis = observed_dates(series)
    grid = series.select("query").distinct().select("query", F.explode(axis).alias("date"))
    return (grid.join(series.select("query", "date", "impressions"), ["query", "date"], "left")
            .select("query", "date", F.coalesce("impressions", F.lit(0)).cast("long")
                    .alias("impressions")))


def _baseline_columns(indexed: DataFrame, settings: Settings) -> DataFrame:
    k = settings.baseline_dates
    w = Window.partitionBy("query").orderBy("n").rangeBetween(-k, -1)
    prior = F.least(F.col("n"), F.lit(k))
    total = F.coalesce(F.sum("impressions").over(w), F.lit(0))
    return (indexed
            .withColumn("prior_dates", prior.cast("int"))
            .withColumn("baseline", F.when(prior >= settings.min_history_dates,
                                           total / prior)))


def trailing_baseline(series: DataFrame, settings: Settings = DEFAULT_SETTINGS,
                      dense: bool = False, axis: Column | None = None) -> DataFrame:
    """Baseline of each row: mean of the query's values on the up to 14 preceding observed
    dates (0 where absent), the current date excluded; NULL with fewer than 3 such dates.

    With ``dense`` every query gets a row on every observed date; otherwise only the rows
    present in ``series`` are returned, which is all that spike detection needs.
    """
    axis = observed_dates(series) if axis is None else axis
    rows = densify_series(series) if dense else series
    indexed = rows.withColumn("n", F.array_position(axis, F.col("date")) - 1)
    return (_baseline_columns(indexed, settings)
            .select("query", "date", "impressions", "prior_dates", "baseline"))


def spike_metrics(series: DataFrame, settings: Settings = DEFAULT_SETTINGS,
                  dense: bool = False, axis: Column | None = None) -> DataFrame:
    """Impressions, baseline, ratio and the spike flag per query-day.

    ratio = impressions / baseline, NULL when the baseline is NULL or 0, so a brand-new query
    cannot spike on its first day.  A spike day has ratio >= 3.0 and impressions >= 50.
    """
    base = trailing_baseline(series, settings, dense=dense, axis=axis)
    ratio = safe_ratio(F.col("impressions"), F.col("baseline"))
    return (base
            .withColumn("spike_ratio", ratio)
            .withColumn("is_spike", F.coalesce(
                (F.col("spike_ratio") >= settings.min_spike_ratio)
                & (F.col("impressions") >= settings.min_impressions), F.lit(False))))


def spike_days(series: DataFrame, settings: Settings = DEFAULT_SETTINGS,
               axis: Column | None = None) -> DataFrame:
    """Query-days with baseline > 0, impressions >= floor and ratio >= threshold."""
    return (spike_metrics(series, settings, axis=axis)
            .where("is_spike")
            .select("query", "date", "impressions", "baseline", "spike_ratio"))


def consecutive_runs(spikes: DataFrame) -> DataFrame:
    """Group each query's spike days into runs of adjacent calendar days.

    Within one query, date minus its row number is constant exactly along a run of
    consecutive dates, so it names the run.  The window partitions by query over spike days
    only (at most one row per query and date).
    """
    w = Window.partitionBy("query").orderBy("date")
    keyed = spikes.withColumn("run_key", F.date_sub(F.col("date"), F.row_number().over(w)))
    run = Window.partitionBy("query", "run_key")
    return (keyed
            .withColumn("run_start", F.min("date").over(run))
            .withColumn("run_days", F.count(F.lit(1)).over(run).cast("int"))
            .withColumn("day_in_run", (F.datediff("date", "run_start") + 1).cast("int")))


def trend_episodes(spikes: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per run of at least ``min_run_days`` spike days: onset, end, length and peaks.

    Peak impressions and peak ratio are independent maxima; the ratio is rounded to 2 places
    as Python rounds.  A run still open on the last observed date counts.
    """
    w = Window.partitionBy("query").orderBy("date")
    keyed = spikes.withColumn("run_key", F.date_sub(F.col("date"), F.row_number().over(w)))
    return (keyed
            .groupBy("query", "run_key")
            .agg(F.min("date").alias("trend_onset_date"),
                 F.max("date").alias("last_spike_date"),
                 F.count(F.lit(1)).cast("int").alias("run_days"),
                 F.max("impressions").alias("peak_impressions"),
                 F.max("spike_ratio").alias("max_ratio"))
            .where(F.col("run_days") >= settings.min_run_days)
            .select("query", "trend_onset_date", "last_spike_date", "run_days",
                    "peak_impressions",
                    round_half_even_exact(F.col("max_ratio"), 2).alias("spike_ratio")))


def detect_trends(facts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Search facts -> trends (query, trend_onset_date, peak_impressions, spike_ratio)."""
    spikes = spike_days(daily_series(facts, settings), settings,
                        axis=fact_date_axis(facts, settings))
    episodes = trend_episodes(spikes, settings)
    return episodes.select("query", "trend_onset_date", "peak_impressions", "spike_ratio")


def trends_from_series(series: DataFrame, settings: Settings, axis: Column) -> DataFrame:
    """Trends of the queries in ``series`` (date, lower-cased query, summed impressions) against
    a given observed-date axis.

    A query's trends depend only on its own values and on the axis, so a subset of queries can be
    re-evaluated alone as long as the axis is the full one.
    """
    episodes = trend_episodes(spike_days(series, settings, axis=axis), settings)
    return episodes.select("query", "trend_onset_date", "peak_impressions", "spike_ratio")
