"""Coverage runs of many past days at once, each on what was known on its morning.

The facts are summed once, per day, query and the first run that knew them.  Only queries that ever reach
the noise floor are then laid out per run; (run date, query) takes the place of the query in detection.  A
trend that several runs find is matched to articles once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.config import Settings
from surgewatch.operators import articles as art
from surgewatch.operators import matching, series
from surgewatch.session import materialize

#: Hour of the day, UTC, at which a run starts.
RUN_HOUR = 6


def run_clock(run_date: Column) -> Column:
    """The instant at which the run of a date starts."""
    return run_date.cast("timestamp") + F.make_dt_interval(hours=F.lit(RUN_HOUR))


def _first_run_after(instant: Column) -> Column:
    """Date of the first run that starts at ``instant`` or later."""
    just_before = F.make_dt_interval(hours=F.lit(RUN_HOUR), secs=F.lit(0.000001))
    return F.date_add(F.to_date(instant - just_before), 1)


def known_totals(facts: DataFrame, first_run: dt.date, last_run: dt.date, settings: Settings) -> DataFrame:
    """Impressions per date, lower-cased query and the first run that knew them (``known_from``).

    ``at_most`` is a bound of what any run can have summed.
    """
    known_from = F.greatest(F.lit(first_run), _first_run_after(F.col("ingested_at")))
    return (series.search_window(facts, first_run, settings.search_lookback_days)
            .groupBy("date", F.lower("query").alias("query"), known_from.alias("known_from"))
            .agg(F.sum("impressions").alias("impressions"),
                 F.sum(F.greatest("impressions", F.lit(0))).alias("at_most"))
            .where((F.col("known_from") <= F.lit(last_run)) & F.col("impressions").isNotNull()))


def _per_run(rows: DataFrame, known_to: Column, settings: Settings) -> DataFrame:
    """Each row once for every run from ``known_from`` to ``known_to`` that had its date in the search window."""
    until = F.least(known_to, F.date_add("date", settings.search_lookback_days))
    return (rows.withColumn("until", until).where("known_from <= until")
            .withColumn("run_date", F.explode(F.sequence("known_from", "until"))))


def trends_per_run(totals: DataFrame, last_run: dt.date, settings: Settings) -> DataFrame:
    """The trends that each run detects, with its ``run_date``."""
    loud = (totals.groupBy("date", "query").agg(F.sum("at_most").alias("at_most"))
            .where(F.col("at_most") >= settings.min_impressions)
            .groupBy("query").count().where(F.col("count") >= settings.min_run_days).select("query"))
    # A sum holds until the run that knew more rows of the same day and query.
    loads = Window.partitionBy("date", "query").orderBy("known_from")
    sums = (totals.join(loud, "query", "left_semi")
            .withColumn("impressions", F.sum("impressions").over(loads))
            .withColumn("known_to", F.coalesce(F.date_sub(F.lead("known_from").over(loads), 1), F.lit(last_run))))
    daily = _per_run(sums, F.col("known_to"), settings).select(
        "date", F.struct("run_date", "query").alias("query"), "impressions")
    dates = (_per_run(totals.select("date", "known_from").distinct(), F.lit(last_run), settings)
             .groupBy("run_date").agg(F.array_sort(F.collect_set("date")).alias("dates")))
    axes = dates.select(F.map_from_entries(F.collect_list(F.struct("run_date", "dates")))).scalar()
    return (series.trends_from_series(daily, settings, axes[F.col("query.run_date")])
            .select("query.*", "trend_onset_date", "peak_impressions", "spike_ratio"))


def coverage_per_run(trends: DataFrame, articles: DataFrame, first_run: dt.date, last_run: dt.date,
                     settings: Settings) -> DataFrame:
    """Gap rows of every run, with ``run_date`` and ``calculated_at``: its trends matched to the articles
    published by then."""
    oldest = settings.with_(as_of=settings.midnight(first_run))
    eligible = art.eligible_articles(art.article_scan(articles, oldest), settings)
    distinct = matching.matchable_trends(trends.select(*matching.TREND_KEY).distinct(), settings)
    matches = matching.jaccard_only_matches(
        matching.similarity_candidates(distinct, eligible, settings,
                                       threshold=max(settings.candidate_threshold, settings.fallback_threshold)), settings)
    published = F.col("display_date")
    run_query = F.struct("run_date", "query").alias("query")
    known = (trends.select("run_date", *matching.TREND_KEY).join(matches, matching.TREND_KEY)
             .where((published <= run_clock(F.col("run_date")))
                    & (published >= F.date_sub("run_date", settings.article_lookback_days).cast("timestamp")))
             .select(run_query, "trend_onset_date", "article_id", "score"))
    keyed = matching.matchable_trends(trends, settings).withColumn("query", run_query)
    return (matching.gap_rows(keyed, known, eligible)
            .withColumn("run_date", F.col("query.run_date")).withColumn("query", F.col("query.query"))
            .withColumn("calculated_at", run_clock(F.col("run_date"))))


def replayed_runs(facts: DataFrame, articles: DataFrame, first_run: dt.date, last_run: dt.date,
                  settings: Settings) -> DataFrame:
    """Gap rows of the runs of all days from ``first_run`` to ``last_run``."""
    totals = materialize(known_totals(facts, first_run, last_run, settings), "known-totals")
    trends = materialize(trends_per_run(totals, last_run, settings), "run-trends")
    return coverage_per_run(trends, articles, first_run, last_run, settings)
