"""What trends brought, or would have brought: page traffic of covering articles, how long demand
lasted, clicks missed by uncovered trends, and sudden queries without a baseline.

Facts are always joined to the few days of the trends before they are summed, so only rows of
trending queries, or of covering articles' pages, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.config import DEFAULT_SETTINGS, NO_COVERAGE, Settings
from surgewatch.operators import series
from surgewatch.session import materialize

TREND_KEY = ["query", "trend_onset_date"]


def page_article(page: Column) -> Column:
    """Lower-cased article id in a story page's address; empty or NULL if it names none."""
    return F.regexp_extract(F.lower(page), "/story/([^/?#]*)", 1)


def _trend_days(episodes: DataFrame) -> DataFrame:
    return episodes.withColumn(
        "date", F.explode(F.sequence("trend_onset_date", "last_spike_date"))).drop("last_spike_date")


def _total(column: Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("long")


def article_traffic(facts: DataFrame, episodes: DataFrame, gap_rows: DataFrame) -> DataFrame:
    """Search traffic of each covering article's own page while its trend lasted.

    ``trend_*`` counts only searches for the trend's query, ``all_*`` every search.  An article
    without traffic has zeros.
    """
    covering = (gap_rows.where(F.col("gap_status") != NO_COVERAGE)
                .select(*TREND_KEY, "article_id").distinct())
    days = _trend_days(covering.join(episodes.select(*TREND_KEY, "last_spike_date"), TREND_KEY))
    visits = facts.select("date", F.lower("query").alias("searched"), "impressions", "clicks",
                          page_article(F.col("page")).alias("article")).where("article <> ''")
    own = F.col("searched") == F.col("query")
    sums = (visits.join(days.withColumn("article", F.lower("article_id")), ["date", "article"])
            .groupBy(*TREND_KEY, "article_id")
            .agg(_total(F.when(own, F.col("impressions"))).alias("trend_impressions"),
                 _total(F.when(own, F.col("clicks"))).alias("trend_clicks"),
                 _total(F.col("impressions")).alias("all_impressions"),
                 _total(F.col("clicks")).alias("all_clicks")))
    return covering.join(sums, [*TREND_KEY, "article_id"], "left").fillna(0)


def missed_clicks(facts: DataFrame, episodes: DataFrame, gap_rows: DataFrame) -> DataFrame:
    """Clicks each uncovered trend would have had at the click rate of all covered trends."""
    status = gap_rows.select(*TREND_KEY, (F.col("gap_status") != NO_COVERAGE).alias("covered")).distinct()
    days = _trend_days(episodes.select(*TREND_KEY, "last_spike_date"))
    searches = facts.select("date", F.lower("query").alias("query"), "impressions", "clicks")
    sums = (searches.join(days, ["date", "query"]).groupBy(*TREND_KEY)
            .agg(_total(F.col("impressions")).alias("impressions"),
                 _total(F.col("clicks")).alias("clicks")))
    traffic = materialize(sums.join(status, TREND_KEY), "trend-traffic")
    rate = traffic.where("covered").select(
        F.try_divide(F.sum("clicks"), F.sum("impressions")).cast("double")).scalar()
    return (traffic.where("NOT covered").select(*TREND_KEY, "impressions", "clicks",
                                                rate.alias("covered_ctr"))
            .withColumn("expected_clicks", F.col("impressions") * F.col("covered_ctr")))


def trend_decay(daily: DataFrame, axis: Column, spikes: DataFrame, episodes: DataFrame,
                gap_rows: DataFrame) -> DataFrame:
    """When each trend fell back under twice its baseline, and the searches still made from its
    first article until then.

    A trend's later values form one map with at most an entry per date of the search window.
    """
    onset = spikes.select("query", F.col("date").alias("trend_onset_date"), "baseline")
    trends = episodes.select(*TREND_KEY, "last_spike_date").join(onset, TREND_KEY)
    later = (daily.join(trends.select(*TREND_KEY), "query")
             .where(F.col("date") >= F.col("trend_onset_date")).groupBy(*TREND_KEY)
             .agg(F.map_from_entries(F.collect_list(F.struct("date", "impressions"))).alias("values")))
    first = gap_rows.groupBy(*TREND_KEY).agg(F.min("publish_date").alias("first_publish_date"))

    def value(day: Column) -> Column:
        return F.coalesce(F.col("values")[day], F.lit(0)).cast("long")

    quiet = F.filter("dates", lambda d: (d > F.col("last_spike_date"))
                     & (value(d) < 2 * F.col("baseline")))
    published = F.date_from_unix_date(
        F.floor(F.unix_seconds("first_publish_date") / 86_400).cast("int"))
    heard = F.filter("dates", lambda d: (d >= F.col("trend_onset_date")) & (d >= published)
                     & (F.col("decay_date").isNull() | (d < F.col("decay_date"))))
    return (trends.join(later, TREND_KEY).join(first, TREND_KEY, "left")
            .withColumn("dates", axis)
            .withColumn("decay_date", F.array_min(quiet))
            .select(*TREND_KEY, "baseline", "decay_date",
                    F.datediff("decay_date", "trend_onset_date").alias("days_to_decay"),
                    "first_publish_date",
                    F.when(F.col("first_publish_date").isNotNull(),
                           F.aggregate(heard, F.lit(0).cast("long"), lambda n, d: n + value(d)))
                    .alias("audience_impressions")))


def breakout_queries(daily: DataFrame, axis: Column, trends: DataFrame,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Query-days over the noise floor after silence on all baseline dates.

    Their baseline is zero, so detection can't call them spikes; ``became_trend`` tells whether a
    trend of the query began on the next day.
    """
    before = Window.partitionBy("query").orderBy("n").rangeBetween(-settings.baseline_dates, -1)
    leaps = (daily.withColumn("n", F.array_position(axis, F.col("date")) - 1)
             .withColumn("heard", F.count_if(F.col("impressions") != 0).over(before))
             .where((F.col("heard") == 0) & (F.col("n") >= settings.min_history_dates)
                    & (F.col("impressions") >= settings.min_impressions)))
    onsets = trends.select("query", F.date_sub("trend_onset_date", 1).alias("date"),
                           F.lit(True).alias("trended")).distinct()
    return leaps.join(onsets, ["query", "date"], "left").select(
        "query", "date", "impressions", F.coalesce("trended", F.lit(False)).alias("became_trend"))


def recent_facts(facts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Facts of the search window, which holds every day of every trend."""
    return series.search_window(facts, settings.today, settings.search_lookback_days)
