"""Queries on demand over time and on similar queries, with results worked out by hand.  The newsroom,
its searches and articles are made up here."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from surgewatch.operators import demand, nicknames, similar_queries, waiting, word_groups
from surgewatch.plans import coverage, detection, loads, patterns
from surgewatch.plans import similar_queries as plans
from surgewatch.sources.tables import ARTICLE_SCHEMA, GAP_SCHEMA, SEARCH_FACT_SCHEMA
from tests.helpers import day, facts_from_series

UTC = dt.timezone.utc
NOW = dt.datetime(2025, 1, 3, 6, tzinfo=UTC)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_misspellings_are_counted_with_the_right_spelling(spark):
    long = "what time does the lighthouse open"
    totals = {"harbor valley": 1000, "harbro valley": 10, "habor valley": 200, "storm": 100, "strom": 5, "café news": 100,
              "cafe news": 1, "route 66": 500, "route 67": 5, long: 900, "hwat time does the lighthouse opne": 2,
              "what time does the lihgthouse open": 3, "wath tiem does teh lighthouse open": 1, "new": 900, "nwe": 1}
    got = similar_queries.misspelt(spark.createDataFrame([*totals.items()], "query string, impressions long"))
    assert rows(got) == sorted([
        ("harbro valley", "harbor valley", 1, 10, 1000), ("strom", "storm", 1, 5, 100), ("cafe news", "café news", 1, 1, 100),
        ("hwat time does the lighthouse opne", long, 2, 2, 900), ("what time does the lihgthouse open", long, 1, 3, 900)], key=repr)


def test_swapped_characters_may_be_edited_again():
    assert similar_queries.edit_distance("ca", "abc") == 2
    assert similar_queries.edit_distance("storm", "strom") == 1 and similar_queries.edit_distance("", "abc") == 3


def test_texts_within_two_edits_share_a_key():
    rng = random.Random(6)
    for _ in range(3_000):
        text = "".join(rng.choice("abc ") for _ in range(rng.randint(9, 32)))
        other = text
        for _ in range(2):
            i, new = rng.randrange(len(other) - 1), rng.choice("abc ")
            other = rng.choice([other[:i] + other[i + 1:], other[:i] + new + other[i:], other[:i] + new + other[i + 1:],
                                other[:i] + other[i + 1] + other[i] + other[i + 2:]])
        assert similar_queries.spelling_keys(text) & similar_queries.spelling_keys(other), (text, other)


def test_long_texts_share_keys_only_if_they_are_close():
    ask = similar_queries.spelling_keys
    assert not ask("what time does the pageant in halwell") & ask("what time does the shelter in halwell")
    rng = random.Random(7)
    towns = ["".join(rng.choice("abcdef") for _ in range(rng.randint(4, 9))) for _ in range(2_000)]
    for n in (8, 19, 20, 21, 22, 50):
        one, other = (f"what time does the {' '.join(rng.choices(towns, k=n))} tonight" for _ in range(2))
        for i in range(1, len(one) - 9, 7):
            assert ask(one) & ask(one[:i] + one[i + 1] + one[i] + one[i + 2:i + 8] + one[i + 9:])
        assert n < 20 or not ask(one) & ask(other)


def test_weekly_rhythm_is_followed_value_by_value(spark):
    values = [400 if n % 7 == 2 else 5 + n for n in range(40)]
    dates = [day(n + 1) for n in range(40)]
    dense = spark.createDataFrame([("game", dates, values)], "query string, dates array<date>, values array<long>")
    level, weekday, want = math.log1p(values[0]), [0.0] * 7, {}
    for date, value in zip(dates, values):
        forecast = level + weekday[date.weekday()]
        error = math.log1p(value) - forecast
        level, weekday[date.weekday()] = level + 0.1 * error, weekday[date.weekday()] + 0.3 * error
        want[date] = forecast
    got = {r.date: r.forecast for r in demand.weekday_forecasts(dense).collect()}
    assert got == pytest.approx(want)


def test_demand_that_stays_is_told_from_a_burst(spark):
    series = {"moved": [10] * 14 + [100] * 16, "burst": [60] * 12 + [900] * 5 + [60] * 13, "gone": [90] * 15 + [0] * 15,
              "small": [10] * 30}
    dates = [day(n + 1) for n in range(30)]
    dense = spark.createDataFrame([(q, dates, v) for q, v in series.items()], "query string, dates array<date>, values array<long>")
    got = {r.query: tuple(r)[1:] for r in demand.lasting_changes(dense).collect()}
    assert got["moved"] == (day(15), 10.0, 100.0, "up") and got["gone"] == (day(16), 90.0, 0.0, "down")
    assert got["burst"][1:] == (60.0, 60.0, "none") and "small" not in got


def test_waiting_trends_count_for_as_long_as_they_waited(spark):
    def row(query, gap, status, hours):
        return (query, day(1), gap, status, dt.datetime.combine(day(1), dt.time(), tzinfo=UTC) + dt.timedelta(hours=hours))

    history = spark.createDataFrame(
        [row("a", -5.0, "same_day_before", 9), row("b", 10.9, "within_24h", 99), row("b", 30.0, "within_3_days", 99),
         row("c", None, "no_coverage", 4), row("d", None, "no_coverage", 900), row("d", None, "no_coverage", 900),
         row("e", None, "late", 4), row("f", 400.0, "late", 999)],
        "query string, trend_onset_date date, gap_hours double, gap_status string, calculated_at timestamp")
    assert rows(waiting.time_until_coverage(history)) == [
        (0, 5, 1, 0.8), (10, 3, 1, pytest.approx(0.8 * 2 / 3)), (400, 1, 1, 0.0)]


def test_word_groups_are_complete(spark):
    sets = ["abc", "abd", "abc", "xy", "x", "cdxy", "abcde"]
    trends = spark.createDataFrame([(sorted(s), day(n)) for n, s in enumerate(sets, 1)], "tokens array<string>, trend_onset_date date")
    assert rows(word_groups.closed_groups(trends)) == sorted([
        ("a b", 2, 4, day(1), day(7)), ("a b c", 3, 3, day(1), day(7)), ("a b d", 3, 2, day(2), day(7)),
        ("c d", 2, 2, day(6), day(7)), ("x y", 2, 2, day(4), day(6))], key=repr)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """"wolves" and "timberwolves" lead to the same two pages; only an article on the latter exists."""
    folder = str(tmp_path_factory.mktemp("nicknames"))
    spikes = facts_from_series(spark, {"wolves": [10] * 5 + [100, 120], "storm watch": [10] * 5 + [90, 80],
                                       "watch storm live": [10] * 5 + [60, 100]})
    visits = [(day(1), q, p, 0, 1, 0.0, 1.0, None) for q in ("wolves", "Timberwolves") for p in ("/a", "/b", "/p")]
    spikes.union(spark.createDataFrame(visits, SEARCH_FACT_SCHEMA)).write.parquet(f"{folder}/search_facts.parquet")
    article = ("win", "Timberwolves win", None, "timberwolves", "2024-11-06T12:00Z", "Sports", "A. Writer", "/win", "PUBLISHED")
    spark.createDataFrame([article], ARTICLE_SCHEMA).write.parquet(f"{folder}/articles.parquet")
    spark.createDataFrame([(1, "wolves", day(6), "win", "Yes", False, NOW)],
                          "answer_id long, query string, trend_onset_date date, article_id string, answer string, "
                          "failed boolean, answered_at timestamp").write.parquet(f"{folder}/model_answers.parquet")
    stored = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in GAP_SCHEMA)
    spark.createDataFrame([], f"run_date date, {stored}, calculated_at timestamp").write.parquet(f"{folder}/gap_history.parquet")
    return folder


def test_articles_under_a_nickname_are_found(spark, tables):
    assert rows(plans.queries_with_same_meaning(spark, tables)) == [("timberwolves", "wolves", 3, 3, 3, 1.0)]
    shape = ["query", "article_id", "match_score", "gap_status"]
    missed = [("storm watch", None, 0.0, "no_coverage"), ("watch storm live", None, 0.0, "no_coverage")]
    for run in (loads.coverage_run, loads.coverage_run_with_model):
        assert rows(run(spark, tables).select(*shape)) == [*missed, ("wolves", None, 0.0, "no_coverage")]
    got = plans.coverage_run_with_nicknames(spark, tables)
    assert rows(got.select(*shape, "matched_name")) == [
        *[(*m, None) for m in missed], ("wolves", "win", 0.5, "within_24h", "timberwolves")]


def test_best_name_of_a_trend_is_chosen_where_a_pair_is_found(spark):
    """On ties the trend's own query wins, else the smallest name; each pair comes once."""
    names = [("wolves", "wolves"), ("wolves", "timber wolves"), ("wolves", "wolves timber"), ("storm", "storm"), ("storm", "gale storm 7")]
    named = nicknames.trend_names(
        spark.createDataFrame([("wolves", day(6)), ("storm", day(6))], "query string, trend_onset_date date"),
        spark.createDataFrame([n for n in names if n[0] != n[1]], "query_a string, query_b string"))
    articles = spark.createDataFrame(
        [("a", "Timber wolves win", NOW, True), ("b", "Wolves win", NOW, False), ("c", "Storm gale", NOW, False)],
        "article_id string, headline string, display_date timestamp, seen boolean").withColumns(
        {"url_slug": F.lit(None).cast("string"), "display_date": F.lit(day(7)).cast("timestamp")})
    got = nicknames.named_candidates(named, articles, carry=["seen"])
    assert rows(got) == sorted([("wolves", day(6), "a", 2 / 3, "timber wolves", True), ("wolves", day(6), "b", 0.5, "wolves", False),
                                ("storm", day(6), "c", 1.0, "gale storm 7", False)], key=repr)
    assert "aggregate" not in got._jdf.queryExecution().optimizedPlan().toString().lower().split("join")[0]


def test_partners_of_some_queries_are_found_alone(spark):
    pages = spark.createDataFrame([(q, p) for q, ps in {"a": "xy", "b": "xyz", "c": "xyz", "d": "zw"}.items() for p in ps],
                                  "query string, page string")
    every = rows(similar_queries.same_pages(pages))
    of_b = similar_queries.same_pages(pages, of=spark.createDataFrame([("b",)], "query string"))
    assert [r[:2] for r in every] == [("a", "b"), ("a", "c"), ("b", "c")]
    assert rows(of_b) == [r for r in every if "b" in r[:2]]


def test_phrasings_of_one_story_give_one_lead(spark, tables):
    assert rows(plans.uncovered_stories(spark, tables)) == [
        ("watch storm live", day(6), day(6), day(7), ["storm watch", "watch storm live"], 100, 330, 2),
        ("wolves", day(6), day(6), day(7), ["wolves"], 120, 220, 1)]


def test_run_is_summed_up_by_status_and_in_total(spark, tables):
    assert rows(coverage.gap_status_summary(spark, tables)) == [("no_coverage", 3, 1)]
    assert rows(coverage.run_metrics(spark, tables)) == [(3, 3, 0, 3, 0)]


def test_settings_comparison_agrees_with_the_daily_job(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {tuple(r)[:3]: tuple(r)[3:] for r in patterns.detection_settings_comparison(spark, folder).collect()}
    run = coverage.run_metrics(spark, folder).first()
    assert len(got) == 24 and got[3, 50, 2][:2] == (run.n_trends, run.n_trending_queries)
    assert got[3, 50, 2][3] == run.n_uncovered and got[3, 50, 2][0] == detection.detect_trends(spark, folder).count()
    assert all(got[r, i, 3][0] <= got[r, i, 2][0] for r, i, _ in got)
