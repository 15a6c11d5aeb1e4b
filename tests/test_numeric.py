import datetime as dt

import pytest
from pyspark.sql import functions as F

from surgewatch.functions.model import parse_verdict, relevance_prompt
from surgewatch.functions.numeric import (click_through_rate, gap_hours, gap_status, hours_since,
                                          round_half_even_exact)

UTC = dt.timezone.utc


@pytest.mark.parametrize("x,places,expected", [
    (0.15, 1, round(0.15, 1)), (0.125, 2, 0.12), (2.675, 2, 2.67), (1 / 16, 3, 0.062),
    (-0.04, 1, 0.0), (5.0 / 1.285, 2, round(5.0 / 1.285, 2)), (1234.5678, 3, 1234.568),
    (24 + 1 / 60, 1, 24.0), (0.15, 3, 0.15),
])
def test_rounding_matches_python(spark, x, places, expected):
    got = spark.range(1).select(round_half_even_exact(F.lit(x), places).alias("r")).first().r
    assert got == expected
    assert str(got) != "-0.0"


def test_rounding_many_values_match_python(spark):
    values = [i / 7 - 300 for i in range(4000)] + [k / 60 for k in range(-10080, 20160, 7)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.r for r in df.select(round_half_even_exact(F.col("x"), 1).alias("r")).collect()]
    expected = [round(v, 1) + 0.0 for v in values]
    assert got == expected


@pytest.mark.parametrize("hours,status", [
    (-168, "ahead_of_trend"), (-72.01, "ahead_of_trend"), (-72, "proactive"),
    (-24, "same_day_before"), (-0.01, "same_day_before"), (0, "within_24h"), (24, "within_24h"),
    (24 + 1 / 60, "within_3_days"), (72, "within_3_days"), (168, "within_week"),
    (168.01, "late"), (336, "late"),
])
def test_gap_status_buckets(spark, hours, status):
    assert spark.range(1).select(gap_status(F.lit(float(hours))).alias("s")).first().s == status


def test_gap_hours_is_signed_from_onset_midnight(spark):
    df = spark.createDataFrame([
        (dt.datetime(2024, 12, 5, 0, 9, tzinfo=UTC), dt.date(2024, 12, 5)),
        (dt.datetime(2024, 12, 1, 0, 0, tzinfo=UTC), dt.date(2024, 12, 3)),
    ], "p timestamp, d date")
    got = [r.g for r in df.select(gap_hours(F.col("p"), F.col("d")).alias("g")).collect()]
    assert got == [0.15, -48.0]


def test_hours_since_counts_hour_boundaries(spark):
    as_of = dt.datetime(2025, 1, 3, 6, 59, tzinfo=UTC)
    df = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 1, 4),)], "d date")
    got = [r.h for r in df.select(hours_since(F.col("d"), F.lit(as_of)).alias("h")).collect()]
    assert got == [54, -18]


def test_click_through_rate(spark):
    df = spark.createDataFrame([(1, 3), (0, 0), (None, 5), (5, None), (2, 8)],
                               "c long, i long")
    got = [r.r for r in df.select(click_through_rate(F.col("c"), F.col("i")).alias("r")).collect()]
    assert got == [0.3333, 0.0, 0.0, 0.0, 0.25]


@pytest.mark.parametrize("answer,verdict", [
    (" YES", True), ("Yes.", True), ("yesterday", True), ("Yes, it is", True),
    ("I think yes", False), ("no", False), ("", False), (None, False),
])
def test_parse_verdict(spark, answer, verdict):
    df = spark.createDataFrame([(answer,)], "a string")
    assert df.select(parse_verdict(F.col("a")).alias("v")).first().v is verdict


def test_prompt_text(spark):
    df = spark.createDataFrame([("timberwolves", "Wolves' win", None)], "q string, h string, s string")
    got = df.select(relevance_prompt(F.col("q"), F.col("h"), F.col("s"), "The Daily",
                                     "Minneapolis").alias("p")).first().p
    assert got == ('The Daily is a news publication based in Minneapolis. A reader searched for '
                   '"timberwolves". Did The Daily publish an article specifically about this '
                   'topic?\nHeadline: "Wolves\' win"\nSection: \nAnswer yes or no.')
