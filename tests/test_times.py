import datetime as dt

import pytest
from pyspark.sql import functions as F

from surgewatch.functions.times import parse_instant

TEN, QUARTER = (dt.datetime(2024, 12, 1, 10, m) for m in (0, 15))


@pytest.fixture(scope="module")
def parsed(spark):
    texts = ["2024-12-01T10:15Z", "2024-12-01T11:15+01:00", "2024-12-01 10:15", "2024-12-01T05:15-0500",
             "20241201T1015Z", "20241201T111500+01", "2024-12-01T10Z", "2024-12-01T11+01:00", "20241201T10",
             "2024-12-01T10:15:00.000Z", "2024-12-01T1Z", "2024-12-01Z", "T10:15Z", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    return {r.t: r.i for r in rows.select("t", F.date_format(parse_instant(F.col("t")), "yyyy-MM-dd HH:mm:ss").alias("i")).collect()}


def test_times_without_seconds_or_minutes_are_read(parsed):
    want = {QUARTER: ["2024-12-01T10:15Z", "2024-12-01T11:15+01:00", "2024-12-01 10:15", "2024-12-01T05:15-0500",
                      "20241201T1015Z", "20241201T111500+01", "2024-12-01T10:15:00.000Z"],
            TEN: ["2024-12-01T10Z", "2024-12-01T11+01:00", "20241201T10"]}
    for instant, texts in want.items():
        assert {t: parsed[t] for t in texts} == dict.fromkeys(texts, str(instant))


def test_other_text_is_no_time(parsed):
    assert all(parsed[t] is None for t in ("2024-12-01T1Z", "2024-12-01Z", "T10:15Z", "", None))
