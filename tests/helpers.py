"""Builders of small input tables for the tests."""

from __future__ import annotations

import datetime as dt

from surgewatch.config import Settings
from surgewatch.sources.tables import SEARCH_FACT_SCHEMA

DAY1 = dt.date(2024, 11, 1)


def day(n: int) -> dt.date:
    """Day n of a test series, day 1 being DAY1."""
    return DAY1 + dt.timedelta(days=n - 1)


def settings_after(last_day: int) -> Settings:
    """Settings whose clock sits just after the test series, so the lookback keeps it all."""
    when = dt.datetime.combine(day(last_day + 1), dt.time(6), tzinfo=dt.timezone.utc)
    return Settings(as_of=when)


def facts_from_series(spark, series: dict[str, list]):
    """Search facts with one row per day and query; None values are missing days."""
    rows = []
    for query, values in series.items():
        for i, v in enumerate(values, start=1):
            if v is not None:
                rows.append((day(i), query, "/p", 0, v, 0.0, 1.0, None))
    return spark.createDataFrame(rows, SEARCH_FACT_SCHEMA)
