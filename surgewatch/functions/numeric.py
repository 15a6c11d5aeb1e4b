"""Numeric expressions: Python-style rounding, ratios, gaps and timing buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from surgewatch.config import GAP_BUCKETS, LATE_STATUS

MICROS_PER_DAY = 86_400_000_000


def round_half_even_exact(x: Column, places: int) -> Column:
    """Round a double as Python's ``round(x, places)`` does.

    The exact binary value is rounded to the nearest decimal, exact halves to even (so 0.15 to
    one place is 0.1, and 1/16 to three places is 0.062).  Spark's ``round`` and ``bround`` work
    on the shortest decimal form instead and disagree on such values; Java's DecimalFormat,
    reached through ``format_number`` with a pattern, rounds the exact value.  ``-0.0`` becomes
    ``0.0``.
    """
    pattern = "0." + "0" * places if places > 0 else "0"
    rounded = F.call_function("format_number", x, F.lit(pattern)).try_cast("double")
    return F.when(rounded == 0, F.lit(0.0)).otherwise(rounded)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL (never NaN or infinity) when the denominator is NULL or 0."""
    return F.when(denominator != 0, numerator / denominator)


def onset_micros(onset_date: Column) -> Column:
    """Microseconds since the epoch of a date's 00:00 UTC."""
    return F.unix_date(onset_date).cast("long") * F.lit(MICROS_PER_DAY)


def gap_hours(published: Column, onset_date: Column) -> Column:
    """Signed fractional hours from the onset's midnight UTC to the publish instant."""
    return (F.unix_micros(published) - onset_micros(onset_date)) / F.lit(1e6) / F.lit(3600.0)


def gap_status(gap: Column) -> Column:
    """Timing bucket of an unrounded gap in hours (see ``config.GAP_BUCKETS``)."""
    expr = None
    for status, bound, inclusive in GAP_BUCKETS:
        cond = (gap <= bound) if inclusive else (gap < bound)
        expr = F.when(cond, F.lit(status)) if expr is None else expr.when(cond, F.lit(status))
    return expr.when(gap.isNotNull(), F.lit(LATE_STATUS))


def hours_since(onset_date: Column, as_of: Column) -> Column:
    """Whole hours from the onset's midnight UTC to ``as_of`` truncated to the hour."""
    return F.floor((F.unix_micros(F.date_trunc("hour", as_of)) - onset_micros(onset_date))
                   / F.lit(3_600_000_000)).cast("long")


def click_through_rate(clicks: Column, impressions: Column) -> Column:
    """clicks / impressions to four places; 0.0 when impressions is 0 or NULL or clicks NULL."""
    rate = F.when(clicks.isNotNull() & impressions.isNotNull() & (impressions != 0),
                  clicks / impressions)
    return F.coalesce(round_half_even_exact(rate, 4), F.lit(0.0))
