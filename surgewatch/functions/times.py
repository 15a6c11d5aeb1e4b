"""ISO 8601 publish times to UTC instants, dates and day text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: ISO 8601 dates with an optional time and offset, in extended and basic form.
EXTENDED = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
            r"([T ][0-9]{2}(:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$")
BASIC = (r"^([0-9]{4})([0-9]{2})([0-9]{2})"
         r"(T([0-9]{2})(([0-9]{2})([0-9]{2}([.,][0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$")


def _extended(text: Column) -> Column:
    """ISO text in the one form that the cast reads: with dashes, colons, seconds and a decimal point."""
    day = F.regexp_replace(text, r"^([0-9]{4})([0-9]{2})([0-9]{2})", "$1-$2-$3")
    time = F.regexp_replace(day, r"T([0-9]{2})([0-9]{2})", "T$1:$2")
    time = F.regexp_replace(time, r"(T[0-9]{2}:[0-9]{2})([0-9]{2})", "$1:$2")
    for missing in (r"([T ][0-9]{2})(?=Z|[+-]|$)", r"([T ][0-9]{2}:[0-9]{2})(?=Z|[+-]|$)"):
        time = F.regexp_replace(time, missing, "$1:00")
    offset = F.regexp_replace(time, r"(:[0-9.,]+[+-][0-9]{2})$", "$1:00")
    offset = F.regexp_replace(offset, r"(:[0-9.,]+[+-][0-9]{2})([0-9]{2})$", "$1:$2")
    return F.replace(offset, F.lit(","), F.lit("."))


def parse_instant(text: Column) -> Column:
    """Parse ISO 8601 text, which must have a date, to an instant.

    A value with ``Z`` or an offset is that instant; a value without one is read in the session
    zone, which every job pins to UTC.  Fractional seconds are kept to microseconds.  NULL or
    unparseable text gives NULL instead of failing the job.
    """
    text = F.trim(text)
    return F.when(text.rlike(EXTENDED) | text.rlike(BASIC), _extended(text).try_cast("timestamp"))


def utc_day(instant: Column) -> Column:
    """UTC calendar date of an instant (the session zone is UTC)."""
    return F.to_date(instant)


def day_text(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")
