"""Tunable parameters of detection, matching, reporting and ingest, in one frozen dataclass."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

UTC = dt.timezone.utc

# Reproducible default clock for the daily jobs; scheduled runs pass their own time.
DEFAULT_AS_OF = dt.datetime(2025, 1, 3, 6, 0, tzinfo=UTC)

# Sections whose stories are never counted as trend coverage.
EVERGREEN_SECTIONS = ("Obituaries", "Games", "Puzzles", "Weather", "Wires")

# English stop words removed from keyword token sets.
STOP_WORDS = (
    "a an the and or but in on at to for of with by from is was are were be been "
    "have has had do does did will would could should may might can this that it its "
    "he she we they what who how when where"
).split()

# Timing buckets of a publishing gap in hours, checked in order: (status, upper bound, bound
# included).  Anything beyond the last bound is "late".
GAP_BUCKETS = (
    ("ahead_of_trend", -72.0, False),
    ("proactive", -24.0, False),
    ("same_day_before", 0.0, False),
    ("within_24h", 24.0, True),
    ("within_3_days", 72.0, True),
    ("within_week", 168.0, True),
)
LATE_STATUS = "late"
NO_COVERAGE = "no_coverage"


@dataclass(frozen=True)
class Settings:
    """Parameters of one run.  ``as_of`` is the run's clock; "today" is its UTC date."""

    as_of: dt.datetime = DEFAULT_AS_OF
    # detection
    min_spike_ratio: float = 3.0
    min_impressions: int = 50
    baseline_dates: int = 14
    min_history_dates: int = 3
    min_run_days: int = 2
    search_lookback_days: int = 93
    # matching
    days_before_onset: int = 7
    days_after_onset: int = 14
    candidate_threshold: float = 0.05
    fallback_threshold: float = 0.15
    article_lookback_days: int = 120
    evergreen_sections: tuple = EVERGREEN_SECTIONS
    stop_words: tuple = field(default_factory=lambda: tuple(STOP_WORDS))
    # reports
    not_covered_days: int = 14
    # model prompt
    publication: str = "our publication"
    location: str = ""
    # ingest
    reporting_lag_days: int = 3
    backfill_days: int = 90
    # export seeding
    export_page: str = "https://www.hvcourier.example/"
    uplift: bool = True
    uplift_top_n: int = 30
    uplift_factor: int = 5
    uplift_days: int = 3

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError("as_of must carry a time zone")
        if not 0 < self.candidate_threshold <= 1 or not 0 < self.fallback_threshold <= 1:
            raise ValueError("score thresholds must lie in (0, 1]")
        if not 1 <= self.min_history_dates <= self.baseline_dates:
            raise ValueError("min_history_dates must lie between 1 and baseline_dates")
        if self.min_run_days < 1 or self.days_before_onset < 0 or self.days_after_onset < 0:
            raise ValueError("run length and publish window must not be negative")

    @property
    def today(self) -> dt.date:
        return self.as_of.astimezone(UTC).date()

    @property
    def as_of_utc(self) -> dt.datetime:
        """The clock as an aware UTC datetime.

        Spark literals are built from aware datetimes only: PySpark reads a naive datetime in
        the Python process's local zone, whatever the session zone is.
        """
        if self.as_of.tzinfo is None:
            raise ValueError("as_of must carry a time zone")
        return self.as_of.astimezone(UTC)

    def midnight(self, day: dt.date) -> dt.datetime:
        """00:00 UTC of ``day`` as an aware datetime."""
        return dt.datetime.combine(day, dt.time(), tzinfo=UTC)

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)


DEFAULT_SETTINGS = Settings()
