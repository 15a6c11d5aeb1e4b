import datetime as dt

import pytest

from surgewatch.config import Settings


def test_defaults_and_today():
    s = Settings()
    assert s.today == dt.date(2025, 1, 3)
    assert s.with_(uplift=False).uplift is False


@pytest.mark.parametrize("changes", [
    {"as_of": dt.datetime(2025, 1, 3, 6)},
    {"candidate_threshold": 0.0},
    {"fallback_threshold": 1.5},
    {"min_history_dates": 20},
    {"min_run_days": 0},
])
def test_invalid_settings_fail_early(changes):
    with pytest.raises(ValueError):
        Settings(**changes)
