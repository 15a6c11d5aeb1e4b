import pytest

from surgewatch.operators import series
from tests.helpers import day, facts_from_series, settings_after


def trends_of(spark, data, filler=True):
    if filler:
        longest = max(len(v) for v in data.values())
        data = dict(data, zz_filler=[1] * longest)
    facts = facts_from_series(spark, data)
    s = settings_after(max(len(v) for v in data.values()))
    rows = series.detect_trends(facts, s).where("query <> 'zz_filler'").collect()
    return sorted((r.query, r.trend_onset_date, r.peak_impressions, r.spike_ratio) for r in rows)


@pytest.mark.parametrize("values,expected", [
    ([100] * 14 + [500] * 3, [(15, 500, 5.0)]),
    ([100] * 14 + [300] * 2, []),
    ([5] * 14 + [49] * 2, []),
    ([5] * 14 + [50] * 2, [(15, 50, 10.0)]),
    ([10] * 3 + [100, 200], [(4, 200, 10.0)]),
    ([10] * 2 + [100, 200], []),
    ([100] * 14 + [500] * 2 + [100] * 14 + [500] * 2, [(15, 500, 5.0), (31, 500, 5.0)]),
])
def test_detection_cases(spark, values, expected):
    got = trends_of(spark, {"q": values})
    assert got == [("q", day(d), peak, ratio) for d, peak, ratio in expected]


def test_new_query_with_dates_from_another(spark):
    got = trends_of(spark, {"other": [7] * 17, "q": [None] * 14 + [100] * 3}, filler=False)
    assert [g for g in got if g[0] == "q"] == [("q", day(16), 100, 14.0)]


def test_date_missing_for_all_queries_breaks_run(spark):
    data = {"q": [100] * 14 + [500, None, 500], "other": [3] * 15 + [None, 3]}
    assert [g for g in trends_of(spark, data, filler=False) if g[0] == "q"] == []


def test_sparse_baseline_equals_dense(spark):
    data = {"a": [1, 0, 5, 100, 3, 900, 0, 40, 400, 12, 55, 300, 2, 1000],
            "b": [None, 4, 4, 4, None, 200, 7, 7, None, 70, 700, 1, 1, 9],
            "c": [None] * 10 + [60, 600, 60, 6000]}
    facts = facts_from_series(spark, data)
    s = settings_after(14)
    daily = series.daily_series(facts, s)
    sparse = series.trailing_baseline(daily, s).collect()
    dense = {(r.query, r.date): r for r in series.trailing_baseline(daily, s, dense=True).collect()}
    for r in sparse:
        assert dense[(r.query, r.date)].baseline == r.baseline
    assert len(dense) == 3 * 14


def test_case_variants_merge_but_padding_does_not(spark):
    facts = facts_from_series(spark, {"Harbor": [10] * 3, "harbor": [5] * 3, "harbor ": [1] * 3})
    rows = series.daily_query_rollup(facts).where("date = '2024-11-01'").collect()
    assert sorted((r.query, r.impressions) for r in rows) == [("harbor", 15), ("harbor ", 1)]


def test_runs_label_each_spike_day(spark):
    facts = facts_from_series(spark, {"q": [100] * 14 + [500] * 3 + [100] + [900]})
    s = settings_after(19)
    spikes = series.spike_days(series.daily_series(facts, s), s)
    runs = sorted((r.date, r.run_start, r.day_in_run, r.run_days)
                  for r in series.consecutive_runs(spikes).collect())
    assert runs == [(day(15), day(15), 1, 3), (day(16), day(15), 2, 3), (day(17), day(15), 3, 3),
                    (day(19), day(19), 1, 1)]
