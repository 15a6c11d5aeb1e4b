"""Reports on the audience of trends, on small made-up series with expected values of their own."""

import datetime as dt

from surgewatch.operators import audience, confirm, reports, series
from surgewatch.sources import pages
from surgewatch.sources.tables import SEARCH_FACT_SCHEMA
from tests.helpers import day, facts_from_series, settings_after

GAPS = "query string, trend_onset_date date, article_id string, publish_date timestamp, gap_status string"


def detected(facts, settings):
    spikes = series.spike_days(series.daily_series(facts, settings), settings)
    return spikes, series.trend_episodes(spikes, settings)


def test_traffic_of_covering_pages_and_clicks_missed_without_one(spark):
    quiet = [10] * 5
    s = settings_after(8)
    base = facts_from_series(spark, {"wolves": quiet, "tigers": quiet})
    rows = [(day(n), q, page, clicks, 100, 0.0, 1.0, None) for n in (6, 7) for q, page, clicks in [
        ("Wolves", "https://a.example/story/A1/wolves", 10), ("wolf facts", "/STORY/a1?x=1", 3),
        ("wolves", "/story/", 0), ("tigers", "/topic/tigers", 1)]]
    facts = base.union(spark.createDataFrame(rows, SEARCH_FACT_SCHEMA))
    _, episodes = detected(facts, s)
    gaps = spark.createDataFrame([("wolves", day(6), "a1", None, "late"), ("wolves", day(6), "b2", None, "late"),
                                  ("tigers", day(6), None, None, "no_coverage")], GAPS)
    got = {r.article_id: tuple(r)[3:] for r in audience.article_traffic(facts, episodes, gaps).collect()}
    assert got == {"a1": (200, 20, 400, 26), "b2": (0, 0, 0, 0)}
    missed = audience.missed_clicks(facts, episodes, gaps).collect()
    assert [tuple(r) for r in missed] == [("tigers", day(6), 200, 2, 20 / 400, 10.0)]


def test_decay_ends_the_audience(spark):
    s = settings_after(12)
    facts = facts_from_series(spark, {"wolves": [10] * 5 + [100, 100, 25, 30, 19, 50],
                                      "tigers": [10] * 5 + [100, 100] + [90] * 4})
    spikes, episodes = detected(facts, s)
    noon = dt.datetime.combine(day(8), dt.time(12), tzinfo=dt.timezone.utc)
    gaps = spark.createDataFrame([("wolves", day(6), "a", noon, "late")], GAPS)
    daily = series.daily_series(facts, s)
    got = {r.query: tuple(r)[2:] for r in audience.trend_decay(
        daily, series.observed_dates(daily), spikes, episodes, gaps).collect()}
    assert got["wolves"][:3] == (10.0, day(10), 4) and got["wolves"][4] == 25 + 30
    assert got["tigers"] == (10.0, None, None, None, None)


def test_breakouts_follow_silence(spark):
    s = settings_after(9)
    facts = facts_from_series(spark, {"steady": [60] * 8, "storm": [None] * 4 + [80, 300, 300, None],
                                      "early": [None, 90] + [None] * 6, "faint": [None] * 5 + [49, None, None]})
    daily = series.daily_series(facts, s)
    got = audience.breakout_queries(daily, series.observed_dates(daily),
                                    series.detect_trends(facts, s), s).collect()
    assert [tuple(r) for r in got] == [("storm", day(5), 80, True)]


def test_sections_share_the_trends_of_a_week(spark):
    monday = dt.date(2024, 12, 2)
    rows = [("a", monday, "News", "late", 0.5), ("a", monday, "Sport", "late", 0.4),
            ("b", monday, None, "late", 0.5), ("c", monday, None, "no_coverage", 0.0),
            ("d", monday + dt.timedelta(days=7), None, "no_coverage", 0.0)]
    history = spark.createDataFrame(
        [(q, d, 1.0, 1, "x", "h", section, "", "", None, 1.0, score, status, None, monday)
         for q, d, section, status, score in rows for _ in range(2)],
        "query string, trend_onset_date date, spike_ratio double, peak_impressions long, article_id string,"
        "headline string, primary_section string, author_bylines string, canonical_url string,"
        "publish_date timestamp, gap_hours double, match_score double, gap_status string,"
        "calculated_at timestamp, run_date date")
    got = {(r.week_start, r.primary_section): (r.n_trends, r.n_section, r.n_uncovered)
           for r in reports.section_coverage_gaps(history).collect()}
    later = monday + dt.timedelta(days=7)
    assert got == {(monday, "News"): (3, 1, 1), (monday, None): (3, 1, 1),
                   (later, "News"): (1, 0, 1), (later, None): (1, 0, 1)}


def test_thresholds_are_judged_by_the_replies(spark):
    pairs = spark.createDataFrame([("q", day(1), "a", 3 / 20), ("q", day(1), "b", 0.3), ("q", day(1), "c", 0.9),
                                   ("lost", day(1), "a", 0.9)],
                                  "query string, trend_onset_date date, article_id string, score double")
    replies = spark.createDataFrame(
        [(1, "q", day(1), "a", "Yes.", False, None), (2, "q", day(1), "b", "no", False, None),
         (3, "q", day(1), "c", None, False, None), (4, "lost", day(1), "a", "yes", True, None)],
        "answer_id long, query string, trend_onset_date date, article_id string, answer string,"
        "failed boolean, answered_at timestamp")
    got = {r.threshold_pct: tuple(r)[1:] for r in confirm.threshold_agreement(pairs, replies).collect()}
    assert len(got) == 10 and got[15] == (2, 1, 0.5, 1.0) and got[20] == (1, 0, 0.0, 0.0)
    assert got[50] == (0, 0, None, 0.0)


def test_broken_pulls_are_listed(spark):
    now = dt.datetime(2024, 12, 9, tzinfo=dt.timezone.utc)
    element = (["q", "/p"], 1.0, 1.0, 1.0, 1.0)
    stored = [(1, day(1), 0, 2), (2, day(1), 2, 1), (3, day(2), 0, 2), (4, day(3), 0, 0), (5, day(4), 2, 1)]
    df = spark.createDataFrame(
        [(i, "site", d, start, 2, now, [element] * n) for i, d, start, n in stored],
        "fetch_id long, site_url string, pull_date date, start_row long, row_limit long, fetched_at timestamp,"
        "rows array<struct<keys: array<string>, clicks: double, impressions: double, ctr: double, position: double>>")
    got = {r.pull_date: (r.reason, r.n_rows) for r in pages.incomplete_days(df, day(1), day(5)).collect()}
    assert got == {day(2): ("broken_off", 2), day(3): ("empty", 0), day(4): ("missing", 0), day(5): ("missing", 0)}
