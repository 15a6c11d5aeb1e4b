import datetime as dt

from surgewatch.config import Settings
from surgewatch.operators import reports
from surgewatch.sources.tables import STORED_GAP_COLUMNS

UTC = dt.timezone.utc
ONSET = dt.date(2024, 12, 28)


def history(spark, rows):
    """rows: (run_date, query, article_id, score, gap, status, calculated_at day, peak)."""
    out = []
    for run, q, art, score, gap, status, calc, peak in rows:
        out.append((run, q, ONSET, 5.0, peak, art, None, "News", None, None, None, gap, score,
                    status, dt.datetime(2025, 1, calc, 6, tzinfo=UTC)))
    schema = ("run_date date, query string, trend_onset_date date, spike_ratio double, "
              "peak_impressions long, article_id string, headline string, primary_section string, "
              "author_bylines string, canonical_url string, publish_date timestamp, "
              "gap_hours double, match_score double, gap_status string, calculated_at timestamp")
    df = spark.createDataFrame(out, schema)
    return df.select(*STORED_GAP_COLUMNS)


R1, R2, R3 = dt.date(2024, 12, 30), dt.date(2024, 12, 31), dt.date(2025, 1, 1)


def test_best_match_prefers_score_then_earliest_gap(spark):
    h = history(spark, [(R1, "q", "late", 0.5, 1.0, "within_24h", 1, 9),
                        (R1, "q", "early", 0.5, -100.0, "ahead_of_trend", 1, 9),
                        (R2, "q", "weak", 0.2, -150.0, "ahead_of_trend", 2, 9),
                        (R2, "q", "early", 0.5, -100.0, "ahead_of_trend", 2, 9),
                        (R2, "r", None, 0.0, None, "no_coverage", 2, 9)])
    best = reports.best_match(h).collect()
    assert [(r.query, r.article_id, r.calculated_at.day) for r in best] == [("q", "early", 2)]
    latest = reports.best_match(h, latest_run_only=True).collect()
    assert [(r.query, r.article_id) for r in latest] == [("q", "early")]


def test_uncovered_listed_per_run_day_and_ranked(spark):
    h = history(spark, [(R1, "a", None, 0.0, None, "no_coverage", 1, 50),
                        (R2, "a", None, 0.0, None, "no_coverage", 2, 70),
                        (R2, "b", None, 0.0, None, "no_coverage", 2, 60),
                        (R3, "a", "x", 0.4, 3.0, "within_24h", 3, 70)])
    s = Settings(as_of=dt.datetime(2025, 1, 3, 6, 30, tzinfo=UTC))
    recent = sorted((r.query, r.peak_impressions, r.hours_since_onset, r.story_rank)
                    for r in reports.not_covered_recent(h, s).collect())
    assert recent == [("a", 50, 150, 3), ("a", 70, 150, 1), ("b", 60, 150, 2)]
    ranked = {r.query: (r.peak_impressions, r.n_runs, r.story_rank)
              for r in reports.ranked_story_gaps(h).collect()}
    assert ranked == {"a": (70, 2, 1), "b": (60, 1, 2)}
    late = [(r.query, r.first_uncovered_run, r.first_covered_run, r.runs_waited)
            for r in reports.late_covered_trends(h).collect()]
    assert late == [("a", R1, R3, 2)]


def test_share_of_covered_trends_and_speed_of_sections(spark):
    h = history(spark, [(R1, "a", None, 0.0, None, "no_coverage", 1, 9), (R2, "a", "x", 0.4, 3.0, "within_24h", 2, 9),
                        (R2, "b", "y", 0.4, -30.0, "proactive", 2, 9), (R2, "c", "z", 0.4, 90.0, "within_week", 2, 9),
                        (R2, "d", None, 0.0, None, "no_coverage", 2, 9)])
    monday = dt.date(2024, 12, 23)
    assert [tuple(r) for r in reports.coverage_rate_by_week(h).collect()] == [(monday, 4, 3, 0.75)]
    assert [tuple(r) for r in reports.section_response_times(reports.best_match(h)).collect()] == [
        ("News", 3, 3.0, 1, 1)]
