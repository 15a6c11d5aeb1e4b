import datetime as dt

from pyspark.sql import functions as F

from surgewatch.config import Settings
from surgewatch.operators import matching

UTC = dt.timezone.utc
ONSET = dt.date(2024, 12, 10)
MIDNIGHT = dt.datetime(2024, 12, 10, tzinfo=UTC)


def trends_df(spark, queries):
    return spark.createDataFrame([(q, ONSET, 500, 5.0) for q in queries],
                                 "query string, trend_onset_date date, peak_impressions long, "
                                 "spike_ratio double")


def articles_df(spark, rows):
    """Articles made up for the test; rows: (article_id, headline, slug, publish instant)."""
    return spark.createDataFrame(
        [(a, h, s, p, "Sports", "Staff", f"/a/{a}") for a, h, s, p in rows],
        "article_id string, headline string, url_slug string, display_date timestamp, "
        "primary_section string, author_bylines string, canonical_url string")


def test_window_is_closed_and_bounded_by_midnights(spark):
    hour = dt.timedelta(hours=1)
    sec = dt.timedelta(seconds=1)
    arts = articles_df(spark, [
        ("in_lo", "wolves", None, MIDNIGHT - 168 * hour), ("out_lo", "wolves", None, MIDNIGHT - 168 * hour - sec),
        ("in_hi", "wolves", None, MIDNIGHT + 336 * hour), ("out_hi", "wolves", None, MIDNIGHT + 336 * hour + sec),
    ])
    m = matching.matchable_trends(trends_df(spark, ["wolves"]))
    pairs = {r.article_id: r.gap_hours_raw for r in
             matching.publish_window_join(m, arts).collect()}
    assert pairs == {"in_lo": -168.0, "in_hi": 336.0}
    cands = {r.article_id for r in matching.similarity_candidates(m, arts).collect()}
    assert cands == {"in_lo", "in_hi"}


def test_candidate_threshold_on_headline_length(spark):
    words = [f"w{c}{d}" for c in "abcdefghij" for d in "abc"]
    words = ["".join(ch for ch in w if ch.isalpha()) + x for w, x in zip(words, "xyzuvwstqr" * 3)]
    h20 = "wolves " + " ".join(words[:19])
    h21 = "wolves " + " ".join(words[:20])
    arts = articles_df(spark, [("a20", h20, None, MIDNIGHT), ("a21", h21, None, MIDNIGHT)])
    m = matching.matchable_trends(trends_df(spark, ["wolves"]))
    got = {r.article_id: r.score for r in matching.similarity_candidates(m, arts).collect()}
    assert got == {"a20": 0.05}


def test_fallback_threshold_is_inclusive(spark):
    extra = " ".join(f"zz{c}" for c in "abcdefghijklmnopq")
    arts = articles_df(spark, [("a", f"alpha beta gamma {extra}", None, MIDNIGHT)])
    m = matching.matchable_trends(trends_df(spark, ["alpha beta gamma"]))
    cands = matching.similarity_candidates(m, arts)
    got = [(r.article_id, r.score) for r in matching.jaccard_only_matches(cands, Settings()).collect()]
    assert got == [("a", 0.15)]


def test_tokenless_trend_disappears_and_uncovered_gets_one_row(spark):
    trends = trends_df(spark, ["the who", "wolves", "tigers"])
    arts = articles_df(spark, [("a", "wolves win", None, MIDNIGHT + dt.timedelta(hours=5)),
                               ("b", "wolves lose", None, MIDNIGHT - dt.timedelta(hours=30))])
    rows = matching.match_coverage(trends, arts).collect()
    got = sorted((r.query, r.article_id, r.gap_status, r.match_score, r.gap_hours) for r in rows)
    assert got == [("tigers", None, "no_coverage", 0.0, None),
                   ("wolves", "a", "within_24h", 0.5, 5.0),
                   ("wolves", "b", "proactive", 0.5, -30.0)]


def random_words(spark):
    """Trends and articles made up for the test from a few words."""
    import random
    rng = random.Random(7)
    vocab = ["alpha", "beta", "gamma", "delta", "omega", "river", "storm", "vote", "park", "fire"]
    queries = [" ".join(rng.sample(vocab, rng.randint(1, 3))) for _ in range(25)]
    trends = spark.createDataFrame(
        [(q, ONSET + dt.timedelta(days=rng.randint(-20, 20)), 100, 3.0) for q in set(queries)],
        "query string, trend_onset_date date, peak_impressions long, spike_ratio double")
    arts = articles_df(spark, [
        (f"a{i}", " ".join(rng.sample(vocab, rng.randint(1, 6))), rng.choice([None, "storm-park", ""]),
         MIDNIGHT + dt.timedelta(minutes=rng.randint(-60 * 24 * 40, 60 * 24 * 40)))
        for i in range(300)])
    return matching.matchable_trends(trends), arts


def test_token_join_equals_brute_force(spark):
    m, arts = random_words(spark)
    fast = {(r.query, r.trend_onset_date, r.article_id): r.score
            for r in matching.similarity_candidates(m, arts).collect()}
    brute = {(r.query, r.trend_onset_date, r.article_id): r.score
             for r in matching.window_pair_scores(m, arts).where(F.col("score") >= 0.05).collect()}
    assert fast == brute and len(fast) > 50


def test_coverage_is_found_without_listing_pairs(spark):
    m, arts = random_words(spark)
    strict = Settings().with_(fallback_threshold=0.5)
    got = matching.with_coverage(m, arts.where("hash(article_id) % 5 = 0"), strict)
    scores = matching.window_pair_scores(m, arts.where("hash(article_id) % 5 = 0")).where(F.col("score") >= 0.5)
    matched = {(r.query, r.trend_onset_date) for r in scores.collect()}
    covered = {(r.query, r.trend_onset_date): r.covered for r in got.collect()}
    assert covered == {(r.query, r.trend_onset_date): (r.query, r.trend_onset_date) in matched for r in m.collect()}
    assert set(covered.values()) == {True, False}
    assert "LeftSemi" in got._jdf.queryExecution().optimizedPlan().toString()
