"""Relevance verdicts: which pairs the model confirms, and what holds where its call failed.

The searches, articles and replies are made up for the tests.
"""

import datetime as dt

import pytest

from surgewatch.config import Settings
from surgewatch.operators import confirm

ONSET = dt.date(2024, 11, 20)
ASKED = dt.datetime(2024, 11, 21, 8, tzinfo=dt.timezone.utc)

# query, article, keyword score, reply (FAILED: the trend's call failed), verdict, confirmed
FAILED = object()
CASES = [
    ("ferry timetable", "dock-repairs", 0.60, "Yes.", True, True),
    ("ferry timetable", "island-school", 0.07, " YES", True, True),
    ("ferry timetable", "harbor-concert", 1.00, "no, unrelated", False, False),
    ("ferry timetable", "boat-show", 0.40, None, False, False),
    ("oyster prices", "shellfish-ban", 0.15, FAILED, None, True),
    ("oyster prices", "restaurant-week", 0.14, FAILED, None, False),
    ("library hours", "budget-vote", 0.90, "I think yes", False, False),
    ("library hours", "new-branch", 0.90, "", False, False),
]


@pytest.fixture(scope="module")
def candidates(spark):
    return spark.createDataFrame(
        [(q, ONSET, a, score) for q, a, score, *_ in CASES],
        "query string, trend_onset_date date, article_id string, score double")


@pytest.fixture(scope="module")
def answers(spark):
    rows = [(i, q, ONSET, a, None if reply is FAILED else reply, reply is FAILED, ASKED)
            for i, (q, a, _, reply, *_) in enumerate(CASES)]
    # An earlier reply to a question that was asked twice: the later one counts.
    rows.append((99, "ferry timetable", ONSET, "dock-repairs", "no", False,
                 ASKED - dt.timedelta(hours=1)))
    return spark.createDataFrame(
        rows, "answer_id long, query string, trend_onset_date date, article_id string, "
              "answer string, failed boolean, answered_at timestamp")


@pytest.fixture(scope="module")
def asked(spark, tmp_path_factory):
    """Verdicts of a live model that gives the same replies, and the calls it got."""
    log = tmp_path_factory.mktemp("calls") / "log"
    replies = {a: reply for _, a, _, reply, *_ in CASES if reply is not FAILED}

    def model(prompts):
        with open(log, "a") as out:
            out.write("|".join(sorted(prompts)) + "\n")
        return [replies[p] for p in prompts]  # an unknown article fails the call

    prompts = spark.createDataFrame(
        [(q, ONSET, a, score, a) for q, a, score, *_ in CASES],
        "query string, trend_onset_date date, article_id string, score double, prompt string")
    verdicts = confirm.callable_verdicts(prompts, model)
    verdicts.count()
    return verdicts, sorted(log.read_text().splitlines())


def expected_verdicts():
    return {a: (reply is FAILED, verdict) for _, a, _, reply, verdict, _ in CASES}


def by_article(verdicts):
    return {r.article_id: (r.trend_failed, r.verdict) for r in verdicts.collect()}


def test_recorded_replies_give_the_expected_verdicts(candidates, answers):
    assert by_article(confirm.recorded_verdicts(candidates, answers)) == expected_verdicts()


def test_live_model_gives_the_same_verdicts_with_one_call_per_trend(asked):
    verdicts, calls = asked
    assert by_article(verdicts) == expected_verdicts()
    assert calls == sorted("|".join(sorted(a for q, a, *_ in CASES if q == trend))
                           for trend in {q for q, *_ in CASES})


def test_failed_trends_fall_back_to_the_keyword_score(candidates, answers):
    decided = confirm.confirm_with_fallback(confirm.recorded_verdicts(candidates, answers), Settings())
    assert {r.article_id: r.via_fallback for r in decided.collect()} == {
        a: reply is FAILED for _, a, _, reply, _, kept in CASES if kept}


def test_model_only_confirmation_leaves_failed_trends_out(candidates, answers):
    kept = confirm.confirmed_by_model(confirm.recorded_verdicts(candidates, answers))
    assert {r.article_id for r in kept.collect()} == {"dock-repairs", "island-school"}


def test_missing_replies_count_as_no(spark):
    prompts = spark.createDataFrame(
        [("tide table", ONSET, str(i), 0.5, "?") for i in range(3)],
        "query string, trend_onset_date date, article_id string, score double, prompt string")
    verdicts = confirm.callable_verdicts(prompts, lambda asked: ["yes"])
    assert sorted(r.verdict for r in verdicts.collect()) == [False, False, True]


def test_candidates_nobody_asked_about_are_not_joined_to_the_replies(spark, candidates, answers):
    replied = answers.where("failed OR (answer IS NOT NULL AND query != 'library hours')")
    trends, articles = confirm.mark_asked(candidates.select("query", "trend_onset_date").distinct(),
                                          candidates.select("article_id").distinct(), replied)
    marked = candidates.join(trends, ["query", "trend_onset_date"]).join(articles, "article_id")
    assert marked.where("trend_asked AND article_asked AND NOT trend_failed").count() == 3
    got, plain = confirm.recorded_verdicts(marked, replied), confirm.recorded_verdicts(candidates, replied)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, plain.collect())) and got.count() == len(CASES)
