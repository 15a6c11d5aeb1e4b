"""Queries over a small made-up newsroom whose results can be worked out by hand.

"wolf park" and "storm watch" are searched 10 times a day; the first trends once, the second twice.
"""

import datetime as dt

import pytest

from surgewatch.config import Settings
from surgewatch.plans import coverage, exports, loads, model, stories
from surgewatch.session import fresh_database
from surgewatch.sources.tables import ARTICLE_SCHEMA, SEARCH_FACT_SCHEMA, SEARCH_PAGE_SCHEMA, TableSet
from surgewatch.sources.warehouse import Warehouse
from tests.helpers import day, facts_from_series

UTC = dt.timezone.utc
NOW = dt.datetime(2025, 1, 3, 6, tzinfo=UTC)
WOLVES = ("wolf park", day(6))


def article(name, headline, slug, when, section="News", status="PUBLISHED"):
    return (name, headline, None, slug, when, section, "A. Writer", f"/{name}", status)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("newsroom"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    facts_from_series(spark, {
        "wolf park": [10] * 5 + [100, 120],
        "storm watch": [10] * 5 + [100, 100] + [10] * 14 + [150, 150]}).write.parquet(f"{folder}/search_facts.parquet")
    write("articles", [
        article("near", "Wolf park opens", "wolf-park", "2024-11-06T12:00:00Z"),
        article("far", "Wolf numbers rise again across northern valleys", "wolf", "2024-11-08T00:00:00Z"),
        article("draft", "Wolf park opens", "wolf-park", "2024-11-06T12:00:00Z", status="DRAFT"),
        article("game", "Wolf park", "wolf-park", "2024-11-06T12:00:00Z", section="Games"),
        article("bare", None, "wolf-park", "2024-11-06T12:00:00Z"),
        article("loose", "Wolf park", "wolf-park", "2024-11-06T12:00:00Z", section=None),
        article("old", "Wolf park", "wolf-park", "2024-09-04T23:59:59Z")], ARTICLE_SCHEMA)
    write("model_answers", [(1, *WOLVES, "near", "No, another park.", False, NOW),
                            (2, *WOLVES, "far", "Yes.", False, NOW)],
          "answer_id long, query string, trend_onset_date date, article_id string, answer string, "
          "failed boolean, answered_at timestamp")
    text = "clicks string, impressions string, ctr string, position string"
    write("query_totals", [("wolf park", "50", "1000", "5%", "2.5"), ("rare moth", "1", "10", "10%", "9"),
                           ("our paper", "900", "9000", "10%", "1")], f"query string, {text}")
    write("chart_days", [(f"2024-12-{d}", "9", "99", "9%", "3") for d in range(28, 18, -1)], f"date string, {text}")
    write("brand_terms", [("our paper",)], "term string")
    write("search_pages", [(1, "site", day(1), 0, 5, NOW, [(["Wolf", "/w"], 2.9, 7.0, 0.5, 1.5)] * 2)],
          SEARCH_PAGE_SCHEMA)
    return folder


def rows(df, *columns):
    return sorted(tuple(r) for r in (df.select(*columns) if columns else df).collect())


def test_only_recent_published_stories_count(spark, tables):
    assert rows(coverage.eligible_articles(spark, tables), "article_id") == [("far",), ("near",)]


def test_strong_match_is_a_gap_row_and_the_rest_is_uncovered(spark, tables):
    shape = ["query", "trend_onset_date", "peak_impressions", "article_id", "gap_hours", "match_score", "gap_status"]
    matched = [(*WOLVES, 120, "near", 12.0, 0.667, "within_24h")]
    missed = [("storm watch", day(6), 100, None, None, 0.0, "no_coverage"),
              ("storm watch", day(22), 150, None, None, 0.0, "no_coverage")]
    assert rows(coverage.matched_gap_rows(spark, tables), *shape) == matched
    assert rows(coverage.uncovered_trends(spark, tables), *shape) == missed
    assert rows(coverage.gap_table_union(spark, tables), *shape) == missed + matched


def test_model_overrules_the_keyword_score(spark, tables):
    assert rows(model.confirmed_candidates(spark, tables)) == [(*WOLVES, "far", 1 / 8)]


def test_shared_words_explain_a_candidate(spark, tables):
    assert rows(stories.trend_query_article_overlap(spark, tables)) == [
        (*WOLVES, "far", ["wolf"], ["park"], 6), (*WOLVES, "near", ["park", "wolf"], [], 1)]


def test_planted_uplift_is_detected_on_its_first_day(spark, tables):
    bounds = rows(exports.calendar_bounds(spark, tables))
    first = dt.date(2024, 12, 26)
    assert bounds == [(dt.date(2024, 12, 19), dt.date(2024, 12, 28), 10, first)]
    assert rows(exports.uplift_detection_backtest(spark, tables)) == [
        ("rare moth", False, None, None, None), ("wolf park", True, first, 500, 5.0)]


def test_pulled_rows_carry_their_load_time(spark, tables):
    got = loads.audit_stamp(spark, tables)
    assert got.where(got["ingested_at"] == NOW).count() == 2
    assert rows(got.drop("ingested_at")) == [(day(1), "Wolf", "/w", 2, 7, 0.5, 1.5)] * 2


def test_replayed_runs_know_only_their_past(spark, tables):
    wh = Warehouse(spark, fresh_database(spark, "test")[0])
    wh.ensure_tables()
    for last in (day(8), day(7)):
        loads.replay(wh, TableSet(spark, tables), day(6), last, Settings())
    got = wh.gap_table().where("query = 'wolf park'")
    assert rows(got, "run_date", "article_id") == [(day(6), None), (day(7), "near"), (day(8), "near")]


def test_history_reaches_back_93_days(spark, tmp_path):
    assert loads.search_history_scan(spark, str(tmp_path)).count() == 0
    dates = [dt.date(2024, 10, 1), dt.date(2024, 10, 2), dt.date(2024, 10, 2), dt.date(2025, 2, 1)]
    spark.createDataFrame([(d, "q", "/p", 1, 1, 1.0, 1.0, None) for d in dates],
                          SEARCH_FACT_SCHEMA).write.parquet(f"{tmp_path}/search_facts.parquet")
    assert rows(loads.search_history_scan(spark, str(tmp_path)), "date") == [(d,) for d in dates[1:]]
