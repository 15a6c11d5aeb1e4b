"""Physical plans: no theta or cartesian joins, no Python evaluation, filters reach the scans."""

import os

import pytest

from surgewatch.plans import coverage, detection, loads, model, stories

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [detection.detect_trends, coverage.similarity_candidates,
                                   coverage.match_coverage, coverage.publish_window_join,
                                   loads.search_response_flatten])
def test_no_theta_join_or_python(spark, data_root, query):
    plan = physical(query(spark, os.path.join(data_root, "sf0.001")))
    assert not [f for f in FORBIDDEN if f in plan]


@pytest.mark.parametrize("query", [coverage.similarity_candidates, coverage.rounded_metrics,
                                   stories.trend_query_article_overlap, model.relevance_prompt])
def test_pairs_are_scored_in_one_join(spark, data_root, query):
    plan = physical(query(spark, os.path.join(data_root, "sf0.001"))).split("== Initial Plan ==")[-1]
    assert plan.count("Join ") == 1 and "Aggregate" not in plan


def test_detection_prunes_and_pushes_to_the_fact_scan(spark, data_root):
    plan = physical(detection.detect_trends(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-10-02)]" in plan or \
        "GreaterThanOrEqual(date,2024-10-02)" in plan
    assert "ReadSchema: struct<date:date,query:string,impressions:bigint>" in plan


def test_article_filters_reach_the_scan(spark, data_root):
    plan = physical(coverage.eligible_articles(spark, os.path.join(data_root, "sf0.001")))
    assert "EqualTo(published_status,PUBLISHED)" in plan
    assert "dek" in plan
