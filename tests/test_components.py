import datetime as dt

from surgewatch.operators.components import connected_components
from surgewatch.operators.graph import trend_topic_groups


def test_components_of_a_chain_a_star_and_a_pair(spark):
    links = ([(i + 1, i) for i in range(100, 300)] + [(50, i) for i in range(51, 90)]
             + [(7, 9), (9, 7), (8, 8), (None, 3)])
    got = connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y")
    want = ({i: 100 for i in range(100, 301)} | {i: 50 for i in range(50, 90)} | {7: 7, 9: 7})
    assert {r.node: r.component for r in got.collect()} == want
    assert got.count() == len(want)


def test_a_chain_of_a_thousand_trends_is_one_story(spark):
    day = dt.date(2024, 11, 1)
    trends = [(f"q{i:04}", day) for i in range(1000)]
    matches = [(q, day, f"a{i + k}") for i, (q, _) in enumerate(trends) for k in (0, 1)]
    key = "query string, trend_onset_date date"
    groups = trend_topic_groups(spark.createDataFrame(trends + [("alone", day)], key),
                                spark.createDataFrame(matches, key + ", article_id string"))
    assert {(r.group_query, r.group_size) for r in groups.collect()} == {("q0000", 1000), ("alone", 1)}
