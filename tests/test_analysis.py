import datetime as dt
import random

from pyspark.sql import functions as F

from surgewatch.operators import classifier, graph
from surgewatch.sources.tables import SEARCH_FACT_SCHEMA

UTC = dt.timezone.utc
D0 = dt.date(2024, 12, 1)


def test_story_groups_match_union_find(spark):
    rng = random.Random(3)
    trends = [(f"t{i}", D0 + dt.timedelta(days=i % 5)) for i in range(40)]
    edges = [(*rng.choice(trends), f"a{rng.randint(0, 30)}") for _ in range(35)]
    parent = {t: t for t in trends}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_article = {}
    for q, d, a in edges:
        by_article.setdefault(a, []).append((q, d))
    for members in by_article.values():
        for m in members[1:]:
            parent[find(m)] = find(members[0])
    groups = {}
    for t in trends:
        groups.setdefault(find(t), []).append(t)
    expected = {}
    for members in groups.values():
        first = min(members, key=lambda t: (t[1], t[0]))
        for q, d in members:
            expected[(q, d)] = (first[0], first[1], len(members))
    tdf = spark.createDataFrame(trends, "query string, trend_onset_date date")
    mdf = spark.createDataFrame(edges, "query string, trend_onset_date date, article_id string")
    got = {(r.query, r.trend_onset_date): (r.group_query, r.group_onset, r.group_size)
           for r in graph.trend_topic_groups(tdf, mdf).collect()}
    assert got == expected


def synthetic_facts(spark, n_days=40, n_queries=3000):
    rng = random.Random(11)
    rows = []
    for q in range(n_queries):
        for d in rng.sample(range(n_days), rng.randint(1, 12)):
            rows.append((D0 + dt.timedelta(days=d), f"Q{q}" if q % 3 else f"q{q}", "/p",
                         1, rng.randint(0, 500) if q % 97 else 200_000, None, None, None))
    return spark.createDataFrame(rows, SEARCH_FACT_SCHEMA)


def test_classifier_beats_chance_on_held_out_pairs(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        score = rng.random()
        rows.append((f"q{i}", D0, f"a{i}", float(score > 0.5 or rng.random() < 0.1), score,
                     float(rng.randint(1, 4)), 3.0, 12.0, score, rng.uniform(-100, 300), 0.0, "News"))
    df = spark.createDataFrame(rows, "query string, trend_onset_date date, article_id string, "
                                     "label double, score double, shared_tokens double, "
                                     "n_query_tokens double, n_article_tokens double, "
                                     "query_coverage double, gap double, abs_gap double, "
                                     "section string")
    df = df.withColumn("abs_gap", F.abs("gap"))
    train, test = df.where(F.col("article_id") < "a3"), df.where(F.col("article_id") >= "a3")
    model = classifier.fit_relevance(train)
    assert classifier.held_out_auc(model, test) > 0.8
