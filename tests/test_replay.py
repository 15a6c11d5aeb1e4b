"""Replayed runs of many days.  The searches are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from surgewatch.config import Settings
from surgewatch.operators import replay, series
from surgewatch.session import fresh_database
from surgewatch.plans import loads
from surgewatch.sources.tables import ARTICLE_SCHEMA, SEARCH_FACT_SCHEMA, TableSet
from surgewatch.sources.warehouse import Warehouse
from tests.helpers import day

UTC = dt.timezone.utc


def _loaded(n, **later):
    return dt.datetime.combine(day(n), dt.time(6), tzinfo=UTC) + dt.timedelta(**later)


def _facts(spark):
    """Two weeks of searches; some are loaded days later, at a run's very start or just after it."""
    rng, found = random.Random(5), []
    for n in range(1, 15):
        for query in ("wolf", "Wolf", "quiet", *(f"storm {i}" for i in range(20))):
            value = rng.choice([10, 10, 20, None, -5]) if n < 8 else rng.choice([60, 90, 200, None])
            at = rng.choice([None, _loaded(n), _loaded(n + 1), _loaded(n + 2, microseconds=1), _loaded(n + 4, hours=-7)])
            found.append((day(n), query, "/p", 0, 3 if query == "quiet" else value, 0.0, 1.0, at))
    return spark.createDataFrame(found, SEARCH_FACT_SCHEMA)


def test_each_replayed_run_detects_what_was_known_then(spark):
    facts, settings = _facts(spark), Settings(search_lookback_days=11)
    first, last = day(9), day(16)
    got = replay.trends_per_run(replay.known_totals(facts, first, last, settings), last, settings)
    expected = []
    for n in range(9, 17):
        known = facts.where(F.col("ingested_at").isNull() | (F.col("ingested_at") <= F.lit(_loaded(n))))
        expected += [(day(n), *t) for t in series.detect_trends(known, settings.with_(as_of=_loaded(n))).collect()]
    assert sorted(map(tuple, got.collect())) == sorted(expected) and len(expected) > 5


def test_longer_replays_take_no_more_jobs(spark, tmp_path):
    _facts(spark).write.parquet(f"{tmp_path}/search_facts.parquet")
    spark.createDataFrame([], ARTICLE_SCHEMA).write.parquet(f"{tmp_path}/articles.parquet")
    warehouse = Warehouse(spark, fresh_database(spark, "test")[0])
    warehouse.ensure_tables()
    jobs = []
    for name, last in (("two days", day(10)), ("eight days", day(16))):
        spark.sparkContext.setJobGroup(name, name)
        loads.replay(warehouse, TableSet(spark, str(tmp_path)), day(9), last, Settings())
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(name)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] < 1.5 * jobs[0]
