import datetime as dt

from pyspark.sql import functions as F

from surgewatch.session import fresh_database
from surgewatch.sources.tables import GAP_SCHEMA, SEARCH_FACT_SCHEMA
from surgewatch.sources.warehouse import Warehouse

UTC = dt.timezone.utc
D1, D2 = dt.date(2024, 12, 1), dt.date(2024, 12, 2)
T0 = dt.datetime(2024, 12, 5, tzinfo=UTC)


def facts(spark, rows):
    return spark.createDataFrame(
        [(d, q, "/p", 1, i, 0.1, 1.0, T0) for d, q, i in rows], SEARCH_FACT_SCHEMA)


def warehouse(spark):
    name, _ = fresh_database(spark, "test")
    wh = Warehouse(spark, name)
    wh.ensure_tables()
    return wh


def snapshot(wh):
    return sorted(tuple(r) for r in wh.fact_table().select("date", "query", "impressions").collect())


def test_ensure_tables_twice(spark):
    name, _ = fresh_database(spark, "test")
    wh = Warehouse(spark, name)
    first = {r.object_name: r.created for r in wh.ensure_tables().collect()}
    wh.append_facts(facts(spark, [(D1, "a", 1)]))
    second = {r.object_name: r.created for r in wh.ensure_tables().collect()}
    assert first == {"search_facts": True, "gap_history": True, "best_match": True,
                     "not_covered": True}
    assert second == {"search_facts": False, "gap_history": False, "best_match": False,
                      "not_covered": False}
    assert wh.fact_table().count() == 1


def test_replace_days_keeps_days_without_new_rows(spark):
    wh = warehouse(spark)
    wh.append_facts(facts(spark, [(D1, "a", 1), (D1, "b", 2), (D2, "c", 3)]))
    wh.replace_days(facts(spark, [(D2, "z", 9)]))
    assert snapshot(wh) == [(D1, "a", 1), (D1, "b", 2), (D2, "z", 9)]
    wh.replace_days(facts(spark, []))
    assert snapshot(wh) == [(D1, "a", 1), (D1, "b", 2), (D2, "z", 9)]
    wh.replace_days(facts(spark, [(D2, "z", 9)]))
    assert snapshot(wh) == [(D1, "a", 1), (D1, "b", 2), (D2, "z", 9)]


def test_reload_and_clear(spark):
    wh = warehouse(spark)
    wh.append_facts(facts(spark, [(D1, "a", 1)]))
    wh.reload_facts(facts(spark, [(D2, "n", 5)]))
    assert snapshot(wh) == [(D2, "n", 5)]
    wh.reload_facts(None)
    assert snapshot(wh) == []


def gap_rows(spark, queries):
    return spark.createDataFrame(
        [(q, D1, 5.0, 500, None, None, None, None, None, None, None, 0.0, "no_coverage")
         for q in queries], GAP_SCHEMA)


def test_run_snapshot_replaces_day_and_empty_clears(spark):
    wh = warehouse(spark)
    wh.write_run_snapshot(gap_rows(spark, ["a", "b"]), D1, T0)
    wh.write_run_snapshot(gap_rows(spark, ["c"]), D2, T0)
    wh.write_run_snapshot(gap_rows(spark, ["c"]), D2, T0)
    got = sorted((r.run_date, r.query) for r in wh.gap_table().collect())
    assert got == [(D1, "a"), (D1, "b"), (D2, "c")]
    wh.write_run_snapshot(gap_rows(spark, []), D1, T0)
    assert sorted((r.run_date, r.query) for r in wh.gap_table().collect()) == [(D2, "c")]
    assert wh.gap_table().where(F.col("calculated_at").isNull()).count() == 0


def test_views_read_the_gap_table(spark):
    wh = warehouse(spark)
    rows = spark.createDataFrame([
        ("q", D1, 5.0, 500, "x", "h", "News", "S", "/x", T0, 10.0, 0.5, "within_24h"),
        ("q", D1, 5.0, 500, "y", "h", "News", "S", "/y", T0, -100.0, 0.5, "ahead_of_trend"),
    ], GAP_SCHEMA)
    wh.write_run_snapshot(rows, D2, T0)
    best = spark.table(wh.best_match_view).collect()
    assert [r.article_id for r in best] == ["y"]


def test_ingest_date_range(spark):
    from surgewatch.config import Settings
    from surgewatch.plans.loads import ingest_date_range

    s = Settings(as_of=dt.datetime(2025, 1, 3, 6, tzinfo=UTC))
    daily = [r.date for r in ingest_date_range(spark, s).collect()]
    full = [r.date for r in ingest_date_range(spark, s, backfill=True).collect()]
    assert daily == [dt.date(2024, 12, 31)]
    assert len(full) == 90 and full[0] == dt.date(2024, 10, 3) and full[-1] == dt.date(2024, 12, 31)


def test_backfill_goes_on_after_a_stop(spark, monkeypatch):
    """The second run has a later clock; it loads only what the first one had not committed."""
    from surgewatch.config import Settings
    from surgewatch.plans import loads
    from surgewatch.sources.tables import SEARCH_PAGE_SCHEMA
    days = [dt.date(2024, 12, n) for n in (1, 2, 3)]
    pages = spark.createDataFrame([(n, "site", d, 0, 5, T0, [([f"q{n}", "/p"], 1.0, 1.0, 1.0, 1.0)])
                                   for n, d in enumerate(days)], SEARCH_PAGE_SCHEMA)
    wh, load = warehouse(spark), loads.ingest_days

    def stopping(wh, pages, first, *rest):
        if first == days[1]:
            raise KeyboardInterrupt
        load(wh, pages, first, *rest)

    clock = dt.datetime(2025, 1, 3, 6, tzinfo=UTC)
    with monkeypatch.context() as patch:
        patch.setattr(loads, "ingest_days", stopping)
        try:
            loads.backfill(wh, pages, Settings(as_of=clock))
        except KeyboardInterrupt:
            pass
    assert snapshot(wh) == [(days[0], "q0", 1)]
    assert loads.backfill(wh, pages, Settings(as_of=clock + dt.timedelta(hours=1))) == days[1:]
    assert snapshot(wh) == [(d, f"q{n}", 1) for n, d in enumerate(days)]
    assert loads.backfill(wh, pages, Settings(as_of=clock)) == days
