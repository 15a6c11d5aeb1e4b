import datetime as dt
import os


from surgewatch.config import Settings
from surgewatch.operators import series
from surgewatch.sources.tables import SEARCH_FACT_SCHEMA, SEARCH_PAGE_SCHEMA
from surgewatch.streaming import jobs
from surgewatch.streaming.state import PartitionedStore

UTC = dt.timezone.utc
D0 = dt.date(2024, 11, 1)


def land(spark, df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_alerts_follow_late_rows_across_batches_and_restart(spark, scratch):
    landing, root = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    os.makedirs(landing)
    s = Settings(as_of=dt.datetime(2024, 11, 25, 6, tzinfo=UTC))
    t_load = dt.datetime(2024, 11, 24, tzinfo=UTC)

    def rows(q, values, start=1, load=t_load):
        return [(D0 + dt.timedelta(days=start + i - 1), q, "/p", 0, v, None, None, load)
                for i, v in enumerate(values)]
    first = rows("q", [100] * 14 + [500, 500]) + rows("r", [10] * 16)
    land(spark, spark.createDataFrame(first, SEARCH_FACT_SCHEMA), landing, "batch1")
    jobs.trend_alerts(spark, landing, root, s).awaitTermination()
    store = PartitionedStore(spark, os.path.join(root, "alerts"), "trend_onset_date", jobs.ALERT_SCHEMA)
    assert [(r.query, r.trend_onset_date) for r in store.read().collect()] == [("q", D0 + dt.timedelta(14))]
    late = rows("q", [2000], start=14, load=t_load + dt.timedelta(hours=5))
    land(spark, spark.createDataFrame(late, SEARCH_FACT_SCHEMA), landing, "batch2")
    jobs.trend_alerts(spark, landing, root, s).awaitTermination()
    everything = spark.createDataFrame(first + late, SEARCH_FACT_SCHEMA)
    expected = sorted(tuple(r) for r in series.detect_trends(everything, s).collect())
    got = sorted(tuple(r)[:4] for r in store.read().collect())
    assert got == expected


def test_page_stream_rebuilds_days_from_all_pages(spark, scratch):
    landing, root = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    os.makedirs(landing)
    day = dt.date(2024, 12, 1)
    t0 = dt.datetime(2024, 12, 4, tzinfo=UTC)

    def page(fid, start, rows, sec):
        return (fid, "site", day, start, 2, t0 + dt.timedelta(seconds=sec), rows)
    el = [(["a", "/1"], 1.0, 2.0, None, None), (["b", "/2"], 1.0, 3.0, None, None),
          (["c", "/3"], 1.0, 4.0, None, None)]
    land(spark, spark.createDataFrame([page(1, 0, el[:2], 0)], SEARCH_PAGE_SCHEMA), landing, "p1")
    jobs.ingest_pages(spark, landing, root).awaitTermination()
    facts = PartitionedStore(spark, os.path.join(root, "facts"), "date", SEARCH_FACT_SCHEMA)
    assert sorted(r.query for r in facts.read().collect()) == ["a", "b"]
    land(spark, spark.createDataFrame([page(2, 2, el[2:], 9), page(1, 0, el[:2], 0)],
                                      SEARCH_PAGE_SCHEMA), landing, "p2")
    jobs.ingest_pages(spark, landing, root).awaitTermination()
    got = sorted((r.query, r.ingested_at) for r in facts.read().collect())
    later = t0 + dt.timedelta(seconds=9)
    assert [q for q, _ in got] == ["a", "b", "c"]
    assert {t.replace(tzinfo=None) for _, t in got} == {later.replace(tzinfo=None)}


def test_alert_stream_over_the_table_equals_batch_detection(spark, data_root):
    from surgewatch.plans import detection, streams
    for folder in ("sf0.001", "odd"):
        tables = os.path.join(data_root, folder)
        if not os.path.isdir(tables):
            tables = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
        alerts = streams.stream_trend_alerts(spark, tables)
        got = sorted(tuple(r)[:4] for r in alerts.collect())
        want = sorted(tuple(r) for r in detection.detect_trends(spark, tables).collect())
        assert got == want
        assert alerts.where("first_alerted_at IS NULL").count() == 0


def test_alerts_recompute_only_touched_queries_yet_match_batch(spark, scratch):
    landing, root = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    os.makedirs(landing)
    s = Settings(as_of=dt.datetime(2024, 11, 25, 6, tzinfo=UTC))
    t0 = dt.datetime(2024, 11, 24, tzinfo=UTC)

    def rows(q, values, start=1, hours=0):
        load = t0 + dt.timedelta(hours=hours)
        return [(D0 + dt.timedelta(days=start + i - 1), q, "/p", 0, v, None, None, load)
                for i, v in enumerate(values)]
    batches = [rows("a", [100] * 14 + [500, 500]) + rows("b", [50] * 14 + [400, 400]),
               rows("b", [2000], start=15, hours=1),
               rows("c", [100] * 3, start=17, hours=2) + rows("a", [100], start=17, hours=2),
               rows("a", [900], start=10, hours=3)]
    everything = []
    for i, batch in enumerate(batches):
        everything += batch
        land(spark, spark.createDataFrame(batch, SEARCH_FACT_SCHEMA), landing, f"b{i}")
        jobs.trend_alerts(spark, landing, root, s).awaitTermination()
        store = PartitionedStore(spark, os.path.join(root, "alerts"), "trend_onset_date",
                                 jobs.ALERT_SCHEMA)
        got = sorted(tuple(r)[:4] for r in store.read().collect())
        want = sorted(tuple(r) for r in series.detect_trends(
            spark.createDataFrame(everything, SEARCH_FACT_SCHEMA), s).collect())
        assert got == want, i


def _page(fid, day, rows, hours):
    return (fid, "site", day, 0, 5, dt.datetime(2024, 12, 4, hours, tzinfo=UTC), rows)


def test_a_day_refetched_as_empty_loses_its_rows(spark, scratch):
    landing, root = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    os.makedirs(landing)
    days = [dt.date(2024, 12, 1), dt.date(2024, 12, 2)]
    found = [(["a", "/1"], 1.0, 2.0, None, None)]
    land(spark, spark.createDataFrame([_page(i, d, found, 0) for i, d in enumerate(days)],
                                      SEARCH_PAGE_SCHEMA), landing, "p1")
    jobs.ingest_pages(spark, landing, root).awaitTermination()
    land(spark, spark.createDataFrame([_page(9, days[0], None, 5)], SEARCH_PAGE_SCHEMA), landing, "p2")
    jobs.ingest_pages(spark, landing, root).awaitTermination()
    facts = PartitionedStore(spark, os.path.join(root, "facts"), "date", SEARCH_FACT_SCHEMA)
    assert [r.date for r in facts.read().collect()] == days[1:]


def test_a_batch_that_runs_again_is_counted_once(spark, scratch, monkeypatch):
    landing, root = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    os.makedirs(landing)
    s = Settings(as_of=dt.datetime(2024, 11, 25, 6, tzinfo=UTC))
    rows = [(D0 + dt.timedelta(days=i), "q", "/p", 0, v, None, None, dt.datetime(2024, 11, 24, tzinfo=UTC))
            for i, v in enumerate([100] * 14 + [500, 500])]
    land(spark, spark.createDataFrame(rows, SEARCH_FACT_SCHEMA), landing, "b1")

    def stop(self, rows):
        raise RuntimeError("stopped after the roll-up was written")
    with monkeypatch.context() as patch:
        patch.setattr(PartitionedStore, "overwrite", stop)
        try:
            jobs.trend_alerts(spark, landing, root, s).awaitTermination()
        except Exception as err:
            assert "stopped after" in str(err)
    jobs.trend_alerts(spark, landing, root, s).awaitTermination()
    store = PartitionedStore(spark, os.path.join(root, "alerts"), "trend_onset_date", jobs.ALERT_SCHEMA)
    assert [(r.query, r.peak_impressions) for r in store.read().collect()] == [("q", 500)]


def test_a_corrected_article_moves_its_match(spark, scratch):
    from surgewatch.sources.tables import ARTICLE_SCHEMA, GAP_SCHEMA
    landing, root = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    os.makedirs(landing)
    s = Settings(as_of=dt.datetime(2024, 12, 20, 6, tzinfo=UTC))
    onset = dt.date(2024, 12, 10)
    trends = spark.createDataFrame([("lighthouse", onset, 500, 5.0), ("seagulls", onset, 400, 4.0)],
                                   "query string, trend_onset_date date, peak_impressions long, "
                                   "spike_ratio double")

    def publish(name, headline):
        values = {"article_id": "A1", "headline": headline, "display_date": "2024-12-10T12:00:00Z",
                  "primary_section": "Local", "published_status": "PUBLISHED"}
        land(spark, spark.createDataFrame([tuple(values.get(f.name) for f in ARTICLE_SCHEMA)],
                                          ARTICLE_SCHEMA), landing, name)
        jobs.article_coverage(spark, landing, root, trends, s).awaitTermination()
        stored = PartitionedStore(spark, os.path.join(root, "gaps"), "trend_onset_date", GAP_SCHEMA)
        return {r.query: r.article_id for r in stored.read().collect()}
    assert publish("a1", "Lighthouse reopens") == {"lighthouse": "A1", "seagulls": None}
    assert publish("a2", "Seagulls return") == {"lighthouse": None, "seagulls": "A1"}


def test_streams_read_tables_of_several_files(spark, data_root, scratch):
    from surgewatch.plans import detection, streams
    source = os.path.join(data_root, "sf0.001")
    for name in ("search_facts", "articles", "search_pages"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(
            os.path.join(scratch, f"{name}.parquet"))
    got = sorted(tuple(r)[:4] for r in streams.stream_trend_alerts(spark, scratch).collect())
    assert got == sorted(tuple(r) for r in detection.detect_trends(spark, source).collect())
    assert (streams.stream_ingest_search_pages(spark, scratch).count()
            == streams.stream_ingest_search_pages(spark, source).count() > 0)
    assert (streams.stream_article_coverage(spark, scratch).where("article_id IS NOT NULL").count()
            == streams.stream_article_coverage(spark, source).where("article_id IS NOT NULL").count() > 0)


def test_streams_read_exactly_the_table(spark, data_root, scratch):
    """A partitioned table is read whole, and an old copy beside the table isn't read at all."""
    from surgewatch.plans import streams
    source = os.path.join(data_root, "sf0.001")
    facts = spark.read.parquet(f"{source}/search_facts.parquet")
    facts.write.partitionBy("date").parquet(f"{scratch}/search_facts.parquet")
    facts.write.parquet(f"{scratch}/search_facts.parquet.bak")
    pages = spark.read.parquet(f"{source}/search_pages.parquet")
    pages.write.partitionBy("pull_date").parquet(f"{scratch}/search_pages.parquet")
    for query, columns in ((streams.stream_trend_alerts, ["query", "trend_onset_date", "peak_impressions"]),
                           (streams.stream_ingest_search_pages, ["date", "query", "page", "impressions"])):
        got, want = (sorted(map(tuple, query(spark, tables).select(*columns).collect()))
                     for tables in (scratch, source))
        assert got == want and want
