
from surgewatch.session import materialize
from surgewatch.sources import pages as api_pages
from surgewatch.sources.search_api import pull_pages, register_search_api


class DictFetcher:
    """Serves page elements from an in-memory list per (site, day), like a paged API."""

    def __init__(self, elements):
        self.elements = elements

    def __call__(self, site, day, start, limit):
        return self.elements.get((site, day.isoformat()), [])[start:start + limit]


def test_live_pull_round_trips_through_the_page_chain(spark, data_root):
    import os
    tables = os.path.join(data_root, "sf0.001")
    stored = spark.read.parquet(os.path.join(tables, "search_pages.parquet"))
    flat = api_pages.search_response_flatten(stored)
    days = [r.date for r in flat.select("date").distinct().orderBy("date").limit(5).collect()]
    rows = flat.where(flat.date.isin(days)).orderBy("date", "query", "page").collect()
    elements = {}
    for r in rows:
        elements.setdefault((r.site_url, r.date.isoformat()), []).append(
            {"keys": [r.query, r.page], "clicks": float(r.clicks),
             "impressions": float(r.impressions), "ctr": r.ctr, "position": r.position})
    sites = sorted({k[0] for k in elements})
    source = register_search_api(spark, DictFetcher(elements), "search_analytics_test")
    pulled = materialize(pull_pages(spark, source, sites, min(days), max(days), row_limit=7))
    n_pages = {(r.site_url, r.pull_date.isoformat()): r.n for r in
               pulled.groupBy("site_url", "pull_date").count().withColumnRenamed("count", "n").collect()}
    for key, elems in elements.items():
        assert n_pages[key] == len(elems) // 7 + 1
    again = api_pages.search_response_flatten(pulled).collect()
    got = sorted((r.date, r.query, r.page, r.clicks, r.impressions) for r in again)
    want = sorted((r.date, r.query, r.page, r.clicks, r.impressions) for r in rows)
    assert got == want


def test_pull_and_ingest_replaces_the_lagged_day(spark):
    import datetime as dt

    from surgewatch.config import Settings
    from surgewatch.plans.loads import pull_and_ingest
    from surgewatch.session import fresh_database
    from surgewatch.sources.warehouse import Warehouse

    s = Settings(as_of=dt.datetime(2024, 12, 10, 6, tzinfo=dt.timezone.utc))
    day = "2024-12-07"
    elements = {("site", day): [{"keys": ["q", "/p"], "clicks": 1.0, "impressions": 4.0,
                                 "ctr": 0.25, "position": 3.0}] * 3}
    source = register_search_api(spark, DictFetcher(elements), "search_analytics_ingest")
    name, _ = fresh_database(spark, "test")
    wh = Warehouse(spark, name)
    wh.ensure_tables()
    assert str(pull_and_ingest(wh, spark, source, ["site"], s, row_limit=2)) == day
    rows = wh.fact_table().collect()
    assert len(rows) == 3 and {str(r.date) for r in rows} == {day}
