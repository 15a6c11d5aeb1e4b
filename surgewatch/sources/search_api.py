"""Live pulls from the search-analytics API as a Spark Python Data Source.

Each (site, day) is one input partition, fetched on an executor: the reader asks for
start_row 0, then start_row + row_limit, ..., and stops after an empty or short page, exactly as
the stored-page chain (``sources.pages``) expects.  Every page fetched becomes one row with the
stored page schema, so a pull can be appended to the page store and flattened with
``search_response_flatten``.

The HTTP client is injected: ``fetch(site_url, day, start_row, row_limit)`` returns the list of
page elements (dicts with ``keys`` and the four metrics).  It must be picklable, since the
readers run in executor Python workers.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from surgewatch.sources.tables import SEARCH_PAGE_SCHEMA

PageFetcher = Callable[[str, dt.date, int, int], list]


class DayPartition(InputPartition):
    def __init__(self, site_url: str, day: str):
        super().__init__((site_url, day))
        self.site_url = site_url
        self.day = day


def _fetch_id(run_id: str, site: str, day: dt.date, start: int) -> int:
    digest = hashlib.sha1(f"{run_id}|{site}|{day}|{start}".encode()).digest()
    return int.from_bytes(digest[:8], "big") & 0x7FFF_FFFF_FFFF_FFFF


def _element(e) -> tuple | None:
    if e is None:
        return None
    return (e.get("keys"), e.get("clicks"), e.get("impressions"), e.get("ctr"), e.get("position"))


class _PageReader(DataSourceReader):
    def __init__(self, options: dict, fetch: PageFetcher):
        self.sites = [s for s in options.get("sites", "").split(",") if s]
        self.first = dt.date.fromisoformat(options["first_day"])
        self.last = dt.date.fromisoformat(options.get("last_day", options["first_day"]))
        self.row_limit = int(options.get("row_limit", "25000"))
        self.run_id = options.get("run_id", "")
        self.fetch = fetch

    def partitions(self):
        days = (self.last - self.first).days + 1
        return [DayPartition(site, (self.first + dt.timedelta(days=i)).isoformat())
                for site in self.sites for i in range(days)]

    def read(self, partition: DayPartition) -> Iterator[tuple]:
        day = dt.date.fromisoformat(partition.day)
        start = 0
        while True:
            elements = self.fetch(partition.site_url, day, start, self.row_limit) or []
            fetched_at = dt.datetime.now(dt.timezone.utc)
            rows = [_element(e) for e in elements] or None
            yield (_fetch_id(self.run_id, partition.site_url, day, start), partition.site_url, day,
                   start, self.row_limit, fetched_at, rows)
            if len(elements) < self.row_limit:
                return
            start += self.row_limit


def register_search_api(spark: SparkSession, fetch: PageFetcher, name: str = "search_analytics") -> str:
    """Register a data source named ``name`` that pulls pages with ``fetch``; returns the name."""

    class SearchAnalyticsSource(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return SEARCH_PAGE_SCHEMA

        def reader(self, schema):
            return _PageReader(self.options, fetch)

    spark.dataSource.register(SearchAnalyticsSource)
    return name


def pull_pages(spark: SparkSession, source: str, sites: list[str], first_day: dt.date,
               last_day: dt.date, row_limit: int = 25_000, run_id: str | None = None) -> DataFrame:
    """Pages pulled from the API for every site and day in the range, one task per site-day.

    Every evaluation calls the API again, so land the result once (append it to the page
    store, or ``session.materialize`` it) before using it twice.  Fetch ids derive from
    (run_id, site, day, start_row); ``run_id`` defaults to the pull's start time.
    """
    run_id = run_id or dt.datetime.now(dt.timezone.utc).isoformat()
    return (spark.read.format(source)
            .option("run_id", run_id)
            .option("sites", ",".join(sites))
            .option("first_day", first_day.isoformat())
            .option("last_day", last_day.isoformat())
            .option("row_limit", str(row_limit))
            .load())
