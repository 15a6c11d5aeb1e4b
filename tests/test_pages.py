import datetime as dt

import pytest

from surgewatch.sources import pages as api_pages
from surgewatch.sources.tables import SEARCH_PAGE_SCHEMA

UTC = dt.timezone.utc
DAY = dt.date(2024, 12, 1)
T0 = dt.datetime(2024, 12, 4, tzinfo=UTC)


def element(i, keys=None):
    return (keys if keys is not None else [f"q{i}", f"/p{i}"], 1.9, 10.7, None, 2.0)


def pages_df(spark, pages):
    """pages: (fetch_id, start_row, row_limit, rows or None, fetched offset seconds)."""
    return spark.createDataFrame(
        [(fid, "site", DAY, start, limit, T0 + dt.timedelta(seconds=sec), rows)
         for fid, start, limit, rows, sec in pages], SEARCH_PAGE_SCHEMA)


def read_pages(spark, pages):
    return sorted((r.start_row, r.fetch_id, r.n_rows, r.pages_before)
                  for r in api_pages.paged_search_scan(pages_df(spark, pages)).collect())


@pytest.mark.parametrize("n_rows,requests", [(0, 1), (3, 2), (4, 3)])
def test_page_size_two(spark, n_rows, requests):
    elems = [element(i) for i in range(n_rows)]
    chunks = [elems[i:i + 2] for i in range(0, len(elems), 2)]
    if not chunks or len(chunks[-1]) == 2:
        chunks.append(None)
    pages = [(k, 2 * k, 2, rows, k) for k, rows in enumerate(chunks)]
    pages.append((99, 2 * len(chunks) + 2, 2, [element(50)], 99))
    got = read_pages(spark, pages)
    assert len(got) == requests
    assert [g[3] for g in got] == list(range(requests))


def test_latest_refetch_wins_and_stale_pages_are_not_read(spark):
    pages = [(1, 0, 2, [element(0), element(1)], 0), (2, 0, 2, [element(7), element(8)], 5),
             (3, 2, 2, [element(2)], 6), (4, 4, 2, [element(3), element(4)], 7)]
    assert read_pages(spark, pages) == [(0, 2, 2, 0), (2, 3, 1, 1)]


def test_missing_next_page_stops(spark):
    pages = [(1, 0, 2, [element(0), element(1)], 0), (2, 4, 2, [element(2)], 1)]
    assert read_pages(spark, pages) == [(0, 1, 2, 0)]


def test_flatten_types_and_skips(spark):
    pages = [(1, 0, 5, [element(0), None, element(1, ["only one"]), element(2, ["q", None]),
                        ("k q".split(), None, None, None, None)], 0)]
    rows = api_pages.search_response_flatten(pages_df(spark, pages)).collect()
    got = sorted((r.query, r.page, r.clicks, r.impressions, r.ctr, r.position) for r in rows)
    assert got == [("k", "q", 0, 0, 0.0, 0.0), ("q0", "/p0", 1, 10, 0.0, 2.0)]


def test_long_chain_with_stray_pages(spark):
    full = [element(0), element(1)]
    pages = [(k, 2 * k, 2, full, k) for k in range(21)] + [(50, 5, 2, full, 1), (51, 44, 2, full, 1)]
    assert read_pages(spark, pages) == [(2 * k, k, 2, k) for k in range(21)]


def test_a_long_day_beside_short_ones_is_followed_to_its_end(spark):
    row = (["wolf", "/w"], 1.0, 1.0, 1.0, 1.0)
    pages = [(n, "site", DAY, n, 1, T0, [row]) for n in range(70)]
    pages += [(100, "other", DAY, 0, 1, T0, [row]), (101, "other", DAY, 2, 1, T0, [row])]
    got = api_pages.paged_search_scan(spark.createDataFrame(pages, SEARCH_PAGE_SCHEMA)).collect()
    assert sorted((r.site_url, r.start_row, r.pages_before) for r in got) == [
        ("other", 0, 0), *[("site", n, n) for n in range(70)]]


def test_stray_pages_within_a_chain_are_passed_over(spark):
    full = [element(i) for i in range(5)]
    assert read_pages(spark, [(1, 0, 5, full, 0), (2, 3, 5, full, 0), (3, 5, 5, full, 0), (4, 8, 5, full, 0),
                              (5, 10, 5, full[:2], 0), (6, 15, 5, full, 0)]) == [
        (0, 1, 5, 0), (5, 3, 5, 1), (10, 5, 2, 2)]
