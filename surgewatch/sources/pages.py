"""Search-analytics API pages: choosing the pages a paged pull reads, and flattening them.

A pull for one site and day asks for start_row 0, then start_row + row_limit, and so on; it
stops after a page that is empty or shorter than row_limit, or when the next page is missing.
Stored pages may include re-fetches of a start_row (the latest fetch wins) and stale pages past
the stop (never read).

The chain is followed over page metadata alone, a few numbers per page: by a window where a day's pages
line up, else by doubling joins, about log2(n) for n pages.  The pages' elements are read once the pages
are chosen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.session import materialize

DAY = ["site_url", "pull_date"]


def latest_fetches(pages: DataFrame) -> DataFrame:
    """One page per (site, day, start_row): the latest fetched_at, then the largest fetch_id."""
    w = Window.partitionBy("site_url", "pull_date", "start_row").orderBy(
        F.col("fetched_at").desc(), F.col("fetch_id").desc())
    return (pages.select("site_url", "pull_date", "start_row", "row_limit", "fetch_id",
                         "fetched_at",
                         F.when(F.col("rows").isNull(), F.lit(0))
                         .otherwise(F.size("rows.clicks")).cast("int").alias("n_rows"))
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn"))


def paged_search_scan(pages: DataFrame) -> DataFrame:
    """The pages a paged pull reads, per site and day, with their position in the chain.

    Output: site_url, pull_date, start_row, fetch_id, n_rows, pages_before.
    """
    return _pages_read(pages).drop("row_limit")


def incomplete_days(pages: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """(site_url, pull_date, reason, n_rows) of the days to pull again, for every site.

    A day is missing without a first page, empty if that page has no rows, and broken off if the
    last page read is full, as a further one should follow it.
    """
    days = pages.select("site_url").distinct().select(
        "site_url", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("pull_date"))
    wanted = pages.where(F.col("pull_date").between(F.lit(first_day), F.lit(last_day)))
    read = _pages_read(wanted).groupBy("site_url", "pull_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.max_by(F.col("n_rows") >= F.col("row_limit"), "pages_before").alias("full"))
    reason = (F.when(F.col("n_rows").isNull(), "missing").when(F.col("n_rows") == 0, "empty")
              .when(F.col("full"), "broken_off"))
    return (days.join(read, ["site_url", "pull_date"], "left")
            .select("site_url", "pull_date", reason.alias("reason"),
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
            .where("reason IS NOT NULL"))


def _pages_read(pages: DataFrame) -> DataFrame:
    """Pages of each day's chain.  Where a day's pages simply follow each other, each is read as long
    as all before it were full; days with stray pages in between are followed by joins."""
    page = [*DAY, "start_row"]
    meta = materialize(latest_fetches(pages).where("start_row >= 0").drop("fetched_at"), "page-list")
    in_day = Window.partitionBy(*DAY).orderBy("start_row")
    onward = F.when((F.col("row_limit") > 0) & (F.col("n_rows") >= F.col("row_limit")),
                    F.col("start_row") + F.col("row_limit"))
    follows = (F.col("start_row") == 0) | F.coalesce(F.lag(onward).over(in_day) == F.col("start_row"), F.lit(False))
    lined_up = (meta.withColumn("follows", follows)
                .select(*page, "fetch_id", "n_rows", "row_limit",
                        (F.row_number().over(in_day) - 1).alias("pages_before"),
                        F.min("follows").over(in_day).alias("is_read")))
    read = lined_up.where("is_read").drop("is_read")
    strayed = (read.select(*DAY, onward.alias("start_row"))
               .join(lined_up.where("NOT is_read"), page, "left_semi").select(*DAY).distinct())
    if strayed.isEmpty():
        return read
    strayed = materialize(strayed, "days-with-stray-pages")
    return read.join(strayed, DAY, "left_anti").unionByName(
        _followed(meta.join(strayed, DAY, "left_semi")))


def _followed(meta: DataFrame) -> DataFrame:
    """The same chains by doubling: links one page ahead give links two, four, eight pages ahead."""
    page = [*DAY, "start_row"]
    full = meta.where((F.col("row_limit") > 0) & (F.col("n_rows") >= F.col("row_limit")))
    links = (full.select(*page, (F.col("start_row") + F.col("row_limit")).alias("next"))
             .join(meta.select(*DAY, F.col("start_row").alias("next")), [*DAY, "next"], "left_semi"))
    read = meta.where("start_row = 0").select(*page, F.lit(0).alias("pages_before"))
    ahead = 1
    while True:
        further = materialize(read.join(links, page).select(
            *DAY, F.col("next").alias("start_row"), F.col("pages_before") + ahead), "pages-read")
        if further.isEmpty():
            break
        read = read.union(further)
        onward = links.select(*DAY, F.col("start_row").alias("next"), F.col("next").alias("after_next"))
        links = materialize(links.join(onward, [*DAY, "next"]).select(
            *page, F.col("after_next").alias("next")), "page-links")
        ahead *= 2
    return meta.join(read, page).select(*page, "fetch_id", "n_rows", "row_limit", "pages_before")


def search_response_flatten(pages: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """One typed fact row per element of the pages read.

    query = keys[0] and page = keys[1] unchanged; counts truncate toward zero and absent
    metrics are 0.  NULL elements, or elements whose keys are short or hold a NULL, are skipped.
    """
    chosen = paged_search_scan(pages) if chosen is None else chosen
    # Few pages are rejected (re-fetched or past the stop), so those are what is sent around.
    rejected = pages.select("fetch_id").join(chosen.select("fetch_id"), "fetch_id", "left_anti")
    read = pages.join(rejected, "fetch_id", "left_anti")
    elements = read.select("site_url", F.col("pull_date").alias("date"),
                           F.explode("rows").alias("e"))
    keys = F.col("e.keys")
    ok = (F.col("e").isNotNull() & keys.isNotNull() & (F.size(keys) >= 2)
          & ~F.exists(keys, lambda k: k.isNull()))
    return elements.where(ok).select(
        "site_url", "date",
        F.element_at(keys, 1).alias("query"),
        F.element_at(keys, 2).alias("page"),
        F.coalesce(F.col("e.clicks"), F.lit(0.0)).cast("long").alias("clicks"),
        F.coalesce(F.col("e.impressions"), F.lit(0.0)).cast("long").alias("impressions"),
        F.coalesce(F.col("e.ctr"), F.lit(0.0)).alias("ctr"),
        F.coalesce(F.col("e.position"), F.lit(0.0)).alias("position"))


def stamp_loaded(rows: DataFrame, loaded_at) -> DataFrame:
    """Fact rows without site_url, with ``ingested_at`` set to the load time."""
    return rows.drop("site_url").withColumn("ingested_at", F.lit(loaded_at).cast("timestamp"))
