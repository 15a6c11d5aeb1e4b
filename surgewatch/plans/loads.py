"""Jobs that write the stored tables, and entry points that show the tables they leave.

The jobs (``ingest_day``, ``pull_and_ingest``, ``backfill``, ``seed_from_files``,
``daily_coverage_run``) take a ``Warehouse`` and write to it.  The entry points of the form ``(spark, tables_dir)`` set up a fresh database in
the shared folder, start its tables from the given ones where the job expects earlier contents,
run the job and return the table it leaves.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.config import Settings
from surgewatch.operators import confirm, matching, reports, series
from surgewatch.operators.replay import replayed_runs
from surgewatch.plans.common import open_tables, settings_or_default
from surgewatch.plans.coverage import eligible_of
from surgewatch.plans.exports import seed_rows_of
from surgewatch.plans.sql_fragments import (AS_OF, ARTICLES, MATCHING, MODEL_MATCHES, SERIES, TODAY,
                                            instant_sql, matching_ctes, series_ctes, with_ctes)
from surgewatch.session import fresh_database, materialize
from surgewatch.sources import pages as api_pages
from surgewatch.sources.tables import FACT_COLUMNS, TableSet
from surgewatch.sources.warehouse import Warehouse

LOG = logging.getLogger("surgewatch.daily")

# -- jobs -------------------------------------------------------------------------------------


def ingest_window(settings: Settings, backfill: bool = False) -> tuple[dt.date, dt.date]:
    """First and last day a pull loads: today - lag, or the ``backfill_days`` days ending there."""
    last = settings.today - dt.timedelta(days=settings.reporting_lag_days)
    first = last - dt.timedelta(days=settings.backfill_days - 1) if backfill else last
    return first, last


def ingest_date_range(spark: SparkSession, settings: Settings, backfill: bool = False) -> DataFrame:
    """The days a pull loads, one row each, as ``explode(sequence(first, last))``."""
    first, last = ingest_window(settings, backfill)
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))


def pulled_rows(pages: DataFrame, first_day: dt.date, last_day: dt.date,
                settings: Settings, chosen: DataFrame | None = None) -> DataFrame:
    """Fact rows of the API pages pulled for days in [first_day, last_day], stamped as loaded
    at the run's clock.  The day filter reaches the page scan.  ``chosen`` are the pages to read, if
    they have been worked out before."""
    days = F.col("pull_date").between(F.lit(first_day), F.lit(last_day))
    if chosen is not None:
        chosen = chosen.where(days)
    rows = api_pages.search_response_flatten(pages.where(days), chosen)
    return api_pages.stamp_loaded(rows, settings.as_of_utc)


def ingest_days(warehouse: Warehouse, pages: DataFrame, first_day: dt.date, last_day: dt.date,
                settings: Settings, chosen: DataFrame | None = None) -> None:
    """Replace the fact days in the range that returned rows; empty days keep their rows."""
    warehouse.replace_days(pulled_rows(pages, first_day, last_day, settings, chosen))


def ingest_day(warehouse: Warehouse, pages: DataFrame, settings: Settings) -> dt.date:
    """Daily load of today - reporting lag; returns the day loaded."""
    day, _ = ingest_window(settings)
    ingest_days(warehouse, pages, day, day, settings)
    return day


def pull_and_ingest(warehouse: Warehouse, spark: SparkSession, source: str, sites: list[str],
                    settings: Settings, row_limit: int = 25_000) -> dt.date:
    """Daily load straight from the API: pull today - lag for every site through the
    registered page source (``sources.search_api``), land the pages once in the shared folder,
    and replace that day of the fact table.  An empty pull keeps the day's rows."""
    from surgewatch.sources.search_api import pull_pages
    day = settings.today - dt.timedelta(days=settings.reporting_lag_days)
    pages = materialize(pull_pages(spark, source, sites, day, day, row_limit), "pulled-pages")
    ingest_days(warehouse, pages, day, day, settings)
    return day


def backfill(warehouse: Warehouse, pages: DataFrame, settings: Settings) -> list[dt.date]:
    """First-setup load of the ``backfill_days`` days ending at today - lag; returns those loaded.

    Every day is committed on its own, oldest first, and noted with the table, so a failure keeps all
    days before it and a restart on the same UTC date goes on with the next one, whatever its clock.
    """
    first, last = ingest_window(settings, backfill=True)
    period = f"{first}/{last}"
    noted, _, done = (warehouse.progress("backfill") or "").partition(" ")
    start = dt.date.fromisoformat(done) + dt.timedelta(days=1) if noted == period else first
    wanted = pages.where(F.col("pull_date").between(F.lit(start), F.lit(last)))
    chosen = materialize(api_pages.paged_search_scan(wanted), "pages-to-load")
    days = sorted(r.pull_date for r in wanted.select("pull_date").distinct().collect())
    for day in days:
        ingest_days(warehouse, pages, day, day, settings, chosen)
        warehouse.note_progress("backfill", f"{period} {day}")
    warehouse.note_progress("backfill", None)
    return days


def run_rows(tables: TableSet, settings: Settings, facts: DataFrame | None = None,
             with_model: bool = False, complete=None) -> tuple[DataFrame, DataFrame]:
    """(trends, gap rows) of one coverage run: trends over the 93-day history, matched to
    eligible articles, confirmed by a model or by the Jaccard threshold.

    ``with_model`` uses the recorded replies table as the model; ``complete`` (a picklable
    ``prompts -> answers`` callable) calls a live model once per trend instead.  The trends are
    materialised once; the gap rows and the run metrics both use them.
    """
    history = series.search_window(facts if facts is not None else tables.search_facts(),
                                   settings.today, settings.search_lookback_days)
    trends = materialize(series.detect_trends(history, settings))
    articles = eligible_of(tables, settings)
    matched, decide, carry = trends, None, []
    if complete is not None:
        def decide(candidates):
            prompts = confirm.candidate_prompts(candidates, articles, settings)
            return confirm.confirm_with_fallback(
                confirm.callable_verdicts(prompts, complete), settings)
    elif with_model:
        answers, carry = tables.model_answers(), confirm.ASKED
        matched, articles = confirm.mark_asked(trends, articles, answers)

        def decide(candidates):
            return confirm.confirm_with_fallback(
                confirm.recorded_verdicts(candidates, answers), settings)
    return trends, matching.match_coverage(matched, articles, settings, confirm=decide, carry=carry)


def daily_coverage_run(warehouse: Warehouse, tables: TableSet, settings: Settings,
                       with_model: bool = False, complete=None,
                       facts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The daily job: compute the run's gap rows, replace today's snapshot, and return
    (status summary, run metrics) read back from the stored snapshot.

    Trends are detected in the warehouse's own fact table, which the daily pull fills, unless
    other ``facts`` are given.
    """
    trends, rows = run_rows(tables, settings, warehouse.fact_table() if facts is None else facts,
                            with_model=with_model, complete=complete)
    warehouse.write_run_snapshot(rows, settings.today, settings.as_of_utc)
    stored = warehouse.gap_table().where(F.col("run_date") == F.lit(settings.today))
    return reports.gap_status_summary(stored), reports.run_metrics(trends, stored, settings)


def replay(warehouse: Warehouse, tables: TableSet, first_run: dt.date, last_run: dt.date,
           settings: Settings) -> None:
    """Rewrite the gap snapshots of past run days, for instance after changed settings.

    Each day from ``first_run`` to ``last_run`` is run at 06:00 UTC on what was known by then: facts
    loaded and articles published up to that hour.  All days are worked out together and replaced once
    their rows are complete; other days of the gap table stay as they are.
    """
    rows = replayed_runs(tables.search_facts(), tables.articles(), first_run, last_run, settings)
    warehouse.write_run_snapshots(rows, first_run, last_run)


def seed_from_files(warehouse: Warehouse, spark: SparkSession, queries_csv: str, chart_csv: str,
                    brand_terms: DataFrame, settings: Settings, clear_only: bool = False) -> None:
    """Seed the fact table from the two console CSV exports: truncate it, then load the spread
    (and, if ``settings.uplift``, uplifted) daily rows; ``clear_only`` just empties it."""
    from surgewatch.operators.exports import seed_rows
    from surgewatch.sources import exports as export_files
    if clear_only:
        warehouse.reload_facts(None)
        return
    totals = export_files.export_queries_scan(export_files.read_totals_csv(spark, queries_csv))
    dates = export_files.export_calendar_scan(export_files.read_chart_csv(spark, chart_csv))
    warehouse.reload_facts(seed_rows(totals, dates.select("date"), brand_terms, settings))


# -- entry points -----------------------------------------------------------------------------


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    name, _ = fresh_database(spark, purpose)
    wh = Warehouse(spark, name)
    wh.ensure_tables()
    return wh


def run_day_rows(wh: Warehouse, s: Settings) -> DataFrame:
    return (wh.gap_table().where(F.col("run_date") == F.lit(s.today))
            .select("run_date", *[c for c in wh.gap_table().columns if c != "run_date"]))


def search_history_scan(spark: SparkSession, tables_dir: str,
                        settings: Settings | None = None) -> DataFrame:
    """Search facts of the last 93 days, no upper bound; empty if the table does not exist."""
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    try:
        facts = t.search_facts()
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        from surgewatch.sources.tables import SEARCH_FACT_SCHEMA
        facts = spark.createDataFrame([], SEARCH_FACT_SCHEMA)
    return series.search_window(facts, s.today, s.search_lookback_days)


def audit_stamp(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    """The flattened page rows as loaded: without site_url, stamped with the load time."""
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    return api_pages.stamp_loaded(api_pages.search_response_flatten(t.search_pages()),
                                  s.as_of_utc).select(*FACT_COLUMNS)


def paged_search_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages a paged pull reads for every site and day."""
    return api_pages.paged_search_scan(open_tables(spark, tables_dir).search_pages())


def incomplete_pull_days(spark: SparkSession, tables_dir: str,
                         settings: Settings | None = None) -> DataFrame:
    """Days whose pull is missing, empty or broke off, among those a backfill loads."""
    return api_pages.incomplete_days(open_tables(spark, tables_dir).search_pages(),
                                     *ingest_window(settings_or_default(settings), backfill=True))


def search_response_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fact rows of the elements of the pages read."""
    return api_pages.search_response_flatten(open_tables(spark, tables_dir).search_pages())


def ingest_search_days(spark: SparkSession, tables_dir: str,
                       settings: Settings | None = None) -> DataFrame:
    """The fact table after the daily load into an empty table."""
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    wh = _warehouse(spark, "ingest")
    ingest_day(wh, t.search_pages(), s)
    return wh.fact_table()


def backfill_search_days(spark: SparkSession, tables_dir: str,
                         settings: Settings | None = None) -> DataFrame:
    """The fact table after the 90-day first-setup load into an empty table."""
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    wh = _warehouse(spark, "backfill")
    backfill(wh, t.search_pages(), s)
    return wh.fact_table()


REPLACE_FIRST_DAY = dt.date(2024, 12, 25)
REPLACE_LAST_DAY = dt.date(2024, 12, 31)


def replace_days(spark: SparkSession, tables_dir: str, settings: Settings | None = None,
                 first_day: dt.date = REPLACE_FIRST_DAY,
                 last_day: dt.date = REPLACE_LAST_DAY) -> DataFrame:
    """The fact table, started from the search facts, after re-pulling a range of days."""
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    wh = _warehouse(spark, "replace")
    wh.append_facts(t.search_facts())
    ingest_days(wh, t.search_pages(), first_day, last_day, s)
    return wh.fact_table()


def seed_from_export(spark: SparkSession, tables_dir: str,
                     settings: Settings | None = None) -> DataFrame:
    """The fact table after seeding it from the two exports (truncate, then load)."""
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    wh = _warehouse(spark, "seed")
    wh.reload_facts(seed_rows_of(t, s))
    return wh.fact_table()


def reload_table(spark: SparkSession, tables_dir: str, settings: Settings | None = None,
                 clear: bool = False) -> DataFrame:
    """The fact table, started from the search facts, after a reload (or a clear)."""
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    wh = _warehouse(spark, "reload")
    wh.append_facts(t.search_facts())
    wh.reload_facts(None if clear else seed_rows_of(t, s))
    return wh.fact_table()


def gap_warehouse(spark: SparkSession, t: TableSet, purpose: str) -> Warehouse:
    wh = _warehouse(spark, purpose)
    wh.append_gap_rows(t.gap_history())
    return wh


def write_run_snapshot(spark: SparkSession, tables_dir: str,
                       settings: Settings | None = None) -> DataFrame:
    """The whole gap table, started from the stored history, after writing today's run."""
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    wh = gap_warehouse(spark, t, "snapshot")
    wh.write_run_snapshot(run_rows(t, s)[1], s.today, s.as_of_utc)
    return wh.gap_table()


def coverage_run(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> DataFrame:
    """Today's rows of the gap table after the daily run without a model."""
    return _coverage_entry(spark, tables_dir, settings, with_model=False)


def coverage_run_with_model(spark: SparkSession, tables_dir: str,
                            settings: Settings | None = None) -> DataFrame:
    """Today's rows of the gap table after the daily run confirmed by the recorded model."""
    return _coverage_entry(spark, tables_dir, settings, with_model=True)


def daily_pull_and_coverage(spark: SparkSession, tables_dir: str,
                            settings: Settings | None = None) -> DataFrame:
    """Today's gap rows after pulling the newest final day into the fact table and running
    coverage, with the recorded model, on the table so loaded."""
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    wh = gap_warehouse(spark, t, "daily")
    wh.append_facts(t.search_facts())
    ingest_day(wh, t.search_pages(), s)
    report_run(*daily_coverage_run(wh, t, s, with_model=True))
    return run_day_rows(wh, s)


REPLAY_FIRST_RUN = dt.date(2024, 12, 21)
REPLAY_LAST_RUN = dt.date(2025, 1, 3)


def replay_coverage_runs(spark: SparkSession, tables_dir: str, settings: Settings | None = None,
                         first_run: dt.date = REPLAY_FIRST_RUN,
                         last_run: dt.date = REPLAY_LAST_RUN) -> DataFrame:
    """The replayed days of the gap table, started from the stored history."""
    t = open_tables(spark, tables_dir)
    wh = gap_warehouse(spark, t, "replay")
    replay(wh, t, first_run, last_run, settings_or_default(settings))
    return wh.gap_table().where(F.col("run_date").between(F.lit(first_run), F.lit(last_run)))


def _coverage_entry(spark, tables_dir, settings, with_model):
    s = settings_or_default(settings)
    t = open_tables(spark, tables_dir)
    wh = gap_warehouse(spark, t, "coverage")
    summary, metrics = daily_coverage_run(wh, t, s, with_model=with_model,
                                          facts=t.search_facts())
    report_run(summary, metrics)
    return run_day_rows(wh, s)


def report_run(summary: DataFrame, metrics: DataFrame) -> None:
    """Log a run's status counts (largest first) and headline counts; both are a few rows."""
    for row in summary.orderBy("status_rank", "gap_status").collect():
        LOG.info("gap status %-16s %8d rows", row.gap_status, row.n_rows)
    m = metrics.first()
    LOG.info("trends %d, trending queries %d, matched pairs %d, uncovered %d, tokenless %d",
             m.n_trends, m.n_trending_queries, m.n_matched_pairs, m.n_uncovered, m.n_tokenless)


def ensure_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects after ensuring the schema in a database that already holds both tables."""
    t = open_tables(spark, tables_dir)
    name, _ = fresh_database(spark, "schema")
    spark.sql(f"CREATE TABLE {name}.search_facts USING parquet LOCATION '{t.path('search_facts')}'")
    spark.sql(f"CREATE TABLE {name}.gap_history USING parquet LOCATION '{t.path('gap_history')}'")
    return Warehouse(spark, name).ensure_tables()


# Plain-SQL statements: the paged pull as a recursive chain over the latest fetch of each page.
_PAGES = """latest AS (
  SELECT site_url, pull_date, start_row, row_limit, fetch_id, fetched_at,
         CAST(coalesce(len(rows), 0) AS INTEGER) AS n_rows
  FROM (SELECT *, row_number() OVER (PARTITION BY site_url, pull_date, start_row
                                     ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM search_pages) WHERE rn = 1
), chain AS (
  SELECT site_url, pull_date, start_row, row_limit, fetch_id, fetched_at, n_rows, 0 AS pages_before
  FROM latest WHERE start_row = 0
  UNION ALL
  SELECT l.site_url, l.pull_date, l.start_row, l.row_limit, l.fetch_id, l.fetched_at, l.n_rows,
         c.pages_before + 1
  FROM chain c JOIN latest l ON l.site_url = c.site_url AND l.pull_date = c.pull_date
   AND l.start_row = c.start_row + c.row_limit
  WHERE c.n_rows >= c.row_limit AND c.row_limit > 0
), elems AS (
  SELECT p.site_url, p.pull_date AS date, unnest(p.rows) AS e
  FROM search_pages p JOIN chain c ON c.fetch_id = p.fetch_id
), flat AS (
  SELECT site_url, date, e.keys[1] AS query, e.keys[2] AS page,
         CAST(trunc(coalesce(e.clicks, 0)) AS BIGINT) AS clicks,
         CAST(trunc(coalesce(e.impressions, 0)) AS BIGINT) AS impressions,
         coalesce(e.ctr, 0.0) AS ctr, coalesce(e."position", 0.0) AS position
  FROM elems
  WHERE e IS NOT NULL AND e.keys IS NOT NULL AND len(e.keys) >= 2
    AND NOT list_bool_or(list_transform(e.keys, lambda k: k IS NULL))
)"""
PAGE_CHAIN_WITH = "WITH RECURSIVE " + _PAGES + "\n"
_STAMPED = f"date, query, page, clicks, impressions, ctr, position, {AS_OF} AS ingested_at"

PAGED_SEARCH_SCAN_SQL = PAGE_CHAIN_WITH + """SELECT site_url, pull_date, start_row, fetch_id, n_rows,
       CAST(pages_before AS INTEGER) AS pages_before FROM chain"""
INCOMPLETE_PULL_DAYS_SQL = PAGE_CHAIN_WITH.rstrip() + """, pulled AS (
  SELECT site_url, pull_date, sum(n_rows) AS n_rows, arg_max(n_rows >= row_limit, pages_before) AS is_full
  FROM chain GROUP BY 1, 2
), days AS (
  SELECT site_url, DATE '2024-10-03' + CAST(i AS INTEGER) AS pull_date
  FROM (SELECT DISTINCT site_url FROM search_pages) CROSS JOIN range(90) r(i))
SELECT site_url, pull_date, CASE WHEN n_rows IS NULL THEN 'missing' WHEN n_rows = 0 THEN 'empty'
                                 ELSE 'broken_off' END AS reason, CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows
FROM days LEFT JOIN pulled USING (site_url, pull_date) WHERE coalesce(n_rows, 0) = 0 OR is_full"""
SEARCH_RESPONSE_FLATTEN_SQL = PAGE_CHAIN_WITH + "SELECT * FROM flat"
AUDIT_STAMP_SQL = PAGE_CHAIN_WITH + f"SELECT {_STAMPED} FROM flat"
INGEST_SEARCH_DAYS_SQL = PAGE_CHAIN_WITH + f"SELECT {_STAMPED} FROM flat WHERE date = DATE '2024-12-31'"
BACKFILL_SEARCH_DAYS_SQL = PAGE_CHAIN_WITH + f"""SELECT {_STAMPED} FROM flat
WHERE date BETWEEN DATE '2024-10-03' AND DATE '2024-12-31'"""
REPLACE_DAYS_SQL = PAGE_CHAIN_WITH.rstrip() + f""", fresh AS (
  SELECT {_STAMPED} FROM flat WHERE date BETWEEN DATE '2024-12-25' AND DATE '2024-12-31')
SELECT * FROM search_facts WHERE date NOT IN (SELECT DISTINCT date FROM fresh)
UNION ALL SELECT * FROM fresh"""
SEARCH_HISTORY_SCAN_SQL = f"SELECT * FROM search_facts WHERE date >= {TODAY} - INTERVAL 93 DAY"
_GAP = ("query, trend_onset_date, spike_ratio, peak_impressions, article_id, headline, "
        "primary_section, author_bylines, canonical_url, publish_date, gap_hours, match_score, "
        "gap_status")
COVERAGE_RUN_SQL = with_ctes(SERIES, ARTICLES, MATCHING) + \
    f"SELECT {TODAY} AS run_date, {_GAP}, {AS_OF} AS calculated_at FROM coverage"
COVERAGE_RUN_WITH_MODEL_SQL = with_ctes(SERIES, ARTICLES, matching_ctes(MODEL_MATCHES)) + \
    f"SELECT {TODAY} AS run_date, {_GAP}, {AS_OF} AS calculated_at FROM coverage"
DAILY_PULL_AND_COVERAGE_SQL = "WITH RECURSIVE " + ",\n".join([
    _PAGES.replace("latest", "latest_pages"),
    f"pulled AS (SELECT {_STAMPED} FROM flat WHERE date = DATE '2024-12-31')",
    """facts AS (
  SELECT * FROM search_facts WHERE date NOT IN (SELECT date FROM pulled)
  UNION ALL SELECT * FROM pulled)""",
    series_ctes("facts"), ARTICLES, matching_ctes(MODEL_MATCHES)]) + \
    f"\nSELECT {TODAY} AS run_date, {_GAP}, {AS_OF} AS calculated_at FROM coverage"
# One run, with its date as {day}; the replay puts the runs of all its days together.
_KNOWN_FACTS = f"(SELECT * FROM search_facts WHERE ingested_at IS NULL OR ingested_at <= {AS_OF})"
_KNOWN_ARTICLES = f"FROM (SELECT * FROM articles WHERE {instant_sql('display_date')} <= {AS_OF})"
_PAST_RUN = (with_ctes(series_ctes(_KNOWN_FACTS), ARTICLES.replace("FROM articles", _KNOWN_ARTICLES), MATCHING)
             + f"SELECT {TODAY} AS run_date, {_GAP}, {AS_OF} AS calculated_at FROM coverage"
             ).replace("2025-01-03", "{day}")
REPLAY_COVERAGE_RUNS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_PAST_RUN.replace('{day}', str(REPLAY_FIRST_RUN + dt.timedelta(days=n)))})"
    for n in range((REPLAY_LAST_RUN - REPLAY_FIRST_RUN).days + 1))
WRITE_RUN_SNAPSHOT_SQL = with_ctes(SERIES, ARTICLES, MATCHING) + f"""SELECT run_date, {_GAP}, calculated_at
FROM gap_history WHERE run_date <> {TODAY}
UNION ALL SELECT {TODAY}, {_GAP}, {AS_OF} FROM coverage"""
ENSURE_TABLES_SQL = """SELECT * FROM (VALUES ('search_facts', 'table', false),
  ('gap_history', 'table', false), ('best_match', 'view', true), ('not_covered', 'view', true))
  AS t(object_name, kind, created)"""
