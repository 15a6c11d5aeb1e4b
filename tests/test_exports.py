import datetime as dt

from pyspark.sql import functions as F

from surgewatch.config import Settings
from surgewatch.operators import exports
from surgewatch.sources import exports as export_files


def totals_df(spark, rows):
    return spark.createDataFrame(rows, "a string, b string, c string, d string, e string")


def test_lenient_counts_and_query_cleaning(spark):
    # Made-up export rows with the usual damage: grouped digits, decimals, blanks, tabs.
    t = totals_df(spark, [("\tHarbor News \n", "1,234", "12.7", "5.3%", "3.4"),
                          ("null", "", "n/a", None, ""), ("   ", "1", "2", "", "1"),
                          (None, "1", "1", "", "1"), ("a b ", "3", "7", "", "x")])
    got = [tuple(r) for r in export_files.export_queries_scan(t).collect()]
    assert got == [("harbor news", 0, 12, 3.4), ("null", 0, 0, None), ("a b", 3, 7, None)]


def test_calendar_scan_strips_and_counts(spark):
    chart = spark.createDataFrame([(" 2024-12-01 ",), ("2024-12-02",), ("bad",), ("2024-12-02",)],
                                  " Date  string")
    got = [tuple(r) for r in export_files.export_calendar_scan(chart).orderBy("date").collect()]
    assert got == [(dt.date(2024, 12, 1), 3), (dt.date(2024, 12, 2), 3), (dt.date(2024, 12, 2), 3)]


def dates_df(spark, n):
    return spark.createDataFrame([(dt.date(2024, 12, 1) + dt.timedelta(days=i),) for i in range(n)],
                                 "date date")


def test_spreading_does_not_preserve_totals(spark):
    totals = spark.createDataFrame([("a", 0, 0, None), ("b", 2, 10, None), ("c", 6, 14, None)],
                                   "query string, clicks long, impressions long, position double")
    got = {(r.query, r.clicks, r.impressions)
           for r in exports.spread_totals_daily(totals, dates_df(spark, 4)).collect()}
    assert got == {("a", 0, 1), ("b", 0, 2), ("c", 2, 4)}


def test_top_queries_and_uplift(spark):
    totals = spark.createDataFrame(
        [(q, 0, imp, None) for q, imp in [("x", 90), ("y", 90), ("z", 80), ("w", 10), ("x", 5)]],
        "query string, clicks long, impressions long, position double")
    top = sorted(r.query for r in exports.top_queries(totals, 3).collect())
    assert top == ["x", "y", "z"]
    dates = dates_df(spark, 5)
    daily = exports.spread_totals_daily(totals, dates)
    up = exports.inject_uplift(daily, exports.top_queries(totals, 2), dates, 5, 3)
    flagged = {(r.query, r.date.day) for r in up.where("uplifted").collect()}
    assert flagged == {(q, d) for q in ("x", "y") for d in (3, 4, 5)}
    x_rows = up.where((F.col("query") == "x") & (F.col("date") == dt.date(2024, 12, 5))).collect()
    assert sorted(r.impressions for r in x_rows) == [5, 90]


def test_brand_terms_exact_match_only(spark):
    totals = spark.createDataFrame([("hv courier", 1, 1, None), ("hv courier login", 1, 1, None)],
                                   "query string, clicks long, impressions long, position double")
    terms = spark.createDataFrame([("hv courier",), (" HV Courier",)], "term string")
    got = [r.query for r in exports.exclude_brand_terms(totals, terms).collect()]
    assert got == ["hv courier login"]


def test_seed_rows_columns(spark):
    totals = spark.createDataFrame([("a", 3, 9, None)],
                                   "query string, clicks long, impressions long, position double")
    terms = spark.createDataFrame([], "term string")
    rows = exports.seed_rows(totals, dates_df(spark, 3), terms, Settings(uplift=False)).collect()
    assert {(r.clicks, r.impressions, r.ctr, r.position) for r in rows} == {(1, 3, 0.3333, 0.0)}


def test_csv_files_round_trip(spark, scratch):
    import csv
    import os

    import pytest

    # Export files made up for the test, with quoted commas, doubled quotes and a newline.
    totals = os.path.join(scratch, "queries.csv")
    with open(totals, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(["Top queries", "Clicks", "Impressions", "CTR", "Position"])
        w.writerow(['fire tonight, "quoted"', "1,234", "50", "5%", "3.1"])
        w.writerow(["\tline\nbreak ", "4", "12.9", "1%", ""])
    chart = os.path.join(scratch, "chart.csv")
    with open(chart, "w", newline="") as fh:
        fh.write(" Date ,Clicks\n2024-12-01,3\n 2024-12-02 ,4\n")
    rows = export_files.export_queries_scan(export_files.read_totals_csv(spark, totals)).collect()
    assert sorted(tuple(r) for r in rows) == [("fire tonight, \"quoted\"", 0, 50, 3.1),
                                             ("line\nbreak", 4, 12, None)]
    dates = export_files.export_calendar_scan(export_files.read_chart_csv(spark, chart)).collect()
    assert sorted(r.date.day for r in dates) == [1, 2]
    bad = os.path.join(scratch, "six.csv")
    with open(bad, "w") as fh:
        fh.write("a,b,c,d,e,f\n1,2,3,4,5,6\n")
    with pytest.raises(ValueError):
        export_files.read_totals_csv(spark, bad)


def test_seed_from_files_truncates_then_loads(spark, scratch):
    import os

    from surgewatch.plans.loads import seed_from_files
    from surgewatch.session import fresh_database
    from surgewatch.sources.warehouse import Warehouse

    # Export files made up for the test.
    q, c = os.path.join(scratch, "q.csv"), os.path.join(scratch, "c.csv")
    with open(q, "w") as fh:
        fh.write("query,clicks,impressions,ctr,position\nalpha,2,40,5%,1.5\nbeta,0,8,0%,\n")
    with open(c, "w") as fh:
        fh.write("date,clicks\n2024-12-01,1\n2024-12-02,1\n2024-12-03,1\n2024-12-04,1\n")
    name, _ = fresh_database(spark, "test")
    wh = Warehouse(spark, name)
    wh.ensure_tables()
    terms = spark.createDataFrame([("beta",)], "term string")
    seed_from_files(wh, spark, q, c, terms, Settings(uplift=False))
    seed_from_files(wh, spark, q, c, terms, Settings(uplift=False))
    rows = wh.fact_table().collect()
    assert sorted((r.query, r.clicks, r.impressions, r.position) for r in rows) == \
        [("alpha", 0, 10, 1.5)] * 4
    seed_from_files(wh, spark, q, c, terms, Settings(), clear_only=True)
    assert wh.fact_table().count() == 0
