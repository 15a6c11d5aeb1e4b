"""The two CSV exports of the search console: per-query totals and the daily chart.

Both are read as text with explicit string schemas and coerced leniently, as the exports are
hand-downloaded files: counts such as ``1,234`` or ``n/a`` become 0, decimals truncate, the
query is stripped of any Unicode white space and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgewatch.functions.text import strip_unicode

TOTALS_COLUMNS = ["query", "clicks", "impressions", "ctr", "position"]
# A plain decimal number: optional sign, digits with an optional fraction, nothing else.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _csv_reader(spark: SparkSession):
    return (spark.read.option("header", True).option("escape", '"')
            .option("multiLine", True))


def read_totals_csv(spark: SparkSession, path: str) -> DataFrame:
    """The totals export as five string columns taken by position (header names ignored).

    The header is read first and must have exactly five columns.
    """
    found = len(_csv_reader(spark).csv(path).columns)
    if found != len(TOTALS_COLUMNS):
        raise ValueError(f"the totals export must have exactly {len(TOTALS_COLUMNS)} columns, "
                         f"found {found}")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in TOTALS_COLUMNS])
    return _csv_reader(spark).schema(schema).option("enforceSchema", True).csv(path)


def read_chart_csv(spark: SparkSession, path: str) -> DataFrame:
    """The chart export as text; only its date column is used."""
    return _csv_reader(spark).option("inferSchema", False).csv(path)


def _count(text) -> F.Column:
    t = strip_unicode(text)
    whole = F.regexp_extract(t, r"^[+-]?[0-9]+", 0).try_cast("long")
    return F.when(t.rlike(PLAIN_NUMBER), F.coalesce(whole, F.lit(0))).otherwise(F.lit(0))


def export_queries_scan(totals: DataFrame) -> DataFrame:
    """(query, clicks, impressions, position) from the totals export, columns by position."""
    if len(totals.columns) != len(TOTALS_COLUMNS):
        raise ValueError(f"the totals export must have exactly {len(TOTALS_COLUMNS)} columns, "
                         f"found {len(totals.columns)}")
    named = totals.toDF(*TOTALS_COLUMNS)
    query = F.lower(strip_unicode(F.col("query")))
    position = strip_unicode(F.col("position"))
    return (named.select(query.alias("query"),
                         _count(F.col("clicks")).alias("clicks"),
                         _count(F.col("impressions")).alias("impressions"),
                         F.when(position.rlike(PLAIN_NUMBER), position.cast("double"))
                         .alias("position"))
            .where(F.col("query").isNotNull() & (F.col("query") != "")))


def export_calendar_scan(chart: DataFrame) -> DataFrame:
    """Parsed ISO dates of the chart export's date column (header matched loosely)."""
    names = {c.strip().lower(): c for c in chart.columns}
    if "date" not in names:
        raise ValueError("the chart export has no date column")
    text = strip_unicode(F.col(f"`{names['date']}`"))
    dates = (chart.select(F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                                 text.try_cast("date")).alias("date"))
             .where(F.col("date").isNotNull()))
    return dates.withColumn("n_days", dates.select(F.count(F.lit(1)).cast("int")).scalar())
