"""Readers for the input tables of one publication, stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEARCH_FACT_SCHEMA = T.StructType([
    T.StructField("date", T.DateType(), False),
    T.StructField("query", T.StringType(), False),
    T.StructField("page", T.StringType(), False),
    T.StructField("clicks", T.LongType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("ctr", T.DoubleType()),
    T.StructField("position", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()),
])
FACT_COLUMNS = [f.name for f in SEARCH_FACT_SCHEMA.fields]

# One element of a search-analytics API page.
PAGE_ROW_SCHEMA = T.StructType([
    T.StructField("keys", T.ArrayType(T.StringType())),
    T.StructField("clicks", T.DoubleType()),
    T.StructField("impressions", T.DoubleType()),
    T.StructField("ctr", T.DoubleType()),
    T.StructField("position", T.DoubleType()),
])
SEARCH_PAGE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType(), False),
    T.StructField("site_url", T.StringType(), False),
    T.StructField("pull_date", T.DateType(), False),
    T.StructField("start_row", T.LongType(), False),
    T.StructField("row_limit", T.LongType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("rows", T.ArrayType(PAGE_ROW_SCHEMA)),
])

ARTICLE_SCHEMA = T.StructType([
    T.StructField("article_id", T.StringType(), False),
    T.StructField("headline", T.StringType()),
    T.StructField("dek", T.StringType()),
    T.StructField("url_slug", T.StringType()),
    T.StructField("display_date", T.StringType()),
    T.StructField("primary_section", T.StringType()),
    T.StructField("author_bylines", T.StringType()),
    T.StructField("canonical_url", T.StringType()),
    T.StructField("published_status", T.StringType(), False),
])

GAP_SCHEMA = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("trend_onset_date", T.DateType()),
    T.StructField("spike_ratio", T.DoubleType()),
    T.StructField("peak_impressions", T.LongType()),
    T.StructField("article_id", T.StringType()),
    T.StructField("headline", T.StringType()),
    T.StructField("primary_section", T.StringType()),
    T.StructField("author_bylines", T.StringType()),
    T.StructField("canonical_url", T.StringType()),
    T.StructField("publish_date", T.TimestampType()),
    T.StructField("gap_hours", T.DoubleType()),
    T.StructField("match_score", T.DoubleType()),
    T.StructField("gap_status", T.StringType()),
])
GAP_COLUMNS = [f.name for f in GAP_SCHEMA.fields]
STORED_GAP_COLUMNS = ["run_date"] + GAP_COLUMNS + ["calculated_at"]

TREND_COLUMNS = ["query", "trend_onset_date", "peak_impressions", "spike_ratio"]


class TableSet:
    """The publication's tables, one Parquet dataset per name under ``root``."""

    def __init__(self, spark: SparkSession, root: str, articles: DataFrame | None = None,
                 article_columns: dict[str, str] | None = None):
        """``articles`` replaces the folder's own article table; ``article_columns`` maps the names
        used here to those of that table, where they differ."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._articles = articles
        self._article_columns = article_columns or {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def search_facts(self) -> DataFrame:
        return self.read("search_facts").select(*FACT_COLUMNS)

    def articles(self) -> DataFrame:
        rows = self.read("articles") if self._articles is None else self._articles
        return rows.select(*[F.col(self._article_columns.get(f.name, f.name)).alias(f.name)
                             for f in ARTICLE_SCHEMA])

    def search_pages(self) -> DataFrame:
        """Raw API pages, read with the explicit nested element schema."""
        return self.read("search_pages", SEARCH_PAGE_SCHEMA)

    def query_totals(self) -> DataFrame:
        return self.read("query_totals")

    def chart_days(self) -> DataFrame:
        return self.read("chart_days")

    def brand_terms(self) -> DataFrame:
        return self.read("brand_terms")

    def gap_history(self) -> DataFrame:
        return self.read("gap_history").select(*STORED_GAP_COLUMNS)

    def model_answers(self) -> DataFrame:
        return self.read("model_answers")
