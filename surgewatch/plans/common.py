"""Helpers shared by the entry points."""

from __future__ import annotations

from pyspark.sql import SparkSession

from surgewatch.config import DEFAULT_SETTINGS, Settings
from surgewatch.session import use_utc
from surgewatch.sources.tables import TableSet


def open_tables(spark: SparkSession, tables_dir: str) -> TableSet:
    use_utc(spark)
    return TableSet(spark, tables_dir)


def settings_or_default(settings: Settings | None) -> Settings:
    return settings if settings is not None else DEFAULT_SETTINGS
