"""Partitioned state tables kept by the streaming jobs, stored under one folder."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgewatch.session import staged


class PartitionedStore:
    """A Parquet table partitioned by a date column, updated by replacing whole days.

    A day that a batch leaves without rows must lose its old ones.  Every replaced day therefore
    also gets one marker row, which no read returns, so that an empty day is rewritten as well.
    """

    MARKER = "is_marker"

    def __init__(self, spark: SparkSession, path: str, partition_column: str, schema):
        self.spark = spark
        self.path = path
        self.partition_column = partition_column
        self.schema = schema
        self._stored = T.StructType([*schema.fields, T.StructField(self.MARKER, T.BooleanType())])

    def read(self, days: list[dt.date] | None = None) -> DataFrame:
        """The stored rows; with ``days`` only those partitions are listed and read."""
        try:
            rows = self.spark.read.schema(self._stored).parquet(self.path)
        except AnalysisException as err:
            if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return self.spark.createDataFrame([], self.schema)
        if days is not None:
            rows = rows.where(F.col(self.partition_column).isin(days))
        return rows.where(F.col(self.MARKER).isNull()).select(*self.schema.fieldNames())

    def replace_days(self, rows: DataFrame, days: list[dt.date]) -> None:
        """Make ``rows`` the whole content of ``days``; rows of other days must not be given."""
        if not days:
            return
        names = self.schema.fieldNames()
        markers = self.spark.createDataFrame(
            [tuple(day if n == self.partition_column else None for n in names) + (True,)
             for day in days], T.StructType([T.StructField(f.name, f.dataType) for f in self._stored]))
        final = rows.select(*names, F.lit(None).cast("boolean").alias(self.MARKER)).union(markers)
        with staged(final, "stream-stage") as complete:
            (complete.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(self.partition_column).parquet(self.path))

    def overwrite(self, rows: DataFrame) -> None:
        final = rows.select(*self.schema.fieldNames(), F.lit(None).cast("boolean").alias(self.MARKER))
        with staged(final, "stream-stage") as complete:
            complete.write.mode("overwrite").partitionBy(self.partition_column).parquet(self.path)


def days_of(rows: DataFrame, column: str) -> list[dt.date]:
    """The distinct days of a batch, at most one entry per calendar day."""
    return sorted(r[0] for r in rows.select(column).distinct().collect() if r[0] is not None)
