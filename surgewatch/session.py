"""Session conventions: UTC time zone and the shared folder for written tables and checkpoints."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All dates and hours are UTC; every job pins the session zone before building a plan."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (session conf, else the SparkContext setting).
    A job never falls back to a machine-local folder: without a shared folder it stops.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run's tables."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """Create a new catalog database located in a fresh shared folder; returns (name, folder)."""
    folder = fresh_folder(spark, purpose)
    name = f"{purpose}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{folder}'")
    return name, folder


def materialize(df, purpose: str = "stage"):
    """Write ``df`` as Parquet to a fresh folder under the shared root and read it back.

    Used for small results that several branches of a plan reuse (detected trends), so they
    are computed once and the plan above them starts from files, not from the fact scan.
    Unlike ``checkpoint()``, which runs its input once for the action and again to write the
    files, the write computes the rows once.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def staged(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``df`` written once to a fresh shared folder, for as long as the block runs.

    For rows that replace the table they are computed from.  The folder is made here and removed
    once the block has ended.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, purpose)
    df.write.parquet(folder)
    try:
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
