"""Helpers shared by the document jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows per Arrow batch: texts run to hundreds of kilobytes, so batches are kept short.
ROWS_PER_BATCH = 500


def short_batches(spark: SparkSession) -> None:
    """Keep the Arrow batches that Python workers hold small enough for very long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def held_out(doc_id: str = "doc_id"):
    """The fifth of the documents, by id, whose labels no model is fitted on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str,
                    per_class: int) -> tuple[DataFrame, dict[int, int]]:
    """(doc_id, text, label) of at most ``per_class`` training documents of each class.

    Held-out ids are left out.  The sample is the first ids by hash, so it is the same on every
    run.  Of documents with the same id only the text with the smallest hash is taken, so the sample
    stays within its bound however often an id repeats.  The second result counts all training labels of each
    class, from which a model takes its class weights.
    """
    usable = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .select("doc_id", F.col(label).cast("int").alias("label")).distinct())
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    chosen = None
    for value in (0, 1):
        part = (usable.where(F.col("label") == value)
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
        chosen = part if chosen is None else chosen.union(part)
    sample = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .groupBy("doc_id", "label").agg(F.min_by("text", F.xxhash64("text")).alias("text"))
              .select("doc_id", "text", "label"))
    return sample, counts
