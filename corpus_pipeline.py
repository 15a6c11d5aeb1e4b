"""Clean a document table for language-model training, one written stage after another.

``run(spark, tables_dir)`` sends the ``documents`` table through STAGES.  Every stage gets all that
the one before it kept, and its result is written as Parquet before the next begins, so a lost
executor costs at most the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.llm import decontamination, line_duplicates, near_duplicates, quality, tokenizer
from surgewatch.llm.common import table, unused
from surgewatch.llm.queries import QUALITY_THRESHOLD, vocabulary
from surgewatch.session import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled ones, rejects."""
    model = quality.fit(docs, table(spark, tables_dir, "labels"))
    score = unused(docs, "score")
    return (quality.score(docs, model, out=score).where(F.col(score) >= QUALITY_THRESHOLD)
            .select(*docs.columns))


def drop_copied_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete runs of lines that an earlier document has; drop documents that were nothing else."""
    runs = unused(docs, "removed_runs")
    rest = line_duplicates.remove_copied_lines(docs, out=runs)
    emptied = (F.size(runs) > 0) & (F.trim("text") == "")
    return (rest.where(~F.coalesce(emptied, F.lit(False)))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return near_duplicates.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = decontamination.contamination(docs, table(spark, tables_dir, "benchmark"))
    bad = found.where(decontamination.contaminated()).select("doc_id", "digest").distinct()
    same = (docs["doc_id"].eqNullSafe(bad["doc_id"])) & (F.xxhash64(docs["text"]) == bad["digest"])
    return docs.join(bad, same, "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return tokenizer.encode(docs, vocabulary())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_copied_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned documents of ``tables_dir`` with their token ids."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
