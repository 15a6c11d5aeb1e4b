"""The document jobs over the tables of one folder: ``(spark, tables_dir)`` to a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.llm import (alignment, decontamination, filter_audit, line_duplicates, main_text,
                            near_duplicates, nearest_codes, personal_data, quality, secrets,
                            substring_duplicates, tokenizer, toxicity)
from surgewatch.llm.common import held_out, table
from surgewatch.session import fresh_folder


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts per kind and all spans, for redaction."""
    found = secrets.scan(table(spark, tables_dir, "documents").select("doc_id", "text"),
                         fresh_folder(spark, "secret-ledger"))

    def count(kind: str):
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")

    spans = F.array_join(F.transform(
        "findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return found.select("doc_id", count("assign").alias("n_assign"),
                        count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(spans.cast("binary"), 256).alias("base_sha256"),
                        spans.alias("spans"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, learnt from the labels that aren't held out."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    index = toxicity.fit(documents, table(spark, tables_dir, "labels"))
    scored = toxicity.score(documents, index)
    return scored.select("doc_id", held_out().alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"))


#: Documents at least this likely to be good are kept.
QUALITY_THRESHOLD = 0.3


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learnt from labels not held out."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit(documents, table(spark, tables_dir, "labels"))
    return quality.score(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each page, without menus, adverts and other surroundings."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text.extract(pages).select("page_id", "url", "text",
                                           F.length("text").cast("long").alias("n_chars"))


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the 50k byte-level vocabulary in ``folder``, by default TOKENIZER_DIR."""
    return tokenizer.read_ranks(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    ranks = vocabulary()
    rows = tokenizer.encode(table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    rows = tokenizer.decode(rows.drop("text"), ranks)
    return rows.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")).cast("binary"), 256)
        .alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest id of its near-duplicate group."""
    members = near_duplicates.membership(table(spark, tables_dir, "documents"))
    return members.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                          "component_id")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the runs of lines that an earlier document already has."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("removed_runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    return line_duplicates.remove_copied_lines(documents).select(
        "doc_id", removed.cast("long").alias("n_removed_lines"), "removed_runs", "text")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in benchmark passages, and the items they come from."""
    found = decontamination.contamination(table(spark, tables_dir, "documents"),
                                          table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"))


def deduplicated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the strings that an earlier document has."""
    rest = substring_duplicates.remove_copies(table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["begin"])
    return rest.select("doc_id", "n_bytes", removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors, by sign code, of every vector whose id is divisible by 100."""
    codes = nearest_codes.with_code(table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    return nearest_codes.search(codes, codes.where(F.col("vec_id") % 100 == 0))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five document filters removes per language, in every order they could run."""
    cells = filter_audit.failure_cells(table(spark, tables_dir, "documents"),
                                       table(spark, tables_dir, "labels"))
    return filter_audit.audit_orders(cells)


def token_alignment(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of the byte-level and the piece vocabulary correspond in each document.

    ``folder`` holds both vocabularies, by default TOKENIZER_DIR.
    """
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    rows = alignment.align(table(spark, tables_dir, "documents").select("doc_id", "text"), *files,
                           groups=F.sha2(F.col("groups").cast("binary"), 256))
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                       F.col("groups").alias("groups_sha256"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts of the certain spans, and all spans for redaction."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find(documents, personal_data.fit(documents))

    def listed(spans):
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    certain = F.filter("spans", lambda s: s["certain"])

    def count(kind: str):
        return F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(certain).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
