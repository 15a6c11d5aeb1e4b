"""Incremental secret scanning over every version of every text.

Versions are addressed by the SHA-256 of their content.  A ledger table keeps, for each blob and
rule version, the spans found; a scan reads only the blobs that lack a wanted rule version, adds
them to the ledger, and joins the findings back to all rows that hold the blob.  A text copied a
million times, or unchanged since the last run, is scanned once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.llm.common import short_batches


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if their group ``group`` has at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int


#: Assigned passwords and tokens, cloud access keys, and long hexadecimal keys.
RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
         r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)

LEDGER = "blob string, kind string, version int, spans array<struct<start: int, end: int>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def find(text: str, rule: Rule) -> list[dict]:
    """Leftmost non-overlapping matches that are long enough, as code-point spans."""
    pattern, group, least = re.compile(rule.pattern, re.ASCII), rule.group, rule.least
    return [{"start": m.start(), "end": m.end()} for m in pattern.finditer(text)
            if m.end(group) - m.start(group) >= least]


def _wanted(df: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
                               F.lit(i).alias("place")) for i, r in enumerate(rules)])
    return df.withColumn("rule", F.explode(pairs)).select("*", "rule.*").drop("rule")


def scan(versions: DataFrame, ledger: str, text: str = "text", out: str = "findings",
         rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` with all findings of each row's text: array of (start, place, kind, end) structs,
    in the order of the text and, at the same start, of the rules.

    ``ledger`` is the folder of the ledger table; it is created by the first scan and only ever
    added to.  A null text counts as empty and has no findings.  Repeated rows each get their
    findings.  Columns of ``versions`` named ``out`` or ``blob`` are replaced.
    """
    spark = versions.sparkSession
    short_batches(spark)
    address = F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)
    try:
        known = spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException:
        known = spark.createDataFrame([], LEDGER)
    done = (known.join(F.broadcast(_wanted(spark.range(1), rules).drop("id")), ["kind", "version"])
            .groupBy("blob").agg(F.collect_set("kind").alias("kinds")))
    by_kind = {r.kind: r for r in rules}

    @F.arrow_udf("array<struct<kind: string, version: int, spans: array<struct<start: int, end: int>>>>")
    def scanned(texts: pa.Array, kinds: pa.Array) -> pa.Array:
        rows = [[{"kind": r.kind, "version": r.version, "spans": find(t, r)}
                 for r in by_kind.values() if r.kind not in (old or ())]
                for t, old in zip(texts.to_pylist(), kinds.to_pylist())]
        return pa.array(rows, pa.list_(pa.struct(
            [("kind", pa.string()), ("version", pa.int32()), ("spans", _SPANS)])))

    blobs = (versions.select(address.alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("t"))
             .dropDuplicates(["blob"]).join(done, "blob", "left")
             .where(F.coalesce(F.size("kinds"), F.lit(0)) < len(rules)))
    (blobs.select("blob", F.explode(scanned("t", "kinds")).alias("r")).select("blob", "r.*")
     .write.mode("append").parquet(ledger))

    found = (spark.read.schema(LEDGER).parquet(ledger)
             .join(F.broadcast(_wanted(spark.range(1), rules).drop("id")), ["kind", "version"])
             .where(F.size("spans") > 0)
             .select("blob", F.explode("spans").alias("s"), "place", "kind")
             .distinct().groupBy("blob")
             .agg(F.sort_array(F.collect_list(F.struct("s.start", "place", "kind", "s.end"))).alias(out)))
    kept = [c for c in versions.columns if c not in (out, "blob")]
    return (versions.select(*kept, address.alias("blob")).join(found, "blob", "left")
            .select(*kept, "blob", F.coalesce(out, F.array().cast(found.schema[out].dataType))
                    .alias(out)))
