"""Properties: tokenization agrees with a plain-Python statement of the rule on random text, and
results do not depend on how many shuffle partitions the plan uses."""

import os
import random

import regex
from pyspark.sql import functions as F

from surgewatch.config import STOP_WORDS
from surgewatch.functions.text import keyword_tokens
from surgewatch.plans import coverage

# Random text made up for the test, from characters that exercise word boundaries: accents,
# a combining acute accent, underscores, apostrophes, hyphens, no-break and ideographic
# spaces, superscripts, full-width letters.
ALPHABET = (list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ") * 4
            + list("0123456789_'-.,!? ") * 2
            + ["é", "ñ", "ö", "Ç", "ß", "́", " ", "　", "²", "Ａ", "\t", "\n", "ø"])
STOPS = set(STOP_WORDS)


def python_tokens(text):
    if text is None:
        return []
    words = regex.findall(r"[\p{L}\p{N}_]+", text.lower())
    return sorted({w for w in words if regex.fullmatch(r"[a-z]{2,}", w) and w not in STOPS})


def test_tokens_match_the_rule_on_random_text(spark):
    rng = random.Random(2024)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 40))) for _ in range(600)]
    texts += ["the who", "café olé", "x_y z9 ok", None, ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: list(r.k) for r in df.select("i", keyword_tokens(F.col("t")).alias("k")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_tokens(t), repr(t)


def test_coverage_does_not_depend_on_shuffle_partitions(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = coverage.match_coverage(spark, tables).collect()
            results.append(sorted(tuple(r) for r in rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] and len(results[0]) > 0


def test_each_matchable_trend_is_matched_or_uncovered_once(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = os.path.join(data_root, folder)
        if not os.path.isdir(tables):
            tables = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
        rows = coverage.match_coverage(spark, tables)
        per_trend = (rows.groupBy("query", "trend_onset_date")
                     .agg(F.count_if(F.col("gap_status") == "no_coverage").alias("uncovered"),
                          F.count(F.lit(1)).alias("n")).collect())
        assert per_trend
        for r in per_trend:
            assert (r.uncovered == 1 and r.n == 1) or r.uncovered == 0
        trends = {(r.query, r.trend_onset_date)
                  for r in coverage.matchable_trends(spark, tables).collect()}
        assert {(r.query, r.trend_onset_date) for r in per_trend} == trends
