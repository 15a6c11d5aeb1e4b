"""Queries that mean the same: those that lead to the same pages, and misspellings."""

from __future__ import annotations

from collections import Counter
from functools import cache
from hashlib import blake2b
from heapq import nsmallest
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgewatch.session import materialize


def query_pages(facts: DataFrame) -> DataFrame:
    """Distinct (lower-cased query, page) with impressions."""
    return (facts.where("impressions > 0")
            .select(F.lower("query").alias("query"), "page").distinct())


def same_pages(pages: DataFrame, least_similarity: float = 0.5, least_shared: int = 2,
               of: DataFrame | None = None) -> DataFrame:
    """Pairs of queries that share enough of their pages (Jaccard similarity), each pair once.

    With ``of`` only pairs with at least one of its queries are looked for.

    Every query lists its pages from the rarest to the most common.  Two queries that share at least
    m pages have one of them among all but the last m - 1 of either list, so only those parts are
    joined: a page that all queries lead to stands at the end of the lists and brings no pairs together
    that share nothing else.  Shared pages are then counted exactly.
    """
    sizes = pages.groupBy("query").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_shared)
    common = pages.groupBy("page").agg(F.count(F.lit(1)).alias("n_queries"))
    ranked = pages.join(common, "page").join(sizes, "query").selectExpr(
        "query", "n", "page", "row_number() OVER (PARTITION BY query ORDER BY n_queries, page) AS place")
    must_share = F.greatest(F.lit(least_shared), F.ceil(F.col("n") * least_similarity))
    heads = ranked.where(F.col("place") <= F.col("n") - must_share + 1).select("query", "n", "page")
    a, b = (heads if of is None else heads.join(of, "query", "left_semi")).alias("a"), heads.alias("b")
    sides = [F.struct(f"{side}.query", f"{side}.n") for side in "ab"]
    sizes_fit = F.least("a.n", "b.n") / F.greatest("a.n", "b.n") >= least_similarity
    candidates = (a.join(b, F.col("a.page") == F.col("b.page"))
                  .where((F.col("a.query") < F.col("b.query") if of is None else F.col("a.query") != F.col("b.query"))
                         & sizes_fit)
                  .select(F.least(*sides).alias("a"), F.greatest(*sides).alias("b")).distinct()
                  .select(F.col("a.query").alias("query_a"), F.col("b.query").alias("query_b"),
                          F.col("a.n").alias("n_pages_a"), F.col("b.n").alias("n_pages_b")))
    shared = (candidates.join(pages.select(F.col("query").alias("query_a"), "page"), "query_a")
              .join(pages.select(F.col("query").alias("query_b"), "page"), ["query_b", "page"])
              .groupBy("query_a", "query_b", "n_pages_a", "n_pages_b")
              .agg(F.count(F.lit(1)).alias("n_shared")))
    similarity = F.col("n_shared") / (F.col("n_pages_a") + F.col("n_pages_b") - F.col("n_shared"))
    return (shared.withColumn("similarity", similarity)
            .where((F.col("n_shared") >= least_shared) & (F.col("similarity") >= least_similarity))
            .select("query_a", "query_b", "n_shared", "n_pages_a", "n_pages_b", "similarity"))


#: Texts of up to SHORT_TO characters are compared as a whole.  Longer ones are compared by their ends, or,
#: with many words, by their longest words.  Lengths and word counts next to a bound belong to both sides of
#: it, so two texts within two edits always share a kind.
SHORT_TO, LONG_FROM, END = 49, 48, 16
FEW_WORDS_TO, MANY_WORDS_FROM, SHARED_WORDS = 21, 20, 4

_PLACES = np.cumprod(np.full(SHORT_TO + 2, 0x9E3779B97F4A7C15, np.uint64))


@cache
def _two_places(n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(n, 1)


def shortened(text: str, times: int) -> list[np.ndarray]:
    """Hashes of ``text`` with 0, 1, ... ``times`` (at most 2) characters left out, in every way.

    A hash is the sum of the characters times a factor of their places.  The characters after one left
    out move up a place, so all hashes come from three running sums.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    n = len(codes)
    still, moved, moved_twice = (np.append(np.uint64(0), np.cumsum(codes * _PLACES[k:k + n])) for k in (2, 1, 0))
    one = np.arange(n)
    i, j = _two_places(n)
    return [still[n:], still[one] + moved[n] - moved[one + 1],
            still[i] + moved[j] - moved[i + 1] + moved_twice[n] - moved_twice[j + 1]][:times + 1]


def _word_keys(words: list[str]) -> set[int]:
    """Sums of the hashes of any four of the eight longest words, repeated words told apart.

    Two edits change at most four words of a text, so the four longest of the others are among its eight.
    """
    seen: Counter[str] = Counter()
    numbered = []
    for word in words:
        seen[word] += 1
        numbered.append((-len(word), word, seen[word]))
    hashes = [int.from_bytes(blake2b(f"{word} {nth}".encode(), digest_size=7).digest())
              for _, word, nth in nsmallest(2 * SHARED_WORDS, numbered)]
    return {sum(some) for some in combinations(hashes, SHARED_WORDS)}


def spelling_keys(text: str) -> set[int]:
    """Keys of which two texts within two edits share at least one.

    An edit costs each text at most one character.  Short texts are shortened as a whole.  In long ones
    the two edits fall on the beginning, on the end, or one on each; or they leave most words alone.
    """
    keys: set[int] = set()
    if len(text) <= SHORT_TO:
        keys.update(np.concatenate(shortened(text, 1 if len(text) < 8 else 2)).view(np.int64).tolist())
    if len(text) >= LONG_FROM:
        words = text.split(" ")
        if len(words) <= FEW_WORDS_TO:
            head, tail = shortened(text[:END], 2), [3 * t for t in shortened(text[-END:], 2)]
            heads, tails = np.concatenate(head[:2]), np.concatenate(tail[:2])
            for some in (head[2] + tail[0], head[0] + tail[2], np.add.outer(heads, tails).ravel()):
                keys.update(some.view(np.int64).tolist())
        if len(words) >= MANY_WORDS_FROM:
            keys |= _word_keys(words)
    return keys


@F.arrow_udf(T.ArrayType(T.LongType()))
def _spelling_keys(texts: pa.Array) -> pa.Array:
    keys = [np.fromiter(spelling_keys(t), np.int64) for t in texts.to_pylist()]
    ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int64), *keys]))


def edit_distance(a: str, b: str) -> int:
    """Fewest insertions, deletions, replacements and swaps of neighbours, which may be edited again."""
    same = len(commonprefix((a, b)))
    a, b = a[same:], b[same:]
    same = len(commonprefix((a[::-1], b[::-1])))
    a, b = a[:len(a) - same], b[:len(b) - same]
    far = len(a) + len(b)
    rows = [[far] * (len(b) + 2), [far, *range(len(b) + 1)]]
    last_row: dict[str, int] = {}
    for i, x in enumerate(a, 1):
        row, last_match = [far, i], 0
        for j, y in enumerate(b, 1):
            swap_row, swap_at = last_row.get(y, 0), last_match
            if x == y:
                last_match = j
            row.append(min(rows[i][j] + (x != y), row[j] + 1, rows[i][j + 1] + 1,
                           rows[swap_row][swap_at] + (i - swap_row - 1) + 1 + (j - swap_at - 1)))
        rows.append(row)
        last_row[x] = i
    return rows[-1][-1]


@F.arrow_udf(T.IntegerType())
def _edits(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(map(edit_distance, a.to_pylist(), b.to_pylist()), pa.int32())


def misspelt(queries: DataFrame, times_as_common: int = 10, characters_per_edit: int = 5) -> DataFrame:
    """Best correction of each (query, impressions) that is a misspelling of a commoner one.

    One edit in five characters is allowed, two at most, and the digits must be the same.  Candidates
    come from an index of shortened texts; only those whose plain edit distance is small are compared
    in Python.
    """
    spelt = (queries.where(F.length("query") >= 4).repartition("query")
             .withColumn("digits", F.regexp_replace("query", "[^0-9]", "")))
    indexed = materialize(
        spelt.select("query", "impressions", "digits", F.explode(_spelling_keys("query")).alias("key"))
        .select("query", "impressions", F.xxhash64("digits", "key").alias("key"), "digits"), "spelling-index")
    rare = indexed.where(F.length("query") >= characters_per_edit)
    good = indexed.where("impressions > 0").withColumnsRenamed(
        {"query": "correction", "impressions": "correction_impressions"})
    allowed = F.least(F.lit(2), F.floor(F.length("query") / characters_per_edit))
    fits = ((F.col("correction_impressions") >= times_as_common * F.col("impressions"))
            & (F.col("query") != F.col("correction"))
            & (F.abs(F.length("query") - F.length("correction")) <= allowed))
    # Every query meets itself under each of its keys, so distances are only worked out where the rest fits.
    pairs = (rare.join(good, ["key", "digits"])
             .where(fits & (F.when(fits, F.levenshtein("query", "correction", 4)) >= 0))
             .select("query", "correction", "impressions", "correction_impressions").distinct())
    best = F.min(F.struct("edits", (-F.col("correction_impressions")).alias("rest"), "correction"))
    return (pairs.withColumn("edits", _edits("query", "correction")).where(F.col("edits") <= allowed)
            .groupBy("query", "impressions").agg(best.alias("best"))
            .select("query", "best.correction", "best.edits", "impressions",
                    (-F.col("best.rest")).alias("correction_impressions")))
