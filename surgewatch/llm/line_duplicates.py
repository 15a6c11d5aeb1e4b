"""Removal of repeated runs of lines.

The non-blank lines of all documents form sequences of line numbers.  Prefix doubling ranks their
suffixes: from the ranks by the first h lines, pairs of ranks h lines apart give the ranks by the
first 2h lines.  Suffixes of equal rank are an interval of the suffix array whose common prefix has
at least that many lines.  Lines that occur once end a run, so only repeated lines take part.

A run of lines is a copy if the same lines stand earlier, in a document with a smaller id or
higher up in the same one.  Copies of at least ``min_words`` words are deleted whole: each
of their lines lies in a shortest window of that many words, and every such window is looked up by
the ranks of the two halves that cover it.  Everything is joins, windows and aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.llm.common import unused
from surgewatch.session import materialize

#: A shorter repeated run, such as a licence line or a greeting, stays.
MIN_WORDS = 25

#: Passages with over one in so many of all repeated runs are joined without a shuffle.
COMMON = 1000

DOC = ["doc", "digest"]

_SPACE = r"\s\u00a0\u3000"
#: Characters of Chinese and Japanese, and of Thai, Lao, Burmese and Khmer: no spaces between words.
_EAST = r"\u3001-\u30ff\u3400-\u9fff\uf900-\ufaff\uff00-\uff9f\x{20000}-\x{3ffff}"
_SOUTH_EAST = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
_WORD = rf"[^{_SPACE}{_EAST}{_SOUTH_EAST}]+|[{_EAST}]{{1,2}}|[{_SOUTH_EAST}]{{1,4}}"


def _document(doc_id: str, text: str) -> list:
    """Documents are told apart by id and text; a repeated row is the same document."""
    return [F.coalesce(F.col(doc_id).cast("long"), F.lit(-2 ** 63)).alias("doc"),
            F.xxhash64(F.col(text)).alias("digest")]


def word_count(text: str):
    """Runs of characters between spaces; without spaces, a word is two or four characters."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.regexp_count(text, F.lit(r"\S+"))).otherwise(F.regexp_count(text, F.lit(_WORD)))


def _repeated_lines(documents: DataFrame, doc_id: str, text: str, min_words: int) -> DataFrame:
    """(doc, digest, at, line, words, rank) of lines that occur more than once.

    ``at`` counts the document's non-blank lines, ``words`` is cut at ``min_words``, and ``rank``
    is the number of repeated lines that sort before this one.
    """
    lines = F.filter(F.transform(F.split(text, "\n", -1), lambda s, i: F.struct(i.alias("line"),
                                                                              s.alias("s"))),
                     lambda x: x["s"].rlike(f"[^{_SPACE}]"))
    rows = documents.where(F.col(text).isNotNull()).select(*_document(doc_id, text), lines.alias("l"))
    rows = (rows.select(*DOC, F.posexplode("l").alias("at", "x")).select(*DOC, "at", "x.line", "x.s")
            .select(*DOC, "at", "line", F.least(word_count("s"), F.lit(min_words)).alias("words"),
                    F.xxhash64("s").alias("h1"), F.xxhash64(F.lit(7), "s").alias("h2")))
    kinds = rows.groupBy("h1", "h2").count().where("count > 1")
    kinds = materialize(kinds.withColumn("part", F.shiftrightunsigned("h1", 52)), "line-kinds")
    parts = kinds.groupBy("part").agg(F.sum("count").alias("size")).select(
        "part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("base"))
    within = Window.partitionBy("part").orderBy("h1", "h2")
    ranks = kinds.join(F.broadcast(parts), "part").select(
        "h1", "h2", (F.col("base") + F.sum("count").over(within) - F.col("count")).alias("rank"))
    return rows.join(ranks, ["h1", "h2"]).drop("h1", "h2").distinct()


def _windows(lines: DataFrame, min_words: int) -> DataFrame:
    """``lines`` in runs of at least ``min_words`` words, with the shortest windows around each.

    ``until`` is the end of the shortest window that begins at the line, ``since`` the beginning of
    the shortest one that ends there.
    """
    by_line = Window.partitionBy(*DOC).orderBy("at")
    run = lines.withColumn("run", F.col("at") - F.row_number().over(by_line))
    whole, ordered = Window.partitionBy(*DOC, "run"), Window.partitionBy(*DOC, "run").orderBy("at")
    run = (run.withColumn("total", F.sum("words").over(whole)).where(F.col("total") >= min_words)
           .withColumn("upto", F.sum("words").over(ordered))
           .withColumn("before", F.col("upto") - F.col("words"))
           .withColumn("first", F.min("at").over(whole)).withColumn("last", F.max("at").over(whole)))
    after = whole.orderBy("before").rangeBetween(min_words, 2 * min_words)
    ahead = whole.orderBy("upto").rangeBetween(-2 * min_words, -min_words)
    return run.select(
        *DOC, "at", "line", "rank",
        F.when(F.col("total") - F.col("before") >= min_words,
               F.coalesce(F.min("at").over(after) - 1, "last")).alias("until"),
        F.when(F.col("upto") >= min_words,
               F.coalesce(F.max("at").over(ahead) + 1, "first")).alias("since"))


def suffix_ranks(lines: DataFrame, longest: int) -> DataFrame:
    """(doc, digest, at, lines, rank): ranks of suffixes by their first 1, 2, 4, ... lines.

    Suffixes whose first lines occur nowhere else are left out from there on.
    """
    level = lines.select(*DOC, "at", "rank")
    found, reach = level.withColumn("lines", F.lit(1)), 1
    while 2 * reach <= longest:
        later = level.select(*DOC, (F.col("at") - reach).alias("at"), F.col("rank").alias("next"))
        pairs = level.join(later, [*DOC, "at"])
        sizes = pairs.groupBy("rank", "next").count().where("count > 1")
        smaller = Window.partitionBy("rank").orderBy("next")
        ranks = sizes.select("rank", "next", (F.col("rank") + F.sum("count").over(smaller)
                                              - F.col("count")).alias("refined"))
        level = materialize(pairs.join(ranks, ["rank", "next"])
                            .select(*DOC, "at", F.col("refined").alias("rank")), "suffix-ranks")
        reach *= 2
        found = found.union(level.withColumn("lines", F.lit(reach)))
    return found


def _with_first(spans: DataFrame, block: list[str]) -> DataFrame:
    """``spans`` whose ``block`` repeats, with the place where it stands ``first``.

    A passage with over a thousandth of all spans doesn't send them to one task: there are fewer
    than a thousand such passages, so their first places are broadcast.
    """
    first = materialize(spans.groupBy(*block).agg(F.min(F.struct(*DOC, "s")).alias("first"),
                                                  F.count(F.lit(1)).alias("times")).where("times > 1"),
                        "first-runs")
    common = F.col("times") > spans.count() / COMMON
    frequent = F.broadcast(first.where(common).drop("times"))
    rare = spans.join(frequent, block, "left_anti").join(first.where(~common).drop("times"), block)
    return rare.unionByName(spans.join(frequent, block))


def copied_runs(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, digest, runs): line numbers (first, last) of the runs to delete, in order."""
    lines = materialize(_windows(_repeated_lines(documents, doc_id, text, min_words), min_words),
                        "repeated-lines")
    ranks = suffix_ranks(lines, min_words)
    spans = (lines.select(*DOC, F.col("at").alias("s"), F.col("until").alias("e"))
             .union(lines.select(*DOC, F.col("since").alias("s"), F.col("at").alias("e")))
             .where("s IS NOT NULL AND e IS NOT NULL").distinct()
             .withColumn("lines", F.expr("cast(shiftleft(1, cast(floor(log2(e - s + 1)) as int)) as int)")))
    head = ranks.select(*DOC, F.col("at").alias("s"), "lines", F.col("rank").alias("head"))
    tail = ranks.select(*DOC, (F.col("at") + F.col("lines") - 1).alias("e"), "lines",
                        F.col("rank").alias("tail"))
    spans = materialize(spans.join(head, [*DOC, "s", "lines"]).join(tail, [*DOC, "e", "lines"])
                        .withColumn("size", F.col("e") - F.col("s")), "line-runs")
    copies = _with_first(spans, ["size", "head", "tail"]).where(F.struct(*DOC, "s") != F.col("first"))
    place = lines.select(*DOC, "at", "line")
    copies = (copies.select(*DOC, "s", "e").distinct()
              .join(place.withColumnsRenamed({"at": "s", "line": "from"}), [*DOC, "s"])
              .join(place.withColumnsRenamed({"at": "e", "line": "to"}), [*DOC, "e"]))
    ordered = Window.partitionBy(*DOC).orderBy("from", "to")
    reached = F.max("to").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    merged = (copies.withColumn("new", F.coalesce((F.col("from") > reached + 1).cast("int"), F.lit(1)))
              .withColumn("island", F.sum("new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy(*DOC, "island").agg(F.min("from").alias("first"), F.max("to").alias("last")))
    return merged.groupBy(*DOC).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))


def remove_copied_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        min_words: int = MIN_WORDS, out: str = "removed_runs") -> DataFrame:
    """``documents`` without the later copies of repeated runs of lines.

    ``out`` lists the deleted runs as line numbers.  A text that is a copy throughout becomes
    empty; null stays null.  Rows that repeat both id and text count as one document and stay
    equal; documents with the same id are ordered by their text's hash.  Rows without an id come
    first.  A column named ``out`` is replaced.
    """
    runs = copied_runs(documents, doc_id, text, min_words)
    kept = [c for c in documents.columns if c != out]
    doc, digest, all_lines = (unused(documents, c) for c in ("doc", "digest", "lines"))
    rows = documents.select(*kept, *[c.alias(n) for c, n in zip(_document(doc_id, text), (doc, digest))])
    rows = rows.join(runs.withColumnsRenamed({"doc": doc, "digest": digest, "runs": out}),
                     [doc, digest], "left")
    lines = F.split(text, "\n", -1)
    begins = F.concat(F.array(F.lit(0)), F.transform(out, lambda r: r["last"] + 1))
    ends = F.concat(F.transform(out, lambda r: r["first"]), F.array(F.size(all_lines)))
    rest = F.flatten(F.zip_with(begins, ends, lambda b, e: F.slice(all_lines, b + 1, e - b)))
    shorter = (rows.withColumn(all_lines, F.when(F.col(out).isNotNull(), lines))
               .withColumn(text, F.when(F.col(out).isNull(), F.col(text))
                           .otherwise(F.array_join(rest, "\n"))))
    return shorter.select(*kept, F.coalesce(
        out, F.array().cast("array<struct<first: int, last: int>>")).alias(out))
