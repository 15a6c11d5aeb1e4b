"""What each document filter removes, for every order in which the filters could run.

A document is described by the filters that it fails, a mask with one bit per filter.  Documents
are counted per part, mask and label first: at most a few hundred cells per part, however many
documents there are.  Every cell is then folded over the array of all orders, which gives one
struct of weighted counts per order and step, and the cells of a part are added up element by
element.  No order is ever run over the documents themselves.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.llm.common import unused
from surgewatch.session import materialize

#: Words are separated by ASCII white space.
WORD_GAP = r"[\x20\x09-\x0D]+"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(docs: DataFrame, text: str = "text", out: str = "fails") -> DataFrame:
    """``docs`` with an array of booleans: whether the text fails each of the first four filters.

    In order: under 200 words; fewer distinct words than half of all; over 3% of the characters
    are A to Z; holds one of the symbols # $ % & * |.  A null text counts as empty, which fails
    only the first.
    """
    whole, words = unused(docs, "whole"), unused(docs, "words")
    n_words, n_chars = F.size(words), F.length(whole)
    return (docs.withColumn(whole, F.coalesce(F.col(text), F.lit("")))
            .withColumn(words, F.array_remove(F.split(whole, WORD_GAP), ""))
            .withColumn(out, F.array(n_words < 200,
                                     100 * F.size(F.array_distinct(words)) < 50 * n_words,
                                     100 * F.regexp_count(whole, F.lit("[A-Z]")) > 3 * n_chars,
                                     F.col(whole).rlike(r"[#$%&*|]")))
            .drop(whole, words))


def failure_cells(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """(part, fails, good, toxic, n): documents by the filters they fail and by their labels.

    The fifth filter fails for a text that a smaller doc_id has too, anywhere in the table.  A row
    without a doc_id has no smaller one.  Repeated rows count each time.  A document with several
    labels has those that any of them gives.
    """
    rows = text_failures(docs.select("doc_id", "text", F.coalesce(F.col(part), F.lit("")).alias("part")))
    # Copies with one id are summed at once; the others are told apart by their id in every join.
    marked = materialize(
        rows.groupBy("doc_id", "part", "fails",
                     F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"))
        .agg(F.count(F.lit(1)).alias("n")), "filter-failures")
    first = (marked.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
             .withColumn("is_first", F.lit(True)))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                         F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return (marked.join(first, ["digest", "doc_id"], "left").join(known, "doc_id", "left")
            .groupBy("part", F.concat("fails", F.array(copy)).alias("fails"),
                     F.coalesce("good", F.lit(False)).alias("good"),
                     F.coalesce("toxic", F.lit(False)).alias("toxic"))
            .agg(F.sum("n").alias("n")))


def _steps(order: Column) -> Column:
    """Fold one cell over the filters of one order: a struct of counts for each step."""
    n, fails = F.col("n"), F.col("fails")
    alone = F.size(F.filter(fails, lambda f: f)) == 1

    def counts(alive: Column, failed: Column) -> Column:
        here = alive & failed
        hit = {"kept": alive & ~failed, "removed": here, "redundant": ~alive & failed,
               "unique_fails": failed & alone, "good_lost": here & F.col("good"),
               "toxic_lost": here & F.col("toxic")}
        return F.struct(*[F.when(hit[c], n).otherwise(F.lit(0).cast("long")).alias(c) for c in COUNTS])

    def step(state: Column, place: Column) -> Column:
        failed = F.get(fails, place)
        return F.struct((state["alive"] & ~failed).alias("alive"),
                        F.concat(state["steps"], F.array(counts(state["alive"], failed))).alias("steps"))

    nothing = F.array().cast("array<struct<" + ",".join(f"{c}: bigint" for c in COUNTS) + ">>")
    return F.aggregate(order, F.struct(F.lit(True).alias("alive"), nothing.alias("steps")), step,
                       lambda state: state["steps"])


def audit_orders(cells: DataFrame, names: str = "ABCDE") -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there.

    ``cells`` are those of ``failure_cells``; ``names`` gives each filter a letter.  kept: documents
    left after the step; removed: those it removes; redundant: those it would remove if they were
    still there; unique_fails: those that fail no other filter; good_lost and toxic_lost: removed
    ones with that label; shapley: what its filter removes, summed over all orders.  An empty table
    has no parts and so no rows.
    """
    orders = list(permutations(range(len(names))))
    table = F.array(*[F.array(*[F.lit(f) for f in order]) for order in orders])
    spelt = F.array(*[F.lit("".join(names[f] for f in order)) for order in orders])
    per_step = cells.select("part", F.posexplode(F.flatten(F.transform(table, _steps))).alias("at", "c"))
    sums = per_step.groupBy("part", "at").agg(*[F.sum(f"c.{c}").alias(c) for c in COUNTS])
    order, step = F.floor(F.col("at") / len(names)).cast("int"), F.col("at") % len(names)
    rows = sums.select("part", F.get(spelt, order).alias("filter_order"),
                       (step + 1).cast("int").alias("step"), *COUNTS)
    by_filter = Window.partitionBy("part", F.substr("filter_order", F.col("step"), F.lit(1)))
    return rows.withColumn("shapley", F.sum("removed").over(by_filter))
