"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes are cut into 16-bit segments, each with an index from value to codes.  A search looks up
the values within radius 0, 1, 2, ... of the query's own, one segment after another.  Once radius r
is done in j of m segments, every code within m * r + j - 1 bits has been met, so the search ends as
soon as the k-th verified distance is no larger: the result is exact.  Every task indexes the
codes it holds; queries go to all tasks in blocks of bounded size, and only each task's k best
per query are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.session import materialize

SEGMENT_BITS = 16
#: Codes that one index holds; a task with more builds several in turn.
INDEX_CODES = 500_000
#: Queries that are sent to the tasks at a time.
QUERY_BLOCK = 4_096

_MASKS = [np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), r)],
                   np.int64) for r in range(SEGMENT_BITS + 1)]


def with_code(df: DataFrame, vector: str = "embedding", out: str = "code") -> DataFrame:
    """``df`` with a binary code: the signs of the vector's components, filled up to 64 bits.

    A null component counts as not positive; a null or empty vector has a null code.
    """

    @F.arrow_udf("binary")
    def codes(vectors: pa.Array) -> pa.Array:
        out = []
        for v in vectors.to_pylist():
            bits = np.packbits(np.array([x is not None and x > 0 for x in v or ()], bool))
            out.append(np.pad(bits, (0, -len(bits) % 8)).tobytes() if v else None)
        return pa.array(out, pa.binary())

    return df.withColumn(out, codes(F.col(vector)))


class CodeIndex:
    """Codes of one length, by the values of their segments."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.codes = ids, codes
        segments = codes.view("<u2")
        self.order = [np.argsort(s, kind="stable") for s in segments.T]
        values = np.arange((1 << SEGMENT_BITS) + 1)
        self.start = [np.searchsorted(s[o], values) for s, o in zip(segments.T, self.order)]

    def nearest(self, code: np.ndarray, k: int, without: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest codes; equal distances go by smaller id."""
        met = np.zeros(len(self.ids), bool)
        ids, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        segments = code.view("<u2").astype(np.int64)
        for radius, masks in enumerate(_MASKS):
            for done, (value, order, start) in enumerate(zip(segments, self.order, self.start), 1):
                first, last = start[value ^ masks], start[(value ^ masks) + 1]
                sizes = last - first
                at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
                found = order[at]
                found = found[~met[found]]
                met[found] = True
                far = np.bitwise_count(self.codes[found] ^ code).sum(axis=1, dtype=np.int64)
                if without is not None:
                    other = self.ids[found] != without
                    found, far = found[other], far[other]
                ids, distances = np.append(ids, self.ids[found]), np.append(distances, far)
                best = np.lexsort((ids, distances))[:k]
                ids, distances = ids[best], distances[best]
                if len(ids) == k and distances[-1] <= len(segments) * radius + done - 1:
                    return ids, distances
        return ids, distances


def search(codes: DataFrame, queries: DataFrame, k: int = 10, item_id: str = "vec_id",
           code: str = "code") -> DataFrame:
    """(query_id, rank, neighbour_id, distance): the k nearest codes of every query.

    A query is no neighbour of itself; other rows with its code are.  Of equal distances the
    smaller id comes first.  Rows without an id or a code are left out, repeated rows count once,
    and codes of different lengths are never compared.  With fewer than k other codes all are
    returned.
    """
    spark = codes.sparkSession
    usable = F.col(item_id).isNotNull() & F.col(code).isNotNull()
    rows = materialize(codes.where(usable).select(F.col(item_id).cast("long").alias("id"),
                                                  F.col(code).alias("code")).distinct(), "codes")
    found = None

    def near(block) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size = [], 0
            for batch in batches:
                held.append(batch)
                size += batch.num_rows
                if size >= INDEX_CODES:
                    yield from answers(held)
                    held, size = [], 0
            if held:
                yield from answers(held)

        def answers(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids = np.concatenate([b.column(0).to_numpy() for b in held])
            texts = [c for b in held for c in b.column(1).to_pylist()]
            lengths = np.array([*map(len, texts)])
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                index = CodeIndex(ids[own], np.frombuffer(b"".join(texts[i] for i in own), "<u8")
                                  .reshape(len(own), -1))
                for query, wanted in shared.value:
                    if len(wanted) == length:
                        near, far = index.nearest(np.frombuffer(wanted, "<u8"), k, query)
                        yield pa.RecordBatch.from_pydict(
                            {"query_id": np.full(len(near), query), "neighbour_id": near,
                             "distance": far})

        return rows.mapInArrow(best, "query_id bigint, neighbour_id bigint, distance bigint")

    block: list[tuple[int, bytes]] = []
    wanted = queries.where(usable).select(F.col(item_id).cast("long"), code).distinct()
    for row in wanted.toLocalIterator():
        block.append((row[0], bytes(row[1])))
        if len(block) == QUERY_BLOCK:
            part, block = materialize(near(block), "neighbours"), []
            found = part if found is None else found.union(part)
    if block or found is None:
        part = near(block)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "neighbour_id", "distance"))
