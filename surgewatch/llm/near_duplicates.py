"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

Fingerprints that differ in at most two bits are linked.  A fingerprint is cut into three segments.  Of two
linked fingerprints at least one segment is equal, and the others differ by two bits at most.  The
perfect Golay code turns a segment into one to six codeword numbers such that two segments within
two bits share one; an equal segment and a shared codeword number are one key.  Only fingerprints
that share a key with another are verified: they meet at every value within one bit of them,
and two fingerprints within two bits always have such a value in common.  At most 65 different
fingerprints can meet there, so no group of near copies is ever paired with itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.llm.common import short_batches, unused
from surgewatch.operators.components import connected_components
from surgewatch.session import materialize

#: First bit and width of each segment of a 64-bit fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b110001110101
#: Different fingerprints of one key that are compared pair by pair.
PAIRED = 16


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the text's word shingles: a bit is 1 if set in over half of their hashes."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    hashes = [xxhash.xxh64_intdigest(joined[s:e], seed) for s, e in zip(first, last)]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    set_bits = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int.from_bytes(np.packbits(set_bits).tobytes(), "big", signed=True)


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit polynomials divided by the generator."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GENERATOR << (bit - 11))
    return rest


def _corrections() -> np.ndarray:
    """Error pattern of at most three bits for each of the 2,048 remainders."""
    one = np.concatenate([[0], 1 << np.arange(23)])
    errors = np.unique(one[:, None, None] | one[:, None] | one)
    table = np.zeros(2048, np.int64)
    table[_remainder(errors)] = errors
    return table


def codewords_near(segments: np.ndarray, width: int, corrections: np.ndarray) -> np.ndarray:
    """Codeword numbers of each segment and of its one-bit neighbours, one row per segment."""
    around = segments[:, None] ^ np.concatenate([[0], 1 << np.arange(width)])
    return (around ^ corrections[_remainder(around)]) >> 11


def fuzzy_keys(prints: np.ndarray) -> list[np.ndarray]:
    """Keys of each fingerprint; two fingerprints within two bits of each other share one."""
    corrections, values = _corrections(), prints.view(np.uint64)
    parts = [((values >> np.uint64(s)) & np.uint64((1 << w) - 1)).astype(np.int64)
             for s, w in SEGMENTS]
    keys = []
    for i, part in enumerate(parts):
        other = (i + 1) % 3
        near = codewords_near(parts[other], SEGMENTS[other][1], corrections)
        keys.append((i << 40) | (part[:, None] << 12) | near)
    return [np.unique(row) for row in np.concatenate(keys, axis=1)]


def with_fingerprint(df: DataFrame, text: str = "text", out: str = "print",
                     shingle: int = 3) -> DataFrame:
    """``df`` with the fingerprint of each text as a bigint; null and empty texts have 0."""
    short_batches(df.sparkSession)

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t or "", shingle) for t in texts.to_pylist()], pa.int64())

    return df.withColumn(out, prints(F.col(text)))


def _linked_neighbours(prints: DataFrame) -> DataFrame:
    """Links between fingerprints that have a value within one bit in common."""
    around = F.expr("transform(sequence(0, 64), i -> if(i = 64, print, print ^ shiftleft(1L, i)))")
    return (prints.select("print", F.explode(around).alias("middle"))
            .groupBy("middle").agg(F.collect_list("print").alias("met")).where(F.size("met") > 1)
            .select(F.array_min("met").alias("a"), F.explode("met").alias("b")).where("a != b"))


def linked_prints(prints: DataFrame, paired: int = PAIRED) -> DataFrame:
    """(a, b) links that connect all fingerprints within two bits, from distinct ``print``s.

    Keys with more than ``paired`` fingerprints are resolved without pairing them.
    """

    @F.arrow_udf("array<bigint>")
    def keys(values: pa.Array) -> pa.Array:
        return pa.array(fuzzy_keys(values.to_numpy(zero_copy_only=False).astype(np.int64)),
                        pa.list_(pa.int64()))

    keyed = materialize(prints.select("print", F.explode(keys("print")).alias("key")), "keys")
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = materialize(keyed.join(sizes, "key"), "shared-keys")
    few = shared.where(F.col("size") <= paired)
    pairs = (few.select("key", F.col("print").alias("a"))
             .join(few.select("key", F.col("print").alias("b")), "key")
             .where("a < b AND bit_count(a ^ b) <= 2").select("a", "b"))
    crowded = shared.where(F.col("size") > paired).select("print").distinct()
    return pairs.union(_linked_neighbours(crowded)).distinct()


def _grouped(df: DataFrame, doc_id: str, text: str, shingle: int,
             *more) -> tuple[DataFrame, DataFrame]:
    """(id, print, more) of each row, and (print, lowest id, component) of each fingerprint."""
    kept = [c for c in df.columns if c not in ("print", "component_id")]
    printed = with_fingerprint(df.select(*kept), text, "print", shingle)
    narrow = materialize(printed.select(doc_id, "print", *more), "fingerprints")
    nodes = narrow.groupBy("print").agg(F.min(doc_id).alias("lowest"))
    parts = connected_components(linked_prints(nodes.select("print")), "a", "b")
    return narrow, (nodes.join(parts, nodes["print"] == parts["node"], "left")
                    .select("print", "lowest", F.coalesce("component", "print").alias("component")))


def membership(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
               shingle: int = 3) -> DataFrame:
    """(doc_id, print, component_id) for every row of ``df``.

    ``component_id`` is the smallest id of the group.  Null and empty texts have the fingerprint 0 and
    are linked like any other; repeated rows each get their result.  A row without an id takes
    part, but a group of such rows alone has no ``component_id``.  Texts of any length are read whole.
    """
    narrow, labelled = _grouped(df, doc_id, text, shingle)
    lowest = labelled.groupBy("component").agg(F.min("lowest").alias("component_id"))
    groups = materialize(labelled.join(lowest, "component").select("print", "component_id"),
                         "near-duplicates")
    return narrow.join(groups, "print").select(doc_id, "print", "component_id")


def keep_one(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
             shingle: int = 3) -> DataFrame:
    """``df`` with one row of each near-duplicate group: the one with the smallest id.

    Of different texts with this id, the one with the smallest hash stays.  A row without an id
    stays only if no row of its group has one.
    """
    id_hash, digest = (unused(df, c) for c in ("id_hash", "digest"))
    keys = [F.xxhash64(F.col(doc_id).isNull(), doc_id).alias(id_hash), F.xxhash64(text).alias(digest)]
    narrow, labelled = _grouped(df, doc_id, text, shingle, *keys)
    row = F.struct(F.col(doc_id).isNull(), F.col(doc_id), F.col(digest), F.col(id_hash))
    chosen = (narrow.groupBy("print").agg(F.min(row).alias("row")).join(labelled, "print")
              .groupBy("component").agg(F.min("row").alias("row"))
              .select(*[F.col("row").getField(c).alias(c) for c in (id_hash, digest)]))
    return (df.select("*", *keys).join(chosen, [id_hash, digest], "left_semi")
            .dropDuplicates([id_hash, digest]).select(*df.columns))
