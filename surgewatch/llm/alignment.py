"""Which tokens of two tokenizers stand for the same bytes, counted over a whole corpus.

A text's bytes are cut wherever a token of A and one of B end together; the tokens between two cuts
belong to each other.  How many documents link a pair of tokens tells the lasting translations from
the chance ones.

The pair-document records are counted outside memory, in sorted runs:

1. Every task encodes documents and gathers their records until a run is full.  The run's pairs are
   split by radix of the A token into buckets, each sorted A token first and compressed with zstd.
2. Each bucket's runs are merged through a heap of their next A tokens.  All that is linked to one A
   token arrives together, so its largest count is known at once, and every run gets the counts of
   its own pairs back as the merge moves on.  No merge opens more than ``FAN_IN`` runs: where there
   are more, merged runs are merged again and the counts are handed down the same way.
3. Each run adds up the counts for its documents.

A pair that nearly all documents hold costs one entry per run, not one per document.
"""

from __future__ import annotations

import heapq
import json
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgewatch.llm.common import short_batches, unused
from surgewatch.session import materialize

#: Pre-tokenization pattern of the byte-level vocabulary.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: Runs merged at a time, buckets of a run, and records after which a run is closed.
FAN_IN, BUCKETS, RUN_RECORDS = 64, 128, 1_000_000
#: Pairs spelt out at a time within one batch of documents.
PAIRS_AT_ONCE = 4_000_000


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for the characters from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenPair:
    """Both tokenizers with the bytes, lengths and spelt-out ids of their tokens."""

    def __init__(self, byte_level_json: bytes, pieces_model: bytes):
        model, alphabet = json.loads(byte_level_json), byte_level_alphabet()
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {bytes(map(alphabet.__getitem__, token)): i
                 for token, i in model["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces_model)
        size_b = self.b.get_piece_size()
        pieces = self.b.id_to_piece(list(range(size_b)))
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.size_a, self.size_b = max(ranks.values()) + 1, size_b
        self.length_a = np.zeros(self.size_a, np.int64)
        self.length_a[list(ranks.values())] = [len(t) for t in ranks]
        self.length_b = np.fromiter(map(len, self.bytes_b), np.int64, size_b)
        # Ids as text, each with the separators that may follow it: first all of A, then all of B.
        self.spelt = [f"{i}{end}" for size, ends in ((self.size_a, ",|"), (size_b, ",;"))
                      for end in ends for i in range(size)]

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of each text by A and B; none where a tokenizer doesn't keep all its bytes."""
        ids_a = [self.a.encode_ordinary(" " + t) if t else [] for t in texts]
        ids_b = self.b.encode([t or "" for t in texts], num_threads=1)
        for i, text in enumerate(texts):
            if text:
                whole = b" " + text.encode()
                if (b"".join(map(self.bytes_b.__getitem__, ids_b[i])) != whole
                        or self.a.decode_bytes(ids_a[i]) != whole):
                    ids_a[i], ids_b[i] = [], []
        return ids_a, ids_b


@lru_cache(maxsize=1)
def token_pair(byte_level_json: bytes, pieces_model: bytes) -> TokenPair:
    """The tokenizers of a worker, kept from task to task."""
    return TokenPair(byte_level_json, pieces_model)


def _sums(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their summed weights."""
    if not len(keys):
        return keys, weights
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], weights[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(weights, first)


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of each stretch, one stretch after the other."""
    begin = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - begin, sizes)


class Batch:
    """The aligned tokens of several documents, as arrays over all of them."""

    def __init__(self, tokens: TokenPair, texts: list[str | None]):
        self.tokens = tokens
        rows_a, rows_b = tokens.encode(texts)
        self.n_a, self.n_b = (np.fromiter(map(len, r), np.int64, len(r)) for r in (rows_a, rows_b))
        self.a, self.b = (np.fromiter(chain.from_iterable(r), np.int64, int(n.sum()))
                          for r, n in ((rows_a, self.n_a), (rows_b, self.n_b)))
        ends_a, ends_b = np.cumsum(tokens.length_a[self.a]), np.cumsum(tokens.length_b[self.b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        self.group_a, self.group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        self.size_a, self.size_b = (np.bincount(g, minlength=len(cuts))
                                    for g in (self.group_a, self.group_b))
        doc_ends = np.concatenate(([0], ends_a))[np.cumsum(self.n_a)]
        self.last_group = np.searchsorted(cuts, doc_ends, side="right")
        self.n_groups = np.diff(self.last_group, prepend=0)
        self.doc_of_group = np.repeat(np.arange(len(texts)), self.n_groups)
        links = np.concatenate(([0], np.cumsum(self.size_a * self.size_b)))
        self.n_links = np.diff(links[self.last_group], prepend=0)

    def groups(self) -> list[str]:
        """Each document's groups as text: ids of A, a bar, ids of B; groups end with semicolons."""
        a, b = self.tokens.size_a, self.tokens.size_b
        ends_a = np.diff(self.group_a, append=-1) != 0
        ends_b = np.diff(self.group_b, append=-1) != 0
        spelt = np.empty(len(self.a) + len(self.b), np.int64)
        before_b = np.cumsum(self.size_b) - self.size_b
        spelt[np.arange(len(self.a)) + before_b[self.group_a]] = self.a + a * ends_a
        spelt[np.arange(len(self.b)) + np.cumsum(self.size_a)[self.group_b]] = 2 * a + self.b + b * ends_b
        words, out, begin = list(map(self.tokens.spelt.__getitem__, spelt.tolist())), [], 0
        for end in np.cumsum(self.n_a + self.n_b).tolist():
            out.append("".join(words[begin:end])[:-1])
            begin = end
        return out

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, pair code, links): the distinct pairs of each document, in order of both."""
        t = self.tokens
        in_a, times_a = _sums(self.group_a * t.size_a + self.a, np.ones(len(self.a), np.int64))
        in_b, times_b = _sums(self.group_b * t.size_b + self.b, np.ones(len(self.b), np.int64))
        group_a = in_a // t.size_a
        n_b = np.bincount(in_b // t.size_b, minlength=len(self.size_b))
        first_b, partners = np.cumsum(n_b) - n_b, n_b[group_a]
        n_codes = pair_codes(t)
        keys, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        ends = np.cumsum(partners)
        begin = 0
        while begin < len(in_a):
            done = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, side="right")))
            part, n = slice(begin, end), partners[begin:end]
            other = _places(first_b[group_a[part]], n)
            code = np.repeat(rotated(in_a[part] % t.size_a, t), n) * t.size_b + in_b[other] % t.size_b
            k, w = _sums(np.repeat(self.doc_of_group[group_a[part]], n) * n_codes + code,
                         np.repeat(times_a[part], n) * times_b[other])
            keys.append(k)
            weights.append(w)
            begin = end
        key, weight = _sums(np.concatenate(keys), np.concatenate(weights))
        return key // n_codes, key % n_codes, weight


def _per_bucket(tokens: TokenPair) -> int:
    return -(-tokens.size_a // BUCKETS)


def rotated(a: np.ndarray, tokens: TokenPair) -> np.ndarray:
    """A tokens renumbered so that those of one bucket, equal modulo BUCKETS, follow each other."""
    return a % BUCKETS * _per_bucket(tokens) + a // BUCKETS


def pair_codes(tokens: TokenPair) -> int:
    """Pair codes are below this number: the rotated A token, then the B token."""
    return BUCKETS * _per_bucket(tokens) * tokens.size_b


def _pack(*arrays: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(1).compress(b"".join(a.astype(np.int64).tobytes() for a in arrays))


def _unpack(blob: bytes, n_arrays: int) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.int64).reshape(n_arrays, -1)


def _run_rows(tokens: TokenPair, held: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """A closed run: its documents, then one row per bucket of its pairs."""
    run = uuid.uuid4().hex
    codes, place = np.unique(np.concatenate([h[2] for h in held]), return_inverse=True)
    documents = np.bincount(place, minlength=len(codes))
    begin = 0
    for columns, docs, code, links in held:
        mine = place[begin:begin + len(code)]
        begin += len(code)
        n_rows = len(columns["n_a"])
        ends = np.searchsorted(docs, np.arange(n_rows + 1)).tolist()
        blobs = [_pack(np.diff(mine[i:j], prepend=0), links[i:j]) for i, j in zip(ends, ends[1:])]
        rows = columns | {"run": pa.array([run] * n_rows), "links": pa.array(blobs, pa.binary())}
        yield pa.record_batch([rows.get(f.name, pa.nulls(n_rows, f.type)) for f in schema], schema=schema)
    width = _per_bucket(tokens) * tokens.size_b
    ends = np.searchsorted(codes, np.arange(BUCKETS + 1) * width).tolist()
    filled = [(n, i, j) for n, (i, j) in enumerate(zip(ends, ends[1:])) if j > i]
    rows = {"run": pa.array([run] * len(filled), pa.string()),
            "bucket": pa.array([n for n, _, _ in filled], pa.int32()),
            "pairs": pa.array([_pack(np.diff(codes[i:j], prepend=0), documents[i:j])
                               for _, i, j in filled], pa.binary())}
    yield pa.record_batch([rows.get(f.name, pa.nulls(len(filled), f.type)) for f in schema], schema=schema)


def _merge(runs: list[tuple[np.ndarray, np.ndarray]], size_b: int):
    """Merge sorted runs of (pair codes, documents) through a heap, one A token after the other.

    Yields the merged codes and documents of an A token, with the runs' places that they go back to:
    (run, begin, end) of every run that has the token.
    """
    tokens = [codes // size_b for codes, _ in runs]
    cuts = [np.flatnonzero(np.diff(t, prepend=-1)).tolist() + [len(t)] for t in tokens]
    heap = [(int(t[0]), r, 0) for r, t in enumerate(tokens) if len(t)]
    heapq.heapify(heap)
    while heap:
        token, parts = heap[0][0], []
        while heap and heap[0][0] == token:
            _, r, k = heap[0]
            begin, end = cuts[r][k], cuts[r][k + 1]
            parts.append((r, begin, end))
            if end < len(tokens[r]):
                heapq.heapreplace(heap, (int(tokens[r][end]), r, k + 1))
            else:
                heapq.heappop(heap)
        if len(parts) == 1:
            r, begin, end = parts[0]
            yield runs[r][0][begin:end], runs[r][1][begin:end], parts
        else:
            yield *_sums(*(np.concatenate([runs[r][side][i:j] for r, i, j in parts]) for side in (0, 1))), parts


def _opened(blobs: pa.ChunkedArray) -> list[tuple[np.ndarray, np.ndarray]]:
    unpacked = (_unpack(blob, 2) for blob in blobs.to_pylist())
    return [(np.cumsum(steps), documents) for steps, documents in unpacked]


def _corpus_counts(runs: DataFrame, n_runs: int, size_b: int) -> DataFrame:
    """(run, bucket, counts): for each pair of a run, in order, how many documents of the corpus hold
    it, and whether no other pair of its A token is held by more."""
    result = "run string, bucket int, counts binary"

    def count(table: pa.Table) -> pa.Table:
        opened = _opened(table["pairs"])
        totals = [np.empty((2, len(codes)), np.int64) for codes, _ in opened]
        for codes, documents, parts in _merge(opened, size_b):
            best = documents == documents.max()
            for r, begin, end in parts:
                at = np.searchsorted(codes, opened[r][0][begin:end])
                totals[r][0, begin:end], totals[r][1, begin:end] = documents[at], best[at]
        return pa.table({"run": table["run"], "bucket": table["bucket"],
                         "counts": pa.array([_pack(t) for t in totals], pa.binary())})

    if n_runs <= FAN_IN:
        return runs.groupBy("bucket").applyInArrow(count, result)

    def merged(table: pa.Table) -> pa.Table:
        parts = [(codes, documents) for codes, documents, _ in _merge(_opened(table["pairs"]), size_b)]
        codes, documents = (np.concatenate([p[side] for p in parts]) for side in (0, 1))
        return pa.table({"run": table["parent"][:1], "bucket": table["bucket"][:1],
                         "pairs": pa.array([_pack(np.diff(codes, prepend=0), documents)], pa.binary())})

    def handed_down(table: pa.Table, above: pa.Table) -> pa.Table:
        opened = _opened(table["pairs"])
        codes = np.concatenate([c for c, _, _ in _merge(opened, size_b)])
        totals = _unpack(above["counts"][0].as_py(), 2)
        back = [_pack(totals[:, np.searchsorted(codes, mine)]) for mine, _ in opened]
        return pa.table({"run": table["run"], "bucket": table["bucket"],
                         "counts": pa.array(back, pa.binary())})

    n_parents = -(-n_runs * 2 // FAN_IN)
    grouped = runs.withColumn("parent", F.pmod(F.xxhash64("run"), F.lit(n_parents)).cast("string"))
    parents = grouped.groupBy("bucket", "parent").applyInArrow(
        merged, "run string, bucket int, pairs binary")
    above = _corpus_counts(materialize(parents, "merged-runs"), n_parents, size_b)
    return (grouped.groupBy("bucket", "parent")
            .cogroup(above.withColumnRenamed("run", "parent").groupBy("bucket", "parent"))
            .applyInArrow(handed_down, result))


def align(df: DataFrame, byte_level_json: bytes, pieces_model: bytes, text: str = "text",
          groups: Column | None = None) -> DataFrame:
    """``df`` without its text, with how the tokens of both tokenizers correspond in it.

    ``byte_level_json`` is the content of a byte-level BPE's tokenizer.json (A, which reads a space
    before the text), ``pieces_model`` that of a sentencepiece model (B).  New columns: n_a and n_b
    tokens; n_groups; groups as text, ``a1,a2|b1;a3|b2,b3``; n_links, pairs of token occurrences in
    one group; n_best, links whose pair is in as many documents as any of its A token; count_sum,
    the links' document counts added up.  ``groups`` replaces the text of the groups by an expression
    of column ``groups``, such as a digest, so that the text itself is never stored.

    Null and empty texts, and those that a tokenizer alters (as with runs of spaces), have no tokens:
    zeros and an empty text.  Repeated rows count as documents of their own.  A very long text is
    encoded in one piece.  Columns of ``df`` named like a new one are replaced.
    """
    spark = df.sparkSession
    short_batches(spark)
    new = ["n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
    kept = [f for f in df.schema if f.name != text and f.name.lower() not in new]
    whole = df.select(F.struct(*[F.col(f"`{f.name}`").alias(f"_{i}") for i, f in enumerate(kept)],
                               F.lit(1).alias("_")).alias("row"), F.col(text).alias("text"))
    files = spark.sparkContext.broadcast((byte_level_json, pieces_model))
    out = T.StructType([T.StructField("run", T.StringType()),
                        T.StructField("row", whole.schema["row"].dataType),
                        *[T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")],
                        T.StructField("groups", T.StringType()), T.StructField("links", T.BinaryType()),
                        T.StructField("bucket", T.IntegerType()), T.StructField("pairs", T.BinaryType())])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, held, records, schema = token_pair(*files.value), [], 0, None
        for batch in batches:
            schema = schema or pa.schema([
                ("run", pa.string()), ("row", batch.schema.field("row").type),
                *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")], ("groups", pa.string()),
                ("links", pa.binary()), ("bucket", pa.int32()), ("pairs", pa.binary())])
            aligned = Batch(tokens, batch.column("text").to_pylist())
            columns = {"row": batch.column("row"), "groups": pa.array(aligned.groups(), pa.string())}
            columns |= {c: pa.array(getattr(aligned, c)) for c in ("n_a", "n_b", "n_groups", "n_links")}
            held.append((columns, *aligned.pairs()))
            records += len(held[-1][1])
            if records >= RUN_RECORDS:
                yield from _run_rows(tokens, held, schema)
                held, records = [], 0
        if held:
            yield from _run_rows(tokens, held, schema)

    encoded = whole.mapInArrow(runs, out)
    if groups is not None:
        encoded = encoded.withColumn("groups", F.when(F.col("n_a") > 0, groups).otherwise(F.lit("")))
    encoded = materialize(encoded, "alignment-runs")
    size_b = token_pair(byte_level_json, pieces_model).size_b
    pairs = encoded.where("bucket IS NOT NULL").select("run", "bucket", "pairs")
    n_runs = pairs.select("run").distinct().count()
    counts = _corpus_counts(pairs, n_runs, size_b)
    documents = encoded.where("bucket IS NULL").drop("bucket", "pairs")

    def summed(table: pa.Table, counted: pa.Table) -> pa.Table:
        n_docs, best = np.zeros((2, 0), np.int64)
        if counted.num_rows:
            blobs = [_unpack(b, 2) for b in counted.sort_by("bucket")["counts"].to_pylist()]
            n_docs, best = np.concatenate(blobs, axis=1)
        sums = []
        for blob in table["links"].to_pylist():
            steps, links = _unpack(blob, 2)
            at = np.cumsum(steps)
            sums.append((int(links @ best[at]), int(links @ n_docs[at])))
        table = table.drop_columns(["run", "links"])
        for i, name in enumerate(("n_best", "count_sum")):
            table = table.append_column(name, pa.array([s[i] for s in sums], pa.int64()))
        return table

    result = documents.drop("run", "links").schema
    result.add("n_best", T.LongType()).add("count_sum", T.LongType())
    rows = (documents.groupBy("run")
            .cogroup(counts.groupBy("run")).applyInArrow(summed, result))
    return rows.select(*[F.col(f"row._{i}").alias(f.name) for i, f in enumerate(kept)], *new)
