"""Benchmark decontamination with a distributed positional inverted index.

The corpus is cut into segments of whole documents, and each segment holds the sorted positions of
every word the benchmark uses: one Parquet row that any executor can search on its own, however
common a word is.  A test phrase is looked up from its rarest word in the segment; the positions,
adjusted by the words' offsets, are intersected word by word until only full matches are
left.  The benchmark is read in blocks of bounded size, each searched against all segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.llm.common import short_batches
from surgewatch.session import materialize

#: Words of a test item that must follow each other in a document to count as a match.
WINDOW = 13
#: Words of the benchmark that are searched at a time.
BLOCK_WORDS = 2_000_000
#: Words after which a segment is closed; a longer document has a segment to itself.
SEGMENT_WORDS = 1_000_000
#: Stands for a missing document id inside the index.
NO_ID = -2 ** 63

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_FOLD = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)),
                        b" " * len(_SEPARATORS) + bytes(range(97, 123)))
#: A segment: its documents (id, text hash, first word), and the positions of each indexed word.
SEGMENT = pa.schema([("ids", pa.list_(pa.int64())), ("digests", pa.list_(pa.int64())),
                     ("starts", pa.list_(pa.int64())), ("terms", pa.list_(pa.int32())),
                     ("sizes", pa.list_(pa.int64())), ("postings", pa.binary())])
SEGMENT_COLUMNS = ("ids array<bigint>, digests array<bigint>, starts array<bigint>, "
                   "terms array<int>, sizes array<bigint>, postings binary")


def words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A to Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def _segment(documents: list[tuple], codes: list[np.ndarray]) -> pa.RecordBatch:
    every = np.concatenate(codes)
    at = np.flatnonzero(every)
    terms, sizes = np.unique(every[at], return_counts=True)
    postings = at[np.argsort(every[at], kind="stable")].astype(np.int32)
    ids, digests = zip(*documents)
    row = [ids, digests, np.cumsum([0, *map(len, codes)]), terms, sizes, postings.tobytes()]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, SEGMENT)],
                                      schema=SEGMENT)


def build_index(documents: DataFrame, terms: dict[bytes, int], doc_id: str = "doc_id",
                text: str = "text", segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """Store the positions of ``terms`` (word to number, from 1) in the corpus, by segment."""
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        held, codes, size = [], [], 0
        for batch in batches:
            for doc, digest, body in zip(*(c.to_pylist() for c in batch.columns)):
                own = words(body)
                if size and size + len(own) > segment_words:
                    yield _segment(held, codes)
                    held, codes, size = [], [], 0
                held.append((doc, digest))
                codes.append(np.fromiter(map(number, own, repeat(0)), np.int32, len(own)))
                size += len(own)
        if held:
            yield _segment(held, codes)

    rows = documents.select(F.col(doc_id).cast("long"), F.xxhash64(text), text)
    return materialize(rows.mapInArrow(build, SEGMENT_COLUMNS), "positions")


def _rarest_places(keys: np.ndarray, sizes: np.ndarray, phrases: np.ndarray,
                   widths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where each phrase's rarest word stands: (phrase, position), one row per posting.

    Before them come the numbers of the phrases whose words all occur, to which ``phrase`` refers,
    and the columns of these phrases from the rarest word on.
    """
    counts = np.where(np.arange(phrases.shape[1]) < widths[:, None], sizes[phrases], 1 << 40)
    possible = np.flatnonzero((counts > 0).all(axis=1))
    phrases, counts = phrases[possible], counts[possible]
    by_rarity = np.argsort(counts, axis=1, kind="stable")
    rows = np.arange(len(phrases))
    rarest = by_rarity[:, 0] if len(phrases) else np.zeros(0, np.int64)
    first = np.searchsorted(keys, phrases[rows, rarest].astype(np.int64) << 32)
    many = counts[rows, rarest]
    owner = np.repeat(rows, many)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
    return possible, by_rarity, owner, keys[np.repeat(first, many) + nth] & 0xFFFFFFFF


def find_phrases(keys: np.ndarray, sizes: np.ndarray, phrases: np.ndarray,
                 widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, position) of every exact occurrence of ``phrases`` in one segment.

    ``keys`` are the sorted postings, term << 32 | position; ``sizes`` the postings per term.  A
    phrase is a row of term numbers, padded by 0 beyond its width.
    """
    possible, by_rarity, owner, at = _rarest_places(keys, sizes, phrases, widths)
    phrases, widths = phrases[possible], widths[possible]
    at = at - by_rarity[owner, 0]
    for turn in range(1, phrases.shape[1]):
        column = by_rarity[owner, turn]
        place = (phrases[owner, column].astype(np.int64) << 32) + np.maximum(at + column, 0)
        hit = np.searchsorted(keys, place)
        found = keys[np.minimum(hit, len(keys) - 1)] == place
        fits = (column >= widths[owner]) | (found & (at >= 0))
        owner, at = owner[fits], at[fits]
        if not len(owner):
            break
    return possible[owner], at


def find_near(keys: np.ndarray, sizes: np.ndarray, phrases: np.ndarray, widths: np.ndarray,
              starts: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, positions of its words) of every proximity match in one segment.

    Some shift of the phrase puts each word within ``slack`` words of its place, in one document;
    a word that the phrase has twice must stand there twice.  Each takes the first free place.
    Unused columns hold -1.  ``starts`` are the documents' first positions and the segment's end.
    """
    possible, by_rarity, owner, at = _rarest_places(keys, sizes, phrases, widths)
    phrases, widths = phrases[possible].astype(np.int64), widths[possible]
    earlier = np.full(phrases.shape, -1, np.int8)
    for column in range(1, phrases.shape[1]):
        for before in range(column):
            earlier[phrases[:, before] == phrases[:, column], column] = before
    doc = np.searchsorted(starts, at, "right") - 1
    shifts = (at - by_rarity[owner, 0])[:, None] + np.arange(-slack, slack + 1)
    tries = np.stack([np.repeat(owner, 2 * slack + 1), np.repeat(doc, 2 * slack + 1), shifts.ravel()])
    owner, doc, at = np.unique(tries, axis=1)
    places = np.full((len(owner), phrases.shape[1]), -1)
    for turn in range(phrases.shape[1]):
        rows, column = np.arange(len(owner)), by_rarity[owner, turn]
        twin = earlier[owner, column]
        taken = np.where(twin >= 0, places[rows, twin], -1)
        low = np.maximum(np.maximum(at + column - slack, starts[doc]), taken + 1)
        high = np.minimum(at + column + slack, starts[doc + 1] - 1)
        term, used = phrases[owner, column] << 32, column < widths[owner]
        hit = np.searchsorted(keys, term + low)
        near = keys[np.minimum(hit, len(keys) - 1)]
        fits = ~used | ((near >= term + low) & (near <= term + high))
        places[rows, column] = np.where(used, near & 0xFFFFFFFF, -1)
        owner, doc, at, places = owner[fits], doc[fits], at[fits], places[fits]
        if not len(owner):
            break
    return possible[owner], places


def _blocks(items: DataFrame, item_id: str, text: str, size: int) -> Iterator[list[tuple]]:
    """Items with their words, as many at a time as have ``size`` words together."""
    block, total = [], 0
    for row in items.select(item_id, text).toLocalIterator():
        own = words(row[1])
        if own:
            block.append((row[0], own))
            total += len(own)
        if total >= size:
            yield block
            block, total = [], 0
    if block:
        yield block


def _phrases(block: list[tuple], terms: dict[bytes, int], window: int) -> tuple:
    """All windows of the items as rows of term numbers, their widths and their items' numbers."""
    rows, widths, owners = [], [], []
    for k, (_, own) in enumerate(block):
        codes = [terms[w] for w in own]
        width = min(window, len(codes))
        for i in range(len(codes) - width + 1):
            rows.append(codes[i:i + width] + [0] * (window - width))
            widths.append(width)
            owners.append(k)
    return np.array(rows, np.int32), np.array(widths), np.array(owners)


def search(index: DataFrame, block: list[tuple], terms: dict[bytes, int], window: int,
           slack: int = 0) -> DataFrame:
    """(doc, digest, first, last, item): runs of matched words of each document, by item."""
    shared = index.sparkSession.sparkContext.broadcast(
        (*_phrases(block, terms, window), [None if i is None else str(i) for i, _ in block]))
    result = pa.schema([("doc", pa.int64()), ("digest", pa.int64()), ("first", pa.int64()),
                        ("last", pa.int64()), ("item", pa.string())])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, widths, owners, names = shared.value
        for segment in (row for batch in batches for row in zip(*batch.columns)):
            ids, digests, starts, found, counts = (c.values.to_numpy() if len(c.values) else
                                                   np.zeros(0, np.int64) for c in segment[:5])
            sizes = np.zeros(len(terms) + 1, np.int64)
            sizes[found] = counts
            keys = np.repeat(found, counts).astype(np.int64) << 32
            keys |= np.frombuffer(segment[5].as_py(), np.int32)
            if slack:
                which, places = find_near(keys, sizes, phrases, widths, starts, slack)
                match, column = np.nonzero(places >= 0)
                which, first = which[match], places[match, column]
                last = first
            else:
                which, first = find_phrases(keys, sizes, phrases, widths)
                last = first + widths[which] - 1
            doc = np.searchsorted(starts, first, "right") - 1
            inside = last < starts[np.minimum(doc + 1, len(starts) - 1)]
            doc, item, first, last = (x[inside] for x in (doc, owners[which], first, last))
            order = np.lexsort((first, item, doc))
            doc, item, first, last = (x[order] for x in (doc, item, first, last))
            new = np.ones(len(doc), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (first[1:] > last[:-1] + 1)
            begin = np.flatnonzero(new)
            end = np.append(begin[1:], len(doc))[:len(begin)] - 1
            doc = doc[begin]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[doc]), pa.array(digests[doc]), pa.array(first[begin] - starts[doc]),
                 pa.array(last[end] - starts[doc]),
                 pa.array([names[k] for k in item[begin]], pa.string())], schema=result)

    return index.mapInArrow(runs, "doc bigint, digest bigint, first bigint, last bigint, item string")


def contamination(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                  text: str = "text", item_id: str = "item_id", item_text: str = "text",
                  window: int = WINDOW, slack: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(doc_id, digest, n_words, n_hit, items) for every row of ``documents``.

    ``n_hit`` counts the words inside any occurrence of ``window`` successive words of an item, or
    of a whole shorter item; ``items`` lists the ids of the items that occur, each once, as sorted
    strings.  With ``slack``, each word may stand up to that many words before or after its place in the
    passage, and only the words that match are hit.  Null and empty texts have no
    words and match nothing; nor do such items.  Items without an id mark words but aren't listed.
    Repeated rows each get their result.  ``digest`` is the text's hash, which tells apart
    documents with the same id.
    """
    short_batches(documents.sparkSession)
    numbered = documents.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias(doc_id),
                                text)
    index = matches = None
    for block in _blocks(benchmark, item_id, item_text, block_words):
        terms = {w: i for i, w in enumerate(sorted({w for _, own in block for w in own}), 1)}
        index = build_index(numbered, terms, doc_id, text)
        found = materialize(search(index, block, terms, window, slack), "matches")
        matches = found if matches is None else matches.union(found)
    if matches is None:
        index = build_index(numbered, {}, doc_id, text)
        matches = documents.sparkSession.createDataFrame(
            [], "doc bigint, digest bigint, first bigint, last bigint, item string")
    key = ["doc", "digest"]
    earlier = (Window.partitionBy(*key).orderBy("first", "last", "item")
               .rowsBetween(Window.unboundedPreceding, -1))
    reached = F.coalesce(F.max("last").over(earlier), F.lit(-1))
    hits = (matches.withColumn("fresh", F.greatest(
                F.lit(0), F.col("last") - F.greatest(reached, F.col("first") - 1)))
            .groupBy(*key).agg(F.sum("fresh").alias("n_hit"),
                               F.sort_array(F.collect_set("item")).alias("items")))
    sizes = F.transform(F.slice("starts", 2, F.size("ids")), lambda end, i: end - F.get("starts", i))
    rows = (index.select(F.explode(F.arrays_zip("ids", "digests", sizes.alias("n"))).alias("d"))
            .select(F.col("d.ids").alias("doc"), F.col("d.digests").alias("digest"),
                    F.col("d.n").alias("n_words")))
    return rows.join(hits, key, "left").select(
        F.nullif("doc", F.lit(NO_ID)).alias(doc_id), "digest", "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """A document is contaminated if benchmark text makes up at least a twentieth of its words."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
