"""Removal of byte strings that an earlier document already has.

Every string of ``LENGTH`` bytes is represented by its anchor, the 16 bytes in it with the smallest
hash.  Equal strings have equal anchors at the same place, so a document need only be compared
where its anchors occur in other documents, and with all columns lined up on the anchor.

The lined-up pieces of all documents are sorted column by column, from the last to the first: each
round puts one more symbol before every piece and re-orders the pieces stably by it, which is the
step that adds a column to a Burrows-Wheeler transform of a collection.  After each round, strings
with a common prefix of LENGTH bytes stand next to each other, and all but those of the smallest
document are copies.  Work between the rounds' groups lies in shuffled and written tables; a task
holds one group of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.llm.common import short_batches

#: Bytes of the shortest string that counts as a copy.
LENGTH = 50
GRAM = 16
#: Places that an anchor can have in a string, less one.
REACH = LENGTH - GRAM
#: Columns of a piece: every string around one anchor lies within them.
WIDTH = REACH + LENGTH
#: Text bytes per group of documents, and text bytes whose anchors' keys are counted together; the
#: numbers of groups grow with the corpus.
GROUP_BYTES = 8_000_000
KEYS_BYTES = 100_000_000
_CHUNK = 2_000_000

PIECE = np.dtype([("bytes", "u1", WIDTH), ("first", "u1"), ("last", "u1"), ("at", "<i8"),
                  ("doc", "<i8"), ("digest", "<i8"), ("place", "<i8")])
COPY = np.dtype([("doc", "<i8"), ("digest", "<i8"), ("place", "<i8"), ("begin", "<i8"),
                 ("end", "<i8")])
PACKED = pa.schema([("place", pa.int64()), ("part", pa.int64()), ("data", pa.binary())])
PACKED_COLUMNS = "place bigint, part bigint, data binary"
#: The place of packed rows that hold pieces still to be sorted; others hold the copies of a place.
PIECES = -1


def anchors(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """(key, position, first, last) of each anchor in joined texts that stop at ``ends``.

    ``first`` and ``last`` are the columns at which the strings around the anchor begin.
    """
    if len(text) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    gram, span = text.astype(np.uint64), 1
    for odd in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93):
        gram = gram[:-span] * np.uint64(odd) + gram[span:]
        span *= 2
    gram ^= gram >> np.uint64(31)
    gram *= np.uint64(0x94D049BB133111EB)
    gram ^= gram >> np.uint64(29)
    low = (gram >> np.uint64(28) << np.uint64(28)) | np.arange(len(gram), dtype=np.uint64)
    for step in (1, 2, 4, 8, 16, 3):
        low = np.minimum(low[:-step], low[step:])
    chosen = (low & np.uint64((1 << 28) - 1)).astype(np.int64)
    starts = np.arange(len(chosen))
    inside = np.ones(len(chosen) + LENGTH, bool)
    for back in range(1, LENGTH):
        inside[np.maximum(ends - back, 0)] = False
    inside = inside[:len(chosen)]
    starts, chosen = starts[inside], chosen[inside]
    new = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(new[1:], len(chosen))[:len(new)] - 1
    at = chosen[new]
    return gram[at], at, starts[new] - at + REACH, starts[last] - at + REACH


def _joined(docs: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined up to a few megabytes: bytes, ends, rows and offsets in their documents.

    Longer texts are cut, the parts overlapping so that no string is lost.
    """
    held, rows, offsets, size = [], [], [], 0
    for row, text in enumerate(docs.column("text")):
        text = memoryview(text.as_buffer() or b"")
        for offset in range(0, max(len(text) - LENGTH + 1, 0), _CHUNK):
            part = text[offset:offset + _CHUNK + LENGTH - 1]
            held.append(part)
            rows.append(row)
            offsets.append(offset)
            size += len(part)
            if size >= _CHUNK:
                yield (np.frombuffer(b"".join(held), np.uint8), np.cumsum([*map(len, held)]),
                       np.array(rows), np.array(offsets))
                held, rows, offsets, size = [], [], [], 0
    if held:
        yield (np.frombuffer(b"".join(held), np.uint8), np.cumsum([*map(len, held)]),
               np.array(rows), np.array(offsets))


def _pack(place: np.ndarray, part: np.ndarray, data: np.ndarray) -> pa.RecordBatch:
    """One row of ``data``, compressed, for each (place, part)."""
    press = zstandard.ZstdCompressor(level=3).compress
    order = np.lexsort((part, place))
    place, part, data = place[order], part[order], data[order]
    new = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
    ends = np.append(new[1:], len(place))[:len(new)]
    return pa.RecordBatch.from_arrays(
        [pa.array(place[new], pa.int64()), pa.array(part[new], pa.int64()),
         pa.array([press(data[s:e].tobytes()) for s, e in zip(new, ends)], pa.binary())], schema=PACKED)


def _parts(rows: pa.Table, kind) -> list[np.ndarray]:
    expand = zstandard.ZstdDecompressor().decompress
    return [np.frombuffer(expand(x.as_buffer()), kind) for x in rows.column("data")]


def _unpack(rows: pa.Table, kind) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *_parts(rows, kind)])


def copied_strings(pieces: np.ndarray) -> np.ndarray:
    """For each piece and column whether the string there also begins in a smaller document."""
    rows = np.ascontiguousarray(pieces["bytes"])
    columns = np.ascontiguousarray(rows.T)
    padded = np.concatenate([rows.reshape(-1), np.zeros(8, np.uint8)])
    docs, first, last = (np.ascontiguousarray(pieces[f]) for f in ("doc", "first", "last"))
    copied = np.zeros((len(pieces), REACH + 1), bool)
    order = np.arange(len(pieces))
    for column in range(WIDTH - 1, -1, -1):
        order = order[np.argsort(columns[column][order], kind="stable")]
        if column > REACH:
            continue
        own = order[(first[order] <= column) & (last[order] >= column)]
        if len(own) < 2:
            continue
        new = np.zeros(len(own), bool)
        new[0] = True
        for byte in (*range(column, column + LENGTH - 8, 8), column + LENGTH - 8):
            word = np.ndarray(len(rows), "<u8", padded, byte, (WIDTH,))[own]
            new[1:] |= word[1:] != word[:-1]
        heads = np.flatnonzero(new)
        smallest = np.minimum.reduceat(docs[own], heads)[np.cumsum(new) - 1]
        copied[own, column] = docs[own] > smallest
    return copied


def _ranges(pieces: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Byte ranges covered by the strings that begin in columns ``first`` to ``last``."""
    out = np.zeros(len(pieces), COPY)
    for field in ("doc", "digest", "place"):
        out[field] = pieces[field]
    out["begin"] = pieces["at"] - REACH + first
    out["end"] = pieces["at"] - REACH + last + LENGTH
    return out


def _copies(pieces: np.ndarray, copied: np.ndarray) -> np.ndarray:
    """Ranges of each piece's copied strings, one for each row of columns without a gap."""
    row, column = np.nonzero(copied)
    new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(column, prepend=-9) != 1))
    ends = np.append(new[1:], len(row))[:len(new)] - 1
    return _ranges(pieces[row[new]], column[new], column[ends])


def _merge_equal(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of pieces that are equal throughout only the smallest document's goes on.

    The others are copies of it already; a passage in a third of all documents thus leaves one
    piece per group.  Returns the pieces that go on and the copied ranges of the others.
    """
    rows = np.ascontiguousarray(pieces["bytes"])
    inside = np.arange(WIDTH)
    rows = np.where((inside >= pieces["first"][:, None])
                    & (inside < pieces["last"][:, None] + LENGTH), rows, 0).astype(np.uint8)
    pieces["bytes"] = rows
    words = np.concatenate([rows, np.zeros((len(rows), -WIDTH % 8), np.uint8)], axis=1).view("<u8")
    mixed = np.zeros(len(rows), np.uint64)
    for k in range(words.shape[1]):
        mixed = (mixed ^ words[:, k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    order = np.lexsort((pieces["doc"], mixed))
    new = np.diff(mixed[order], prepend=~mixed[order[:1]]) != 0
    head = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    same = ((words[order] == words[head]).all(axis=1)
            & (pieces["first"][order] == pieces["first"][head])
            & (pieces["last"][order] == pieces["last"][head])
            & (pieces["doc"][order] > pieces["doc"][head]))
    gone = pieces[order[same]]
    return pieces[order[~same]], _ranges(gone, gone["first"].astype(np.int64), gone["last"])


def _grouped(documents: DataFrame, doc_id: str, text: str, groups: int) -> DataFrame:
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    doc = F.coalesce(F.col(doc_id).cast("long"), F.lit(-2 ** 63))
    return documents.select(doc.alias("doc"), F.xxhash64(body).alias("digest"), body.alias("text")
                            ).withColumn("place", F.pmod(F.xxhash64("doc", "digest"), F.lit(groups)))


def copied_ranges(docs: DataFrame, groups: int, key_groups: int) -> DataFrame:
    """Packed byte ranges to remove, by the group (``place``) of their documents."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table, place = pa.Table.from_batches([batch]), batch.column("place").to_numpy()
            for body, ends, rows, _ in _joined(table):
                key, at, _, _ = anchors(body, ends)
                row = rows[np.searchsorted(ends, at, "right")]
                part, low = (key >> np.uint64(32)) % np.uint64(key_groups), key.astype(np.uint32)
                order = np.lexsort((row, low, part))
                part, low, row = part[order].astype(np.int64), low[order], row[order]
                again = (np.diff(part, prepend=-1) == 0) & (np.diff(low.astype(np.int64), prepend=-1) == 0)
                keep = ~again | (np.diff(row, prepend=-1) != 0)
                yield _pack(place[row[keep]], part[keep], low[keep])

    def repeated(rows: pa.Table) -> pa.Table:
        places = rows.column("place").to_numpy()
        parts = _parts(rows, np.uint32)
        every, place = np.concatenate(parts), np.repeat(places, [*map(len, parts)])
        order = np.argsort(every, kind="stable")
        every, place = every[order], place[order]
        same = every[1:] == every[:-1]
        twice = np.append(same, False) | np.append(False, same)
        part = np.full(int(twice.sum()), rows.column("part")[0].as_py())
        return pa.Table.from_batches([_pack(place[twice], part, every[twice])])

    def cut(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        lows = _parts(wanted, np.uint32)
        part = np.repeat(wanted.column("part").to_numpy(), [*map(len, lows)]).astype(np.uint64)
        known = np.unique((part << np.uint64(32)) | np.concatenate([np.zeros(0, np.uint32), *lows]))
        out = []
        place = texts.column("place")[0].as_py() if len(texts) else 0
        docs, digests = texts.column("doc").to_numpy(), texts.column("digest").to_numpy()
        for body, ends, rows, offsets in _joined(texts) if len(known) else ():
            key, at, first, last = anchors(body, ends)
            code = (((key >> np.uint64(32)) % np.uint64(key_groups)) << np.uint64(32)) | (
                key & np.uint64(0xFFFFFFFF))
            hit = known[np.minimum(np.searchsorted(known, code), len(known) - 1)] == code
            key, at, first, last = key[hit], at[hit], first[hit], last[hit]
            padded = np.concatenate([np.zeros(REACH, np.uint8), body, np.zeros(LENGTH, np.uint8)])
            pieces = np.zeros(len(at), PIECE)
            pieces["bytes"] = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[at]
            pieces["first"], pieces["last"] = first, last
            part = np.searchsorted(ends, at, "right")
            begins = np.append(0, ends)[part]
            pieces["at"] = at - begins + offsets[part]
            pieces["doc"], pieces["digest"] = docs[rows[part]], digests[rows[part]]
            pieces["place"] = place
            pieces, copies = _merge_equal(pieces)
            gram = np.ascontiguousarray(pieces["bytes"][:, REACH:REACH + GRAM]).view("<u8")
            spread = (gram[:, 0] * np.uint64(3) + gram[:, 1]) * np.uint64(0x9E3779B97F4A7C15)
            spread = ((spread >> np.uint64(33)) % np.uint64(groups)).astype(np.int64)
            out.append(_pack(np.full(len(pieces), PIECES), spread, pieces))
            out.append(_pack(copies["place"], copies["place"], copies))
        return pa.Table.from_batches(out, PACKED)

    def sort_out(rows: pa.Table) -> pa.Table:
        unsorted = pc.equal(rows.column("place"), PIECES)
        pieces = _unpack(rows.filter(unsorted), PIECE)
        copies = _copies(pieces, copied_strings(pieces))
        found = pa.Table.from_batches([_pack(copies["place"], copies["place"], copies)])
        return pa.concat_tables([rows.filter(pc.invert(unsorted)), found])

    wanted = (docs.mapInArrow(keys, PACKED_COLUMNS).groupBy("part")
              .applyInArrow(repeated, PACKED_COLUMNS))
    return (docs.groupBy("place").cogroup(wanted.groupBy("place")).applyInArrow(cut, PACKED_COLUMNS)
            .groupBy("part").applyInArrow(sort_out, PACKED_COLUMNS))


def remove_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, removed, kept) for every row of ``documents``.

    Every byte inside a string of LENGTH bytes that also begins in a document with a smaller id is
    removed; ``removed`` lists the byte ranges (begin, end), ``kept`` is what is left, as bytes.
    A null text counts as empty.  Rows with equal ids never make each other a copy; rows without an
    id come before all others.
    """
    short_batches(documents.sparkSession)
    size = documents.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    groups = max(8, size // GROUP_BYTES + 1)
    docs = _grouped(documents, doc_id, text, groups)
    result = pa.schema([("doc", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct(
        [("begin", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])

    def remove(texts: pa.Table, ranges: pa.Table) -> pa.Table:
        copies = np.sort(_unpack(ranges, COPY), order=["doc", "digest", "begin"])
        docs, digests = texts.column("doc").to_numpy(), texts.column("digest").to_numpy()
        wanted = np.zeros(len(texts), COPY)
        wanted["doc"], wanted["digest"] = docs, digests
        names = copies[["doc", "digest"]]
        low = np.searchsorted(names, wanted[["doc", "digest"]], "left")
        high = np.searchsorted(names, wanted[["doc", "digest"]], "right")
        removed, kept = [], []
        for body, s, e in zip(texts.column("text"), low, high):
            body, spans, rest, at = body.as_buffer().to_pybytes(), [], [], 0
            for begin, end in zip(copies["begin"][s:e].tolist(), copies["end"][s:e].tolist()):
                if spans and begin <= spans[-1]["end"]:
                    spans[-1]["end"] = max(end, spans[-1]["end"])
                else:
                    spans.append({"begin": begin, "end": end})
            for span in spans:
                rest.append(body[at:span["begin"]])
                at = span["end"]
            removed.append(spans)
            kept.append(b"".join([*rest, body[at:]]))
        sizes = [len(t.as_buffer()) for t in texts.column("text")]
        return pa.Table.from_arrays([pa.array(docs, pa.int64()), pa.array(sizes, pa.int64()),
                                     pa.array(removed, result.field("removed").type),
                                     pa.array(kept, pa.binary())], schema=result)

    ranges = copied_ranges(docs, groups, max(8, size // KEYS_BYTES + 1))
    rows = docs.groupBy("place").cogroup(ranges.groupBy("place")).applyInArrow(
        remove, "doc bigint, n_bytes bigint, removed array<struct<begin: bigint, end: bigint>>, "
        "kept binary")
    return rows.select(F.nullif("doc", F.lit(-2 ** 63)).alias(doc_id), "n_bytes", "removed", "kept")
