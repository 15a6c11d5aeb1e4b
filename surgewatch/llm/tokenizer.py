"""Byte-level BPE encoding and decoding.

The merge ranks are compiled into a finite-state transducer that is determinised on demand.  After
each byte the transducer knows the one token that a BPE encoding of the bytes so far ends with:
two tokens may stand side by side only if no merge across their border would have fired before
the merges that built them, and exactly one token satisfies that at every position.  A state is
therefore the set of places where a longer token could still be open, each with the token before
it; its transitions are worked out once and kept.  Tokens are emitted as soon as all open places
agree on them, at most a few token lengths behind the input, so a run of a million equal bytes
costs linear time.
"""

from __future__ import annotations

import base64
import codecs
import pickle
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.llm.common import short_batches

#: Pre-tokenization pattern of the 50k byte-level vocabularies: contractions, words, numbers,
#: punctuation runs and white space.  Words come first, as most pieces are words and none begins
#: with an apostrophe.
SPLIT_PATTERN = (r" ?\p{L}++|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
                 r"|\s+(?!\S)|\s+")

_NEVER = 1 << 60
#: Keys of a state beside the bytes 0 to 255.
ENDED, PLACES = 256, 257


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}


class State(dict):
    """A state of the transducer: next states by byte, each worked out when it is first asked for."""

    __slots__ = ("machine",)

    def __missing__(self, byte: int) -> State:
        return self.machine._advance(self, byte)


class MergeTransducer:
    """Encodes byte strings by merge rank, one byte at a time."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = 500_000):
        self.ranks = ranks
        self.tokens = {r: t for t, r in ranks.items()}
        self.open = {t[:n] for t in ranks for n in range(1, len(t))}
        self.length = {r: len(t) for t, r in ranks.items()}
        self.longest = max(map(len, ranks))
        self.max_states = max_states
        self._spines: dict[int, tuple[list[bytes], list[bytes]]] = {}
        self._reset()

    def _reset(self) -> None:
        self.number: dict[tuple, State] = {}
        self.start = self._state(((b"", -1),), -1)

    def _state(self, places: tuple, ended: int) -> State:
        """The state of these open places: next states by byte, and under ENDED the last token."""
        state = self.number.get(places)
        if state is None:
            state = self.number[places] = State({ENDED: ended, PLACES: places})
            state.machine = self
        return state

    def _edges(self, token: int) -> tuple[list[bytes], list[bytes]]:
        """The pieces at the token's left and right end while it is merged, smallest first."""
        if token not in self._spines:
            parts = [bytes([b]) for b in self.tokens[token]]
            left, right = [parts[0]], [parts[-1]]
            while len(parts) > 1:
                joined = [self.ranks.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
                at = joined.index(min(joined))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                if parts[0] != left[-1]:
                    left.append(parts[0])
                if parts[-1] != right[-1]:
                    right.append(parts[-1])
            self._spines[token] = left, right
        return self._spines[token]

    def neighbours(self, first: int, second: int) -> bool:
        """Whether BPE leaves the two tokens apart when they stand side by side."""
        if first < 0:
            return True
        left, right = self._edges(first)[1], self._edges(second)[0]
        i = j = 0
        while True:
            across = self.ranks.get(left[i] + right[j], _NEVER)
            grow_left = self.ranks[left[i + 1]] if i + 1 < len(left) else _NEVER
            grow_right = self.ranks[right[j + 1]] if j + 1 < len(right) else _NEVER
            if across < grow_left and across <= grow_right and across < _NEVER:
                return False
            if grow_left == grow_right == _NEVER:
                return True
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1

    def _advance(self, state: State, byte: int) -> State:
        """Work out and keep one transition."""
        ended, still_open = -1, []
        for begun, before in state[PLACES]:
            piece = begun + bytes([byte])
            token = self.ranks.get(piece)
            if token is not None and ended < 0 and self.neighbours(before, token):
                ended = token
            if piece in self.open:
                still_open.append((piece, before))
        state[byte] = self._state((*still_open, (b"", ended)), ended)
        return state[byte]

    def encode(self, piece: bytes) -> list[int]:
        if len(piece) > 8 * self.longest:
            return [token for part in self.stream(piece) for token in part]
        if len(self.number) > self.max_states:
            self._reset()
        state, ends = self.start, []
        for byte in piece:
            state = state[byte]
            ends.append(state[ENDED])
        return self._back(ends, len(ends))

    def stream(self, piece: bytes) -> Iterator[list[int]]:
        """Tokens of ``piece`` in order, handed over once later bytes can't change them."""
        state, ends = self.start, []
        window = 8 * self.longest
        for byte in piece:
            state = state[byte]
            ends.append(state[ENDED])
            if len(ends) >= window:
                sure = self._agreed(ends, state)
                if sure:
                    yield self._back(ends, sure)
                    del ends[:sure]
        yield self._back(ends, len(ends))

    def _agreed(self, ends: list[int], state: dict) -> int:
        """The last position that the encodings up to every open place run through."""
        shared = None
        for begun, _ in state[PLACES]:
            at, path = len(ends) - len(begun), set()
            while at > 0:
                path.add(at)
                at -= self.length[ends[at - 1]]
            shared = path if shared is None else shared & path
        return max(shared, default=0)

    def _back(self, ends: list[int], at: int) -> list[int]:
        out, length = [], self.length
        while at > 0:
            token = ends[at - 1]
            out.append(token)
            at -= length[token]
        out.reverse()
        return out


class TextEncoder:
    """Splits a text by the pre-tokenization pattern and encodes each piece."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
                 remembered: int = 300_000):
        self.pieces = regex.compile(pattern).findall
        self.transducer = MergeTransducer(ranks)
        self.seen: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.remembered = remembered

    def encode(self, text: str) -> list[int]:
        """Token ids of a text.

        Pieces are remembered in two generations, of which the older is dropped when the newer is
        full, so frequent ones stay at hand and memory is bounded.
        """
        if len(self.seen) >= self.remembered:
            self.older, self.seen = self.seen, {}
        pieces, seen, older = self.pieces(text), self.seen, self.older
        for piece in set(pieces).difference(seen):
            ids = older.get(piece)
            seen[piece] = tuple(self.transducer.encode(piece.encode())) if ids is None else ids
        return list(chain.from_iterable(map(seen.__getitem__, pieces)))


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: bytes) -> TextEncoder:
    """The encoder of a worker process, kept from task to task with all that it has worked out."""
    return TextEncoder(pickle.loads(vocabulary))


def decode_stream(chunks: Iterator[bytes]) -> Iterator[str]:
    """Text of token bytes as they arrive; a character split over tokens waits for its rest.

    Bytes that are no UTF-8 come out as U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in chunks:
        yield machine.decode(chunk)
    yield machine.decode(b"", final=True)


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text",
           ids: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of each text as an array column.

    A null or empty text has no tokens (an empty array).  A column that already has the name
    ``ids`` is replaced.
    """
    short_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(pickle.dumps(ranks))

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        encode_text = worker_encoder(shared.value).encode
        rows = [encode_text(t or "") for t in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        flat = np.fromiter(chain.from_iterable(rows), np.int32, int(offsets[-1]))
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))

    # Called deterministic, it would run again for every column that is derived from the ids.
    return df.withColumn(ids, token_ids.asNondeterministic()(F.col(text)))


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids",
           text: str = "decoded") -> DataFrame:
    """``df`` with the text that each array of token ids stands for; null ids give an empty text."""
    short_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    local: dict = {}

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        if not local:
            local["tokens"] = {r: t for t, r in shared.value.items()}
        tokens = list(map(local["tokens"].__getitem__, rows.flatten().to_numpy().tolist()))
        sizes = pc.fill_null(pc.list_value_length(rows), 0).to_numpy()
        out, begin = [], 0
        for end in np.cumsum(sizes).tolist():
            parts = (b"".join(tokens[k:min(k + 4096, end)]) for k in range(begin, end, 4096))
            out.append("".join(decode_stream(parts)))
            begin = end
        return pa.array(out, pa.string())

    return df.withColumn(text, decoded(F.col(ids)))
