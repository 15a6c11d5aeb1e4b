"""Toxicity by the nearest labelled examples.

Examples and texts are TF-IDF vectors over all words.  A word weighs more, the more its presence among
the examples depends on the label, so a long text isn't drowned in its ordinary words.  The examples
lie in an inverted index cut into blocks, each with the largest weight a word has in it.  A block whose
bound can't beat the current k-th neighbour is skipped, so the neighbours are exact.  Words that many
examples hold have their weights written out for every example, which is quicker to add up than a long
list.  The neighbours vote by closeness, and the votes are calibrated on the examples themselves, each scored without its own vote.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.llm.common import labelled_sample, short_batches
from surgewatch.llm.quality import _logistic, _sigmoid, class_weights

_NOT_IN_WORDS = bytes(b for b in range(128) if not chr(b).isalnum())
_FOLD = bytes.maketrans(_NOT_IN_WORDS, b" " * len(_NOT_IN_WORDS))


def words(text: str) -> list[bytes]:
    """Lower-case words: runs of letters and digits, every non-ASCII character counting as one."""
    return text.lower().encode("utf-8", "replace").translate(_FOLD).split()


def copy_key(text: str) -> int:
    """Smallest hash of three successive words: near copies of a text mostly share it."""
    w = words(text)
    return min((zlib.crc32(b" ".join(w[i:i + 3])) for i in range(max(len(w) - 2, 1))), default=0)


def association(present: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How strongly the presence of each word depends on the label: the likelihood ratio.

    ``present`` has a row per label with the examples that hold each word, ``totals`` their number.
    """
    table = np.stack([present, totals[:, None] - present]).astype(float)
    expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / max(totals.sum(), 1)
    return 2 * (table * np.log(np.where(table > 0, table, 1) / np.where(table > 0, expected, 1))).sum((0, 1))


@dataclass
class ExampleIndex:
    """Block-max inverted index of labelled examples."""

    vocabulary: dict[bytes, int]
    factor: np.ndarray  # weight of each word
    ids: np.ndarray
    labels: np.ndarray
    block: int
    #: weights of the first, most common words in every example
    common: np.ndarray
    #: postings of all words by word and block: [start[w, b], start[w, b + 1]) in examples and weights
    start: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    peak: np.ndarray
    k: int
    prior: float = 0.5
    slope: float = 1.0
    offset: float = 0.0

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers and unit-length TF-IDF weights."""
        return self._weigh(Counter(filter(self.vocabulary.__contains__, words(text))))

    def _weigh(self, counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        terms = np.fromiter((self.vocabulary[w] for w in counts), np.int64, len(counts))
        weights = (1 + np.log(np.fromiter(counts.values(), float, len(counts)))) * self.factor[terms]
        return terms, weights / max(np.sqrt((weights ** 2).sum()), 1e-12)

    def by_common_words(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What the common words add to the cosine of each text (row) with each example."""
        rows = np.zeros((len(vectors), len(self.common)), np.float32)
        for row, (terms, weights) in zip(rows, vectors):
            often = terms < len(self.common)
            row[terms[often]] = weights[often]
        return rows @ self.common

    def nearest(self, terms: np.ndarray, weights: np.ndarray, without: int = -1,
                shared: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Example numbers and cosines of the k nearest examples with a word in common.

        ``shared`` is the text's row of ``by_common_words``, if it has been worked out before.
        """
        best, cosines = np.zeros(0, np.int64), np.zeros(0)
        if not len(terms):
            return best, cosines
        if shared is None:
            shared = self.by_common_words([(terms, weights)])[0]
        rare = terms >= len(self.common)
        terms, weights = terms[rare], weights[rare]
        bounds = weights @ self.peak[terms] + shared.reshape(-1, self.block).max(1)
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= (cosines[-1] - 1e-6 if len(best) == self.k else 0):
                break
            begin, sizes = self.start[terms, b], self.start[terms, b + 1] - self.start[terms, b]
            ahead = np.cumsum(sizes) - sizes
            at = np.arange(int(sizes.sum())) + np.repeat(begin - ahead, sizes)
            found = shared[b * self.block:(b + 1) * self.block] + np.bincount(
                self.examples[at] - b * self.block, np.repeat(weights, sizes) * self.weights[at], self.block)
            if len(best) == self.k:
                found[found < cosines[-1] - 1e-6] = 0
            hit = np.flatnonzero(found)
            best = np.concatenate([best, hit + b * self.block])
            cosines = np.concatenate([cosines, found[hit]])
            keep = best != without
            best, cosines = best[keep], cosines[keep]
            order = np.lexsort((best, -cosines))[:self.k]
            best, cosines = best[order], cosines[order]
        return best, cosines

    def vote(self, best: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic votes, each weighing more the nearer it is; the prior has one vote."""
        closeness = 1 / (1.05 - np.minimum(cosines, 1))
        toxic = (closeness * self.labels[best]).sum() + self.prior
        return float(np.log(toxic / max(closeness.sum() + 1 - toxic, 1e-9)))

    def scores(self, texts: list[str]) -> list[tuple[float, list[dict]]]:
        """Probability of each text, with the examples that speak for it."""
        vectors, out = [self.vector(t) for t in texts], []
        for (terms, weights), shared in zip(vectors, self.by_common_words(vectors)):
            best, cosines = self.nearest(terms, weights, shared=shared)
            chance = _sigmoid(np.array(self.slope * self.vote(best, cosines) + self.offset))
            out.append((float(chance), [
                {"doc_id": int(self.ids[i]), "cosine": float(c), "toxic": int(self.labels[i])}
                for i, c in zip(best, cosines)]))
        return out

    def score(self, text: str) -> tuple[float, list[dict]]:
        return self.scores([text])[0]


def build_index(ids: list[int], texts: list[str], labels: np.ndarray, weights: np.ndarray,
                k: int = 25, block: int = 1024) -> ExampleIndex:
    """Index the examples and calibrate the votes.  Without examples every score is a half.

    Copies of a text count once for the association of words, or all their words would seem telling.
    """
    counts = [Counter(words(t or "")) for t in texts]
    holding = Counter(w for c in counts for w in c)
    vocabulary = {w: i for i, w in enumerate(sorted(holding, key=lambda w: (-holding[w], w)))}
    present = np.zeros((2, len(vocabulary)))
    first = sorted({copy_key(t or ""): i for i, t in reversed([*enumerate(texts)])}.values())
    for i in first:
        present[int(labels[i]), [vocabulary[w] for w in counts[i]]] += 1
    totals = np.bincount(np.asarray(labels)[first].astype(int), minlength=2) if first else np.zeros(2)
    idf = np.log((1 + len(first)) / (1 + present.sum(0))) + 1
    # A ratio of up to about 6 is common by chance alone.
    factor = idf * (0.1 + np.maximum(association(present, totals) - 6, 0)) ** 2
    blocks = len(texts) // block + 1
    prior = float((weights * labels).sum() / max(weights.sum(), 1e-9)) if len(texts) else 0.5
    n_common = sum(n > len(texts) / 20 for n in holding.values())
    index = ExampleIndex(vocabulary, factor, np.array(ids, np.int64), labels, block,
                         np.zeros((n_common, blocks * block), np.float32),
                         np.zeros((len(vocabulary), blocks + 1), np.int32), np.zeros(0, np.int32),
                         np.zeros(0), np.zeros((len(vocabulary), blocks), np.float32), k, prior)
    vectors = [index._weigh(c) for c in counts]
    if vectors and vocabulary:
        terms = np.concatenate([t for t, _ in vectors])
        values = np.concatenate([w for _, w in vectors])
        owner = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
        order = np.lexsort((owner, terms))
        terms, index.examples, index.weights = terms[order], owner[order].astype(np.int32), values[order]
        key = terms * (blocks + 1) + index.examples // block
        index.start = np.searchsorted(key, np.arange(len(vocabulary))[:, None] * (blocks + 1)
                                      + np.arange(blocks + 1)).astype(np.int32)
        often = terms < n_common
        index.common[terms[often], index.examples[often]] = index.weights[often]
        np.maximum.at(index.peak, (terms, index.examples // block), index.weights)
    if len(texts):
        votes = np.zeros(len(texts))
        for begin in range(0, len(texts), 500):
            some = vectors[begin:begin + 500]
            for i, (vector, shared) in enumerate(zip(some, index.by_common_words(some)), begin):
                votes[i] = index.vote(*index.nearest(*vector, without=i, shared=shared))
        index.slope, index.offset = _logistic(votes, labels, weights)
    return index


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic",
        per_class: int = 3_000) -> ExampleIndex:
    """Index at most ``per_class`` training documents of each class."""
    sample, counts = labelled_sample(documents, labels, label, per_class)
    rows = sorted(sample.collect(), key=lambda r: (r["doc_id"], r["label"], r["text"] or ""))
    y = np.array([r["label"] for r in rows], float)
    return build_index([r["doc_id"] for r in rows], [r["text"] for r in rows], y,
                       class_weights(y, counts))


def score(df: DataFrame, index: ExampleIndex, text: str = "text",
          out: str = "toxicity") -> DataFrame:
    """``df`` with ``out``: the probability of being toxic and the examples that speak for it.

    Texts without any word of the examples, null and empty ones among them, have no neighbours and get
    the calibrated prior.  Equally near examples count in order of their ids.  A very long text is read
    whole, and repeated rows each get their score.  A column named ``out`` is replaced.
    """
    short_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(index)
    kind = pa.struct([("score", pa.float64()), ("examples", pa.list_(pa.struct(
        [("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())])))])

    @F.arrow_udf("score double, examples array<struct<doc_id: bigint, cosine: double, toxic: int>>")
    def scores(texts: pa.Array) -> pa.Array:
        found = shared.value.scores([t or "" for t in texts.to_pylist()])
        return pa.array([{"score": s, "examples": e} for s, e in found], kind)

    return df.withColumn(out, scores(F.col(text)))
