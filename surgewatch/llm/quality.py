"""Document quality by regularised quadratic discriminant analysis.

Every text becomes a vector of document statistics (shares of character kinds, repetition, word
and line lengths), each transformed to be roughly symmetric.  Each class is modelled as a normal
distribution whose covariance is shrunk towards its own diagonal, so that it stays invertible
with few examples.  A text's score comes from the difference of the two log densities, i.e. from
Mahalanobis distances that use the classes' Cholesky factors, and is mapped to a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.llm.common import labelled_sample, short_batches

_UPPER = list(range(65, 91))
_LETTERS = _UPPER + list(range(97, 123)) + list(range(128, 256))
_DIGITS = list(range(48, 58))
_SPACES = [9, 10, 11, 12, 13, 32]
_STOPS = [33, 44, 46, 58, 59, 63]
_SYMBOLS = [b for b in range(33, 127) if b not in {*_LETTERS, *_DIGITS, *_STOPS}]


def statistics(text: str) -> list[float]:
    """Transformed statistics of one text; an empty text has them all at their empty values."""
    raw = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = max(len(raw), 1)
    words = text.split()
    n = len(words)
    folded = text.lower().split()
    lengths = np.fromiter(map(len, words), np.int64, n) if n else np.zeros(1)
    lines = text.count("\n") + 1

    def share(kinds: list[int]) -> float:
        return float(np.sqrt(counts[kinds].sum() / size))

    nonzero = counts[counts > 0] / size
    return [
        np.log1p(n),
        share(_LETTERS), share(_DIGITS), share(_SPACES), share(_STOPS), share(_SYMBOLS),
        np.sqrt(sum(map(str.isupper, words)) / max(n, 1)),
        np.sqrt(counts[33] / size), np.sqrt(counts[124] / size),
        np.sqrt(len(set(folded)) / max(n, 1)),
        np.sqrt(sum(a == b for a, b in zip(folded, folded[1:])) / max(n, 1)),
        np.sqrt(1 - len(set(zip(folded, folded[1:], folded[2:]))) / max(n - 2, 1)) if n > 2 else 0.0,
        np.log1p(lengths.mean()), np.log1p(lengths.std()),
        np.log1p(n / lines),
        float(-(nonzero * np.log(nonzero)).sum()) if len(nonzero) else 0.0,
    ]


@dataclass(frozen=True)
class Discriminant:
    """Two normal class models over standardised statistics, and the map to a probability."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    inverse_factors: np.ndarray
    log_dets: np.ndarray
    slope: float
    offset: float

    def log_ratio(self, x: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0."""
        z = np.clip((x - self.centre) / self.scale, -8, 8)
        density = [-0.5 * (((z - m) @ w.T) ** 2).sum(axis=1) - 0.5 * d
                   for m, w, d in zip(self.means, self.inverse_factors, self.log_dets)]
        return density[1] - density[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * _squash(self.log_ratio(x)) + self.offset)


def _squash(ratio: np.ndarray) -> np.ndarray:
    """Far from both classes log densities differ by hundreds; their order is what counts."""
    return np.sign(ratio) * np.log1p(np.abs(ratio))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_discriminant(x: np.ndarray, y: np.ndarray, weights: np.ndarray,
                     shrinkage: float = 0.1) -> Discriminant:
    """Fit both classes; ``weights`` restore the classes' true shares in the sample.

    With one class missing from the labels both classes share one distribution, and the score is
    the share of the class that was seen.
    """
    if not len(x):
        x, y, weights = np.zeros((1, len(statistics("")))), np.zeros(1), np.zeros(1)
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = np.clip((x - centre) / scale, -8, 8)
    means, factors, dets = [], [], []
    for value in (0, 1):
        own = z[y == value] if (y == value).sum() > 1 else z
        spread = np.atleast_2d(np.cov(own.T, bias=True))
        target = np.diag(np.diag(spread)) + 0.01 * np.eye(z.shape[1])
        factor = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * target
                                    + 1e-3 * np.eye(z.shape[1]))
        means.append(own.mean(axis=0))
        factors.append(np.linalg.inv(factor))
        dets.append(2 * np.log(np.diag(factor)).sum())
    model = Discriminant(centre, scale, np.array(means), np.array(factors), np.array(dets), 0, 0)
    slope, offset = _logistic(_squash(model.log_ratio(x)), y, weights)
    return Discriminant(centre, scale, model.means, model.inverse_factors, model.log_dets,
                        slope, offset)


def _logistic(r: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic regression, by Newton's method."""
    design, beta = np.column_stack([r, np.ones_like(r)]), np.zeros(2)
    for _ in range(50):
        p = _sigmoid(design @ beta)
        gradient = design.T @ (weights * (y - p)) - 1e-3 * beta
        curvature = (design * (weights * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    return max(float(beta[0]), 0.0), float(beta[1])


def class_weights(y: np.ndarray, counts: dict[int, int]) -> np.ndarray:
    """Per example, how many labelled documents of its class it stands for, 1 on average."""
    weights = np.ones(len(y))
    for value, count in counts.items():
        own = y == value
        if own.any():
            weights[own] = count / own.sum()
    return weights / weights.mean() if len(y) else weights


def with_statistics(df: DataFrame, text: str = "text", out: str = "statistics") -> DataFrame:
    """``df`` with the statistics vector of each text (null counts as empty)."""
    short_batches(df.sparkSession)

    @F.arrow_udf("array<double>")
    def vectors(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t or "") for t in texts.to_pylist()], pa.list_(pa.float64()))

    return df.withColumn(out, vectors(F.col(text)))


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality",
        per_class: int = 10_000) -> Discriminant:
    """Fit on at most ``per_class`` training documents of each class."""
    sample, counts = labelled_sample(documents, labels, label, per_class)
    rows = with_statistics(sample).select("statistics", "label").collect()
    y = np.array([r["label"] for r in rows], float)
    return fit_discriminant(np.array([r["statistics"] for r in rows]), y, class_weights(y, counts))


def score(df: DataFrame, model: Discriminant, text: str = "text",
          out: str = "score") -> DataFrame:
    """``df`` with each text's probability of class 1; a column named ``out`` is replaced.

    Null and empty texts are scored by their (empty) statistics.
    """
    short_batches(df.sparkSession)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array([statistics(t or "") for t in texts.to_pylist()])))

    return df.withColumn(out, scores(F.col(text)))
