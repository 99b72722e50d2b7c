"""Text quality by a regularised quadratic discriminant.

Every text becomes a short vector of transformed statistics (lengths, shares of
symbols, capitals, repeated words and lines). Each class of labelled texts is a
Gaussian over these vectors whose covariance is shrunk towards its diagonal;
the score is the logistic of the difference between the two log densities,
which are Mahalanobis distances through Cholesky factors made once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.session import ship_package

N_FEATURES = 16
_LOG_FLOOR = 1e-3


def _stats(text: str | None) -> list[float]:
    text = text or ""
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8), minlength=256)
    words, lines = text.split(), text.split("\n")
    n_bytes, n_words, n_lines = max(int(raw.sum()), 1), max(len(words), 1), len(lines)
    seen = len(set(words))
    repeats = sum(map(str.__eq__, words, words[1:]))
    letters = int(raw[65:91].sum() + raw[97:123].sum() + raw[128:].sum())
    share = lambda n, of: np.log(n / of + _LOG_FLOOR)
    p = raw[raw > 0] / n_bytes
    return [
        np.log1p(len(words)), np.log1p(n_bytes / n_words), np.log1p(n_words / n_lines),
        share(raw[65:91].sum(), max(letters, 1)), share(raw[48:58].sum(), n_bytes), share(letters, n_bytes),
        share(raw[[44, 46]].sum(), n_words), share(raw[124], n_words), share(raw[33] + raw[63], n_words),
        share(raw[[35, 36, 37, 38, 42, 60, 62, 64, 94, 95, 126]].sum(), n_words), share(raw[128:].sum(), n_bytes),
        np.log(seen / n_words + _LOG_FLOOR), share(repeats, n_words), share(n_lines - len(set(lines)), n_lines),
        float(-(p * np.log(p)).sum()) if len(p) else 0.0, share(raw[:32].sum(), n_bytes),
    ]


def text_statistics(docs: DataFrame, column: str = "stats") -> DataFrame:
    """Add the statistics of each whole ``text``; a null text counts as empty."""
    ship_package(docs.sparkSession)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def stats(texts: pd.Series) -> pd.Series:
        return pd.Series([_stats(t) for t in texts], dtype=object)

    return docs.withColumn(column, stats("text"))


def _moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[int, np.ndarray] = {}
    for frame in frames:
        x = np.array(frame["stats"].tolist(), dtype=np.float64).reshape(len(frame), -1)
        x = np.hstack([np.ones((len(x), 1)), x])
        for label in (0, 1):
            own = x[frame["label"].to_numpy() == label]
            if len(own):
                sums[label] = sums.get(label, 0) + own.T @ own
    for label, m in sums.items():
        yield pd.DataFrame({"label": label, "cell": np.arange(m.size), "value": m.ravel()})


class QuadraticDiscriminant:
    """Two Gaussians with shrunk covariances; ``log_odds`` is the log density of class 1 less that of class 0."""

    def __init__(self, moments: dict[int, np.ndarray], shrinkage: float = 0.1):
        self.classes = {}
        for label, m in moments.items():
            n, mean = m[0, 0], m[0, 1:] / m[0, 0]
            cov = m[1:, 1:] / n - np.outer(mean, mean)
            spread = np.diag(cov).clip(min=0)
            # Few rows say little about a covariance, so they shrink it more.
            own = max(shrinkage, len(mean) / (len(mean) + n))
            cov = (1 - own) * cov + np.diag(own * spread + 0.01)
            factor = np.linalg.cholesky(cov)
            self.classes[label] = (n, mean, np.linalg.inv(factor), np.log(np.diag(factor)).sum())

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1; without labelled rows of both classes, the share of class 1 among them."""
        if len(self.classes) < 2:
            n = {label: c[0] for label, c in self.classes.items()}
            return np.full(len(x), (n.get(1, 0) + 1) / (sum(n.values()) + 2))
        total = 0.0
        for label, sign in ((0, -1), (1, 1)):
            n, mean, inverse, log_det = self.classes[label]
            away = (x - mean) @ inverse.T
            total = total + sign * (np.log(n) - log_det - 0.5 * (away**2).sum(axis=1))
        return 1 / (1 + np.exp(-np.clip(total, -600, 600) / np.sqrt(x.shape[1])))


def fit_quality(stats: DataFrame, shrinkage: float = 0.1) -> QuadraticDiscriminant:
    """Fit on every row of ``stats`` (``stats`` array, ``label`` 0 or 1; other labels are left out).

    Tasks send sums and products, not rows, so what reaches the driver has a fixed size.
    """
    cells = (stats.where(F.col("label").isin(0, 1)).select("stats", "label")
             .mapInPandas(_moments, "label int, cell int, value double")
             .groupBy("label", "cell").agg(F.sum("value").alias("value")).collect())
    side = N_FEATURES + 1
    moments: dict[int, np.ndarray] = {}
    for r in cells:
        moments.setdefault(r["label"], np.zeros(side * side))[r["cell"]] = r["value"]
    return QuadraticDiscriminant({k: m.reshape(side, side) for k, m in moments.items()}, shrinkage)


def score_quality(stats: DataFrame, model: QuadraticDiscriminant, column: str = "score",
                  stats_column: str = "stats") -> DataFrame:
    """Add the probability of good quality to rows that hold their statistics; all rows are kept."""

    @F.pandas_udf("double")
    def score(batch: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array(batch.tolist(), dtype=np.float64).reshape(len(batch), -1)))

    return stats.withColumn(column, score(stats_column))
