"""Approximate label shares and heavy-hitter keywords with stated bounds."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.operators.keywords import token_occurrences
from murmur.operators.summary import SHARE_LABELS
from murmur.session import ship_package


def shares_sample_size(eps: float, delta: float, n_labels: int = 3) -> int:
    """Rows needed so every share is within ``eps`` with probability 1 - delta.

    Hoeffding's bound for one share, n >= ln(2/d) / (2 eps^2), with the
    failure probability split over the labels. It holds for sampling
    without replacement too.
    """
    return int(math.ceil(math.log(2 * n_labels / delta) / (2 * eps * eps)))


def approx_sentiment_shares(scored: DataFrame, eps: float = 0.01, delta: float = 0.01,
                            seed: int | None = None) -> DataFrame:
    """Estimate Positive, Neutral and Negative shares from a Bernoulli sample.

    The sampling rate targets a sample a little above the Hoeffding size, so
    that the sample reaches it with overwhelming probability; a table smaller
    than that is read whole and the shares are exact. The row count is a
    scalar subquery evaluated inside the plan.
    """
    need = shares_sample_size(eps, delta)
    target = need + 8.0 * math.sqrt(need) + 64.0
    total = scored.select(F.count(F.lit(1)).cast("double")).scalar()
    rate = F.least(F.lit(1.0), F.lit(target) / F.greatest(total, F.lit(1.0)))
    sample = scored.where(F.rand(seed) < rate)
    aggs = [F.count(F.lit(1)).alias("sample_rows")]
    aggs += [F.count_if(F.col("sentiment") == lab).alias(name) for name, lab in SHARE_LABELS]
    counts = sample.agg(*aggs)
    return counts.select(
        *[F.coalesce(F.try_divide(F.col(name).cast("double"), F.col("sample_rows").cast("double")),
                     F.lit(0.0)).alias(name) for name, _ in SHARE_LABELS],
        F.col("sample_rows").cast("long"))


def _prune_batches(eps: float, keep_top: int):
    def prune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            counts = pdf["token"].value_counts(sort=True)
            limit = eps * len(pdf)
            kept = counts[(counts > limit) | (pd.RangeIndex(len(counts)) < keep_top)]
            yield pd.DataFrame({"token": kept.index.astype(object), "n": kept.to_numpy(dtype="int64")})
    return prune


def approx_top_keywords(comments: DataFrame, k: int = 100, eps: float = 0.001,
                        text_col: str = "content") -> DataFrame:
    """Heavy-hitter keywords with count error at most ``eps`` times all tokens.

    Each Arrow batch of token occurrences is counted in the worker and only
    tokens above ``eps`` of the batch, or among the batch's ``k`` most
    frequent, are shuffled. A dropped count is at most ``eps`` of its batch,
    so estimates undercount by at most ``eps * N`` in total; keeping each
    batch's top ``k`` guarantees ``min(k, distinct tokens)`` results.
    """
    ship_package(comments.sparkSession)
    occ = token_occurrences(comments, text_col).select("token")
    partial = occ.mapInPandas(_prune_batches(eps, k), "token string, n long")
    est = partial.groupBy("token").agg(F.sum("n").cast("long").alias("n_est"))
    return est.orderBy(F.col("n_est").desc(), F.col("token").asc()).limit(k)
