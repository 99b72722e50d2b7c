"""Approximate nearest neighbours through a permutation index.

Each vector is represented by the order in which it sees a set of pivots,
nearest first. Within a shard of vectors, an inverted file for each pivot lists
the vectors that have it among their nearest, with its place in their order. A
query adds up, over the files of its own nearest pivots, how far the places
differ (Spearman's footrule); the closest orders are ranked again by the exact
distance.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.plans.store import persist
from murmur.session import ship_package

N_PIVOTS = 256
#: Pivots kept of each vector's order.
PREFIX = 96
SHARD_ROWS, QUERY_ROWS = 8192, 2048


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """One row for each vec_id (of several its smallest vector), without null or zero vectors and null or non-finite components."""
    x = F.col("embedding")
    bad = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    return (vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & ~F.exists(x, bad) & F.exists(x, lambda v: v != 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def by_length(vectors: DataFrame) -> list[DataFrame]:
    """The vectors apart by their number of components, as only vectors of one length have a distance; one part at least."""
    size = F.size("embedding")
    sizes = sorted(r["n"] for r in vectors.select(size.alias("n")).distinct().collect())
    return [vectors.where(size == n) for n in sizes] if len(sizes) > 1 else [vectors]


def choose_pivots(vectors: DataFrame, n_pivots: int = N_PIVOTS) -> np.ndarray:
    """Different vectors among the ``n_pivots`` with the smallest hash of vec_id: a bounded sample.

    All vectors must have one length.
    """
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).collect()
    if not rows:
        return np.empty((0, 0))
    return np.unique(np.array([r["embedding"] for r in rows], dtype=np.float64), axis=0)


def pivot_order(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """For each vector the numbers of its nearest pivots, nearest first."""
    far = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(far, axis=1, kind="stable")[:, :prefix].astype(np.int16)


class PivotFiles:
    """The inverted files of one shard: for each pivot, rows and the pivot's place in their order."""

    def __init__(self, orders: np.ndarray, n_pivots: int):
        self.n_rows, self.prefix = orders.shape
        flat = orders.ravel()
        by_pivot = np.argsort(flat, kind="stable")
        self.rows, self.places = np.divmod(by_pivot, self.prefix)
        self.borders = np.searchsorted(flat[by_pivot], np.arange(n_pivots + 1))

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """The footrule distance of every row to a query's order; a pivot missing from a row counts as one place past its end."""
        missing = self.prefix - np.arange(len(order))
        total = np.full(self.n_rows, missing.sum(), dtype=np.int64)
        for place, pivot in enumerate(order.tolist()):
            own = slice(self.borders[pivot], self.borders[pivot + 1])
            total[self.rows[own]] += np.abs(self.places[own] - place) - missing[place]
        return total


def build_index(vectors: DataFrame, pivots: np.ndarray, prefix: int = PREFIX) -> DataFrame:
    """Every vector with its pivot order, as a written table; all must have the length of the pivots."""
    ship_package(vectors.sparkSession)

    def order(frames):
        for frame in frames:
            if len(frame):
                x = np.array(frame["embedding"].tolist(), dtype=np.float64)
                yield frame.assign(pivots=list(pivot_order(x, pivots, prefix)))

    kind = f"vec_id long, embedding {vectors.schema['embedding'].dataType.simpleString()}, pivots array<smallint>"
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return persist(vectors.sparkSession, rows.mapInPandas(order, kind), "permutation-index")


def nearest(index: DataFrame, queries: DataFrame, n_pivots: int, k: int = 10, share: float = 0.2,
            least: int = 1000) -> DataFrame:
    """The ``k`` nearest rows of ``index`` for each row of ``queries``, which is a part of an index too.

    Vectors are dealt to shards and queries to blocks of bounded size, and every
    block meets every shard. In each, the ``share`` of rows with the closest
    pivot orders (``least`` rows at least) is ranked by distance. A query's own
    vec_id is no neighbour; ties go to the smaller vec_id.
    """
    spark = index.sparkSession
    ship_package(spark)
    n_shards = max(1, math.ceil(index.count() / SHARD_ROWS))
    n_blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    deal = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    rows = (index.withColumn("shard", deal(n_shards, 1))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))))
    asked = (queries.withColumn("block", deal(n_blocks, 2))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))))

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(asked):
            own = own.sort_values("vec_id", ignore_index=True)
            ids, x = own["vec_id"].to_numpy(), np.array(own["embedding"].tolist(), dtype=np.float64)
            files = PivotFiles(np.array(own["pivots"].tolist()), n_pivots)
            n = min(len(ids), max(least, math.ceil(share * len(ids))))
            for query, vector, order in zip(asked["vec_id"], asked["embedding"], asked["pivots"]):
                near = np.sort(np.argsort(files.footrule(order), kind="stable")[:n])
                near = near[ids[near] != query]
                away = np.sqrt(((x[near] - np.asarray(vector, dtype=np.float64)) ** 2).sum(axis=1))
                for i in np.argsort(away, kind="stable")[:k].tolist():
                    found.append((query, ids[near[i]], away[i]))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = (rows.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
