"""Training of an own sentiment model: a weight for every keyword.

The model is a logistic regression on the different keywords of a text, with half
the sum of squared weights added to the loss. Every pass reads the numbered texts
and moves only sums for each keyword. Weights of keywords that a single text holds
follow from that text alone. Of more keywords than a task can hold, one slice after
another is trained until none needs a change. The loss has at least the curvature
of its penalty, so half the squared gradient bounds how far it is above its minimum.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions.text import DELIMITERS, MIN_TOKEN_LENGTH, tokenize
from murmur.operators import vocabulary
from murmur.plans.store import persist
from murmur.session import ship_package

#: Steps that the search remembers to tell the curvature.
MEMORY = 6


def labelled_bags(rows: DataFrame) -> DataFrame:
    """Different keyword sets (``words``) of ``content`` with their ``positive`` and ``negative`` rows."""
    known = rows.where(F.col("content").isNotNull() & F.col("sentiment").isin("Positive", "Negative"))
    words = F.sort_array(F.array_distinct(tokenize(F.col("content"))))
    return (known.select("sentiment", words.alias("words")).groupBy("words")
            .agg(F.count_if(F.col("sentiment") == "Positive").alias("positive"), F.count_if(F.col("sentiment") == "Negative").alias("negative")))


def own_weight(margin: np.ndarray, positive: np.ndarray, negative: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The best weight of each of a text's ``own`` keywords, where all others give it ``margin``.

    At the minimum it is the rows' error with its sign turned, which falls as the weight grows.
    """
    low, high = -negative.astype(float), positive.astype(float)
    weight = np.zeros(len(margin))
    for _ in range(60):
        chance = 1 / (1 + np.exp(-np.clip(margin + own * weight, -700, 700)))
        off = weight + (positive + negative) * chance - positive
        if (np.abs(off) < 1e-12 * (positive + negative)).all():
            break
        low, high = np.where(off < 0, weight, low), np.where(off > 0, weight, high)
        new = weight - off / (1 + own * (positive + negative) * chance * (1 - chance))
        weight = np.where((new > low) & (new < high), new, (low + high) / 2)
    return weight


def _margins(batch: pa.RecordBatch, change: np.ndarray, first: int) -> tuple[np.ndarray, ...]:
    """Margins without own keywords after ``change`` (the last is the bias), positive and negative rows, own keywords and their weight."""
    rows, ids, _ = vocabulary.entries(batch, first, len(change) - 1)
    margin = batch.column("margin").to_numpy() + change[-1] + np.bincount(rows, change[ids], len(batch))
    positive, negative = (batch.column(c).to_numpy() for c in ("positive", "negative"))
    own, weight = pc.list_value_length(batch.column("own")).to_numpy(zero_copy_only=False), np.zeros(len(batch))
    some = own > 0
    weight[some] = own_weight(margin[some], positive[some], negative[some], own[some])
    return margin, positive, negative, own, weight


def measure(texts: DataFrame, change: np.ndarray, first: int) -> tuple[float, float, np.ndarray]:
    """Loss with the penalty of own keywords, curvature along the bias, and slopes, after ``change`` to the keywords from number ``first``."""
    size = len(change)

    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        margin, positive, negative, own, weight = _margins(batch, change, first)
        margin = margin + own * weight
        chance = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
        error = (positive + negative) * chance - positive
        rows, ids, _ = vocabulary.entries(batch, first, size - 1)
        np.add.at(total, ids, error[rows])
        total[size - 1:] += (error.sum(), ((positive + negative) * chance * (1 - chance)).sum(),
                             (positive * np.logaddexp(0, -margin) + negative * np.logaddexp(0, margin) + own * weight ** 2 / 2).sum())

    total = vocabulary.sum_over_tasks(texts, add, size + 2)
    return total[-1], total[-2], total[:size]


def settle(texts: DataFrame, change: np.ndarray, first: int) -> DataFrame:
    """The written ``texts`` with their margins after ``change`` and the weight of their own keywords."""
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margin, *_, weight = _margins(batch, change, first)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(margin), pa.array(weight)], schema=batch.schema)

    return persist(texts.sparkSession, texts.mapInArrow(move, texts.schema), "settled-texts")


def _direction(slope: np.ndarray, scale: np.ndarray, past: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The next step of a quasi-Newton search (L-BFGS) after the ``past`` steps and their changes of slope."""
    step, parts = -slope, []
    for moved, bent in reversed(past):
        parts.append(moved @ step / (moved @ bent))
        step = step - parts[-1] * bent
    step = step / scale
    if past:
        moved, bent = past[-1]
        step *= moved @ bent / (bent @ (bent / scale))
    for (moved, bent), part in zip(past, reversed(parts)):
        step = step + (part - bent @ step / (moved @ bent)) * moved
    return step


def train_slice(texts: DataFrame, weights: np.ndarray, scale: np.ndarray, first: int, tolerance: float) -> np.ndarray:
    """The change to ``weights`` (those from number ``first``) and, last, to the bias that brings the loss near its minimum over them."""
    def at(change: np.ndarray) -> tuple[float, float, np.ndarray]:
        loss, curve, slope = measure(texts, change, first)
        now = weights + change[:-1]
        slope[:-1] += now
        return loss + now @ now / 2, (slope[:-1] @ slope[:-1]) / 2 + slope[-1] ** 2 / curve, slope

    change, past = np.zeros(len(weights) + 1), []
    loss, above, slope = at(change)
    while above > tolerance * loss:
        step = _direction(slope, scale, past)
        new = at(change + step)
        while new[0] > loss + 1e-4 * (slope @ step):
            step = step / 4
            new = at(change + step)
        if step @ (new[2] - slope) > 0:
            past = [*past, (step, new[2] - slope)][-MEMORY:]
        change = change + step
        loss, above, slope = new
    return change


def train_keyword_weights(rows: DataFrame, tolerance: float = 5e-4, slice_size: int = vocabulary.SLICE) -> DataFrame:
    """``keyword`` and ``weight`` for every keyword of the labelled rows, and the bias as the row without a keyword.

    A text is Positive with probability 1 / (1 + exp(-s)), where s is the bias plus
    the weights of its different keywords. Rows with null content or another label
    are left out; repeated rows count each time. The loss is at most ``tolerance``
    times itself above its minimum. Without rows of both labels there is no model,
    which is an error. ``slice_size`` keywords are trained at once.
    """
    spark = rows.sparkSession
    ship_package(spark)
    bags = persist(spark, labelled_bags(rows), "labelled-bags")
    positive, negative = bags.agg(F.sum("positive"), F.sum("negative")).first()
    if not positive or not negative:
        raise ValueError("training needs rows of both labels, Positive and Negative")
    bias, spread = math.log(positive / negative), positive * negative / (positive + negative) ** 2
    texts, known = vocabulary.number_keywords(bags.withColumn("words", F.transform("words", lambda t: F.struct(t.alias("token"), F.lit(1.0).alias("weight")))))
    texts = texts.select("positive", "negative", "ids", "weights", F.col("own.token").alias("own"), F.lit(bias).alias("margin"), F.lit(0.0).alias("own_weight"))
    n = known.count()
    slices = range(0, max(n, 1), slice_size)
    trained: dict[int, DataFrame] = {}
    settled = turn = 0
    while settled < len(slices):
        first = slices[turn % len(slices)]
        size = min(slice_size, n - first)
        weights = np.zeros(size)
        if first in trained:
            found = trained[first].toArrow()
            weights[found.column("id").to_numpy() - first] = found.column("weight").to_numpy()

        def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
            rows, ids, _ = vocabulary.entries(batch, first, size)
            np.add.at(total, ids, (batch.column("positive").to_numpy() + batch.column("negative").to_numpy())[rows])

        # Curvature at the start scales each keyword's steps.
        scale = np.append(1 + spread * vocabulary.sum_over_tasks(texts, count, size), spread * (positive + negative))
        change = train_slice(texts, weights, scale, first, tolerance / len(slices))
        settled = 1 if change.any() else settled + 1
        if change.any() or first not in trained:
            table = pa.table({"id": pa.array(np.arange(first, first + size), pa.int32()), "weight": weights + change[:-1]})
            trained[first] = persist(spark, spark.createDataFrame(table), "keyword-weights")
            texts = settle(texts, change, first)
            bias += change[-1]
        turn += 1
    return (known.join(reduce(DataFrame.union, trained.values()), "id").select(F.col("token").alias("keyword"), "weight")
            .union(texts.select(F.explode("own"), "own_weight")).union(spark.range(1).select(F.lit(None).cast("string"), F.lit(float(bias)))))


def keyword_model(path: str) -> Callable[[], Callable]:
    """A model loader, as sentiment scoring takes it, for weights written as Parquet to ``path``.

    Every Python worker reads the whole table from the shared folder, so all weights must fit in its memory.
    """
    def load() -> Callable:
        import pyarrow.dataset as ds
        from pyarrow import fs

        system, folder = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
        table = ds.dataset(folder, filesystem=system, format="parquet").to_table(["keyword", "weight"])
        weights = dict(zip(*(table.column(c).to_pylist() for c in ("keyword", "weight"))))
        spaces = str.maketrans(dict.fromkeys(DELIMITERS, " "))

        def predict(texts: list[str]) -> tuple[list[str], list[float]]:
            sets = [{t for t in text.translate(spaces).split(" ") if len(t) >= MIN_TOKEN_LENGTH} for text in texts]
            sums = [weights[None] + sum(weights.get(t, 0.0) for t in own) for own in sets]
            return ["Positive" if s >= 0 else "Negative" for s in sums], [1 / (1 + math.exp(-min(abs(s), 700.0))) for s in sums]

        return predict

    return load
