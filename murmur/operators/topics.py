"""Topics: comments grouped by the keywords they share.

A comment is the vector of its keyword counts, scaled to length 1. Topics start
from the most common keywords and then improve as in k-means: each comment joins
the topic with the nearest mean, until hardly any comment would move. Every pass
reads the numbered texts, moves only sums for each keyword and topic, and gives each
task the means of as many keywords as it can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions.text import tokenize
from murmur.operators import vocabulary
from murmur.operators.sequence import top_k_per_group
from murmur.plans.store import persist
from murmur.session import ship_package

#: A comment that is nearer to another topic's mean by less than this stays.
MARGIN = 1e-6


def keyword_bags(comments: DataFrame) -> DataFrame:
    """Each comment with a keyword once, with ``bag``, which is equal for comments with equal keyword counts.

    ``words`` holds the different keywords (``token``) with their ``weight`` in the comment's vector.
    """
    bag = F.sort_array(tokenize(F.col("content")))
    rows = comments.dropDuplicates(["thread_id", "num"]).withColumn("tokens", bag).where(F.size("tokens") > 0)
    counted = F.transform(F.array_distinct("tokens"), lambda t: F.struct(
        t.alias("token"), F.size(F.filter("tokens", lambda x: x == t)).cast("double").alias("weight")))
    length = F.sqrt(F.aggregate("words", F.lit(0.0), lambda total, w: total + w["weight"] * w["weight"]))
    scaled = F.transform("words", lambda w: F.struct(w["token"].alias("token"), (w["weight"] / F.col("length")).alias("weight")))
    return (rows.withColumn("words", counted).withColumn("length", length)
            .select("thread_id", "num", "sentiment", F.md5(F.array_join("tokens", " ")).alias("bag"), scaled.alias("words")))


def first_topics(bags: DataFrame, k: int) -> DataFrame:
    """``bags`` with a first ``topic``: the commonest keyword that each has among the ``k - 1`` commonest, else ``k``."""
    common = (bags.select("n", F.explode("words.token").alias("token")).groupBy("token").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "token").limit(k - 1))
    names = F.array(*[F.lit(r["token"]) for r in common.collect()]).cast("array<string>")
    place = F.transform("words", lambda w: F.array_position(names, w["token"]))
    return bags.withColumn("topic", F.coalesce(F.array_min(F.filter(place, lambda p: p > 0)), F.lit(k)).cast("int"))


def add_products(bags: DataFrame, k: int, sizes: np.ndarray, first: int, size: int) -> tuple[DataFrame, np.ndarray]:
    """``bags`` with each text's products with the ``k`` means added to ``near``, over the ``size`` keywords from number ``first``, and the squares of these means."""
    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        rows, ids, weights = vocabulary.entries(batch, first, size)
        topic, n = (batch.column(c).to_numpy() for c in ("topic", "n"))
        np.add.at(total, (topic[rows] - 1) * size + ids, n[rows] * weights)

    means = vocabulary.sum_over_tasks(bags, add, k * size).reshape(k, size) / np.maximum(sizes, 1)[:, None]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids, weights = vocabulary.entries(batch, first, size)
            near = batch.column("near").flatten().to_numpy(zero_copy_only=False).reshape(-1, k).copy()
            for topic in range(k):
                near[:, topic] += np.bincount(rows, means[topic, ids] * weights, len(batch))
            near = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * k, pa.int32()), pa.array(near.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], near], ["bag", "n", "topic", "own", "ids", "weights", "near"])

    return bags.mapInArrow(multiply, bags.schema), (means ** 2).sum(axis=1)


def nearest_topics(bags: DataFrame, k: int, keywords: int, slice_size: int) -> DataFrame:
    """``bags`` with ``next_topic``, whose mean is nearest, and ``moves``, whether that differs from ``topic``.

    The squared distance of a comment, a vector of length 1, from a mean is 1 plus
    the mean's square minus twice their product. Keywords that only one text holds,
    with ``own`` as the sum of their squares, count for the mean of its topic alone.
    """
    sizes, squares = np.zeros(k), np.zeros(k)
    for topic, n, own in bags.groupBy("topic").agg(F.sum("n"), F.sum(F.col("own") * F.col("n") * F.col("n"))).collect():  # a row for each topic
        sizes[topic - 1], squares[topic - 1] = n, own / n ** 2
    columns = bags.columns
    bags = bags.withColumn("near", F.array_repeat(F.lit(0.0), k))
    for first in range(0, keywords, slice_size):
        if first:
            bags = persist(bags.sparkSession, bags, "topic-products")
        bags, more = add_products(bags, k, sizes, first, min(slice_size, keywords - first))
        squares += more
    far = lambda t: (F.lit(float(1 + squares[t - 1])) - 2 * (F.element_at("near", F.lit(t)) + F.when(
        F.col("topic") == t, F.col("n") * F.col("own") / float(sizes[t - 1])).otherwise(0.0)))
    live = [t for t in range(1, k + 1) if sizes[t - 1]]
    bags = bags.withColumn("far", F.array(*[F.struct(far(t).alias("far"), F.lit(t).alias("other")) for t in live]).cast("array<struct<far:double,other:int>>"))
    best, own = F.array_min("far"), F.element_at(F.filter("far", lambda x: x["other"] == F.col("topic")), 1)["far"]
    return (bags.select(*columns, best.alias("best"), (best["far"] < own - MARGIN).alias("moves"))
            .select(*columns, F.when(F.col("moves"), F.col("best.other")).otherwise(F.col("topic")).alias("next_topic"), "moves"))


def group_topics(comments: DataFrame, k: int = 12, misplaced: float = 0.001, slice_size: int = vocabulary.SLICE // 2) -> DataFrame:
    """``topic``, from 1 to ``k``, of every comment (``thread_id``, ``num``, ``sentiment``, ``bag``, ``words``) with a keyword.

    At most the share ``misplaced`` of comments is nearer to another topic's mean.
    Every pass brings comments nearer to their topics, so the passes come to an end.
    A task holds the means of ``slice_size`` keywords at once.
    """
    spark = comments.sparkSession
    ship_package(spark)
    members = persist(spark, keyword_bags(comments), "keyword-bags")
    bags = persist(spark, members.groupBy("bag").agg(F.count(F.lit(1)).alias("n"), F.first("words").alias("words")), "bags")
    texts, known = vocabulary.number_keywords(first_topics(bags, k))
    keywords = known.count()
    squares = F.aggregate("own", F.lit(0.0), lambda total, w: total + w["weight"] * w["weight"])
    placed = texts.select("bag", "n", "topic", squares.alias("own"), "ids", "weights")
    while True:
        new = persist(spark, nearest_topics(placed, k, keywords, slice_size), "placed-bags")
        total, moving = new.agg(F.sum("n"), F.sum(F.when(F.col("moves"), F.col("n")).otherwise(0))).first()
        if not total or moving <= misplaced * total:
            return members.join(placed.select("bag", "topic"), "bag")
        placed = new.withColumn("topic", F.col("next_topic")).drop("next_topic", "moves")


def describe_topics(members: DataFrame, k: int = 12) -> DataFrame:
    """Each topic's comments ``n``, label counts and ``k`` most frequent keywords, most frequent first."""
    label = lambda name: F.count_if(F.col("sentiment") == name).alias(name.lower())
    counts = members.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), *map(label, ("Positive", "Neutral", "Negative")))
    words = members.select("topic", F.explode("words.token").alias("token")).groupBy("topic", "token").agg(F.count(F.lit(1)).alias("uses"))
    top = top_k_per_group(words, ["topic"], [F.desc("uses"), F.col("token")], k, salt_col="token")
    named = top.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("rank", "token")))["token"].alias("keywords"))
    return counts.join(named, "topic")
