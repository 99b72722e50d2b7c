"""Stance of comments towards their thread's subject, by a model that the caller supplies.

A model is given as a loader: a callable returning ``predict(titles, texts) ->
(stances, confidences)`` for two lists of equal length. As with sentiment models,
a Python worker loads it once, on its first comments.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.config import INFERENCE_BATCH, MAX_MODEL_TOKENS
from murmur.operators.scoring import _model
from murmur.session import ship_package


def score_stance(comments: DataFrame, threads: DataFrame, loader: Callable[[], Callable],
                 batch_size: int = INFERENCE_BATCH) -> DataFrame:
    """``comments`` with ``stance`` (support, oppose or neutral) and its ``confidence``.

    The model sees the thread's title and the comment, both as stored; a null
    comment and the title of an unknown thread are empty texts.
    """
    ship_package(comments.sparkSession)
    key = hashlib.sha256(cloudpickle.dumps(loader)).hexdigest()

    @F.pandas_udf("stance string, confidence double")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for titles, texts in batches:
            stances, confidences = [], []
            for i in range(0, len(texts), batch_size):
                predict = _model(key, loader, MAX_MODEL_TOKENS)
                new = predict(titles[i:i + batch_size].tolist(), texts[i:i + batch_size].tolist())
                stances.extend(new[0])
                confidences.extend(float(c) for c in new[1])
            yield pd.DataFrame({"stance": stances, "confidence": confidences})

    titled = comments.join(threads.select("thread_id", F.col("title").alias("_title")), "thread_id", "left")
    text = lambda c: F.coalesce(c, F.lit(""))
    return titled.withColumn("_s", judge(text("_title"), text("content"))).select(*comments.columns, "_s.*")


def stance_report(judged: DataFrame) -> DataFrame:
    """Comments ``n`` and their mean confidence per thread, stance and stored sentiment; a null label is a group."""
    return judged.groupBy("thread_id", "stance", "sentiment").agg(
        F.count(F.lit(1)).alias("n"), F.avg("confidence").alias("avg_confidence"))
