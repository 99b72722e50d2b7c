"""Keywords as numbers, so that repeated passes over texts move no keywords.

Keywords that only one text holds never meet another text and stay with it. All
others get numbers by falling frequency. Values of keywords are then arrays that
every task can hold, for ``SLICE`` numbers at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.plans.store import persist

#: Keywords whose values a task and the driver hold at once.
SLICE = 1 << 20


def number_keywords(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Written ``texts`` with numbers for keywords, and the numbered keywords (``token``, ``id``).

    ``words`` (array of ``token`` and ``weight``, each token once) is replaced by
    ``ids`` and ``weights`` of the numbered keywords, and by ``own`` (``token``,
    ``weight``), the keywords that no other row holds. ``texts`` must be a written table.
    """
    spark = texts.sparkSession
    others = [c for c in texts.columns if c != "words"]
    flat = (texts.withColumn("text_row", F.monotonically_increasing_id())
            .select("text_row", *others, F.explode_outer("words").alias("w")).select("text_row", *others, "w.*"))
    shared = flat.where("token IS NOT NULL").groupBy("token").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    # Numbered within each part of the sorted table; parts before it are added as a whole.
    ranked = persist(spark, shared.orderBy(F.desc("uses"), "token").select(
        "token", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("place")), "ranked-keywords")
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = ranked.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", before.alias("start"))  # a row for each part
    known = persist(spark, ranked.join(F.broadcast(starts), "part").select("token", (F.col("start") + F.col("place")).cast("int").alias("id")), "keywords")
    numbered = (flat.join(known, "token", "left").groupBy("text_row", *others).agg(
        F.collect_list(F.when(F.col("id").isNotNull(), F.struct("id", "weight"))).alias("shared"),
        F.collect_list(F.when(F.col("id").isNull() & F.col("token").isNotNull(), F.struct("token", "weight"))).alias("own")))
    return persist(spark, numbered.select(*others, F.col("shared.id").alias("ids"), F.col("shared.weight").alias("weights"), "own"), "numbered-texts"), known


def entries(batch: pa.RecordBatch, low: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, number less ``low``, and weight of each keyword in ``batch`` whose number is among the ``size`` from ``low``."""
    lists = batch.column("ids")
    rows = np.repeat(np.arange(len(batch)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    ids, weights = lists.flatten().to_numpy(zero_copy_only=False) - low, batch.column("weights").flatten().to_numpy(zero_copy_only=False)
    inside = (ids >= 0) & (ids < size)
    return (rows, ids, weights) if inside.all() else (rows[inside], ids[inside], weights[inside])


def sum_over_tasks(texts: DataFrame, add: Callable[[pa.RecordBatch, np.ndarray], None], size: int) -> np.ndarray:
    """``size`` sums over all rows; ``add`` adds those of one batch to an array."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            add(batch, total)
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(total[places])], ["place", "value"])

    found = texts.mapInArrow(part, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[found.column("place").to_numpy()] = found.column("value").to_numpy()
    return total
