"""Batch-id keyed tables for ``foreachBatch`` sinks.

A micro-batch writes its rows into the partition ``batch_id=<id>`` of a
Parquet table with dynamic partition overwrite. A batch that is run again
after a failure rewrites only its own partition, so the table never holds a
batch twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace partition ``batch_id`` of the table at ``path`` with ``df``."""
    (df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COL)
     .parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """All batches written so far, or None before the first one."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except Exception as err:  # nothing written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def latest_rows(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the highest batch id.

    Keys are small groups (one thread, label or token), so the window
    partitions spread over the cluster.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return (batches.withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") == 1).drop("_r", BATCH_COL))


def last_batch(batches: DataFrame | None, before: int) -> int | None:
    """The highest batch id below ``before`` that has rows, or None."""
    if batches is None:
        return None
    row = batches.where(F.col(BATCH_COL) < before).agg(F.max(BATCH_COL)).first()
    return None if row[0] is None else int(row[0])
