"""Writing job outputs as Parquet tables and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.session import new_folder


def save_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).parquet(path)
    return path


def persist(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and return the written table.

    Reading back the written files cuts the lineage, so later steps and
    retries start from the table instead of recomputing the job.
    """
    path = save_table(df, new_folder(spark, name))
    return spark.read.schema(df.schema).parquet(path)
