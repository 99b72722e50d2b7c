"""Parquet tables of the comment service, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with the table's declared schema.

    Declaring the schema skips inference and lets the scan prune columns and
    push filters into the Parquet reader.
    """
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(base, name))


def scan_captures(spark: SparkSession, path: str) -> DataFrame:
    """Saved response pages (thread_id, page_seq, captured_at, body) from
    Parquet at ``path``, with the declared schema."""
    return spark.read.schema(TABLES["captures"]).parquet(path)


def stream_table(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet table as a file stream with a declared schema.

    A folder streams every Parquet file that lands in it. A table stored as
    one file streams that file: its folder is watched for that name only.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if fs.isFile(jvm_path):
        return reader.option("pathGlobFilter", jvm_path.getName()).parquet(jvm_path.getParent().toString())
    return reader.parquet(path)
