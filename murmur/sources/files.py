"""Saved response files: one body per file, ``<thread_id>/<page_seq>.json``."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.plans.store import persist
from murmur.session import ship_package

FILE_PATTERN = r"/([^/]+)/([0-9]+)\.json$"
#: Bytes and files that a task reads, about, and bytes that it hands over at once.
TASK_BYTES, TASK_FILES, BATCH_BYTES = 64 << 20, 20_000, 8 << 20


def open_folder(path: str):
    """The file system of ``path`` and the path within it."""
    from pyarrow import fs

    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    return fs.LocalFileSystem(), path


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """A written table of all files below ``path`` (``path``, ``size``), listed by tasks, a folder at a time.

    As in Spark's own listings, files whose names begin with a dot or an underscore don't count.
    """
    from pyarrow.fs import FileSelector, FileType

    ship_package(spark)
    system, root = open_folder(path)
    top = [(info.path,) for info in system.get_file_info(FileSelector(root))]

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = open_folder(path)
        for own in (own for frame in frames for own in frame["path"]):
            info = system.get_file_info(own)
            found = system.get_file_info(FileSelector(own, recursive=True)) if info.type == FileType.Directory else [info]
            yield pd.DataFrame([(x.path, x.size) for x in found if x.type == FileType.File and x.base_name[0] not in "._"],
                               columns=["path", "size"])

    return persist(spark, spark.createDataFrame(top, "path string").mapInPandas(walk, "path string, size long"), "file-names")


def load_capture_files(spark: SparkSession, path: str) -> DataFrame:
    """Read saved bodies into the captures layout (thread_id, page_seq, body).

    The thread comes from the folder name and the arrival order from the
    file name. Bytes are kept exactly as saved, also those of empty files. A file
    whose name does not fit the pattern stops the job with an error naming it.
    Names stay in a table, so that their number doesn't fill the driver.
    """
    files = list_files(spark, path)
    total = files.agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).first()
    tasks = 1 + max((total["size"] or 0) // TASK_BYTES, total["n"] // TASK_FILES, min(total["n"], spark.sparkContext.defaultParallelism) - 1)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = open_folder(path)
        rows, held = [], 0
        for own in (own for frame in frames for own in frame["path"]):
            with system.open_input_stream(own) as stream:
                rows.append((own, stream.read()))
            held += len(rows[-1][1])
            if held >= BATCH_BYTES or len(rows) >= TASK_FILES:
                yield pd.DataFrame(rows, columns=["path", "body"])
                rows, held = [], 0
        yield pd.DataFrame(rows, columns=["path", "body"])

    fits = F.regexp_like(F.col("path"), F.lit(FILE_PATTERN))
    checked = F.when(fits, F.col("path")).otherwise(
        F.raise_error(F.concat(F.lit("misnamed capture file: "), F.col("path"))))
    return files.select("path").repartition(int(tasks), "path").mapInPandas(read, "path string, body binary").select(
        F.regexp_extract(checked, FILE_PATTERN, 1).alias("thread_id"),
        F.regexp_extract(checked, FILE_PATTERN, 2).cast("long").alias("page_seq"), "body")
