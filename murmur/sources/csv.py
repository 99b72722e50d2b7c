"""CSV at the edges: comment exports and scored archives.

Writers keep text exactly: no trimming, null as an empty unquoted field and
empty text as a quoted empty field, quotes doubled, newlines left inside
quoted fields. Readers parse multi-line records whole, take a leading
byte-order mark as part of the file, not of the first column name, and tell
null (an empty unquoted field) from empty text (a quoted empty field).

Files are read in ranges of bounded size. A record end counts only outside quotes,
so the quotes before each range are counted first.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.schemas import RAW_COMMENTS, SCORED_ARCHIVE
from murmur.session import ship_package
from murmur.sources.files import open_folder

#: Bytes of a file that a task reads, and records that it hands over at once.
RANGE_BYTES, BATCH_ROWS = 32 << 20, 10_000
_PACKED = (".gz", ".bz2", ".deflate", ".lz4", ".snappy", ".zst")

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}


# Read-side stand-in for null. An empty unquoted field is handed over as this
# text and then read as null, while a quoted empty field stays empty text. The
# mark is new for each read, so no text of a file can equal it.
def _null_mark() -> str:
    return f"null-{uuid.uuid4().hex}"


def write_csv(df: DataFrame, path: str, line_sep: str = "\n") -> None:
    """Write ``df`` as headed UTF-8 CSV part files, replacing ``path``."""
    (df.write.mode("overwrite")
     .options(**_COMMON)
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("lineSep", line_sep)
     .csv(path))


def range_records(stream, start: int, end: int, inside: bool, sep: bytes) -> Iterator[bytes]:
    """The records that follow a record end which begins from ``start`` to before ``end``.

    ``inside`` tells whether ``start`` lies in quotes. The file's first record, its
    header, follows no record end and is left out.
    """
    stream.seek(start)
    *lines, rest = stream.read(end - start + len(sep) - 1).split(sep)
    own, begun = [], False
    for line in lines:
        own.append(line)
        inside ^= line.count(b'"') % 2 == 1
        if not inside:
            if begun:
                yield sep.join(own)
            own, begun = [], True
    if not begun:
        return
    # The last record goes on into the next ranges.
    own.append(rest)
    while more := stream.read(1 << 16):
        *lines, rest = (own.pop() + more).split(sep)
        for line in lines:
            own.append(line)
            inside ^= line.count(b'"') % 2 == 1
            if not inside:
                yield sep.join(own)
                return
        own.append(rest)
    yield sep.join(own)


def _list_ranges(path: str) -> list[tuple[str, int, int]]:
    """All files of ``path``, cut into ranges, in order."""
    from pyarrow.fs import FileSelector, FileType

    system, root = open_folder(path)
    info = system.get_file_info(root)
    files = [info] if info.type == FileType.File else system.get_file_info(FileSelector(root))
    return [(f.path, start, min(start + RANGE_BYTES, f.size)) for f in files if f.type == FileType.File and f.base_name[0] not in "._"
            for start in range(0, f.size, RANGE_BYTES)]


def read_csv(spark: SparkSession, path: str, schema: T.StructType, line_sep: str = "\n") -> DataFrame:
    """Read headed CSV with declared column types; multi-line records stay whole.

    ``line_sep`` is the record end of the files. Stating it keeps line
    breaks inside quoted fields exactly as written, CR included. Large files are
    read by many tasks, compressed ones by one task each.
    """
    options = _COMMON | {"multiLine": "true", "mode": "FAILFAST", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                         "nullValue": _null_mark(), "emptyValue": "", "lineSep": line_sep}
    ranges, sep = _list_ranges(path), line_sep.encode()
    if not ranges or any(file.endswith(_PACKED) for file, _, _ in ranges):
        return spark.read.schema(schema).options(**options).csv(path)
    ship_package(spark)

    def count_quotes(own: tuple[str, int, int]) -> int:
        file, start, end = own
        with open_folder(path)[0].open_input_file(file) as stream:
            stream.seek(start)
            return stream.read(end - start).count(b'"')

    context = spark.sparkContext
    quotes = context.parallelize(ranges, len(ranges)).map(count_quotes).collect()  # a number for each range
    starts, inside = [], False
    for own, n in zip(ranges, quotes):
        inside = inside and own[1] > 0
        starts.append((*own, inside))
        inside ^= n % 2 == 1

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = open_folder(path)
        for file, start, end, inside in (own for frame in frames for own in frame.itertuples(index=False)):
            with system.open_input_file(file) as stream:
                records = (r.decode("utf-8", "replace") for r in range_records(stream, start, end, inside, sep) if r)
                while batch := list(islice(records, BATCH_ROWS)):
                    yield pd.DataFrame({"record": batch})

    tasks = spark.createDataFrame(context.parallelize(starts, len(starts)), "file string, start long, end long, inside boolean")
    fields = F.from_csv("record", schema.toDDL(), options)
    return tasks.mapInPandas(read, "record string").select(fields.alias("r")).select("r.*")


def read_archive_csv(spark: SparkSession, path: str, line_sep: str = "\r\n") -> DataFrame:
    """Read a scored archive export with every column as a string.

    Archive exports end records with CRLF. A path that does not exist is an
    error.
    """
    return read_csv(spark, path, SCORED_ARCHIVE, line_sep)


def scan_comments_csv(spark: SparkSession, path: str, schema: T.StructType = RAW_COMMENTS) -> DataFrame:
    """Read a comment export (raw or scored) with its declared column types."""
    return read_csv(spark, path, schema)


def scan_archive_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a scored archive export, every column as a string."""
    return read_archive_csv(spark, path)


def write_comments_csv(df: DataFrame, path: str) -> None:
    """Write the comment table (thread_id, num, rpid, content) as headed CSV,
    replacing ``path``; text is not trimmed."""
    write_csv(df.select("thread_id", "num", "rpid", "content"), path)


def write_scored_csv(df: DataFrame, path: str) -> None:
    """Write scored comments with all their columns as headed CSV, replacing
    ``path``, with no index column."""
    write_csv(df, path)
