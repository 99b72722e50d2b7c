"""CSV export jobs: write a comment table as CSV and read it back typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.schemas import RAW_COMMENTS, SCORED_COMMENTS
from murmur.session import new_folder
from murmur.sources.csv import read_csv, write_csv
from murmur.sources.tables import read_table


def export_raw_comments_csv(spark: SparkSession, base: str) -> DataFrame:
    """Export raw_comments as headed CSV, then read the export back."""
    path = new_folder(spark, "raw_comments_csv")
    write_csv(read_table(spark, base, "raw_comments"), path)
    return read_csv(spark, path, RAW_COMMENTS)


def export_scored_comments_csv(spark: SparkSession, base: str) -> DataFrame:
    """Export scored_comments as headed CSV, then read the export back."""
    path = new_folder(spark, "scored_comments_csv")
    write_csv(read_table(spark, base, "scored_comments"), path)
    return read_csv(spark, path, SCORED_COMMENTS)


# DuckDB statements of the rows each export must read back.
RAW_COMMENTS_ROWS_SQL = "SELECT thread_id, num, rpid, content FROM raw_comments"
SCORED_COMMENTS_ROWS_SQL = "SELECT thread_id, num, content, sentiment, sentiment_score FROM scored_comments"
