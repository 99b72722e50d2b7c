"""Streaming jobs run over a folder of tables until all input is consumed.

Each job starts its stream with an available-now trigger, waits for it to
finish and returns the sink's current result as a batch DataFrame. The
sink and checkpoint live in new folders under the shared work root; calling
the ``start_*`` functions of ``murmur.streaming`` with the same folders
resumes a stream where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.session import new_folder
from murmur.sources.tables import table_path
from murmur.streaming import ingest as SI
from murmur.streaming import summary as SS
from murmur.streaming.sinks import latest_rows


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    return new_folder(spark, f"{name}_sink"), new_folder(spark, f"{name}_checkpoint")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_replies(spark: SparkSession, base: str) -> DataFrame:
    """Each valid reply of the captures once, appended by a checkpointed stream."""
    sink, ckpt = _folders(spark, "replies")
    _run(SI.start_reply_ingest(SI.read_capture_stream(spark, table_path(base, "captures")), sink, ckpt))
    return spark.read.schema("thread_id string, rpid string, content string").parquet(sink)


def stream_score_replies(spark: SparkSession, base: str, loader=None) -> DataFrame:
    """Each non-blank valid reply of the captures once, scored as it arrives."""
    sink, ckpt = _folders(spark, "scored_replies")
    _run(SI.start_reply_scoring(SI.read_capture_stream(spark, table_path(base, "captures")), sink, ckpt, loader))
    return spark.read.schema("thread_id string, rpid string, content string, sentiment string, "
                             "sentiment_score double").parquet(sink)


def stream_ingest_watermarked(spark: SparkSession, base: str, watermark: str = "2 days") -> DataFrame:
    """Reply ingest that looks for copies within ``watermark`` of capture time and keeps late new replies."""
    sink, ckpt = _folders(spark, "replies_watermarked")
    _run(SI.start_reply_ingest(SI.read_capture_stream(spark, table_path(base, "captures")), sink, ckpt,
                               watermark=watermark))
    return spark.read.schema("thread_id string, rpid string, content string, page_seq long, pos int").parquet(sink)


def stream_thread_totals(spark: SparkSession, base: str) -> DataFrame:
    """Unique collected comments per thread, as of the last micro-batch."""
    sink, ckpt = _folders(spark, "thread_totals")
    _run(SI.start_thread_totals(SI.read_capture_stream(spark, table_path(base, "captures")), sink, ckpt))
    rows = spark.read.schema("thread_id string, total_comments long, batch_id long").parquet(sink)
    return latest_rows(rows, ["thread_id"])


def stream_capture_progress(spark: SparkSession, base: str) -> DataFrame:
    """Per-page new replies, streak and exhausted flag in arrival order."""
    sink, ckpt = _folders(spark, "capture_progress")
    _run(SI.start_capture_progress(SI.read_capture_stream(spark, table_path(base, "captures")), sink, ckpt))
    rows = spark.read.schema(SI.PROGRESS_SCHEMA + ", batch_id long").parquet(f"{sink}/pages")
    return rows.select("thread_id", "page_seq", "captured_at", "new_count", "streak", "exhausted", "batch_id")


def stream_label_counts(spark: SparkSession, base: str) -> DataFrame:
    """Label counts of scored comments, as of the last micro-batch."""
    sink, ckpt = _folders(spark, "label_counts")
    _run(SS.start_label_counts(SS.read_scored_stream(spark, table_path(base, "scored_comments")), sink, ckpt))
    return SS.current_label_counts(spark, sink)


def stream_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Keyword token counts with first occurrence, as of the last micro-batch."""
    sink, ckpt = _folders(spark, "token_counts")
    _run(SS.start_token_counts(SS.read_scored_stream(spark, table_path(base, "scored_comments")), sink, ckpt))
    return SS.current_token_counts(spark, sink)


def stream_comment_summary(spark: SparkSession, base: str) -> DataFrame:
    """The analysis summary of scored comments, refreshed per micro-batch."""
    sink, ckpt = _folders(spark, "comment_summary")
    _run(SS.start_summary(SS.read_scored_stream(spark, table_path(base, "scored_comments")), sink, ckpt))
    return SS.current_summary(spark, sink)
