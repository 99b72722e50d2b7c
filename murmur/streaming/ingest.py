"""Streaming reply ingest, running totals and per-page progress.

Captures arrive as Parquet files in a folder. Each micro-batch decodes its
pages with the same expressions as the batch jobs, so a stream and a batch
run over the same pages agree on which replies are valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmur.config import STALL_LIMIT
from murmur.functions.payload import valid_rpid
from murmur.operators.payloads import PAGE_KEYS, decode_pages, valid_replies
from murmur.operators.replies import stop_pages
from murmur.operators.scoring import clean_comment_text, score_sentiment
from murmur.operators.sequence import ordered_runs
from murmur.schemas import CAPTURES
from murmur.sources.tables import stream_table
from murmur.streaming.sinks import BATCH_COL, latest_rows, read_batches, write_batch

REPLY_KEYS = ["thread_id", "rpid"]
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB unless a provider is already set.

    Exact reply dedup keeps every id for the whole run; RocksDB holds that
    state on local disk instead of the executor heap.
    """
    if not spark.conf.get(STATE_STORE_KEY, None):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)


def read_capture_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Captures as a stream of Parquet files, with the declared schema."""
    return stream_table(spark, path, CAPTURES, max_files)


def reply_stream(captures: DataFrame) -> DataFrame:
    """Valid replies of ok pages: thread_id, rpid, content, page_seq, pos, captured_at."""
    return valid_replies(decode_pages(captures)).select(
        "thread_id", "rpid", "content", "page_seq", "pos", "captured_at")


def unique_replies(captures: DataFrame) -> DataFrame:
    """Each (thread_id, rpid) once; every id is remembered for the whole run."""
    return reply_stream(captures).dropDuplicates(REPLY_KEYS)


def stream_running_count(replies: DataFrame) -> DataFrame:
    """Running count of unique replies per thread: thread_id, total_comments."""
    return replies.groupBy("thread_id").agg(F.count(F.lit(1)).cast("long").alias("total_comments"))


def start_reply_ingest(captures: DataFrame, sink: str, checkpoint: str,
                       watermark: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Append each unique valid reply to the Parquet folder ``sink``.

    The file sink records every committed micro-batch in its log, so a
    restart from ``checkpoint`` and a replayed batch add no row twice. With a
    ``watermark`` such as ``"2 days"`` no ids are kept in memory; see
    ``start_bounded_ingest``.
    """
    if watermark is not None:
        return start_bounded_ingest(captures, sink, checkpoint, watermark, available_now)
    use_rocksdb_state(captures.sparkSession)
    rows = unique_replies(captures).select("thread_id", "rpid", "content", "page_seq", "pos")
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


def start_reply_scoring(captures: DataFrame, sink: str, checkpoint: str, loader=None,
                        available_now: bool = True) -> StreamingQuery:
    """Append each new reply to ``sink`` with its label and score.

    Blank replies are left out and known ids dropped before the model runs, so
    no reply is scored again by a later micro-batch.
    """
    use_rocksdb_state(captures.sparkSession)
    fresh = clean_comment_text(reply_stream(captures)).dropDuplicates(REPLY_KEYS)
    rows = score_sentiment(fresh, loader).select(*REPLY_KEYS, "content", "sentiment", "sentiment_score")
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


INGESTED_SCHEMA = "thread_id string, rpid string, content string, page_seq long, pos int, captured_at timestamp, batch_id long"


def start_bounded_ingest(captures: DataFrame, sink: str, checkpoint: str, watermark: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append new valid replies without any dedup state; the sink itself tells what is known.

    A reply captured within ``watermark`` of the latest stored one is compared
    with the replies stored for that time only, so a copy that comes later than
    that is admitted again. An older, late reply is compared with the whole sink,
    so it is neither lost nor stored twice.
    """
    spark = captures.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(REPLY_KEYS)
        stored = read_batches(spark, sink, INGESTED_SCHEMA)
        if stored is not None:
            stored = stored.where(F.col("batch_id") < batch_id)
            since = stored.agg(F.max("captured_at") - F.expr(f"INTERVAL {watermark}")).first()[0]
            if since is not None:
                recent = lambda df: df.where(F.coalesce(F.col("captured_at") >= F.lit(since), F.lit(False)))
                late = fresh.where(F.coalesce(F.col("captured_at") < F.lit(since), F.lit(True)))
                fresh = (recent(fresh).join(recent(stored).select(REPLY_KEYS), REPLY_KEYS, "left_anti")
                         .unionByName(late.join(stored.select(REPLY_KEYS), REPLY_KEYS, "left_anti")))
        write_batch(fresh, sink, batch_id)

    writer = reply_stream(captures).writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_thread_totals(captures: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Running count of unique replies per thread.

    The streaming aggregation emits the threads whose count changed in each
    micro-batch; they are written under that batch's id, and the current
    total of a thread is its row with the highest batch id.
    """
    use_rocksdb_state(captures.sparkSession)
    totals = stream_running_count(unique_replies(captures))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


PROGRESS_SCHEMA = ("thread_id string, page_seq long, captured_at timestamp, new_count long, "
                   "streak long, exhausted boolean")
YIELD_SCHEMA = "thread_id string, page_seq long, captured_at timestamp, new_count long, batch_id long"
TAIL_SCHEMA = "thread_id string, streak long, exhausted boolean, batch_id long"
#: Every so many micro-batches the state of all threads is written; in between only that of threads with new pages.
FULL_STATE_EVERY = 16


def first_sightings(captures: DataFrame) -> DataFrame:
    """Pages and valid reply ids of a capture stream, with the time of the micro-batch that had each first and last.

    A page's row has no ``rpid``. ``first`` also holds the smallest page of that first
    micro-batch. The state keeps one short row for each page and id, and no text.
    """
    ids = F.filter(F.transform(F.coalesce("replies", F.array()), lambda r: r["rpid"]), valid_rpid)
    marks = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct(ids))
    rows = (decode_pages(captures).select(*PAGE_KEYS, "captured_at", F.explode(marks).alias("rpid"))
            .withColumn("own_page", F.when(F.col("rpid").isNull(), F.col("page_seq")))
            .withColumn("at", F.current_timestamp()))
    return rows.groupBy("thread_id", "rpid", "own_page").agg(
        F.min(F.struct("at", "page_seq")).alias("first"), F.max("at").alias("last"), F.min("captured_at").alias("captured_at"))


def new_pages(sightings: DataFrame) -> DataFrame:
    """Pages that this micro-batch brought, with ``new_count``, the ids that it had first on that page."""
    is_page = F.col("own_page").isNotNull()
    return (sightings.where(F.col("first.at") == F.col("last"))
            .groupBy("thread_id", F.col("first.page_seq").alias("page_seq"))
            .agg(F.max(F.when(is_page, F.col("captured_at"))).alias("captured_at"),
                 F.count("rpid").alias("new_count"), F.max(is_page).alias("is_page"))
            .where("is_page").drop("is_page"))


def carry_streaks(pages: DataFrame, tails: DataFrame, limit: int = STALL_LIMIT) -> DataFrame:
    """Add ``streak`` and ``exhausted`` to new pages, going on from each thread's state in ``tails``."""
    runs = ordered_runs(pages, ["thread_id"], "page_seq", "new_count", F.col("new_count") > 0)
    before = tails.select("thread_id", F.col("streak").alias("_streak"), F.col("exhausted").alias("_exhausted"))
    since = F.coalesce(-F.col("last_flagged"), "_streak", F.lit(0))
    rows = runs.join(before, "thread_id", "left").withColumn("streak", (F.col("idx") + since).cast("long"))
    over = F.coalesce(F.col("page_seq") >= F.col("stop_page"), F.lit(False))
    return (rows.join(stop_pages(rows, limit), "thread_id", "left")
            .withColumn("exhausted", F.coalesce("_exhausted", F.lit(False)) | over)
            .select("thread_id", "page_seq", "captured_at", "new_count", "streak", "exhausted"))


def start_capture_progress(captures: DataFrame, sink: str, checkpoint: str, limit: int = STALL_LIMIT,
                           available_now: bool = True) -> StreamingQuery:
    """Per-page yield and stall flags in arrival order.

    Pages are taken in the order they reach the stream: by micro-batch, then
    by page_seq within the batch. A reply is new on a page when its id was
    not seen in an earlier batch or on an earlier page of the same batch.
    Pages and ids seen so far are streaming state, so a micro-batch reads
    neither earlier pages nor earlier replies. Each thread's streak is kept
    by batch id under ``sink``; a replayed batch rewrites only its own rows.
    """
    spark = captures.sparkSession
    use_rocksdb_state(spark)

    def step(batch: DataFrame, batch_id: int) -> None:
        # Written first: the steps below use the pages several times, and the state must be updated once.
        write_batch(new_pages(batch), f"{sink}/yields", batch_id)
        pages = spark.read.schema(YIELD_SCHEMA).parquet(f"{sink}/yields").where(F.col(BATCH_COL) == batch_id).drop(BATCH_COL)
        tails = read_batches(spark, f"{sink}/threads", TAIL_SCHEMA)
        if tails is None:
            tails = spark.createDataFrame([], TAIL_SCHEMA)
        since = (batch_id - 1) // FULL_STATE_EVERY * FULL_STATE_EVERY
        tails = latest_rows(tails.where((F.col(BATCH_COL) >= since) & (F.col(BATCH_COL) < batch_id)), ["thread_id"])
        write_batch(carry_streaks(pages, tails, limit), f"{sink}/pages", batch_id)
        done = spark.read.schema(PROGRESS_SCHEMA + ", batch_id long").parquet(f"{sink}/pages").where(F.col(BATCH_COL) == batch_id)
        ends = done.groupBy("thread_id").agg(F.max_by(F.struct("streak", "exhausted"), "page_seq").alias("t")).select("thread_id", "t.*")
        if batch_id % FULL_STATE_EVERY == 0:
            ends = ends.unionByName(tails.join(ends, "thread_id", "left_anti"))
        write_batch(ends, f"{sink}/threads", batch_id)

    writer = (first_sightings(captures).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(step))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
