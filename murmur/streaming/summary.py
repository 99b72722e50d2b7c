"""Streaming label counts, keyword counts and the analysis summary.

Label and token counts are streaming aggregations in update mode: each
micro-batch emits the groups it changed, written under the batch id, and the
current value of a group is its row with the highest batch id.

The summary needs both counts at once, so one aggregation keeps them all as
streaming state. Counts only grow, so a token can join the most frequent ones
only in a micro-batch that holds it: the changed tokens and the earlier leaders
are all that a new summary needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmur.config import TOP_KEYWORDS
from murmur.functions.text import tokenize
from murmur.operators.keywords import token_occurrences
from murmur.operators.summary import SHARE_LABELS, share_columns, timeline
from murmur.schemas import SCORED_COMMENTS
from murmur.sources.tables import stream_table
from murmur.streaming.ingest import use_rocksdb_state
from murmur.streaming.sinks import BATCH_COL, latest_rows, last_batch, read_batches, write_batch

TOKEN_STATE = "token string, n long, first struct<thread_id:string,num:bigint,pos:int>, batch_id long"
LEADER_SCHEMA = ("token string, n long, first struct<thread_id:string,num:bigint,pos:int>, "
                 "c_pos long, c_neu long, c_neg long, batch_id long")


def read_scored_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Scored comments as a stream of Parquet files, with the declared schema."""
    return stream_table(spark, path, SCORED_COMMENTS, max_files)


def _start(df: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    writer = (df.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_label_counts(scored: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Rows per non-null label, kept current per micro-batch."""
    use_rocksdb_state(scored.sparkSession)
    counts = (scored.where(F.col("sentiment").isNotNull()).groupBy("sentiment")
              .agg(F.count(F.lit(1)).cast("long").alias("n")))
    return _start(counts, sink, checkpoint, available_now)


def start_token_counts(scored: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Occurrences and first occurrence of every token, kept current."""
    use_rocksdb_state(scored.sparkSession)
    stats = token_occurrences(scored).groupBy("token").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.min(F.struct("thread_id", "num", "pos")).alias("first"))
    return _start(stats, sink, checkpoint, available_now)


def current_label_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The label counts as of the last committed micro-batch."""
    return latest_rows(spark.read.schema("sentiment string, n long, batch_id long").parquet(sink),
                       ["sentiment"])


def current_token_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Token counts as of the last committed micro-batch, first occurrence flattened."""
    latest = latest_rows(spark.read.schema(TOKEN_STATE).parquet(sink), ["token"])
    return latest.select("token", "n", F.col("first.thread_id").alias("first_thread_id"),
                         F.col("first.num").alias("first_num"), F.col("first.pos").alias("first_pos"))


def running_counts(scored: DataFrame) -> DataFrame:
    """Per token its count ``n`` and first occurrence; the row without a token counts comments, also by label."""
    tokens = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(tokenize(F.col("content")), F.array()))
    rows = scored.select("sentiment", "thread_id", "num", F.posexplode(tokens).alias("pos", "token"))
    labels = [F.count_if(F.col("token").isNull() & (F.col("sentiment") == label)).cast("long").alias(f"c_{name}")
              for name, label in SHARE_LABELS]
    return rows.groupBy("token").agg(F.count(F.lit(1)).cast("long").alias("n"),
                                     F.min(F.struct("thread_id", "num", "pos")).alias("first"), *labels)


def leading_rows(counts: DataFrame, k: int = TOP_KEYWORDS) -> DataFrame:
    """The row of all comments and the ``k`` most frequent tokens, of equal ones those that occur first."""
    return counts.orderBy(F.col("token").isNull().desc(), F.col("n").desc(), F.col("first").asc()).limit(k + 1)


def merge_leaders(earlier: DataFrame, changed: DataFrame, k: int = TOP_KEYWORDS) -> DataFrame:
    """Leading rows after a micro-batch, from those before it and those among the rows that it changed.

    A token's later row has the higher count and the earlier first occurrence.
    """
    counts = ["n", *[f"c_{name}" for name, _ in SHARE_LABELS]]
    both = earlier.unionByName(changed).groupBy("token").agg(F.min("first").alias("first"), *[F.max(c).alias(c) for c in counts])
    return leading_rows(both, k)


def summary_of_leaders(leaders: DataFrame) -> DataFrame:
    """One summary row from the leading rows, also if there are none."""
    is_token = F.col("token").isNotNull()
    of_all = lambda c: F.max(F.when(~is_token, F.col(c)))
    entry = F.struct((-F.col("n")).alias("n"), "first", "token")
    folded = leaders.agg(of_all("n").alias("n"), *[of_all(f"c_{name}").alias(f"c_{name}") for name, _ in SHARE_LABELS],
                         F.sort_array(F.collect_list(F.when(is_token, entry))).alias("kw"))
    n, counts = F.coalesce("n", F.lit(0)), {name: F.col(f"c_{name}") for name, _ in SHARE_LABELS}
    return folded.select(*share_columns(n, counts), timeline(n).alias("timeline"),
                         F.transform("kw", lambda s: s["token"]).alias("keywords"))


def start_summary(scored: DataFrame, sink: str, checkpoint: str, k: int = TOP_KEYWORDS,
                  available_now: bool = True) -> StreamingQuery:
    """Refresh the analysis summary after every micro-batch.

    All counts are streaming state. Each micro-batch writes at most ``k + 1``
    rows to ``leaders`` and one to ``summary`` under ``sink``, both under its
    id, so a replayed batch overwrites its own rows and no batch counts twice.
    """
    spark = scored.sparkSession
    use_rocksdb_state(spark)

    def step(batch: DataFrame, batch_id: int) -> None:
        path = f"{sink}/leaders"
        leaders, earlier = leading_rows(batch, k), read_batches(spark, path, LEADER_SCHEMA)
        last = last_batch(earlier, batch_id)
        if last is not None:
            leaders = merge_leaders(earlier.where(F.col(BATCH_COL) == last).drop(BATCH_COL), leaders, k)
        write_batch(leaders, path, batch_id)
        now = spark.read.schema(LEADER_SCHEMA).parquet(path).where(F.col(BATCH_COL) == batch_id)
        write_batch(summary_of_leaders(now), f"{sink}/summary", batch_id)

    writer = (running_counts(scored).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(step))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_summary(scored: DataFrame, sink: str, checkpoint: str, k: int = TOP_KEYWORDS,
                   available_now: bool = True) -> StreamingQuery:
    """Keep the analysis summary of a scored-comment stream current; see ``start_summary``."""
    return start_summary(scored, sink, checkpoint, k, available_now)


SUMMARY_SCHEMA = "pos double, neu double, neg double, timeline array<bigint>, keywords array<string>, batch_id long"


def current_summary(spark: SparkSession, sink: str) -> DataFrame:
    """The summary of the last committed micro-batch."""
    rows = spark.read.schema(SUMMARY_SCHEMA).parquet(f"{sink}/summary")
    last = rows.agg(F.max(BATCH_COL).alias("_last"))
    return rows.join(last, F.col(BATCH_COL) == F.col("_last")).drop(BATCH_COL, "_last")
