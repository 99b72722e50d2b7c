"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

THREADS = T.StructType([
    T.StructField("thread_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("uploader", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

CAPTURES = T.StructType([
    T.StructField("thread_id", T.StringType()),
    T.StructField("page_seq", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("body", T.BinaryType()),
])

COLLECTED_REPLIES = T.StructType([
    T.StructField("thread_id", T.StringType()),
    T.StructField("rpid", T.StringType()),
    T.StructField("num", T.LongType()),
    T.StructField("collected_at", T.TimestampType()),
])

RAW_COMMENTS = T.StructType([
    T.StructField("thread_id", T.StringType()),
    T.StructField("num", T.LongType()),
    T.StructField("rpid", T.StringType()),
    T.StructField("content", T.StringType()),
])

SCORED_COMMENTS = T.StructType([
    T.StructField("thread_id", T.StringType()),
    T.StructField("num", T.LongType()),
    T.StructField("content", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
])

SCORED_ARCHIVE = T.StructType([
    T.StructField("thread_id", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("sentiment_score", T.StringType()),
    T.StructField("create_time", T.StringType()),
    T.StructField("ip_location", T.StringType()),
])

TABLES = {
    "threads": THREADS,
    "captures": CAPTURES,
    "collected_replies": COLLECTED_REPLIES,
    "raw_comments": RAW_COMMENTS,
    "scored_comments": SCORED_COMMENTS,
    "scored_archive": SCORED_ARCHIVE,
}

# The reply fields the jobs read from a response page. Ids and cursors are
# strings so that numbers and quoted numbers both arrive as decimal text.
REPLY_ELEMENT = "array<struct<rpid:string,content:struct<message:string>>>"

# The same with the author's number.
AUTHORED_REPLY = "array<struct<rpid:string,content:struct<message:string>,mid:string>>"

# The same with posting time and region; the time is text, so that an unreadable one is only null itself.
POSTED_REPLY = ("array<struct<rpid:string,content:struct<message:string>,ctime:string,"
                "reply_control:struct<location:string>>>")
