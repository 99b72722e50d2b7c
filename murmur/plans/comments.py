"""Jobs over comment tables: counts, scoring, summaries and keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.config import MAX_MODEL_TOKENS, NEUTRAL_THRESHOLD, TOP_KEYWORDS
from murmur.functions.scores import neutralize
from murmur.functions.text import DELIMITER_PATTERN, WHITESPACE, normalize_text
from murmur.operators import approx as AP
from murmur.operators import keywords as KW
from murmur.operators import replies as RP
from murmur.operators import scoring as SC
from murmur.operators import summary as SU
from murmur.plans.store import persist
from murmur.sources.tables import read_table


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_comments")


def _scored(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "scored_comments")


def count_comments(spark: SparkSession, base: str) -> DataFrame:
    """Records per thread plus a total row with a null thread_id.

    The total is summed from the per-thread counts, so the table is scanned
    once, and it is a global aggregate, so empty input still gives one row.
    """
    per_thread = _raw(spark, base).groupBy("thread_id").agg(F.count(F.lit(1)).alias("n"))
    total = per_thread.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).select(
        F.lit(None).cast("string").alias("thread_id"), "n")
    return per_thread.unionByName(total).select("thread_id", F.col("n").cast("long"))


def thread_overview(spark: SparkSession, base: str) -> DataFrame:
    """Thread metadata with raw and scored row counts and label shares."""
    threads = read_table(spark, base, "threads")
    raw = _raw(spark, base).groupBy("thread_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    tallies = SU.label_tallies(_scored(spark, base), by=["thread_id"])
    joined = threads.join(raw, "thread_id", "left").join(tallies, "thread_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    shares = SU.share_columns(n, {name: F.col(f"c_{name}") for name, _ in SU.SHARE_LABELS})
    return joined.select(
        "thread_id", "kind", "title", "published_at",
        F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"),
        n.cast("long").alias("scored_rows"), *shares)


def clean_comment_text(spark: SparkSession, base: str) -> DataFrame:
    """Normalised comment text with blank comments dropped."""
    return SC.clean_comment_text(_raw(spark, base)).select("thread_id", "num", "rpid", "content")


def score_comments(spark: SparkSession, base: str, loader=None) -> DataFrame:
    """Write the scored comment table: normalised text, label and confidence."""
    scored = SC.score_sentiment(_raw(spark, base), loader)
    cols = ["thread_id", "num", "rpid", "content", "sentiment", "sentiment_score"]
    return persist(spark, scored.select(*cols), "scored_comments")


def analyze_and_summarize(spark: SparkSession, base: str, loader=None) -> DataFrame:
    """Score collected comments, write them, then write and return the summary."""
    scored = score_comments(spark, base, loader)
    return persist(spark, SU.summary(scored, TOP_KEYWORDS), "summary")


def collect_and_analyze(spark: SparkSession, base: str, loader=None) -> DataFrame:
    """Whole flow: saved pages to numbered comments, scores, then the summary."""
    comments = persist(spark, RP.ingest_comments(read_table(spark, base, "captures")), "comments")
    scored = persist(spark, SC.score_sentiment(comments, loader), "scored_comments")
    return persist(spark, SU.summary(scored, TOP_KEYWORDS), "summary")


def neutralize_labels(spark: SparkSession, base: str) -> DataFrame:
    """Reapply the neutral threshold to scored comments."""
    s = _scored(spark, base)
    return s.withColumn("sentiment", neutralize(F.col("sentiment"), F.col("sentiment_score"),
                                                NEUTRAL_THRESHOLD))


def label_threshold_violations(spark: SparkSession, base: str) -> DataFrame:
    """Scored rows whose label or score breaks the rules."""
    return SC.threshold_violations(_scored(spark, base), NEUTRAL_THRESHOLD)


def comment_summary(spark: SparkSession, base: str) -> DataFrame:
    """Shares, timeline and top-12 keywords over all scored comments."""
    return SU.summary(_scored(spark, base), TOP_KEYWORDS)


def thread_summary(spark: SparkSession, base: str) -> DataFrame:
    """The analysis summary for each thread."""
    return SU.summary(_scored(spark, base), TOP_KEYWORDS, by=["thread_id"])


def thread_label_timeline(spark: SparkSession, base: str) -> DataFrame:
    """How labels shift along each thread: label counts per timeline segment."""
    return SU.label_timeline(_scored(spark, base))


def model_swap_report(spark: SparkSession, base: str, loader, max_length: int = MAX_MODEL_TOKENS) -> DataFrame:
    """Stored labels against those of a candidate model, before it replaces the old one."""
    return SC.compare_labels(_scored(spark, base), loader, max_length=max_length)


def label_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per non-null label of scored comments."""
    return SU.label_counts(_scored(spark, base))


def approx_sentiment_shares(spark: SparkSession, base: str) -> DataFrame:
    """Label shares from a sample: within 0.01 with probability 0.99."""
    return AP.approx_sentiment_shares(_scored(spark, base), eps=0.01, delta=0.01)


def comment_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Keyword tokens of each scored comment."""
    return KW.comment_tokens(_scored(spark, base))


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every keyword token."""
    return KW.token_counts(_scored(spark, base)).select("token", F.col("n").cast("long"))


def top_keywords(spark: SparkSession, base: str) -> DataFrame:
    """The 12 most frequent keywords, ties to the one seen first."""
    return KW.top_keywords(_scored(spark, base), TOP_KEYWORDS)


def thread_top_keywords(spark: SparkSession, base: str) -> DataFrame:
    """The 12 most frequent keywords of each thread."""
    return KW.top_keywords(_scored(spark, base), TOP_KEYWORDS, by=["thread_id"])


def label_top_keywords(spark: SparkSession, base: str) -> DataFrame:
    """The 12 most frequent keywords among comments of each label."""
    scored = _scored(spark, base).where(F.col("sentiment").isin("Positive", "Negative", "Neutral"))
    return KW.top_keywords(scored, TOP_KEYWORDS, by=["sentiment"])


def approx_top_keywords(spark: SparkSession, base: str) -> DataFrame:
    """About the 100 most frequent keywords, count error at most 0.001 of all tokens."""
    return AP.approx_top_keywords(_scored(spark, base), k=100, eps=0.001)


def repeated_comment_texts(spark: SparkSession, base: str) -> DataFrame:
    """Normalised texts posted under at least two reply ids."""
    raw = _raw(spark, base).withColumn("content", normalize_text(F.col("content")))
    raw = raw.where(F.length("content") > 0)
    agg = raw.groupBy("content").agg(
        F.count_distinct("rpid").alias("n_ids"),
        F.count_distinct("thread_id").alias("n_threads"),
        F.count(F.lit(1)).alias("n_rows"))
    return agg.where(F.col("n_ids") >= 2).select(
        "content", F.col("n_ids").cast("long"), F.col("n_threads").cast("long"), F.col("n_rows").cast("long"))


# DuckDB statements of the comment jobs over views named after the tables;
# tests compare the jobs with them.
_WS_SQL = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)

_TOKENS = f"""
WITH toks AS (
  SELECT thread_id, num, sentiment,
         list_filter(regexp_split_to_array(coalesce(content, ''), '{DELIMITER_PATTERN}'),
                     lambda x: length(x) >= 2) AS t
  FROM scored_comments),
occ AS (SELECT thread_id, num, sentiment, unnest(t) AS token, unnest(range(len(t))) AS pos FROM toks)
"""

TOKEN_COUNTS_SQL = _TOKENS + "SELECT token, CAST(count(*) AS BIGINT) AS n FROM occ GROUP BY token"

COMMENT_TOKENS_SQL = _TOKENS + "SELECT thread_id, num, t AS tokens FROM toks"

TOP_KEYWORDS_SQL = _TOKENS + """
, stats AS (SELECT token, count(*) AS n, min((thread_id, num, pos)) AS first FROM occ GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY n DESC, first) AS INTEGER) AS rank, token, CAST(n AS BIGINT) AS n
FROM stats ORDER BY n DESC, first LIMIT 12
"""

THREAD_TOP_KEYWORDS_SQL = _TOKENS + """
, stats AS (SELECT thread_id, token, count(*) AS n, min((num, pos)) AS first FROM occ GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY thread_id ORDER BY n DESC, first) AS r FROM stats)
SELECT thread_id, CAST(r AS INTEGER) AS rank, token, CAST(n AS BIGINT) AS n FROM ranked WHERE r <= 12
"""

LABEL_TOP_KEYWORDS_SQL = _TOKENS + """
, stats AS (SELECT sentiment, token, count(*) AS n, min((thread_id, num, pos)) AS first FROM occ
            WHERE sentiment IN ('Positive', 'Negative', 'Neutral') GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, first) AS r FROM stats)
SELECT sentiment, CAST(r AS INTEGER) AS rank, token, CAST(n AS BIGINT) AS n FROM ranked WHERE r <= 12
"""

COUNT_COMMENTS_SQL = """
SELECT thread_id, CAST(count(*) AS BIGINT) AS n FROM raw_comments GROUP BY thread_id
UNION ALL SELECT NULL, CAST(count(*) AS BIGINT) FROM raw_comments
"""

THREAD_OVERVIEW_SQL = """
WITH r AS (SELECT thread_id, count(*) AS raw_rows FROM raw_comments GROUP BY ALL),
s AS (SELECT thread_id, count(*) AS n, count_if(sentiment = 'Positive') AS p,
             count_if(sentiment = 'Neutral') AS u, count_if(sentiment = 'Negative') AS g
      FROM scored_comments GROUP BY ALL)
SELECT t.thread_id, t.kind, t.title, t.published_at,
       CAST(coalesce(r.raw_rows, 0) AS BIGINT) AS raw_rows, CAST(coalesce(s.n, 0) AS BIGINT) AS scored_rows,
       coalesce(s.p / s.n, 0.0) AS pos, coalesce(s.u / s.n, 0.0) AS neu, coalesce(s.g / s.n, 0.0) AS neg
FROM threads t LEFT JOIN r USING (thread_id) LEFT JOIN s USING (thread_id)
"""

CLEAN_COMMENT_TEXT_SQL = f"""
SELECT thread_id, num, rpid, c AS content FROM (
  SELECT thread_id, num, rpid, trim(coalesce(content, ''), {_WS_SQL}) AS c FROM raw_comments)
WHERE length(c) > 0
"""

NEUTRALIZE_LABELS_SQL = """
SELECT thread_id, num, content,
       CASE WHEN sentiment_score < 0.94 THEN 'Neutral' ELSE sentiment END AS sentiment, sentiment_score
FROM scored_comments
"""

LABEL_THRESHOLD_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT thread_id, num, sentiment, sentiment_score,
         CASE WHEN sentiment IS NULL OR sentiment NOT IN ('Positive', 'Negative', 'Neutral') THEN 'bad_label'
              WHEN sentiment_score IS NULL OR isnan(sentiment_score) THEN 'no_score'
              WHEN sentiment_score < 0.94 AND sentiment <> 'Neutral' THEN 'should_be_neutral'
              WHEN sentiment_score >= 0.94 AND sentiment = 'Neutral' THEN 'unexpected_neutral' END AS problem
  FROM scored_comments) WHERE problem IS NOT NULL
"""

LABEL_COUNTS_SQL = """
SELECT sentiment, CAST(count(*) AS BIGINT) AS n FROM scored_comments WHERE sentiment IS NOT NULL GROUP BY ALL
"""

REPEATED_COMMENT_TEXTS_SQL = f"""
WITH t AS (SELECT thread_id, rpid, trim(coalesce(content, ''), {_WS_SQL}) AS content FROM raw_comments)
SELECT content, CAST(count(DISTINCT rpid) AS BIGINT) AS n_ids, CAST(count(DISTINCT thread_id) AS BIGINT) AS n_threads,
       CAST(count(*) AS BIGINT) AS n_rows
FROM t WHERE length(content) > 0 GROUP BY content HAVING count(DISTINCT rpid) >= 2
"""

COMMENT_SUMMARY_SQL = _TOKENS + """
, stats AS (SELECT token, count(*) AS n, min((thread_id, num, pos)) AS first FROM occ GROUP BY token),
top AS (SELECT token, row_number() OVER (ORDER BY n DESC, first) AS r FROM stats ORDER BY n DESC, first LIMIT 12),
tally AS (SELECT count(*) AS n, count_if(sentiment = 'Positive') AS p, count_if(sentiment = 'Neutral') AS u,
                 count_if(sentiment = 'Negative') AS g FROM scored_comments)
SELECT coalesce(p / nullif(n, 0), 0.0) AS pos, coalesce(u / nullif(n, 0), 0.0) AS neu,
       coalesce(g / nullif(n, 0), 0.0) AS neg,
       CAST(list_transform(range(least(6, n)), lambda x: greatest(1, n // 6)) AS BIGINT[]) AS timeline,
       coalesce((SELECT list(token ORDER BY r) FROM top), CAST([] AS VARCHAR[])) AS keywords
FROM tally
"""

THREAD_SUMMARY_SQL = _TOKENS + """
, stats AS (SELECT thread_id, token, count(*) AS n, min((num, pos)) AS first FROM occ GROUP BY ALL),
top AS (SELECT thread_id, list(token ORDER BY r) AS keywords FROM (
          SELECT *, row_number() OVER (PARTITION BY thread_id ORDER BY n DESC, first) AS r FROM stats)
        WHERE r <= 12 GROUP BY thread_id),
tally AS (SELECT thread_id, count(*) AS n, count_if(sentiment = 'Positive') AS p,
                 count_if(sentiment = 'Neutral') AS u, count_if(sentiment = 'Negative') AS g
          FROM scored_comments GROUP BY thread_id)
SELECT t.thread_id, p / n AS pos, u / n AS neu, g / n AS neg,
       CAST(list_transform(range(least(6, n)), lambda x: greatest(1, n // 6)) AS BIGINT[]) AS timeline,
       coalesce(k.keywords, CAST([] AS VARCHAR[])) AS keywords
FROM tally t LEFT JOIN top k USING (thread_id)
"""

TOKEN_FIRSTS_SQL = _TOKENS + """
, stats AS (SELECT token, count(*) AS n, min((thread_id, num, pos)) AS first FROM occ GROUP BY token)
SELECT token, CAST(n AS BIGINT) AS n, first[1] AS first_thread_id, first[2] AS first_num,
       CAST(first[3] AS INTEGER) AS first_pos
FROM stats
"""

THREAD_LABEL_TIMELINE_SQL = """
WITH placed AS (
  SELECT thread_id, sentiment, row_number() OVER (PARTITION BY thread_id ORDER BY num) AS r,
         greatest(1, count(*) OVER (PARTITION BY thread_id) // 6) AS size
  FROM scored_comments)
SELECT thread_id, CAST((r - 1) // size + 1 AS INTEGER) AS segment,
       CAST(count_if(sentiment = 'Positive') AS BIGINT) AS positive,
       CAST(count_if(sentiment = 'Neutral') AS BIGINT) AS neutral,
       CAST(count_if(sentiment = 'Negative') AS BIGINT) AS negative, CAST(count(*) AS BIGINT) AS total
FROM placed WHERE (r - 1) // size < 6 GROUP BY thread_id, (r - 1) // size
"""
