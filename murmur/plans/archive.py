"""Jobs over the scored archive: profile, cleaning and label reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators import archive as A
from murmur.operators import regions as R
from murmur.operators.steps import map_fields
from murmur.functions.text import WHITESPACE
from murmur.plans.store import persist
from murmur.sources.tables import read_table

_LOG = logging.getLogger(__name__)


def _archive(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "scored_archive")


def missing_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing values of the five core fields before cleaning."""
    return A.missing_profile(_archive(spark, base))


def cleaning_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Rows left after each cleaning step of the distribution report."""
    return A.cleaning_funnel(_archive(spark, base))


def clean_archive(spark: SparkSession, base: str) -> DataFrame:
    """Write the cleaned, typed archive with comment length and date."""
    return persist(spark, A.clean_archive(_archive(spark, base)), "clean_archive")


def sentiment_report(spark: SparkSession, base: str) -> DataFrame:
    """Count and percentage of Positive, Negative and Neutral clean rows."""
    return A.sentiment_distribution(A.clean_archive(_archive(spark, base)))


def thread_sentiment_report(spark: SparkSession, base: str) -> DataFrame:
    """The label distribution per thread, for every thread of the archive."""
    archive = _archive(spark, base)
    return A.sentiment_distribution(A.clean_archive(archive), by=["thread_id"],
                                    all_groups=archive.select("thread_id"))


def daily_sentiment_counts(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows per comment date and label."""
    return A.daily_sentiment_counts(A.clean_archive(_archive(spark, base)))


def thread_daily_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows per thread, comment date and label: how each thread's mood
    moves from day to day."""
    return A.daily_sentiment_counts(A.clean_archive(_archive(spark, base)), by=["thread_id"])


def thread_turning_points(spark: SparkSession, base: str) -> DataFrame:
    """Days on which a thread's mood turns from mainly positive to mainly negative or back."""
    return A.turning_points(A.clean_archive(_archive(spark, base)))


def mapped_archive_reports(archive: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """The distribution and the regional report of an archive whose columns carry other names.

    ``mapping`` names the columns that hold text, sentiment, score, time and
    region; a column that does not exist is an error. Missing values of these
    columns are logged first, one line for each. The row of report
    ``distribution`` has no region.
    """
    roles = dict(zip(("text", "sentiment", "score", "time", "region"), A.CORE_FIELDS))
    mapped = map_fields(archive, {roles[role]: column for role, column in mapping.items()}).select(*A.CORE_FIELDS)
    for row in A.missing_profile(mapped).collect():
        _LOG.warning("%s: %d present, %d missing (%.2f%%)", *row)
    whole = R.label_columns(A.clean_archive(mapped.withColumn("thread_id", F.lit(None).cast("string"))))
    regional = R.region_report(mapped).withColumnRenamed("ip_location", "region")
    columns = ["report", "region", "positive", "neutral", "negative", "total"]
    return (whole.withColumns({"report": F.lit("distribution"), "region": F.lit(None).cast("string")}).select(columns)
            .unionByName(regional.withColumn("report", F.lit("region")).select(columns)))


def archive_label_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row count of every stored label text, dirty and null ones included."""
    return A.raw_label_counts(_archive(spark, base))


def comment_length_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Comment length statistics per label over the cleaned archive."""
    return A.comment_length_by_label(A.clean_archive(_archive(spark, base)))


# DuckDB statements of the archive jobs over a view named scored_archive;
# tests compare the jobs with them.
_WHITESPACE_SQL = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)

_DIST_CLEAN = """
WITH clean AS (
  SELECT thread_id, content, sentiment, TRY_CAST(sentiment_score AS FLOAT) AS sentiment_score,
         create_time, ip_location
  FROM scored_archive
  WHERE content IS NOT NULL AND sentiment IS NOT NULL AND sentiment_score IS NOT NULL
    AND create_time IS NOT NULL
    AND TRY_CAST(sentiment_score AS FLOAT) BETWEEN 0 AND 1
    AND sentiment IN ('Positive', 'Negative', 'Neutral')),
typed AS (
  SELECT *, CAST(length(content) AS INTEGER) AS comment_length,
         CASE WHEN regexp_full_match(create_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              THEN CAST(try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS DATE) END AS comment_date
  FROM clean)
"""

CLEAN_ARCHIVE_SQL = _DIST_CLEAN + "SELECT * FROM typed"

SENTIMENT_REPORT_SQL = _DIST_CLEAN + """
, labels AS (SELECT * FROM (VALUES (1, 'Positive'), (2, 'Negative'), (3, 'Neutral')) t(ord, sentiment)),
counts AS (SELECT sentiment, count(*) AS n FROM typed GROUP BY sentiment)
SELECT l.ord, l.sentiment, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       coalesce(100.0 * coalesce(c.n, 0) / nullif((SELECT count(*) FROM typed), 0), 0.0) AS pct
FROM labels l LEFT JOIN counts c USING (sentiment)
"""

THREAD_SENTIMENT_REPORT_SQL = _DIST_CLEAN + """
, labels AS (SELECT * FROM (VALUES (1, 'Positive'), (2, 'Negative'), (3, 'Neutral')) t(ord, sentiment)),
threads AS (SELECT DISTINCT thread_id FROM scored_archive),
counts AS (SELECT thread_id, sentiment, count(*) AS n FROM typed GROUP BY ALL),
totals AS (SELECT thread_id, count(*) AS t FROM typed GROUP BY ALL)
SELECT th.thread_id, l.ord, l.sentiment, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       coalesce(100.0 * coalesce(c.n, 0) / nullif(tt.t, 0), 0.0) AS pct
FROM threads th CROSS JOIN labels l
LEFT JOIN counts c ON c.thread_id = th.thread_id AND c.sentiment = l.sentiment
LEFT JOIN totals tt ON tt.thread_id = th.thread_id
"""

DAILY_SENTIMENT_COUNTS_SQL = _DIST_CLEAN + """
SELECT comment_date, sentiment, CAST(count(*) AS BIGINT) AS n FROM typed
WHERE comment_date IS NOT NULL GROUP BY ALL
"""

THREAD_DAILY_SENTIMENT_SQL = _DIST_CLEAN + """
SELECT thread_id, comment_date, sentiment, CAST(count(*) AS BIGINT) AS n FROM typed
WHERE comment_date IS NOT NULL GROUP BY ALL
"""

COMMENT_LENGTH_BY_LABEL_SQL = _DIST_CLEAN + """
SELECT sentiment, CAST(count(*) AS BIGINT) AS n, min(comment_length) AS min_length,
       max(comment_length) AS max_length, avg(comment_length) AS avg_length
FROM typed GROUP BY sentiment
"""

ARCHIVE_LABEL_COUNTS_SQL = """
SELECT sentiment, CAST(count(*) AS BIGINT) AS n,
       coalesce(sentiment IN ('Positive', 'Negative', 'Neutral'), false) AS valid
FROM scored_archive GROUP BY sentiment
"""

CLEANING_FUNNEL_SQL = """
WITH s AS (SELECT *, TRY_CAST(sentiment_score AS FLOAT) AS f FROM scored_archive),
flags AS (
  SELECT content IS NOT NULL AND sentiment IS NOT NULL AND sentiment_score IS NOT NULL
           AND create_time IS NOT NULL AS a,
         coalesce(f IS NOT NULL AND NOT isnan(f), false) AS b,
         coalesce(f BETWEEN 0 AND 1, false) AS c,
         coalesce(sentiment IN ('Positive', 'Negative', 'Neutral'), false) AS d
  FROM s)
SELECT * FROM (
  SELECT 1 AS step, 'raw' AS stage, CAST(count(*) AS BIGINT) AS n FROM flags
  UNION ALL SELECT 2, 'required_fields', CAST(count_if(a) AS BIGINT) FROM flags
  UNION ALL SELECT 3, 'numeric_score', CAST(count_if(a AND b) AS BIGINT) FROM flags
  UNION ALL SELECT 4, 'score_range', CAST(count_if(a AND b AND c) AS BIGINT) FROM flags
  UNION ALL SELECT 5, 'valid_label', CAST(count_if(a AND b AND c AND d) AS BIGINT) FROM flags
  UNION ALL SELECT 6, 'derived', CAST(count_if(a AND b AND c AND d) AS BIGINT) FROM flags)
"""

MISSING_PROFILE_SQL = f"""
WITH t AS (SELECT count(*) AS rows,
  count_if(content IS NULL OR lower(trim(content, {_WHITESPACE_SQL})) = 'nan') AS m1,
  count_if(sentiment IS NULL OR lower(trim(sentiment, {_WHITESPACE_SQL})) = 'nan') AS m2,
  count_if(sentiment_score IS NULL OR lower(trim(sentiment_score, {_WHITESPACE_SQL})) = 'nan') AS m3,
  count_if(create_time IS NULL OR lower(trim(create_time, {_WHITESPACE_SQL})) = 'nan') AS m4,
  count_if(ip_location IS NULL OR lower(trim(ip_location, {_WHITESPACE_SQL})) = 'nan') AS m5
  FROM scored_archive)
SELECT field, CAST(rows - m AS BIGINT) AS present, CAST(m AS BIGINT) AS missing,
       coalesce(100.0 * m / nullif(rows, 0), 0.0) AS missing_pct
FROM (SELECT 'content' AS field, m1 AS m, rows FROM t UNION ALL SELECT 'sentiment', m2, rows FROM t
      UNION ALL SELECT 'sentiment_score', m3, rows FROM t UNION ALL SELECT 'create_time', m4, rows FROM t
      UNION ALL SELECT 'ip_location', m5, rows FROM t)
"""

THREAD_TURNING_POINTS_SQL = _DIST_CLEAN + """
, days AS (
  SELECT thread_id, comment_date,
         CAST(count_if(sentiment = 'Positive') - count_if(sentiment = 'Negative') AS BIGINT) AS balance
  FROM typed WHERE comment_date IS NOT NULL GROUP BY ALL),
turns AS (
  SELECT *, lag(comment_date) OVER w AS previous_date, lag(balance) OVER w AS previous_balance
  FROM days WHERE balance <> 0 WINDOW w AS (PARTITION BY thread_id ORDER BY comment_date))
SELECT * FROM turns WHERE sign(balance) <> sign(previous_balance)
"""
