"""Regional sentiment jobs over the scored archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.config import MIN_REGION_COMMENTS, TOP_REGIONS, UNKNOWN_REGION
from murmur.operators import archive as A
from murmur.operators import regions as R
from murmur.sources.tables import read_table


def _clean(spark: SparkSession, base: str) -> DataFrame:
    return R.region_clean_rows(read_table(spark, base, "scored_archive"), UNKNOWN_REGION)


def region_report(spark: SparkSession, base: str) -> DataFrame:
    """Sentiment split of the 15 largest regions with at least 50 clean comments."""
    return R.region_report(read_table(spark, base, "scored_archive"),
                           MIN_REGION_COMMENTS, TOP_REGIONS, UNKNOWN_REGION)


def region_daily_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows of the regional report per region, comment date and label;
    rows whose time is not an exact timestamp text are left out."""
    clean = _clean(spark, base).withColumn("comment_date", A.comment_date(F.col("create_time")))
    return A.daily_sentiment_counts(clean, by=["ip_location"])


def region_cleaning_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Rows left after each cleaning step of the regional report."""
    return A.region_cleaning_funnel(read_table(spark, base, "scored_archive"), UNKNOWN_REGION)


def eligible_regions(spark: SparkSession, base: str) -> DataFrame:
    """Regions with at least 50 clean comments, with their size."""
    return R.eligible_regions(_clean(spark, base), MIN_REGION_COMMENTS)


def region_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Number of eligible regions and their clean rows."""
    return R.region_coverage(R.eligible_regions(_clean(spark, base), MIN_REGION_COMMENTS))


def eligible_region_rows(spark: SparkSession, base: str) -> DataFrame:
    """Clean rows of eligible regions, each with its region's size."""
    rows = R.eligible_region_rows(_clean(spark, base), MIN_REGION_COMMENTS)
    return rows.select("thread_id", "content", "sentiment", "sentiment_score", "ip_location", "comment_total")


def region_sentiment_counts(spark: SparkSession, base: str) -> DataFrame:
    """Clean counts per (region, label) pair."""
    return R.region_sentiment_counts(_clean(spark, base))


def region_sentiment_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Region by label matrix with totals, every region."""
    return R.region_sentiment_pivot(_clean(spark, base))


def region_stack_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Stacked-bar spans of the regional report."""
    return R.region_stack_offsets(region_report(spark, base))


def thread_region_report(spark: SparkSession, base: str) -> DataFrame:
    """The regional report computed separately for each thread."""
    return R.region_report(read_table(spark, base, "scored_archive"),
                           MIN_REGION_COMMENTS, TOP_REGIONS, UNKNOWN_REGION, by=["thread_id"])


# DuckDB statements of the regional jobs over a view named scored_archive;
# tests compare the jobs with them.
_REGION_CLEAN = """
WITH clean AS (
  SELECT thread_id, content, sentiment, TRY_CAST(sentiment_score AS FLOAT) AS sentiment_score, ip_location
  FROM scored_archive
  WHERE content IS NOT NULL AND sentiment IS NOT NULL AND sentiment_score IS NOT NULL
    AND ip_location IS NOT NULL
    AND TRY_CAST(sentiment_score AS FLOAT) BETWEEN 0 AND 1
    AND sentiment IN ('Positive', 'Negative', 'Neutral')
    AND ip_location <> '未知'),
piv AS (
  SELECT ip_location,
         CAST(count_if(sentiment = 'Positive') AS BIGINT) AS positive,
         CAST(count_if(sentiment = 'Neutral') AS BIGINT) AS neutral,
         CAST(count_if(sentiment = 'Negative') AS BIGINT) AS negative,
         CAST(count(*) AS BIGINT) AS total
  FROM clean GROUP BY ip_location)
"""

REGION_DAILY_SENTIMENT_SQL = """
WITH clean AS (
  SELECT ip_location, sentiment, create_time FROM scored_archive
  WHERE content IS NOT NULL AND sentiment IS NOT NULL AND sentiment_score IS NOT NULL
    AND ip_location IS NOT NULL
    AND TRY_CAST(sentiment_score AS FLOAT) BETWEEN 0 AND 1
    AND sentiment IN ('Positive', 'Negative', 'Neutral')
    AND ip_location <> '未知'),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(create_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                 THEN CAST(try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS DATE) END AS comment_date
  FROM clean)
SELECT ip_location, comment_date, sentiment, CAST(count(*) AS BIGINT) AS n FROM dated
WHERE comment_date IS NOT NULL GROUP BY ALL
"""

REGION_REPORT_SQL = _REGION_CLEAN + """
SELECT ip_location, positive, neutral, negative, total FROM piv
WHERE total >= 50 ORDER BY total DESC, ip_location LIMIT 15
"""

REGION_SENTIMENT_PIVOT_SQL = _REGION_CLEAN + "SELECT * FROM piv"

REGION_SENTIMENT_COUNTS_SQL = _REGION_CLEAN + """
SELECT ip_location, sentiment, CAST(count(*) AS BIGINT) AS comment_count FROM clean GROUP BY ALL
"""

ELIGIBLE_REGIONS_SQL = _REGION_CLEAN + """
SELECT ip_location, total AS comment_total FROM piv WHERE total >= 50
"""

REGION_COVERAGE_SQL = _REGION_CLEAN + """
SELECT CAST(count(*) AS BIGINT) AS n_regions, CAST(coalesce(sum(total), 0) AS BIGINT) AS n_rows
FROM piv WHERE total >= 50
"""

ELIGIBLE_REGION_ROWS_SQL = _REGION_CLEAN + """
SELECT c.thread_id, c.content, c.sentiment, c.sentiment_score, c.ip_location, p.total AS comment_total
FROM clean c JOIN piv p USING (ip_location) WHERE p.total >= 50
"""

REGION_STACK_OFFSETS_SQL = _REGION_CLEAN + """
, top AS (SELECT * FROM piv WHERE total >= 50 ORDER BY total DESC, ip_location LIMIT 15)
SELECT ip_location, 'Positive' AS sentiment, 1 AS ord, positive AS n, CAST(0 AS BIGINT) AS bottom,
       positive AS top FROM top
UNION ALL
SELECT ip_location, 'Neutral', 2, neutral, positive, positive + neutral FROM top
UNION ALL
SELECT ip_location, 'Negative', 3, negative, positive + neutral, total FROM top
"""

THREAD_REGION_REPORT_SQL = """
WITH clean AS (
  SELECT thread_id, sentiment, ip_location FROM scored_archive
  WHERE content IS NOT NULL AND sentiment IS NOT NULL AND sentiment_score IS NOT NULL
    AND ip_location IS NOT NULL
    AND TRY_CAST(sentiment_score AS FLOAT) BETWEEN 0 AND 1
    AND sentiment IN ('Positive', 'Negative', 'Neutral')
    AND ip_location <> '未知'),
piv AS (
  SELECT thread_id, ip_location,
         CAST(count_if(sentiment = 'Positive') AS BIGINT) AS positive,
         CAST(count_if(sentiment = 'Neutral') AS BIGINT) AS neutral,
         CAST(count_if(sentiment = 'Negative') AS BIGINT) AS negative,
         CAST(count(*) AS BIGINT) AS total
  FROM clean GROUP BY thread_id, ip_location)
SELECT thread_id, ip_location, positive, neutral, negative, total FROM (
  SELECT *, row_number() OVER (PARTITION BY thread_id ORDER BY total DESC, ip_location) AS r
  FROM piv WHERE total >= 50) WHERE r <= 15
"""

REGION_CLEANING_FUNNEL_SQL = """
WITH s AS (SELECT *, TRY_CAST(sentiment_score AS FLOAT) AS f FROM scored_archive),
flags AS (
  SELECT content IS NOT NULL AND sentiment IS NOT NULL AND sentiment_score IS NOT NULL
           AND ip_location IS NOT NULL AS a,
         coalesce(f BETWEEN 0 AND 1, false) AS b,
         coalesce(sentiment IN ('Positive', 'Negative', 'Neutral'), false) AS c,
         coalesce(ip_location <> '未知', false) AS d
  FROM s)
SELECT * FROM (
  SELECT 1 AS step, 'raw' AS stage, CAST(count(*) AS BIGINT) AS n FROM flags
  UNION ALL SELECT 2, 'required_fields', CAST(count_if(a) AS BIGINT) FROM flags
  UNION ALL SELECT 3, 'score_range', CAST(count_if(a AND b) AS BIGINT) FROM flags
  UNION ALL SELECT 4, 'valid_label', CAST(count_if(a AND b AND c) AS BIGINT) FROM flags
  UNION ALL SELECT 5, 'known_region', CAST(count_if(a AND b AND c AND d) AS BIGINT) FROM flags)
"""
