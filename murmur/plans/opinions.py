"""Jobs that compare opinions across threads, topics and platforms, and train an own model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.scores import is_valid_label
from murmur.functions.text import DELIMITER_PATTERN
from murmur.operators import archive as A
from murmur.operators import keywords as KW
from murmur.operators import privacy, stance, topics, training
from murmur.plans.store import persist, save_table
from murmur.session import new_folder
from murmur.sources.tables import read_table


def stance_report(spark: SparkSession, base: str, loader: Callable[[], Callable]) -> DataFrame:
    """Write all scored comments with their stance, and count stances against sentiments per thread.

    A thread is contested where both support and oppose have many rows. ``loader``
    loads the caller's stance model.
    """
    judged = stance.score_stance(read_table(spark, base, "scored_comments"), read_table(spark, base, "threads"), loader)
    return stance.stance_report(persist(spark, judged, "stances"))


def compare_platforms(spark: SparkSession, base: str) -> DataFrame:
    """How live comments and the archive of another platform feel about each keyword that both use."""
    live = read_table(spark, base, "scored_comments").where(is_valid_label(F.col("sentiment")))
    return KW.compare_keyword_moods(live, A.clean_archive(read_table(spark, base, "scored_archive")))


def sentiment_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of at least five comments of a thread that are all positive or all negative."""
    return A.sentiment_clusters(read_table(spark, base, "scored_archive"))


def group_topics(spark: SparkSession, base: str, report: str | None = None) -> DataFrame:
    """The topic of every scored comment with a keyword.

    Also writes a table of the topics, with their keywords and label counts, to ``report``, by default a new folder.
    """
    members = persist(spark, topics.group_topics(read_table(spark, base, "scored_comments")), "topic-members")
    save_table(topics.describe_topics(members), report or new_folder(spark, "topics"))
    return members.select("thread_id", "num", "topic")


def train_sentiment_model(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Train keyword weights on the labelled archive and write them to ``path``, by default a new folder.

    ``training.keyword_model(path)`` is the model's loader for ``score_comments``.
    """
    path = save_table(training.train_keyword_weights(read_table(spark, base, "scored_archive")), path or new_folder(spark, "sentiment-model"))
    return spark.read.schema("keyword string, weight double").parquet(path)


def anonymize_comments(spark: SparkSession, base: str, secret: bytes) -> DataFrame:
    """Write the comments of saved pages without ids and user names."""
    return persist(spark, privacy.anonymize_comments(read_table(spark, base, "captures"), secret), "published-comments")


# DuckDB statements of the jobs over views named after the tables; tests compare the jobs with them.
_WORDS = f"list_filter(regexp_split_to_array(content, '{DELIMITER_PATTERN}'), lambda x: length(x) >= 2)"
_CLEAN = """content IS NOT NULL AND create_time IS NOT NULL AND TRY_CAST(sentiment_score AS FLOAT) BETWEEN 0 AND 1"""

COMPARE_PLATFORMS_SQL = f"""
WITH rows AS (
  SELECT 'live' AS source, sentiment, content FROM scored_comments WHERE sentiment IN ('Positive', 'Negative', 'Neutral')
  UNION ALL
  SELECT 'archive', sentiment, content FROM scored_archive WHERE {_CLEAN} AND sentiment IN ('Positive', 'Negative', 'Neutral')),
words AS (SELECT source, sentiment, unnest(list_distinct({_WORDS})) AS keyword FROM rows)
SELECT keyword,
       count_if(source = 'live' AND sentiment = 'Positive')::BIGINT AS live_positive,
       count_if(source = 'live' AND sentiment = 'Neutral')::BIGINT AS live_neutral,
       count_if(source = 'live' AND sentiment = 'Negative')::BIGINT AS live_negative,
       count_if(source = 'archive' AND sentiment = 'Positive')::BIGINT AS archive_positive,
       count_if(source = 'archive' AND sentiment = 'Neutral')::BIGINT AS archive_neutral,
       count_if(source = 'archive' AND sentiment = 'Negative')::BIGINT AS archive_negative
FROM words GROUP BY keyword HAVING count(DISTINCT source) = 2
"""

SENTIMENT_CLUSTERS_SQL = f"""
WITH seconds AS (
  SELECT thread_id, create_time, count(*) AS n, min(sentiment) AS low, max(sentiment) AS high FROM scored_archive
  WHERE {_CLEAN} AND sentiment IN ('Positive', 'Negative')
    AND regexp_full_match(create_time, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
    AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  GROUP BY ALL),
moods AS (SELECT *, CASE WHEN low = high THEN low END AS mood FROM seconds),
turns AS (SELECT *, mood IS DISTINCT FROM lag(mood) OVER w AS turned FROM moods WINDOW w AS (PARTITION BY thread_id ORDER BY create_time)),
runs AS (SELECT *, count_if(turned) OVER (PARTITION BY thread_id ORDER BY create_time) AS run FROM turns)
SELECT thread_id, min(create_time) AS started_at, max(create_time) AS ended_at, mood AS sentiment, CAST(sum(n) AS BIGINT) AS n
FROM runs WHERE mood IS NOT NULL GROUP BY thread_id, run, mood HAVING sum(n) >= 5
"""
