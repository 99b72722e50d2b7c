"""Keyword tokens, their counts and the most frequent ones.

A token's first occurrence is its position in the order (thread_id, num,
token position); it breaks ties between equally frequent tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.config import STACK_ORDER, TOP_KEYWORDS
from murmur.functions.text import tokenize
from murmur.operators.sequence import top_k_per_group


def comment_tokens(comments: DataFrame, text_col: str = "content") -> DataFrame:
    """One row per comment with its token list in text order."""
    return comments.select("thread_id", "num", tokenize(F.col(text_col)).alias("tokens"))


def token_occurrences(comments: DataFrame, text_col: str = "content", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence: thread_id, num, pos, token (+ ``keep``)."""
    return comments.select(
        *keep, "thread_id", "num",
        F.posexplode(tokenize(F.col(text_col))).alias("pos", "token"))


def token_counts(comments: DataFrame, text_col: str = "content") -> DataFrame:
    """Occurrences per distinct token, summed with map-side partial counts."""
    return token_occurrences(comments, text_col).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def token_stats(comments: DataFrame, text_col: str = "content", by: Sequence[str] = ()) -> DataFrame:
    """Per (by, token): n and the first occurrence (thread_id, num, pos), without the columns in ``by``."""
    occ = token_occurrences(comments, text_col, keep=[c for c in by if c not in ("thread_id", "num")])
    return occ.groupBy(*by, "token").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct(*[c for c in ("thread_id", "num", "pos") if c not in by])).alias("first"))


def top_keywords(comments: DataFrame, k: int = TOP_KEYWORDS, text_col: str = "content",
                 by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` most frequent tokens (per group), ranked 1..k.

    Ties go to the token that occurs first. The whole-table ranking is a
    distributed top-k; per-group rankings are salted, so a large group is
    ranked in parallel parts.
    """
    by = list(by)
    stats = token_stats(comments, text_col, by)
    order = [F.col("n").desc(), F.col("first").asc()]
    if not by:
        top = stats.orderBy(*order).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    else:
        ranked = top_k_per_group(stats, by, order, k, salt_col="token")
    return ranked.select(*by, F.col("rank").cast("int").alias("rank"), "token",
                         F.col("n").cast("long").alias("n"))


def compare_keyword_moods(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Rows per label that hold a keyword, for keywords that occur in both tables of ``content`` and ``sentiment``.

    A row counts once for each of its different keywords. Both tables go through one
    aggregation, which sums inside each task first.
    """
    words = lambda rows, source: rows.select(
        F.lit(source).alias("source"), "sentiment", F.explode(F.array_distinct(tokenize(F.col("content")))).alias("keyword"))
    counts = [F.count_if((F.col("source") == source) & (F.col("sentiment") == label)).alias(f"{source}_{label.lower()}")
              for source in ("live", "archive") for label in STACK_ORDER]
    used = [F.col(f"{source}_positive") + F.col(f"{source}_neutral") + F.col(f"{source}_negative") > 0 for source in ("live", "archive")]
    return words(live, "live").union(words(archive, "archive")).groupBy("keyword").agg(*counts).where(used[0] & used[1])
