"""Single pipeline steps as DataFrame transforms.

The jobs fuse these rules into few expressions (one cleaning predicate, one
decode per page). The steps state the same rules one at a time, for building
a pipeline by hand with ``DataFrame.transform``::

    clean = (archive.transform(drop_missing, ["content", "sentiment", "sentiment_score", "create_time"])
             .transform(cast_score).transform(filter_numeric_scores)
             .transform(filter_score_range).transform(filter_valid_labels))

Every step is a narrow transform unless its docstring names a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.config import (ARCHIVE_TIME_FORMAT, LABELS, MIN_REGION_COMMENTS, TIMELINE_SEGMENTS,
                           UNKNOWN_REGION)
from murmur.functions import payload as P
from murmur.functions.scores import is_valid_label, score_as_float
from murmur.functions.text import MIN_TOKEN_LENGTH
from murmur.operators import archive as A
from murmur.operators import regions as R
from murmur.operators import replies as RP
from murmur.operators.payloads import PAGE_KEYS


def map_fields(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename source columns to the role names the reports use.

    ``mapping`` maps a role (content, sentiment, sentiment_score,
    create_time, ip_location) to the column that holds it. A column that does
    not exist is an error. Other columns stay, unless they carry a role's name.
    """
    unknown = [src for src in mapping.values() if src not in df.columns]
    if unknown:
        raise ValueError(f"no such columns: {unknown}; the table has {df.columns}")
    roles = {src: role for role, src in mapping.items()}
    column = lambda c: F.col("`" + c.replace("`", "``") + "`")
    return df.select(*[column(c).alias(roles.get(c, c)) for c in df.columns if c in roles or c not in mapping])


def filter_ok_payloads(pages: DataFrame) -> DataFrame:
    """Decoded pages whose body is an object with code 0."""
    return pages.where(F.col("status") == P.STATUS_OK)


def explode_replies(pages: DataFrame) -> DataFrame:
    """One row per ``data.replies`` element of decoded pages: ``pos`` (0-based)
    and ``reply``; null or empty replies give no rows."""
    return pages.select(*PAGE_KEYS, "captured_at", F.posexplode("replies").alias("pos", "reply"))


def project_replies(df: DataFrame) -> DataFrame:
    """Take ``rpid`` (decimal text or null) and ``content`` (the message,
    empty text when missing) from the ``reply`` struct."""
    rest = [c for c in df.columns if c != "reply"]
    return df.select(*rest, F.col("reply.rpid").alias("rpid"), F.col("reply.content").alias("content"))


def filter_valid_ids(df: DataFrame, col: str = "rpid") -> DataFrame:
    """Drop replies whose id is null, empty or zero."""
    return df.where(P.valid_rpid(F.col(col)))


def drop_blank_text(df: DataFrame, col: str = "content") -> DataFrame:
    """Drop rows whose (already normalised) text is empty; numbers keep their gaps."""
    return df.where(F.length(col) > 0)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``; empty text is present."""
    return df.dropna(subset=list(cols))


def cast_score(df: DataFrame, col: str = "sentiment_score") -> DataFrame:
    """Read the score text as a 32-bit float; unreadable text becomes null."""
    return df.withColumn(col, score_as_float(F.col(col)))


def filter_numeric_scores(df: DataFrame, col: str = "sentiment_score") -> DataFrame:
    """Keep scores that are neither null nor NaN."""
    return df.where(F.col(col).isNotNull() & ~F.isnan(F.col(col)))


def filter_score_range(df: DataFrame, lo: float = 0.0, hi: float = 1.0,
                       col: str = "sentiment_score") -> DataFrame:
    """Keep scores in the closed range [lo, hi]; NaN and null fail."""
    s = F.col(col)
    return df.where(F.coalesce(s.between(lo, hi) & ~F.isnan(s), F.lit(False)))


def filter_valid_labels(df: DataFrame, labels: Sequence[str] = LABELS, col: str = "sentiment") -> DataFrame:
    """Keep labels that equal one of ``labels`` exactly (no trimming or case folding)."""
    return df.where(is_valid_label(F.col(col), labels))


def filter_known_regions(df: DataFrame, unknown: str = UNKNOWN_REGION, col: str = "ip_location") -> DataFrame:
    """Drop the unknown-region marker (and null regions)."""
    return df.where(F.coalesce(F.col(col) != unknown, F.lit(False)))


def comment_length(df: DataFrame, col: str = "content") -> DataFrame:
    """Add ``comment_length``: code points of the untrimmed text."""
    return df.withColumn("comment_length", F.length(col).cast("int"))


def comment_date(df: DataFrame, fmt: str = ARCHIVE_TIME_FORMAT, col: str = "create_time") -> DataFrame:
    """Add ``comment_date`` for time text of exactly ``fmt``; no row is dropped."""
    return df.withColumn("comment_date", A.comment_date(F.col(col), fmt))


def filter_short_tokens(df: DataFrame, min_len: int = MIN_TOKEN_LENGTH, col: str = "tokens") -> DataFrame:
    """Keep tokens of at least ``min_len`` code points in the token array."""
    return df.withColumn(col, F.filter(col, lambda t: F.length(t) >= min_len))


def count_records(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Records (not lines) per group, or in the whole table: column ``n``.

    Grouped counts are summed map-side before the shuffle.
    """
    n = F.count(F.lit(1)).alias("n")
    return df.groupBy(*by).agg(n) if by else df.agg(n)


def join_eligible_regions(clean: DataFrame, min_comments: int = MIN_REGION_COMMENTS) -> DataFrame:
    """Clean rows of regions with at least ``min_comments`` rows, with
    ``comment_total``; the per-region count table is joined back (broadcast
    by adaptive execution when it measures small)."""
    return R.eligible_region_rows(clean, min_comments)


def number_comments(firsts: DataFrame) -> DataFrame:
    """Add ``num`` 1, 2, 3 per thread in (page_seq, pos) order, scanned in
    blocks so that one thread never sits in one task."""
    return RP.number_replies(firsts)


def position_timeline(df: DataFrame, segments: int = TIMELINE_SEGMENTS, by: Sequence[str] = ()) -> DataFrame:
    """Sizes of the first ``segments`` slices of ``max(1, n div segments)``
    rows: columns ``segment`` (1-based) and ``n``; nothing for an empty group.
    Only the row count is needed, so rows are counted and never ordered."""
    counts = count_records(df, by).where(F.col("n") > 0)
    size = F.greatest(F.lit(1).cast("long"), F.floor(F.col("n") / F.lit(segments)).cast("long"))
    slices = F.array_repeat(size, F.least(F.lit(segments).cast("long"), F.col("n")).cast("int"))
    return counts.select(*by, F.posexplode(slices).alias("segment", "size")).select(
        *by, (F.col("segment") + 1).cast("int").alias("segment"), F.col("size").alias("n"))
