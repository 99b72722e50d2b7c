"""The analysis summary: label shares, positional timeline and keywords."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.config import TIMELINE_SEGMENTS, TOP_KEYWORDS
from murmur.operators.keywords import top_keywords
from murmur.operators.sequence import row_positions

SHARE_LABELS = (("pos", "Positive"), ("neu", "Neutral"), ("neg", "Negative"))


def label_counts(scored: DataFrame) -> DataFrame:
    """Rows per non-null label that occurs, compared exactly."""
    return (scored.where(F.col("sentiment").isNotNull())
            .groupBy("sentiment").agg(F.count(F.lit(1)).alias("n")))


def share_columns(n: Column, counts: dict[str, Column]) -> list[Column]:
    return [F.coalesce(F.try_divide(counts[name].cast("double"), n.cast("double")), F.lit(0.0)).alias(name)
            for name, _ in SHARE_LABELS]


def label_tallies(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n rows and the count of each exact label, per group."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.count_if(F.col("sentiment") == lab).alias(f"c_{name}") for name, lab in SHARE_LABELS]
    return scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)


def sentiment_shares(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fractions of all rows labelled Positive, Neutral and Negative.

    Null and other labels stay in the denominator; empty input gives zeros.
    """
    t = label_tallies(scored, by)
    return t.select(*by, *share_columns(F.col("n"), {name: F.col(f"c_{name}") for name, _ in SHARE_LABELS}))


def timeline(n: Column, segments: int = TIMELINE_SEGMENTS) -> Column:
    """``min(segments, n)`` copies of ``max(1, n div segments)``; empty for 0."""
    size = F.greatest(F.lit(1).cast("long"), F.floor(n.cast("long") / F.lit(segments)).cast("long"))
    count = F.least(F.lit(segments).cast("long"), n.cast("long")).cast("int")
    return F.array_repeat(size.cast("long"), count).cast("array<bigint>")


def label_timeline(scored: DataFrame, segments: int = TIMELINE_SEGMENTS) -> DataFrame:
    """Label counts of each thread's timeline segments, in order of ``num``.

    Segments are those of ``timeline``: up to ``segments`` runs of
    ``max(1, n div segments)`` rows; rows left over after them are not counted.
    ``total`` also counts rows without one of the three labels.
    """
    placed = row_positions(scored.select("thread_id", "num", "sentiment"), ["thread_id"], "num")
    size = F.greatest(F.lit(1), F.floor(F.col("n") / F.lit(segments)))
    segment = (F.floor((F.col("position") - 1) / size) + 1).cast("int")
    counts = [F.count_if(F.col("sentiment") == label).cast("long").alias(label.lower())
              for _, label in SHARE_LABELS]
    return (placed.withColumn("segment", segment).where(F.col("segment") <= segments)
            .groupBy("thread_id", "segment")
            .agg(*counts, F.count(F.lit(1)).cast("long").alias("total"))
            .select("thread_id", "segment", "positive", "neutral", "negative", "total"))


def summary(scored: DataFrame, k: int = TOP_KEYWORDS, by: Sequence[str] = (),
            text_col: str = "content") -> DataFrame:
    """Shares, timeline and top-``k`` keywords, one row per group.

    Label counts and keyword ranks are computed separately and folded into
    one row per group; with no grouping the fold is a single aggregation over
    at most ``k + 1`` rows.
    """
    by = list(by)
    tallies = label_tallies(scored, by)
    kws = top_keywords(scored, k, text_col, by)
    counts = {name: F.col(f"c_{name}") for name, _ in SHARE_LABELS}
    if not by:
        lab = tallies.select(F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("token"),
                             "n", *counts.values())
        kw = kws.select("rank", "token", F.lit(None).cast("long").alias("n"),
                        *[F.lit(None).cast("long").alias(f"c_{name}") for name, _ in SHARE_LABELS])
        both = lab.unionByName(kw)
        folded = both.agg(
            F.max("n").alias("n"),
            *[F.max(f"c_{name}").alias(f"c_{name}") for name, _ in SHARE_LABELS],
            F.sort_array(F.collect_list(F.when(F.col("rank").isNotNull(), F.struct("rank", "token"))))
            .alias("kw"))
    else:
        kw = kws.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("rank", "token"))).alias("kw"))
        folded = tallies.join(kw, by, "left")
    keywords = F.coalesce(F.transform(F.col("kw"), lambda s: s["token"]), F.array().cast("array<string>"))
    return folded.select(
        *by, *share_columns(F.col("n"), counts),
        timeline(F.col("n")).alias("timeline"),
        keywords.alias("keywords"))


def analysis_summary(scored: DataFrame, k: int = TOP_KEYWORDS, by: Sequence[str] = ()) -> DataFrame:
    """Label shares, positional timeline and top-``k`` keywords of scored
    comments, one row (per group of ``by``)."""
    return summary(scored, k, by)
