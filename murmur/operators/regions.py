"""Regional sentiment report over the cleaned archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.config import MIN_REGION_COMMENTS, STACK_ORDER, TOP_REGIONS, UNKNOWN_REGION
from murmur.operators.archive import clean_condition, with_score
from murmur.operators.sequence import top_k_per_group

PIVOT_LABELS = (("positive", "Positive"), ("neutral", "Neutral"), ("negative", "Negative"))


def region_clean_rows(archive: DataFrame, unknown: str = UNKNOWN_REGION) -> DataFrame:
    """Clean rows of the regional report with the score as a 32-bit float.

    Text, label, score and region must be present, the score in [0, 1], the
    label exact, and the region not the unknown marker. create_time is not
    checked. Regions are compared as exact text.
    """
    cond = clean_condition("ip_location") & (F.col("ip_location") != unknown)
    return (with_score(archive).where(cond)
            .withColumn("sentiment_score", F.col("score_f")).drop("score_f"))


def region_sentiment_counts(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Row count per (region, label) pair that occurs."""
    return clean.groupBy(*by, "ip_location", "sentiment").agg(F.count(F.lit(1)).alias("comment_count"))


def region_sentiment_pivot(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Region by label counts and total, all three label columns always present.

    Conditional counts in one hash aggregation; map-side partial
    aggregation keeps a large region from loading one task.
    """
    return label_columns(clean, [*by, "ip_location"])


def label_columns(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Clean rows per label, one column each, and their total; one row even for an empty table without groups."""
    aggs = [F.count_if(F.col("sentiment") == lab).cast("long").alias(name) for name, lab in PIVOT_LABELS]
    return clean.groupBy(*by).agg(*aggs).withColumn("total", (F.col("positive") + F.col("neutral") + F.col("negative")).cast("long"))


def eligible_regions(clean: DataFrame, min_comments: int = MIN_REGION_COMMENTS) -> DataFrame:
    """Regions with at least ``min_comments`` clean rows, with that count."""
    return (clean.groupBy("ip_location").agg(F.count(F.lit(1)).alias("comment_total"))
            .where(F.col("comment_total") >= min_comments))


def region_coverage(eligible: DataFrame) -> DataFrame:
    """Number of eligible regions and their clean rows, 0 when none."""
    return eligible.agg(
        F.count(F.lit(1)).cast("long").alias("n_regions"),
        F.coalesce(F.sum("comment_total"), F.lit(0)).cast("long").alias("n_rows"))


def eligible_region_rows(clean: DataFrame, min_comments: int = MIN_REGION_COMMENTS) -> DataFrame:
    """Clean rows of eligible regions carrying their region's size.

    The region table has one row per region; adaptive execution measures it
    at run time and broadcasts it only when it is small.
    """
    return clean.join(eligible_regions(clean, min_comments), "ip_location", "inner")


def top_regions(pivot: DataFrame, min_comments: int = MIN_REGION_COMMENTS, k: int = TOP_REGIONS,
                by: Sequence[str] = ()) -> DataFrame:
    """Regions with total >= ``min_comments``, the ``k`` largest per group.

    Ties go to the smaller region text in code-point order.
    """
    kept = pivot.where(F.col("total") >= min_comments)
    order = [F.col("total").desc(), F.col("ip_location").asc()]
    if not by:
        return kept.orderBy(*order).limit(k)
    return top_k_per_group(kept, by, order, k, rank_col="_rank").drop("_rank")


def region_report(archive: DataFrame, min_comments: int = MIN_REGION_COMMENTS, k: int = TOP_REGIONS,
                  unknown: str = UNKNOWN_REGION, by: Sequence[str] = ()) -> DataFrame:
    """How sentiment splits in the ``k`` largest eligible regions.

    The pivot total equals the region's clean-row count, so the eligibility
    filter runs on the pivot and no join back is needed.
    """
    piv = region_sentiment_pivot(region_clean_rows(archive, unknown), by)
    cols = [*by, "ip_location", "positive", "neutral", "negative", "total"]
    return top_regions(piv, min_comments, k, by).select(*cols)


def region_stack_offsets(top: DataFrame) -> DataFrame:
    """Stacked-bar spans per region in the order Positive, Neutral, Negative."""
    names = {lab: name for name, lab in PIVOT_LABELS}
    parts, bottom = [], F.lit(0).cast("long")
    for i, lab in enumerate(STACK_ORDER):
        n = F.col(names[lab])
        parts.append(F.struct(F.lit(lab).alias("sentiment"), F.lit(i + 1).alias("ord"),
                              n.alias("n"), bottom.alias("bottom"), (bottom + n).alias("top")))
        bottom = bottom + n
    return top.select("ip_location", F.explode(F.array(*parts)).alias("r")).select(
        "ip_location", "r.sentiment", F.col("r.ord").cast("int").alias("ord"),
        F.col("r.n").cast("long").alias("n"), F.col("r.bottom").cast("long").alias("bottom"),
        F.col("r.top").cast("long").alias("top"))
