"""Profiling and cleaning of the scored archive, and its label reports.

The archive holds every column as text. Cleaning keeps rows whose text,
label and score are present, whose score reads as a 32-bit float in [0, 1]
and whose label is exactly one of the three labels. Reports count repeated
rows each time, as the archive has no row key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.config import ARCHIVE_TIME_FORMAT, LABELS
from murmur.functions.scores import is_valid_label, score_as_float
from murmur.functions.text import strip_ws
from murmur.operators.sequence import equal_runs

CORE_FIELDS = ("content", "sentiment", "sentiment_score", "create_time", "ip_location")


def _ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    return F.coalesce(F.try_divide(num.cast("double") * F.lit(scale), den.cast("double")), F.lit(0.0))


def missing_profile(archive: DataFrame, fields: Sequence[str] = CORE_FIELDS) -> DataFrame:
    """Present and missing counts per field in one pass.

    Missing means null, or text that reads ``nan`` once stripped and
    lower-cased. Empty text, ``NA`` and the unknown-region marker count as
    present.
    """
    def missing(c: str) -> Column:
        return F.col(c).isNull() | (F.lower(strip_ws(F.col(c))) == "nan")

    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(missing(c)).alias(f"m{i}") for i, c in enumerate(fields)]
    one = archive.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(c).alias("field"), F.col(f"m{i}").alias("missing"))
        for i, c in enumerate(fields)]))
    long = one.select("_rows", rows.alias("r"))
    return long.select(
        F.col("r.field").alias("field"),
        (F.col("_rows") - F.col("r.missing")).cast("long").alias("present"),
        F.col("r.missing").cast("long").alias("missing"),
        _ratio(F.col("r.missing"), F.col("_rows"), 100.0).alias("missing_pct"),
    )


def with_score(archive: DataFrame) -> DataFrame:
    """Add ``score_f``, the score text read as a 32-bit float."""
    return archive.withColumn("score_f", score_as_float(F.col("sentiment_score")))


def _present(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def score_in_range(score: Column) -> Column:
    """Score in the closed range [0, 1]; NaN and null fail."""
    return F.coalesce(score.between(0.0, 1.0) & ~F.isnan(score), F.lit(False))


def report_steps(archive: DataFrame, need: str = "create_time") -> list[tuple[str, Column]]:
    """The cumulative cleaning predicates, after ``with_score``.

    ``need`` is the extra required field: create_time for the distribution
    report, ip_location for the regional report.
    """
    required = _present("content", "sentiment", "sentiment_score", need)
    numeric = F.col("score_f").isNotNull() & ~F.isnan(F.col("score_f"))
    in_range = score_in_range(F.col("score_f"))
    label = is_valid_label(F.col("sentiment"))
    return [("required_fields", required), ("numeric_score", numeric),
            ("score_range", in_range), ("valid_label", label)]


def clean_condition(need: str = "create_time") -> Column:
    cond = F.lit(True)
    for _, c in report_steps(None, need):
        cond = cond & c
    return cond


def clean_archive(archive: DataFrame) -> DataFrame:
    """Typed clean rows of the distribution report.

    Adds comment_length (code points of the stored text) and comment_date
    (the date of create_time when it is exactly yyyy-MM-dd HH:mm:ss, else
    null). No row is dropped for its date; ip_location is not checked.
    """
    kept = with_score(archive).where(clean_condition("create_time"))
    return kept.select(
        "thread_id", "content", "sentiment",
        F.col("score_f").alias("sentiment_score"),
        "create_time", "ip_location",
        F.length("content").cast("int").alias("comment_length"),
        comment_date(F.col("create_time")).alias("comment_date"),
    )


def comment_date(col: Column, fmt: str = ARCHIVE_TIME_FORMAT) -> Column:
    """Date of a timestamp text of exactly ``fmt``; null otherwise.

    Parsing and taking the date both use the session time zone, so the date
    is the one written in the text.
    """
    exact = col.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    return F.when(exact, F.to_date(F.try_to_timestamp(col, F.lit(fmt))))


def cleaning_funnel(archive: DataFrame) -> DataFrame:
    """Rows left after each cleaning step of the distribution report."""
    steps = [("raw", F.lit(True))] + report_steps(archive, "create_time") + [("derived", F.lit(True))]
    return _funnel(with_score(archive), steps)


def region_cleaning_funnel(archive: DataFrame, unknown: str) -> DataFrame:
    """Rows left after each cleaning step of the regional report."""
    s = dict(report_steps(archive, "ip_location"))
    steps = [("raw", F.lit(True)), ("required_fields", s["required_fields"]),
             ("score_range", s["numeric_score"] & s["score_range"]),
             ("valid_label", s["valid_label"]),
             ("known_region", F.coalesce(F.col("ip_location") != unknown, F.lit(False)))]
    return _funnel(with_score(archive), steps)


def _funnel(df: DataFrame, steps: list[tuple[str, Column]]) -> DataFrame:
    cond = F.lit(True)
    aggs = []
    for i, (_, c) in enumerate(steps):
        cond = cond & c
        aggs.append(F.count_if(cond).alias(f"s{i}"))
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("stage"), F.col(f"s{i}").alias("n"))
        for i, (name, _) in enumerate(steps)]))
    return one.select(rows.alias("r")).select(
        F.col("r.step").cast("int").alias("step"), "r.stage", F.col("r.n").cast("long").alias("n"))


def sentiment_distribution(clean: DataFrame, by: Sequence[str] = (), all_groups: DataFrame | None = None) -> DataFrame:
    """Count and percentage per label, always three rows per group.

    ord is 1 Positive, 2 Negative, 3 Neutral. ``all_groups`` lists groups
    that must appear even without clean rows.
    """
    by = list(by)
    aggs = [F.count_if(F.col("sentiment") == lab).alias(f"c{i}") for i, lab in enumerate(LABELS)]
    counts = clean.groupBy(*by).agg(*aggs) if by else clean.agg(*aggs)
    if all_groups is not None and by:
        counts = all_groups.select(*by).distinct().join(counts, by, "left")
    total = sum((F.coalesce(F.col(f"c{i}"), F.lit(0)) for i in range(len(LABELS))), F.lit(0))
    rows = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("ord"), F.lit(lab).alias("sentiment"),
                 F.coalesce(F.col(f"c{i}"), F.lit(0)).alias("n"))
        for i, lab in enumerate(LABELS)]))
    long = counts.select(*by, total.alias("_total"), rows.alias("r"))
    return long.select(
        *by, F.col("r.ord").cast("int").alias("ord"), F.col("r.sentiment").alias("sentiment"),
        F.col("r.n").cast("long").alias("n"), _ratio(F.col("r.n"), F.col("_total"), 100.0).alias("pct"))


def daily_sentiment_counts(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Clean rows per (``by``, comment_date, sentiment); rows without a date
    are left out. Counts are summed map-side first, so a large thread or
    region spreads over its days and labels."""
    return (clean.where(F.col("comment_date").isNotNull())
            .groupBy(*by, "comment_date", "sentiment").agg(F.count(F.lit(1)).alias("n")))


def turning_points(clean: DataFrame) -> DataFrame:
    """Days on which a thread turns from mainly positive to mainly negative or back.

    ``balance`` is the day's Positive minus Negative clean rows. Days without
    rows or with a balance of 0 are passed over. The window ranks one row per
    thread and calendar day.
    """
    signed = F.when(F.col("sentiment") == "Positive", 1).when(F.col("sentiment") == "Negative", -1).otherwise(0)
    days = (clean.where(F.col("comment_date").isNotNull()).groupBy("thread_id", "comment_date")
            .agg(F.sum(signed).cast("long").alias("balance")).where(F.col("balance") != 0))
    order = Window.partitionBy("thread_id").orderBy("comment_date")
    return (days.withColumn("previous_date", F.lag("comment_date").over(order))
            .withColumn("previous_balance", F.lag("balance").over(order))
            .where(F.signum("balance") != F.signum("previous_balance")))


def sentiment_clusters(archive: DataFrame, min_length: int = 5) -> DataFrame:
    """Stretches of a thread in which only positive or only negative comments follow one another.

    A stretch has at least ``min_length`` rows. Neutral rows, rows that cleaning
    drops and rows without an exact time are passed over. A second with both labels
    ends the stretch before it and belongs to none. Rows are first summed by second,
    and seconds are scanned in blocks of a day.
    """
    time = F.col("create_time")
    rows = with_score(archive).where(clean_condition("create_time") & comment_date(time).isNotNull() & (F.col("sentiment") != "Neutral"))
    both = F.count_if(F.col("sentiment") == "Positive") * F.count_if(F.col("sentiment") == "Negative") > 0
    mood = F.when(both, 0).when(F.max("sentiment") == "Positive", 1).otherwise(-1)
    part = lambda start, n: F.substring("create_time", start, n).cast("long")
    second = F.unix_date(F.substring("create_time", 1, 10).cast("date")) * F.lit(86_400).cast("long") + part(12, 2) * 3600 + part(15, 2) * 60 + part(18, 2)
    seconds = rows.groupBy("thread_id", "create_time").agg(F.count(F.lit(1)).alias("n"), mood.alias("mood")).withColumn("second", second)
    return (equal_runs(seconds, ["thread_id"], "second", "mood", block_size=86_400).groupBy("thread_id", "mood", "run")
            .agg(F.min("create_time").alias("started_at"), F.max("create_time").alias("ended_at"), F.sum("n").alias("n"))
            .where(F.col("n") >= min_length)
            .select("thread_id", "started_at", "ended_at", F.when(F.col("mood") == 1, "Positive").otherwise("Negative").alias("sentiment"), "n"))


def raw_label_counts(archive: DataFrame, labels=LABELS) -> DataFrame:
    """Row count per stored label text, null included, with a validity flag."""
    return (archive.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("valid", is_valid_label(F.col("sentiment"), labels)))


def comment_length_by_label(clean: DataFrame) -> DataFrame:
    """Length statistics of the stored text per label."""
    return clean.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("comment_length").cast("int").alias("min_length"),
        F.max("comment_length").cast("int").alias("max_length"),
        F.avg("comment_length").cast("double").alias("avg_length"))
