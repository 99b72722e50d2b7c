"""Reply dedup, numbering and crawl progress per thread.

Arrival order is carried in columns, (page_seq, pos), never in the physical
row order, so the results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.config import STALL_LIMIT
from murmur.operators.payloads import PAGE_KEYS, decode_pages, valid_replies
from murmur.operators.sequence import ordered_runs, running_scan

REPLY_KEYS = ["thread_id", "rpid"]


def first_occurrences(replies: DataFrame) -> DataFrame:
    """One row per (thread_id, rpid) at its first arrival by (page_seq, pos).

    Later copies and edits are ignored. Input: valid reply rows with
    page_seq, pos and content.
    """
    first = F.min(F.struct("page_seq", "pos", "content")).alias("f")
    return (replies.groupBy(*REPLY_KEYS).agg(first)
            .select(*REPLY_KEYS, "f.page_seq", "f.pos", "f.content"))


def dedup_replies(replies: DataFrame) -> DataFrame:
    """First arrival of each reply id plus ``n_seen``, its occurrence count.

    Input: valid reply elements of distinct pages, so each (page_seq, pos)
    is one occurrence; a repeat inside one page counts again. One hash
    aggregation by (thread_id, rpid), which spreads a large thread by id.
    """
    agg = replies.groupBy(*REPLY_KEYS).agg(
        F.min(F.struct("page_seq", "pos", "content")).alias("f"),
        F.count(F.lit(1)).alias("n_seen"))
    return agg.select(*REPLY_KEYS, "f.page_seq", "f.pos", "f.content", "n_seen")


def number_replies(firsts: DataFrame, highest: DataFrame | None = None) -> DataFrame:
    """Number first arrivals 1, 2, 3 per thread in (page_seq, pos) order.

    num = new replies on earlier pages + rank within the page. The per-page
    counts are scanned blockwise, so one large thread never sits in one task.
    With ``highest`` (``thread_id``, ``highest``) a thread's numbers go on from
    there; it is added to the pages, of which there are far fewer than replies.
    """
    per_page = firsts.groupBy(*PAGE_KEYS).agg(F.count(F.lit(1)).alias("new_count"))
    offsets = (running_scan(per_page, ["thread_id"], "page_seq", "new_count", "through")
               .select(*PAGE_KEYS, (F.col("through") - F.col("new_count")).alias("before")))
    if highest is not None:
        offsets = (offsets.join(highest, "thread_id", "left")
                   .select(*PAGE_KEYS, (F.col("before") + F.coalesce("highest", F.lit(0))).alias("before")))
    w = Window.partitionBy(*PAGE_KEYS).orderBy("pos")
    ranked = firsts.withColumn("_r", F.row_number().over(w))
    return (ranked.join(offsets, PAGE_KEYS, "inner")
            .withColumn("num", (F.col("before") + F.col("_r")).cast("long"))
            .drop("before", "_r"))


def ingest_replies(pages: DataFrame) -> DataFrame:
    """Decoded pages to the numbered comment table:
    thread_id, num, rpid, content."""
    numbered = number_replies(first_occurrences(valid_replies(pages)))
    return numbered.select("thread_id", "num", "rpid", "content")


def ingest_comments(captures: DataFrame) -> DataFrame:
    """Captures to the numbered comment table: thread_id, num, rpid, content.

    A page saved twice doesn't change a reply's first arrival, so copies of
    pages are not removed first and texts are shuffled once.
    """
    return ingest_replies(decode_pages(captures))


def page_new_counts(pages: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """Every decoded page with ``new_count``: ids first seen on that page.

    ``pages`` holds one decoded row per page; ``columns`` names page
    columns to keep besides the keys. The first-arrival counts and the page
    list both come from the same page table, so it is decoded once.
    """
    firsts = (valid_replies(pages).groupBy(*REPLY_KEYS)
              .agg(F.min(F.struct("page_seq", "pos")).alias("f"))
              .select("thread_id", F.col("f.page_seq").alias("page_seq")))
    per_page = firsts.groupBy(*PAGE_KEYS).agg(F.count(F.lit(1)).alias("new_count"))
    return (pages.select(*PAGE_KEYS, *columns).join(per_page, PAGE_KEYS, "left")
            .withColumn("new_count", F.coalesce("new_count", F.lit(0)).cast("long")))


def capture_yield(pages: DataFrame) -> DataFrame:
    """New comments per decoded page and the running total per thread.

    Every page is listed; failed pages and pages with only known ids have
    new_count 0.
    """
    runs = ordered_runs(page_new_counts(pages), ["thread_id"], "page_seq", "new_count",
                        F.col("new_count") > 0)
    return runs.drop("idx", "last_flagged")


def capture_stall(yields: DataFrame, limit: int = STALL_LIMIT) -> DataFrame:
    """Add ``streak`` and ``exhausted`` to per-page new counts.

    streak counts consecutive pages without a new reply, ending at this page
    (0 on a productive page). A thread is exhausted from the first page whose
    streak reaches ``limit`` onward. Running totals, positions and the last
    productive page come from one ordered pass.
    """
    runs = ordered_runs(yields.drop("running_total"), ["thread_id"], "page_seq", "new_count",
                        F.col("new_count") > 0)
    streak = runs.withColumn("streak", (F.col("idx") - F.coalesce("last_flagged", F.lit(0))).cast("long"))
    stops = stop_pages(streak, limit)
    return (streak.join(stops, "thread_id", "left")
            .withColumn("exhausted", F.coalesce(F.col("page_seq") >= F.col("stop_page"), F.lit(False)))
            .drop("stop_page", "idx", "last_flagged"))


def stop_pages(stalls: DataFrame, limit: int = STALL_LIMIT) -> DataFrame:
    """Per thread, the first page at which the streak reaches ``limit``."""
    return (stalls.where(F.col("streak") >= limit)
            .groupBy("thread_id").agg(F.min("page_seq").alias("stop_page")))


def edited_replies(replies: DataFrame) -> DataFrame:
    """Reply ids whose text differs between occurrences.

    first_content is at the first occurrence by (page_seq, pos),
    last_content at the last; n_versions counts distinct texts.
    """
    versions = (replies.repartition(*REPLY_KEYS)
                .groupBy(*REPLY_KEYS, "content")
                .agg(F.min(F.struct("page_seq", "pos")).alias("lo"),
                     F.max(F.struct("page_seq", "pos")).alias("hi")))
    agg = versions.groupBy(*REPLY_KEYS).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min(F.struct("lo", "content")).alias("f"),
        F.max(F.struct("hi", "content")).alias("l"))
    return (agg.where(F.col("n_versions") >= 2)
            .select(*REPLY_KEYS, F.col("f.content").alias("first_content"),
                    F.col("l.content").alias("last_content"), "n_versions"))


def unseen_replies(firsts: DataFrame, collected: DataFrame) -> DataFrame:
    """First arrivals whose (thread_id, rpid) is not in ``collected``."""
    return firsts.join(collected.select(*REPLY_KEYS), REPLY_KEYS, "left_anti")


def append_numbered(new: DataFrame, collected: DataFrame) -> DataFrame:
    """Number new first arrivals after each thread's highest collected num."""
    return number_replies(new, collected.groupBy("thread_id").agg(F.max("num").alias("highest")))


def replace_threads(existing: DataFrame, captures: DataFrame, fresh: DataFrame | None = None) -> DataFrame:
    """Re-crawl upsert: threads present in ``captures`` get freshly ingested
    rows (``fresh``, by default ingested here), all other threads keep their
    stored rows exactly."""
    crawled = captures.select("thread_id").distinct()
    kept = existing.join(crawled, "thread_id", "left_anti")
    fresh = ingest_comments(captures) if fresh is None else fresh
    cols = ["thread_id", "num", "rpid", "content"]
    return kept.select(*cols).unionByName(fresh.select(*cols))
