"""Saved response pages: decode, classify and flatten into reply rows.

Parsing the JSON bodies is the costly step, so every job decodes each page
once into a compact row (status, code, reply count, the replies' ids and
texts, the cursor) and derives everything else from that row. Copies of a
page are removed after decoding, which shuffles the compact row instead of
the body; jobs that use the page table twice share that one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.config import REGION_LABEL, UNKNOWN_REGION
from murmur.functions import payload as P
from murmur.schemas import AUTHORED_REPLY, POSTED_REPLY

PAGE_KEYS = ["thread_id", "page_seq"]


def decode_pages(captures: DataFrame) -> DataFrame:
    """One compact row per captures row.

    Columns: thread_id, page_seq, captured_at, status, code, n_replies
    (elements of ``data.replies`` of any object), replies (ok pages only:
    array of (rpid, content) with content the message or empty text) and
    next_cursor (ok pages only). Runs row by row; copies of a page stay.
    """
    P.allow_repeated_keys(captures.sparkSession)
    pages = P.with_payload(captures, "body")
    ok = F.col("status") == P.STATUS_OK
    replies = F.transform(P.replies_of(F.col("payload")), lambda r: F.struct(
        r["rpid"].alias("rpid"), F.coalesce(r["content"]["message"], F.lit("")).alias("content")))
    n_replies = F.when(F.col("payload_kind") == "{", P.reply_count(F.col("payload"))).otherwise(F.lit(0))
    return pages.select(
        *PAGE_KEYS, "captured_at", "status", "code",
        n_replies.cast("int").alias("n_replies"),
        F.when(ok, replies).alias("replies"),
        F.when(ok, P.next_cursor(F.col("payload"))).alias("next_cursor"))


def distinct_pages(captures: DataFrame, texts: bool = True) -> DataFrame:
    """``decode_pages`` with one row per (thread_id, page_seq).

    Rows saved twice for one page are copies, so any one stands for the
    page; the dedup shuffles the compact decoded row, not the body. Without
    ``texts`` the content of every reply is null.
    """
    pages = decode_pages(captures)
    if not texts:
        pages = pages.withColumn("replies", F.transform("replies", lambda r: F.struct(
            r["rpid"].alias("rpid"), F.lit(None).cast("string").alias("content"))))
    return pages.dropDuplicates(PAGE_KEYS)


def page_status(pages: DataFrame) -> DataFrame:
    """Status, code and reply counts of decoded pages.

    ``n_valid`` counts elements with a usable id on ok pages, else 0.
    """
    n_valid = F.size(F.filter(F.coalesce("replies", F.array()), lambda r: P.valid_rpid(r["rpid"])))
    return pages.select(*PAGE_KEYS, "captured_at", "status", "code", "n_replies",
                        n_valid.cast("int").alias("n_valid"))


def reply_elements(pages: DataFrame) -> DataFrame:
    """One row per ``data.replies`` element of decoded ok pages, before id checks.

    Columns: thread_id, page_seq, captured_at, pos (0-based), rpid (decimal
    text or null), content (message, empty when missing), valid. Nested
    replies are not visited.
    """
    exploded = pages.where(F.col("status") == P.STATUS_OK).select(
        *PAGE_KEYS, "captured_at", F.posexplode("replies").alias("pos", "reply"))
    return exploded.select(
        *PAGE_KEYS, "captured_at",
        F.col("pos").cast("int").alias("pos"),
        F.col("reply.rpid").alias("rpid"),
        F.col("reply.content").alias("content"),
    ).withColumn("valid", P.valid_rpid(F.col("rpid")))


def reply_rows(pages: DataFrame) -> DataFrame:
    """Reply elements of distinct decoded pages, one per (thread_id, page_seq, pos)."""
    return reply_elements(pages).select("thread_id", "page_seq", "pos", "rpid", "content", "valid")


def valid_replies(pages: DataFrame) -> DataFrame:
    """Reply elements with a usable id."""
    return reply_elements(pages).where(F.col("valid")).drop("valid")


def page_cursors(pages: DataFrame) -> DataFrame:
    """The cursor each decoded ok page points to; null for other pages."""
    return pages.select(*PAGE_KEYS, "next_cursor")


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Decoded pages that yield no usable reply, with the reason.

    Reasons: no_body, not_json, not_object, bad_code, no_replies (ok page
    without elements) and no_valid_id (elements, none with a usable id).
    """
    st = page_status(pages)
    reason = (F.when(F.col("status") != P.STATUS_OK, F.col("status"))
              .when(F.col("n_replies") == 0, F.lit("no_replies"))
              .when(F.col("n_valid") == 0, F.lit("no_valid_id")))
    return (st.select(*PAGE_KEYS, "captured_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def posted_replies(captures: DataFrame) -> DataFrame:
    """Valid replies of ok pages with ``create_time`` and ``ip_location``.

    ``create_time`` is the posting time as text in UTC, null if unknown;
    ``ip_location`` is the region without its label, or the unknown marker.
    """
    P.allow_repeated_keys(captures.sparkSession)
    pages = P.with_payload(captures, "body").where(F.col("status") == P.STATUS_OK)
    replies = F.try_variant_get("payload", "$.data.replies", POSTED_REPLY)
    rows = pages.select(*PAGE_KEYS, F.posexplode(replies).alias("pos", "r")).where(P.valid_rpid(F.col("r.rpid")))
    posted = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, try_cast(r.ctime AS bigint))")
    region = F.regexp_replace("r.reply_control.location", f"^{REGION_LABEL}", "")
    return rows.select(
        *PAGE_KEYS, "pos", "r.rpid", F.coalesce("r.content.message", F.lit("")).alias("content"),
        posted.cast("string").alias("create_time"),
        F.coalesce(F.nullif(region, F.lit("")), F.lit(UNKNOWN_REGION)).alias("ip_location"))


def authored_replies(captures: DataFrame) -> DataFrame:
    """Valid replies of ok pages with ``mid``, their author's number as text, null if unknown."""
    P.allow_repeated_keys(captures.sparkSession)
    pages = P.with_payload(captures, "body").where(F.col("status") == P.STATUS_OK)
    replies = F.try_variant_get("payload", "$.data.replies", AUTHORED_REPLY)
    rows = pages.select(*PAGE_KEYS, F.posexplode(replies).alias("pos", "r")).where(P.valid_rpid(F.col("r.rpid")))
    return rows.select(*PAGE_KEYS, "pos", "r.rpid", F.coalesce("r.content.message", F.lit("")).alias("content"),
                       F.nullif("r.mid", F.lit("")).alias("mid"))


def reply_level(parents: DataFrame) -> DataFrame:
    """The replies one level below ``parents``, one row per list element.

    ``parents`` has the page keys, ``path`` (positions from the top list down),
    ``rpid`` and ``replies``, an array of VARIANT; the result has the same
    columns plus ``parent_rpid`` and ``content``. Sorting a page by ``path``
    gives reading order, a reply before those nested in it.
    """
    each = parents.select(*PAGE_KEYS, "path", F.when(P.valid_rpid(F.col("rpid")), F.col("rpid")).alias("parent_rpid"),
                          F.posexplode("replies").alias("pos", "r"))
    return each.select(
        *PAGE_KEYS, F.concat("path", F.array("pos")).alias("path"), "parent_rpid",
        F.try_variant_get("r", "$.rpid", "string").alias("rpid"),
        F.coalesce(F.try_variant_get("r", "$.content.message", "string"), F.lit("")).alias("content"),
        F.try_variant_get("r", "$.replies", "array<variant>").alias("replies"))


def top_lists(captures: DataFrame) -> DataFrame:
    """The first-level reply list of each ok page, as ``parents`` of ``reply_level``."""
    P.allow_repeated_keys(captures.sparkSession)
    pages = P.with_payload(captures, "body").where(F.col("status") == P.STATUS_OK)
    return pages.select(*PAGE_KEYS, F.array().cast("array<int>").alias("path"), F.lit(None).cast("string").alias("rpid"),
                        F.try_variant_get("payload", "$.data.replies", "array<variant>").alias("replies"))
