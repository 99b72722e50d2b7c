"""Jobs over saved response pages: decoding, ingestion and crawl progress."""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from murmur.config import STALL_LIMIT
from murmur.functions.payload import STATUS_OK, valid_rpid
from murmur.functions.text import WHITESPACE
from murmur.operators import payloads as PL
from murmur.operators import replies as RP
from murmur.operators import scoring as SC
from murmur.plans.store import persist, save_table
from murmur.session import work_root
from murmur.sources.tables import read_table


def _captures(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "captures")


def _pages(spark: SparkSession, base: str) -> DataFrame:
    """Captures decoded once, one compact row per distinct page."""
    return PL.distinct_pages(_captures(spark, base))


def staged_pages(spark: SparkSession, captures: DataFrame) -> DataFrame:
    """Decode the pages once and write a page table without reply texts.

    Jobs whose plans branch over the pages (a page list next to first
    arrivals, running totals joined back to their rows) would otherwise
    parse every body once per branch, because the optimizer prunes each
    branch differently and the branches no longer share a shuffle. These
    jobs count reply ids only, so texts are neither shuffled nor written.
    """
    return persist(spark, PL.distinct_pages(captures, texts=False), "decoded_pages")


def decode_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Decode outcome, code and reply counts of every distinct page."""
    return PL.page_status(_pages(spark, base)).select(
        "thread_id", "page_seq", "status", "code", "n_replies", "n_valid")


def rejected_captures(spark: SparkSession, base: str) -> DataFrame:
    """Write pages that yield no usable reply to a quarantine table."""
    return persist(spark, PL.rejected_pages(_pages(spark, base)), "rejected_captures")


def reply_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per reply element of ok pages, before id checks and dedup."""
    return PL.reply_rows(_pages(spark, base))


def dedup_replies(spark: SparkSession, base: str) -> DataFrame:
    """First arrival of each reply id with its occurrence count."""
    return RP.dedup_replies(PL.valid_replies(_pages(spark, base)))


def next_cursor(spark: SparkSession, base: str) -> DataFrame:
    """The pagination cursor each ok page points to."""
    return PL.page_cursors(_pages(spark, base))


def capture_yield(spark: SparkSession, base: str) -> DataFrame:
    """New comments per page and the running total per thread."""
    return RP.capture_yield(staged_pages(spark, _captures(spark, base)))


def capture_stall(spark: SparkSession, base: str) -> DataFrame:
    """Unproductive-poll streaks and where a crawl would stop."""
    stalls = RP.capture_stall(RP.page_new_counts(staged_pages(spark, _captures(spark, base))), STALL_LIMIT)
    return stalls.select("thread_id", "page_seq", "new_count", "streak", "exhausted")


def crawl_progress(spark: SparkSession, base: str) -> DataFrame:
    """Per-thread pages, accepted pages, unique comments, last save, stop page.

    The decoded page table gives both the page list and the first arrivals;
    one ordered pass gives the streaks and one aggregation per thread the rest.
    """
    pages = staged_pages(spark, _captures(spark, base))
    stalls = RP.capture_stall(RP.page_new_counts(pages, ("captured_at", "status")), STALL_LIMIT)
    return stalls.groupBy("thread_id").agg(
        F.count(F.lit(1)).cast("long").alias("pages"),
        F.count_if(F.col("status") == STATUS_OK).cast("long").alias("ok_pages"),
        F.sum("new_count").cast("long").alias("comments"),
        F.max("captured_at").alias("last_captured_at"),
        F.min(F.when(F.col("streak") >= STALL_LIMIT, F.col("page_seq"))).cast("long").alias("stop_page"))


def capture_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Distinct pages per thread and decode status, plus whole-table rows."""
    status = PL.page_status(_pages(spark, base))
    return (status.groupingSets([["thread_id", "status"], ["status"]], "thread_id", "status")
            .agg(F.count(F.lit(1)).cast("long").alias("pages")))


def edited_replies(spark: SparkSession, base: str) -> DataFrame:
    """Reply ids whose text changed between saved pages."""
    return RP.edited_replies(PL.valid_replies(PL.decode_pages(_captures(spark, base))))


def unseen_replies(spark: SparkSession, base: str) -> DataFrame:
    """Valid captured replies whose id has not been collected yet."""
    firsts = RP.first_occurrences(PL.valid_replies(PL.decode_pages(_captures(spark, base))))
    collected = read_table(spark, base, "collected_replies")
    return RP.unseen_replies(firsts, collected).select("thread_id", "rpid", "page_seq", "pos", "content")


def ingest_comments(spark: SparkSession, base: str) -> DataFrame:
    """Write the numbered comment table made from saved pages."""
    return persist(spark, RP.ingest_comments(_captures(spark, base)), "comments")


def build_scored_archive(spark: SparkSession, base: str, loader=None) -> DataFrame:
    """Write the archive that the offline reports read: scored first arrivals with posting time and region."""
    row = F.min(F.struct("page_seq", "pos", "content", "create_time", "ip_location")).alias("f")
    firsts = (PL.posted_replies(_captures(spark, base)).groupBy(*RP.REPLY_KEYS).agg(row)
              .select(*RP.REPLY_KEYS, "f.content", "f.create_time", "f.ip_location"))
    return persist(spark, SC.score_sentiment(firsts, loader).select(
        "thread_id", "rpid", "content", "sentiment", "sentiment_score", "create_time", "ip_location"), "scored_archive")


def collect_discussions(spark: SparkSession, base: str) -> DataFrame:
    """Write replies of all levels, each once at its first occurrence, with the reply it answers.

    Each level is written and read again, so bodies are parsed once and the
    next level starts from the lists nested in this one. There are as many
    passes as levels in the deepest discussion.
    """
    levels, parents = [], PL.top_lists(_captures(spark, base))
    while True:
        level = persist(spark, PL.reply_level(parents), "reply_level")
        levels.append(level.drop("replies"))
        parents = level.where(F.size("replies") > 0)
        if parents.isEmpty():
            break
    replies = reduce(DataFrame.unionByName, levels).where(valid_rpid(F.col("rpid")))
    firsts = replies.groupBy(*RP.REPLY_KEYS).agg(F.min(F.struct("page_seq", "path", "parent_rpid", "content")).alias("f"))
    return persist(spark, firsts.select(*RP.REPLY_KEYS, "f.parent_rpid", (F.size("f.path") - 1).alias("level"),
                                        "f.content"), "discussions")


def replace_thread_comments(spark: SparkSession, base: str) -> DataFrame:
    """The comment table with re-crawled threads replaced.

    Only the re-crawled threads are written: their new rows, and the list of
    threads whose stored rows no longer count. Other threads' stored files
    stay as they are, and reading combines the two.
    """
    captures = _captures(spark, base)
    crawled = persist(spark, captures.select("thread_id").distinct(), "replaced_threads")
    fresh = persist(spark, RP.ingest_comments(captures), "replaced_comments")
    return RP.replace_threads(read_table(spark, base, "raw_comments"), crawled, fresh)


def _load_id(captures: DataFrame) -> str:
    """A name for the set of saved pages; it reads the page keys only."""
    keys = F.xxhash64("thread_id", "page_seq", "captured_at").cast("decimal(20,0)")
    pages = captures.agg(F.count(F.lit(1)).alias("n"), F.sum(keys).alias("keys")).first()
    return f"{pages['n']}_{pages['keys'] or 0}"


def append_new_replies(spark: SparkSession, captures: DataFrame, collected: DataFrame,
                       table: str, load_id: str | None = None) -> DataFrame:
    """Append replies not yet collected to the folder ``table``; return them.

    ``collected`` holds the rows loaded before this table existed; rows that
    other loads appended to ``table`` count as collected too. A load is named
    by ``load_id``, by default after the pages it covers, and takes effect
    with its line in the table's list of loads. Running a finished load again
    returns its rows and appends nothing; a load that stopped half-way has no
    line, so its files never count and it starts anew. One load may run at a time.
    """
    load_id = load_id or _load_id(captures)
    columns = "thread_id string, num long, rpid string, content string, page_seq long, collected_at timestamp"
    result = ["thread_id", "num", "rpid", "content", "page_seq"]
    rows_in = lambda paths: spark.read.schema(columns).parquet(*paths)
    # One short line for each finished load.
    loads = {r["load_id"]: r["path"] for r in _finished_loads(spark, f"{table}/loads")}
    if load_id in loads:
        return rows_in([loads[load_id]]).select(result)
    known = collected.select("thread_id", "rpid", "num")
    if loads:
        known = known.unionByName(rows_in(loads.values()).select("thread_id", "rpid", "num"))
    firsts = RP.first_occurrences(PL.valid_replies(PL.decode_pages(captures)))
    rows = RP.append_numbered(RP.unseen_replies(firsts, known), known).select(
        *result, F.current_timestamp().alias("collected_at"))
    path = save_table(rows, f"{table}/rows/{uuid.uuid4().hex}")
    save_table(spark.createDataFrame([(load_id, path)], "load_id string, path string").coalesce(1),
               f"{table}/loads", "append")
    return rows_in([path]).select(result)


def _finished_loads(spark: SparkSession, path: str) -> list[Row]:
    try:
        return spark.read.schema("load_id string, path string").parquet(path).collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def ingest_new_replies(spark: SparkSession, base: str) -> DataFrame:
    """Append replies missing from collected_replies, numbered after each
    thread's highest number; returns the appended rows.

    The appended rows of a folder of tables are kept in one place under the
    shared folder, so a second run over the same pages appends nothing.
    """
    table = f"{work_root(spark)}/murmur/collected_appends/{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:32]}"
    return append_new_replies(spark, _captures(spark, base),
                              read_table(spark, base, "collected_replies"), table)


# DuckDB statements of the capture jobs over views named after the tables;
# tests compare the jobs with them. Bodies are repaired as UTF-8 by spelling
# the bytes in hex, keeping each well-formed UTF-8 sequence and dropping
# every other byte, then stripped and parsed as JSON (twice for a string).
_WS_SQL = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
_CONT = "[89AB][0-9A-F] "
# Well-formed UTF-8 byte sequences, one hex pair plus a space per byte.
_UTF8_SEQUENCE = ("[0-7][0-9A-F] "
                  f"|C[2-9A-F] {_CONT}|D[0-9A-F] {_CONT}"
                  f"|E0 [AB][0-9A-F] {_CONT}|E[1-9A-CEF] {_CONT}{_CONT}|ED [89][0-9A-F] {_CONT}"
                  f"|F0 [9AB][0-9A-F] {_CONT}{_CONT}|F[1-3] {_CONT}{_CONT}{_CONT}|F4 8[0-9A-F] {_CONT}{_CONT}")
_VALID_ID_SQL = "coalesce((x ->> '$.rpid') NOT IN ('', '0'), false)"

_PAGES_SQL = f"""
WITH page AS (SELECT DISTINCT thread_id, page_seq, captured_at, body FROM captures),
text1 AS (
  SELECT *, trim(decode(unhex(replace(
              regexp_replace(regexp_replace(hex(body), '(..)', '\\1 ', 'g'),
                             '((?:{_UTF8_SEQUENCE}))|(?:.. )', '\\1', 'g'), ' ', ''))), {_WS_SQL}) AS t1
  FROM page),
parse1 AS (SELECT *, CASE WHEN json_valid(t1) THEN t1::JSON END AS j1 FROM text1),
parse2 AS (SELECT *, CASE WHEN json_type(j1) = 'VARCHAR' THEN trim(j1 ->> '$', {_WS_SQL}) END AS t2 FROM parse1),
decoded AS (
  SELECT thread_id, page_seq, captured_at, body,
         CASE WHEN t2 IS NULL THEN j1 WHEN json_valid(t2) THEN t2::JSON END AS j
  FROM parse2),
status AS (
  SELECT *, CASE WHEN body IS NULL THEN 'no_body'
                 WHEN j IS NULL THEN 'not_json'
                 WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
                 WHEN json_type(j, '$.code') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                      AND TRY_CAST(j ->> '$.code' AS DOUBLE) = 0 THEN 'ok'
                 ELSE 'bad_code' END AS status,
            CASE WHEN json_type(j, '$.data.replies') = 'ARRAY'
                 THEN CAST(j -> '$.data.replies' AS JSON[]) END AS arr
  FROM decoded)
"""

_REPLIES_SQL = _PAGES_SQL + """
, elems AS (
  SELECT thread_id, page_seq, captured_at, pos, e ->> '$.rpid' AS rpid,
         coalesce(e ->> '$.content.message', '') AS content
  FROM (SELECT thread_id, page_seq, captured_at, unnest(arr) AS e, generate_subscripts(arr, 1) - 1 AS pos
        FROM status WHERE status = 'ok')),
valid AS (SELECT * FROM elems WHERE rpid IS NOT NULL AND rpid NOT IN ('', '0')),
firsts AS (
  SELECT thread_id, rpid, arg_min(page_seq, (page_seq, pos)) AS page_seq,
         arg_min(pos, (page_seq, pos)) AS pos, arg_min(content, (page_seq, pos)) AS content
  FROM valid GROUP BY thread_id, rpid),
new_counts AS (
  SELECT p.thread_id, p.page_seq, coalesce(f.n, 0) AS new_count
  FROM (SELECT DISTINCT thread_id, page_seq FROM page) p
  LEFT JOIN (SELECT thread_id, page_seq, count(*) AS n FROM firsts GROUP BY ALL) f USING (thread_id, page_seq)),
streaks AS (
  SELECT *, idx - coalesce(max(CASE WHEN new_count > 0 THEN idx END) OVER (
              PARTITION BY thread_id ORDER BY page_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS streak
  FROM (SELECT *, row_number() OVER (PARTITION BY thread_id ORDER BY page_seq) AS idx,
               sum(new_count) OVER (PARTITION BY thread_id ORDER BY page_seq) AS running_total
        FROM new_counts)),
stops AS (SELECT thread_id, min(page_seq) AS stop_page FROM streaks WHERE streak >= 15 GROUP BY thread_id)
"""

DECODE_PAYLOADS_SQL = _PAGES_SQL + f"""
SELECT thread_id, page_seq, status,
       CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.code') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
            THEN TRY_CAST(j ->> '$.code' AS BIGINT) END AS code,
       CAST(CASE WHEN json_type(j) = 'OBJECT' THEN coalesce(len(arr), 0) ELSE 0 END AS INTEGER) AS n_replies,
       CAST(CASE WHEN status = 'ok' THEN coalesce(len(list_filter(arr, lambda x: {_VALID_ID_SQL})), 0) ELSE 0 END
            AS INTEGER) AS n_valid
FROM status
"""

REJECTED_CAPTURES_SQL = _PAGES_SQL + f"""
SELECT thread_id, page_seq, captured_at, reason FROM (
  SELECT thread_id, page_seq, captured_at,
         CASE WHEN status <> 'ok' THEN status
              WHEN coalesce(len(arr), 0) = 0 THEN 'no_replies'
              WHEN len(list_filter(arr, lambda x: {_VALID_ID_SQL})) = 0 THEN 'no_valid_id' END AS reason
  FROM status)
WHERE reason IS NOT NULL
"""

REPLY_ROWS_SQL = _REPLIES_SQL + """
SELECT thread_id, page_seq, CAST(pos AS INTEGER) AS pos, rpid, content,
       coalesce(rpid NOT IN ('', '0'), false) AS valid
FROM elems
"""

DEDUP_REPLIES_SQL = _REPLIES_SQL + """
SELECT f.thread_id, f.rpid, f.page_seq, CAST(f.pos AS INTEGER) AS pos, f.content, n.n_seen
FROM firsts f JOIN (SELECT thread_id, rpid, count(*) AS n_seen FROM valid GROUP BY ALL) n USING (thread_id, rpid)
"""

NEXT_CURSOR_SQL = _PAGES_SQL + """
SELECT thread_id, page_seq,
       CASE WHEN status = 'ok' THEN
         CASE WHEN (j ->> '$.data.cursor.pagination_reply.next_offset') NOT IN ('', '0')
              THEN j ->> '$.data.cursor.pagination_reply.next_offset'
              ELSE j ->> '$.data.cursor.next' END END AS next_cursor
FROM status
"""

CAPTURE_YIELD_SQL = _REPLIES_SQL + """
SELECT thread_id, page_seq, new_count, CAST(running_total AS BIGINT) AS running_total FROM streaks
"""

CAPTURE_STALL_SQL = _REPLIES_SQL + """
SELECT s.thread_id, s.page_seq, s.new_count, CAST(s.streak AS BIGINT) AS streak,
       coalesce(s.page_seq >= t.stop_page, false) AS exhausted
FROM streaks s LEFT JOIN stops t USING (thread_id)
"""

CRAWL_PROGRESS_SQL = _REPLIES_SQL + """
SELECT p.thread_id, p.pages, p.ok_pages, coalesce(c.comments, 0) AS comments, p.last_captured_at, t.stop_page
FROM (SELECT thread_id, count(DISTINCT page_seq) AS pages,
             count(DISTINCT page_seq) FILTER (WHERE status = 'ok') AS ok_pages,
             max(captured_at) AS last_captured_at
      FROM status GROUP BY thread_id) p
LEFT JOIN (SELECT thread_id, count(DISTINCT rpid) AS comments FROM valid GROUP BY thread_id) c USING (thread_id)
LEFT JOIN stops t USING (thread_id)
"""

CAPTURE_QUALITY_REPORT_SQL = _PAGES_SQL + """
SELECT thread_id, status, count(*) AS pages FROM status GROUP BY GROUPING SETS ((thread_id, status), (status))
"""

EDITED_REPLIES_SQL = _REPLIES_SQL + """
SELECT thread_id, rpid, arg_min(content, (page_seq, pos)) AS first_content,
       arg_max(content, (page_seq, pos)) AS last_content, count(DISTINCT content) AS n_versions
FROM valid GROUP BY thread_id, rpid HAVING count(DISTINCT content) >= 2
"""

INGEST_COMMENTS_SQL = _REPLIES_SQL + """
SELECT thread_id, row_number() OVER (PARTITION BY thread_id ORDER BY page_seq, pos) AS num, rpid, content
FROM firsts
"""

REPLACE_THREAD_COMMENTS_SQL = _REPLIES_SQL + """
SELECT thread_id, num, rpid, content FROM raw_comments
WHERE thread_id NOT IN (SELECT thread_id FROM captures)
UNION ALL
SELECT thread_id, row_number() OVER (PARTITION BY thread_id ORDER BY page_seq, pos) AS num, rpid, content
FROM firsts
"""

UNSEEN_REPLIES_SQL = _REPLIES_SQL + """
SELECT thread_id, rpid, page_seq, CAST(pos AS INTEGER) AS pos, content FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM collected_replies c WHERE c.thread_id = f.thread_id AND c.rpid = f.rpid)
"""

INGEST_NEW_REPLIES_SQL = _REPLIES_SQL + """
SELECT f.thread_id,
       coalesce(b.base, 0) + row_number() OVER (PARTITION BY f.thread_id ORDER BY f.page_seq, f.pos) AS num,
       f.rpid, f.content, f.page_seq
FROM firsts f
LEFT JOIN (SELECT thread_id, max(num) AS base FROM collected_replies GROUP BY thread_id) b USING (thread_id)
WHERE NOT EXISTS (SELECT 1 FROM collected_replies c WHERE c.thread_id = f.thread_id AND c.rpid = f.rpid)
"""

# The collected replies once every capture is read: each id once, with the
# text of its first arrival (which arrival the stream keeps is free, so this
# holds where an id's text never changes between pages).
INGESTED_REPLIES_SQL = _REPLIES_SQL + "SELECT thread_id, rpid, content FROM firsts"

THREAD_TOTALS_SQL = _REPLIES_SQL + """
SELECT thread_id, count(DISTINCT rpid) AS total_comments FROM valid GROUP BY thread_id
"""
