"""Capture jobs, and the final tables of the streams, compared with their
DuckDB statements on generated tables, the odd ones included."""

import pytest

from conftest import data_dir
from helpers import assert_same
from murmur.plans import captures, comments, streams

CASES = [
    (captures.decode_payloads, captures.DECODE_PAYLOADS_SQL),
    (captures.rejected_captures, captures.REJECTED_CAPTURES_SQL),
    (captures.reply_rows, captures.REPLY_ROWS_SQL),
    (captures.dedup_replies, captures.DEDUP_REPLIES_SQL),
    (captures.next_cursor, captures.NEXT_CURSOR_SQL),
    (captures.capture_yield, captures.CAPTURE_YIELD_SQL),
    (captures.capture_stall, captures.CAPTURE_STALL_SQL),
    (captures.crawl_progress, captures.CRAWL_PROGRESS_SQL),
    (captures.capture_quality_report, captures.CAPTURE_QUALITY_REPORT_SQL),
    (captures.edited_replies, captures.EDITED_REPLIES_SQL),
    (captures.ingest_comments, captures.INGEST_COMMENTS_SQL),
    (captures.replace_thread_comments, captures.REPLACE_THREAD_COMMENTS_SQL),
    (captures.unseen_replies, captures.UNSEEN_REPLIES_SQL),
    (captures.ingest_new_replies, captures.INGEST_NEW_REPLIES_SQL),
    (streams.stream_ingest_replies, captures.INGESTED_REPLIES_SQL),
    (streams.stream_thread_totals, captures.THREAD_TOTALS_SQL),
    (streams.stream_token_counts, comments.TOKEN_FIRSTS_SQL),
    (comments.thread_summary, comments.THREAD_SUMMARY_SQL),
]


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    base = data_dir(tables)
    assert_same(job(spark, base), base, sql)
