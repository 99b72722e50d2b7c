"""Streams over several micro-batches, with a restart and a replayed batch,
compared with the batch jobs over the same rows."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from helpers import rows_of
from murmur.operators import keywords as KW
from murmur.operators import payloads as PL
from murmur.operators import replies as RP
from murmur.operators import summary as SU
from murmur.schemas import CAPTURES, SCORED_COMMENTS
from murmur.streaming import ingest as SI
from murmur.streaming import summary as SS
from murmur.streaming.sinks import latest_rows

PARTS = 4


def split_table(spark, src, schema, dest, key):
    """Write the table as PARTS Parquet folders, one per hash bucket of ``key``."""
    df = spark.read.schema(schema).parquet(src)
    bucket = F.pmod(F.hash(key), F.lit(PARTS))
    for i in range(PARTS):
        df.where(bucket == i).coalesce(1).write.parquet(os.path.join(dest, f"part{i}"))
    return [os.path.join(dest, f"part{i}") for i in range(PARTS)]


def feed(parts, source, upto):
    """Move the first ``upto`` parts' files into the stream's source folder."""
    os.makedirs(source, exist_ok=True)
    for i, part in enumerate(parts[:upto]):
        for name in os.listdir(part):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(source, f"{i}-{name}")):
                with open(os.path.join(part, name), "rb") as f_in, \
                        open(os.path.join(source, f"{i}-{name}"), "wb") as f_out:
                    f_out.write(f_in.read())


def drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture(scope="module")
def capture_parts(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("capture-parts")
    base = data_dir("odd")
    return base, split_table(spark, f"{base}/captures.parquet", CAPTURES, str(root / "parts"), "page_seq")


def test_reply_ingest_survives_restart_and_replay(spark, capture_parts, tmp_path):
    base, parts = capture_parts
    source, sink, ckpt = str(tmp_path / "src"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    feed(parts, source, 2)
    run(SI.start_reply_ingest(SI.read_capture_stream(spark, source, max_files=1), sink, ckpt))
    drop_last_commit(ckpt)
    feed(parts, source, PARTS)
    run(SI.start_reply_ingest(SI.read_capture_stream(spark, source, max_files=1), sink, ckpt))
    out = spark.read.parquet(sink)
    keys = [(r.thread_id, r.rpid) for r in out.collect()]
    assert len(keys) == len(set(keys))
    captures = spark.read.schema(CAPTURES).parquet(f"{base}/captures.parquet")
    expected = {(r.thread_id, r.rpid) for r in RP.first_occurrences(PL.valid_replies(PL.distinct_pages(captures))).collect()}
    assert set(keys) == expected


def test_thread_totals_and_progress(spark, capture_parts, tmp_path):
    base, parts = capture_parts
    source = str(tmp_path / "src")
    feed(parts, source, 2)
    sink, ckpt = str(tmp_path / "totals"), str(tmp_path / "totals-ckpt")
    psink, pckpt = str(tmp_path / "progress"), str(tmp_path / "progress-ckpt")
    run(SI.start_thread_totals(SI.read_capture_stream(spark, source, max_files=1), sink, ckpt))
    run(SI.start_capture_progress(SI.read_capture_stream(spark, source, max_files=1), psink, pckpt))
    feed(parts, source, PARTS)
    run(SI.start_thread_totals(SI.read_capture_stream(spark, source, max_files=1), sink, ckpt))
    run(SI.start_capture_progress(SI.read_capture_stream(spark, source, max_files=1), psink, pckpt))
    totals = latest_rows(spark.read.parquet(sink), ["thread_id"])
    captures = spark.read.schema(CAPTURES).parquet(f"{base}/captures.parquet")
    firsts = RP.first_occurrences(PL.valid_replies(PL.distinct_pages(captures)))
    expected = firsts.groupBy("thread_id").agg(F.count(F.lit(1)).alias("total_comments"))
    assert rows_of(totals) == rows_of(expected)
    progress = spark.read.parquet(f"{psink}/pages")
    pages = progress.select("thread_id", "page_seq").collect()
    assert len(pages) == len(set(pages)) == captures.select("thread_id", "page_seq").distinct().count()
    new_total = progress.agg(F.sum("new_count")).first()[0]
    assert new_total == firsts.count()
    bad = progress.where((F.col("new_count") > 0) & (F.col("streak") != 0)).count()
    assert bad == 0


def expected_progress(batches, limit):
    """Per page its new ids, streak and whether its thread is exhausted, page by page."""
    seen, counted, streaks, over, out = set(), set(), {}, set(), []
    for batch_id, batch in enumerate(batches):
        for thread, page, ids in sorted(batch):
            if (thread, page) in counted:
                continue
            counted.add((thread, page))
            new = {(thread, i) for i in ids} - seen
            seen |= new
            streaks[thread] = 0 if new else streaks.get(thread, 0) + 1
            if streaks[thread] >= limit:
                over.add(thread)
            out.append((thread, page, len(new), streaks[thread], thread in over, batch_id))
    return sorted(out)


def test_progress_carries_state_over_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SI, "FULL_STATE_EVERY", 2)
    # Pages made up for this test: thread, page and reply ids. Pages come late, twice, and with known ids only.
    batches = [[("a", 1, [1, 2]), ("a", 2, [2, 2, 3]), ("b", 1, [1])],
               [("a", 5, [1]), ("a", 4, [3]), ("c", 1, [])],
               [("a", 5, [1]), ("a", 6, []), ("b", 2, [0, 1])],
               [("b", 3, []), ("b", 4, [1]), ("a", 3, [9])],
               [("a", 7, [9]), ("c", 2, [5]), ("b", 1, [1])]]
    source, sink, ckpt = (str(tmp_path / name) for name in ("src", "sink", "ckpt"))
    body = lambda ids: json.dumps({"code": 0, "data": {"replies": [{"rpid": i} for i in ids]}}).encode()
    for batch in batches:
        rows = [(thread, page, datetime.datetime(2026, 1, page), body(ids)) for thread, page, ids in batch]
        spark.createDataFrame(rows, CAPTURES).coalesce(1).write.mode("append").parquet(source)
        run(SI.start_capture_progress(SI.read_capture_stream(spark, source), sink, ckpt, limit=3))
    drop_last_commit(ckpt)
    run(SI.start_capture_progress(SI.read_capture_stream(spark, source), sink, ckpt, limit=3))
    got = spark.read.parquet(f"{sink}/pages").select("thread_id", "page_seq", "new_count", "streak", "exhausted", "batch_id")
    valid = [[(t, p, [i for i in ids if i]) for t, p, ids in batch] for batch in batches]
    assert sorted(map(tuple, got.collect())) == expected_progress(valid, 3)


@pytest.fixture(scope="module")
def scored_parts(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("scored-parts")
    base = data_dir("sf0.001")
    return base, split_table(spark, f"{base}/scored_comments.parquet", SCORED_COMMENTS, str(root / "parts"), "num")


def test_counts_and_summary_equal_batch(spark, scored_parts, tmp_path):
    base, parts = scored_parts
    source = str(tmp_path / "src")
    feed(parts, source, 2)
    folders = {name: (str(tmp_path / name), str(tmp_path / f"{name}-ckpt")) for name in ("labels", "tokens", "summary")}
    starters = {"labels": SS.start_label_counts, "tokens": SS.start_token_counts, "summary": SS.start_summary}

    def run_all():
        for name, start in starters.items():
            run(start(SS.read_scored_stream(spark, source, max_files=1), *folders[name]))

    run_all()
    drop_last_commit(folders["summary"][1])
    feed(parts, source, PARTS)
    run_all()
    scored = spark.read.schema(SCORED_COMMENTS).parquet(f"{base}/scored_comments.parquet")
    assert rows_of(SS.current_label_counts(spark, folders["labels"][0])) == rows_of(SU.label_counts(scored))
    stats = KW.token_stats(scored).select(
        "token", "n", F.col("first.thread_id"), F.col("first.num"), F.col("first.pos"))
    assert rows_of(SS.current_token_counts(spark, folders["tokens"][0])) == rows_of(stats)
    assert rows_of(SS.current_summary(spark, folders["summary"][0])) == rows_of(SU.summary(scored))
