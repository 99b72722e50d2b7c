"""Capture jobs checked against a plain-Python statement of the rules, on
generated tables and on pages built here with every kind of damage."""

import datetime
import json

import pytest

import capture_rules as ref
from conftest import data_dir
from helpers import rows_of
from murmur.operators import payloads as PL
from murmur.operators import replies as RP
from murmur.plans import captures as CP
from murmur.schemas import CAPTURES

T0 = datetime.datetime(2026, 1, 1)


def page(obj) -> bytes:
    return json.dumps(obj, ensure_ascii=False).encode()


def ok_page(replies, **extra) -> bytes:
    return page({"code": 0, "data": {"replies": replies, **extra}})


def reply(rpid, message="hi"):
    return {"rpid": rpid, "content": {"message": message}}


# Made-up response pages for the test, covering the decoding rules.
BUILT = [
    ("t1", 1, ok_page([reply(11, "first"), reply("12", "second"), reply(0), reply(""), {"rpid": None}, {}])),
    ("t1", 2, b'  "' + ok_page([reply(11, "edited"), reply(13, "third")]).replace(b'"', b'\\"') + b'"  '),
    ("t1", 3, ok_page([reply(14, "ÿ is a letter here")])),
    ("t1", 4, b"[" + ok_page([reply(15)]) + b"]"),
    ("t1", 5, page({"code": -352, "data": {"replies": [reply(16)]}})),
    ("t1", 6, page({"code": 0})),
    ("t1", 7, b'{"code":0,"data":{"replies":['),
    ("t1", 8, None),
    ("t1", 9, b"\n\t" + ok_page([reply(17, " padded "), {"rpid": 18, "content": None}]) + b"\r\n"),
    ("t1", 10, ok_page(None, cursor={"next": 3, "pagination_reply": {"next_offset": ""}})),
    ("t1", 11, page({"code": "0", "data": {"replies": [reply(19)]}})),
    ("t1", 12, b'{"code":0,"data":{"replies":[{"rpid":20,"content":{"message":"x\xffy"}}]}}'),
    ("t2", 1, ok_page([reply(11, "other thread"), reply(11, "same page repeat")])),
    ("t2", 1, ok_page([reply(11, "other thread"), reply(11, "same page repeat")])),
    ("t2", 3, b"not json"),
]


@pytest.fixture(scope="module")
def built(spark):
    rows = [(t, s, T0 + datetime.timedelta(minutes=i), b) for i, (t, s, b) in enumerate(BUILT)]
    return rows, spark.createDataFrame(rows, CAPTURES)


def test_decode_status(built):
    rows, df = built
    got = {(r.thread_id, r.page_seq): r.status for r in PL.page_status(PL.distinct_pages(df)).collect()}
    expected = {k: ref.decode(b)[0] for k, (_, b) in ref.distinct_pages(rows).items()}
    assert got == expected
    assert got[("t1", 2)] == "ok" and got[("t1", 4)] == "not_object" and got[("t1", 11)] == "bad_code"


def test_ingest_matches_plain_python(built):
    rows, df = built
    got = rows_of(RP.ingest_comments(df))
    assert got == rows_of_list(ref.ingest_comments(rows))
    texts = {(r[0], r[2]): r[3] for r in got}
    assert texts[("t1", "11")] == "first" and texts[("t1", "13")] == "third"
    assert texts[("t2", "11")] == "other thread"
    assert texts[("t1", "18")] == "" and texts[("t1", "17")] == " padded "
    assert not any(rpid in ("0", "") for _, rpid in texts)


def test_invalid_bytes_are_dropped(built):
    _, df = built
    got = {(r.thread_id, r.rpid): r.content for r in RP.ingest_comments(df).collect()}
    assert got[("t1", "20")] == "xy"


def test_stall_matches_plain_python(built):
    rows, df = built
    got = rows_of(RP.capture_stall(RP.capture_yield(PL.distinct_pages(df)), limit=3).select(
        "thread_id", "page_seq", "new_count", "running_total", "streak", "exhausted"))
    assert got == rows_of_list(ref.capture_stall(rows, limit=3))


def rows_of_list(items):
    from collections import Counter
    return Counter(tuple(x) for x in items)


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_generated_tables_match_plain_python(spark, tables):
    base = data_dir(tables)
    cap = spark.read.schema(CAPTURES).parquet(f"{base}/captures.parquet")
    rows = [(r.thread_id, r.page_seq, r.captured_at, r.body) for r in cap.collect()]
    assert rows_of(CP.ingest_comments(spark, base)) == rows_of_list(ref.ingest_comments(rows))
    stall = CP.capture_stall(spark, base)
    expected = [(t, s, n, k, e) for t, s, n, _, k, e in ref.capture_stall(rows)]
    assert rows_of(stall) == rows_of_list(expected)
    status = {(r.thread_id, r.page_seq): r.status for r in CP.decode_payloads(spark, base).collect()}
    assert status == {k: ref.decode(b)[0] for k, (_, b) in ref.distinct_pages(rows).items()}
    firsts = ref.first_occurrences(rows)
    dedup = {(r.thread_id, r.rpid): (r.page_seq, r.pos, r.content) for r in CP.dedup_replies(spark, base).collect()}
    assert dedup == firsts


def test_rerun_gives_same_table(spark):
    base = data_dir("sf0.001")
    assert rows_of(CP.ingest_comments(spark, base)) == rows_of(CP.ingest_comments(spark, base))


def test_unseen_and_new_replies(spark):
    base = data_dir("odd")
    collected = {(r.thread_id, r.rpid) for r in
                 spark.read.parquet(f"{base}/collected_replies.parquet").collect()}
    unseen = CP.unseen_replies(spark, base).collect()
    assert all((r.thread_id, r.rpid) not in collected for r in unseen)
    appended = CP.ingest_new_replies(spark, base)
    assert {(r.thread_id, r.rpid) for r in appended.collect()} == {(r.thread_id, r.rpid) for r in unseen}


def test_second_load_appends_nothing_twice(spark, built, tmp_path):
    rows, df = built
    collected = spark.createDataFrame([("t1", "11", 7)], "thread_id string, rpid string, num long")
    table = str(tmp_path / "appends")
    early = df.where("page_seq <= 2")
    first = rows_of(CP.append_new_replies(spark, early, collected, table))
    assert {(r[0], r[2]): r[1] for r in first} == {("t1", "12"): 8, ("t1", "13"): 9, ("t2", "11"): 1}
    assert rows_of(CP.append_new_replies(spark, early, collected, table)) == first
    # Files of a load that stopped before it was listed don't count.
    df.limit(1).selectExpr("thread_id", "99L AS num", "'14' AS rpid").write.parquet(f"{table}/rows/stopped")
    later = rows_of(CP.append_new_replies(spark, df, collected, table))
    assert ("t1", 10, "14", "ÿ is a letter here", 3) in later
    ids = [(r[0], r[2]) for r in [*first.elements(), *later.elements()]]
    expected = {(r[0], r[2]) for r in ref.ingest_comments(rows)} - {("t1", "11")}
    assert len(ids) == len(set(ids)) and set(ids) == expected


def test_recrawl_leaves_stored_files_alone(spark, tmp_path):
    made = [("t1", 1, T0, ok_page([reply(5, "new")])), ("t3", 1, T0, None)]
    spark.createDataFrame(made, CAPTURES).write.parquet(str(tmp_path / "captures.parquet"))
    stored = [("t1", 1, "4", "old"), ("t2", 1, "6", None), ("t2", 1, "6", None), ("t3", 1, "7", "gone")]
    spark.createDataFrame(stored, "thread_id string, num long, rpid string, content string").write.parquet(
        str(tmp_path / "raw_comments.parquet"))
    files = lambda: {f: (f.stat().st_mtime_ns, f.stat().st_size) for f in (tmp_path / "raw_comments.parquet").iterdir()}
    before = files()
    got = rows_of(CP.replace_thread_comments(spark, str(tmp_path)))
    assert got == rows_of_list([("t1", 1, "5", "new"), ("t2", 1, "6", None), ("t2", 1, "6", None)])
    assert files() == before


def test_ingest_shuffles_texts_once(spark, built):
    plan = RP.first_occurrences(PL.valid_replies(PL.decode_pages(built[1])))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    pages = CP.staged_pages(spark, built[1])
    assert pages.selectExpr("explode(replies.content) AS text").where("text IS NOT NULL").isEmpty()
