"""Column functions and small operators on rows built here."""

import math
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import rows_of
from murmur.functions.scores import neutralize, score_as_float
from murmur.functions.text import normalize_text, tokenize
from murmur.operators.keywords import token_stats
from murmur.operators.sequence import ordered_runs, top_k_per_group
from murmur.operators.summary import timeline
from murmur.schemas import RAW_COMMENTS, SCORED_ARCHIVE
from murmur.sources.csv import read_archive_csv, read_csv, write_csv


def test_tokens_follow_the_rules(spark):
    text = "好看[微笑] Good,good、ok… @小明_a 😋 😋😋 it's 9.99%"
    got = spark.createDataFrame([(text,), (None,)], "c string").select(tokenize(F.col("c")).alias("t")).collect()
    assert got[0].t == ["好看", "微笑", "Good", "good、ok…", "小明_a", "😋😋", "it's", "99"]
    assert got[1].t == []


def _python_tokens(text):
    import re

    from murmur.functions.text import DELIMITERS
    runs = re.split("[" + re.escape(DELIMITERS) + "]+", text or "")
    return [t for t in runs if len(t) >= 2]


def test_tokens_match_plain_python(spark):
    # Made-up comment texts with delimiters at the edges, runs of mixed
    # delimiters, emoji outside the basic plane and text of delimiters only.
    texts = [",,a,bb,,ccc.", "  leading and trailing  ", "【标题】（注）“引”‘号’￥100", "x-y_z+w=v~u",
             "𝔘𝔫𝔦 𝔠𝔬𝔡𝔢😀😀|a\\b/c", "\u3000\u2028\u205f", "a\tb\nc\rdd\x0bee\x0cff\x1cgg\x85hh",
             "", None, "重复 重复 重复", "@@@@", "NA null nan"]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r.t for r in df.select(tokenize(F.col("c")).alias("t")).collect()]
    assert got == [_python_tokens(t) for t in texts]


def test_whitespace_strip_matches_python(spark):
    samples = ["　 ok 好　\t", "\x1c\x1dx\x85", "   a b  ", "", None, "NA"]
    df = spark.createDataFrame([(s,) for s in samples], "c string")
    got = [r.n for r in df.select(normalize_text(F.col("c")).alias("n")).collect()]
    assert got == [(s or "").strip() for s in samples]


@pytest.mark.parametrize("n", [0, 1, 5, 6, 7, 40, 1000])
def test_timeline(spark, n):
    got = spark.range(1).select(timeline(F.lit(n)).alias("t")).first().t
    assert got == [max(1, n // 6)] * min(6, n)


def test_score_text_and_threshold(spark):
    texts = [" 0.97 ", "inf", "NaN", "1.00000001", "1e-1", "abc", "", "0.94", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.f for r in df.select(score_as_float(F.col("s")).alias("f")).collect()]
    assert got[0] == pytest.approx(0.97) and got[1] == math.inf and math.isnan(got[2])
    assert got[3] == 1.0 and got[5] is None and got[6] is None and got[8] is None
    labels = spark.createDataFrame([("Positive", 0.94), ("Negative", 0.9399999), (None, 0.5), ("Positive", None)],
                                   "l string, s double")
    out = [r.x for r in labels.select(neutralize(F.col("l"), F.col("s")).alias("x")).collect()]
    assert out == ["Positive", "Neutral", "Neutral", "Positive"]


def test_ordered_runs_across_blocks(spark):
    rows = [("a", s, (s * 7) % 3) for s in range(1, 60)] + [("b", s * 5, 0) for s in range(1, 9)]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    got = ordered_runs(df, ["k"], "seq", "v", F.col("v") > 0, block_size=4)
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    idx = df.withColumn("idx", F.row_number().over(Window.partitionBy("k").orderBy("seq")))
    expected = (idx.withColumn("running_total", F.sum("v").over(w))
                .withColumn("last_flagged", F.max(F.when(F.col("v") > 0, F.col("idx"))).over(w)))
    cols = ["k", "seq", "v", "idx", "running_total", "last_flagged"]
    assert rows_of(got.select(*cols)) == rows_of(expected.select(*cols))


def test_salted_top_k_is_exact(spark):
    rows = [("g", f"t{i}", (i * 37) % 11) for i in range(200)] + [("h", "x", 1)]
    df = spark.createDataFrame(rows, "g string, token string, n long")
    order = [F.col("n").desc(), F.col("token").asc()]
    got = top_k_per_group(df, ["g"], order, 5, salt_col="token", salt_buckets=7)
    plain = top_k_per_group(df, ["g"], order, 5)
    assert rows_of(got) == rows_of(plain)


def test_first_occurrences_leave_out_their_group(spark):
    rows = [("a", 2, "xx yy"), ("a", 1, "yy"), ("a", 1, "yy"), ("b", 1, "yy xx"), ("b", None, ""), (None, 1, None)]
    comments = spark.createDataFrame(rows, "thread_id string, num long, content string")
    stats = token_stats(comments, by=["thread_id"])
    assert stats.schema["first"].dataType.names == ["num", "pos"]
    assert rows_of(stats) == rows_of(spark.createDataFrame(
        [("a", "xx", 1, (2, 0)), ("a", "yy", 3, (1, 0)), ("b", "yy", 1, (1, 0)), ("b", "xx", 1, (1, 1))],
        "thread_id string, token string, n long, first struct<num long, pos int>"))


@pytest.mark.parametrize("limit", ["1000", "4"])
def test_salted_top_k_moves_few_rows(spark, limit):
    # One group holds most rows; there are null groups and tokens, equal rows and an order with ties in n.
    rows = [("hot", f"t{i}", i % 7) for i in range(900)] + [(None, None, 1), (None, "a", None), ("h", "x", 1), ("h", "x", 1)]
    df = spark.createDataFrame(rows, "g string, token string, n long").repartition(3)
    order = [F.col("n").desc(), F.col("token").asc()]
    expected = rows_of(df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("rank <= 5"))
    old = {c: spark.conf.get(c) for c in ("spark.sql.optimizer.windowGroupLimitThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", limit)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        got = top_k_per_group(df, ["g"], order, 5, salt_col="token")
        assert rows_of(got) == expected
        moved = exchanged_rows(got._jdf.queryExecution().executedPlan())
    finally:
        for c, value in old.items():
            spark.conf.set(c, value)
    # Rows moved to spread the input come last; before them each of its 3 tasks moves 5 rows of the group.
    assert len(moved) == 3 and (moved[1] <= 3 * 5 + 4) == (limit == "1000")


def exchanged_rows(plan) -> list[int]:
    """Rows written by each shuffle of a plan that has run, the last shuffle first."""
    own = [plan.metrics().apply("shuffleRecordsWritten").value()] if plan.nodeName() == "Exchange" else []
    return own + [n for i in range(plan.children().size()) for n in exchanged_rows(plan.children().apply(i))]


# Made-up comment rows for the round trip, with text that CSV tends to damage.
ODD_TEXTS = ["plain", " padded\t", "line\nbreak", "cr\ronly", "crlf\r\nend", 'say "hi"', "a,b", "",
             "　wide　", "😋", "NA", "null", None, "   "]


def test_comment_csv_round_trip(spark, tmp_path):
    rows = [("BV1", i, str(100 + i), t) for i, t in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(rows, RAW_COMMENTS)
    path = str(tmp_path / "export")
    write_csv(df, path)
    write_csv(df, path)
    assert rows_of(read_csv(spark, path, RAW_COMMENTS)) == rows_of(df)


def test_archive_csv_with_bom_and_crlf(spark, tmp_path):
    def q(v):
        return "" if v is None else '"' + v.replace('"', '""') + '"'
    rows = [("BV1", t, "Positive", " 0.97", "2026-01-02 03:04:05", "北京") for t in ODD_TEXTS]
    path = tmp_path / "archive.csv"
    with open(path, "wb") as f:
        f.write(("﻿" + ",".join(q(c) for c in SCORED_ARCHIVE.fieldNames()) + "\r\n").encode())
        for r in rows:
            f.write((",".join(q(v) for v in r) + "\r\n").encode())
    got = read_archive_csv(spark, str(path))
    assert got.columns == SCORED_ARCHIVE.fieldNames()
    assert rows_of(got) == rows_of(spark.createDataFrame(rows, SCORED_ARCHIVE))


def test_missing_archive_file_fails(spark, tmp_path):
    with pytest.raises(Exception):
        read_archive_csv(spark, os.path.join(str(tmp_path), "absent.csv")).collect()
