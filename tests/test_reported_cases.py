"""Cases with answers written by hand: damaged JSON, odd number texts, NUL texts and two models in one session."""

import pytest
from pyspark.sql import functions as F

from murmur.functions.scores import score_as_float
from murmur.operators.payloads import decode_pages
from murmur.operators.scoring import score_sentiment
from murmur.sources.csv import read_csv, write_csv


@pytest.mark.parametrize("body, status", [
    ('{"code":1,"code":0,"data":{"replies":[]}}', "ok"),
    ('{"code":0} {"x":1}', "not_json"), ('{"code":0} junk}', "not_json"),
    ('{"code":0}] junk}', "not_json"), ('{"code":0}} junk}', "not_json"), ('{"code":0},{"b":2}', "not_json"),
    (' {"code":0}\n', "ok")])
def test_page_bodies(spark, body, status):
    pages = spark.createDataFrame([("t", 1, None, bytearray(body.encode()))],
                                  "thread_id string, page_seq long, captured_at timestamp, body binary")
    assert decode_pages(pages).first()["status"] == status


def test_score_texts(spark):
    texts = ["0.5d", "0.5f", "0x1p-1", " 9.9e-1 ", "1", ".5"]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(score_as_float(F.col("s")).alias("x")).collect()
    assert [None if r["x"] is None else round(r["x"], 4) for r in rows] == [None, None, None, 0.99, 1.0, 0.5]


def test_nul_text_survives_csv(spark, tmp_path):
    rows = [("a", "\x00"), ("b", None), ("c", "")]
    df = spark.createDataFrame(rows, "k string, v string")
    write_csv(df, str(tmp_path / "x"))
    assert sorted(tuple(r) for r in read_csv(spark, str(tmp_path / "x"), df.schema).collect()) == sorted(rows)


def test_two_models_in_one_session(spark):
    df = spark.createDataFrame([("t", i, "text") for i in range(20)], "thread_id string, num long, content string")

    def loader(label):
        return lambda: lambda texts: ([label] * len(texts), [0.99] * len(texts))

    for _ in range(3):
        for label in ("Positive", "Negative"):
            assert {r["sentiment"] for r in score_sentiment(df, loader(label)).collect()} == {label}
