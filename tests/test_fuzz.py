"""Seeded random inputs checked against plain Python: page decoding and
ingestion on damaged bodies, keyword tokens and whitespace stripping on
mixed-script text. All bodies and texts are made up for the test."""

import datetime
import json
import random

import pytest
from pyspark.sql import functions as F

import capture_rules as ref
from helpers import rows_of
from murmur.functions.text import DELIMITERS, WHITESPACE, normalize_text, tokenize
from murmur.operators import payloads as PL
from murmur.operators import replies as RP
from murmur.schemas import CAPTURES

ALPHABET = list("abcXYZ019 _$'\"\\、…") + list(DELIMITERS) + ["好", "看", "😋", "𝔘", "é", "　"]


def _text(rng, n):
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, n)))


def _reply(rng):
    rpid = rng.choice([rng.randint(1, 10**12), str(rng.randint(1, 99)), 0, "", None, "0", "missing"])
    item = {} if rpid == "missing" else {"rpid": rpid}
    shape = rng.random()
    if shape < 0.7:
        item["content"] = {"message": _text(rng, 12)}
    elif shape < 0.8:
        item["content"] = None
    elif shape < 0.9:
        item["content"] = {}
    return item


def _body(rng):
    page = {"code": rng.choice([0, 0, 0, 0.0, -352, "0", None]),
            "data": {"replies": rng.choice([[_reply(rng) for _ in range(rng.randint(0, 5))],
                                            None, [], {"x": 1}])}}
    if rng.random() < 0.1:
        del page["code"]
    raw = json.dumps(page, ensure_ascii=rng.random() < 0.3).encode()
    damage = rng.random()
    if damage < 0.1:
        raw = raw[: rng.randint(0, len(raw))]
    elif damage < 0.2:
        at = rng.randint(0, len(raw))
        raw = raw[:at] + rng.choice([b"\xff", b"\xc3", b"\xe4\xb8", b"\xed\xa0\x80"]) + raw[at:]
    elif damage < 0.3:
        raw = json.dumps(raw.decode()).encode()
    elif damage < 0.35:
        raw = b"[" + raw + b"]"
    elif damage < 0.4:
        raw = _text(rng, 8).encode()
    elif damage < 0.45:
        return None
    pad = "".join(rng.choice(WHITESPACE) for _ in range(rng.randint(0, 3))).encode()
    return pad + raw + pad


@pytest.mark.parametrize("seed", [7, 8, 9])
def test_decoding_and_ingest_match_python(spark, seed):
    rng = random.Random(seed)
    t0 = datetime.datetime(2026, 1, 1)
    rows = [(f"t{rng.randint(1, 4)}", i, t0 + datetime.timedelta(seconds=i), _body(rng)) for i in range(400)]
    df = spark.createDataFrame(rows, CAPTURES)
    got = {(r.thread_id, r.page_seq): r.status for r in PL.page_status(PL.distinct_pages(df)).collect()}
    assert got == {k: ref.decode(b)[0] for k, (_, b) in ref.distinct_pages(rows).items()}
    assert rows_of(RP.ingest_comments(df)) == rows_of(spark.createDataFrame(
        ref.ingest_comments(rows), "thread_id string, num long, rpid string, content string"))


def test_tokens_and_strip_match_python(spark):
    import re

    rng = random.Random(11)
    texts = [_text(rng, 40) for _ in range(500)] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = df.select(tokenize(F.col("c")).alias("t"), normalize_text(F.col("c")).alias("n")).collect()
    split = re.compile("[" + re.escape(DELIMITERS) + "]+")
    assert [r.t for r in got] == [[w for w in split.split(t or "") if len(w) >= 2] for t in texts]
    assert [r.n for r in got] == [(t or "").strip() for t in texts]
