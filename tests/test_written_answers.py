"""Jobs over saved pages and reports on small inputs whose answers are written by hand.

All page bodies, comments and column names here are made up for the tests.
"""

import json

import pytest

from helpers import rows_of
from murmur.operators import archive as A
from murmur.operators import scoring as SC
from murmur.operators import summary as SU
from murmur.plans import archive, captures, streams
from murmur.schemas import CAPTURES, SCORED_ARCHIVE


def reply(rpid, text, *nested, **more):
    return {"rpid": rpid, "content": {"message": text}, "replies": list(nested) or None, **more}


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    """Two pages: the second repeats reply 1 with another text and has a reply without a usable id."""
    first = [reply(1, " hello ", reply(2, "answer", reply(3, "deeper")), ctime=0, reply_control={"location": "IP属地：北京"}),
             reply("4", "　")]
    second = [reply(1, "edited"), reply(0, "no id", reply(5, "kept")), reply(6, "last", ctime="1767225600")]
    rows = [("t", seq, None, bytearray(json.dumps({"code": 0, "data": {"replies": page}}).encode()))
            for seq, page in ((1, first), (2, second), (2, second))]
    base = str(tmp_path_factory.mktemp("pages"))
    spark.createDataFrame(rows, CAPTURES).write.parquet(f"{base}/captures.parquet")
    return base


def test_discussions(spark, saved):
    got = sorted(map(tuple, captures.collect_discussions(spark, saved).collect()), key=lambda r: r[1])
    assert got == [("t", "1", None, 0, " hello "), ("t", "2", "1", 1, "answer"), ("t", "3", "2", 2, "deeper"),
                   ("t", "4", None, 0, "　"), ("t", "5", None, 1, "kept"), ("t", "6", None, 0, "last")]


def always_negative():
    """A loader made inside a function, so that workers need not import this file."""
    return lambda: lambda texts: (["Negative"] * len(texts), [0.95] * len(texts))


def test_archive_from_pages(spark, saved):
    got = sorted(map(tuple, captures.build_scored_archive(spark, saved, always_negative()).collect()))
    assert got == [("t", "1", "hello", "Negative", 0.95, "1970-01-01 00:00:00", "北京"),
                   ("t", "6", "last", "Negative", 0.95, "2026-01-01 00:00:00", "未知")]


def test_replies_scored_as_they_arrive(spark, saved):
    got = {r["rpid"]: (r["content"], r["sentiment"]) for r in streams.stream_score_replies(spark, saved, always_negative()).collect()}
    assert got.keys() == {"1", "6"} and got["6"] == ("last", "Negative") and got["1"][0] in ("hello", "edited")


def test_label_timeline(spark):
    labels = ["Positive"] * 4 + ["Negative", None] * 4 + ["Neutral"]
    rows = [("long", 9000 * i, x) for i, x in enumerate(labels)] + [("short", 5, "Neutral"), ("short", 5, "Neutral")]
    got = rows_of(SU.label_timeline(spark.createDataFrame(rows, "thread_id string, num long, sentiment string")))
    assert sorted(got) == [("long", 1, 2, 0, 0, 2), ("long", 2, 2, 0, 0, 2), ("long", 3, 0, 0, 1, 2), ("long", 4, 0, 0, 1, 2),
                           ("long", 5, 0, 0, 1, 2), ("long", 6, 0, 0, 1, 2), ("short", 1, 0, 1, 0, 1), ("short", 2, 0, 1, 0, 1)]


def archive_rows(*rows):
    """Rows of (day, label, copies) in one thread and region."""
    return [("t", "text", label, "0.95", f"2026-01-{day:02d} 08:00:00", "北京") for day, label, n in rows for _ in range(n)]


def test_turning_points(spark):
    rows = archive_rows((1, "Positive", 3), (2, "Negative", 1), (2, "Positive", 1), (3, "Positive", 1), (4, "Neutral", 2),
                        (6, "Negative", 2), (7, "Positive", 1))
    got = A.turning_points(A.clean_archive(spark.createDataFrame(rows, SCORED_ARCHIVE))).orderBy("comment_date").collect()
    assert [(r[1].day, r[2], r[3].day, r[4]) for r in got] == [(6, -2, 3, 1), (7, 1, 6, -2)]


def test_reports_of_an_archive_with_other_names(spark):
    rows = archive_rows((1, "Positive", 30), (2, "Negative", 20)) + [("t", "text", "Neutral", "1", None, "上海")]
    # Two columns carry each other's names, and one that isn't mapped is called like a mapped one.
    names = ["sentiment_score", "mood", "content", "at", "a.b"]
    table = spark.createDataFrame(rows, SCORED_ARCHIVE).toDF("sentiment", *names)
    mapping = {"text": "sentiment_score", "sentiment": "mood", "score": "content", "time": "at", "region": "a.b"}
    got = archive.mapped_archive_reports(table, mapping).collect()
    assert sorted(map(tuple, got)) == [("distribution", None, 30, 0, 20, 50), ("region", "北京", 30, 0, 20, 50)]
    with pytest.raises(ValueError, match="nowhere"):
        archive.mapped_archive_reports(table, mapping | {"time": "nowhere"})


def test_candidate_model_sees_the_token_limit(spark):
    def load(max_length):
        return lambda texts: (["Positive"] * len(texts), [0.99 if len(t) > max_length else 0.5 for t in texts], [len(t) for t in texts])

    rows = [("abcdef", None), ("abc", "Negative"), (" ab ", "Negative"), ("  ", "Negative")]
    got = SC.compare_labels(spark.createDataFrame(rows, "content string, sentiment string"), load, max_length=4)
    assert set(map(tuple, got.collect())) == {(None, "Positive", 1, 1, 4), ("Negative", "Neutral", 2, 0, 5)}
