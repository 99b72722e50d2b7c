"""Stances, topics, platforms, sentiment stretches, an own model and published comments.

All comments, page bodies, user names and secrets here are made up for the tests.
"""

import glob
import hashlib
import hmac
import json
import math
import os
from collections import Counter

import numpy as np
import pytest

from conftest import data_dir
from helpers import assert_same
from murmur.functions.text import DELIMITERS
from murmur.operators import archive as A
from murmur.operators import privacy, stance, topics, training
from murmur.operators.scoring import score_sentiment
from murmur.plans import opinions
from murmur.schemas import CAPTURES, SCORED_ARCHIVE
from murmur.session import work_root


def keywords(text):
    return [t for t in text.translate(str.maketrans(dict.fromkeys(DELIMITERS, " "))).split(" ") if len(t) >= 2]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(opinions.compare_platforms, opinions.COMPARE_PLATFORMS_SQL),
                                      (opinions.sentiment_clusters, opinions.SENTIMENT_CLUSTERS_SQL)])
def test_jobs_equal_their_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), data_dir(folder), sql)


def test_stances_see_titles_and_texts(spark):
    def loader():
        return lambda titles, texts: (["support" if t in x else "neutral" for t, x in zip(titles, texts)], [len(t) / 10 for t in titles])

    threads = spark.createDataFrame([("a", "cats")], "thread_id string, title string")
    comments = spark.createDataFrame([("a", 1, "I like cats", "Positive"), ("a", 2, " dogs", None), ("a", 3, "dogs", None), ("b", 1, None, "Neutral")],
                                     "thread_id string, num long, content string, sentiment string")
    judged = stance.score_stance(comments, threads, loader, batch_size=2)
    assert {tuple(r) for r in stance.stance_report(judged).collect()} == {
        ("a", "support", "Positive", 1, 0.4), ("a", "neutral", None, 2, 0.4), ("b", "support", "Neutral", 1, 0.0)}


def test_stretches_of_one_sentiment(spark):
    at = lambda second: f"2026-03-01 23:59:{second:02d}" if second < 60 else f"2026-03-02 00:00:{second - 60:02d}"
    moods = [(s, "Positive") for s in (50, 51, 52, 52, 61)]  # across midnight
    moods += [(62, "Neutral"), (63, "Positive"), (64, "Positive"), (64, "Negative")]  # a mixed second ends the stretch
    moods += [(s, "Negative") for s in range(65, 69)] + [(70, "Positive")] + [(s, "Negative") for s in (71, 71, 71, 71, 71)]
    rows = [("t", "x", mood, "0.95", at(s), None) for s, mood in moods] + [("t", "x", "Negative", "0.95", "2026-03-02", None), ("t", "x", "Negative", "2", at(60), None)]
    got = A.sentiment_clusters(spark.createDataFrame(rows, SCORED_ARCHIVE)).collect()
    assert {tuple(r) for r in got} == {("t", at(50), at(63), "Positive", 6), ("t", at(71), at(71), "Negative", 5)}


@pytest.mark.parametrize("slice_size", [1 << 19, 100])
def test_topics_are_near_their_comments(spark, slice_size):
    comments = spark.read.parquet(os.path.join(data_dir("sf0.001"), "scored_comments.parquet"))
    members = topics.group_topics(comments, slice_size=slice_size)
    topic = {(r["thread_id"], r["num"]): r["topic"] for r in members.collect()}
    texts = {(r["thread_id"], r["num"]): Counter(keywords(r["content"])) for r in comments.collect()}
    texts = {k: v for k, v in texts.items() if v}
    assert topic.keys() == texts.keys() and len(set(topic.values())) <= 12 and min(topic.values()) >= 1
    place = {t: i for i, t in enumerate(sorted({t for own in texts.values() for t in own}))}
    vectors = np.zeros((len(texts), len(place)))
    for row, own in zip(vectors, texts.values()):
        for t, n in own.items():
            row[place[t]] = n
        row /= np.linalg.norm(row)

    def distances(groups):
        names = sorted(set(groups))
        means = np.array([vectors[[g == name for g in groups]].mean(axis=0) for name in names])
        far = ((vectors[:, None] - means[None]) ** 2).sum(axis=2)
        return far, far[np.arange(len(groups)), [names.index(g) for g in groups]]

    far, own = distances([topic[k] for k in texts])
    assert (far.min(axis=1) < own - 1e-6).mean() <= 0.001
    uses = Counter(t for words in texts.values() for t in words)
    common = sorted(uses, key=lambda t: (-uses[t], t))[:11]
    assert own.sum() <= distances([min([common.index(t) for t in words if t in common], default=11) for words in texts.values()])[1].sum() + 1e-9
    report = {r["topic"]: r for r in topics.describe_topics(members, 3).collect()}
    assert {t: r["n"] for t, r in report.items()} == Counter(topic.values()) and all(1 <= len(r["keywords"]) <= 3 for r in report.values())
    assert topics.group_topics(comments.limit(0)).count() == 0


@pytest.mark.parametrize("slice_size", [1 << 20, 300])
def test_trained_model_is_near_the_best(spark, tmp_path, slice_size):
    archive = spark.read.schema(SCORED_ARCHIVE).parquet(os.path.join(data_dir("sf0.001"), "scored_archive.parquet"))
    path = str(tmp_path / "model")
    training.train_keyword_weights(archive, slice_size=slice_size).write.parquet(path)
    weights = {r["keyword"]: r["weight"] for r in spark.read.parquet(path).collect()}
    rows = [(sorted(set(keywords(r["content"]))), r["sentiment"] == "Positive") for r in archive.collect()
            if r["content"] is not None and r["sentiment"] in ("Positive", "Negative")]
    names = sorted({t for own, _ in rows for t in own})
    assert weights.keys() == {*names, None}
    x = np.zeros((len(rows), len(names) + 1))
    x[:, -1] = 1
    for row, (own, _) in zip(x, rows):
        row[[names.index(t) for t in own]] = 1
    sign = np.array([1 if positive else -1 for _, positive in rows])
    penalty = np.r_[np.ones(len(names)), 0]
    loss = lambda w: np.logaddexp(0, -sign * (x @ w)).sum() + (penalty * w ** 2).sum() / 2
    best = np.zeros(len(names) + 1)
    for _ in range(12):  # Newton's method
        chance = 1 / (1 + np.exp(-sign * (x @ best)))
        slope = x.T @ (-sign * (1 - chance)) + penalty * best
        best -= np.linalg.solve(x.T * (chance * (1 - chance)) @ x + np.diag(penalty), slope)
    assert loss(np.array([weights[t] for t in [*names, None]])) <= 1.001 * loss(best)

    texts = spark.createDataFrame([(" ".join(own) or "?",) for own, _ in rows[:50]], "content string")
    scored = score_sentiment(texts, training.keyword_model(path), threshold=0.0).collect()
    for (own, _), row in zip(rows, scored):
        chance = 1 / (1 + math.exp(-weights[None] - sum(weights[t] for t in own)))
        assert row["sentiment"] == ("Positive" if chance >= 0.5 else "Negative")
        assert row["sentiment_score"] == pytest.approx(max(chance, 1 - chance))


def written_tables(spark):
    return set(glob.glob(os.path.join(work_root(spark).removeprefix("file:"), "murmur", "*", "*")))


@pytest.mark.parametrize("job, table, loose, strict", [
    (topics.group_topics, "scored_comments", {"misplaced": 0.9}, {"misplaced": 0.0}),
    (training.train_keyword_weights, "scored_archive", {"tolerance": 0.5}, {"tolerance": 1e-5})])
def test_more_passes_write_no_more_keywords(spark, job, table, loose, strict):
    rows = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{table}.parquet"))
    counts = []
    for limits in (loose, strict):
        before = written_tables(spark)
        job(rows, **limits)
        schemas = [spark.read.parquet(path).schema.simpleString() for path in written_tables(spark) - before]
        counts.append(sum(any(name in schema for name in ("token:", "words:", "keyword:", "own:array")) for schema in schemas))
    assert 0 < counts[0] == counts[1]


def test_training_needs_both_labels(spark):
    rows = [("t", "good", "Positive", None, None, None), ("t", None, "Negative", None, None, None), ("t", "bad", "negative", None, None, None)]
    with pytest.raises(ValueError, match="both labels"):
        training.train_keyword_weights(spark.createDataFrame(rows, SCORED_ARCHIVE))


def test_published_comments_name_nobody(spark):
    reply = lambda rpid, text, **more: {"rpid": rpid, "content": {"message": text}, **more}
    pages = [("t", 1, [reply(1, " @小明: hi @@Bob,@ x@a_b！", mid=42, member={"uname": "Zoe"}), reply(0, "no id", mid=1), reply(2, None, mid="42")]),
             ("t", 2, [reply(1, "later", mid=43), reply(3, "me@home", mid=None), reply(4, "", mid="")]), ("u", 1, [reply(9, "@", mid=420)])]
    rows = [(t, seq, None, bytearray(json.dumps({"code": 0, "data": {"replies": page}}).encode())) for t, seq, page in pages]
    captures = spark.createDataFrame(rows, CAPTURES)
    name = lambda mid: hmac.new(b"made up", mid.encode(), hashlib.sha256).hexdigest()
    published = privacy.anonymize_comments(captures, b"made up")
    assert published.columns == ["thread_id", "num", "author", "content"]
    assert sorted(map(tuple, published.collect())) == [
        ("t", 1, name("42"), " @某人: hi @@某人,@ x@某人！"), ("t", 2, name("42"), ""), ("t", 3, None, "me@某人"), ("t", 4, None, ""), ("u", 1, name("420"), "@")]
    assert "made up" not in published._jdf.queryExecution().toString()
    with pytest.raises(ValueError, match="secret"):
        privacy.anonymize_comments(captures, b"")
