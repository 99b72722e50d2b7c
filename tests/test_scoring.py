"""Scoring: the Arrow-batched model path against the same model in native
expressions, the neutral rule, and the approximate reports' bounds."""

from pyspark.sql import functions as F

from conftest import data_dir
from helpers import rows_of
from murmur.operators import approx as AP
from murmur.operators import keywords as KW
from murmur.operators import scoring as SC
from murmur.sources.tables import read_table

def refusing_loader():
    raise RuntimeError("the model must not load for an empty input")


def test_udf_and_native_scorers_agree(spark):
    raw = read_table(spark, data_dir("sf0.001"), "raw_comments")
    udf = SC.score_sentiment(raw)
    native = SC.score_sentiment(raw, native=True)
    cols = ["thread_id", "num", "rpid", "content", "sentiment"]
    assert rows_of(udf.select(*cols)) == rows_of(native.select(*cols))
    bad = udf.where((F.col("sentiment_score") < 0.94) != (F.col("sentiment") == "Neutral")).count()
    assert bad == 0
    assert udf.where(F.length("content") == 0).count() == 0


def test_equal_texts_get_equal_scores(spark):
    raw = read_table(spark, data_dir("odd"), "raw_comments")
    scored = SC.score_sentiment(raw)
    per_text = scored.groupBy("content").agg(F.count_distinct("sentiment", "sentiment_score").alias("k"))
    assert per_text.where(F.col("k") > 1).count() == 0


def test_empty_input_loads_no_model(spark):
    empty = spark.createDataFrame([("t", 1, "1", "  ")], "thread_id string, num long, rpid string, content string")
    assert SC.score_sentiment(empty, refusing_loader).count() == 0


def test_approx_shares_within_bound(spark):
    scored = read_table(spark, data_dir("sf0.01"), "scored_comments")
    est = AP.approx_sentiment_shares(scored, eps=0.01, delta=0.01, seed=7).first()
    n = scored.count()
    for name, lab in (("pos", "Positive"), ("neu", "Neutral"), ("neg", "Negative")):
        exact = scored.where(F.col("sentiment") == lab).count() / n
        assert abs(est[name] - exact) <= 0.01
    assert est.sample_rows >= 1


def test_approx_top_keywords_bounds(spark):
    scored = read_table(spark, data_dir("sf0.01"), "scored_comments")
    exact = {r.token: r.n for r in KW.token_counts(scored).collect()}
    total = sum(exact.values())
    est = {r.token: r.n_est for r in AP.approx_top_keywords(scored, k=100, eps=0.001).collect()}
    assert len(est) == min(100, len(exact))
    assert all(abs(exact[t] - v) <= 0.001 * total for t, v in est.items())
    m = sorted(exact.values(), reverse=True)[min(100, len(exact)) - 1]
    assert all(t in est for t, v in exact.items() if v >= m + 0.002 * total)
