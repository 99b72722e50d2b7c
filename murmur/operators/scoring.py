"""Sentiment scoring: a caller-supplied model run as an Arrow-batched UDF.

A model is given as a loader: a callable, without arguments or with
``max_length``, returning
``predict(texts) -> (labels, probabilities)`` for a list of texts, where each
label is Positive or Negative and its probability lies in [0.5, 1]. The
loader runs at most once per Python worker, on the first non-empty batch, so
an empty input never loads the model.

``LexiconModel`` is a small deterministic model built from cue-word lists.
It has the same formula as native Spark expressions (``lexicon_columns``),
which lets the UDF path be checked against a plan without Python.
"""

from __future__ import annotations

import hashlib
import inspect
import math
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.config import INFERENCE_BATCH, MAX_MODEL_TOKENS, NEUTRAL_THRESHOLD
from murmur.functions.scores import is_valid_label, neutralize
from murmur.functions.text import normalize_text
from murmur.session import ship_package

Predictor = Callable[[list], tuple]

# Cue words of the lexicon model: praise and complaint phrases common in
# video comments, in Chinese and English.
POSITIVE_CUES = (
    "好看", "喜欢", "支持", "不错", "真棒", "太棒", "厉害", "感谢", "谢谢", "精彩", "推荐",
    "三连", "已收藏", "收藏了", "绝绝子", "开心", "好听", "优秀", "说得太对", "学到了",
    "赞", "爱了", "期待", "respect", "love", "great", "nice", "good", "amazing", "fine",
)
NEGATIVE_CUES = (
    "失望", "太贵", "很差", "垃圾", "难看", "无聊", "一般般", "不太行", "血亏", "好糊",
    "退货", "差评", "恶心", "讨厌", "骗", "坑", "烂", "心疼", "翻车", "离谱",
    "bad", "boring", "terrible", "awful", "worst", "hate",
)


def _alternation(words) -> str:
    # Longest words first, so a longer cue wins over a prefix of it.
    return "|".join(re.escape(w) for w in sorted(words, key=lambda w: (-len(w), w)))


POSITIVE_PATTERN = _alternation(POSITIVE_CUES)
NEGATIVE_PATTERN = _alternation(NEGATIVE_CUES)

# Probability of the lexicon model: logistic in the cue margin. One clear cue
# passes the neutral threshold, none or a draw doesn't.
LEXICON_BIAS = 0.8
LEXICON_SLOPE = 2.2


def first_tokens(n: int) -> str:
    """A pattern, read alike by Python and Java, for a text's first ``n`` tokens."""
    return rf"^(?:[\t-\r ]*+(?:[A-Za-z0-9]++|[^A-Za-z0-9\t-\r ])){{0,{n}}}+"


def lexicon_probability(margin: int) -> float:
    return 1.0 / (1.0 + math.exp(-(LEXICON_BIAS + LEXICON_SLOPE * abs(margin))))


class LexiconModel:
    """Cue-word model: label by the sign of (positive - negative) cue hits.

    It reads at most ``max_length`` tokens of each text; a token is a run of
    ASCII letters and digits or any other single character but white space.
    """

    def __init__(self, max_length: int = MAX_MODEL_TOKENS):
        self._start = re.compile(first_tokens(max_length))
        self._pos = re.compile(POSITIVE_PATTERN)
        self._neg = re.compile(NEGATIVE_PATTERN)

    def __call__(self, texts):
        labels, probs = [], []
        for t in texts:
            t = self._start.match(t)[0]
            margin = len(self._pos.findall(t)) - len(self._neg.findall(t))
            labels.append("Positive" if margin >= 0 else "Negative")
            probs.append(lexicon_probability(margin))
        return labels, probs


def lexicon_loader(max_length: int = MAX_MODEL_TOKENS) -> Predictor:
    return LexiconModel(max_length)


def lexicon_columns(text: Column, max_length: int = MAX_MODEL_TOKENS) -> tuple[Column, Column]:
    """The lexicon model as native expressions: (label, probability)."""
    t = F.regexp_substr(text, F.lit(first_tokens(max_length)))
    margin = F.regexp_count(t, F.lit(POSITIVE_PATTERN)) - F.regexp_count(t, F.lit(NEGATIVE_PATTERN))
    label = F.when(margin >= 0, F.lit("Positive")).otherwise(F.lit("Negative"))
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(LEXICON_BIAS) + F.lit(LEXICON_SLOPE) * F.abs(margin))))
    return label, prob


# The worker's model and the key of the loader that made it.
_LOADED: dict[str, Predictor] = {}


def _model(key: str, loader: Callable[..., Predictor], max_length: int) -> Predictor:
    if key not in _LOADED:
        _LOADED.clear()
        takes_length = "max_length" in inspect.signature(loader).parameters
        _LOADED[key] = loader(max_length=max_length) if takes_length else loader()
    return _LOADED[key]


def model_udf(loader: Callable[..., Predictor], batch_size: int = INFERENCE_BATCH, max_length: int = MAX_MODEL_TOKENS):
    """Iterator pandas UDF: text -> struct<label string, score double, tokens bigint>.

    ``tokens`` is the length of the whole text in model tokens, if the model
    returns that as a third list.

    Arrow carries whole record batches to the worker; the model sees slices
    of ``batch_size`` texts. A worker keeps one model. It is known by the
    loader's content, so equal loaders share it, also those of notebooks, and
    another loader never gets it.
    """
    key = hashlib.sha256(cloudpickle.dumps((loader, max_length))).hexdigest()

    @F.pandas_udf("label string, score double, tokens long")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            labels, probs, tokens = [], [], []
            if len(texts):
                predict = _model(key, loader, max_length)
                values = texts.tolist()
                for i in range(0, len(values), batch_size):
                    lab, pr, *counts = predict(values[i:i + batch_size])
                    labels.extend(lab)
                    probs.extend(float(p) for p in pr)
                    tokens.extend(counts[0] if counts else [None] * len(lab))
            yield pd.DataFrame({"label": labels, "score": probs, "tokens": pd.Series(tokens, dtype="Int64")})

    return score


def clean_comment_text(comments: DataFrame, text_col: str = "content") -> DataFrame:
    """Normalise text and drop comments that end up empty; num keeps its gaps."""
    return (comments.withColumn(text_col, normalize_text(F.col(text_col)))
            .where(F.length(text_col) > 0))


def score_sentiment(comments: DataFrame, loader: Callable[[], Predictor] | None = None,
                    text_col: str = "content", batch_size: int = INFERENCE_BATCH,
                    threshold: float = NEUTRAL_THRESHOLD, native: bool = False,
                    max_length: int = MAX_MODEL_TOKENS) -> DataFrame:
    """Normalise, drop blank comments, score and apply the neutral threshold.

    Adds ``sentiment`` and ``sentiment_score``. With ``native=True`` the
    lexicon model runs as Spark expressions instead of through the UDF. The
    model reads at most ``max_length`` of its own tokens of a text: a loader
    with a parameter of that name gets the limit and has to keep it.
    """
    cleaned = clean_comment_text(comments, text_col)
    if native:
        label, prob = lexicon_columns(F.col(text_col), max_length)
        scored = cleaned.withColumn("_m", F.struct(label.alias("label"), prob.alias("score")))
    else:
        ship_package(comments.sparkSession)
        udf = model_udf(loader or lexicon_loader, batch_size, max_length)
        scored = cleaned.withColumn("_m", udf(F.col(text_col)))
    return (scored
            .withColumn("sentiment_score", F.col("_m.score").cast("double"))
            .withColumn("sentiment", neutralize(F.col("_m.label"), F.col("sentiment_score"), threshold))
            .drop("_m"))


def compare_labels(scored: DataFrame, loader: Callable[..., Predictor], threshold: float = NEUTRAL_THRESHOLD,
                   max_length: int = MAX_MODEL_TOKENS) -> DataFrame:
    """Cross-tabulate stored labels with those of a candidate model.

    One row per pair of ``old_sentiment`` (null is a group) and
    ``new_sentiment``: its rows ``n``, the texts ``n_cut`` longer than
    ``max_length`` model tokens, and ``tokens_seen``, the tokens that the model
    read. The model must return token counts as a third list. Blank texts are left out.
    """
    ship_package(scored.sparkSession)
    texts = clean_comment_text(scored.select("content", F.col("sentiment").alias("old_sentiment")))
    new = texts.withColumn("m", model_udf(loader, max_length=max_length)("content"))
    return (new.groupBy("old_sentiment", neutralize(F.col("m.label"), F.col("m.score"), threshold).alias("new_sentiment"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("m.tokens") > max_length).alias("n_cut"),
                 F.sum(F.least(F.col("m.tokens"), F.lit(max_length))).cast("long").alias("tokens_seen")))


def analyze_comments(comments: DataFrame, loader: Callable[[], Predictor] | None = None,
                     threshold: float = NEUTRAL_THRESHOLD) -> DataFrame:
    """The analysis run over collected comments: normalise, drop blank text,
    score with the model from ``loader`` and apply the neutral threshold."""
    return score_sentiment(comments, loader, threshold=threshold)


def threshold_violations(scored: DataFrame, threshold: float = NEUTRAL_THRESHOLD) -> DataFrame:
    """Rows whose label or score breaks the label set or the neutral rule.

    Each row gets its first problem: bad_label, no_score,
    should_be_neutral or unexpected_neutral; clean rows are dropped.
    """
    s = F.col("sentiment_score")
    lab = F.col("sentiment")
    problem = (F.when(~is_valid_label(lab), F.lit("bad_label"))
               .when(s.isNull() | F.isnan(s), F.lit("no_score"))
               .when((s < threshold) & (lab != "Neutral"), F.lit("should_be_neutral"))
               .when((s >= threshold) & (lab == "Neutral"), F.lit("unexpected_neutral")))
    return (scored.select("thread_id", "num", "sentiment", "sentiment_score", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))
