"""Passages that repeat across documents, by a sparse suffix array.

Of all suffixes of all documents only those are kept that start at a position
chosen by content: the run of words there has the smallest hash within its
neighbourhood (a minimiser). Two documents that share a long passage choose the
same positions in it. Kept suffixes that also have equal words before and after
the run are linked to the first of them. Where a run has several surroundings, the
passages around it are hashed one by one, and each is linked to the first document
that holds it. A match is then extended to the left and right for as long as the
next links lead to the same place of the same document. No text travels to another:
words are compared by 64-bit hashes, and only the ends of equal stretches move.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.hashing import mix, window_hashes, word_hashes
from murmur.llm.key_filter import split_by_keys
from murmur.plans.store import persist
from murmur.session import ship_package

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def kept_suffixes(words: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Hashes of the run of words at each kept suffix and of the words around it, and begin and end of them all.

    A run has half of ``min_words``, so any passage of ``min_words`` words holds
    a whole one, and lies within the run and as many words on both sides of it.
    """
    size = (min_words + 1) // 2
    if len(words) < min_words:
        return (*[np.empty(0, np.uint64)] * 2, *[np.empty(0, np.int64)] * 2)
    edge = np.zeros(size, dtype=np.uint64)
    runs = window_hashes(np.r_[edge, words, edge], size)
    starts = runs[size:len(runs) - size]
    views = np.lib.stride_tricks.sliding_window_view(starts, min_words - size + 1)
    places = np.unique(views.argmin(axis=1) + np.arange(len(views)))
    around = mix(runs[places] + mix(runs[places + 2 * size] + np.uint64(1)))
    return starts[places], around, np.maximum(places - size, 0), np.minimum(places + 2 * size, len(words))


def passages_within(words: np.ndarray, spans: list[tuple[int, int]], min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all passages of ``min_words`` words that lie within one of the spans (start and end)."""
    hashes = window_hashes(words, min_words)
    at = np.unique(np.concatenate([np.arange(start, end - min_words + 1) for start, end in spans]))
    return at, hashes[at]


def join_links(links: DataFrame) -> DataFrame:
    """Longest matches from ``links`` (``doc_id``, ``begin``, ``end`` and ``first``, the other document and its place).

    Links that meet or overlap and lead to one place of one document are one match.
    A match that lies within another of its document is left out.
    """
    same = Window.partitionBy("doc_id", "other", "shift").orderBy("begin", "end")
    own = Window.partitionBy("doc_id").orderBy("begin", F.desc("end"), "other", "shift")
    earlier = (Window.unboundedPreceding, -1)
    # All steps work within one document, so its links are brought together once.
    rows = (links.select("doc_id", "begin", "end", F.col("first.doc_id").alias("other"), (F.col("first.begin") - F.col("begin")).alias("shift"))
            .repartition("doc_id"))
    opens = F.coalesce(F.col("begin") > F.max("end").over(same.rowsBetween(*earlier)), F.lit(True))
    matches = (rows.withColumn("opens", opens.cast("int")).withColumn("match", F.sum("opens").over(same))
               .groupBy("doc_id", "other", "shift", "match").agg(F.min("begin").alias("begin"), F.max("end").alias("end")))
    return (matches.withColumn("reached", F.max("end").over(own.rowsBetween(*earlier))).where("reached IS NULL OR end > reached")
            .select("doc_id", F.col("begin").alias("start"), (F.col("end") - F.col("begin")).alias("n_words"),
                    F.col("other").alias("first_doc_id"), (F.col("begin") + F.col("shift")).alias("first_start")))


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of ``min_words`` words or more that a document shares with one of a smaller doc_id.

    Returns ``doc_id``, ``start`` and ``n_words`` of the passage, and ``first_doc_id``
    and ``first_start`` of the other place. Together the rows of a document cover
    every such passage; one that lies within a longer one has no row of its own.
    Words are separated by white space and compared without regard to A-Z and a-z.
    Null and shorter texts share nothing, nor do rows without a doc_id; rows that
    repeat a doc_id aren't compared with each other.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def suffixes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            # One frame for a whole batch: a frame for each document costs more than finding its suffixes.
            kept = [kept_suffixes(word_hashes(text), min_words) for text in frame["text"]]
            if kept:
                start, around, begin, end = (np.concatenate(column) for column in zip(*kept))
                docs_of = np.repeat(frame["doc_id"].to_numpy(), [len(own[0]) for own in kept])
                yield pd.DataFrame({"start": start.view(np.int64), "around": around.view(np.int64),
                                    "doc_id": docs_of, "begin": begin, "end": end})

    def passages(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc_id, text, spans in zip(frame["doc_id"], frame["text"], frame["spans"]):
                at, hashes = passages_within(word_hashes(text), [(s["begin"], s["end"]) for s in spans], min_words)
                yield pd.DataFrame({"passage": hashes.view(np.int64), "doc_id": doc_id, "begin": at})

    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    kept = persist(spark, texts.mapInPandas(suffixes, "start long, around long, doc_id long, begin long, end long"), "suffixes")
    # Few runs of words are in several documents, so all later steps move only those.
    common = kept.groupBy("start").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("start")
    common = persist(spark, common, "common-starts")
    kept = persist(spark, split_by_keys(kept, "start", common)[0].join(common, "start"), "common-suffixes")
    first = F.min(F.struct("doc_id", "begin")).alias("first")
    groups = kept.groupBy("start", "around").agg(first, F.max("doc_id").alias("last"))
    several = groups.groupBy("start").agg((F.count("*") > 1).alias("several"))
    groups = groups.join(several, "start").where("several OR first.doc_id < last").drop("last")
    members = persist(spark, kept.join(groups, ["start", "around"]).drop("start", "around"), "shared-suffixes")
    # The first document of a group stands for the others: what they share with a document outside, it shares too.
    spans = persist(spark, members.where("several AND doc_id = first.doc_id").groupBy("doc_id")
                    .agg(F.collect_list(F.struct("begin", "end")).alias("spans")), "open-spans")
    around = persist(spark, split_by_keys(texts, "doc_id", spans)[0].join(spans, "doc_id").select("doc_id", "text", "spans").mapInPandas(
        passages, "passage long, doc_id long, begin long"), "passages")
    firsts = around.groupBy("passage").agg(first, F.max("doc_id").alias("last")).where("first.doc_id < last").drop("last")
    found = around.join(firsts, "passage").withColumn("end", F.col("begin") + min_words)
    columns = ["doc_id", "begin", "end", "first"]
    return join_links(members.select(columns).union(found.select(columns)).where("first.doc_id < doc_id"))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans (start and end, in words) and the white space after them."""
    drop = np.zeros(max(end for _, end in spans) + 1, dtype=bool)
    for start, end in spans:
        drop[start:end] = True
    out, at = [], 0
    for i, word in enumerate(_WORD.finditer(text)):
        if i < len(drop) and drop[i]:
            out.append(text[at:word.start()])
            at = word.end()
            while at < len(text) and text[at] in " \t\n\r\x0b\x0c":
                at += 1
    return "".join(out) + text[at:]


def remove_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the later copies of ``passages``; documents of which no word stays are left out.

    ``n_chars``, if there, follows the new text.
    """
    ship_package(docs.sparkSession)
    # Called deterministic, the filter below would cut all texts again, in a second Python worker of each task.
    cut = F.pandas_udf(_cut_all, "string").asNondeterministic()
    spans = persist(docs.sparkSession, passages.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", (F.col("start") + F.col("n_words")).alias("end"))).alias("_spans")), "spans")
    maybe, others = split_by_keys(docs, "doc_id", spans)
    joined = maybe.join(spans, "doc_id", "left")
    held = F.when(F.col("_spans").isNotNull(), F.col("text"))
    text = F.when(F.col("_spans").isNotNull(), cut(held, "_spans")).otherwise(F.col("text"))
    out = joined.withColumn("text", text).where(F.col("_spans").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(length))
    return others.union(out.select(docs.columns))


def _cut_all(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([text if text is None or own is None else cut_words(text, [(s["start"], s["end"]) for s in own])
                      for text, own in zip(texts, spans)], dtype=object)
