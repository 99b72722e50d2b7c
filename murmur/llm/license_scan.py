"""License notices found by diagonal voting.

Every pair of neighbouring words of a text is joined by its hash to the places
where the known notices hold that pair. Pairs that keep the notice's order fall
on one diagonal, the difference between their place in the text and in the
notice, and vote for it. Neighbouring diagonals, which a few added or missing
words cause, are merged, and a span counts if enough of the notice's pairs
stand in it. Short phrases must be there word for word.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.llm.hashing import window_hashes, word_hashes
from murmur.session import ship_package

PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
#: Notices as their licenses word them, by label.
NOTICES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that "
           "the following conditions are met",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "cc-by-sa-4.0": "licensed under a creative commons attribution sharealike 4 0 international license",
    "gpl-3.0": "licensed under the gnu general public license version 3",
    "lgpl": "gnu lesser general public license",
    "mit": "released under the mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                "associated documentation files",
    "mpl-2.0": "subject to the terms of the mozilla public license v 2 0",
}
#: UTF-8 bytes of words: digits, a-z (texts are lower-cased) and all characters beyond ASCII.
IS_WORD = np.zeros(256, dtype=bool)
IS_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def pair_hashes(text: str | None) -> np.ndarray:
    """The hashes of all pairs of neighbouring words of a text."""
    return window_hashes(word_hashes(text, IS_WORD), 2).view(np.int64)


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """A row for each word pair of each phrase and notice; the table is as small as the dictionaries."""
    rows = [(label, exact, len(pairs), i, pair) for exact, texts in ((True, phrases), (False, notices))
            for label, text in texts.items() for pairs in [pair_hashes(text).tolist()] for i, pair in enumerate(pairs)]
    return spark.createDataFrame(rows, "label string, exact boolean, n_pairs int, at int, pair long")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  min_share: float = 0.75, max_shift: int = 3) -> DataFrame:
    """Spans of phrases and notices in whole texts, and each text's number of words.

    A span has ``label``, ``exact`` (a phrase, word for word), ``start`` and
    ``end`` in words, and ``share``, the part of the template's word pairs found.
    A text without any span, also a null one, has one row in which these are
    null. ``row`` numbers the input rows, so rows that repeat a doc_id or a whole
    row are scanned each by itself.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("n_words long, pairs array<long>")
    def read(texts: pd.Series) -> pd.DataFrame:
        words = [word_hashes(t, IS_WORD) for t in texts]
        return pd.DataFrame({"n_words": map(len, words), "pairs": [window_hashes(w, 2).view(np.int64) for w in words]})

    placed = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), read("text").alias("t"))
              .select("doc_id", "row", "t.n_words", F.posexplode_outer("t.pairs").alias("place", "pair")))
    # The templates are constants of this module or arguments, so their table is small.
    templates = F.broadcast(template_pairs(docs.sparkSession, phrases, notices))
    hits = (placed.join(templates, "pair", "left")
            # The first place stands for the row, so that a text without a hit is kept.
            .where(F.col("label").isNotNull() | (F.coalesce("place", F.lit(0)) == 0)))
    own = ["row", "doc_id", "n_words", "label", "exact", "n_pairs"]
    start = F.when(F.col("label").isNotNull(), F.col("place"))
    diagonals = (hits.select("*", start.alias("start"), (start - F.col("at")).alias("diagonal"))
                 .groupBy(*own, "diagonal").agg(F.count("start").alias("votes"), F.min("start").alias("start"),
                                                F.max("start").alias("last")))
    order = Window.partitionBy("row", "label", "exact").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(order) > F.when(F.col("exact"), 0).otherwise(max_shift)
    merged = (diagonals.withColumn("gap", F.coalesce(gap, F.lit(False)).cast("int"))
              .withColumn("span", F.sum("gap").over(order))
              .groupBy(*own, "span").agg(F.sum("votes").alias("votes"), F.min("start").alias("start"),
                                         (F.max("last") + 2).alias("end")))
    share = F.when(F.col("n_pairs").isNotNull(), F.least(F.lit(1.0), F.col("votes") / F.col("n_pairs")))
    found = share >= F.when(F.col("exact"), 1.0).otherwise(min_share)
    keep = lambda c: F.when(found, F.col(c)).alias(c)
    return merged.select("row", "doc_id", "n_words", keep("label"), keep("exact"), keep("start"), keep("end"),
                         F.when(found, share).alias("share")).distinct()


def summarize_licenses(spans: DataFrame) -> DataFrame:
    """One row for each scanned text: its labels, and where the exact phrases start."""
    base = F.col("exact")
    labels = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    return (spans.groupBy("row", "doc_id", "n_words")
            .agg(F.count(F.when(base, 1)).alias("n_base"),
                 F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
                 F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
                 labels(F.when(base, F.col("label"))).alias("base_labels"), labels("label").alias("labels"),
                 F.coalesce(F.max("share"), F.lit(0.0)).alias("score"))
            .drop("row"))
