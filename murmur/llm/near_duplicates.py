"""Near-duplicate documents by one-permutation MinHash.

The shingle hashes of a document fall into bins; the smallest of each bin is its
signature, and an empty bin borrows from the first filled one of a fixed random
order (optimal densification). Bands of bins put similar documents into common
buckets. In each bucket every document is paired with one centre only, the
document with the most company, so pairs grow with a bucket's size and not its
square. Pairs are confirmed on the full shingle sets. Where a bucket's documents
still fall into several groups, they are compared with each other in blocks of
bounded size, so that a link between two documents that both differ from the
centre isn't lost; only links that join groups leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.components import connected_components
from murmur.llm.hashing import mix, window_hashes, word_hashes
from murmur.llm.key_filter import drop_keys, split_by_keys
from murmur.plans.store import persist
from murmur.session import ship_package

#: Four bins a band and 32 bands miss a pair of similarity 0.8 once in 20 million times.
BANDS, ROWS = 32, 4
#: Documents of a bucket that are compared in one task.
BLOCK = 1024
#: Documents whose shingle sets a task hands over at once.
BATCH = 256
_BINS = BANDS * ROWS
_RANDOM = np.random.default_rng(7)
_PROBES = np.array([_RANDOM.permutation(_BINS) for _ in range(_BINS)])
_FACTORS = _RANDOM.integers(1, 2**62, size=_BINS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; of fewer words the whole sequence; without words none."""
    words = word_hashes(text)
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def signature(hashes: np.ndarray) -> np.ndarray:
    """The densified minimum of each bin for a sorted, non-empty set of hashes."""
    bins, first = np.unique(hashes >> np.uint64(64 - _BINS.bit_length() + 1), return_index=True)
    bins = bins.astype(np.int64)
    filled = np.zeros(_BINS, dtype=bool)
    filled[bins] = True
    out = np.zeros(_BINS, dtype=np.uint64)
    out[bins] = hashes[first]
    if len(bins) < _BINS:
        empty = np.flatnonzero(~filled)
        probes = _PROBES[empty]
        out[empty] = out[probes[np.arange(len(empty)), filled[probes].argmax(axis=1)]]
    return out


def _describe(text: str | None, size: int) -> tuple:
    own = shingles(text, size)
    if not len(own):
        return 0, 0, 0, None
    bands = mix((mix(signature(own)) * _FACTORS).reshape(BANDS, ROWS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
    keys = np.array([mix(own).sum(dtype=np.uint64), mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)]).view(np.int64)
    return len(own), int(keys[0]), int(keys[1]), bands.view(np.int64)


def describe(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit key of the shingle set (``set_a``, ``set_b``) and its ``bands``."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("n_shingles long, set_a long, set_b long, bands array<long>")
    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_describe(t, size) for t in texts], columns=["n_shingles", "set_a", "set_b", "bands"])

    return docs.select("doc_id", features("text").alias("f")).select("doc_id", "f.*")


def shingle_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The written shingle sets (``node``, ``own``) of the documents whose ids are in ``ids`` (``node``)."""
    ship_package(docs.sparkSession)

    def hashes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Sets take several times the room of their texts, so few are held at once.
        for part in (frame.iloc[at:at + BATCH] for frame in frames for at in range(0, len(frame), BATCH)):
            yield pd.DataFrame({"node": part["node"], "own": [shingles(t, size).view(np.int64) for t in part["text"]]})

    ids = persist(docs.sparkSession, ids.distinct(), "set-ids")
    maybe, _ = split_by_keys(docs.select(F.col("doc_id").alias("node"), "text"), "node", ids)
    rows = maybe.join(ids, "node", "left_semi")
    return persist(docs.sparkSession, rows.mapInPandas(hashes, "node long, own array<long>"), "shingle-sets")


def confirm(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full shingle sets overlap by ``percent`` of their union or more."""
    sets = shingle_sets(docs, pairs.select(F.col("a").alias("node")).union(pairs.select("b")), size)
    side = lambda c: sets.select(F.col("node").alias(c), F.col("own").alias(f"set_{c}"))
    union = F.size("set_a") + F.size("set_b") - F.col("common")
    return (pairs.join(side("a"), "a").join(side("b"), "b").withColumn("common", F.size(F.array_intersect("set_a", "set_b")))
            .where(100 * F.col("common") >= percent * union).select("a", "b"))


def common_counts(left: list[np.ndarray], right: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many hashes each set on the left shares with each on the right, by products of 0/1 matrices a few columns wide."""
    flat = [np.concatenate(side) for side in (left, right)]
    owner = [np.repeat(np.arange(len(side)), [len(x) for x in side]) for side in (left, right)]
    shared = np.intersect1d(*flat)
    place = [np.minimum(np.searchsorted(shared, x), max(len(shared) - 1, 0)) for x in flat]
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    if len(shared):
        known = [shared[p] == x for p, x in zip(place, flat)]
        for start in range(0, len(shared), columns):
            parts = []
            for side, p, o, k in zip((left, right), place, owner, known):
                now = k & (p >= start) & (p < start + columns)
                part = np.zeros((len(side), columns), dtype=np.float32)
                part[o[now], p[now] - start] = 1
                parts.append(part)
            total += parts[0] @ parts[1].T
    return total.astype(np.int64)


def link_block(left: pd.DataFrame, right: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links (document, smallest document it reaches) between two blocks of documents (``node``, ``own``)."""
    common = common_counts(left["own"].tolist(), right["own"].tolist())
    sizes = [side["own"].map(len).to_numpy() for side in (left, right)]
    linked = 100 * common >= percent * (sizes[0][:, None] + sizes[1][None] - common)
    a, b = left["node"].to_numpy(), right["node"].to_numpy()
    low_a, low_b, far = a, b, np.iinfo(np.int64).max
    while True:
        new_a = np.minimum(low_a, np.where(linked, low_b[None], far).min(axis=1))
        new_b = np.minimum(low_b, np.where(linked, new_a[:, None], far).min(axis=0))
        if (new_a == low_a).all() and (new_b == low_b).all():
            return [(x, y) for x, y in zip([*a.tolist(), *b.tolist()], [*low_a.tolist(), *low_b.tolist()]) if x != y]
        low_a, low_b = new_a, new_b


def link_apart(grouped: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links within buckets whose members (``bucket``, ``node``, ``component``) are in several groups."""
    spark = docs.sparkSession
    # Of two members one is the centre, so they have been compared. Buckets with the same members are taken once.
    open_buckets = (grouped.groupBy("bucket").agg(F.count("*").alias("members"), F.sum(F.xxhash64("node") % 2**40).alias("who"),
                                                  F.min("component").alias("low"), F.max("component").alias("high"))
                    .where("members > 2 AND low != high").groupBy("members", "who").agg(F.min("bucket").alias("bucket"))
                    .select("bucket", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")))
    rows = persist(spark, grouped.join(persist(spark, open_buckets, "open-buckets"), "bucket").select("bucket", "node", "blocks"), "apart")
    sets = shingle_sets(docs, rows.select("node"), size)
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (rows.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("bucket", "node", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))

    def link(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        left, right = block[block["block"] == key[1]], block[block["block"] == key[2]]
        found = link_block(left, right, percent) if len(left) and len(right) else []
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return dealt.join(sets, "node").groupBy("bucket", "i", "j").applyInPandas(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Every document with ``n_shingles``, ``component_id`` (smallest doc_id it is linked to, over any number of links) and ``kept``.

    Texts without words, also null ones, are linked with nothing. A doc_id names
    one document: rows that repeat it are in one group. A row without a doc_id
    takes no part; its component is null and it is kept.
    """
    spark = docs.sparkSession
    features = persist(spark, describe(docs, size), "shingle-features")
    known = features.where("doc_id IS NOT NULL AND n_shingles > 0")
    # Documents with equal sets are one node, named by their smallest doc_id.
    nodes = persist(spark, known.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")), "nodes")
    copied = nodes.where("copies > 1").select("set_a", "set_b", "node")
    maybe, others = split_by_keys(known, "set_a", copied)
    single = others.union(maybe.join(copied, ["set_a", "set_b"], "left").where("node IS NULL OR doc_id = node").select(known.columns))
    placed = single.select(F.col("doc_id").alias("node"), "n_shingles", F.explode("bands").alias("bucket"))
    sizes = persist(spark, placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "buckets")
    members = persist(spark, split_by_keys(placed, "bucket", sizes)[0].join(sizes, "bucket"), "bucket-members")
    company = members.groupBy("node").agg(F.sum("members").alias("company"))
    centres = persist(spark, members.join(company, "node").groupBy("bucket")
                      .agg(F.max(F.struct("company", (-F.col("node")).alias("c"))).alias("m"))
                      .select("bucket", (-F.col("m.c")).alias("centre")), "bucket-centres")
    stars = (members.join(centres, "bucket").where("node != centre")
             .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct())
    links = persist(spark, confirm(persist(spark, stars, "star-pairs"), docs, size, percent), "star-links")
    groups = connected_components(links)
    grouped = members.join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    more = persist(spark, link_apart(persist(spark, grouped, "grouped"), docs, size, percent), "other-links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    classes = persist(spark, nodes.join(groups, "node", "left").where("copies > 1 OR component IS NOT NULL")
                      .select("set_a", "set_b", F.coalesce("component", "node").alias("component")), "classes")
    own = F.when(F.col("n_shingles") > 0, F.col("component"))
    return (features.drop("bands").join(classes, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce(own, "doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def remove_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` without those that ``groups`` doesn't keep."""
    later = persist(docs.sparkSession, groups.where("NOT kept").select("doc_id").distinct(), "later-copies")
    return drop_keys(docs, "doc_id", later)
