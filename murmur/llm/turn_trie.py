"""The prefix tree of conversations, to find turns that many of them begin with.

Built as a burst trie. Every conversation is a row of turn ids in a container;
the first container holds all. A container with too many turns bursts: its
conversations move to containers by the first turn in which they differ, and the
turns above that point become heads of the trie. Containers that are small enough
are sorted, and one sweep over neighbours makes their nodes. Heads are summed up
from the containers below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.plans.store import persist
from murmur.session import ship_package

#: Turns of a container that one task may sweep at once; each may become a node, and all nodes are held until the end.
MAX_TURNS = 200_000
#: Nodes that a task hands over together.
_BATCH = 20_000
#: Equal conversations are packed by ranges of this many ids.
_ID_RANGE = 4096
_NODES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_NOTHING = hashlib.sha256(b"").hexdigest()


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` (``role``, ``text``) in order of ``turn``, null first.

    Null roles and texts become empty. Rows of one turn are ordered by role and text.
    """
    own = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return rows.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list(own)), lambda t: F.struct(
        t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _turns(path: str | Column, start: int | Column, n: int | Column) -> Column:
    """``n`` turn ids of a path from position ``start``, counted from 0; each takes 16 bytes."""
    lit = lambda x: x if isinstance(x, Column) else F.lit(x)
    return F.substring(path, 16 * lit(start) + 1, 16 * lit(n))


def fill_containers(conversations: DataFrame) -> DataFrame:
    """Conversations as paths of turn ids, equal ones packed together."""
    turn_id = lambda t: F.md5(F.concat(F.octet_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]))
    paths = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(F.transform("turns", turn_id), "")).alias("path"),
        F.transform("turns", lambda t: F.octet_length(t["text"])).alias("sizes"))
    return (paths.groupBy("path", F.expr(f"conv_id div {_ID_RANGE}").alias("range"))
            .agg(F.first("sizes").alias("sizes"), F.sort_array(F.collect_list("conv_id")).alias("ids")))


def burst(rows: DataFrame, max_turns: int = MAX_TURNS) -> tuple[DataFrame, bool]:
    """Each row with ``head``, the turns that name its container, and ``ended``, set if a burst left it with no further turn.

    Also tells whether any container burst. A pass moves only rows of oversized
    containers, and splits each of those at least in two.
    """
    spark = rows.sparkSession
    still = rows.select("*", F.lit(b"").alias("head"), F.lit(False).alias("ended"))
    settled = []
    while True:
        longest = F.greatest(F.length("low"), F.length("high")) / 16
        same = F.transform(F.sequence(F.lit(0), longest.cast("int")), lambda i: _turns("low", i, 1) == _turns("high", i, 1))
        turns = F.sum(F.length("path") / 16 + 1 - F.length("head") / 16)
        full = (still.groupBy("head").agg(turns.alias("turns"), F.min("path").alias("low"), F.max("path").alias("high"))
                .where((F.col("turns") > max_turns) & (F.col("low") != F.col("high")))
                .select("head", F.array_position(same, False).cast("int").alias("cut")))
        full = persist(spark, full, "full-containers")
        if full.isEmpty():
            return _union([*settled, still]), bool(settled)
        moved = persist(spark, still.join(full, "head", "left"), "containers")
        settled.append(moved.where("cut IS NULL").drop("cut"))
        ended = F.length("path") < 16 * F.col("cut")
        moved = moved.where("cut IS NOT NULL").withColumn("ended", ended).withColumn("head", _turns("path", 0, F.col("cut"))).drop("cut")
        settled.append(moved.where("ended"))
        still = moved.where("NOT ended")


def _union(frames: list[DataFrame]) -> DataFrame:
    first, *rest = frames
    for frame in rest:
        first = first.unionByName(frame)
    return first


def sweep(head: bytes, rows: Iterator[tuple]) -> list[list]:
    """The nodes of one container from its sorted rows (path, sizes, ids), its top first.

    A node is depth, parent (its place in the list), smallest id, conversations,
    children, leaves, saved bytes, hash of the ids that end there, bytes of its text.
    """
    nodes, open_nodes, last, top = [], [], None, len(head) // 16

    def add(depth: int, size: int) -> None:
        nodes.append([depth, open_nodes[-1] if open_nodes else -1, None, 0, 0, 0, 0, None, size])
        open_nodes.append(len(nodes) - 1)

    for path, sizes, ids in rows:
        if path != last:
            depth = len(path) // 16
            shared = top
            while last is not None and shared < depth and path[16 * shared:16 * shared + 16] == last[16 * shared:16 * shared + 16]:
                shared += 1
            del open_nodes[shared - top + 1:]
            if not nodes:
                add(top, sizes[top - 1] if top else 0)
            for d in range(shared + 1, depth + 1):
                add(d, sizes[d - 1])
            last = path
        node = nodes[open_nodes[-1]]
        text = ",".join(map(str, ids)).encode()
        if node[7] is None:
            node[7] = hashlib.sha256(text)
        else:
            node[7].update(b"," + text)
        node[2] = ids[0] if node[2] is None else min(node[2], ids[0])
        node[3] += len(ids)
    # A node stands before all nodes below it.
    for node in reversed(nodes):
        node[5] = node[5] or 1
        node[6] += (node[3] - 1) * node[8]
        node[7] = node[7].hexdigest() if node[7] else _NOTHING
        if node[1] >= 0:
            up = nodes[node[1]]
            up[2] = node[2] if up[2] is None else min(up[2], node[2])
            up[3:7] = up[3] + node[3], up[4] + 1, up[5] + node[5], up[6] + node[6]
    return nodes


def _sweep_all(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (row for frame in frames for row in zip(frame["head"], frame["ended"], frame["path"], frame["sizes"], frame["ids"]))
    columns = [*_NODES, "head", "ended", "sizes"]
    out = []
    for (head, ended), own in groupby(rows, key=lambda row: row[:2]):
        sizes = None

        def keep_sizes(row: tuple) -> tuple:
            nonlocal sizes
            sizes = row[3][:len(head) // 16]
            return row[2:]

        nodes = sweep(head, map(keep_sizes, own))
        for depth, up, first, n, children, leaves, saved, ends, _ in nodes:
            top = (head, ended, sizes) if up < 0 else (None, None, None)
            out.append((first, depth, nodes[up][2] if up >= 0 else None, n, children, leaves, saved, ends, *top))
        if len(out) > _BATCH:
            yield pd.DataFrame(out, columns=columns).astype({"parent_conv_id": "Int64"})
            out = []
    yield pd.DataFrame(out, columns=columns).astype({"parent_conv_id": "Int64"})


def sum_heads(tops: DataFrame) -> DataFrame:
    """The nodes above all containers, from the containers' top nodes; ``head`` holds the turns of each."""
    spark = tops.sparkSession
    depth = F.length("head") / 16
    above = tops.select("*", F.explode(F.sequence(F.lit(0), (depth - F.when(F.col("ended"), 0).otherwise(1)).cast("int"))).alias("at"))
    child, here = _turns("head", F.col("at"), 1), F.col("ended") & (F.col("at") == depth)
    heads = (above.withColumn("child", F.when(~here, child)).withColumn("top", _turns("head", 0, F.col("at")))
             .groupBy("top", "at").agg(
                 F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.countDistinct("child").alias("n_children"),
                 F.sum(F.when(~F.col("ended"), F.col("n_leaves")).otherwise(0)).alias("n_leaves"),
                 F.sum(F.when(~F.col("ended"), F.col("saved_tokens")).otherwise(0)).alias("below"),
                 F.coalesce(F.max(F.when(here, F.col("ends_sha256"))), F.lit(_NOTHING)).alias("ends_sha256"),
                 F.max(F.when(F.col("at") > 0, F.get("sizes", F.col("at") - 1)).otherwise(0)).alias("size"))
             .withColumn("own", (F.col("n_convs") - 1) * F.col("size")))
    heads = persist(spark, heads, "trie-heads")
    saved = (heads.select("own", "top", F.explode(F.sequence(F.lit(0), "at")).alias("up"))
             .groupBy(_turns("top", 0, F.col("up")).alias("top")).agg(F.sum("own").alias("heads_saved")))
    return heads.join(saved, "top").select(
        F.col("top").alias("head"), "conv_id", F.col("at").alias("depth"), "n_convs", "n_children", "n_leaves",
        (F.col("below") + F.col("heads_saved")).alias("saved_tokens"), "ends_sha256")


def prefix_trie(conversations: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """A row for every different beginning that conversations have, the empty one included.

    ``conversations`` has ``conv_id`` and ``turns`` (``role``, ``text``, not null),
    as ``gather_turns`` gives them; one conversation's turns must fit in a row.
    A beginning is named by ``conv_id``, the smallest id that has it, and its
    ``depth`` in turns; ``parent_conv_id`` names the beginning that is one turn
    shorter. ``n_convs`` counts the conversations that have it, ``n_children`` the
    ways in which they go on, ``n_leaves`` the longest beginnings that start with
    it, ``saved_tokens`` the text bytes saved if the shared turns from there on were
    kept once, and ``ends_sha256`` is the hash of the ids of conversations that end
    there, ascending and joined by commas. Conversations without turns end at depth
    0; rows without an id take no part; an empty table gives no rows. A task sweeps
    about ``max_turns`` turns at once, however long the conversations are.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    rows, any_burst = burst(persist(spark, fill_containers(conversations), "containers"), max_turns)
    kind = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
            "ends_sha256 string, head binary, ended boolean, sizes array<int>")
    nodes = (rows.select("head", "ended", "path", "range", "sizes", "ids").repartition("head")
             .sortWithinPartitions("head", "ended", "path", "range").mapInPandas(_sweep_all, kind))
    as_long = [F.col(c).cast("long").alias(c) if c == "depth" else F.col(c) for c in _NODES]
    if not any_burst:
        return nodes.select(as_long)
    nodes = persist(spark, nodes, "container-nodes")
    heads = persist(spark, sum_heads(nodes.where("head IS NOT NULL")), "heads")
    tops = nodes.where("head IS NOT NULL AND NOT ended").drop("parent_conv_id").unionByName(heads, allowMissingColumns=True)
    named = heads.select(F.col("head").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    up = F.when(F.length("head") > 0, F.substring("head", F.lit(1), F.length("head") - 16))
    tops = tops.withColumn("up", up).join(named, "up", "left")
    return nodes.where("head IS NULL").select(as_long).union(tops.select(as_long))
