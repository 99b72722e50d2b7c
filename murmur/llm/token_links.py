"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte,
a group closes; two tokens are linked where their bytes overlap. How often a pair
of tokens is linked corpus-wide tells which tokens stand for each other.

Counting is external. Tasks write the pairs of their documents as sorted,
compressed runs, dealt into parts by the second token. Runs of one part are
merged with a heap, which counts each pair. The counts then pass by the same runs
once more, in the same order, and every document gets the counts of its own links.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.bpe import _LONE_SPACE, _byte_letters
from murmur.llm.bpe import PATTERN as WORDS
from murmur.plans.store import persist
from murmur.session import ship_package

#: The split pattern of byte-level BPE files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts that the pairs are dealt into, by their second token.
PARTS = 16
#: Links that a task gathers before it writes a run for each part.
RUN_LINKS = 4_000_000
#: Runs that are merged together.
FAN_IN = 64
#: Records of a run that are read at once.
BLOCK = 16_384
#: Chunks of text whose alignment a worker remembers.
MAX_CHUNKS = 300_000
#: Characters from which a chunk is cut into words first: tiktoken can't step back over white space of a million characters.
LONG_CHUNK = 100_000
_ROW_BITS = 20
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Aligner:
    """Encodes text with a byte-level BPE file and a SentencePiece model and lines up their tokens.

    Neither tokenizer joins bytes across a space that stands between two other
    characters, so texts are cut there and each different chunk is aligned once.
    """

    def __init__(self, byte_bpe: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        letters = _byte_letters()
        ids = {bytes(letters[c] for c in token): i for token, i in json.loads(byte_bpe)["model"]["vocab"].items()
               if all(c in letters for c in token)}
        self.n_first = _first_size(byte_bpe)
        self.short, self.word = (Encoding(name, pat_str=pattern, mergeable_ranks=ids, special_tokens={}).encode_ordinary
                                 for name, pattern in (("short", PATTERN), ("word", r"(?s).+")))
        self.words = regex.compile(WORDS).findall
        model = SentencePieceProcessor(model_proto=piece_model)
        self.second = lambda texts: model.encode(texts, num_threads=1)
        self.bytes_a = [b""] * self.n_first
        for raw, i in ids.items():
            self.bytes_a[i] = raw
        self.bytes_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in side]) for side in (self.bytes_a, self.bytes_b))
        #: Every id as text, before another token of its side, before the other side and before the next group.
        self.written = [b"%d%s" % (i, mark) for mark in (b",", b"|", b";") for i in range(max(self.n_first, len(self.bytes_b)))]
        self.written_sizes = np.array([len(x) for x in self.written])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[bytes] = []
        self.counts = np.zeros((0, 3), dtype=np.int64)
        self.codes = np.zeros(0, dtype=np.int64)
        self.ends = np.zeros(1, dtype=np.int64)

    def first(self, chunk: str) -> list[int]:
        """The tokens of the byte-level side."""
        return self.short(chunk) if len(chunk) < LONG_CHUNK else [i for word in self.words(chunk) for i in self.word(word)]

    def align(self, tokens_a: list[list[int]], tokens_b: list[list[int]]) -> None:
        """Add chunks whose tokens of both sides join to the same bytes."""
        of_a, of_b = (np.repeat(np.arange(len(side)), [len(x) for x in side]) for side in (tokens_a, tokens_b))
        a, b = (np.fromiter(chain(*side), np.int64) for side in (tokens_a, tokens_b))
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        closes_a, closes_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)

        # The second tokens that overlap each first token lie next to each other.
        low = np.searchsorted(ends_b, ends_a - self.sizes_a[a], side="right")
        n_links = np.searchsorted(ends_b, ends_a) - low + 1
        links = np.repeat(low - np.cumsum(n_links) + n_links, n_links) + np.arange(n_links.sum())
        codes = b[links] * self.n_first + np.repeat(a, n_links)

        row = len(self.written) // 3
        group = np.r_[2 * (np.cumsum(closes_a) - closes_a), 2 * (np.cumsum(closes_b) - closes_b) + 1]
        order = np.argsort(group, kind="stable")
        parts = np.r_[a + row * closes_a, b + 2 * row * closes_b][order]
        text = b"".join(map(self.written.__getitem__, parts.tolist()))
        n = len(tokens_a)
        per_chunk = lambda owner, weights=None: np.bincount(owner, weights, n).astype(np.int64)
        cuts = np.cumsum(per_chunk(np.r_[of_a, of_b][order], self.written_sizes[parts])).tolist()
        self.groups += [text[start:end] for start, end in zip([0, *cuts], cuts)]
        self.counts = np.concatenate([self.counts, np.stack([per_chunk(of_a), per_chunk(of_b), per_chunk(of_a, closes_a)], axis=1)])
        self.codes = np.concatenate([self.codes, codes])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(per_chunk(of_a, n_links))])

    def learn(self, chunks: list[str]) -> None:
        """Align new chunks, which all begin with the space that the second tokenizer adds by itself."""
        a, b = list(map(self.first, chunks)), self.second([c[1:] for c in chunks])
        join = lambda side, own: b"".join(map(side.__getitem__, own))
        if not join(self.bytes_a, chain(*a)) == "".join(chunks).encode() == join(self.bytes_b, chain(*b)):
            for i, chunk in enumerate(chunks):
                if not join(self.bytes_a, a[i]) == chunk.encode() == join(self.bytes_b, b[i]):
                    a[i] = b[i] = []
        self.known.update(zip(chunks, range(len(self.groups), len(self.groups) + len(chunks))))
        self.align(a, b)

    def chunks_of(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of each text's chunks; none for a text that a tokenizer doesn't keep byte for byte."""
        if len(self.known) > MAX_CHUNKS:
            self.forget()
        cut = [_LONE_SPACE(" " + text) if text else [] for text in texts]
        if new := list({c for chunks in cut for c in chunks if c not in self.known}):
            self.learn(new)
        own = [np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks)) for chunks in cut]
        return [x if self.counts[x, 2].all() else x[:0] for x in own]

    def links_of(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All linked pairs of the chunks, end to end, and how many each chunk has."""
        sizes = self.ends[chunks + 1] - self.ends[chunks]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.codes[np.repeat(self.ends[chunks], sizes) + within], sizes


@lru_cache(maxsize=1)
def _aligner(byte_bpe: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_bpe, piece_model)


def write_run(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted keys and their counts as one zstd stream, block by block; equal bytes of neighbouring steps lie together."""
    steps = np.diff(keys, prepend=0)
    return zstandard.ZstdCompressor(level=1).compress(b"".join(
        part[at:at + BLOCK].view(np.uint8).reshape(-1, part.itemsize).T.tobytes()
        for at in range(0, len(keys), BLOCK) for part in (steps, counts)))


def read_run(run: bytes, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The blocks of a run of ``n`` records, unpacked one at a time."""
    stream, last = zstandard.ZstdDecompressor().stream_reader(run), 0
    column = lambda size, kind: np.ascontiguousarray(np.frombuffer(
        stream.read(size * np.dtype(kind).itemsize), np.uint8).reshape(-1, size).T).view(kind).ravel()
    for at in range(0, n, BLOCK):
        size = min(BLOCK, n - at)
        keys = last + np.cumsum(column(size, np.int64))
        last = int(keys[-1])
        yield keys, column(size, np.int32)


def _sums(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted codes with the sums of their counts."""
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[first], np.add.reduceat(counts, first, dtype=np.int64)


def merge_runs(runs: list[tuple[bytes, int]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count each pair over all runs, in order of the pairs.

    A heap holds the last pair of every run's open block. Up to the smallest of
    them all runs are open, so that much can be counted and passed on.
    """
    readers = [read_run(*run) for run in runs]
    heap, blocks = [], {}

    def open_next(i: int) -> None:
        for keys, counts in readers[i]:
            blocks[i] = _sums(keys >> _ROW_BITS, counts)
            heapq.heappush(heap, (int(blocks[i][0][-1]), i))
            return
        del blocks[i]

    for i in range(len(runs)):
        blocks[i] = None
        open_next(i)
    held = None  # the next block of a run may go on with the pair that ended the last one
    while heap:
        limit = heap[0][0]
        taken = [] if held is None else [held]
        for i, (codes, counts) in list(blocks.items()):
            upto = int(np.searchsorted(codes, limit, side="right"))
            taken.append((codes[:upto], counts[:upto]))
            blocks[i] = codes[upto:], counts[upto:]
        while heap and heap[0][0] == limit:
            open_next(heapq.heappop(heap)[1])
        codes, counts = (np.concatenate(side) for side in zip(*taken))
        order = np.argsort(codes, kind="stable")
        codes, counts = _sums(codes[order], counts[order])
        held = codes[-1:], counts[-1:]
        yield codes[:-1], counts[:-1]
    if held is not None:
        yield held


def write_links(docs: DataFrame, byte_bpe: str, piece_model: bytes, keep_groups: bool = True) -> DataFrame:
    """A written table with a row for each document and a row for each run of pairs.

    ``row_key`` names a document's row, and in a run's row the first document
    that its keys count from.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((byte_bpe, piece_model))
    n_first = _first_size(byte_bpe)
    columns = ["doc_id", "row_key", *_COUNTS, "groups_sha256", "groups", "part", "n_records", "run"]

    def runs_of(base: int, links: list[np.ndarray]) -> pd.DataFrame:
        keys, counts = np.unique(np.concatenate(links), return_counts=True)
        part = (keys >> _ROW_BITS) // n_first % PARTS
        own = [part == p for p in range(PARTS)]
        return pd.DataFrame([(None, base, *[None] * 6, p, int(o.sum()), write_run(keys[o], counts[o].astype(np.int32)))
                             for p, o in enumerate(own) if o.any()], columns=columns)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _aligner(*shared.value)
        row = base = TaskContext.get().partitionId() << 40
        links, n_links = [], 0
        for frame in frames:
            for start in range(0, len(frame), 256):
                rows, batch = [], frame.iloc[start:start + 256]
                for doc_id, chunks in zip(batch["doc_id"], aligner.chunks_of(batch["text"].tolist())):
                    groups = b"".join(map(aligner.groups.__getitem__, chunks.tolist()))[:-1]
                    codes, _ = aligner.links_of(chunks)
                    rows.append((doc_id, row, *aligner.counts[chunks].sum(axis=0).tolist(), len(codes),
                                 hashlib.sha256(groups).hexdigest() if len(chunks) else "",
                                 groups.decode() if keep_groups else None, None, None, None))
                    if len(codes):
                        links.append(codes << _ROW_BITS | row - base)
                        n_links += len(codes)
                    row += 1
                    if n_links >= RUN_LINKS or row - base == 1 << _ROW_BITS:
                        if links:
                            yield runs_of(base, links)
                        links, n_links, base = [], 0, row
                yield pd.DataFrame(rows, columns=columns)
        if links:
            yield runs_of(base, links)

    kind = ("doc_id long, row_key long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string, "
            "part int, n_records int, run binary")
    return persist(docs.sparkSession, docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(encode, kind), "token-links")


def _dealt_runs(links: DataFrame) -> tuple[DataFrame, int]:
    """The runs with the number of their slice, so that a part's slice has about ``FAN_IN`` runs; and the number of slices."""
    runs = links.where("run IS NOT NULL").select("part", "row_key", "n_records", "run")
    slices = -(-runs.count() // (PARTS * FAN_IN)) or 1
    return runs.withColumn("slice", F.pmod(F.xxhash64("row_key"), F.lit(slices)).cast("int")), slices


def _by_group(frames: Iterator[pd.DataFrame]) -> Iterator[Iterator[pd.DataFrame]]:
    """The rows of each part and slice, as frames; rows come in that order."""
    pieces = ((key, piece) for frame in frames for key, piece in frame.groupby(["part", "slice"]))
    for _, own in groupby(pieces, key=lambda x: x[0]):
        yield (piece for _, piece in own)


def count_pairs(links: DataFrame, n_first: int) -> DataFrame:
    """The written counts of all linked pairs: tokens ``a`` and ``b``, ``n``, and whether ``b`` has no pair with a higher one."""
    runs, _ = _dealt_runs(links)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for own in _by_group(frames):
            held = [x for piece in own for x in zip(piece["run"], piece["n_records"])]
            for start in range(0, len(held), FAN_IN):
                for codes, counts in merge_runs(held[start:start + FAN_IN]):
                    yield pd.DataFrame({"code": codes, "n": counts})

    partial = runs.repartition("part", "slice").sortWithinPartitions("part", "slice").mapInPandas(count, "code long, n long")
    pairs = partial.groupBy("code").agg(F.sum("n").alias("n")).select(
        (F.col("code") % n_first).cast("int").alias("a"), F.expr(f"code div {n_first}").cast("int").alias("b"), "code", "n")
    # A token has at most as many partners as the other vocabulary has tokens.
    best = F.col("n") == F.max("n").over(Window.partitionBy("b"))
    return persist(links.sparkSession, pairs.withColumn("best", best), "token-pairs")


def credit_documents(links: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each ``row_key`` with links, ``n_best`` (links with a best pair) and ``count_sum`` (sum of their pairs' counts)."""
    runs, slices = _dealt_runs(links)
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))
    counts = pairs.select(F.pmod("b", F.lit(PARTS)).cast("int").alias("part"), "code", "n", "best").withColumn("slice", everywhere)
    # Null codes come first: a group's runs are at hand when its counts pass by.
    stream = (runs.unionByName(counts, allowMissingColumns=True).repartition("part", "slice")
              .sortWithinPartitions("part", "slice", F.col("code").asc_nulls_first()))

    def credit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for own in _by_group(frames):
            open_runs, sums = [], []
            for piece in own:
                new = piece[piece["code"].isna()]
                for base, run, n in zip(new["row_key"], new["run"], new["n_records"]):
                    open_runs.append([read_run(run, int(n)), np.zeros(0, np.int64), np.zeros(0, np.int32)])
                    sums.append([int(base), np.zeros((0, 2), dtype=np.int64)])
                known = piece[piece["code"].notna()]
                if len(known):
                    codes = known["code"].to_numpy(np.int64)
                    values = np.stack([known["best"].to_numpy(bool), known["n"].to_numpy(np.int64)], axis=1).astype(np.int64)
                    for run, total in zip(open_runs, sums):
                        total[1] = _add_counts(run, total[1], codes, values)
            for base, total in sums:
                rows = np.flatnonzero(total[:, 1])
                yield pd.DataFrame({"row_key": base + rows, "n_best": total[rows, 0], "count_sum": total[rows, 1]})

    return stream.mapInPandas(credit, "row_key long, n_best long, count_sum long").groupBy("row_key").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def _add_counts(run: list, total: np.ndarray, codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Add the ``values`` of ``codes`` to the documents of a run's records up to the last code; the rest stays open."""
    reader, keys, counts = run
    while True:
        upto = int(np.searchsorted(keys, (int(codes[-1]) + 1) << _ROW_BITS))
        rows = keys[:upto] & ((1 << _ROW_BITS) - 1)
        if upto:
            if (size := int(rows.max()) + 1) > len(total):
                total = np.concatenate([total, np.zeros((size - len(total), 2), dtype=np.int64)])
            found = values[np.searchsorted(codes, keys[:upto] >> _ROW_BITS)] * counts[:upto, None]
            np.add.at(total, rows, found)
        keys, counts = keys[upto:], counts[upto:]
        if len(keys) or (block := next(reader, None)) is None:
            run[1:] = keys, counts
            return total
        keys, counts = block


def align_tokenizers(docs: DataFrame, byte_bpe: str, piece_model: bytes, keep_groups: bool = True) -> DataFrame:
    """Every document with the numbers of its tokens, groups and links, and what its links count corpus-wide.

    ``byte_bpe`` is the content of a byte-level BPE file, ``piece_model`` that of
    a SentencePiece model; both see each text after a space. Returns ``doc_id``,
    ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum``,
    ``groups_sha256`` and, with ``keep_groups``, ``groups``: token ids as
    ``a1,a2|b1;a3|b2``. Null and empty texts, and texts that a tokenizer doesn't
    keep byte for byte, have no tokens: zeros and empty strings. Rows with equal or
    null ids are kept apart; an empty table gives an empty one.
    """
    links = write_links(docs, byte_bpe, piece_model, keep_groups)
    pairs = count_pairs(links, _first_size(byte_bpe))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (links.where("run IS NULL").join(credit_documents(links, pairs), "row_key", "left")
            .select("doc_id", *_COUNTS, zero("n_best"), zero("count_sum"), "groups_sha256", *["groups"] * keep_groups))


def _first_size(byte_bpe: str) -> int:
    return 1 + max(json.loads(byte_bpe)["model"]["vocab"].values())


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` of a folder; by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as first, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as second:
        return first.read(), second.read()
