"""Byte-level BPE encoding by speculation and verification.

A text is cut into words by the tokenizer's pattern. For each word not seen
before, greedy longest match proposes tokens. A sequence of tokens is the one
that merging would give exactly if every adjacent pair is what merging makes of
the pair's own bytes, so all adjacent pairs of a batch's proposals are tested
together, each different pair once. Only words with a failing pair go through
the merge rules.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from murmur.session import ship_package

#: The split pattern of byte-level BPE files; white space is Unicode's White_Space.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
           r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Words whose tokens a task remembers.
MAX_WORDS = 400_000
#: Texts that are encoded together.
BATCH = 256
_NONE = (1 << 62, -1)
_BORDER = chr(256)
_WIDE_GAP = re.compile(r"^\s|\s\s|\s$").search
_LONE_SPACE = re.compile(r"(?<=\S)(?= \S)").split


def _byte_letters() -> dict[str, int]:
    """The letters by which vocabulary files write bytes: printable ones stand for themselves, the rest follow from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class SpeculativeBpe:
    """Encodes and decodes with the vocabulary, merge rules and added tokens of a tokenizer file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        letters = _byte_letters()
        plain = lambda token: bytes(letters[c] for c in token)
        vocab = spec["model"]["vocab"]
        self.ids = {plain(t): i for t, i in vocab.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(merges)}
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.pieces = [b""] * (1 + max([*vocab.values(), *self.added.values()]))
        for piece, i in self.ids.items():
            self.pieces[i] = piece
        for text, i in self.added.items():
            self.pieces[i] = text.encode()
        self._merge_table(len(self.pieces))
        #: Only tokens that merging can reach may be proposed.
        self.proposed = {p: i for p, i in self.ids.items() if len(p) == 1 or self.merge(p) == [i]}
        self.finder = ahocorasick.Automaton()
        for piece, i in self.proposed.items():
            self.finder.add_word(piece.decode("latin-1"), i)
        self.finder.make_automaton()
        self.sizes = np.array([len(p) for p in self.pieces])
        self.words = regex.compile(PATTERN).findall
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")").split if self.added else None
        self.known_words: dict[str, bytes] = {}
        self.known_chunks: dict[str, bytes] = {}

    def _merge_table(self, size: int) -> None:
        """For each token the two it is merged from and the rank of that merge; for each merge its pair, sorted."""
        self.left, self.right = np.arange(size), np.arange(size)
        self.rank = np.full(size, -1, dtype=np.int64)
        for (a, b), (rank, made) in self.merges.items():
            if self.rank[made] < 0:
                self.left[made], self.right[made], self.rank[made] = a, b, rank
        codes = np.array([a << 32 | b for a, b in self.merges] or [-1], dtype=np.int64)
        order = np.argsort(codes)
        self.merge_codes = codes[order]
        self.merge_ranks = np.array([r for r, _ in self.merges.values()] or [0], dtype=np.int64)[order]

    def compatible(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """For each pair of tokens, whether merging their joined bytes gives just these two.

        Merges are taken back one at a time, latest first, on either side of the
        border. The pair fails if a merge across the border would have come
        before the merge taken back last. Of equal merges the left one comes first.
        """
        fits = np.ones(len(first), dtype=bool)
        at, a, b = np.arange(len(first)), first.copy(), second.copy()
        limit = np.full(len(first), np.iinfo(np.int64).max)
        while len(at):
            code = a << 32 | b
            place = np.minimum(np.searchsorted(self.merge_codes, code), len(self.merge_codes) - 1)
            crossed = (self.merge_codes[place] == code) & (2 * self.merge_ranks[place] < limit)
            fits[at[crossed]] = False
            ra, rb = self.rank[a], self.rank[b]
            go = ~crossed & ((ra >= 0) | (rb >= 0))
            at, a, b, ra, rb = at[go], a[go], b[go], ra[go], rb[go]
            # Of two equal last merges the right one was later.
            on_left = ra > rb
            limit = np.where(on_left, 2 * ra, 2 * rb + 1)
            a, b = np.where(on_left, self.right[a], a), np.where(on_left, b, self.left[b])
        return fits

    def merge(self, word: bytes) -> list[int]:
        """Apply the merge rules to a word: always the lowest rank, and of equals the leftmost."""
        ids = [self.ids[word[i:i + 1]] for i in range(len(word))]
        known = self.merges
        if len(ids) > 100:
            return self._merge_long(ids)
        ranked = [known.get(pair, _NONE) for pair in zip(ids, ids[1:])]
        while ranked:
            best = min(ranked)
            if best is _NONE:
                break
            i = ranked.index(best)
            ids[i:i + 2] = [best[1]]
            del ranked[i]
            if i:
                ranked[i - 1] = known.get((ids[i - 1], ids[i]), _NONE)
            if i < len(ranked):
                ranked[i] = known.get((ids[i], ids[i + 1]), _NONE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same result with a heap over linked tokens, for words of any length."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(*self.merges[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heap = [(rank, i, made, a, b) for rank, made, i, a, b in heap]
        heapq.heapify(heap)
        while heap:
            _, i, made, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(ids) and (found := self.merges.get((ids[x], ids[y]))):
                    heapq.heappush(heap, (found[0], x, found[1], ids[x], ids[y]))
        return [i for i in ids if i >= 0]

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest-match tokens of all words, end to end, and the number of the word that holds each."""
        joined = _BORDER.join(w.decode("latin-1") for w in words)
        found = np.fromiter((x for pair in self.finder.iter_long(joined) for x in pair), dtype=np.int64).reshape(-1, 2)
        ends = np.cumsum([len(w) + 1 for w in words])
        return found[:, 1], np.searchsorted(ends, found[:, 0], side="right")

    def learn_words(self, words: list[str]) -> None:
        """Encode new words: propose tokens, test all adjacent pairs, merge the words in which a pair fails."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        tokens, owner = self.propose(raw)
        codes = tokens[:-1] << 32 | tokens[1:]
        within = owner[:-1] == owner[1:]
        different, place = np.unique(codes[within], return_inverse=True)
        fits = self.compatible(different >> 32, different & 0xFFFFFFFF)
        good = np.bincount(owner, self.sizes[tokens], len(words)) == np.fromiter(map(len, raw), np.int64, len(raw))
        good[owner[:-1][within][~fits[place]]] = False
        borders = np.searchsorted(owner, np.arange(len(words) + 1)) * 4
        flat = tokens.astype("<u4").tobytes()
        for i, (word, fit, start, end) in enumerate(zip(words, good.tolist(), borders.tolist(), borders[1:].tolist())):
            self.known_words[word] = flat[start:end] if fit else np.array(self.merge(raw[i]), dtype="<u4").tobytes()

    def learn_chunks(self, chunks: list[str]) -> None:
        """Cut chunks into words by the tokenizer's pattern and join their tokens."""
        cut = [self.words(c) for c in chunks]
        if new := list({w for words in cut for w in words if w not in self.known_words}):
            self.learn_words(new)
        self.known_chunks.update((c, b"".join(map(self.known_words.__getitem__, words))) for c, words in zip(chunks, cut))

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers; a null text gives none.

        The pattern always starts a word at a space that stands between two
        characters other than white space, so texts are first cut there, and
        most chunks need only a look at those already known.
        """
        if max(len(self.known_words), len(self.known_chunks)) > MAX_WORDS:
            self.forget_words()
        # Every second part is an added token.
        parts = [self.split(text or "") if self.split else [text or ""] for text in texts]
        cut = [[[self.added[part]] if i % 2 else _chunks(part) for i, part in enumerate(own)] for own in parts]
        new = {c for own in cut for chunks in own for c in chunks if c not in self.known_chunks and isinstance(c, str)}
        if new:
            self.learn_chunks(list(new))
        of = self.known_chunks.__getitem__
        return [b"".join(b"".join(map(of, chunks)) if i % 2 == 0 else np.array(chunks, dtype="<u4").tobytes()
                         for i, chunks in enumerate(own)) for own in cut]

    def forget_words(self) -> None:
        self.known_words.clear()
        self.known_chunks.clear()

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


def _chunks(text: str) -> list[str]:
    if _WIDE_GAP(text):
        return _LONE_SPACE(text)
    first, *rest = text.split(" ")
    return [first, *map(" ".__add__, rest)]


@lru_cache(maxsize=2)
def _codec(source: str) -> SpeculativeBpe:
    return SpeculativeBpe(source)


def read_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer file; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer: str, keep_ids: bool = True) -> DataFrame:
    """Encode the whole ``text`` of every row and decode it again.

    ``tokenizer`` is the content of a tokenizer file, a few megabytes that travel
    once to each executor. Adds ``n_tokens``, ``ids_sha256``, ``decoded_sha256``
    and, with ``keep_ids``, ``token_ids``. A null text counts as empty; rows are
    neither dropped nor merged.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    names = ["n_tokens", "ids_sha256", "decoded_sha256"] + ["token_ids"] * keep_ids
    source = docs.drop(*names)
    kind = StructType(source.schema.fields + StructType.fromDDL(
        "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * keep_ids).fields)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        # Small slices bound what a task holds, however many ids its texts have.
        for rows in (batch.slice(at, BATCH) for batch in batches for at in range(0, len(batch), BATCH)):
            ids = codec.encode_all(rows.column("text").to_pylist())
            decoded = [codec.decode(own).encode("utf-8", "surrogatepass") for own in ids]
            sizes = np.array([len(own) // 4 for own in ids], dtype=np.int64)
            added = [pa.array(sizes), *(pa.array([hashlib.sha256(x).hexdigest() for x in side]) for side in (ids, decoded))]
            if keep_ids:
                flat = np.frombuffer(b"".join(ids), dtype="<i4")
                added.append(pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), pa.array(flat)))
            yield pa.RecordBatch.from_arrays([*rows.columns, *added], names=[*rows.schema.names, *names])
        # The worker stays for other jobs, which need the room.
        codec.forget_words()

    return source.mapInArrow(encode, kind)
