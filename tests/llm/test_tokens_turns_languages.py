"""Token links, the prefix tree of conversations and language identification, on rows made for these tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
from murmur.llm import language, token_links, turn_trie

DOCS = "doc_id long, text string, lang string, score string, row_key string"


def brute_links(texts, byte_bpe, piece_model):
    """What ``align_tokenizers`` returns for each text, with the tokenizer libraries and every pair of tokens."""
    first, second = tokenizers.Tokenizer.from_str(byte_bpe), sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    first.encode_special_tokens = True
    names = token_links.Aligner(byte_bpe, piece_model)
    found = []
    for text in texts:
        raw = (" " + (text or "")).encode()
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        bytes_a, bytes_b = [names.bytes_a[i] for i in a], [names.bytes_b[i] for i in b]
        if not text or b"".join(bytes_a) != raw or b"".join(bytes_b) != raw:
            found.append(None)
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]).tolist(), np.cumsum([len(x) for x in bytes_b]).tolist()
        spans = lambda ends: list(zip([0, *ends], ends))
        links = [(x, y) for x, (s, e) in zip(a, spans(ends_a)) for y, (t, f) in zip(b, spans(ends_b)) if s < f and t < e]
        cuts = sorted(set(ends_a) & set(ends_b))
        own = lambda ids, ends, s, e: ",".join(str(i) for i, end in zip(ids, ends) if s < end <= e)
        groups = [own(a, ends_a, s, e) + "|" + own(b, ends_b, s, e) for s, e in spans(cuts)]
        found.append((len(a), len(b), links, groups))
    counts = Counter(link for own in found if own for link in own[2])
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(0, 0, 0, 0, 0, 0, "", "") if own is None else
            (own[0], own[1], len(own[3]), len(own[2]), sum(counts[x] == best[x[1]] for x in own[2]), sum(counts[x] for x in own[2]),
             hashlib.sha256(";".join(own[3]).encode()).hexdigest(), ";".join(own[3])) for own in found]


def odd_texts(n):
    """Short texts of characters that tokenizers treat in special ways, and plain words."""
    r = random.Random(4)
    parts = ["a", "b", " ", " ", "  ", "\n", "\t", "　", "\x85", "\xa0", "\x1c", "é", "é", "😀", "中文", "\x00", "▁", "'s", "12", "<|endoftext|>",
             "<s>", "<0x41>", "the ", "running ", "tokenizer", "Straße", ".", "..."]
    return ["".join(r.choices(parts, k=r.randrange(1, 14))) for _ in range(n)]


def test_token_links_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(token_links, "RUN_LINKS", 300)  # several runs to merge
    texts = [None, "", " ", "one", "one", "the same words " * 3000, *odd_texts(400)]
    rows = [(i % 300, t, None, "x", "y") for i, t in enumerate(texts)]  # some ids twice
    files = token_links.read_tokenizers()
    got = token_links.align_tokenizers(spark.createDataFrame(rows, DOCS), *files)
    want = Counter((row[0], *found) for row, found in zip(rows, brute_links(texts, *files)))
    assert Counter(map(tuple, got.collect())) == want
    assert token_links.align_tokenizers(spark.createDataFrame([], DOCS), *files).count() == 0


def test_tokens_of_very_wide_gaps():
    files = token_links.read_tokenizers()
    aligner, first = token_links.Aligner(*files), tokenizers.Tokenizer.from_str(files[0])
    for text in ("a" + " " * 1_200_000 + "b", "\n" * 1_200_000, "one  two" + "\t " * 60_000 + "'s 12"):
        chunks, = aligner.chunks_of([text])
        groups = b"".join(aligner.groups[i] for i in chunks)[:-1].decode().split(";")
        assert [int(i) for g in groups for i in g.split("|")[0].split(",")] == first.encode(" " + text, add_special_tokens=False).ids


def test_merged_runs_count_every_pair():
    r = np.random.default_rng(1)
    runs, total = [], Counter()
    for n in (1, 40_000, 70_000, 16_384, 3):
        keys = np.unique(r.integers(0, 50, n) ** 2 << 20 | r.integers(0, 1 << 20, n))
        counts = r.integers(1, 9, len(keys)).astype(np.int32)
        runs.append((token_links.write_run(keys, counts), len(keys)))
        for code, count in zip((keys >> 20).tolist(), counts.tolist()):
            total[code] += count
    merged = [(c, n) for codes, counts in token_links.merge_runs(runs) for c, n in zip(codes.tolist(), counts.tolist())]
    assert merged == sorted(total.items())


def brute_trie(conversations):
    """All beginnings of the conversations, each compared with every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    below = lambda top: [x for x in members if x[:len(top)] == top]
    children = Counter(x[:-1] for x in members if x)
    return Counter((min(own), len(x), min(members[x[:-1]]) if x else None, len(own), children[x], sum(not children[y] for y in below(x)),
                    sum((len(members[y]) - 1) * len(y[-1][1].encode()) for y in below(x) if y),
                    hashlib.sha256(",".join(map(str, sorted(ends[x]))).encode()).hexdigest()) for x, own in members.items())


@pytest.mark.parametrize("max_turns", [1, 40, 200_000])
def test_prefix_trie_against_all_beginnings(spark, max_turns):
    r = random.Random(2)  # made-up turns, of which many conversations share the first ones
    talks = [(i, [(r.choice(["user", "", "aid"]), r.choice(["hello", "", "né"])) for _ in range(r.randrange(6))]) for i in range(0, 9000, 60)]
    opening = [("user", f"line {i}") for i in range(30)]
    talks += [(-7, opening), (10_001, opening + [("aid", "x")]), (10_002, opening + [("aid", "y")]), (10_003, opening)]
    frame = spark.createDataFrame([(i, t, 1) for i, t in talks], "conv_id long, turns array<struct<role string, text string>>, depth int")
    got = turn_trie.prefix_trie(frame, max_turns)
    assert Counter(map(tuple, got.collect())) == brute_trie(talks)
    assert turn_trie.prefix_trie(frame.limit(0), max_turns).count() == 0


def test_turns_in_order(spark):
    rows = [(1, 2, "b", "second"), (1, None, None, None), (1, 2, "a", "first"), (2, 0, "a", "only")]
    got = turn_trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in got} == {
        1: [("", ""), ("a", "first"), ("b", "second")], 2: [("a", "only")]}


def test_language_of_unseen_texts(spark):
    words = {"en": "the house and this weather with nothing that which there would", "de": "das Haus und dieses Wetter nicht wohl auch über wenn",
             "fr": "la maison est cette chose avec les autres pour être où"}
    r = random.Random(6)
    text = lambda lang, n: " ".join(r.choices(words[lang].split(), k=n))
    rows = [(i, text(lang, 30), lang) for i, lang in enumerate(list(words) * 20)]
    known = spark.createDataFrame(rows + [(90, "1 2 3", "en"), (91, None, "xx"), (None, "abc", "fr"), (92, "abc", None)], "doc_id long, text string, lang string")
    profiles = language.learn_profiles(language.choose_texts(known, 10))
    assert profiles.languages == ["de", "en", "fr"]
    texts = [(i, text(lang, 25).upper(), lang) for i, lang in enumerate(list(words) * 5)] + [(50, None, "und"), (51, "12 !?", "und"), (51, "", "und")]
    found = language.identify_language(spark.createDataFrame([(*row, "a", "b") for row in texts], DOCS), profiles).collect()
    assert [r["lang_pred"] for r in found] == [t[2] for t in texts]
    assert all(0 <= r["score"] <= 1 and (r["score"] == 0) == (r["lang_pred"] == "und") for r in found)
    nobody = language.learn_profiles(known.limit(0))
    assert {r["lang_pred"] for r in language.identify_language(known, nobody).collect()} == {"und"}


def test_vectors_bind_letters_in_order():
    table = language.RunVectors()
    a, b, c = map(language.letter_vector, map(ord, "abc"))
    runs = np.array([ord("a") << 42 | ord("b") << 21 | ord("c"), ord("c") << 42 | ord("b") << 21 | ord("a")])
    assert (table.of(runs) == [np.roll(a, 2) * np.roll(b, 1) * c, np.roll(c, 2) * np.roll(b, 1) * a]).all()
    assert abs(int(table.of(runs)[0].astype(int) @ table.of(runs)[1])) < language.SIZE // 4
