"""Operators on small rows made for these tests, with nulls, empty texts, repeats and clashing column names."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from murmur.llm import (bpe, decontamination, jobs, key_filter, license_scan, near_duplicates, page_text, permutation_index,
                        quality, repeated_passages, toxicity, warc)

DOCS = "doc_id long, text string, score string, label string, row string"


def words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=6)) for _ in range(n))


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], DOCS)


def test_near_duplicates_against_all_pairs(spark):
    r, base = random.Random(3), words(1, 60).split()
    texts = [None, "", " \t", "one two", "ONE two", words(2, 40)]
    for _ in range(40):  # copies with a few changed words, of which some are linked only through others
        own = base.copy()
        for _ in range(r.randrange(4)):
            own[r.randrange(60)] = f"w{r.randrange(9)}"
        texts.append(" ".join(own))
    sets = [set(near_duplicates.shingles(t, 4).tolist()) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = min(label[i], label[j])
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs(spark, texts), size=4).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == label
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_repeated_passages_and_removal(spark):
    passage = words(5, 70)
    texts = [f"{words(i, 30)} {passage}\n{words(i + 50, 20)}" for i in range(5)] + [passage.upper(), words(9, 200), None, ""]
    frame = docs(spark, texts)
    found = repeated_passages.repeated_passages(frame)
    rows = found.collect()
    assert {r["doc_id"] for r in rows} == {1, 2, 3, 4, 5} and all(r["n_words"] == 70 for r in rows)
    kept = {r["doc_id"]: r["text"] for r in repeated_passages.remove_repeats(frame, found).collect()}
    assert kept[0] == texts[0] and kept[6] == texts[6] and 5 not in kept
    assert kept[1] == f"{words(1, 30)} {words(51, 20)}"


def test_texts_are_cut_once(spark):
    frame = docs(spark, [words(5, 70)] * 2).selectExpr("*", "length(text) AS n_chars")
    left = repeated_passages.remove_repeats(frame, repeated_passages.repeated_passages(frame))
    assert left._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [r["doc_id"] for r in left.collect()] == [0]


def test_only_documents_with_copies_are_moved(spark):
    passage = words(5, 60)
    texts = [words(i + 100, 90) for i in range(40)] + [words(100, 90), f"{passage} {words(1, 90)}", f"{words(2, 90)} {passage}"]
    frame = docs(spark, texts)
    places = lambda f: {r["doc_id"]: r["place"] for r in f.select("doc_id", F.spark_partition_id().alias("place")).collect()}
    before, limit = places(frame), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    assert len(set(before.values())) > 1
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if there were too many copies to send to every task
    try:
        for found, left, moved in (
                (near_duplicates.near_duplicates(frame), near_duplicates.remove_duplicates, {40}),
                (repeated_passages.repeated_passages(frame), repeated_passages.remove_repeats, {40, 42})):
            after = places(left(frame, found))
            assert {i: after.get(i) for i in before.keys() - moved} == {i: before[i] for i in before.keys() - moved}
            assert before.keys() - after.keys() == {40}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_rows_split_by_keys(spark):
    ids, known = [*range(-300, 300), 6, 7, None], set(range(-51, 2000, 3))
    rows, keys = spark.createDataFrame([(i,) for i in ids], "id int"), spark.range(-51, 2000, 3)
    maybe, others = ([r["id"] for r in part.collect()] for part in key_filter.split_by_keys(rows, "id", keys))
    assert sorted(maybe + others, key=str) == sorted(ids, key=str)
    assert not known & set(others) and len(maybe) < 130
    left = [r["id"] for r in key_filter.drop_keys(rows, "id", keys).collect()]
    assert sorted(left, key=str) == sorted((i for i in ids if i not in known), key=str)


def test_every_later_copy_of_a_short_passage(spark):
    passage = words(5, 50)  # as long as a passage must be, with other words around it in every document
    texts = [f"{words(2 * i + 100, 30)} {passage} {words(2 * i + 101, 30)}" for i in range(40)]
    rows = repeated_passages.repeated_passages(docs(spark, texts)).collect()
    assert {(r["doc_id"], r["start"], r["n_words"]) for r in rows} == {(i, 30, 50) for i in range(1, 40)}


def test_passage_held_twice_by_a_later_document(spark):
    passage, phrase = words(5, 60), "again and " * 400
    beginning = " ".join(passage.split()[:35])
    texts = [f"{words(1, 30)} {passage} {words(2, 30)}", f"{passage} {words(3, 40)} {passage} {words(4, 20)}",
             f"{beginning} {words(6, 40)} {passage}", phrase, f"{words(7, 9)} {phrase}"]
    rows = repeated_passages.repeated_passages(docs(spark, texts)).collect()
    assert {(r["doc_id"], r["start"], r["n_words"]) for r in rows if r["doc_id"] < 3} == {(1, 0, 60), (1, 100, 60), (2, 75, 60)}
    assert {i for r in rows if r["doc_id"] == 4 for i in range(r["start"], r["start"] + r["n_words"])} == set(range(9, 809))


def test_passages_against_all_windows(spark):
    r, pool = random.Random(4), [words(i, 90).split() for i in range(4)]
    texts = []
    for i in range(60):  # pieces of common passages between own words
        own = words(i + 300, r.randrange(30)).split()
        for _ in range(3):
            piece, start = r.choice(pool), r.randrange(40)
            own += piece[start:start + r.randrange(40, 90)] + words(r.randrange(10**6), r.randrange(9)).split()
        texts.append(own)
    first, want = {}, set()
    for i, own in enumerate(texts):
        for at in range(len(own) - 49):
            if first.setdefault(tuple(own[at:at + 50]), i) < i:
                want.update((i, place) for place in range(at, at + 50))
    rows = repeated_passages.repeated_passages(docs(spark, [" ".join(own) for own in texts])).collect()
    assert {(m["doc_id"], m["start"] + k) for m in rows for k in range(m["n_words"])} == want
    for m in rows:
        here, there = texts[m["doc_id"]], texts[m["first_doc_id"]]
        assert here[m["start"]:m["start"] + m["n_words"]] == there[m["first_start"]:m["first_start"] + m["n_words"]]


def test_leaks_with_other_values(spark):
    item = "Yesterday the farmer called Anna sold 12 bags of rye for 30 dollars and Anna went home with 12 coins in a box"
    changed = item.replace("Anna", "Peter").replace("12", "7").replace("30", "44")
    mixed = item.replace("Anna sold", "Peter sold").replace("30", "44")  # one name stands for two
    items = spark.createDataFrame([(7, item, "x"), (8, None, "x")], "item_id long, text string, doc_id string")
    texts = [f"{words(1, 33)}. {item}. {words(2, 9)}", f"{words(3, 8)}. {changed}.", f"{words(4, 8)}. {mixed}.", words(5, 90), None, ""]
    leaks = {r["doc_id"]: r for r in decontamination.find_leaks(docs(spark, texts), items).collect()}
    assert set(leaks) == {0, 1} and leaks[0]["changed_slots"] == 0 and leaks[1]["changed_slots"] == 3


def test_leaks_with_words_put_in_or_left_out(spark):
    item = words(1, 30).split()
    longer = [*item[:10], "well", *item[10:20], "then", *item[20:]]
    shorter = [*item[:10], *item[11:20], *item[21:]]
    half = [*item[:10], *words(2, 20).split()]
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    texts = [f"{words(i + 3, 12)} {' '.join(own)} {words(i + 9, 12)}" for i, own in enumerate([longer, shorter, half, item])]
    leaks = {r["doc_id"]: r for r in decontamination.find_leaks(docs(spark, texts), items).collect()}
    assert {i: (r["first_word"], round(r["share"] * 30)) for i, r in leaks.items()} == {0: (12, 30), 1: (12, 28), 3: (12, 30)}


def test_leaks_of_short_items(spark):
    short = {n: words(n + 60, n) for n in (1, 3, 5, 8)}
    items = spark.createDataFrame([*short.items(), (20, "Who sold 12 bags?"), (21, "1789"), (22, "")], "item_id long, text string")
    texts = [f"{words(i, i + 7)} {' '.join(short.values())} {words(i + 9, 9)}" for i in range(5)]
    texts += ["So who sold 30 bags? In 1812.", "It was 1789.", f"{short[3][:-1]} {short[8][7:]}", None, ""]
    leaks = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs(spark, texts), items).collect()}
    # Seven of eight words in a row are found if a run of five fits.
    assert leaks - {(7, 8)} == {(i, n) for i in range(5) for n in short} | {(5, 20), (6, 21)}


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/ b\r\n%", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "u", None), (4, "u", ""), (None, "u", "é" * 9000)]
    pages = warc.choose_revisits(spark.createDataFrame(rows, "page_id long, url string, html string"))
    index = warc.write_archives(pages, str(tmp_path / "bundles"), frame_bytes=600)
    got = {r["record_id"]: r for r in warc.read_archives(spark, index).collect()}
    assert (got["urn:page:1"]["record_type"], got["urn:page:1"]["refers_to"]) == ("revisit", "urn:page:2")
    assert got["urn:page:1"]["target_uri"] == rows[0][1] and got["urn:page:2"]["target_uri"] is None
    assert bytes(got["urn:page:"]["payload"]).decode() == rows[4][2] and got["urn:page:3"]["refers_to"] == "urn:page:4"
    for r in index.collect():
        assert warc.read_record(r["bundle"], r["frame"], r["frame_offset"])[0] == r["record_id"]


def test_nearest_against_brute_force(spark):
    x = np.random.default_rng(1).normal(size=(300, 8)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, x[5].tolist())]
    vectors = permutation_index.valid_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    pivots = permutation_index.choose_pivots(vectors)
    index = permutation_index.build_index(vectors, pivots)
    got = permutation_index.nearest(index, index.where("vec_id % 100 = 0"), len(pivots)).collect()
    all_x = np.vstack([x, x[5]])
    ids = np.r_[np.arange(300), 303]
    for q in (0, 100, 200):
        far = np.sqrt(((all_x - x[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        want = ids[np.lexsort((ids, far))[:10]].tolist()
        assert [r["vec_id"] for r in sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])] == want


def test_nearest_among_vectors_of_other_lengths(spark, tmp_path):
    x = np.random.default_rng(2).normal(size=(300, 4)).tolist()
    rows = [(i, v * 2 if i in (7, 100, 250) else v) for i, v in enumerate(x)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = jobs.nearest_vectors(spark, str(tmp_path)).collect()
    assert {q: sum(r["query_id"] == q for r in got) for q in (0, 100, 200)} == {0: 10, 100: 2, 200: 10}
    assert {r["vec_id"] for r in got if r["query_id"] == 100} == {7, 250}


def test_encoding_leaves_no_words_in_workers(spark):
    source = bpe.read_tokenizer()
    assert bpe.encode_texts(docs(spark, [words(seed, 50) for seed in range(40)]), source).where("n_tokens > 0").count() == 40

    def remembered(frames):
        for frame in frames:
            yield frame.assign(id=len(bpe._codec(source).known_words))

    assert spark.range(8).mapInPandas(remembered, "id long").agg({"id": "max"}).first()[0] == 0


def test_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    real, r = Tokenizer.from_file(path), random.Random(2)
    parts = ["a", "aa", "the", "é", "日本", " ", "\n", "zz", "=", "1", "'s", "<|endoftext|>", "\x1c", "　", "👩‍👧"]
    texts = ["", "x" * 5000, *("".join(r.choices(parts, k=r.choice([3, 30]))) for _ in range(300))]
    rows = bpe.encode_texts(docs(spark, [*texts, None]), bpe.read_tokenizer(path)).orderBy("doc_id").collect()
    assert [r["token_ids"] for r in rows] == [real.encode(t, add_special_tokens=False).ids for t in [*texts, ""]]


def test_page_text(spark):
    page = ("<head><title>T</title></head><nav><a href='/'>Home</a></nav><div class='ad'>Buy now</div><article><h1>A &amp; B</h1>"
            "<p>One\n <b>two</b> three four<div class=comments><p>First!</p></div><p>End.</article><footer>Bye</footer>")
    rows = page_text.extract_text(spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")).collect()
    assert [(r["text"], r["n_chars"]) for r in rows] == [("A & B\nOne two three four\nEnd.", 29), ("", 0), ("", 0)]


@pytest.mark.parametrize("menu", [
    "<nav><ul>" + "<li><a href='/'>Item</a>" * 90 + "</ul></nav>", "<select>" + "<option>Choice" * 90 + "</select>",
    "<div class=sidebar>" + "<p>Short note" * 90 + "</div>", "<aside><table>" + "<tr><td>One<td>Two" * 50 + "</table></aside>",
    "<nav>" + "<span>Item" * 90 + "</nav>", "<ul><li class=menu>Home<li>"])
def test_page_text_after_elements_left_open(menu):
    assert page_text.main_text(f"<body>{menu}<div><p>{words(1, 60)}</div></body>") == words(1, 60)


def test_licenses(spark):
    texts = ["CC BY x cc-by, General Public License", "Released under the MIT License", "all rights", None, "cc", "é cc by"]
    rows = license_scan.summarize_licenses(license_scan.scan_licenses(docs(spark, texts))).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in rows] == [
        (8, 3, 0, 5, "cc-by,gpl"), (5, 0, None, None, ""), (2, 0, None, None, ""), (0, 0, None, None, ""), (1, 0, None, None, ""),
        (3, 1, 1, 1, "cc-by")]
    assert rows[1]["labels"] == "mit" and rows[2]["score"] == 0


def test_quality_on_held_out_rows(spark):
    good = [words(i, 80) + "." for i in range(60)]
    bad = [" | ".join(["SPAM!!"] * (20 + i)) for i in range(60)]
    from pyspark.sql import functions as F

    stats = quality.text_statistics(docs(spark, good + bad + [None, ""])).withColumn("label", (F.col("doc_id") < 60).cast("int"))
    model = quality.fit_quality(stats.where("doc_id % 2 = 0 AND doc_id < 120"))
    rows = quality.score_quality(stats, model).where("doc_id % 2 = 1 OR doc_id >= 120").collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] < 60) for r in rows if r["doc_id"] < 120) and all(0 <= r["score"] <= 1 for r in rows)
    assert quality.fit_quality(stats.limit(0)).scores(np.zeros((1, quality.N_FEATURES)))[0] == pytest.approx(0.5)


def test_toxicity_grammar(spark):
    g = toxicity.ToxicityGrammar(stems={"grumb": 1.0})
    plain, aimed, denied = (g.clause_score(t.split()) for t in ("an idiot", "you are an idiot", "you are not an idiot"))
    assert denied < plain < aimed and g.clause_score("kill the process".split()) == 0 < g.clause_score("you i will kill".split())
    rows = toxicity.score_toxicity(docs(spark, ["you idiot", "grumbling fool", "hello", "", None]), g).orderBy("doc_id").collect()
    assert [r["score"] >= 0.5 for r in rows] == [True, True, False, False, False]


def test_toxicity_cuts_only_texts_with_a_match(monkeypatch):
    g, r = toxicity.ToxicityGrammar({"zonk": 0.7}, {"grumb": 1.0, "the": 0.3, "bli": 0.2}), random.Random(5)
    # Made-up texts: matches, beginnings of target words, apostrophes, capitals, digits and separators without spaces.
    parts = ["you", "idiot", "Kill", "not", "said", "zonk", "zonks", "grumbling", "these", "them", "bl", "blip", "don't", "don't.you",
             "x1idiot", "idiot's", "a_b", "é", ".", "!\n", ";", "'", "", "plain", "words"]
    texts = [None, "", " \t", *(" ".join(r.choices(parts, k=r.randrange(1, 40))) for _ in range(500))]

    def by_clause(text):
        clauses = [toxicity._WORDS.findall(c) for c in toxicity._CLAUSES.split((text or "").lower())]
        total = 0.0
        for c in clauses:
            total += g.clause_score(c)
        return total / (1 + sum(map(len, clauses)) / 500)

    assert [g.text_evidence(t) for t in texts] == [by_clause(t) for t in texts]
    monkeypatch.setattr(toxicity, "_CLAUSES", None)
    assert [g.text_evidence(t) for t in (None, "", "Plain words. And you, not blaming us!")] == [0.0, 0.0, 0.0]


def test_empty_tables(spark):
    none = docs(spark, []).limit(0)
    assert near_duplicates.near_duplicates(none).count() == repeated_passages.repeated_passages(none).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
