"""Benchmark items found in documents, also with other numbers, names or units.

Texts become templates in which numbers, names and units are typed
placeholders. Documents are cut into
short runs of template words, which are joined by their hash to the runs at every
word of the items. Where runs fit, the whole item is laid over the document, moved on where words were put in
or left out, and the match counts only if
every placeholder value of the item stands for one value of the document
throughout and the other way round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.plans.store import persist

UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms lb lbs pound pounds ounce "
         "ounces ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week "
         "weeks month months year years dollar dollars euro euros cent cents percent degree degrees celsius fahrenheit").split()
TILE = 5
#: Items of fewer words may hold no whole run of a document, so they are looked up at every word.
SHORT = 2 * TILE - 1
#: Places of an item that differ by so many words at most may belong to one copy with words put in or left out.
DRIFT = 20
#: An item moves on to another of these places only where this gains more words.
MOVE_COST = 2
_NAME, _NUMBER, _UNIT = "\x01", "\x02", "\x03"
#: A capital that follows a word or a comma starts a name; one that starts a sentence doesn't.
_NAME_START = r"\p{Lu}(?<=[\p{Ll}\p{Nd},;] \p{Lu})(?=\p{Ll})"
_NUMBERS = r"[0-9]+(?:[.,][0-9]+)*"


def template_words(text: Column) -> Column:
    """Lower-case words and numbers in order; names keep a mark in front."""
    marked = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), f"({_NAME_START})", f" {_NAME}$1"))
    return F.regexp_extract_all(marked, F.lit(f"({_NAME}?\\p{{L}}+|{_NUMBERS})"), F.lit(1))


def _template(text: Column) -> Column:
    """The text as words with one space between them, in which placeholders stand for names, numbers and units after numbers."""
    names = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), _NAME_START + r"\p{L}*", f" {_NAME} "))
    numbers = F.regexp_replace(names, _NUMBERS, f" {_NUMBER} ")
    units = F.regexp_replace(numbers, rf"{_NUMBER}\s+(?:{'|'.join(UNITS)})(?!\p{{L}})", f"{_NUMBER} {_UNIT}")
    return F.trim(F.regexp_replace(units, r"[^\p{L}\x01-\x03]+", " "))


def _slot(word: Column) -> Column:
    """The placeholder of a word: of a name, a number or a unit; null for other words."""
    return (F.when(word < "\x02", F.lit("<name>")).when(word < ":", F.lit("<number>")).when(word.isin(UNITS), F.lit("<unit>")))


def _tiles(template: Column) -> Column:
    """The template cut into runs of TILE words, one after the other; a shorter rest is left out."""
    return F.regexp_extract_all(template, F.lit(rf"((?:[^ ]+ ){{{TILE - 1}}}[^ ]+)"), F.lit(1))


def _runs(template: Column, size: int) -> Column:
    """The hash of the ``size`` template words from each word on, with the place of the word."""
    runs = F.regexp_extract_all(template, F.lit(rf"(?<![^ ])(?=((?:[^ ]+ ){{{size - 1}}}[^ ]+))"), F.lit(1))
    return F.transform(runs, lambda run, at: F.struct(at.alias("at"), F.xxhash64(run).alias("hash")))


def _short_places(docs: DataFrame, words: DataFrame) -> DataFrame | None:
    """Places of whole items of fewer than SHORT words; None if there are no such items."""
    short = words.where((F.size("words") < SHORT) & (F.get("words", F.lit(0)) != ""))
    sizes = sorted(r["n"] for r in short.select(F.size("words").alias("n")).distinct().collect())
    if not sizes:
        return None
    short = short.select("item_id", F.xxhash64(F.array_join("words", " ")).alias("hash"),
                         F.exists("words", lambda w: w < "\x04").alias("has_slots"))
    # A column of its own, so that the template is made once for all sizes.
    templates = docs.where("doc_id IS NOT NULL").select("doc_id", F.explode(F.array(_template(F.col("text")))).alias("template"))
    runs = templates.select("doc_id", F.explode(F.concat(*[_runs(F.col("template"), n) for n in sizes])).alias("run"))
    # The short items are few next to the words of all documents, most of which go no further than this join.
    found = runs.select("doc_id", "run.at", "run.hash").join(F.broadcast(short), "hash")
    # Without placeholders all copies in a document are equal, and the first is enough.
    return (found.groupBy("doc_id", "item_id", F.when(F.col("has_slots"), F.col("at")).alias("own")).agg(F.min("at").alias("at"))
            .select("doc_id", "item_id", F.array("at").alias("offsets")))


def _same_kind(a: Column, b: Column) -> Column:
    return F.coalesce((a == b) | (_slot(a) == _slot(b)), F.lit(False))


def _lay(item: Column, words: Column, offsets: Column) -> Column:
    """For each word of the item its place among the document's words, or -1: the best way through the offsets, in order."""
    none = F.lit(-1)
    at_one = F.transform(item, lambda w, i: F.when(_same_kind(w, F.get(words, offsets[0] + i)), offsets[0] + i).otherwise(none))
    state = "array<struct<n:int,used:int,path:array<int>,offset:int>>"
    start = F.transform(offsets, lambda o: F.struct(F.lit(0), none, F.array().cast("array<int>"), o)).cast(state)

    def step(ways: Column, i: Column) -> Column:
        def go(way: Column, best: Column) -> Column:
            # Either stay at this offset, or come to it from the best one.
            moved = best["n"] - MOVE_COST > way["n"]
            since = lambda c: F.when(moved, best[c]).otherwise(way[c])
            at = way["offset"] + i
            fits = (at > since("used")) & _same_kind(F.get(item, i), F.get(words, at))
            return F.struct(F.when(moved, best["n"] - MOVE_COST).otherwise(way["n"]) + fits.cast("int"),
                            F.when(fits, at).otherwise(since("used")),
                            F.concat(since("path"), F.array(F.when(fits, at).otherwise(none))), way["offset"])
        return F.flatten(F.transform(F.array(F.array_max(ways)), lambda best: F.transform(ways, lambda way: go(way, best)))).cast(state)

    at_several = F.aggregate(F.sequence(F.lit(0), F.size(item) - 1), start, step, lambda ways: F.array_max(ways)["path"])
    return F.when(F.size(offsets) == 1, at_one).otherwise(at_several)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Documents that hold at least ``min_share`` of the words of an item in place.

    Returns one row for each ``doc_id`` and ``item_id``: ``first_word`` of the
    item's place in the document (may be negative, if its start is missing),
    ``share`` of the item's words found and ``changed_slots``, the placeholders
    with another value. Words may be put in or left out between the words found.
    Any nine template words in a row hold a whole run of five, so an item with nine
    unedited words in a row is found wherever it stands. Shorter items are found
    wherever they stand whole, and items of nothing but names, numbers and units only
    with their own values. Null texts and rows without an id match nothing.
    """
    spark = docs.sparkSession
    own = benchmark.where("item_id IS NOT NULL")
    items = persist(spark, own.select("item_id", template_words(F.col("text")).alias("item")), "items")
    words = own.select("item_id", F.split(_template(F.col("text")), " ").alias("words"))
    starts = F.when(F.size("words") >= TILE, F.sequence(F.lit(0), F.size("words") - TILE))
    of_item = persist(spark, words.select("item_id", "words", F.explode(starts).alias("item_at")).select(
        "item_id", "item_at", F.xxhash64(F.array_join(F.slice("words", F.col("item_at") + 1, TILE), " ")).alias("hash")), "item-runs")
    of_docs = (docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(_tiles(_template(F.col("text")))).alias("tile", "run"))
               .select("doc_id", (F.col("tile") * TILE).alias("at"), F.xxhash64("run").alias("hash")))
    places = of_docs.join(of_item, "hash").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("first_word")).distinct()
    near = Window.partitionBy("doc_id", "item_id").orderBy("first_word").rangeBetween(-DRIFT, DRIFT)
    places = places.select("doc_id", "item_id", F.collect_list("first_word").over(near).alias("offsets")).distinct()
    short = _short_places(docs, words)
    places = persist(spark, places if short is None else places.union(short).distinct(), "leak-places")
    # Only documents with a place are read again as words. They are written, so that no later step cuts them anew.
    found = docs.select("doc_id", "text").join(places.select("doc_id").distinct(), "doc_id", "left_semi")
    found = persist(spark, found.select("doc_id", template_words(F.col("text")).alias("words")), "leak-words")
    laid = found.join(places, "doc_id").join(items, "item_id")
    # Written, so that no later step lays the items anew.
    laid = persist(spark, laid.select("doc_id", "item_id", "item", "words", _lay(F.col("item"), F.col("words"), F.col("offsets")).alias("path"))
                   .select("doc_id", "item_id", F.size("item").alias("n_words"),
                           F.exists("item", lambda w: _slot(w).isNull()).alias("has_words"), F.filter(F.transform("item", lambda w, i: F.struct(
                       w.alias("a"), F.get("words", F.get("path", i)).alias("b"), (F.get("path", i) - i).alias("offset"))),
                       lambda p: p["b"].isNotNull()).alias("fits")), "laid-items")
    slots = F.transform(F.filter("fits", lambda p: _slot(p["a"]).isNotNull()), lambda p: F.struct(p["a"].alias("a"), p["b"].alias("b")))
    laid = (laid.withColumn("slots", F.array_distinct(slots)).withColumn("first_word", F.get("fits", F.lit(0))["offset"])
            .withColumn("share", F.size("fits") / F.col("n_words")))
    values = lambda side: F.size(F.array_distinct(F.transform("slots", lambda p: p[side])))
    consistent = (values("a") == F.size("slots")) & (values("b") == F.size("slots"))
    changed = F.size(F.filter("slots", lambda p: p["a"] != p["b"]))
    best = F.max(F.struct("share", (-F.col("first_word")).alias("back"), changed.alias("changed"))).alias("best")
    return (laid.where((F.col("share") >= min_share) & consistent & (F.col("has_words") | (changed == 0))).groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", (-F.col("best.back")).alias("first_word"), "best.share",
                    F.col("best.changed").alias("changed_slots")))


def remove_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
