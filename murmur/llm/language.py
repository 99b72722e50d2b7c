"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound
into one vector: the letters' vectors, shifted by their place in the run, are
multiplied. A text is the sum of the vectors of all its runs, a language the sum
of its texts. A text has the language whose vector has the smallest angle with its
own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.operators.sequence import top_k_per_group
from murmur.plans.store import persist
from murmur.session import ship_package

#: Length of all vectors.
SIZE = 1024
#: Texts of each language that profiles are learned from; more hardly change them.
MAX_TEXTS = 3000
#: The answer for texts without letters.
UNKNOWN = "und"
#: Runs of letters whose vectors a worker remembers.
_MAX_RUNS = 60_000
#: Text vectors are summed as whole numbers of this fraction, so that the order of tasks doesn't change a profile.
_UNIT = 1 << 30
_GAP = 32


@cache
def letter_vector(letter: int) -> np.ndarray:
    """The vector of a code point, the same in every process."""
    return np.random.default_rng(letter).integers(0, 2, SIZE, dtype=np.int8) * 2 - 1


def letter_runs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The different runs of three letters, each as one number, and how often each occurs.

    Letters are lower-cased. All between two words counts as one gap, also before
    the first word and after the last.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
    different, place = np.unique(codes, return_inverse=True)
    is_letter = np.array([chr(c).isalpha() for c in different.tolist()], dtype=bool)[place]
    if not is_letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.r_[_GAP, np.where(is_letter, codes, _GAP), _GAP]
    codes = codes[np.r_[True, (codes[1:] != _GAP) | (codes[:-1] != _GAP)]]
    return np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)


class RunVectors:
    """Vectors of runs of letters, each bound once."""

    def __init__(self):
        self.places: dict[int, int] = {}
        self.table = np.zeros((1024, SIZE), dtype=np.int8)

    def of(self, runs: np.ndarray) -> np.ndarray:
        if len(self.places) > _MAX_RUNS:
            self.places.clear()
        new = [r for r in runs.tolist() if r not in self.places]
        while len(self.places) + len(new) > len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        for run in new:
            first, second, third = (letter_vector(run >> shift & 0x1FFFFF) for shift in (42, 21, 0))
            self.places[run] = place = len(self.places)
            self.table[place] = np.roll(first, 2) * np.roll(second, 1) * third
        return self.table[[self.places[r] for r in runs.tolist()]]

    def text(self, text: str | None) -> np.ndarray | None:
        """The vector of a text, scaled to length 1; none without letters."""
        runs, counts = letter_runs(text)
        if not len(runs):
            return None
        total = counts.astype(np.float32) @ self.of(runs).astype(np.float32)
        return total / max(float(np.linalg.norm(total)), 1e-9)


@cache
def _vectors() -> RunVectors:
    return RunVectors()


@dataclass
class Profiles:
    """Languages and their vectors of length 1, one a row."""

    languages: list[str]
    vectors: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and the cosine to it, at least 0."""
        own = _vectors().text(text) if self.languages else None
        if own is None:
            return UNKNOWN, 0.0
        near = self.vectors @ own
        best = int(near.argmax())
        return self.languages[best], min(max(float(near[best]), 0.0), 1.0)


def choose_texts(docs: DataFrame, max_texts: int = MAX_TEXTS) -> DataFrame:
    """``text`` and ``lang`` of at most ``max_texts`` rows of each language, chosen by a hash of ``doc_id``."""
    known = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL")
    chosen = top_k_per_group(known.select("doc_id", "lang"), ["lang"], [F.xxhash64("doc_id"), F.col("doc_id")], max_texts, salt_col="doc_id")
    # Written, so that Spark knows how small the choice is and moves it to the texts.
    chosen = persist(docs.sparkSession, chosen.select("doc_id", "lang").distinct(), "chosen-texts")
    return known.select("doc_id", "text", "lang").join(chosen, ["doc_id", "lang"]).select("text", "lang")


def learn_profiles(labelled: DataFrame) -> Profiles:
    """Profiles of all values of ``lang``, from the ``text`` of every row. Rows without a language or letters teach nothing."""
    ship_package(labelled.sparkSession)

    def bundle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            for text, lang in zip(frame["text"], frame["lang"]):
                if (own := _vectors().text(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + np.rint(own.astype(np.float64) * _UNIT).astype(np.int64)
        yield pd.DataFrame({"lang": list(sums), "sums": list(sums.values())})

    parts = labelled.where("lang IS NOT NULL").select("text", "lang").mapInPandas(bundle, "lang string, sums array<long>")
    totals = parts.select("lang", F.posexplode("sums")).groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    # One row for each language.
    rows = totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "total"))).alias("v")).select("lang", "v.total").orderBy("lang").collect()
    vectors = np.array([r["total"] for r in rows], dtype=np.float64).reshape(len(rows), SIZE)
    lengths = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return Profiles([r["lang"] for r in rows], (vectors / lengths).astype(np.float32))


def identify_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``docs`` with ``lang_pred``, the language of the whole ``text``, and ``score``, how near it is (0 to 1).

    Columns of these names are replaced. A text that is null or has no letter gets
    ``und`` and 0. Equal texts get equal answers; rows are neither dropped nor merged.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.predict(t) for t in texts], columns=["lang_pred", "score"])

    packed = docs.drop("lang_pred", "score").withColumn("_language", predict("text"))
    return packed.select(*[c for c in packed.columns if c != "_language"], "_language.*")
