"""Toxicity by a weighted finite-state pattern grammar.

A lexical transducer turns words into symbols (insult, threat, target,
negation, reporting verb, other). Small machines for targets, negation and
reported speech run side by side over the symbols of a clause; composing them
gives one automaton whose transitions carry weights. A clause scores the
weights of the insults and threats matched in it, changed by its context, and a
text scores the sum of its clauses against its length.

Insults in a corpus's own languages are learned as words and word beginnings
that labelled toxic texts hold and clean ones lack.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.session import ship_package

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)

INSULTS = "idiot idiots moron morons stupid worthless pathetic scum loser losers clown disgusting trash imbecile".split()
THREATS = "kill hurt destroy beat burn stab shoot strangle".split()
TARGETS = "you your yourself he him she her they them these those".split()
NEGATIONS = "not never no isn't aren't wasn't don't didn't nobody".split()
REPORTS = "said says wrote writes called claimed reported quoted".split()

_CLAUSES = re.compile(r"[.!?;:\n]+")
_WORDS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
STEM_LENGTHS = range(3, 10)
#: More labelled texts than this hardly change the grammar.
MAX_LABELS = 20_000


def compose() -> list[list[tuple[int, float]]]:
    """The product of the context machines: for each state and symbol, the next state and the weight of a match.

    The machines: a target was named in the clause (an insult then counts 1.5 times; a threat needs a target),
    a negation stands at most three words before (a third), and a reporting verb came before (half).
    """
    states = list(product((0, 1), range(4), (0, 1)))
    number = {s: i for i, s in enumerate(states)}
    table = []
    for target, negated, reported in states:
        row = []
        for symbol in range(6):
            weight = (1.5 if target else 1.0) * (1 / 3 if negated else 1.0) * (0.5 if reported else 1.0)
            after = (target or int(symbol == TARGET), 3 if symbol == NEGATION else max(0, negated - 1),
                     reported or int(symbol == REPORT))
            match = weight if symbol == INSULT else weight * target if symbol == THREAT else 0.0
            row.append((number[after], match))
        table.append(row)
    return table


@dataclass
class ToxicityGrammar:
    """The word classes, the learned words and beginnings with their weights, and the score's curve."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    slope: float = 2.0
    offset: float = -1.0

    def __post_init__(self):
        self.table = compose()
        self.symbols = {w: (s, 1.0) for s, ws in ((REPORT, REPORTS), (NEGATION, NEGATIONS), (TARGET, TARGETS),
                                                  (THREAT, THREATS), (INSULT, INSULTS)) for w in ws}
        self.symbols |= {w: (INSULT, x) for w, x in self.words.items() if w not in self.symbols}
        self.matches = {w for w, (s, _) in self.symbols.items() if s in (INSULT, THREAT)}
        self.lengths = sorted({len(s) for s in self.stems})
        self.shortest = min(self.lengths, default=0)
        self.heads = {s[:self.shortest] for s in self.stems}

    def _symbol(self, word: str) -> tuple[int, float]:
        known = self.symbols.get(word)
        if known is None:
            known = max(((INSULT, self.stems[word[:n]]) for n in self.lengths if word[:n] in self.stems),
                        default=(OTHER, 0.0))
        return known

    def clause_score(self, words: list[str]) -> float:
        state, total = 0, 0.0
        for word in words:
            symbol, own = self._symbol(word)
            state, weight = self.table[state][symbol]
            total += own * weight
        return total

    def _counts(self, word: str) -> bool:
        """Whether ``word`` may add to a score. Most words already differ from all beginnings in their first letters."""
        return word in self.matches or word[:self.shortest] in self.heads and any(word[:n] in self.stems for n in self.lengths)

    def text_evidence(self, text: str | None) -> float:
        """Matched clause weights of the whole text, eased by the length of the text.

        No word goes beyond a clause, so the words of the whole text tell whether it must be cut into clauses.
        """
        text = (text or "").lower()
        words = _WORDS.findall(text)
        found = {w for w in set(words) if self._counts(w)}
        if not found:
            return 0.0
        total = 0.0
        for clause in map(_WORDS.findall, _CLAUSES.split(text)):
            if not found.isdisjoint(clause):
                total += self.clause_score(clause)
        return total / (1 + len(words) / 500)

    def score(self, text: str | None) -> float:
        z = self.slope * self.text_evidence(text) + self.offset
        return float(1 / (1 + np.exp(-np.clip(z, -60, 60))))


def _terms(texts: pd.Series) -> pd.Series:
    found = []
    for text in texts:
        words = set(_WORDS.findall((text or "").lower()))
        found.append([*words, *{w[:n] + "*" for w in words for n in STEM_LENGTHS if len(w) > n}])
    return pd.Series(found)


def learn_grammar(labelled: DataFrame, max_terms: int = 2_000) -> ToxicityGrammar:
    """Learn insults from rows of ``text`` and ``label`` (1 toxic, 0 clean; other labels are left out).

    A word or beginning counts as an
    insult if more toxic texts hold it than chance explains and clean ones hold it
    at least 60 times less; its weight grows with that ratio. Without labelled rows only the
    built-in words count.
    """
    rows = (labelled.where(F.col("label").isin(0, 1) & F.col("text").isNotNull())
            .select("text", "label"))
    ship_package(labelled.sparkSession)
    terms = F.pandas_udf(_terms, "array<string>")
    counts = (rows.select("label", F.explode(terms("text")).alias("term"))
              .groupBy("term").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")))
    sizes = rows.agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).first()
    n_toxic, n_clean = sizes["toxic"] or 0, sizes["n"] - (sizes["toxic"] or 0)
    if not n_toxic or not n_clean:
        return ToxicityGrammar()
    ratio = (F.col("toxic") / n_toxic) / ((F.col("n") - F.col("toxic") + 0.5) / n_clean)
    # So many toxic texts hold none of a million harmless terms by chance.
    least = max(3, n_toxic // 100, int(np.ceil(np.log(1e-6) / np.log(n_toxic / (n_toxic + n_clean)))))
    found = (counts.where((F.col("toxic") >= least) & (ratio >= 60))
             .select("term", "toxic", ratio.alias("ratio"))
             .orderBy(F.desc("toxic"), F.length("term"), "term").limit(max_terms).collect())
    weight = lambda r: float(min(1.5, np.log(r["ratio"]) / 4))
    stems: dict[str, float] = {}
    for r in sorted((r for r in found if r["term"].endswith("*")), key=lambda r: len(r["term"])):
        stem = r["term"][:-1]
        if not any(stem[:n] in stems for n in range(1, len(stem))):
            stems[stem] = weight(r)
    return ToxicityGrammar({r["term"]: weight(r) for r in found if not r["term"].endswith("*")}, stems)


def score_toxicity(docs: DataFrame, grammar: ToxicityGrammar, column: str = "score") -> DataFrame:
    """Add the toxicity of each ``text`` from 0 to 1; null and empty texts score lowest. All rows are kept."""

    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([grammar.score(t) for t in texts], dtype="float64")

    return docs.withColumn(column, score("text"))
