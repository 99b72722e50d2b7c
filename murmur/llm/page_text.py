"""Main text of web pages as a maximum-scoring subsequence.

A page is read as a sequence of words, which score positive, and tags, which
score negative by weights learned from labelled pages. One linear scan finds the
contiguous region with the best sum. Words in parts that are never content
(menus, forms, adverts, comments and the like, by element or by class name)
score negative outside an article and are left out of the text everywhere.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.page_examples import LABELLED_PAGES
from murmur.session import ship_package

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|textarea|iframe|object)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-z][a-z0-9-]*+)([^>]*+)>|<[!?][^>]*+>",
    re.S | re.I)
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select "
             "summary table tbody td tfoot th thead title tr ul".split())
NEVER_TEXT = set("head title nav menu footer aside form button select option dialog fieldset".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
CONTENT = {"article", "main"}
#: Elements that may stay open: the next of its kind ends one, unless an element of the second set was opened in between.
_ENDED = {"p": ({"p"}, BLOCKS - {"p"}), "li": ({"li"}, BLOCKS - {"li", "p", "div", "address"}),
          "option": ({"option"}, BLOCKS - {"option"} | {"optgroup"}), "cell": ({"td", "th"}, {"tr", "table"}),
          "row": ({"tr"}, {"table", "thead", "tbody", "tfoot"})}
_KINDS = {tag: kind for kind, (tags, _) in _ENDED.items() for tag in tags}
_MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead"
    r"|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|signup|social|sponsored"
    r"|subscribe|widget)(?:$|[\s_-])", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_DEFAULT_WEIGHT = -0.5


def _is_boilerplate(tag: str, attributes: str, in_content: bool) -> bool:
    if tag in NEVER_TEXT or tag == "header" and not in_content:
        return True
    if tag in CONTENT or tag in ("body", "html") or not attributes:
        return False
    return any(_MARKS.search(a or b or c) for a, b, c in _NAMES.findall(attributes))


def blocks(page: str) -> Iterable[tuple[str, list[str], bool, bool]]:
    """Blocks in page order: text, the tags read since the last block, whether it is boilerplate, whether it lies in an article."""
    text, tags, at = [], [], 0
    skipped = content = 0
    # Of each open element: tag, whether it is boilerplate, and the depth of what the next of each kind would end.
    open_tags: list[tuple[str, bool, dict[str, int]]] = []
    n_open = Counter()

    def block():
        own = " ".join(html.unescape("".join(text)).split())
        text.clear()
        return own

    def close(depth: int):
        nonlocal skipped, content
        while len(open_tags) > depth:
            last, bad, _ = open_tags.pop()
            n_open[last] -= 1
            skipped, content = skipped - bad, content - (last in CONTENT)

    for m in _TOKENS.finditer(page):
        text.append(page[at:m.start()])
        at = m.end()
        tag = (m[3] or m[6] or "").lower()
        if not tag:
            continue
        closing, attributes = m[2] or m[5], m[4] or m[7] or ""
        if tag == "br":
            text.append(" ")
        if tag in BLOCKS and (own := block()):
            yield own, tags, skipped > 0, content > 0
            tags = []
        tags.append(tag)
        if tag in VOID or attributes.endswith("/"):
            continue
        if not closing:
            kind = _KINDS.get(tag)
            ends = open_tags[-1][2] if open_tags else {}
            if kind in ends:
                close(ends[kind])
                ends = open_tags[-1][2] if open_tags else {}
            if tag in BLOCKS or tag == "optgroup":
                ends = {k: depth for k, depth in ends.items() if tag not in _ENDED[k][1]}
                if kind:
                    ends[kind] = len(open_tags)
            bad = _is_boilerplate(tag, attributes, content > 0)
            skipped, content = skipped + bad, content + (tag in CONTENT)
            open_tags.append((tag, bad, ends))
            n_open[tag] += 1
        elif n_open[tag]:
            # A closing tag also ends what was left open inside its element.
            depth = len(open_tags) - 1
            while open_tags[depth][0] != tag:
                depth -= 1
            close(depth)
    text.append(page[at:])
    if own := block():
        yield own, tags, skipped > 0, content > 0


def learn_weights(labelled: Iterable[tuple[str, list[str]]]) -> dict[str, float]:
    """A tag's weight from pages and their main blocks: the rarer it is near content, the more it costs."""
    near, far = Counter(), Counter()
    for page, main in labelled:
        for text, tags, _, _ in blocks(page):
            (near if text in main else far).update(tags)
    return {tag: min(-0.05, math.log((near[tag] + 0.5) / (far[tag] + 0.5))) for tag in {*near, *far}}


WEIGHTS = learn_weights(LABELLED_PAGES)


def main_text(page: str | None, weights: dict[str, float] = WEIGHTS) -> str:
    """The blocks of the best region, joined by newlines; empty for a null page or one without content words."""
    found = list(blocks(page or ""))
    best, best_region, total, start = 0.0, (0, 0), 0.0, 0
    for i, (text, tags, skipped, content) in enumerate(found):
        # Inside an article tags cost little, so that it isn't cut at a list or a table.
        cost = sum(weights.get(t, _DEFAULT_WEIGHT) for t in tags) * (0.0 if content else 1.0)
        if total + cost <= 0:
            total, start, cost = 0.0, i, 0.0
        n_words = text.count(" ") + 1
        total += cost + (n_words if not skipped else 0 if content else -n_words)
        if total > best:
            best, best_region = total, (start, i + 1)
    return "\n".join(text for text, _, skipped, _ in found[slice(*best_region)] if not skipped)


def extract_text(pages: DataFrame, weights: dict[str, float] = WEIGHTS) -> DataFrame:
    """Add ``text`` and ``n_chars`` (code points) to rows with an ``html`` column.

    Every row is kept; a null page gives an empty text. Columns named ``text``
    or ``n_chars`` in the input are replaced.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(batch: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, weights) for page in batch], dtype=object)

    return pages.withColumn("text", extract("html")).withColumn("n_chars", F.length("text").cast("long"))
