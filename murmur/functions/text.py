"""Comment text: whitespace stripping and keyword tokens.

Whitespace follows Python's ``str.strip``/``\\s`` set rather than Spark's
``trim`` (which keeps newlines and U+3000) or Java's ``\\s`` (which misses
most non-ASCII spaces).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace code points, as inclusive ranges: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_RANGES = (
    (0x09, 0x0D), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
    (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITESPACE = "".join(chr(c) for lo, hi in WHITESPACE_RANGES for c in range(lo, hi + 1))

# Keyword delimiters besides whitespace: ASCII punctuation, then full-width.
ASCII_DELIMITERS = ",.!?;:()[]{}<>/\\|@#%&*+=~-"
WIDE_DELIMITERS = "，。！？；：“”‘’（）【】￥"

MIN_TOKEN_LENGTH = 2


def _char_class(chars: str) -> str:
    # Every member is written as \x{...} so the class reads the same in Java
    # regex and RE2, whatever the character.
    return "[" + "".join(f"\\x{{{ord(c):X}}}" for c in chars) + "]"


DELIMITERS = WHITESPACE + ASCII_DELIMITERS + WIDE_DELIMITERS
DELIMITER_PATTERN = _char_class(DELIMITERS) + "+"


def strip_ws(col: Column) -> Column:
    """Remove whitespace from both ends; inner whitespace stays."""
    return F.btrim(col, F.lit(WHITESPACE))


def normalize_text(col: Column) -> Column:
    """Null becomes empty text, then whitespace is stripped at both ends."""
    return strip_ws(F.coalesce(col, F.lit("")))


def tokenize(col: Column, min_len: int = MIN_TOKEN_LENGTH) -> Column:
    """Keyword tokens in text order: maximal runs between delimiters.

    There is no case folding or word segmentation; tokens shorter than
    ``min_len`` code points (and empty runs) are dropped. Null text gives an
    empty array.

    Every delimiter is first mapped to a space, itself a delimiter, so the
    token boundaries stay where they were and a plain split on the space
    finds them; a regex class of all delimiters would test each character
    against every member.
    """
    spaced = F.translate(F.coalesce(col, F.lit("")), DELIMITERS, " " * len(DELIMITERS))
    keep = max(min_len, 1)
    return F.filter(F.split(spaced, " "), lambda t: F.length(t) >= keep)
