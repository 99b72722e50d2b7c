"""Vectorised hashes of words and word sequences of one text.

A word's hash depends on its bytes alone, so equal words in different texts,
tasks and runs get equal hashes. Everything is modulo 2**64.
"""

from __future__ import annotations

import numpy as np

_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_BYTE_INVERSE, _WORD_INVERSE = pow(_BYTE_BASE, -1, 1 << 64), pow(_WORD_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of words that white space separates: all but space and 0x09 to 0x0D.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each value over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def word_hashes(text: str | None, is_word: np.ndarray = NOT_BLANK) -> np.ndarray:
    """The hash of each word of ``text`` in order, with A-Z lower-cased.

    ``is_word`` tells for each UTF-8 byte whether it belongs to a word.
    """
    raw = LOWER[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    inside = is_word[raw]
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * _powers(_BYTE_BASE, len(raw)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_BYTE_INVERSE, len(raw))[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words; empty if there are fewer words."""
    if len(words) < size:
        return np.empty(0, dtype=np.uint64)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _powers(_WORD_BASE, len(words)), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * _powers(_WORD_INVERSE, len(words))[: len(sums) - size])
