"""Words of many texts as numbers, and hashes of runs of words.

A word is a run of letters and digits in lower case; every character beyond
ASCII counts as a letter.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

import numpy as np

SHINGLE_WORDS = 5
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2 ** 64
IN_WORD = np.array([chr(i).isalnum() or i > 127 for i in range(256)])


@cache
def powers_of_base(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse, for at least ``size`` places."""
    return tuple(np.cumprod(np.full(size, base, np.uint64)) for base in (BASE, pow(BASE, -1, 1 << 64)))


def stirred(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_codes(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of the texts, and where each text's words end.

    The hash of a word is a difference of sums over all characters, moved to
    the same place by an inverse power, so no word is cut out as a string.
    """
    parts = [(text or "").lower().encode("utf-8", "replace") + b" " for text in texts]
    data = np.frombuffer(b" " + b"".join(parts), np.uint8)
    inside = IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, stops = edges[::2], edges[1::2]
    powers, inverses = (each[: len(data)] for each in powers_of_base(1 << max(16, int(len(data)).bit_length())))
    sums = np.cumsum(data * powers)
    codes = stirred((sums[stops - 1] - sums[starts - 1]) * inverses[starts])
    ends = np.searchsorted(starts, np.cumsum([len(part) for part in parts]) + 1)
    return codes, ends.astype(np.int64)


def shingle_sets(codes: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of five words.

    A shorter text has one run of all its words, a text without words none.
    """
    factors = [np.uint64(BASE * (2 * i + 1) % (1 << 64)) for i in range(SHINGLE_WORDS)]
    runs = np.zeros(max(0, len(codes) - SHINGLE_WORDS + 1), np.uint64)
    for i, factor in enumerate(factors):
        runs += codes[i : i + len(runs)] * factor
    runs = stirred(runs)
    out, start = [], 0
    for end in ends.tolist():
        if end - start >= SHINGLE_WORDS:
            out.append(np.unique(runs[start : end - SHINGLE_WORDS + 1]))
        else:
            factor = np.array(factors[: end - start], np.uint64)
            out.append(stirred((codes[start:end] * factor).sum(keepdims=True, dtype=np.uint64)) if end > start else codes[:0])
        start = end
    return out
