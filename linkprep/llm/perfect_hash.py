"""Minimal perfect hashing: a slot of its own for each of some distinct keys.

The hash works in levels.  Each level is a row of bits; a key whose bit no
other key shares is settled there and the rest move on to the next level.  A
key's slot is the number of set bits before its own.
"""

from __future__ import annotations

import numpy as np

SLACK = 2  # bits of a level for each of its keys


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of integer keys, another one for each seed."""
    x = keys.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_levels(keys: np.ndarray) -> list[np.ndarray]:
    """Rows of bits that give each of these distinct keys a bit of its own."""
    levels = []
    while len(keys):
        place = mixed(keys, len(levels)) % np.uint64(SLACK * len(keys))
        alone = np.bincount(place.astype(np.int64), minlength=SLACK * len(keys)) == 1
        levels.append(alone)
        keys = keys[~alone[place.astype(np.int64)]]
    return levels


class PerfectHash:
    """Slots 0 to n - 1 for n distinct keys, from the bits of ``hash_levels``."""

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels
        self.before = [np.cumsum(bits) - bits for bits in levels]
        self.first = np.cumsum([0, *(bits.sum() for bits in levels)])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 where no level has its bit."""
        out = np.full(len(keys), -1, np.int64)
        for level, bits in enumerate(self.levels):
            left = np.flatnonzero(out < 0)
            place = (mixed(keys[left], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[place]
            out[left[hit]] = self.first[level] + self.before[level][place[hit]]
        return out
