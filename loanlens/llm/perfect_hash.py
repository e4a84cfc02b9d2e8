"""A minimal perfect hash: n distinct 64-bit keys get the numbers 0 to n - 1.

Keys are placed level by level. A level is a bit array a little larger than the keys it
is given; a key that is alone on its bit stays there, and the others go on to the next
level. A key's number is the count of set bits before its own. That takes about four bits
a key, and lookups of whole arrays are a few numpy operations a level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROOM = 1.6  # bits in a level for each key that reaches it


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A different even spread of 64-bit keys for each seed."""
    with np.errstate(over="ignore"):
        x = keys + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class PerfectHash:
    sizes: np.ndarray  # bits in each level, a multiple of 64
    words: np.ndarray  # the levels' bits, one after the other
    before: np.ndarray  # set bits before each word

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """``keys``: distinct, as uint64. Repeated keys raise an error, as they could
        never part."""
        keys = np.asarray(keys, dtype=np.uint64)
        if len(np.unique(keys)) != len(keys):
            raise ValueError("a perfect hash needs distinct keys")
        sizes, levels = [], []
        while len(keys):
            size = -(-int(ROOM * len(keys) + 1) // 64) * 64
            bit = mix(keys, len(sizes)) % np.uint64(size)
            held = np.bincount(bit.astype(np.int64), minlength=size)
            levels.append(np.packbits(held == 1, bitorder="little").view(np.uint64))
            sizes.append(size)
            keys = keys[held[bit.astype(np.int64)] > 1]
        words = np.concatenate(levels) if levels else np.zeros(0, np.uint64)
        before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
        return cls(np.array(sizes, dtype=np.int64), words, before)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number. A key that was not built in gets any number or -1, so the
        caller compares what it stored under that number."""
        keys = np.asarray(keys, dtype=np.uint64)
        found, left, first = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            bit = mix(keys[left], level) % np.uint64(size)
            at, shift = first + (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
            word = self.words[at]
            hit = (word >> shift) & np.uint64(1) == 1
            below = word & ((np.uint64(1) << shift) - np.uint64(1))
            found[left[hit]] = (self.before[at] + np.bitwise_count(below))[hit]
            left, first = left[~hit], first + int(size) // 64
        return found
