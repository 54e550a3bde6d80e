"""A minimal perfect hash: numbers a fixed set of keys from 0 without gaps, in a few bits per key."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _place(keys: np.ndarray, level: int, cells: int) -> np.ndarray:
    mixed = (keys + np.uint64(level + 1)) * _MIX
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
    return (mixed >> np.uint64(20)) % np.uint64(cells)


@dataclass
class PerfectHash:
    """Bit arrays, one per level. A key belongs to the first level in which its cell is set.

    A cell is set if exactly one of the keys that reached the level falls on it; the others go on to
    the next level. The number of set cells before a key's own is its index. ``keys`` holds the key of
    each index, so that others are recognised.
    """

    cells: list[int]
    bits: list[np.ndarray]
    keys: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: distinct unsigned 64-bit numbers."""
        cells, bits, left = [], [], keys
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            place = _place(left, len(cells), size).astype(np.int64)
            single = np.bincount(place, minlength=size) == 1
            cells.append(size)
            bits.append(np.packbits(single, bitorder="little").view(np.uint64))
            left = left[~single[place]]
        found = cls(cells, bits, np.array([], np.uint64))
        ordered = np.empty(len(keys), np.uint64)
        ordered[found._index(keys)] = keys
        return cls(cells, bits, ordered)

    def _index(self, keys: np.ndarray) -> np.ndarray:
        index, open_keys, before = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, (cells, bits) in enumerate(zip(self.cells, self.bits, strict=True)):
            place = _place(keys[open_keys], level, cells)
            word, bit = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            ones = np.bitwise_count(bits).astype(np.int64)
            smaller = np.cumsum(ones) - ones
            is_set = (bits[word] >> bit) & np.uint64(1) == 1
            within = np.bitwise_count(bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            index[open_keys[is_set]] = (before + smaller[word] + within)[is_set]
            open_keys, before = open_keys[~is_set], before + int(ones.sum())
        return index

    def index(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key, -1 for keys that are not in the set."""
        index = self._index(keys)
        known = index >= 0
        known[known] = self.keys[index[known]] == keys[known]
        return np.where(known, index, -1)
