"""A minimal perfect hash: numbers n distinct 64-bit keys from 0 to n-1 with about three bits a key."""

from __future__ import annotations

import numpy as np

from roomfit.llm.words import mix

_U64 = np.uint64


class PerfectHash:
    """Levels of bit arrays.  A key is numbered at the first level where no other key meets it.

    Keys outside the set get -1 or the number of some key; whoever looks one
    up compares a fingerprint.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self._ranks, total = [], 0
        for bits in levels:
            self._ranks.append(total + np.cumsum(bits, dtype=np.int64) - bits)
            total += int(bits.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = 2 * len(keys)
            at = cls._places(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + _U64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % _U64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self._ranks)):
            at = self._places(keys[left], level, len(bits))
            hit = bits[at]
            found[left[hit]] = ranks[at[hit]]
            left = left[~hit]
        return found

    def to_bytes(self) -> tuple[list[int], bytes]:
        """Bits in each level, and all levels packed one after another."""
        return [len(bits) for bits in self.levels], b"".join(np.packbits(bits).tobytes() for bits in self.levels)

    @classmethod
    def from_bytes(cls, sizes: list[int], packed: bytes) -> PerfectHash:
        levels, start = [], 0
        for size in sizes:
            end = start + (size + 7) // 8
            levels.append(np.unpackbits(np.frombuffer(packed[start:end], np.uint8), count=size).astype(bool))
            start = end
        return cls(levels)
