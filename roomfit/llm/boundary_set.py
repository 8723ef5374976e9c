"""A compressed set of offsets that finds its k-th member quickly.

The offsets are kept in containers of 65,536 neighbouring values each.  A
container stores its members in the smallest of three forms: a sorted array, a
bitmap, or runs of neighbouring values.  With the number of members before each
container, the k-th member takes a binary search for its container and a short
search inside that.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np

#: Values that one container covers.
SPAN = 1 << 16
_BITMAP_BYTES = SPAN // 8


class _Array:
    def __init__(self, present: np.ndarray):
        self.values = np.flatnonzero(present).astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.values[k])


class _Bitmap:
    def __init__(self, present: np.ndarray):
        bits = np.zeros(SPAN, bool)
        bits[: len(present)] = present
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.upto = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.upto, k, "right"))
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[k - (int(self.upto[word - 1]) if word else 0)])


class _Runs:
    def __init__(self, present: np.ndarray):
        edges = np.flatnonzero(np.diff(present, prepend=False, append=False))
        self.starts = edges[::2].astype(np.uint16)
        self.upto = np.cumsum(edges[1::2] - edges[::2])

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.upto, k, "right"))
        return int(self.starts[run]) + k - (int(self.upto[run - 1]) if run else 0)


class BoundarySet:
    """Offsets in ascending order, added container by container."""

    def __init__(self):
        self.containers: list[_Array | _Bitmap | _Runs] = []
        #: Members before each container, and in all.
        self.before = [0]

    def add_container(self, present: np.ndarray) -> None:
        """Add the next ``SPAN`` values (the last container may have fewer); ``present`` marks the members."""
        size = int(np.count_nonzero(present))
        runs = int(np.count_nonzero(present[1:] & ~present[:-1])) + int(present[0])
        kind = min((2 * size, 0, _Array), (_BITMAP_BYTES, 1, _Bitmap), (4 * runs, 2, _Runs), key=lambda x: x[:2])[2]
        self.containers.append(kind(present))
        self.before.append(self.before[-1] + size)

    def __len__(self) -> int:
        return self.before[-1]

    def select(self, k: int) -> int:
        """The member that has ``k`` smaller ones."""
        place = bisect_right(self.before, k) - 1
        return SPAN * place + self.containers[place].select(k - self.before[place])
