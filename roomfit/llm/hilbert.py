"""Positions of points along a Hilbert curve, which keeps neighbours on the curve close in space."""

from __future__ import annotations

import numpy as np


def hilbert_positions(points: np.ndarray, bits: int) -> np.ndarray:
    """The curve position of each row of whole coordinates from 0 to ``2**bits - 1``.

    Goes from the coarsest halving of the cube to the finest: each half that a
    point lies in turns or mirrors the finer ones, so that the curve joins up.
    ``bits`` times the number of coordinates must stay below 64.
    """
    axes = [column.astype(np.int64) for column in points.T]
    for level in range(bits - 1, 0, -1):
        finer = (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> level) & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axis) & finer)
            axes[0] = np.where(upper, axes[0] ^ finer, axes[0] ^ swapped)
            if i:
                axes[i] = axis ^ swapped
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    position = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            position = position << 1 | ((axis ^ flips) >> level) & 1
    return position
