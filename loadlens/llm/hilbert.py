"""Hilbert curve indexing. See Skilling, "Programming the Hilbert curve" (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates below ``2 ** bits``. The index must fit in 63 bits."""
    axes = coords.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1 == 1
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_bits)
            axis ^= swap_bits

    keys = np.zeros(len(coords), np.int64)
    parity = np.zeros(len(coords), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= (axis >> bit) & 1
            keys = keys << 1 | parity
    return keys
