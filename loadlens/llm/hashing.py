"""Vectorized hash functions that are deterministic across platforms and NumPy versions."""

from __future__ import annotations

import numpy as np

# SplitMix64 constants.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 mixing function."""
    bits = (values.astype(np.uint64) + 1) * GOLDEN_RATIO_64
    bits = (bits ^ bits >> 30) * _FIRST
    bits = (bits ^ bits >> 27) * _SECOND
    return bits ^ bits >> 31


def uniform(values: np.ndarray) -> np.ndarray:
    """Hash each integer to a uniformly distributed float in [0, 1)."""
    return (mix64(values) >> 11) / (1 << 53)
