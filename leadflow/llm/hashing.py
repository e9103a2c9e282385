"""Vectorized hashing of NumPy arrays, deterministic across processes."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value with SplitMix64."""
    bits = (values + np.uint64(1)) * GOLDEN_GAMMA
    bits = (bits ^ (bits >> 30)) * _MIX_MULTIPLIER_1
    bits = (bits ^ (bits >> 27)) * _MIX_MULTIPLIER_2
    return bits ^ (bits >> 31)


def code_points(data: bytes) -> np.ndarray:
    """Decode UTF-8 bytes to an array of Unicode code points. Invalid bytes become U+FFFD."""
    return np.frombuffer(data.decode(errors="replace").encode("utf-32-le"), "<u4")
