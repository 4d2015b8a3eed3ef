"""64-bit hashes of many byte ranges at once."""

from __future__ import annotations

import numpy as np

BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each hash over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * _ODD
    return h ^ (h >> np.uint64(29))


def substring_hashes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of data[start[i]:stop[i]] for each i that depends on those bytes alone."""
    powers = np.cumprod(np.full(len(data) + 1, _ODD))
    undo = np.cumprod(np.full(len(data) + 1, _INVERSE))
    sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[1][data] * powers[:-1])]
    return mix((sums[stop] - sums[start]) * undo[start] + (stop - start).astype(np.uint64))
