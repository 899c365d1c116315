"""Polynomial hashes of byte strings modulo 2**64: any stretch's hash from two prefix hashes."""

from __future__ import annotations

import numpy as np

#: Each byte counts as a random odd number, so that short differences do not cancel out.
BYTE_VALUES = np.random.default_rng(10).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers; the table grows with the longest text seen."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, 2 * len(_powers[base])), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """One more than the bytes: the hash of each prefix."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=out[1:])
    return out


def span_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches from ``starts`` to ``ends``, the same wherever a stretch stands."""
    return (prefixes[ends] - prefixes[starts]) * powers(INVERSE, len(prefixes))[starts]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the strength of the high bits over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))
