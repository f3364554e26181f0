"""Deterministic random numbers derived only from a seed and row keys.

``rand(seed)`` depends on the partitioning and may change when a task is retried. Hashing
the keys instead gives each row the same value on any cluster.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42

_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def random_bits(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return 64 random bits per key. ``salt`` keeps different uses of the same keys independent."""
    return F.xxhash64(F.xxhash64(F.lit(f"{seed}/{salt}")), *keys)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_bits(seed, salt, *keys), 12) + 0.5) / float(
        1 << 52
    )


def random_below(
    upper_bound: Column | int, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Return a uniform random integer in ``[0, upper_bound)``."""
    return F.pmod(random_bits(seed, salt, *keys), F.lit(upper_bound))


def _mix64(bits: np.ndarray) -> np.ndarray:
    shifted = np.empty_like(bits)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= np.right_shift(bits, np.uint64(shift), out=shifted)
        bits *= np.uint64(multiplier)
    bits ^= np.right_shift(bits, np.uint64(31), out=shifted)
    return bits


def stream_bits(seeds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return 64 random bits for each seed and position in its SplitMix64 stream. For use inside tasks."""
    return _mix64(
        seeds.view(np.uint64)[:, None] + positions.astype(np.uint64) * _SPLITMIX_GAMMA
    )


def stream_prefix_bits(seeds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the first ``counts[i]`` values of ``stream_bits`` for each ``seeds[i]``, concatenated."""
    offsets = (np.cumsum(counts) - counts).astype(np.uint64)
    bits = np.arange(counts.sum(), dtype=np.uint64) * _SPLITMIX_GAMMA
    bits += np.repeat(seeds.view(np.uint64) - offsets * _SPLITMIX_GAMMA, counts)
    return _mix64(bits)
