"""Deterministic, hash-based random sampling.

Each value is a hash of the row key, a seed and a salt. Unlike `rand`, it does not depend on partitioning, task
retries or other rows, and values drawn with different salts are independent.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64

from rxtally.functions.bands import classify_bands


def uniform(
    key: Column, seed: int, salt: str, low: float = 0.0, high: float = 1.0
) -> Column:
    """Return a uniformly distributed double in [`low`, `high`)."""
    bits = shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), key), 11)
    return bits * ((high - low) / 2**53) + low


def uniform_index(key: Column, seed: int, salt: str, size: Column | int) -> Column:
    """Return a uniformly distributed integer in [0, `size`)."""
    return floor(uniform(key, seed, salt) * size)


def weighted_choice(
    key: Column, seed: int, salt: str, weights: Mapping[str, float]
) -> Column:
    """Sample a label from `weights` with probability proportional to its weight."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError("weights must not be negative and must not all be zero")
    bands = list(zip(accumulate(weights.values(), initial=0.0), weights))
    return classify_bands(uniform(key, seed, salt, high=total), bands[::-1], None)
