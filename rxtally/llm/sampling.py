"""Deterministic, bounded-size sampling for training classifiers."""

from pyspark.sql import Column


def in_hash_sample(hashes: Column, sample_size: int, distinct_count: int) -> Column:
    """Return a predicate for roughly the lowest `sample_size` of `distinct_count` 64-bit hashes, without sorting."""
    return hashes / 2.0**64 + 0.5 <= sample_size / max(distinct_count, 1)
