"""Minimisers (Schleimer, Wilkerson and Aiken, 2003): substring sampling that gives identical windows the same seed."""

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
# Windows per chunk, small enough for all working arrays to fit in the CPU cache.
_CHUNK_SIZE = 1 << 14
_INDEX_MASK = np.uint64(0xFFFFFFFF)


def find_minimisers(
    data: np.ndarray, seed_bytes: int, window_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the seed of each sliding window of `data`: its leftmost minimum-hash substring of length `seed_bytes`.

    Returns the window offsets at which the seed changes, and the start offset and hash of each new seed.
    """
    chunk_bytes = _CHUNK_SIZE + window_bytes - 1
    seeds_per_window = window_bytes - seed_bytes + 1
    powers, inverse_powers = (
        np.cumprod(np.full(chunk_bytes, pow(_HASH_BASE, sign, 1 << 64), np.uint64))
        for sign in (1, -1)
    )
    powers *= np.uint64(_HASH_BASE)
    indices = np.arange(chunk_bytes, dtype=np.uint64)
    previous_seed = -1
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), indices[:0])]
    for start in range(0, len(data) - window_bytes + 1, _CHUNK_SIZE):
        chunk = data[start : start + chunk_bytes]
        # A substring's polynomial hash is a difference of prefix sums, rescaled to start at the first power.
        prefix_sums = np.concatenate(
            (indices[:1], np.cumsum(chunk * powers[: len(chunk)]))
        )
        hashes = (
            prefix_sums[seed_bytes:] - prefix_sums[:-seed_bytes]
        ) * inverse_powers[: len(prefix_sums) - seed_bytes]
        minima = (hashes & ~_INDEX_MASK) | indices[: len(hashes)]
        span = 1
        while span < seeds_per_window:
            shift = min(span, seeds_per_window - span)
            minima = np.minimum(minima[:-shift], minima[shift:])
            span = span + shift
        windows = np.flatnonzero(
            np.append(
                start + int(minima[0] & _INDEX_MASK) != previous_seed,
                minima[1:] != minima[:-1],
            )
        )
        seeds = (minima[windows] & _INDEX_MASK).view(np.int64)
        previous_seed = start + int(minima[-1] & _INDEX_MASK)
        results.append((start + windows, start + seeds, hashes[seeds]))
    return tuple(map(np.concatenate, zip(*results)))
