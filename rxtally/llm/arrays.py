"""NumPy helpers for ragged arrays, stored as a flat array of values plus run offsets."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def changes_to_offsets(change_mask: np.ndarray) -> np.ndarray:
    """Return the run offsets of a non-empty array, given a mask of the elements that differ from their successor."""
    return np.flatnonzero(np.concatenate(([True], change_mask, [True])))


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def positions_within_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values. `values` must be sorted."""
    return np.arange(len(values)) - np.searchsorted(values, values)


def pack_numbers(values: np.ndarray, kind: str = "<i4") -> bytes:
    """Byte-shuffle integers (low bytes first) and compress with zstd. The grouped high bytes compress very well."""
    byte_planes = (
        values.astype(kind)
        .view(np.uint8)
        .reshape(-1, np.dtype(kind).itemsize)
        .T.tobytes()
    )
    return len(byte_planes).to_bytes(8, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def unpack_numbers(packed: bytes, kind: str = "<i4") -> np.ndarray:
    """Decode an integer array encoded by `pack_numbers`."""
    byte_planes = pa.decompress(
        packed[8:], int.from_bytes(packed[:8], "little"), "zstd"
    )
    return (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(np.dtype(kind).itemsize, -1)
        .T.ravel()
        .view(kind)
    )


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each run as float64. Empty runs sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged
