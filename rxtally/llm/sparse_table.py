"""Vectorised constant-time range minimum queries (Bender and Farach-Colton, 2000)."""

import numpy as np


class SparseTable:
    """A sparse table where `minima[j, i]` is the minimum of `values[i : i + 2 ** j]`, truncated at the array's end."""

    def __init__(self, values: np.ndarray):
        self.minima = np.tile(values, (len(values).bit_length(), 1))
        for level in range(1, len(self.minima)):
            half = 1 << (level - 1)
            previous = self.minima[level - 1]
            self.minima[level] = np.append(
                np.minimum(previous[:-half], previous[half:]), previous[-half:]
            )

    def minimum(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the minimum of each non-empty, half-open range."""
        levels = np.frexp(stops - starts)[1] - 1
        return np.minimum(
            self.minima[levels, starts], self.minima[levels, stops - (1 << levels)]
        )

    def next_below(self, indices: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Binary search for the nearest position at or after each index whose value is below its threshold.

        The last value must be below every threshold.
        """
        for level in reversed(range(len(self.minima))):
            indices = indices + (self.minima[level, indices] >= thresholds) * (
                1 << level
            )
        return indices

    def previous_below(self, indices: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Binary search for the nearest position at or before each index whose value is below its threshold.

        The first value must be below every threshold.
        """
        for level in reversed(range(len(self.minima))):
            indices = indices - (
                self.minima[level, np.maximum(indices + 1 - (1 << level), 0)]
                >= thresholds
            ) * (1 << level)
        return indices
