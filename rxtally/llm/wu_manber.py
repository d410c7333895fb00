"""Wu-Manber multi-pattern search (1994) over sequences of word ids, vectorised across many cursors."""

import numpy as np

# Each cursor finds the matches that end within its own range of this many words.
_LANE_WORDS = 128
_MAX_TABLE_BITS = 22


class PatternTables:
    """The shift table and suffix buckets for distinct, equal-length patterns, given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(3, (self.length + 1) // 2)
        self.bits = min(patterns.size.bit_length() + 3, _MAX_TABLE_BITS)
        self.shifts = np.full(
            1 << self.bits,
            self.length - self.block + 1,
            np.min_scalar_type(self.length),
        )
        word_ids = patterns.ravel()
        pattern_starts = np.arange(0, patterns.size, self.length)
        # Later blocks overwrite earlier ones, which leaves the smallest safe shift in every slot.
        for block_end in range(self.block - 1, self.length):
            self.shifts[self._block_hashes(word_ids, pattern_starts + block_end)] = (
                self.length - 1 - block_end
            )
        suffix_hashes = self._block_hashes(word_ids, pattern_starts + self.length - 1)
        self.by_suffix = np.argsort(suffix_hashes)
        self.suffixes = suffix_hashes[self.by_suffix]

    def search(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping matches."""
        end_positions = self.candidates(word_ids)
        hashes = self._block_hashes(word_ids, end_positions)
        slots, bucket_ends = (
            np.searchsorted(self.suffixes, hashes, side) for side in ("left", "right")
        )
        starts = end_positions - self.length + 1
        matched_ids = np.full(len(end_positions), -1)
        pending = np.arange(len(end_positions))
        while len(
            pending := pending[
                (slots[pending] < bucket_ends[pending]) & (matched_ids[pending] < 0)
            ]
        ):
            matching = pending
            pattern_ids = self.by_suffix[slots[pending]]
            for offset in range(self.length):
                is_equal = (
                    word_ids[starts[matching] + offset]
                    == self.patterns[pattern_ids, offset]
                )
                matching = matching[is_equal]
                pattern_ids = pattern_ids[is_equal]
                if not len(matching):
                    break
            matched_ids[matching] = pattern_ids
            slots[pending] += 1
        return starts[matched_ids >= 0], matched_ids[matched_ids >= 0]

    def candidates(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the match end positions that the shift table cannot rule out. The scan skips most positions."""
        cursors = np.arange(self.length - 1, len(word_ids), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(word_ids))
        end_positions = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._block_hashes(word_ids, cursors)]
            end_positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(end_positions)

    def _block_hashes(
        self, word_ids: np.ndarray, end_positions: np.ndarray
    ) -> np.ndarray:
        hashes = np.zeros(len(end_positions), np.uint64)
        for lag in range(self.block):
            hashes = (hashes + word_ids[end_positions - lag]) * np.uint64(
                0x9E3779B97F4A7C15
            )
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int32)
