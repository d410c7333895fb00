"""A split-block Bloom filter stored as a small DataFrame, built by aggregation and probed with a broadcast join.

A key sets one bit in each of the eight words of one block (Putze, Sanders and Singler, 2007), so a probe is a single
lookup inside the scan's generated code.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from rxtally.operators.sizing import checkpoint
from rxtally.session import BROADCAST_BYTES_THRESHOLD

_WORDS_PER_BLOCK = 8
# Row size of one block: its index, its words and Spark's null bitmap.
BLOCK_BYTES = 8 * (_WORDS_PER_BLOCK + 2)
# Target load, giving a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# At this load the false positive rate is about one in three, and the filter no longer justifies the extra scans.
MAX_KEYS_PER_BLOCK = 128


class BloomFilter(NamedTuple):
    """A Bloom filter with `size` blocks, of which only the non-empty ones are stored."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, key_hash: Column, size: int) -> "BloomFilter":
        """Build a filter from the 64-bit hashes in `df`, using at most `size * BLOCK_BYTES` bytes for any key count."""
        one = lit(1).cast("long")
        words = (
            bit_or(call_function("shiftleft", one, bit)).alias(word)
            for word, bit in _bits(key_hash).items()
        )
        return cls(
            checkpoint(
                df.groupBy(pmod(key_hash, lit(size)).alias("_block")).agg(*words)
            ),
            size,
        )

    @classmethod
    def within_limit(
        cls, df: DataFrame, key_hash: Column, num_keys: int
    ) -> "BloomFilter | None":
        """Build a filter for `num_keys` keys within the broadcast limit, or return None if it would be saturated."""
        size = min(
            math.ceil(num_keys / KEYS_PER_BLOCK),
            BROADCAST_BYTES_THRESHOLD.of(df.sparkSession) // BLOCK_BYTES,
        )
        return (
            cls.of(df, key_hash, size) if num_keys < size * MAX_KEYS_PER_BLOCK else None
        )

    def split(self, df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into definite non-matches and possible matches, without shuffling either."""
        conditions = [pmod(key_hash, lit(self.size)) == col("_block")]
        conditions += [getbit(word, bit) == 1 for word, bit in _bits(key_hash).items()]
        blocks = broadcast(self.blocks)
        return df.join(blocks, conditions, "anti"), df.join(blocks, conditions, "semi")


def _bits(key_hash: Column) -> dict[str, Column]:
    """Return a key's bit position in each word, using a second hash that is independent of its block."""
    rehashed = xxhash64(key_hash)
    return {
        f"_word_{word}": shiftright(rehashed, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_WORDS_PER_BLOCK)
    }
