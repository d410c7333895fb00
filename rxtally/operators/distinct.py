"""Full-row deduplication with minimal shuffling.

Duplicate rows match in every column, so a row with a unique id cannot be a duplicate. Shuffling an 8-byte hash of the
id finds the duplicate ids, and only their rows, the duplicate candidates, need a full comparison. All other rows are
read without a shuffle, which preserves column pruning and filter pushdown for downstream operations.

A small set of duplicate ids is broadcast directly, and a large one as a Bloom filter. If that is still too large, the
table's files are grouped into batches, each with a filter of only the duplicate ids it contains. Each file belongs to
exactly one batch, so batching adds no extra table scans.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from rxtally.operators.bloom import (
    BLOCK_BYTES,
    KEYS_PER_BLOCK,
    MAX_KEYS_PER_BLOCK,
    BloomFilter,
)
from rxtally.operators.joins import global_stat
from rxtally.operators.sizing import checkpoint, measure, store_columnar
from rxtally.session import BROADCAST_BYTES_THRESHOLD, PROBE_ROWS_THRESHOLD

# Files are hashed into this many buckets (zones), so one 64-bit mask records where an id occurs.
# A batch is a contiguous range of zones.
_NUM_ZONES = 64


class UniquenessSplit(NamedTuple):
    """A batch of rows split into those whose id is known to be unique (`single`) and duplicate candidates (`suspect`)."""

    single: DataFrame
    suspect: DataFrame


def distinct_rows(
    df: DataFrame,
    id_column: str,
    reused: bool = False,
    columns: Sequence[str] = ("*",),
    rows: int | None = None,
) -> DataFrame:
    """Deduplicate on all columns, treating nulls as equal, then select `columns`.

    `df` is scanned several times, so it should be materialised; pass `rows` if its row count is known. `id_column` is
    only used for optimisation and need not be unique. Set `reused` if the result will be read more than once, to avoid
    repeating shuffles.
    """
    if exact_split := _split_by_duplicate_ids(
        df, id_column, df.count() if rows is None else rows
    ):
        deduplicated = exact_split.suspect.distinct().select(*columns)
        return exact_split.single.select(*columns).unionByName(
            checkpoint(deduplicated) if reused else deduplicated
        )
    splits = split_by_bloom_filters(df, id_column)
    deduplicated = (
        _union_sequentially([split.suspect for split in splits])
        .distinct()
        .select(*columns)
    )
    unique_rows = _union_sequentially(
        [split.single.select(*columns) for split in splits], reused
    )
    return unique_rows.unionByName(
        store_columnar(deduplicated) if reused else deduplicated
    )


def count_copies(df: DataFrame, id_column: str, rows: int | None = None) -> DataFrame:
    """Return the id and occurrence count (`_copies`) of each distinct candidate row. Ids not returned are unique.

    Pass `rows` if the row count of `df` is known.
    """
    exact_split = _split_by_duplicate_ids(
        df, id_column, df.count() if rows is None else rows
    )
    candidates = _union_sequentially(
        [
            split.suspect
            for split in (
                [exact_split] if exact_split else split_by_bloom_filters(df, id_column)
            )
        ]
    )
    return (
        candidates.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .select(id_column, "_copies")
    )


def count_duplicate_rows(
    df: DataFrame, id_column: str, copy_counts: DataFrame | None = None
) -> Column:
    """Count the rows that `distinct_rows` would drop, as a scalar subquery.

    Pass the result of `count_copies` as `copy_counts` if it is already materialised.
    """
    copy_counts = count_copies(df, id_column) if copy_counts is None else copy_counts
    return global_stat(copy_counts, zeroifnull(F.sum(col("_copies") - 1)))


def count_rows_per_id(copy_counts: DataFrame, id_column: str) -> DataFrame:
    """Return the total row `count` for each non-null id in the result of `count_copies`."""
    return (
        copy_counts.where(isnotnull(id_column))
        .groupBy(id_column)
        .agg(F.sum("_copies").alias("count"))
    )


def count_distinct_ids(df: DataFrame, id_column: str, copy_counts: DataFrame) -> Column:
    """Count distinct non-null ids exactly, using the result of `count_copies` to avoid shuffling all ids."""
    duplicate_count = global_stat(
        count_rows_per_id(copy_counts, id_column), zeroifnull(F.sum(col("count") - 1))
    )
    return global_stat(df, F.count(id_column)) - duplicate_count


def split_by_bloom_filters(df: DataFrame, id_column: str) -> list[UniquenessSplit]:
    """Split `df` into the fewest batches whose Bloom filters each fit within the broadcast limit.

    If the duplicate ids of a single zone would saturate a filter of that size, all rows are treated as candidates.
    """
    id_hash = xxhash64(id_column)
    zone = _zone_id(df, id_column)
    max_blocks = max(BROADCAST_BYTES_THRESHOLD.of(df.sparkSession), 0) // BLOCK_BYTES
    zone_mask = bit_or(call_function("shiftleft", lit(1).cast("long"), col("_zone")))
    grouped_ids = df.select(id_hash.alias("_id_hash"), zone.alias("_zone")).groupBy(
        "_id_hash"
    )
    duplicate_ids = store_columnar(
        grouped_ids.agg(F.count("*").alias("_rows"), zone_mask.alias("_zones")).where(
            "_rows > 1"
        )
    )
    zone_counts = duplicate_ids.selectExpr(
        *(f"count_if(getbit(_zones, {index}) = 1)" for index in range(_NUM_ZONES))
    ).first()
    if max(zone_counts) >= max_blocks * MAX_KEYS_PER_BLOCK:
        return [UniquenessSplit(df.limit(0), df)]

    def split_batch(zones: range) -> UniquenessSplit:
        num_blocks = math.ceil(
            sum(zone_counts[zones.start : zones.stop]) / KEYS_PER_BLOCK
        )
        batch_ids = duplicate_ids.where(
            " OR ".join(f"getbit(_zones, {index}) = 1" for index in zones)
        )
        bloom_filter = BloomFilter.of(
            batch_ids, col("_id_hash"), min(max(num_blocks, 1), max_blocks)
        )
        return UniquenessSplit(
            *bloom_filter.split(df.where(zone.between(zones[0], zones[-1])), id_hash)
        )

    return [
        split_batch(zones)
        for zones in _pack_into_ranges(zone_counts, max_blocks * KEYS_PER_BLOCK)
    ]


def _split_by_duplicate_ids(
    df: DataFrame, id_column: str, rows: int
) -> UniquenessSplit | None:
    """Split on the exact set of duplicate ids. Return None if `df` is too large to probe or the set to broadcast."""
    if rows > PROBE_ROWS_THRESHOLD.of(df.sparkSession):
        return None
    id_hash = xxhash64(id_column)
    duplicate_ids = measure(
        df.groupBy(id_hash.alias("_id_hash"))
        .count()
        .where("count > 1")
        .select("_id_hash")
    )
    if not duplicate_ids.is_small:
        return None
    hashes = duplicate_ids.for_join()
    join_condition = id_hash == col("_id_hash")
    return UniquenessSplit(
        df.join(hashes, join_condition, "anti"), df.join(hashes, join_condition, "semi")
    )


def _zone_id(df: DataFrame, id_column: str) -> Column:
    """Hash each row's file path to a zone so that Spark can prune files. Fall back to the id for non-file sources."""
    try:
        zone_key = df.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        zone_key = col(id_column)
    return pmod(F.hash(zone_key), lit(_NUM_ZONES))


def _pack_into_ranges(counts: Sequence[int], capacity: int) -> list[range]:
    """Split `counts` into contiguous index ranges that sum to at most `capacity`, unless a single count exceeds it."""
    starts, total = [0], 0
    for index, count in enumerate(counts):
        if total and count and total + count > capacity:
            starts.append(index)
            total = 0
        total += count
    return list(map(range, starts, [*starts[1:], len(counts)]))


def _union_sequentially(
    batches: Sequence[DataFrame], reused: bool = False
) -> DataFrame:
    """Union the batches. Multiple batches are materialised sequentially so only one filter is in memory at a time."""
    return (
        reduce(DataFrame.union, map(store_columnar, batches))
        if reused or len(batches) > 1
        else batches[0]
    )
