"""Distributed prefix doubling with discarding (Manber and Myers, 1993; Dementiev et al., 2008).

Two suffixes have the same rank at depth `d` if their first `d` bytes match. Spark sorts the pairs (rank at `i`, rank at
`i + d`), and each run of equal pairs gets a new rank, valid for depth `2d`. A suffix that is alone in its run is unique
and is discarded. Iteration stops when no suffixes remain or the target depth is reached.

Strings in the same bucket are colocated in one partition, so each pass needs one shuffle. Skewed buckets are spread
across all partitions, and the ranks of their partial runs are reconciled afterwards.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lead,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    substring,
    when,
)

from rxtally.llm.arrays import changes_to_offsets, offsets_to_run_ids
from rxtally.llm.scratch import repartition_for_fan_out, checkpoint_to_scratch
from rxtally.operators.joins import join_lookup
from rxtally.operators.sizing import measure
from rxtally.session import GROUP_ROWS_THRESHOLD

# A position packs a string id with this many low bits of offset. String length is at most half the offset range.
OFFSET_BITS = 8
_SUFFIX_COLUMNS = ("position", "copies", "home", "crowded")


def find_repeated_suffixes(
    strings: DataFrame, depth: int, target_depth: int
) -> DataFrame:
    """Return the `string` and `offset` of each suffix that shares its first `target_depth` bytes with another suffix.

    `strings` has a unique id in `string`, the bytes in `body`, and the occurrence count in `copies`. Suffixes are
    compared only within a `bucket` and at the same offset plus `shift`. The initial sort uses `depth` raw bytes.
    """
    spark = strings.sparkSession
    # A bucket is skewed (`crowded`) if it would overload a task or is larger than the average partition.
    avg_partition_rows = strings.count() // int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    skew_threshold = min(
        GROUP_ROWS_THRESHOLD.of(spark) >> (OFFSET_BITS - 1), avg_partition_rows
    )
    skewed_buckets = measure(
        strings.groupBy("bucket").count().where(col("count") > skew_threshold + 1)
    )
    is_skewed = isnotnull("count")
    partition_key = when(is_skewed, F.hash("string")).otherwise(F.hash("bucket"))
    keyed = join_lookup(strings, skewed_buckets, ["bucket"]).withColumns(
        {"crowded": is_skewed, "home": partition_key}
    )
    offset = explode(sequence(lit(0), length("body") - depth))
    prefix_cols = {
        "place": col("bucket").bitwiseXOR(col("offset") + col("shift")),
        "head": substring("body", col("offset") + 1, depth),
        "position": shiftleft("string", OFFSET_BITS) + col("offset"),
    }
    ranks = _rank_suffixes(
        repartition_for_fan_out(keyed, "home")
        .withColumn("offset", offset)
        .withColumns(prefix_cols),
        ["place", "head"],
    )
    string_id = shiftright("position", OFFSET_BITS)
    position = col("position")
    window = Window.partitionBy(string_id, "home").orderBy(position)
    while depth < target_depth and not ranks.isEmpty():
        step = min(depth, target_depth - depth)
        # If any of the next `step` suffixes was discarded, this suffix is also unique or too short.
        next_rank = when(
            lead(position, step).over(window) == position + step,
            lead("rank", step).over(window),
        )
        pairs = repartition_for_fan_out(ranks, "home").withColumns(
            {"here": col("rank"), "later": next_rank}
        )
        ranks = _rank_suffixes(pairs.where(isnotnull("later")), ["here", "later"])
        depth = depth + step
    return ranks.select(
        string_id.alias("string"),
        (position % (1 << OFFSET_BITS)).cast("int").alias("offset"),
    )


def _rank_suffixes(suffixes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by `keys` and keep the runs with more than one suffix, using one of each run's positions as its rank."""

    def rank_batches(batches):
        return (
            _assign_run_ranks(batch, keys)
            for batch in _align_batches_to_runs(batches, keys)
        )

    ordered = suffixes.select(*keys, *_SUFFIX_COLUMNS).sortWithinPartitions(*keys)
    ranked = checkpoint_to_scratch(
        ordered.mapInArrow(
            rank_batches, ordered.schema.toNullable().add("rank", "long")
        )
    )
    non_skewed = ranked.where(~col("crowded"))
    skewed = ranked.where("crowded")
    global_ranks = skewed.groupBy(*keys).agg(
        F.min("rank").alias("rank"), F.sum("copies").alias("suffixes")
    )
    reconciled = join_lookup(
        skewed.drop("rank"),
        measure(global_ranks.where(col("suffixes") > 1)),
        keys,
        "inner",
    )
    return non_skewed.select(*_SUFFIX_COLUMNS, "rank").union(
        reconciled.select(*_SUFFIX_COLUMNS, "rank")
    )


def find_run_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the offsets of the runs of equal keys in a sorted batch."""
    changes = [
        pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(False) for name in keys
    ]
    return changes_to_offsets(np.any(changes, axis=0))


def _align_batches_to_runs(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Move each batch's last run to the next batch, except for skewed buckets, whose runs are unbounded in size."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        split_idx = (
            len(batch)
            if batch["crowded"][-1].as_py()
            else find_run_offsets(batch, keys)[-2]
        )
        pending = [batch[split_idx:]] if split_idx < len(batch) else []
        if split_idx:
            yield batch[:split_idx]
    yield from pending


def _assign_run_ranks(batch: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    """Add ranks and drop unique suffixes. Skewed buckets keep their rows and keys, as runs may span partitions."""
    offsets = find_run_offsets(batch, keys)
    is_skewed = batch["crowded"].to_numpy(False)
    run_ids = offsets_to_run_ids(offsets)
    skewed_indices = pa.array(np.arange(len(batch)), mask=~is_skewed)
    is_dup = np.add.reduceat(batch["copies"].to_numpy(), offsets[:-1]) > 1
    cols = {name: batch[name].take(skewed_indices) for name in keys} | {
        name: batch[name] for name in _SUFFIX_COLUMNS
    }
    return pa.record_batch(
        cols | {"rank": batch["position"].take(offsets[run_ids])}
    ).filter(is_dup[run_ids] | is_skewed)
