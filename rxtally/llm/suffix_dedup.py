"""Exact substring deduplication across a corpus using suffix sorting (Lee et al., 2022).

Suffixes only need to be sorted up to the minimum match length (their *window*), and one row per byte would be many
times the size of the corpus. As in other suffix sorting algorithms, a bucketing pass therefore runs first:

1. Each suffix is bucketed by its *seed*, or minimiser: the fixed-length substring with the smallest hash in its window.
   Equal windows have the same seed at the same offset. Adjacent suffixes usually share a seed and are shuffled together
   as one *segment*.
2. Duplicate segments are merged and counted. A bucket left with a single segment is already sorted, since each of its
   suffixes has the seed at a different offset.
3. Suffixes in the remaining buckets are ranked by distributed prefix doubling. All seeds in a bucket are equal, so
   prefix doubling skips the seed and compares the *flanks* on either side of it.

Every window is checked, and spans are byte-exact. Digests replace byte comparison only for strings that also match on
something else: segments with the same seed, and seeds with the same flanks.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    inline_outer,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from rxtally.llm.arrays import lengths_to_offsets, offsets_to_run_ids
from rxtally.llm.batches import (
    ID_COLUMNS,
    carrying_any_names,
    slice_batches,
    get_utf8_texts,
)
from rxtally.llm.minimisers import find_minimisers
from rxtally.llm.prefix_doubling import (
    OFFSET_BITS,
    find_repeated_suffixes,
    find_run_offsets,
)
from rxtally.llm.scratch import checkpoint_to_scratch
from rxtally.operators.joins import join_lookup
from rxtally.operators.sizing import broadcast_if_small, measure
from rxtally.session import GROUP_ROWS_THRESHOLD

# Number of window bytes outside the seed, and how many of them the initial sort compares directly.
_FLANK_BYTES, _HEAD_BYTES = 64, 16
_SKEW_SAMPLE = 0.01
# A segment covers `windows` consecutive suffixes from byte `start` of a text; its seed is at `start + lead`.
_PLACE = "_text binary, start int, windows int, lead int"
_RESULTS = ("n_bytes", "n_removed", "removed_spans", "kept_bytes")


@carrying_any_names
def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, carry: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` UTF-8 bytes that also occurs at another position.

    Adds `n_bytes`, `n_removed`, `removed_spans` (maximal spans, end exclusive) and `kept_bytes`, which is binary because
    a span may end mid-character. All occurrences are removed, including overlapping ones and those within one text, so
    duplicate texts and duplicate rows are all emptied. Matches never cross text boundaries. Null texts are treated as
    empty, and texts shorter than `min_bytes` are unchanged. `docs` is scanned several times.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    flank_bytes = min(_FLANK_BYTES, min_bytes // 2)
    body = coalesce("text", lit("")).cast("binary")
    rows = docs.select(
        *carry,
        body.alias("_body"),
        substring(unhex(sha2(body, 256)), 1, 16).alias("_text"),
    )
    texts = rows.select("_text", col("_body").alias("text"))
    segments = _bucket_segments(texts, min_bytes, flank_bytes)
    duplicate_ranges = segments.where("copies > 1").selectExpr(
        "_text", "start", "start + windows - 1 AS last"
    )
    matched_segments = _find_repeated_segments(
        segments.where("contested"), texts, min_bytes, flank_bytes
    )
    # A segment has fewer windows than a window has bytes, so its first and last repeated windows cover all in between.
    repeated_ranges = duplicate_ranges.union(
        matched_segments.selectExpr("_text", "start + first", "start + last")
    )
    spans = repeated_ranges.select(
        "_text", "start", (col("last") + min_bytes).alias("end")
    )
    return _remove_spans(
        join_lookup(rows, measure(_merge_overlapping_spans(spans)), ["_text"])
    ).select(*carry, *_RESULTS)


def _bucket_segments(texts: DataFrame, min_bytes: int, flank_bytes: int) -> DataFrame:
    """Return the segments that are duplicated (`copies` > 1) or need suffix ranking (`contested`).

    One copy of a segment is marked `contested` if other segments may share its bucket. Skewed buckets are salted across
    tasks. They are detected from a sample of the texts, which is used for nothing else.
    """

    def extract_segment_batches(batches):
        for batch in slice_batches(batches):
            yield _extract_segments(batch, min_bytes, flank_bytes)

    sampled_texts = texts.sample(_SKEW_SAMPLE, seed=0)
    segments, sampled_segments = (
        rows.mapInArrow(extract_segment_batches, f"seed long, digest long, {_PLACE}")
        for rows in (texts, sampled_texts)
    )
    skew_threshold = math.ceil(
        GROUP_ROWS_THRESHOLD.of(texts.sparkSession) * _SKEW_SAMPLE
    )
    skewed_seeds = broadcast_if_small(
        sampled_segments.groupBy("seed").count().where(col("count") > skew_threshold)
    )
    salt = when(col("crowded"), spark_partition_id())
    sorted_segments = (
        segments.join(skewed_seeds, "seed", "left")
        .select(*segments.columns, isnotnull("count").alias("crowded"))
        .repartition("seed", salt)
        .sortWithinPartitions("seed", "digest")
    )
    schema = f"{_PLACE}, copies long, contested boolean"
    return checkpoint_to_scratch(
        sorted_segments.mapInArrow(
            lambda batches: map(_merge_duplicate_segments, batches), schema
        )
    )


def _extract_segments(
    batch: pa.RecordBatch, min_bytes: int, flank_bytes: int
) -> pa.RecordBatch:
    texts = get_utf8_texts(batch)
    data = b"".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    change_points, seed_positions, hashes = find_minimisers(
        np.frombuffer(data, np.uint8), min_bytes - flank_bytes, min_bytes
    )
    # A segment also ends at a text's last full window. Windows that cross into the next text are dropped.
    split_points = np.unique(
        np.concatenate(
            (
                change_points,
                text_offsets,
                np.maximum(text_offsets[1:] - min_bytes + 1, 0),
            )
        )
    )
    row_ids = np.searchsorted(text_offsets, split_points[:-1], "right") - 1
    in_bounds = split_points[:-1] + min_bytes <= text_offsets[row_ids + 1]
    starts = split_points[:-1][in_bounds]
    window_counts = np.diff(split_points)[in_bounds]
    row_ids = row_ids[in_bounds]
    seed_indices = np.searchsorted(change_points, starts, "right") - 1
    contents = map(
        data.__getitem__,
        map(slice, starts.tolist(), (starts + window_counts + min_bytes - 1).tolist()),
    )
    return pa.record_batch(
        {
            "seed": hashes[seed_indices].view(np.int64),
            "digest": np.fromiter(
                map(xxhash.xxh3_64_intdigest, contents), np.uint64
            ).view(np.int64),
            "_text": batch["_text"].take(row_ids),
            "start": (starts - text_offsets[row_ids]).astype(np.int32),
            "windows": window_counts.astype(np.int32),
            "lead": (seed_positions[seed_indices] - starts).astype(np.int32),
        }
    )


def _merge_duplicate_segments(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count duplicate segments and drop singleton buckets. A bucket that may span batches is treated as contested."""
    bucket_offsets = find_run_offsets(batch, ["seed"])
    group_offsets = find_run_offsets(batch, ["seed", "digest"])
    bucket_ids = offsets_to_run_ids(bucket_offsets)
    group_ids = offsets_to_run_ids(group_offsets)
    copy_counts = np.diff(group_offsets)[group_ids]
    may_span_batches = (
        (bucket_ids == 0)
        | (bucket_ids == bucket_ids[-1])
        | batch["crowded"].to_numpy(False)
    )
    may_share_bucket = (
        np.diff(bucket_offsets)[bucket_ids] > copy_counts
    ) | may_span_batches
    is_contested = may_share_bucket & (
        group_offsets[group_ids] == np.arange(len(batch))
    )
    with_counts = batch.drop_columns(["seed", "digest", "crowded"]).append_column(
        "copies", pa.array(copy_counts)
    )
    return with_counts.append_column("contested", pa.array(is_contested)).filter(
        is_contested | (copy_counts > 1)
    )


def _find_repeated_segments(
    candidates: DataFrame, texts: DataFrame, min_bytes: int, flank_bytes: int
) -> DataFrame:
    """Find segments with repeated windows by prefix doubling, along with the `first` and `last` such window offsets."""
    seed_bytes = min_bytes - flank_bytes
    position_columns = ["start", "windows", "lead"]
    segments_by_text = (
        candidates.groupBy("_text", *position_columns)
        .agg(F.sum("copies").alias("copies"))
        .groupBy("_text")
        .agg(collect_list(struct(*position_columns, "copies")).alias("wanted"))
    )

    def extract_flanks(body: Column, segment: Column) -> Column:
        seed_position = segment.start + segment.lead + 1
        left_flank = substring(body, segment.start + 1, segment.lead)
        right_flank = substring(
            body,
            seed_position + seed_bytes,
            segment.windows + (flank_bytes - 1) - segment.lead,
        )
        return struct(
            segment.start.alias("start"),
            segment.copies.alias("copies"),
            shiftleft(
                xxhash64(substring(body, seed_position, seed_bytes)), OFFSET_BITS
            ).alias("bucket"),
            (flank_bytes - segment.lead).alias("shift"),
            concat(left_flank, right_flank).alias("body"),
        )

    all_flanks = _bind_once(
        "text",
        lambda body: transform("wanted", lambda segment: extract_flanks(body, segment)),
    )
    flank_strings = checkpoint_to_scratch(
        join_lookup(texts, measure(segments_by_text), ["_text"], "inner")
        .select("_text", inline_outer(all_flanks))
        .distinct()
        .withColumn("string", monotonically_increasing_id())
    )
    return (
        find_repeated_suffixes(
            flank_strings, min(_HEAD_BYTES, (flank_bytes + 3) // 4), flank_bytes
        )
        .groupBy("string")
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
        .join(flank_strings, "string")
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping spans into `_starts` and `_ends` arrays.

    With starts and ends sorted independently, a gap occurs wherever a start is greater than the previous end.
    """
    starts, ends = col("start"), col("end")
    return (
        spans.distinct()
        .groupBy("_text")
        .agg(*(sort_array(collect_list(name)).alias(name) for name in ("start", "end")))
        .select(
            "_text",
            F.filter(
                starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
            ).alias("_starts"),
            F.filter(
                ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
            ).alias("_ends"),
        )
    )


def _remove_spans(rows: DataFrame) -> DataFrame:
    starts, ends = (
        coalesce(name, array().cast("array<int>")) for name in ("_starts", "_ends")
    )
    n_bytes = length("_body")

    def concat_kept_bytes(body: Column) -> Column:
        gaps = array_prepend(ends, 0), array_append(starts, n_bytes)
        parts = zip_with(
            *gaps,
            lambda start, end: substring(body, start + 1, end - start).cast("string"),
        )
        return concat_ws("", parts).cast("binary")

    spans = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    return rows.withColumns(
        {
            "n_bytes": n_bytes.cast("long"),
            "removed_spans": spans,
            "kept_bytes": _bind_once("_body", concat_kept_bytes),
        }
    ).withColumn("n_removed", col("n_bytes") - length("kept_bytes"))


def _bind_once(column_name: str, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to a binary column bound as a lambda variable, so Spark does not copy it on each access in a loop."""
    return transform(array(column_name), func)[0]
