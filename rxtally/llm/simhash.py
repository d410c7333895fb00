"""SimHash near-duplicate detection, using deletion-variant signatures to generate candidates.

If two fingerprints within Hamming distance `k` are split into `k // 2 + 1` segments, some segment differs by at most
one bit. Each segment is therefore indexed once per bit, with that bit as a wildcard. Equal variants are joined and each
pair is verified on all 64 bits. Using few, wide segments keeps collisions rare even among billions of fingerprints.
"""

from collections.abc import Sequence
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
)

from rxtally.llm.batches import ID_COLUMNS, annotate, carrying_any_names
from rxtally.llm.groups import connected_components, mark_canonical_rows
from rxtally.llm.scratch import repartition_for_fan_out
from rxtally.operators.joins import join_lookup
from rxtally.operators.sizing import checkpoint, measure, store_columnar

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
_RESULT_COLUMNS = ("fingerprint", "component_id", "group_size", "kept")


@carrying_any_names
def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 32,
    carry: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance` (0 to 4).

    Adds `fingerprint`, `component_id` (the group's smallest `doc_id`, null only if all are null), `group_size` and
    `kept`, which is true for exactly one row with that id, even if rows are duplicated. Null texts and texts without
    words have fingerprint 0 and are linked normally. Fingerprints are deduplicated before the search. A signature shared
    by more than `bucket_size` fingerprints is not expanded into pairs; an exact, linear-cost method links its members.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be between 0 and 4")
    doc_fingerprints = store_columnar(
        fingerprints(docs, shingle_words, ["doc_id", *carry])
    )
    distinct_fingerprints = checkpoint(
        repartition_for_fan_out(
            doc_fingerprints.select("fingerprint").distinct(), "fingerprint"
        )
    )
    roots = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance, bucket_size)
    ).toDF("fingerprint", "_root")
    grouped_docs = join_lookup(
        doc_fingerprints, measure(roots), ["fingerprint"]
    ).withColumn("_root", coalesce("_root", "fingerprint"))
    marked_docs = mark_canonical_rows(grouped_docs, "_root")
    return marked_docs.select(
        *carry,
        "fingerprint",
        col("keep_id").alias("component_id"),
        "group_size",
        "kept",
    )


@carrying_any_names
def fingerprints(
    docs: DataFrame, shingle_words: int = 3, carry: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Add `fingerprint`: the bits that are set in more than half of the XXH64 hashes of a text's word shingles.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words is one shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return annotate(
        docs,
        lambda texts: [[_compute_fingerprint(text, shingle_words) for text in texts]],
        "fingerprint long",
        carry,
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def find_spanning_edges(
    distinct_fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return enough fingerprint pairs (`low`, `high`) within `max_distance` bits to connect all such pairs."""
    variants = _generate_deletion_variants(distinct_fingerprints, max_distance)
    shared_signatures = (
        variants.groupBy("wildcard", "signature").count().where(col("count") > 1)
    )
    candidates = checkpoint(
        join_lookup(
            variants, measure(shared_signatures), ["wildcard", "signature"], "inner"
        )
    )
    is_skewed = col("count") > bucket_size
    skewed_fingerprints = repartition_for_fan_out(
        candidates.where(is_skewed).select("fingerprint").distinct(), "fingerprint"
    )
    return _find_verified_pairs(candidates.where(~is_skewed), max_distance).union(
        _find_midpoint_edges(skewed_fingerprints, max_distance)
    )


def _segment_mask(bit: Column, max_distance: int) -> Column:
    """Return the bitmask of the segment containing `bit`."""
    segments = np.array_split(np.arange(FINGERPRINT_BITS), max_distance // 2 + 1)
    return _build_mask_array(
        [segment.tolist() for segment in segments for _ in segment]
    )[bit]


def _build_mask_array(bit_sets: Sequence[Sequence[int]]) -> Column:
    signed_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)
    return expr("array(" + ", ".join(f"{mask}L" for mask in signed_masks) + ")")


def _generate_deletion_variants(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    signature_mask = _segment_mask(col("wildcard"), max_distance).bitwiseXOR(
        expr("shiftleft(1L, wildcard)")
    )
    wildcards = distinct_fingerprints.select(
        "fingerprint",
        explode(sequence(lit(0), lit(FINGERPRINT_BITS - 1))).alias("wildcard"),
    )
    return wildcards.withColumn(
        "signature", col("fingerprint").bitwiseAND(signature_mask)
    )


def _find_verified_pairs(candidates: DataFrame, max_distance: int) -> DataFrame:
    low, high = (
        candidates.select("wildcard", "signature", col("fingerprint").alias(side))
        for side in ("low", "high")
    )
    differing_bits = col("low").bitwiseXOR(col("high"))
    # Identical segments match on every wildcard, so emit the pair only for the segment's last wildcard.
    bits_from_wildcard = call_function(
        "shiftrightunsigned",
        _segment_mask(col("wildcard"), max_distance),
        col("wildcard"),
    )
    should_emit = (bit_get(differing_bits, "wildcard") == 1) | (bits_from_wildcard == 1)
    return (
        low.join(high, ["wildcard", "signature"])
        .where(
            (col("low") < col("high"))
            & (bit_count(differing_bits) <= max_distance)
            & should_emit
        )
        .select("low", "high")
    )


def _find_midpoint_edges(
    skewed_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Link fingerprints with a meet-in-the-middle search instead of enumerating pairs.

    Close fingerprints reach a common midpoint by each flipping up to half of the allowed bits. Every fingerprint that
    reaches a midpoint is within `max_distance` of its hub, the smallest fingerprint within `max_distance // 2` of it.
    """

    def expand_hamming_ball(radius: int) -> DataFrame:
        flip_masks = _build_mask_array(
            [
                bits
                for count in range(radius + 1)
                for bits in combinations(range(FINGERPRINT_BITS), count)
            ]
        )
        exploded = skewed_fingerprints.select(
            "fingerprint", explode(flip_masks).alias("flip")
        )
        return exploded.select(
            "fingerprint", col("fingerprint").bitwiseXOR(col("flip")).alias("point")
        )

    hubs = (
        expand_hamming_ball(max_distance // 2)
        .groupBy("point")
        .agg(F.min("fingerprint").alias("hub"))
    )
    return (
        expand_hamming_ball(max_distance - max_distance // 2)
        .join(hubs, "point")
        .where(col("fingerprint") != col("hub"))
        .select(
            least("fingerprint", "hub").alias("low"),
            greatest("fingerprint", "hub").alias("high"),
        )
    )
