"""Exact deduplication using content-defined chunking, implemented with Spark SQL functions only.

Chunk boundaries depend on the preceding few bytes, so identical runs of text produce identical chunks. Distinct chunks
are shuffled once to detect digest collisions. Each text is then represented by its chunk recipe: the ordered list of
its chunk identifiers, about 1% of the original size.
"""

import hashlib
import string
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    collect_list,
    collect_set,
    decode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rxtally.llm.batches import ID_COLUMNS, carrying_any_names
from rxtally.llm.groups import mark_canonical_rows
from rxtally.operators.sizing import broadcast_if_small

MIN_CHUNK_BYTES, MAX_CHUNK_BYTES = 512, 8192
# A boundary requires five consecutive bytes that each match with probability 1/4, so about one per 1,024 bytes. Each
# threshold below requires one byte fewer, so that texts with a small alphabet still get content-defined boundaries.
_CHUNK_SIZE_THRESHOLDS = (2048, 3072, 4096, 6144)
_RESULT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


@carrying_any_names
def exact_duplicates(
    docs: DataFrame,
    carry: Sequence[str] = ID_COLUMNS,
    digest: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace, and mark one canonical row per group.

    Adds `keep_id`, `group_size`, `kept` and `text_sha256` (of the text without whitespace). The row with the most
    characters is canonical, with ties broken by smallest `doc_id`, nulls last; exactly one row per group is `kept`,
    even if rows repeat. Null, empty and blank texts form one group. Long texts simply produce more chunks. `digest`
    hashes the chunks and does not affect the result, because collisions are resolved by comparing bytes. `docs` is
    scanned twice, so it should be a materialised table.
    """
    columns = list(dict.fromkeys(["doc_id", *carry]))
    texts = docs.select(
        *columns,
        zeroifnull(char_length("text")).alias("_length"),
        remove_whitespace(col("text")).alias("_body"),
    ).withColumns(
        {"_text": monotonically_increasing_id(), "text_sha256": sha2("_body", 256)}
    )
    text_columns = ["_text", *columns, "_length", "text_sha256"]
    chunks = texts.select(
        *text_columns,
        posexplode_outer(split_content_defined_chunks(col("_body"))).alias(
            "_place", "_chunk"
        ),
    )
    chunks = chunks.withColumn(
        "_digest", when(isnotnull("_chunk"), digest(col("_chunk")))
    )
    resolved_chunks = chunks.join(
        broadcast_if_small(_find_chunk_collisions(chunks)),
        ["_digest", "_chunk"],
        "left",
    )
    recipe_entry = struct(
        "_place",
        struct("_digest", zeroifnull("_variant").alias("_variant")).alias("identifier"),
    )
    recipes = resolved_chunks.groupBy(*text_columns).agg(
        sort_array(collect_list(recipe_entry))["identifier"].alias("_recipe")
    )
    return mark_canonical_rows(recipes, "_recipe", -col("_length")).select(
        *carry, *_RESULT_COLUMNS
    )


def remove_whitespace(text: Column) -> Column:
    """Return the text as UTF-8 bytes with ASCII whitespace removed. Null is treated as empty."""
    text = coalesce(text, lit(""))
    for char in string.whitespace:
        text = replace(text, lit(char))
    return text.cast("binary")


def split_content_defined_chunks(content: Column) -> Column:
    """Split bytes into content-defined chunks. Latin-1 decoding gives one character per byte, regardless of script."""
    size_ranges = list(
        pairwise((MIN_CHUNK_BYTES, *_CHUNK_SIZE_THRESHOLDS, MAX_CHUNK_BYTES))
    )
    chunk_patterns = (
        f".{{{min_size - window_bytes},{max_size - window_bytes}}}?"
        + "".join(map(_build_byte_class, range(window_bytes)))
        for window_bytes, (min_size, max_size) in zip(
            range(len(size_ranges), 0, -1), size_ranges
        )
    )
    pattern = "(?s)" + "|".join([*chunk_patterns, f".{{1,{MAX_CHUNK_BYTES}}}"])
    return regexp_extract_all(decode(content, "ISO-8859-1"), lit(pattern), 0)


def _build_byte_class(place: int) -> str:
    """Build a regex character class matching one pseudo-random byte value out of every four."""
    random_bytes = hashlib.sha512(bytes([place])).digest()
    return (
        "["
        + "".join(rf"\x{4 * i + byte % 4:02x}" for i, byte in enumerate(random_bytes))
        + "]"
    )


def _find_chunk_collisions(chunks: DataFrame) -> DataFrame:
    """Return distinct chunks with colliding digests, numbered within each digest. The result is almost always empty."""
    return (
        chunks.groupBy("_digest")
        .agg(collect_set("_chunk").alias("chunks"))
        .where(size("chunks") > 1)
        .select("_digest", posexplode(sort_array("chunks")).alias("_variant", "_chunk"))
    )
