"""Detect benchmark contamination in a corpus using partition-local multi-pattern search."""

from collections.abc import Sequence
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    flatten,
    lit,
    sha2,
    size,
    unhex,
)

from rxtally.llm.arrays import merge_spans, lengths_to_offsets, concat_ranges
from rxtally.llm.batches import (
    ID_COLUMNS,
    annotate,
    collect_distinct_chunks,
    carrying_any_names,
    get_utf8_texts,
)
from rxtally.llm.words import PUNCTUATION_TRANSLATION, split_words
from rxtally.llm.wu_manber import PatternTables
from rxtally.operators.joins import join_lookup
from rxtally.operators.sizing import measure, store_columnar

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_MATCH_SCHEMA = f"n_words long, hit_spans {_SPANS_TYPE}, item_ids array<string>"
_HIT_COLUMNS = ("hit_spans", "item_ids")
_RESULT_COLUMNS = ("n_words", "n_hit", "hit_spans", "item_ids", "contaminated")


@carrying_any_names
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    hit_percent: int = 5,
    part_bytes: int = 4 << 20,
    carry: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Search each document for every n-gram of `window_words` words in the benchmark items (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item shorter than the
    window is a single n-gram, and an item without words has none. Adds `n_words`; `hit_spans`, the merged word ranges
    covered by matches; `n_hit`, their total length; `item_ids`, distinct and sorted as strings; and `contaminated`,
    true if there are matches and they cover at least `hit_percent` percent of the words. A null text has no words. An
    item with a null ID still matches but is omitted from `item_ids`.

    The benchmark is measured and split into chunks of about `part_bytes`, with one corpus pass per chunk, so only one
    chunk's search tables are in memory at a time. Earlier passes persist only their matches, never the text, and the
    final pass merges them.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    chunks = collect_distinct_chunks(
        benchmark.select(col("item_id").cast("string"), "text"), part_bytes
    )
    hit_dfs = []
    texts_df = docs.select(
        *dict.fromkeys([*carry, "text"]), unhex(sha2("text", 256)).alias("digest")
    )
    windows = BenchmarkWindows(next(chunks), window_words)
    for chunk in chunks:
        annotated_df = annotate(texts_df, windows.search, _MATCH_SCHEMA, ["digest"])
        hit_dfs.append(
            store_columnar(annotated_df.where(size("hit_spans") > 0).distinct())
        )
        windows = BenchmarkWindows(chunk, window_words)
    if hit_dfs:
        agg_exprs = (flatten(collect_list(name)).alias(name) for name in _HIT_COLUMNS)
        texts_df = join_lookup(
            texts_df,
            measure(reduce(DataFrame.union, hit_dfs).groupBy("digest").agg(*agg_exprs)),
            ["digest"],
        )
    annotated_df = annotate(
        texts_df,
        windows.search,
        _MATCH_SCHEMA,
        carry,
        inputs=_HIT_COLUMNS if hit_dfs else (),
    )
    hit_word_count = aggregate(
        "hit_spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    contaminated = (col("n_hit") > 0) & (
        col("n_hit") * 100 >= col("n_words") * hit_percent
    )
    return (
        annotated_df.withColumn("n_hit", hit_word_count)
        .withColumn("contaminated", contaminated)
        .select(*carry, *_RESULT_COLUMNS)
    )


class BenchmarkWindows:
    """Wu-Manber tables for benchmark n-grams, one per pattern length so short items do not reduce every shift."""

    def __init__(self, items: pa.Table, window_words: int):
        words = split_words(get_utf8_texts(items), PUNCTUATION_TRANSLATION)
        vocab_indices, vocabulary = words.encoded()
        # Token ID 0 is reserved for out-of-vocabulary words.
        self.numbers = {
            word: token_id for token_id, word in enumerate(vocabulary.to_pylist(), 1)
        }
        self.item_ids = items["item_id"].to_pylist()
        self.tables: list[tuple[PatternTables, np.ndarray, np.ndarray]] = []
        token_ids = vocab_indices.astype(np.uint32) + 1
        word_counts = np.diff(words.offsets)
        lengths = np.minimum(word_counts, window_words)
        for length in np.unique(lengths[lengths > 0]):
            item_indices = np.flatnonzero(lengths == length)
            window_counts = word_counts[item_indices] - length + 1
            windows = np.lib.stride_tricks.sliding_window_view(token_ids, length)[
                concat_ranges(words.offsets[item_indices], window_counts)
            ]
            patterns, pattern_ids, pattern_counts = np.unique(
                windows, axis=0, return_inverse=True, return_counts=True
            )
            pattern_items = np.repeat(item_indices, window_counts)[
                np.argsort(pattern_ids.ravel())
            ]
            self.tables.append(
                (
                    PatternTables(patterns),
                    pattern_items,
                    lengths_to_offsets(pattern_counts),
                )
            )

    def search(self, texts: Sequence[bytes], *previous_hits: pa.Array) -> list:
        """Return each text's word count, hit spans and matching item IDs, merged with any `previous_hits`."""
        words = split_words(texts, PUNCTUATION_TRANSLATION)
        vocab_indices, vocabulary = words.encoded()
        token_ids = np.fromiter(
            map(self.numbers.get, vocabulary.to_numpy(False), repeat(0)), np.uint32
        )[vocab_indices]
        previous_spans, previous_item_ids = previous_hits or [pa.nulls(len(texts))] * 2
        spans = [
            [(span["start"], span["end"]) for span in row or ()]
            for row in previous_spans.to_pylist()
        ]
        matched_item_ids = [set(row or ()) for row in previous_item_ids.to_pylist()]
        for tables, pattern_items, pattern_offsets in self.tables:
            starts, pattern_ids = tables.search(token_ids)
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            within_doc = starts + tables.length <= words.offsets[rows + 1]
            rows, starts, pattern_ids = (
                rows[within_doc],
                (starts - words.offsets[rows])[within_doc],
                pattern_ids[within_doc],
            )
            for row, start in zip(rows.tolist(), starts.tolist()):
                spans[row].append((start, start + tables.length))
            for row, pattern_id in set(zip(rows.tolist(), pattern_ids.tolist())):
                item_indices = pattern_items[
                    pattern_offsets[pattern_id] : pattern_offsets[pattern_id + 1]
                ]
                matched_item_ids[row].update(
                    self.item_ids[index] for index in item_indices
                )
        return [
            np.diff(words.offsets),
            list(map(merge_spans, spans)),
            [sorted(ids - {None}) for ids in matched_item_ids],
        ]
