"""Count the n-grams in a corpus and map the counts back to token positions, without exploding to one row per token.

The corpus is stored as blocks of a few megabytes. Each block sends its distinct n-grams and their local counts to a
`count_exchange`, which returns the global counts in request order. N-grams are identified by 64-bit hashes.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, monotonically_increasing_id, zeroifnull
from pyspark.sql.types import ArrayType, StructType

from rxtally.llm.arrays import pack_numbers, splitmix64, unpack_numbers
from rxtally.llm.batches import map_slices, iter_single_rows, get_utf8_texts
from rxtally.llm.count_exchange import (
    REQUESTS,
    partition_requests,
    exchange_counts,
    unpack_responses,
)
from rxtally.llm.scratch import checkpoint_to_scratch
from rxtally.llm.words import WHITESPACE_TRANSLATION, hash_words, split_words

# Sentinel hashes for the end-of-text token and for the context of a text's first token.
_END, _START = np.uint64(0), np.uint64(1)


class TrainingTotals(NamedTuple):
    """The number of texts, tokens and distinct tokens in the training split."""

    texts: int
    tokens: int
    types: int


class Block(NamedTuple):
    """A group of texts as a flat array of token hashes, with per-text offsets, training flags and passthrough data."""

    tokens: np.ndarray
    offsets: np.ndarray
    training: np.ndarray
    rows: pa.Array

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag `values` by one token within each text, using `fill_value` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the n-gram ending at each token."""
        hashes = self.tokens
        for _ in range(order - 1):
            hashes = splitmix64(self.previous(hashes, _START)) + self.tokens
        return np.unique(hashes, return_inverse=True)


class CountedCorpus(NamedTuple):
    """The checkpointed blocks of a corpus and the count responses that the shards returned for them."""

    blocks: DataFrame
    answers: DataFrame
    order: int
    totals: TrainingTotals

    def map_blocks(
        self, func: Callable[..., pa.Table], schema: str | StructType
    ) -> DataFrame:
        """Call `func(block, counts, ngram_ids)` on each block.

        For the n-gram ending at each token, row `n - 1` of `counts` holds its training count and row `n - 1` of
        `ngram_ids` holds its block-local id.
        """
        orders = range(1, self.order + 1)

        def process_block(block_row: pa.Table, responses: pa.Table) -> pa.Table:
            block = _unpack_block(block_row)
            ngram_ids = np.stack([block.ngrams(n)[1].astype(np.int32) for n in orders])
            counts_by_order = (
                unpack_responses(responses.filter(responses["order"].to_numpy() == n))
                for n in orders
            )
            return func(
                block,
                np.stack(
                    [counts[ids] for counts, ids in zip(counts_by_order, ngram_ids)]
                ),
                ngram_ids,
            )

        return (
            self.blocks.groupBy("block")
            .cogroup(self.answers.groupBy("sender"))
            .applyInArrow(process_block, schema)
        )


def count_ngrams(
    texts: DataFrame, order: int, block_bytes: int, fan_bits: int
) -> CountedCorpus:
    """Count n-grams up to `order` in the `text` of rows flagged as `training`. The `row` column is passed through."""
    schema = StructType.fromDDL(
        "train_texts long, train_tokens long, words binary, places binary, offsets binary, training binary"
    ).add("rows", ArrayType(texts.schema["row"].dataType))
    packed = map_slices(texts, _pack_block, schema, block_bytes)
    blocks = checkpoint_to_scratch(
        packed.withColumn("block", monotonically_increasing_id())
    )
    n_blocks, *totals = blocks.agg(
        count("*"), *(zeroifnull(F.sum(name)) for name in schema.names[:2])
    ).first()
    # Process one n-gram order at a time, so that a shuffle only ever holds the requests for a single order.
    requests = (
        blocks.mapInArrow(partial(_build_count_requests, n, fan_bits), REQUESTS)
        for n in range(1, order + 1)
    )
    exchanges = [
        exchange_counts(request_df, n_blocks, fan_bits, bits=fan_bits)
        for request_df in requests
    ]
    vocab_size = (
        exchanges[0]
        .top.select("shard", "types")
        .distinct()
        .agg(zeroifnull(F.sum("types")))
        .first()[0]
    )
    responses = (
        ex.answers.withColumn("order", lit(n)).drop("whole", "types")
        for n, ex in enumerate(exchanges, 1)
    )
    return CountedCorpus(
        blocks,
        reduce(DataFrame.union, responses),
        order,
        TrainingTotals(*totals, vocab_size),
    )


def _build_count_requests(
    order: int, bits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_row in iter_single_rows(batches):
        block = _unpack_block(block_row)
        hashes, ngram_ids = block.ngrams(order)
        counts = np.bincount(
            ngram_ids[np.repeat(block.training, np.diff(block.offsets))],
            minlength=len(hashes),
        )
        yield partition_requests(block_row["block"][0].as_py(), hashes, counts, 0, bits)


def _pack_block(batch: pa.RecordBatch) -> Sequence:
    words = split_words(get_utf8_texts(batch), WHITESPACE_TRANSLATION)
    is_training = batch["training"].to_numpy(False)
    ids, vocabulary = words.encoded()
    ids = np.insert(ids, words.offsets[1:], len(vocabulary))
    offsets = words.offsets + np.arange(len(words.offsets))
    totals = (is_training.sum(), np.diff(offsets)[is_training].sum())
    hashes = np.append(hash_words(vocabulary), _END)
    buffers = (
        hashes.tobytes(),
        pack_numbers(ids),
        offsets.tobytes(),
        is_training.tobytes(),
    )
    return [
        *([value] for value in (*totals, *buffers)),
        pa.ListArray.from_arrays([0, len(batch)], batch["row"]),
    ]


def _unpack_block(row: pa.Table | pa.RecordBatch) -> Block:
    hashes, ids, offsets, is_training = (
        row[name][0].as_py() for name in ("words", "places", "offsets", "training")
    )
    tokens = np.frombuffer(hashes, np.uint64)[unpack_numbers(ids)]
    return Block(
        tokens,
        np.frombuffer(offsets, np.int64),
        np.frombuffer(is_training, bool),
        row["rows"][0].values,
    )
