"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of every order. The
mixture weights are bucketed by the longest context seen in training and the log2 of its frequency. They are fitted by
expectation-maximisation on leave-one-out counts: each training text is held out in turn and predicted from the rest, so
all of the data contributes to both the estimates and the weights.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StructType

from rxtally.llm.arrays import offsets_to_run_ids, run_sums
from rxtally.llm.batches import ID_COLUMNS, carrying_any_names
from rxtally.llm.ngram_counts import Block, CountedCorpus, TrainingTotals, count_ngrams
from rxtally.llm.scratch import releasing_shuffles

_RESULT_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
# Buckets per order: one for each possible binary exponent of a count.
_LOG2_BUCKETS = 64
# Held-out tokens are grouped by their estimates, quantised to one byte each in log2 steps of 0.5, with 255 for zero.
# This bounds the histogram size by the logarithm of the corpus size.
_STEPS_PER_OCTAVE, _ZERO_LEVEL = 2, 255


@carrying_any_names
def score_texts(
    docs: DataFrame,
    training: Column | None = None,
    order: int = 3,
    block_bytes: int = 4 << 20,
    fan_bits: int = 8,
    carry: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Train a model of `order` 1 to 4 on the rows where `training` is true (all by default), and score every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended; a null or empty text has only
    the end token. Adds `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `score` (the text's log10
    probability) and `base_score` (the same under an add-one unigram model). Out-of-vocabulary words share one symbol.
    Duplicate rows count each time, and both scores are 0 if there are no training rows. `block_bytes` bounds task
    memory unless a single text exceeds it. Block counts are merged with a fan-in of `2 ** fan_bits`. Neither setting
    affects the result.
    """
    if not 1 <= order <= 4:
        raise ValueError("order must be between 1 and 4")
    is_training = lit(True) if training is None else coalesce(training, lit(False))
    row = struct(*carry, lit(True).alias("_row"))
    texts = docs.select("text", is_training.alias("training"), row.alias("row"))
    row_type = texts.schema["row"].dataType.toNullable()
    corpus = count_ngrams(
        texts.withColumn("row", col("row").cast(row_type)), order, block_bytes, fan_bits
    )
    totals = corpus.totals
    weights = fit_mixture_weights(*_count_held_out_tokens(corpus))

    def score_block(block: Block, counts: np.ndarray, _) -> pa.Table:
        buckets, estimates = _estimate_probabilities(block, counts, totals)
        interpolated_probs = sum(
            component_weights[buckets] * estimate
            for component_weights, estimate in zip(weights.T, estimates)
        )
        add_one_probs = (counts[0] + 1) / (totals.tokens + totals.types + 1)
        return pa.table(
            {
                "n_tokens": np.diff(block.offsets),
                "n_known": run_sums(counts[0] > 0, block.offsets).astype(np.int64),
                "base_score": run_sums(np.log10(add_one_probs), block.offsets),
                "score": run_sums(np.log10(interpolated_probs), block.offsets),
                "row": block.rows,
            }
        )

    schema = StructType.fromDDL(
        "n_tokens long, n_known long, base_score double, score double"
    ).add("row", row_type)
    scores = corpus.map_blocks(score_block, schema).withColumn(
        "train_tokens", lit(totals.tokens).cast("long")
    )
    return scores.select(
        *(col("row")[name].alias(name) for name in carry), *_RESULT_COLUMNS
    )


def fit_mixture_weights(
    buckets: np.ndarray,
    estimates: np.ndarray,
    token_counts: np.ndarray,
    n_iterations: int = 100,
) -> np.ndarray:
    """Fit per-bucket mixture weights by EM from held-out `token_counts`, grouped by bucket and component estimates.

    Each bucket gets one pseudo-count distributed like the pooled counts of its order, so sparse or empty buckets fall
    back to that order's weights.
    """
    n_components = len(estimates)
    component_mask = np.tri(n_components)
    weights = np.repeat(
        component_mask / component_mask.sum(axis=1, keepdims=True),
        _LOG2_BUCKETS,
        axis=0,
    )
    for _ in range(n_iterations):
        joint = weights[buckets].T * estimates
        soft_counts = joint * (token_counts / joint.sum(axis=0))
        expected_counts = np.column_stack(
            [np.bincount(buckets, counts, len(weights)) for counts in soft_counts]
        )
        pooled_counts = (
            expected_counts.reshape(n_components, _LOG2_BUCKETS, n_components).sum(
                axis=1
            )
            + component_mask
        )
        weights = expected_counts + np.repeat(
            pooled_counts / pooled_counts.sum(axis=1, keepdims=True),
            _LOG2_BUCKETS,
            axis=0,
        )
        weights /= weights.sum(axis=1, keepdims=True)
    return weights


def _estimate_probabilities(
    block: Block, counts: np.ndarray, totals: TrainingTotals
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its uniform and per-order probabilities (0 for an unseen context)."""
    n_tokens = counts.shape[1]
    estimates = [
        np.full(n_tokens, 1 / (totals.types + 1)),
        counts[0] / np.maximum(totals.tokens, 1),
    ]
    buckets = np.full(n_tokens, _LOG2_BUCKETS) * (totals.tokens > 0)
    for order in range(2, len(counts) + 1):
        # Every word is followed by a token, so a context's count equals that of the preceding (n-1)-gram.
        context_counts = block.previous(counts[order - 2], totals.texts)
        estimates.append(counts[order - 1] / np.maximum(context_counts, 1))
        buckets = np.where(
            context_counts > 0,
            order * _LOG2_BUCKETS + np.frexp(context_counts)[1],
            buckets,
        )
    return buckets, estimates


def _count_held_out_tokens(
    corpus: CountedCorpus,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count training tokens by bucket and quantised estimates, holding each token's own text out of the counts."""
    totals = corpus.totals
    n_components = corpus.order + 1

    def build_histogram(
        block: Block, counts: np.ndarray, ngrams: np.ndarray
    ) -> pa.Table:
        text_ids = offsets_to_run_ids(block.offsets)
        for order_counts, ngram_ids in zip(counts, ngrams):
            _, inverse, in_text_counts = np.unique(
                text_ids * len(text_ids) + ngram_ids,
                return_inverse=True,
                return_counts=True,
            )
            order_counts -= in_text_counts[inverse]
        remaining_totals = TrainingTotals(
            totals.texts - 1,
            totals.tokens - np.diff(block.offsets)[text_ids],
            totals.types,
        )
        buckets, estimates = _estimate_probabilities(block, counts, remaining_totals)
        is_training = block.training[text_ids]
        bin_keys = buckets[is_training]
        for estimate in estimates:
            levels = -_STEPS_PER_OCTAVE * np.log2(
                np.maximum(estimate[is_training], 1e-300)
            )
            bin_keys = bin_keys << 8 | np.minimum(np.rint(levels), _ZERO_LEVEL).astype(
                np.int64
            )
        return pa.table(
            dict(zip(("cell", "tokens"), np.unique(bin_keys, return_counts=True)))
        )

    with releasing_shuffles(corpus.blocks.sparkSession):
        histogram = (
            corpus.map_blocks(build_histogram, "cell long, tokens long")
            .groupBy("cell")
            .agg(F.sum("tokens"))
            .toArrow()
        )
    bin_keys, token_counts = (
        column.to_numpy() for column in histogram.sort_by("cell").columns
    )
    levels = np.stack(
        [bin_keys >> (8 * position) & 255 for position in reversed(range(n_components))]
    )
    estimates = np.where(
        levels == _ZERO_LEVEL, 0.0, 2.0 ** (-levels / _STEPS_PER_OCTAVE)
    )
    return bin_keys >> (8 * n_components), estimates, token_counts
