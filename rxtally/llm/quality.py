"""A weakly supervised document quality classifier that needs no manual labels.

Heuristic labelling functions vote on every document, and expectation-maximisation over all votes estimates their
accuracies. The resulting posterior labels train a linear scorer on hashed word features. The scorer makes the final
prediction, since it also covers texts on which the labelling functions abstain or disagree and has no hard thresholds.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, count, size, xxhash64

from rxtally.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    run_sums,
    splitmix64,
    sigmoid,
)
from rxtally.llm.batches import ID_COLUMNS, annotate, carrying_any_names
from rxtally.llm.sampling import in_hash_sample
from rxtally.llm.weak_labels import (
    LabelModel,
    WordFeatures,
    compute_vote_bitmasks,
    fit_label_model,
    decode_vote_bitmasks,
    extract_word_features,
)
from rxtally.llm.words import hash_words

_STEPS = 1500
_TEXTS_PER_STEP = 64
_STEP_SIZE = 1.0


class QualityModel(NamedTuple):
    """The label model and linear scorer. A text's log-odds are `bias` plus the mean of its words' feature weights."""

    labels: LabelModel
    weights: np.ndarray
    bias: float


def fit_quality(
    docs: DataFrame, max_examples: int = 10_000, dimensions: int = 1 << 14
) -> QualityModel:
    """Fit the label model on all documents, and the scorer on at most `max_examples` distinct texts, sampled by hash.

    Each example has at most `dimensions` features regardless of length, so the two parameters bound the data collected.
    """
    texts = docs.select("text", xxhash64("text").alias("key"))
    votes = annotate(
        texts,
        lambda batch: [compute_vote_bitmasks(extract_word_features(batch))],
        "fired long",
        ["key"],
    )
    vote_patterns = (
        votes.groupBy("fired")
        .agg(count("*"), approx_count_distinct("key"))
        .toArrow()
        .sort_by("fired")
    )
    bitmasks, counts, distinct_counts = (
        column.to_numpy() for column in vote_patterns.columns
    )
    label_model = fit_label_model(decode_vote_bitmasks(bitmasks), counts)

    def build_examples(batch):
        word_features = extract_word_features(batch)
        keys = offsets_to_run_ids(
            word_features.offsets
        ) * dimensions + _extract_features(word_features, dimensions)
        keys, feature_counts = np.unique(keys, return_counts=True)
        row_ids, features = np.divmod(keys, dimensions)
        offsets = np.searchsorted(row_ids, np.arange(len(batch) + 1))
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (
                features,
                feature_counts / np.diff(word_features.offsets)[row_ids],
            )
        )
        return [
            label_model.posterior(
                decode_vote_bitmasks(compute_vote_bitmasks(word_features))
            ),
            *list_arrays,
        ]

    sampled_texts = texts.where(
        in_hash_sample(col("key"), max_examples, int(distinct_counts.sum()))
    ).distinct()
    examples = annotate(
        sampled_texts,
        build_examples,
        "label double, features array<int>, shares array<float>",
        ["key"],
    )
    sample = (
        examples.where(size("features") > 0)
        .orderBy("key")
        .limit(max_examples)
        .toArrow()
    )
    return QualityModel(label_model, *_train_scorer(sample, dimensions))


@carrying_any_names
def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    carry: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Add `score` (the predicted probability of high quality), `kept` (`score >= threshold`) and `weak_label`.

    `weak_label` is the label model's posterior, for comparison. Length alone is not penalised, but null texts and texts
    without words score 0 on both. Identical texts get identical scores, and a model fitted on no words predicts 0.5.
    """

    def score_batch(texts):
        word_features = extract_word_features(texts)
        word_counts = np.diff(word_features.offsets)
        weight_sums = run_sums(
            model.weights[_extract_features(word_features, len(model.weights))].sum(
                axis=0
            ),
            word_features.offsets,
        )
        scores = sigmoid(model.bias + weight_sums / np.maximum(word_counts, 1)) * (
            word_counts > 0
        )
        return [
            scores,
            scores >= threshold,
            model.labels.posterior(
                decode_vote_bitmasks(compute_vote_bitmasks(word_features))
            )
            * (word_counts > 0),
        ]

    return annotate(
        docs, score_batch, "score double, kept boolean, weak_label double", carry
    )


def _extract_features(word_features: WordFeatures, dimensions: int) -> np.ndarray:
    """Hash four features per word: the word, its character classes, its last class and length, and repetition flags."""
    raw_features = (
        hash_words(word_features.vocabulary)[word_features.places],
        word_features.classes,
        word_features.last_class + (np.minimum(word_features.lengths // 4, 4) << 8),
        word_features.repeats_word + 2 * word_features.repeats_phrase,
    )
    hashes = np.stack(
        [
            splitmix64(values.astype(np.uint64) * 4 + feature_type)
            for feature_type, values in enumerate(raw_features)
        ]
    )
    return (hashes % np.uint64(dimensions)).astype(np.int32)


def _train_scorer(sample: pa.Table, dimensions: int) -> tuple[np.ndarray, float]:
    """Fit logistic regression on soft labels with AdaGrad. The sample is sorted by hash, so it is already shuffled."""
    batches = []
    for start in range(0, len(sample), _TEXTS_PER_STEP):
        batch = sample.slice(start, _TEXTS_PER_STEP)
        row_ids = offsets_to_run_ids(
            lengths_to_offsets(pc.list_value_length(batch["features"]).to_numpy())
        )
        flat_columns = (
            pc.list_flatten(batch[name]).to_numpy() for name in ("features", "shares")
        )
        batches.append((batch["label"].to_numpy(), row_ids, *flat_columns))
    # The last parameter is the bias. Initialising the accumulator above zero keeps updates for rare words small.
    params = np.zeros(dimensions + 1)
    squared_grad_sums = np.ones(dimensions + 1)
    for step in range(_STEPS if batches else 0):
        labels, row_ids, features, frequencies = batches[step % len(batches)]
        errors = (
            sigmoid(params[-1] + np.bincount(row_ids, params[features] * frequencies))
            - labels
        )
        gradient = np.append(
            np.bincount(features, errors[row_ids] * frequencies, dimensions),
            errors.sum(),
        )
        squared_grad_sums += gradient**2
        params -= _STEP_SIZE * gradient / np.sqrt(squared_grad_sums)
    return params[:-1], float(params[-1])
