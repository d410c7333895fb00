"""Tests for the quality classifier. Low-quality documents are deliberately corrupted synthetic text."""

import math
import string

import numpy as np
import pytest
import xxhash

from rxtally.llm import queries
from rxtally.llm.quality import fit_quality, score_quality
from rxtally.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    compute_vote_bitmasks,
    fit_label_model,
    decode_vote_bitmasks,
    extract_word_features,
)
from tests.helpers import values
from tests.llm.corpus import (
    SYLLABLES,
    create_docs_df,
    with_ids,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

CORRUPTIONS = (
    lambda words: [f"{word}#$%" for word in words],
    lambda words: [f"{word.upper()}!" for word in words],
    lambda words: [word for word in words[:8] for _ in range(9)],
    lambda words: [f"{word} >" for word in words],
)


def document(number):
    """Generate a document seeded by `number`, corrupting every fifth one."""
    words = generate_text(
        number, 30 + number % 170, list(SYLLABLES)[number // 20 % 4]
    ).split()
    return " ".join(words if number % 5 else CORRUPTIONS[number % 4](words))


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality(
        create_docs_df(
            spark, with_ids(map(document, range(400))) + make_edge_case_rows()
        ),
        max_examples=250,
    )


def reference_posterior(votes, accuracies, prior=0.5):
    """Compute the positive-class posterior with Bayes' rule, assuming conditionally independent votes."""

    def likelihood(label):
        return math.prod(
            accuracy if vote == label else 1 - accuracy
            for vote, accuracy in zip(votes, accuracies)
            if vote
        )

    return (
        prior * likelihood(1) / (prior * likelihood(1) + (1 - prior) * likelihood(-1))
    )


def reference_hashed_features(text, dimensions):
    """Yield the four hashed feature indices for each word."""
    char_classes = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        bytes(range(128, 256)).decode("latin-1"),
        string.digits,
    ]
    char_classes += [".,;:?'\"()-", "!"]

    def get_class_mask(byte):
        return next(
            (1 << bit for bit, chars in enumerate(char_classes) if chr(byte) in chars),
            64,
        )

    def splitmix64(value):
        value = (value + 0x9E3779B97F4A7C15) % 2**64
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    words, seen_ngrams = text.encode().split(), set()
    for i, word in enumerate(words):
        ngram = tuple(words[max(i - 2, 0) : i + 1])
        features = [
            xxhash.xxh3_64_intdigest(word),
            sum(set(map(get_class_mask, word))) + 128 * word.decode().isupper(),
            get_class_mask(word[-1]) + 256 * min(len(word) // 4, 4),
            (i > 0 and word == words[i - 1]) + 2 * (ngram in seen_ngrams),
        ]
        seen_ngrams.add(ngram)
        yield [
            splitmix64(4 * value + feature_type) % dimensions
            for feature_type, value in enumerate(features)
        ]


def test_label_model_matches_reference_em():
    votes = np.random.default_rng(1).choice([1, 0, -1], (300, 4), p=[0.5, 0.3, 0.2])
    accuracies = [0.8] * 4
    for _ in range(20):
        posteriors = [reference_posterior(row, accuracies, 0.6) for row in votes]
        correct_probs = [
            [p if vote == 1 else 1 - p for vote, p in zip(column, posteriors) if vote]
            for column in votes.T
        ]
        accuracies = [(sum(probs) + 4) / (len(probs) + 5) for probs in correct_probs]
    label_model = fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), prior=0.6, passes=20
    )
    assert label_model.accuracies == pytest.approx(accuracies)


def test_classifier_matches_reference_adagrad(spark):
    texts = [document(i) for i in range(80)]
    dimensions = 32
    examples = []
    fitted = fit_quality(
        create_docs_df(spark, with_ids([*texts, texts[0], "", None])),
        dimensions=dimensions,
    )
    for text in sorted(
        set(texts),
        key=lambda text: xxhash.xxh64_intdigest(text.encode(), seed=42) ^ 1 << 63,
    ):
        word_features = list(reference_hashed_features(text, dimensions))
        freqs = np.float32(
            [
                sum(indices.count(i) for indices in word_features) / len(word_features)
                for i in range(dimensions)
            ]
        )
        (votes,) = decode_vote_bitmasks(
            compute_vote_bitmasks(extract_word_features([text.encode()]))
        )
        examples.append(
            (
                [*freqs.tolist(), 1.0],
                reference_posterior(votes, fitted.labels.accuracies.tolist()),
            )
        )
    weights = [0.0] * (dimensions + 1)
    squared_grad_sums = [1.0] * (dimensions + 1)
    for batch in [examples[:64], examples[64:]] * 750:
        margins = [
            sum(weight * value for weight, value in zip(weights, inputs))
            for inputs, _ in batch
        ]
        errors = [
            1 / (1 + math.exp(-margin)) - label
            for margin, (_, label) in zip(margins, batch)
        ]
        for i in range(dimensions + 1):
            gradient = sum(
                error * inputs[i] for error, (inputs, _) in zip(errors, batch)
            )
            squared_grad_sums[i] += gradient**2
            weights[i] -= gradient / math.sqrt(squared_grad_sums[i])
    assert [*fitted.weights, fitted.bias] == pytest.approx(weights, abs=1e-6)


def test_scores_and_weak_labels_match_reference(spark, model):
    texts = [*map(document, range(400, 480)), "a a a a b a a", "ÉÉ 12 x-y! <p>"]
    for row in score_quality(create_docs_df(spark, with_ids(texts)), model).collect():
        word_features = list(
            reference_hashed_features(texts[row.doc_id], len(model.weights))
        )
        margin = model.bias + sum(
            model.weights[i] for indices in word_features for i in indices
        ) / len(word_features)
        assert row.score == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-9)
        (votes,) = decode_vote_bitmasks(
            compute_vote_bitmasks(extract_word_features([texts[row.doc_id].encode()]))
        )
        assert row.weak_label == pytest.approx(
            reference_posterior(votes, model.labels.accuracies), abs=1e-9
        )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.5, 0.3])
    labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 6)) < accuracies, labels, -labels) * (
        rng.random((50_000, 6)) < 0.6
    )
    label_model = fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), prior=0.7
    )
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.02)
    model_preds = label_model.posterior(votes) >= 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (
        np.mean(model_preds == (labels[:, 0] > 0))
        > np.mean(majority_preds == (labels[:, 0] > 0)) + 0.05
    )


def test_label_model_handles_extreme_class_imbalance():
    votes = np.array([[1, 1, 1, 0, 0], [0, 0, 0, -1, -1]])
    assert fit_label_model(votes, np.array([10**9, 10])).posterior(
        votes
    ) == pytest.approx([1, 0], abs=0.01)


def test_labelling_functions_overlap_and_respect_document_boundaries():
    texts = [b"BUY! THIS! NOW! PLEASE!", b"go " * 30, b"go", b""]
    fired = [
        set(np.array(list(LABELLING_FUNCTIONS))[row != 0])
        for row in decode_vote_bitmasks(
            compute_vote_bitmasks(extract_word_features(texts))
        )
    ]
    assert fired == [
        {"shouting", "exclaiming"},
        {"stuttering", "repeats itself", "little plain text"},
        {"plain words", "function words"},
        set(),
    ]


def test_keeps_clean_and_rejects_corrupted_held_out_documents(spark, model):
    rows = [(doc_id, document(doc_id)) for doc_id in range(400, 600)]
    assert all(
        row.kept == (row.doc_id % 5 > 0)
        for row in score_quality(create_docs_df(spark, rows), model).collect()
    )


def test_scores_full_text_without_truncation(spark, model):
    text = generate_text(1, 500) + " spam" * 20_000
    assert (
        not score_quality(create_docs_df(spark, with_ids([text])), model).first().kept
    )


def test_edge_case_rows(spark, model):
    scored = score_quality(
        create_docs_df(spark, make_edge_case_rows()), model
    ).collect()
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert {row[1:] for row in scored if row.doc_id in (1, 2, 3)} == {(0, False, 0)}
    assert all(row.kept for row in scored if row.doc_id in (4, 6, 7, None, 2**40))


def test_empty_table(spark):
    untrained = fit_quality(create_docs_df(spark, []))
    assert score_quality(create_docs_df(spark, []), untrained).collect() == []
    assert values(
        score_quality(create_docs_df(spark, with_ids(["word"])), untrained),
        "score",
        "kept",
    ) == [(0.5, True)]


def test_query_agrees_with_unseen_ground_truth(spark, medium_dir):
    true_labels = dict(read_table_rows(medium_dir, "labels", ("doc_id", "quality")))
    predictions = dict(
        values(queries.quality_classifier(spark, medium_dir), "doc_id", "kept")
    )
    assert (
        np.mean(
            [predictions[doc_id] == quality for doc_id, quality in true_labels.items()]
        )
        > 0.99
    )
