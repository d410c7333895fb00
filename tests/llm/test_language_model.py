import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rxtally.llm import count_exchange, queries
from rxtally.llm.language_model import fit_mixture_weights, score_texts
from tests.helpers import assert_same_rows, values
from tests.llm.corpus import (
    create_docs_df,
    with_ids,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


def tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


def reference_add_one_scores(rows, is_training):
    counts = Counter(
        token
        for doc_id, text in rows
        if is_training(doc_id)
        for token in tokenize(text)
    )
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), total, base_score


def reference_em_weights(held_out, num_components):
    """Fit per-bucket mixture weights with a plain-loop EM implementation.

    Each bucket is smoothed with one pseudo-count, distributed by the pooled weights of its n-gram order.
    """
    uniform_weights = [
        [(k <= order) / (order + 1) for k in range(num_components)]
        for order in range(num_components)
    ]
    weights = [uniform_weights[bucket // 64] for bucket in range(64 * num_components)]
    for _ in range(100):
        soft_counts = [[0.0] * num_components for _ in weights]
        for (bucket, probs), num_tokens in held_out.items():
            joint = [weight * prob for weight, prob in zip(weights[bucket], probs)]
            soft_counts[bucket] = [
                count + num_tokens * prob / sum(joint)
                for count, prob in zip(soft_counts[bucket], joint)
            ]
        for order in range(num_components):
            buckets = range(64 * order, 64 * (order + 1))
            pooled = [
                sum(soft_counts[bucket][k] for bucket in buckets) + (k <= order)
                for k in range(num_components)
            ]
            for bucket in buckets:
                smoothed = [
                    count + pooled_count / sum(pooled)
                    for count, pooled_count in zip(soft_counts[bucket], pooled)
                ]
                weights[bucket] = [count / sum(smoothed) for count in smoothed]
    return np.array(weights)


def reference_interpolated_scores(texts, num_train, order):
    """Yield reference interpolated scores from n-gram dictionaries, training on the first `num_train` texts."""

    def extract_events(text):
        padded = ["start"] * order + tokenize(text)
        return [
            [tuple(padded[pos - n : pos + 1]) for n in range(order)]
            for pos in range(order, len(padded))
        ]

    def count_ngrams(train_texts):
        ngrams = [
            ngram
            for text in train_texts
            for event in extract_events(text)
            for ngram in event
        ]
        return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)

    def estimate_probs(event, ngram_counts, context_counts):
        max_order = max(
            n for n, ngram in enumerate(event, 1) if context_counts[ngram[:-1]]
        )
        bucket = (
            64 * max_order
            + (max_order > 1) * context_counts[event[max_order - 1][:-1]].bit_length()
        )
        return bucket, [
            1 / (vocab_size + 1),
            *(
                ngram_counts[ngram] / max(context_counts[ngram[:-1]], 1)
                for ngram in event
            ),
        ]

    vocab_size, held_out = (
        len({token for text in texts[:num_train] for token in tokenize(text)}),
        [],
    )
    for held_out_idx in range(num_train):
        leave_one_out_counts = count_ngrams(
            texts[:held_out_idx] + texts[held_out_idx + 1 : num_train]
        )
        held_out += [
            estimate_probs(event, *leave_one_out_counts)
            for event in extract_events(texts[held_out_idx])
        ]
    quantized = [
        [prob and 2 ** (round(2 * math.log2(prob)) / 2) for prob in probs]
        for _, probs in held_out
    ]
    weights = reference_em_weights(
        Counter(
            (bucket, tuple(probs)) for (bucket, _), probs in zip(held_out, quantized)
        ),
        order + 1,
    )
    train_counts = count_ngrams(texts[:num_train])
    for text in texts:
        yield sum(
            math.log10(weights[bucket] @ probs)
            for bucket, probs in (
                estimate_probs(e, *train_counts) for e in extract_events(text)
            )
        )


@pytest.mark.parametrize(
    "order, block_bytes, fan_bits",
    [(1, 1 << 20, 8), (2, 500, 2), (3, 2000, 8), (4, 1 << 20, 3)],
)
def test_scores_match_reference_implementation(spark, order, block_bytes, fan_bits):
    texts = [
        None,
        "",
        *(generate_text(seed % 17, 20 + seed) + " so it goes" for seed in range(28)),
    ]
    scored_df = score_texts(
        create_docs_df(spark, with_ids(texts)),
        col("doc_id") < 24,
        order,
        block_bytes,
        fan_bits,
    )
    assert_same_rows(
        scored_df.select("doc_id", "score"),
        enumerate(reference_interpolated_scores(texts, 24, order)),
        1e-9,
    )


def test_count_exchange_scales_linearly_with_bounded_group_size(spark, monkeypatch):
    sizes_by_level = []
    original_group_fn = count_exchange._evenly_grouped

    def record_group_sizes(*args):
        sizes_by_level.append(
            [size for _, size in original_group_fn(*args).count().collect()]
        )
        return original_group_fn(*args)

    monkeypatch.setattr(count_exchange, "_evenly_grouped", record_group_sizes)
    for num_blocks in (20, 80):
        sizes_by_level.clear()
        rows = with_ids(generate_text(seed, 300) for seed in range(num_blocks))
        scored_df = score_texts(
            create_docs_df(spark, rows), order=1, block_bytes=1, fan_bits=4
        )
        assert_same_rows(
            scored_df.drop("score"),
            reference_add_one_scores(rows, lambda _: True),
            1e-9,
        )
        assert (
            len(sizes_by_level) == 2
            and sum(sizes_by_level[0]) == 16 * num_blocks
            and sum(sizes_by_level[1]) <= 16 * num_blocks
        )
        assert max(map(max, sizes_by_level)) < 2 * 16


def test_edge_case_rows(spark):
    scored_rows = score_texts(
        create_docs_df(spark, make_edge_case_rows()), col("doc_id") != 7
    ).collect()
    assert_same_rows(
        [row[:5] for row in scored_rows],
        reference_add_one_scores(
            make_edge_case_rows(), lambda doc_id: doc_id not in (7, None)
        ),
        1e-9,
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_text_probabilities_sum_to_one(spark):
    train_texts = ["", "", "", "a", "", "a a", "", ""]
    candidate_texts = [""]
    for length in range(9):
        candidate_texts += [
            f"{text} {word}"
            for text in candidate_texts
            if len(text) == 2 * length
            for word in ("a", "z")
        ]
    scored_df = score_texts(
        create_docs_df(spark, with_ids(train_texts + candidate_texts)),
        col("doc_id") < len(train_texts),
    )
    assert (
        0.98
        < sum(
            10**row.score
            for row in scored_df.collect()
            if row.doc_id >= len(train_texts)
        )
        <= 1
    )


def test_weights_maximise_held_out_likelihood():
    # A quarter of the tokens have nonzero probability only under the uniform component.
    # The rest are 1000x less likely under it than under the unigram component.
    weights = fit_mixture_weights(
        np.array([64, 64]), np.array([[1e-4, 1e-4], [0, 0.1]]), np.array([2500, 7500])
    )
    assert weights[64] == pytest.approx([0.25, 0.75], abs=0.002)
    assert weights.sum(axis=1) == pytest.approx(1) and list(weights[0]) == [1, 0]


def test_empty_training_set_and_empty_table(spark):
    scored_df = score_texts(
        create_docs_df(spark, with_ids(["a b"])), lit(False), order=2
    )
    assert values(scored_df) == [(0, 3, 0, 0, 0, 0)]
    assert score_texts(create_docs_df(spark, []), order=2).collect() == []


def test_query_has_exact_counts_and_beats_add_one_on_held_out_documents(
    spark, small_dir
):
    scored_rows = queries.language_model_scores(spark, small_dir).collect()
    expected = reference_add_one_scores(
        read_table_rows(small_dir),
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 != 2,
    )
    assert_same_rows([(row.doc_id, *row[2:6]) for row in scored_rows], expected, 1e-9)
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0
