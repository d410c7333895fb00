"""Tests for the toxicity classifier. All insults are invented words."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from rxtally.llm import queries
from rxtally.llm.arrays import lengths_to_offsets
from rxtally.llm.block_max import Block, SparseRows, search_blocks
from rxtally.llm.toxicity import ExampleIndex, fit_toxicity, score_toxicity
from tests.helpers import assert_same_rows, frame
from tests.llm.corpus import (
    create_docs_df,
    with_ids,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_flipped_labels,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def post(number):
    """Generate a post seeded by `number`, appending three insults to every fourth one."""
    rng = random.Random(number)
    insults = [
        rng.choice(["Grubnok", "zlorp", "vexmuk"]) + rng.choice(["", "s", "ish"])
        for _ in range(3)
    ]
    return " ".join(
        [generate_text(number, rng.randint(20, 200)), *insults * (number % 4 == 0)]
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity(
        create_docs_df(spark, with_ids(map(post, range(300)))),
        frame(spark, labels, LABELS_SCHEMA),
    )


def get_indexed_ids(model):
    return list(ExampleIndex(*model.index.value).doc_ids)


def to_sparse_rows(matrix):
    return SparseRows(
        lengths_to_offsets((matrix > 0).sum(axis=1)),
        matrix.nonzero()[1],
        matrix[matrix > 0],
    )


def count_words_and_prefixes(text):
    """Count whole words (marked with a trailing space) and word prefixes of four to seven characters."""
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return Counter(
        [f"{word} " for word in words]
        + [word[:n] for word in words for n in range(4, 8) if len(word) >= n]
    )


def is_informative_term(term, examples):
    """Use a G-test to check whether the term indicates toxicity, by presence or by a rate of at least 1 in 200 words."""
    for predicate in (
        lambda counts, _: counts[term] > 0,
        lambda counts, n_words: 0 < n_words <= 200 * counts[term],
    ):
        cells = Counter(
            (predicate(counts, n_words), label) for counts, n_words, label in examples
        )
        row_totals, col_totals = Counter(row for row, _ in cells.elements()), Counter(
            label for _, _, label in examples
        )
        g = 2 * sum(
            n * math.log(n * len(examples) / row_totals[row] / col_totals[label])
            for (row, label), n in cells.items()
        )
        if (
            g >= 11
            and cells[True, 1] * col_totals[0] >= 4 * cells[True, 0] * col_totals[1]
        ):
            return True
    return False


def brute_force_neighbours(docs, labels, emphasis):
    """Map each document to the (doc_id, label, cosine) of all examples with positive similarity, nearest first."""
    term_counts = {doc_id: count_words_and_prefixes(text) for doc_id, text in docs}
    examples = [
        (
            term_counts[i],
            sum(n for t, n in term_counts[i].items() if t[-1] == " "),
            label,
        )
        for i, label in labels.items()
    ]
    toxic_doc_freq = Counter(
        term for counts, _, label in examples if label for term in counts
    )
    informative_terms = {
        term
        for term in toxic_doc_freq
        if emphasis != 1
        and toxic_doc_freq[term] > 1
        and is_informative_term(term, examples)
    }
    doc_freq = Counter(term for counts in term_counts.values() for term in counts)
    vectors = {}
    for doc_id, counts in term_counts.items():
        weights = {
            term: count
            * (1 + math.log((len(docs) + 1) / (doc_freq[term] + 1)))
            * (emphasis if term in informative_terms else 1)
            for term, count in counts.items()
            if term[-1] == " " or term in informative_terms
        }
        norm = math.hypot(*weights.values())
        vectors[doc_id] = {term: weight / norm for term, weight in weights.items()}

    def rank_neighbours(vector):
        cosines = [
            (i, label, sum(w * vectors[i].get(t, 0) for t, w in vector.items()))
            for i, label in labels.items()
        ]
        return sorted(
            (hit for hit in cosines if hit[2]),
            key=lambda hit: (-round(hit[2], 10), hit[0]),
        )

    return {doc_id: rank_neighbours(vector) for doc_id, vector in vectors.items()}


def brute_force_score(neighbours, slope, intercept):
    votes = [(label, 1 / (1.05 - cosine)) for _, label, cosine in neighbours[:15]]
    vote_share = (
        sum(label * weight for label, weight in votes)
        / sum(weight for _, weight in votes)
        if votes
        else 0
    )
    return vote_share, 1 / (1 + math.exp(-slope * vote_share - intercept))


@pytest.mark.parametrize("k", [1, 7, 2000])
def test_top_k_search_is_exact_with_ties_and_skips_blocks(k):
    rng = np.random.default_rng(k)
    matrix = (
        rng.integers(1, 4, (1000, 40))
        * (rng.random((1000, 40)) < 0.3 / np.arange(1, 41))
        / 4
    )
    for n_blocks in (2, 125):
        blocks = [
            Block.of(rows, to_sparse_rows(matrix[rows]))
            for rows in np.split(rng.permutation(1000), n_blocks)
        ]
        hits = search_blocks(blocks, to_sparse_rows(matrix[:100]), k)
        for scores, rows, hit_scores in zip(
            matrix[:100] @ matrix.T, hits.rows, hits.scores
        ):
            expected = np.argsort(-scores, kind="stable")[
                : min(k, np.count_nonzero(scores))
            ]
            assert list(rows[hit_scores > 0]) == list(expected) and hit_scores[
                hit_scores > 0
            ] == pytest.approx(scores[expected])
    assert k > 100 or hits.blocks_read.sum() < 0.3 * 100 * n_blocks


@pytest.mark.parametrize("emphasis", [1, 3])
def test_neighbours_similarities_scores_and_calibration_match_brute_force(
    spark, monkeypatch, emphasis
):
    monkeypatch.setattr("rxtally.llm.toxicity._BLOCK_ROWS", 32)
    # Permute the words to get distinct texts with identical cosine similarities.
    tied_texts = [
        " ".join(random.Random(seed).sample(post(7).split(), len(post(7).split())))
        for seed in range(20)
    ]
    docs = with_ids(
        [
            *map(post, range(100)),
            *tied_texts,
            *map(post, range(100, 130)),
            None,
            "unseen",
            generate_text(1, 50, "ru"),
        ]
    )
    labels = {doc_id: int(doc_id % 4 == 0) for doc_id in range(120)}
    fitted = fit_toxicity(
        create_docs_df(spark, docs),
        frame(spark, labels.items(), LABELS_SCHEMA),
        emphasis=emphasis,
    )
    expected = brute_force_neighbours(docs, labels, emphasis)
    for row in score_toxicity(
        create_docs_df(spark, docs), fitted, evidence=15
    ).collect():
        neighbours = expected[row.doc_id][:15]
        assert [hit[:2] for hit in row.evidence] == [hit[:2] for hit in neighbours]
        assert [hit.similarity for hit in row.evidence] == pytest.approx(
            [hit[2] for hit in neighbours], abs=1e-9
        )
        assert row.score == pytest.approx(
            brute_force_score(neighbours, *fitted.calibration)[1]
        )
    # At the optimum, the log-loss gradient over the leave-one-out votes and the two soft-labelled examples is zero.
    samples = [
        (
            *brute_force_score(
                [hit for hit in expected[i] if hit[0] != i], *fitted.calibration
            ),
            labels[i],
        )
        for i in labels
    ]
    samples += [
        (*brute_force_score([(0, label, 1)], *fitted.calibration), 0.1 + 0.8 * label)
        for label in (0, 1)
    ]
    assert [
        sum((target - score) * vote_share**n for vote_share, score, target in samples)
        for n in (0, 1)
    ] == pytest.approx([0, 0], abs=1e-4)


def test_classifies_unlabelled_posts_with_nearest_neighbours_as_evidence(spark, model):
    rows = [(doc_id, post(doc_id)) for doc_id in range(200, 300)]
    assert get_indexed_ids(model) == list(range(200))
    for row in score_toxicity(create_docs_df(spark, rows), model).collect():
        assert row.predicted == (row.score >= 0.5) == (row.doc_id % 4 == 0)
        assert len(row.evidence) == 3 and all(
            hit.toxic == (hit.doc_id % 4 == 0) for hit in row.evidence
        )


def test_indexes_whole_documents_within_byte_limit(spark):
    docs = with_ids([generate_text("long", 3000), *map(post, range(30))])
    labels_df = frame(
        spark, [(doc_id, doc_id % 2) for doc_id, _ in docs], LABELS_SCHEMA
    )
    indexed_ids = get_indexed_ids(
        fit_toxicity(create_docs_df(spark, docs), labels_df, max_bytes=6000)
    )
    assert (
        0 not in indexed_ids
        and 4500 < sum(len(docs[doc_id][1]) for doc_id in indexed_ids) <= 6000
    )


def test_learns_toxic_term_quoted_in_long_clean_texts(spark):
    toxic_texts = [f"{generate_text(seed, 60)} zlorp zlorp" for seed in range(12)]
    quoting_texts = [f"{generate_text(seed, 1500)} zlorp" for seed in range(12, 42)]
    docs_df = create_docs_df(
        spark,
        with_ids(
            toxic_texts
            + quoting_texts
            + [generate_text(seed, 60) for seed in range(42, 80)]
        ),
    )
    labels_df = frame(
        spark,
        [(doc_id, int(doc_id < 12)) for doc_id in range(80) if doc_id % 4],
        LABELS_SCHEMA,
    )
    scored = score_toxicity(docs_df, fit_toxicity(docs_df, labels_df)).collect()
    assert {row.doc_id for row in scored if row.predicted} == set(range(12))


def test_edge_case_rows(spark, model):
    scored = score_toxicity(
        create_docs_df(spark, make_edge_case_rows()), model
    ).collect()
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= row.score < 0.5 for row in scored
    )
    vocabulary = {
        term
        for doc_id in range(200)
        for term in count_words_and_prefixes(post(doc_id))
        if term[-1] == " "
    }
    unmatched_ids = [
        (doc_id,)
        for doc_id, text in make_edge_case_rows()
        if vocabulary.isdisjoint(count_words_and_prefixes(text))
    ]
    assert_same_rows(
        [(row.doc_id,) for row in scored if not row.evidence], unmatched_ids
    )
    assert {(1,), (2,), (3,)} < set(unmatched_ids)


@pytest.mark.parametrize(
    "labels", [[], [(1, 1)], [(4, 0), (5, 0)], [(6, 1), (7, 0), (2, 0), (2**40, 1)]]
)
def test_few_or_single_class_labels_on_edge_case_rows(spark, labels):
    docs_df = create_docs_df(spark, make_edge_case_rows())
    fitted = fit_toxicity(docs_df, frame(spark, labels, LABELS_SCHEMA), max_examples=3)
    assert len(get_indexed_ids(fitted)) <= 3
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, fitted).collect())


def test_empty_table(spark):
    docs_df = create_docs_df(spark, [])
    assert (
        score_toxicity(
            docs_df, fit_toxicity(docs_df, frame(spark, [(1, 1)], LABELS_SCHEMA))
        ).collect()
        == []
    )


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, medium_dir):
    true_labels = dict(read_table_rows(medium_dir, "labels", ("doc_id", "toxic")))
    scored = [
        row
        for row in queries.toxicity(spark, medium_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    scores, labels = np.array(
        [(row.score, true_labels[row.doc_id]) for row in scored]
    ).T
    assert np.mean((scores >= 0.5) == labels) > 0.95
    assert np.mean((scores - labels) ** 2) < 0.5 * labels.var()


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    flipped_dir = with_flipped_labels(
        small_dir, tmp_path, "labels", "toxic", fold=0, folds=5
    )
    scored_dfs = (
        queries.toxicity(spark, data_dir).drop("evidence")
        for data_dir in (small_dir, flipped_dir)
    )
    assert_same_rows(*scored_dfs, tolerance=0)
