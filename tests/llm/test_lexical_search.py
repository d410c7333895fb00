"""Tests for ranked lexical search against a brute-force BM25 reference on synthetic text."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from rxtally.llm import queries
from rxtally.llm.arrays import lengths_to_offsets, pack_numbers, unpack_numbers
from rxtally.llm.k2_treap import TopKSearcher, K2Treap, RowQueries, build_treap
from rxtally.llm.lexical_search import Bm25Params, build_index, search_index
from tests.helpers import assert_same_rows, frame, values
from tests.llm.corpus import (
    create_docs_df,
    with_ids,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

ITEMS_SCHEMA = "item_id long, text string"


def count_terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_bm25(docs, items, k=20, k1=12, b=25):
    doc_term_freqs = [
        (doc_id, tf) for doc_id, text in docs if (tf := count_terms(text))
    ]
    num_docs = len(doc_term_freqs)
    total_terms = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    length_norms = [
        100 - b + b * tf.total() * num_docs // total_terms for _, tf in doc_term_freqs
    ]
    rows = []
    for item_id, text in set(items):
        idf_weights = [
            (
                t,
                math.floor(
                    1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[t] + 1))
                ),
            )
            for t in count_terms(text).elements()
        ]
        scores = [
            (
                sum(
                    idf * (10**9 * tf[t] // (1000 * tf[t] + k1 * norm))
                    for t, idf in idf_weights
                ),
                doc_id,
            )
            for (doc_id, tf), norm in zip(doc_term_freqs, length_norms)
        ]
        scores.sort(key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0))
        rows += [
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(scores[:k], 1)
            if score
        ]
    return rows


@pytest.mark.parametrize("height, width", [(1, 1), (3, 40), (200, 1), (150, 700)])
def test_treap_search_returns_exactly_the_columns_meeting_threshold(height, width):
    rng = np.random.default_rng(width)
    matrix = rng.integers(1, 9, (height, width)) * (
        rng.random((height, width)) < 1 / np.arange(1, height + 1)[:, None]
    )
    matrix[np.arange(height), rng.integers(0, width, height)] = 3
    treap = build_treap(*matrix.nonzero(), matrix[matrix > 0], width)
    assert len(treap.quadrants) == np.count_nonzero(matrix) and treap.drops.min() >= 0
    treap = K2Treap(*(unpack_numbers(pack_numbers(field)) for field in treap))

    query_weights = rng.integers(1, 5, (30, height)) * (
        rng.random((30, height)) < 8 / height
    )
    row_queries = RowQueries(
        lengths_to_offsets((query_weights > 0).sum(axis=1)),
        query_weights.nonzero()[1],
        query_weights[query_weights > 0],
    )
    scores, ranges_opened = query_weights @ matrix, []
    for thresholds in (np.ones(30, np.int64), np.maximum(scores.max(axis=1), 1)):
        searcher = TopKSearcher(treap, width, row_queries)
        actual_scores = np.zeros_like(scores)
        for query_ids, columns, hit_scores in searcher.search(
            np.arange(30), thresholds
        ):
            np.add.at(actual_scores, (query_ids, columns), hit_scores)
        assert (actual_scores == scores * (scores >= thresholds[:, None])).all()
        ranges_opened.append(searcher.ranges_opened)
    assert width < 100 or ranges_opened[1] < ranges_opened[0] / 3


@pytest.mark.parametrize("shard_bytes, part_bytes", [(8 << 20, 4 << 20), (700, 30_000)])
def test_edge_case_rows_and_ties_match_brute_force(spark, shard_bytes, part_bytes):
    docs = make_edge_case_rows() + [
        (100 - i, generate_text(i % 7, 30)) for i in range(60)
    ]
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "unknownword"),
        (5, "TWO two words a"),
        (None, generate_text("shared", 12)),
    ]
    items += [(6, generate_text(3, 30))] * 2 + [
        (6, "日本語のテキスト İß"),
        (7, generate_text("long", 9000)),
        (8, "x" * 5000),
    ]
    index_df = build_index(create_docs_df(spark, docs), shard_bytes=shard_bytes)
    items_df = frame(spark, items, ITEMS_SCHEMA).selectExpr(
        "*", "'x' AS query", "'x' AS rank", "'x' AS doc_id"
    )
    hits_df = search_index(index_df, items_df, k=5, part_bytes=part_bytes)
    assert hits_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(hits_df, brute_force_bm25(docs, items, k=5))


def test_breaks_ties_among_many_duplicates_by_smallest_id(spark):
    ids = random.Random(1).sample(range(5000), 3000)
    index_df = build_index(
        create_docs_df(
            spark, [(doc_id, "same old text") for doc_id in ids] + [(-1, "other")] * 500
        )
    )
    hits_df = search_index(
        index_df, frame(spark, [("q", "old text")], "item_id string, text string")
    )
    assert values(hits_df.orderBy("rank"), "item_id", "doc_id") == [
        ("q", doc_id) for doc_id in sorted(ids)[:20]
    ]


def test_saved_index_with_custom_bm25_params_matches_brute_force(spark, tmp_path):
    docs = with_ids(generate_text(seed, 10 + 7 * seed) for seed in range(40))
    items = with_ids(generate_text(-s, 8) for s in range(9))
    build_index(
        create_docs_df(spark, docs), Bm25Params(k1_tenths=20, b_percent=75)
    ).write.parquet(str(tmp_path / "index"))
    hits_df = search_index(
        spark.read.parquet(str(tmp_path / "index")),
        frame(spark, items, ITEMS_SCHEMA),
        k=100,
    )
    assert_same_rows(hits_df, brute_force_bm25(docs, items, 100, 20, 75))


@pytest.mark.parametrize(
    "docs, items",
    [([], [(1, "a")]), ([(1, None), (2, " ")], [(1, "a")]), ([(1, "a")], [])],
)
def test_empty_tables(spark, docs, items):
    assert (
        search_index(
            build_index(create_docs_df(spark, docs)), frame(spark, items, ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_query_ranks_all_documents_for_every_item(spark, medium_dir):
    expected = brute_force_bm25(
        read_table_rows(medium_dir),
        read_table_rows(medium_dir, "benchmark", ("item_id", "text")),
    )
    assert_same_rows(queries.ranked_lexical_search(spark, medium_dir), expected)
