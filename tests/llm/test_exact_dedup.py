import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, xxhash64

from rxtally.llm import duckdb_sql, queries
from rxtally.llm.exact_dedup import (
    MAX_CHUNK_BYTES,
    MIN_CHUNK_BYTES,
    split_content_defined_chunks,
    exact_duplicates,
)
from tests.helpers import assert_matches_sql, assert_same_rows, get_query_plan
from tests.llm.corpus import (
    create_docs_df,
    with_ids,
    make_edge_case_rows,
    generate_text,
)


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for normalized_text, members in groups.items():
        members.sort()
        for rank, member in enumerate(members):
            yield member[2], members[0][2], len(members), rank == 0, hashlib.sha256(
                normalized_text.encode()
            ).hexdigest()


def test_edge_case_rows_match_brute_force(spark):
    result_df = exact_duplicates(create_docs_df(spark, make_edge_case_rows()))
    assert_same_rows(result_df, brute_force_dedup(make_edge_case_rows()))
    assert not re.search("Python|Pandas|Arrow", get_query_plan(result_df))


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    result_df = exact_duplicates(
        create_docs_df(
            spark, [(1, "ab"), (3, "a b"), (2, "ab\n"), (0, "AB"), (4, "a b")]
        )
    )
    assert {row.doc_id: row.keep_id for row in result_df.collect()} == {
        0: 0,
        1: 2,
        2: 2,
        3: 2,
        4: 4,
    }


def test_handles_hash_collisions_and_skew(spark, at_scale):
    first = generate_text(1, 900)
    second = generate_text(2, 900)
    rows = with_ids(
        [first + second, second + first, first, first + "x", f" {second}", second, None]
        + ["hot"] * 40
    )
    result_df = exact_duplicates(
        create_docs_df(spark, rows), digest=lambda chunk: xxhash64(chunk) % 2
    )
    assert_same_rows(result_df, brute_force_dedup(rows))


@pytest.mark.parametrize("lang", ["en", "ru"])
def test_chunk_boundaries_are_content_defined(spark, lang):
    text = generate_text(3, 12_000, lang)
    docs_df = create_docs_df(spark, with_ids([text, "inserted" + text])).orderBy(
        "doc_id"
    )
    chunks, shifted_chunks = (
        row[0]
        for row in docs_df.select(
            split_content_defined_chunks(col("text").cast("binary"))
        ).collect()
    )
    assert "".join(chunks).encode("latin-1") == text.encode()
    assert all(
        MIN_CHUNK_BYTES <= len(chunk) <= MAX_CHUNK_BYTES for chunk in chunks[:-1]
    )
    assert len(set(chunks) & set(shifted_chunks)) >= 0.7 * len(chunks)


def test_empty_table(spark):
    assert exact_duplicates(create_docs_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, medium_dir), medium_dir, duckdb_sql.EXACT_DEDUP
    )
