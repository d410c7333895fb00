import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from rxtally.llm import queries, suffix_dedup
from rxtally.llm.minimisers import find_minimisers
from rxtally.llm.prefix_doubling import find_repeated_suffixes
from rxtally.llm.suffix_dedup import remove_repeats
from rxtally.session import GROUP_ROWS_THRESHOLD
from tests.helpers import assert_same_rows, frame, settings
from tests.llm.corpus import (
    create_docs_df,
    with_ids,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}


def brute_force_substring_dedup(rows, min_bytes=200):
    bodies = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(body[i : i + min_bytes])
        for body in bodies
        for i in range(len(body) - min_bytes + 1)
    )
    for (doc_id, _), body in zip(rows, bodies):
        duplicate_mask = bytearray(len(body))
        for i in range(len(body) - min_bytes + 1):
            if window_counts[hash(body[i : i + min_bytes])] > 1:
                duplicate_mask[i : i + min_bytes] = b"\1" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(body, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(body), sum(duplicate_mask), [
            run.span() for run in re.finditer(b"\1+", duplicate_mask)
        ], kept_bytes


def found(spark, rows, min_bytes=200):
    result = remove_repeats(create_docs_df(spark, rows), min_bytes).collect()
    return [
        (*row[:3], [tuple(span) for span in row.removed_spans], bytes(row.kept_bytes))
        for row in result
    ]


def test_edge_cases_and_repeats_near_length_threshold(spark):
    at_threshold, too_short, repeated, split_text = (
        generate_text(seed, 99)[:size] for seed, size in enumerate((200, 199, 260, 300))
    )
    long_text = max((text or "" for _, text in make_edge_case_rows()), key=len)
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        at_threshold,
        f"<{too_short}>",
        f"[{too_short}]",
        f"é{repeated}è and ê{repeated}ë",
    ]
    texts += [
        split_text,
        split_text[:150],
        split_text[150:],
        "ab" * 101,
        "cd" * 100,
        long_text[2**20 - 150 : 2**20 + 150],
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    result = found(spark, rows)
    assert_same_rows(result, brute_force_substring_dedup(rows))
    removed_bytes = {row[0]: row[2] for row in result}
    assert [removed_bytes[doc_id] for doc_id in range(100, 112)] == [
        200,
        200,
        200,
        0,
        0,
        522,
        0,
        0,
        0,
        202,
        0,
        300,
    ]


@pytest.mark.parametrize("min_bytes", [3, 23, 200])
def test_removes_repeats_across_batch_and_partition_boundaries(
    spark, at_scale, monkeypatch, min_bytes
):
    monkeypatch.setattr(suffix_dedup, "_SKEW_SAMPLE", 0.3)
    rng = random.Random(min_bytes)
    source = "".join(
        rng.choices("abcdefghijklmnopé"[-(3 + 40 // min_bytes) :], k=15 * min_bytes)
    )

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[
            start : start + rng.randint(min_bytes // 2, 3 * min_bytes // 2)
        ] + rng.choice("xyz")

    rows = with_ids(
        sample_excerpt() + source[:min_bytes] * (i % 2) + sample_excerpt()
        for i in range(40)
    )
    with settings(spark, SMALL_BATCH_SETTINGS):
        assert_same_rows(
            found(spark, rows, min_bytes), brute_force_substring_dedup(rows, min_bytes)
        )


@pytest.mark.parametrize("group_rows", [1, 10_000])
def test_prefix_doubling_from_single_bytes(spark, group_rows):
    rows = [
        (0, b"mississippi river", 1, 0, 9),
        (1, b"a missing ississi", 1, 0, 0),
        (2, b"counted twice", 2, 0, 0),
    ]
    rows += [(3, b"mississippi elsewhere", 1, 256, 9)]
    strings_df = frame(
        spark, rows, "string long, body binary, copies long, bucket long, shift int"
    )
    with settings(spark, {GROUP_ROWS_THRESHOLD.key: str(group_rows)}):
        assert_same_rows(
            find_repeated_suffixes(strings_df, 1, 7),
            [(0, 1), (1, 10), *((2, offset) for offset in range(7))],
        )


def test_window_minimiser_is_position_independent():
    def get_window_minimisers(data):
        change_points, starts, hashes = find_minimisers(
            np.frombuffer(data, np.uint8), 136, 200
        )
        window_starts = np.arange(len(data) - 199)
        indices = np.searchsorted(change_points, window_starts, "right") - 1
        assert (np.diff(starts) > 0).all() and len(change_points) < len(data) / 25
        return list(zip(starts[indices] - window_starts, hashes[indices]))

    text = (generate_text(0, 8000) + "ab" * 200).encode()
    assert (
        get_window_minimisers(text) == get_window_minimisers(text[-777:] + text)[777:]
    )
    assert {offset for offset, _ in get_window_minimisers(text)} == set(range(65))


def test_empty_table(spark):
    assert found(spark, []) == []


def test_query_matches_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            size,
            removed_bytes,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, removed_bytes, spans, kept_bytes in brute_force_substring_dedup(
            read_table_rows(small_dir)
        )
    ]
    assert_same_rows(queries.suffix_dedup(spark, small_dir), expected)
