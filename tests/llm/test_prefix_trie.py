"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random

import numpy as np
import pytest

from rxtally.llm.prefix_trie import (
    build_prefix_trie,
    with_ending_digests,
    with_last_turns,
)
from rxtally.llm.sparse_table import SparseTable
from tests.helpers import assert_same_rows, frame, values
from tests.llm.conversations import brute_force_nodes, members_by_prefix

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def create_turns_df(spark, rows):
    conflicting_cols = (
        "path step steps sizes depth block start turn_digest `a.b`".split()
    )
    return (
        frame(spark, rows, TURNS_SCHEMA)
        .repartition(3)
        .selectExpr("*", *(f"'x' AS {name}" for name in conflicting_cols))
    )


def to_turn_rows(conversations):
    return [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


def get_node_stats(trie):
    return with_ending_digests(trie).drop("first_member", "turn_digest")


def random_conversations(seed, count=400):
    """Generate conversations: about a third are duplicates, the rest share prefixes of varying length or are empty."""
    rng = random.Random(seed)
    turns = [("user", "hi"), ("user", "héllo"), ("assistant", "hi"), ("", "")]
    return {
        conv_id: (
            turns[:3]
            if conv_id % 3 == 0
            else rng.choices(turns, [6, 2, 1, 1], k=rng.randint(0, 7))
        )
        for conv_id in rng.sample(range(-500, 5000), count)
    }


@pytest.mark.parametrize("size", [0, 1, 2, 6, 7, 62, 300])
def test_sparse_table_matches_linear_scan(size):
    rng = np.random.default_rng(size)
    numbers = np.concatenate(([-1], rng.integers(0, 30, size), [-1]))
    table = SparseTable(numbers)
    starts = rng.integers(0, len(numbers), 500)
    stops = rng.integers(starts + 1, len(numbers) + 1)
    thresholds = rng.integers(0, 4, 500)
    indices_below = [np.flatnonzero(numbers < threshold) for threshold in thresholds]
    assert list(table.minimum(starts, stops)) == [
        numbers[start:stop].min() for start, stop in zip(starts, stops)
    ]
    assert list(table.next_below(starts, thresholds)) == [
        idx[idx >= i][0] for idx, i in zip(indices_below, starts)
    ]
    assert list(table.previous_below(starts, thresholds)) == [
        idx[idx <= i][-1] for idx, i in zip(indices_below, starts)
    ]


def test_builds_expected_nodes_for_small_example(spark):
    ask = ("user", "ready?")
    yes = ("assistant", "yes")
    no = ("assistant", "no")
    trie = build_prefix_trie(
        create_turns_df(
            spark, to_turn_rows({7: [ask, yes], 3: [ask, no], 9: [ask, yes], 5: [ask]})
        )
    )
    assert_same_rows(
        trie.nodes.drop("first_member", "turn_digest"),
        [
            (3, 0, None, 4, 1, 2, 21),
            (3, 1, 3, 4, 2, 2, 21),
            (3, 2, 3, 1, 0, 1, 0),
            (7, 2, 3, 2, 0, 1, 3),
        ],
    )


@pytest.mark.parametrize("block_bytes", [1, 900, 1 << 20])
def test_nodes_intervals_and_texts_are_independent_of_block_size(spark, block_bytes):
    conversations = random_conversations(block_bytes)
    turns_df = create_turns_df(spark, to_turn_rows(conversations))
    trie = build_prefix_trie(
        turns_df, frame(spark, zip(conversations), "conv_id long"), block_bytes
    )
    assert_same_rows(get_node_stats(trie), brute_force_nodes(conversations))

    sorted_members = values(trie.members.orderBy("position"))
    expected_members = members_by_prefix(conversations)
    assert [position for _, position in sorted_members] == list(
        range(len(conversations))
    )
    nodes = with_last_turns(trie.nodes, turns_df).collect()
    assert len(nodes) == len(expected_members)
    for node in nodes:
        prefix, interval = (
            conversations[node.conv_id][: node.depth],
            sorted_members[node.first_member :][: node.n_convs],
        )
        assert (
            sorted(conv_id for conv_id, _ in interval)
            == expected_members[tuple(prefix)]
        )
        assert (node.role, node.text) == (prefix[-1] if prefix else (None, None))


def test_large_duplicate_group_is_split_across_rows_without_broadcast(spark, at_scale):
    conversations = {
        conv_id: turns for conv_id, turns in random_conversations(2).items() if turns
    }
    trie = build_prefix_trie(
        create_turns_df(spark, to_turn_rows(conversations)), block_bytes=2000
    )
    assert max(len(row.ended_ids) for row in trie.endings.collect()) < 30
    assert_same_rows(get_node_stats(trie), brute_force_nodes(conversations))


def test_edge_case_rows(spark):
    long_text = "é" * 1_000_000
    many_turns = [("user", str(i % 3)) for i in range(1500)]
    rows = [
        (1, None, None, None),
        (1, 0, "a", "b"),
        (2, -5, "", ""),
        (2, 9, "a", "b"),
        (None, 0, "a", "b"),
    ]
    rows += [(3, 0, "a", "b")] * 2 + [
        (4, 0, "ab", ""),
        (5, 0, "a:", "b"),
        (6, 0, "a", ":b"),
    ]
    rows += [
        (7, 1, "u", "x"),
        (7, 1, "u", "y"),
        (8, None, "u", "y"),
        (8, None, "u", "x"),
    ]
    large_convs = {
        -(2**63): [("u", long_text)],
        2**63 - 1: [("u", long_text)],
        9: [("u", long_text + "!")],
    }
    large_convs |= {10: many_turns, 11: many_turns[:-1]}
    tied_turns = sorted(
        [("u", "x"), ("u", "y")],
        key=lambda turn: hashlib.sha256(f"1:u:{turn[1]}".encode()).digest(),
    )
    expected = (
        dict.fromkeys((1, 2), [("", ""), ("a", "b")])
        | {3: [("a", "b")] * 2, 7: tied_turns, 8: tied_turns}
        | large_convs
    )
    expected |= {4: [("ab", "")], 5: [("a:", "b")], 6: [("a", ":b")]}
    trie = build_prefix_trie(
        create_turns_df(spark, rows + to_turn_rows(large_convs)), block_bytes=5000
    )
    assert_same_rows(get_node_stats(trie), brute_force_nodes(expected))


@pytest.mark.parametrize("conversations", [{}, {4: [], 2: []}])
def test_empty_turns_table(spark, conversations):
    trie = build_prefix_trie(
        create_turns_df(spark, []), frame(spark, zip(conversations), "conv_id long")
    )
    assert_same_rows(get_node_stats(trie), brute_force_nodes(conversations))
