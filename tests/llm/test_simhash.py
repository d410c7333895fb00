import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from rxtally.llm import queries
from rxtally.llm.groups import connected_components
from rxtally.llm.simhash import fingerprints, near_duplicates, find_spanning_edges
from rxtally.session import GROUP_ROWS_THRESHOLD
from tests.helpers import (
    assert_same_rows,
    frame,
    max_task_shuffle_read_rows,
    settings,
    stages_of,
    values,
)
from tests.llm.corpus import (
    create_docs_df,
    with_ids,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return to_signed_int64(
        int(
            "0"
            + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
            2,
        )
    )


def find_component_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        return node if parent[node] == node else find(parent[node])

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def find_close_pairs(simhashes, max_distance=2):
    return [
        pair
        for pair in combinations(set(simhashes), 2)
        if distance(*pair) <= max_distance
    ]


def brute_force_near_duplicates(rows):
    simhashes = [reference_simhash(text) for _, text in rows]
    roots = find_component_roots(simhashes, find_close_pairs(simhashes))
    doc_ids = [doc_id for doc_id, _ in rows]
    for doc_id, simhash in zip(doc_ids, simhashes):
        members = [
            other_id
            for other_id, other_hash in zip(doc_ids, simhashes)
            if roots[other_hash] == roots[simhash]
        ]
        yield doc_id, simhash, min(set(members) - {None}, default=None), len(members)


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    original = generate_text(1, 3000)
    rows = make_edge_case_rows() + [(100 + i, f"{original} edit{i}") for i in range(6)]
    result = near_duplicates(create_docs_df(spark, rows)).collect()
    assert_same_rows([row[:4] for row in result], brute_force_near_duplicates(rows))
    assert len({row.fingerprint for row in result if row.component_id == 100}) > 1
    retained_ids = [row.doc_id for row in result if row.kept]
    assert len(retained_ids) == len(set(retained_ids)) and set(retained_ids) == {
        row.component_id for row in result
    }


def test_single_shingle_fingerprint_equals_shingle_hash(spark):
    docs_df = create_docs_df(spark, with_ids(["Ünï  CODE\ttext"]))
    assert (
        fingerprints(docs_df).first().fingerprint
        == docs_df.select(xxhash64(lit("Ünï code text"))).first()[0]
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"),
    [(0, 32), (1, 4), (2, 1), (2, 8), (2, 1000), (3, 40)],
)
def test_spanning_edges_connect_fingerprints_within_hamming_distance(
    spark, max_distance, bucket_size
):
    rng = random.Random(max_distance)
    simhashes = [0, -1, 2**63 - 1, -(2**63)]
    for _ in range(250):
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(rng.choice((20, 64))), rng.randint(1, 4))
        )
        simhashes.append(to_signed_int64(rng.choice(simhashes) ^ flip_mask))
    distinct_df = frame(
        spark, [(value,) for value in set(simhashes)], "fingerprint long"
    )
    edges = values(find_spanning_edges(distinct_df, max_distance, bucket_size))
    assert all(
        low < high and distance(low, high) <= max_distance for low, high in edges
    )
    assert find_component_roots(simhashes, edges) == find_component_roots(
        simhashes, find_close_pairs(simhashes, max_distance)
    )


@pytest.mark.parametrize("batch_rows", [1, 10_000])
def test_connected_components_on_chain_star_and_clique(spark, batch_rows):
    chain = random.Random(0).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 400) for leaf in range(300, 340)),
        *combinations(range(500, 506), 2),
    ]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        components_df = connected_components(
            frame(spark, [sorted(edge) for edge in edges], "low long, high long")
        )
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_giant_component_does_not_cause_shuffle_skew(spark, at_scale):
    star_edges_df = spark.range(1, 6001, numPartitions=8).selectExpr(
        "0L AS low", "id AS high"
    )
    with settings(spark, {GROUP_ROWS_THRESHOLD.key: "750"}), stages_of(spark) as stages:
        components_df = connected_components(star_edges_df)
    assert_same_rows(components_df, [(node, 0) for node in range(1, 6001)])
    assert 0 < max_task_shuffle_read_rows(spark, stages) < 2000


def test_empty_table(spark):
    assert near_duplicates(create_docs_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    expected = [
        (doc_id, f"{simhash % 2**64:016x}", *rest)
        for doc_id, simhash, *rest in brute_force_near_duplicates(
            read_table_rows(small_dir)
        )
    ]
    assert_same_rows(
        queries.simhash_near_dedup(spark, small_dir).drop("kept"), expected
    )
