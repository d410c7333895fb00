"""Test the generic operators against reference results on both the small-data and large-data code paths."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    rank,
    repeat,
    spark_partition_id,
    xxhash64,
)

from rxtally.operators import joins, ordered, sampling, selection, sizing
from rxtally.operators.distinct import distinct_rows
from rxtally.operators.quantiles import Distribution
from rxtally.session import (
    BROADCAST_BYTES_THRESHOLD,
    GROUP_ROWS_THRESHOLD,
    PROBE_ROWS_THRESHOLD,
)
from tests.helpers import assert_same_rows, frame, get_query_plan, settings, values

RNG = random.Random(3)
EDGE_CASE_COLUMNS = {
    "wide range": [
        RNG.choice([-1, 1]) * 10 ** RNG.uniform(-200, 200) for _ in range(500)
    ],
    "tight cluster": [1e9 + RNG.random() / 1000 for _ in range(500)] + [0.0, 1e15],
    "hot value": [5.0] * 400 + [RNG.uniform(0, 10) for _ in range(300)] + [None] * 50,
    "around zero": [-0.0, 0.0, 5e-324, -5e-324] + [RNG.gauss(0, 1) for _ in range(96)],
    "few": [1.0, 2.0, 3.0, 10.0],
    "single": [7.5],
    None: [1.0, None, 2.0],
}


@pytest.fixture(params=["small", "large"])
def either_way(request):
    if request.param == "large":
        request.getfixturevalue("at_scale")


@pytest.mark.parametrize("limit", ["100000", "20"])
@pytest.mark.parametrize("count", [Distribution.of, Distribution.scanning])
def test_quantiles_match_numpy(spark, count, limit):
    rows = [
        (group, value)
        for group, column in EDGE_CASE_COLUMNS.items()
        for value in column
    ] + [("no values", None)]
    probabilities = {"p0": 0.0, "p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75}
    with settings(spark, {GROUP_ROWS_THRESHOLD.key: limit}):
        result_df = count(
            frame(spark, rows, "g string, x double"), "x", ["g"]
        ).quantiles(probabilities)
    actual = {group: stats for group, *stats in values(result_df)}
    assert actual.pop("no values") == [None] * 7 + [0]
    for group, column in EDGE_CASE_COLUMNS.items():
        non_null = [value for value in column if value is not None]
        expected = [
            *np.quantile(non_null, list(probabilities.values())),
            min(non_null),
            max(non_null),
            len(non_null),
        ]
        assert actual[group] == pytest.approx(expected, rel=1e-13, abs=0)


def test_condensing_limits_entries_in_final_task(spark):
    df = spark.range(50_000).select((1e9 + col("id") / 1e4).alias("x"))
    with settings(spark, {GROUP_ROWS_THRESHOLD.key: "5000"}):
        condensed = Distribution.of(df, "x").condensed([0.5])
    assert condensed.entries <= 5000
    column = 1e9 + np.arange(50_000) / 1e4
    assert condensed.quantiles({"median": 0.5}).first() == (
        np.median(column),
        column[0],
        column[-1],
        50_000,
    )


@pytest.mark.parametrize("group_rows", [40, 39])
def test_scanned_column_is_condensed_only_if_largest_group_exceeds_threshold(
    spark, group_rows
):
    rows = [("hot", float(x)) for x in range(40)] + [
        (None, 2.0),
        (None, 2.0),
        (None, 9.0),
        ("empty", None),
    ]
    df = frame(spark, rows, "g string, x double")
    assert sizing.count_rows(df, "g") == (44, 40) and sizing.count_rows(
        df.limit(0), "g"
    ) == (0, 0)
    with settings(spark, {GROUP_ROWS_THRESHOLD.key: str(group_rows)}):
        distribution = Distribution.scanning(df, "x", ["g"], largest_group=40)
        assert (distribution.condensed([0.5]) is distribution) == (group_rows == 40)
        medians_df = distribution.quantiles({"median": 0.5}).select("g", "median")
        assert_same_rows(medians_df, [("hot", 19.5), (None, 2.0), ("empty", None)])


def test_iqr_fences_of_constant_column_equal_the_constant(spark):
    fences = (
        Distribution.of(frame(spark, [(4.0,)] * 5, "x double"), "x").fences().first()
    )
    assert (fences.iqr, fences.lower_fence, fences.upper_fence) == (0.0, 4.0, 4.0)


@pytest.mark.parametrize("reused", [False, True])
@pytest.mark.parametrize(
    "limits",
    [{}, {BROADCAST_BYTES_THRESHOLD.key: "0"}, {PROBE_ROWS_THRESHOLD.key: "0"}],
    ids=str,
)
def test_distinct_rows_deduplicates_on_all_columns(spark, limits, reused):
    rows = [
        ("a", 1),
        ("a", 1),
        ("a", 2),
        ("A", 1),
        ("b", None),
        ("b", None),
        (None, 1),
        (None, 1),
        (None, 2),
        ("c", 3),
    ]
    with settings(spark, limits):
        deduplicated_df = distinct_rows(
            frame(spark, rows, "id string, x int"), "id", reused
        )
        assert_same_rows(deduplicated_df, set(rows))
        assert_same_rows(distinct_rows(deduplicated_df, "id"), set(rows))


def test_running_totals_match_window_functions(spark, either_way):
    rng = random.Random(5)
    groups = ["hot", "hot", "cold", None]
    amounts = [None, 2, 7]
    rows = [
        (
            rng.choice(groups),
            rng.choice([0, 0, None, rng.randrange(99)]),
            rng.choice(amounts),
        )
        for _ in range(600)
    ]
    df = frame(spark, [*rows, ("lone", 1, None)], "g string, v int, x long")
    window = Window.partitionBy("g").orderBy(desc_nulls_last("v"))
    expected_df = df.select("*", rank().over(window), F.sum("x").over(window))
    assert_same_rows(
        ordered.add_running_totals(
            df, ["g"], "v", {"total": col("x")}, descending=True
        ),
        expected_df,
    )


def test_row_numbers_have_no_gaps_across_blocks(spark, either_way):
    ids = random.Random(2).sample(range(10**6), 3000)
    numbered_df = ordered.add_row_numbers(
        frame(spark, zip(ids), "id long").repartition(5), [], ["id"], "n"
    )
    assert_same_rows(
        numbered_df,
        [(value, row_number) for row_number, value in enumerate(sorted(ids), 1)],
    )


def test_table_is_broadcast_only_within_threshold(spark):
    lookup_df = spark.range(100).withColumn("text", repeat(lit("x"), 1000))
    assert sizing.measure(lookup_df)[1:] == (100, 100 * 1024)
    for threshold, join in (
        ("102400", "BroadcastHashJoin"),
        ("102399", "SortMergeJoin"),
    ):
        with settings(spark, {BROADCAST_BYTES_THRESHOLD.key: threshold}):
            assert join in get_query_plan(
                spark.range(10**9).join(
                    sizing.broadcast_if_small(lookup_df), "id", "left"
                )
            )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_large_join_avoids_partition_skew_on_hot_keys(spark, at_scale, how):
    df = spark.range(6000, numPartitions=8).selectExpr(
        "int(array(id, 2, 3, NULL)[id % 4]) AS k"
    )
    lookup_df = frame(
        spark,
        [(key, str(key)) for key in [*range(0, 6000, 3), None]],
        "k long, x string",
    )
    joined_df = joins.join_lookup(df, sizing.measure(lookup_df), ["k"], how)
    assert_same_rows(joined_df, joins.join_null_safe(df, lookup_df, ["k"], how))
    assert max(Counter(values(joined_df, spark_partition_id())).values()) < 600


def test_enrich_keeps_all_rows_and_strict_mode_reports_unmatched_key(spark):
    df = frame(spark, [(1, "a"), (2, "zzz"), (3, None)], "id int, k string")
    lookup_df = frame(spark, [("a", 10)], "k string, x int")
    assert_same_rows(
        joins.enrich(df, lookup_df, ["k"]),
        [(1, "a", 10), (2, "zzz", None), (3, None, None)],
    )
    assert values(joins.enrich(df.where("id = 1"), lookup_df, ["k"], strict=True)) == [
        (1, "a", 10)
    ]
    with pytest.raises(PySparkException, match='unknown key {"k":"zzz"}'):
        joins.enrich(df.where("id < 3"), lookup_df, ["k"], strict=True).count()


def test_attach_group_stat_treats_null_key_as_a_group(spark, either_way):
    df = frame(spark, [("a", 1), ("a", 3), (None, 5)], "g string, x int")
    result_df = joins.attach_group_stat(df, ["g"], F.max("x").alias("top"))
    assert_same_rows(result_df, [("a", 1, 3), ("a", 3, 3), (None, 5, 5)])


def test_top_and_bottom_rows_sorts_nulls_last(spark):
    def get_first_and_last(rows):
        return values(
            selection.top_and_bottom_rows(
                frame(spark, rows, "k string, x int"), "x", ["k"], ("first", "last")
            )
        )

    assert get_first_and_last([(None, 5), ("b", 5), ("a", 5)]) == [
        ("first", "a", 5),
        ("last", None, 5),
    ]
    assert get_first_and_last([("a", None), ("b", -1), ("c", 2)]) == [
        ("first", "c", 2),
        ("last", "a", None),
    ]
    assert get_first_and_last([(None, None)]) == [
        ("first", None, None),
        ("last", None, None),
    ]
    assert get_first_and_last([]) == []


def test_samples_have_exact_sizes_and_ignore_row_order_and_duplicates(
    spark, either_way
):
    keys = [(f"K{i:04d}",) for i in range(2000)]
    sizes = [300, 0, 150, 1]
    sampled = values(
        sampling.sample_disjoint(frame(spark, keys, "k string"), "k", sizes, seed=1)
    )
    assert Counter(sample_no for sample_no, _ in sampled) == {1: 300, 3: 150, 4: 1}
    assert len({key for _, key in sampled}) == 451
    assert 180 < sum(key < "K1000" for _, key in sampled) < 270
    shuffled_df = frame(
        spark, keys[::-1] + keys[:1] * 1000 + [(None,)], "k string"
    ).repartition(7)
    assert_same_rows(sampling.sample_disjoint(shuffled_df, "k", sizes, seed=1), sampled)
    assert set(
        values(sampling.sample_disjoint(shuffled_df, "k", sizes, seed=2))
    ) != set(sampled)


def test_samples_fill_in_order_until_keys_are_exhausted(spark):
    sampled_df = sampling.sample_disjoint(
        spark.range(23), "id", [20, 15, 5, 10], seed=99
    )
    assert Counter(sample_no for sample_no, _ in values(sampled_df)) == {1: 20, 2: 3}


def test_samples_match_on_small_and_large_data_paths(spark):
    expected = values(
        sampling.sample_disjoint(spark.range(500), "id", [20, 15], seed=99)
    )
    with settings(spark, {GROUP_ROWS_THRESHOLD.key: "1"}):
        assert_same_rows(
            sampling.sample_disjoint(spark.range(500), "id", [20, 15], seed=99),
            expected,
        )


def test_hot_key_detection_is_not_capped_at_1000_keys(spark, at_scale):
    df = spark.range(1200 * 13).selectExpr("id % 1200 AS k")
    with settings(spark, {"spark.sql.shuffle.partitions": "130"}):
        assert joins._find_hot_key_hashes(df, xxhash64("k")).count() == 1200
