"""Tests that Bloom filters, frequent-item sketches and bitmaps give exact results while shuffling little data."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from rxtally.operators import bloom
from rxtally.operators.bitmaps import build_sparse_bitmaps, count_distinct_by
from rxtally.operators.distinct import (
    distinct_rows,
    split_by_bloom_filters,
    count_duplicate_rows,
)
from rxtally.operators.heavy_hitters import heavy_hitters
from rxtally.quality.profiling import describe_table
from rxtally.session import BROADCAST_BYTES_THRESHOLD, PROBE_ROWS_THRESHOLD
from tests.helpers import (
    assert_same_rows,
    frame,
    get_query_plan,
    count_shuffled_rows,
    sum_scan_metric,
    settings,
    stages_of,
    values,
)


@pytest.fixture(scope="module")
def repeats(spark, tmp_path_factory):
    """60,000 ids in 40 files: 1,000 have an exact duplicate, 200 a conflicting row, and one has 20,000 duplicates."""
    base_df = spark.range(60_000).withColumn("x", lit(0))
    extra_dfs = [
        base_df.where("id % 60 = 1"),
        base_df.where("id % 300 = 2").withColumn("x", lit(1)),
    ]
    df = (
        base_df.union(extra_dfs[0])
        .union(extra_dfs[1])
        .union(spark.range(20_000).selectExpr("0L", "0"))
    )
    path = str(tmp_path_factory.mktemp("repeats") / "odd name 100%é")
    df.selectExpr("nullif(string(id), '1') AS id", "x").repartition(40).write.parquet(
        path
    )
    return spark.read.parquet(path)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    key_hash = xxhash64("id")
    num_blocks = 20_000 // bloom.KEYS_PER_BLOCK
    bloom_filter = bloom.BloomFilter.of(spark.range(20_000), key_hash, num_blocks)
    absent_df, candidates_df = bloom_filter.split(spark.range(220_000), key_hash)
    assert (
        bloom_filter.blocks.count() <= num_blocks
        and "hashpartitioning" not in get_query_plan(candidates_df)
    )
    assert (
        absent_df.where("id < 20000").isEmpty()
        and absent_df.count() + candidates_df.count() == 220_000
    )
    assert candidates_df.count() - 20_000 < 200_000 * 0.002


@pytest.mark.parametrize(
    "limit, fewest_parts",
    [(BROADCAST_BYTES_THRESHOLD.default, 1), (20 * bloom.BLOCK_BYTES, 4)],
)
def test_large_table_shuffles_full_rows_only_for_duplicate_candidates(
    spark, repeats, monkeypatch, limit, fewest_parts
):
    block_counts = []
    build_filter = bloom.BloomFilter.of
    monkeypatch.setattr(
        bloom.BloomFilter,
        "of",
        lambda *args: block_counts.append(args[-1]) or build_filter(*args),
    )
    with settings(
        spark,
        {PROBE_ROWS_THRESHOLD.key: "0", BROADCAST_BYTES_THRESHOLD.key: str(limit)},
    ):
        splits = split_by_bloom_filters(repeats, "id")
        deduplicated_df = distinct_rows(repeats, "id")
        assert values(spark.range(1).select(count_duplicate_rows(repeats, "id"))) == [
            (21_000,)
        ]
    assert_same_rows(deduplicated_df, repeats.distinct())
    assert (
        fewest_parts <= len(splits) < 2 * fewest_parts
        and max(block_counts) * bloom.BLOCK_BYTES <= limit
    )
    assert 22_401 <= sum(split.suspect.count() for split in splits) < 22_401 + 300
    # The splits read disjoint sets of files, so together they scan the table once.
    assert (
        sum(sum_scan_metric(split.single, "numOutputRows") for split in splits)
        == repeats.count()
    )


@pytest.mark.parametrize("derive", ["select", "join", "union", "local"])
def test_split_bloom_filters_support_derived_dataframes(spark, repeats, derive):
    subset_df = repeats.where("length(id) < 5")
    derived_df = {
        "select": lambda: subset_df.selectExpr("x + 1 AS y", "id"),
        "join": lambda: subset_df.join(spark.range(2).selectExpr("int(id) AS x"), "x"),
        "union": lambda: subset_df.union(subset_df.where("id < '11'")),
        "local": lambda: frame(spark, values(subset_df), "id string, x int"),
    }[derive]()
    with settings(spark, {BROADCAST_BYTES_THRESHOLD.key: str(5 * bloom.BLOCK_BYTES)}):
        assert len(split_by_bloom_filters(derived_df, "id")) > 1
        assert_same_rows(
            distinct_rows(derived_df, "id", reused=True), derived_df.distinct()
        )


@pytest.mark.parametrize("per_merge", [256, 3])
@pytest.mark.parametrize("most, min_rows", [(40, 0), (200, 1500), (40, 6000), (2, 0)])
def test_heavy_hitters_match_exact_counts(
    spark, monkeypatch, most, min_rows, per_merge
):
    monkeypatch.setattr(
        "rxtally.operators.heavy_hitters._SKETCHES_PER_MERGE", per_merge
    )
    # Mix a long-tailed distribution, values that are frequent in only one partition, and many unique values.
    long_tail_expr = "bigint(pow(3000, pmod(hash(id), 10000) / 10000))"
    df = spark.range(200_000, numPartitions=16).selectExpr(
        f"CASE WHEN id < 7000 THEN -1 WHEN id < 12000 THEN NULL WHEN id % 3 = 0 THEN id ELSE {long_tail_expr} END AS k"
    )
    counts = Counter(dict(values(df.dropna().groupBy("k").count())))
    threshold = max(min_rows, counts.total() / most)
    expected = [(value, n) for value, n in counts.items() if n > threshold]
    assert_same_rows(heavy_hitters(df, col("k"), most, min_rows).frame, expected)
    assert bool(expected) == (most > 2)


def test_heavy_hitters_shuffles_few_rows_per_task(spark):
    df = spark.range(300_000, numPartitions=8).selectExpr("if(id % 3 = 0, -1, id) AS k")
    with stages_of(spark) as stages:
        result = heavy_hitters(df, col("k"), 80)
    assert (
        values(result.frame) == [(-1, 100_000)]
        and 0 < count_shuffled_rows(spark, stages) < 100
    )
    assert heavy_hitters(df.limit(0), col("k"), 80).rows == 0
    assert heavy_hitters(df.where("k < -1"), col("k"), 80).rows == 0


def test_bitmap_distinct_counts_match_python_sets(spark):
    rng = random.Random(1)
    numbers = [
        None,
        0,
        -1,
        63,
        64,
        -64,
        -65,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(40) for _ in range(40)),
    ]
    days = [
        None,
        dt.date(1969, 12, 31),
        *(dt.date(2024, 1, 1) + dt.timedelta(day) for day in range(200)),
    ]
    rows = [
        (rng.choice(["a", "b", None]), rng.choice(numbers), rng.choice(days), None)
        for _ in range(600)
    ]
    rows.append(("only nulls", None, None, None))
    df = frame(spark, rows, "g string, n long, `the.day` date, nothing short")
    columns = ["n", "the.day", "nothing", "g"]

    def count_distinct(records):
        return [len({row[index] for row in records} - {None}) for index in (1, 2, 3, 0)]

    expected = [
        (key, *count_distinct([row for row in rows if row[0] == key]))
        for key in {row[0] for row in rows}
    ]
    assert_same_rows(count_distinct_by(df, ["g"], dict(zip("abcd", columns))), expected)
    assert_same_rows(
        describe_table(df).select("column_name", "distinct_values"),
        zip(columns, count_distinct(rows)),
    )
    assert values(count_distinct_by(df.limit(0), [], {"a": "n"})) == [(0,)]


def test_profiling_integers_and_dates_avoids_row_expansion(spark):
    df = spark.range(64_000, numPartitions=2).selectExpr(
        "id", "date_add(DATE '2021-01-01', int(id % 1826)) AS day"
    )
    assert build_sparse_bitmaps(
        df, [], "day"
    ).count() <= 30 and "Expand" not in get_query_plan(describe_table(df))
    with stages_of(spark) as stages:
        assert_same_rows(
            describe_table(df).select("distinct_values"), [(64_000,), (1826,)]
        )
    assert count_shuffled_rows(spark, stages) < 1100
