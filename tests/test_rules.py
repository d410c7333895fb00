"""Test the distributions, sample sizes and reproducibility of the randomized planning rules."""

import math
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from rxtally.rules import assignment, defects, queries, tiers, volumes
from rxtally.schema import ROSTER_SCHEMA, SALES_SCHEMA
from rxtally.sources.datasets import read_table
from rxtally.sources.master_data import MasterData
from tests.helpers import assert_same_rows, frame, values


def test_only_rep_in_region_gets_top_tier_and_positions_may_have_gaps(spark):
    roster_df = frame(
        spark,
        [("c", "N", 40), ("a", "N", 3), ("b", "N", 7), ("d", "S", 9)],
        ROSTER_SCHEMA,
    )
    assert dict(values(tiers.assign_tiers(roster_df), "rep_name", "tier")) == {
        "a": 1.5,
        "b": 1.0,
        "c": 0.7,
        "d": 1.5,
    }


def test_strict_enrichment_fails_only_on_an_unknown_key(spark, small_dir):
    orders_df = read_table(spark, small_dir, "base_volumes")
    master = MasterData.read(spark, small_dir)
    matched_df = volumes.enrich_volumes(orders_df, master).where("missing_lookups = ''")
    valid_df = frame(spark, values(matched_df, *orders_df.columns), orders_df.schema)
    assert (
        volumes.enrich_volumes(valid_df, master, strict=True).count()
        == valid_df.count()
        > 0
    )
    with pytest.raises(PySparkException, match='unknown key {"rep_name":"nobody"}'):
        volumes.enrich_volumes(
            valid_df.withColumn("rep_name", lit("nobody")), master, strict=True
        ).count()


def test_channels_split_40_to_60_overall_and_within_groups(spark, medium_dir):
    assigned_df = queries.assign_channels(spark, medium_dir)
    assert set(values(assigned_df, "channel")) == {("Hospital",), ("Pharmacy",)}
    groups = assigned_df.groupingSets(
        [[], ["region"], ["drug_name"]], "region", "drug_name"
    )
    for *_, row_count, hospital_count in values(
        groups.agg(F.count("*"), count_if(col("channel") == "Hospital"))
    ):
        assert row_count < 100 or abs(
            hospital_count - 0.4 * row_count
        ) <= 2.7 * math.sqrt(row_count)


def test_channel_assignment_is_independent_of_other_orders(spark):
    def get_assignments(orders_df):
        return set(values(assignment.assign_channels(orders_df.toDF("volume_id"))))

    assert get_assignments(spark.range(500, 0, -3, 1)) <= get_assignments(
        spark.range(1000).repartition(16)
    )


def test_weighted_assignment_uses_per_group_weights(spark):
    orders_df = spark.range(12_000).selectExpr(
        "id AS volume_id", "array('N', 'S', 'unknown')[id % 3] AS region"
    )
    weights = [("N", "a", 1.0), ("N", "b", 3.0), ("S", "a", 0.0), ("S", "c", 0.1)]
    weights_df = frame(spark, weights, "region string, channel string, weight double")
    counts = Counter(
        values(
            assignment.assign_weighted(orders_df, weights_df, ["region"], "channel"),
            "region",
            "channel",
        )
    )
    assert counts == pytest.approx(
        {("N", "a"): 1000, ("N", "b"): 3000, ("S", "c"): 4000, ("unknown", None): 4000},
        0.1,
    )


def test_assign_reps_uses_order_region_and_preserves_existing_reps(spark, data_dir):
    roster = set(values(read_table(spark, data_dir, "roster"), "region", "rep_name"))
    orders_df = read_table(spark, data_dir, "base_volumes")
    original_by_id = {
        row[0]: row[1:] for row in values(orders_df, "volume_id", "region", "rep_name")
    }
    for volume_id, region, rep, is_new in values(queries.assign_reps(spark, data_dir)):
        old_region, old_rep = original_by_id.pop(volume_id)
        assert region == old_region
        assert is_new == (
            old_rep is None
            and any(region == roster_region for roster_region, _ in roster)
        )
        assert (region, rep) in roster if is_new else rep == old_rep
    assert not original_by_id


def test_rep_assignment_is_uniform_and_independent_of_other_regions(spark, at_scale):
    orders_df = spark.range(20_000).selectExpr(
        "id * 7 AS volume_id", "'N' AS region", "string(NULL) AS rep_name"
    )
    roster_rows = [(f"r{i}", "N", i * i) for i in range(50)]
    assigned = values(
        assignment.assign_reps(orders_df, frame(spark, roster_rows, ROSTER_SCHEMA))
    )
    orders_per_rep = Counter(rep for _, _, rep, _ in assigned)
    assert len(orders_per_rep) == 50
    assert all(abs(count - 400) <= 80 for count in orders_per_rep.values())
    extended_roster_df = frame(
        spark, [("other", "A", 1), *roster_rows[::-1]], ROSTER_SCHEMA
    )
    assert_same_rows(
        assignment.assign_reps(orders_df.repartition(5), extended_roster_df), assigned
    )


def test_samples_are_disjoint_and_spread_across_id_range(spark, data_dir):
    ids = sorted(
        {
            sale_id
            for (sale_id,) in values(
                read_table(spark, data_dir, "fact_sales"), "sale_id"
            )
        }
        - {None}
    )
    sample_by_id = dict(
        values(queries.sample_disjoint(spark, data_dir), "sale_id", "sample_no")
    )
    assert Counter(sample_by_id.values()) == {1: 20, 2: 15, 3: 5, 4: 10}
    assert sample_by_id.keys() <= set(ids)
    assert 10 <= len(sample_by_id.keys() & ids[: len(ids) // 2]) <= 40


def test_defects_have_exact_counts_and_leave_other_values_unchanged(spark, data_dir):
    orders = {
        row.volume_id: row.asDict()
        for row in read_table(spark, data_dir, "base_volumes").collect()
    }
    dirty_rows = queries.inject_defects(spark, data_dir).collect()
    counts = {
        defect: math.ceil(len(orders) * count / 5000)
        for defect, count in defects.DEFECT_COUNTS.items()
    }
    expected = counts | {
        "duplicate": 2 * counts["duplicate"],
        None: len(orders) - sum(counts.values()),
    }
    assert Counter(row.defect for row in dirty_rows) == expected
    assert {row.volume_id for row in dirty_rows} == orders.keys()
    for row in dirty_rows:
        overrides = {
            "null_units": {"base_units": None},
            "null_price": {"unit_price": None},
        }.get(row.defect, {})
        if row.defect == "outlier":
            assert row.base_units in range(6000, 9000)
            overrides = {"base_units": row.base_units}
        assert row.asDict() == orders[row.volume_id] | overrides | {
            "defect": row.defect
        }


def test_defects_are_evenly_distributed_and_independent_of_partitioning(
    spark, at_scale
):
    input_df = spark.range(100_000).selectExpr("id", "1.0D AS units", "2.0D AS price")

    def get_defective_rows(df):
        return values(
            defects.inject_defects(df, "id", "units", "price")
            .dropna(subset="defect")
            .distinct()
        )

    defective_rows = get_defective_rows(input_df.coalesce(1))
    assert len(defective_rows) == 1000
    assert abs(sum(row[0] < 50_000 for row in defective_rows) - 500) <= 2.7 * math.sqrt(
        1000
    )
    assert_same_rows(get_defective_rows(input_df.repartition(16)), defective_rows)


def test_defects_are_injected_in_order_until_rows_are_exhausted(spark):
    dirty_df = defects.inject_defects(
        spark.range(2).selectExpr("id", "1.0D AS u", "2.0D AS p"), "id", "u", "p"
    )
    assert sorted(values(dirty_df, "defect")) == [("null_price",), ("null_units",)]


def test_planned_sales_match_schema_and_stay_within_noise_bounds(spark, small_dir):
    planned_df = queries.plan_sales(spark, small_dir, noise_seed=42)
    assert planned_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in SALES_SCHEMA
    ]
    rows = (
        planned_df.join(queries.number_sales(spark, small_dir), "sale_id")
        .join(queries.apply_factors(spark, small_dir), "volume_id")
        .join(queries.assign_tiers(spark, small_dir).drop("region"), "rep_name", "left")
        .collect()
    )
    assert len(rows) == read_table(spark, small_dir, "base_volumes").count()
    rows_with_revenue = [row for row in rows if row.planned_revenue]
    assert (
        len({row.units_sold / row.planned_units for row in rows_with_revenue})
        > len(rows_with_revenue) / 2
    )
    for row in rows_with_revenue:
        assert (
            0.85 * row.planned_units - 1
            <= row.units_sold
            <= 1.15 * (row.planned_units + 1)
        )
        assert row.revenue == pytest.approx(row.units_sold * row.unit_price, abs=0.006)
        target_multiplier = {1.5: 0.95, 1.0: 1.05, 0.7: 1.15}[row.tier]
        assert 0.919 < row.target_revenue / (row.revenue * target_multiplier) < 1.081


def test_planned_sales_have_no_noise_by_default(spark, small_dir):
    with_rep_df = (
        read_table(spark, small_dir, "base_volumes")
        .where("rep_name IS NOT NULL")
        .select("volume_id")
    )
    orders_df = queries.apply_factors(spark, small_dir).join(with_rep_df, "volume_id")
    planned_df = queries.plan_sales(spark, small_dir).join(
        queries.number_sales(spark, small_dir), "sale_id"
    )
    rows = planned_df.join(orders_df, "volume_id").collect()
    assert rows and all(
        (row.units_sold, row.revenue) == (row.planned_units, row.planned_revenue)
        for row in rows
    )
