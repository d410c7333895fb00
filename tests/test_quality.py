"""Test data cleaning against hand-computed examples, and check the error bounds of the approximate profiles."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import xxhash64

from rxtally.quality import audits, consistency, estimates, profiling, queries
from rxtally.quality.cleaning import Cleaning, Repairs, clean_sales
from tests.helpers import assert_same_rows, run_duckdb, frame, sale, values

# Raw id, drug, units and price, then units, price and revenue after cleaning. A drug's first letter is its class.
WORKED_EXAMPLE_ROWS = [
    ("1", "A1", 10.0, 1.00, 10.0, 1.00, 10.00),
    ("2", "A1", 11.0, 1.25, 11.0, 1.25, 13.75),
    ("3", "A1", 9.0, None, 9.0, 1.12, 10.08),
    ("4", "A2", 12.0, 5.00, 12.0, 5.00, 60.00),
    ("5", "A2", None, 5.00, 10.0, 5.00, 50.00),
    ("6", "B1", 13.0, 2.00, 13.0, 2.00, 26.00),
    ("6", "B1", 13.0, 2.00, 13.0, 2.00, 26.00),
    ("7", "B1", 15.0, 2.00, 15.0, 2.00, 30.00),
    ("8", "B1", 8000.0, 2.00, 19.625, 2.00, 39.25),
    ("9", "B1", None, 2.00, 14.0, 2.00, 28.00),
    ("10", "B2", 14.0, 900.00, 14.0, 900.00, 12600.00),
]
ID_AND_MEASURE_COLUMNS = ("sale_id", "units_sold", "unit_price", "revenue")


@pytest.fixture(scope="module")
def worked(spark):
    rows = [
        sale(
            sale_id,
            drug_name=drug,
            drug_class=drug[0],
            units_sold=units,
            unit_price=price,
        )
        for sale_id, drug, units, price, *_ in WORKED_EXAMPLE_ROWS
    ]
    return Cleaning.of(frame(spark, rows))


def test_cleaning_imputes_rounds_caps_outliers_and_recomputes_revenue(worked):
    assert worked.repairs.unit_fences == (4.625, 19.625)
    assert sorted(values(worked.clean, *ID_AND_MEASURE_COLUMNS)) == sorted(
        {(row[0], *row[4:]) for row in WORKED_EXAMPLE_ROWS}
    )


def test_audit_reports_metrics_before_and_after_cleaning(worked):
    audit_df = audits.cleaning_audit(
        worked.raw, worked.clean, worked.repairs.unit_fences
    )
    expected = [
        ("total_rows", 11, 10),
        ("missing_values", 3, 0),
        ("duplicate_rows", 1, 0),
        ("unit_outliers", 1, 0),
    ]
    assert_same_rows(audit_df, expected)
    assert values(
        audits.validate_clean(worked.raw, worked.clean), "rows_removed", "total_revenue"
    ) == [(1, 12867.08)]


def test_repairs_give_same_result_after_save_and_load(spark, worked, tmp_path):
    assert Repairs.load(spark, str(tmp_path)) is None
    worked.repairs.save(str(tmp_path))
    assert_same_rows(
        Repairs.load(spark, str(tmp_path)).apply(worked.distinct), worked.clean
    )


def test_values_without_group_median_are_unchanged(spark):
    rows = [
        sale("kept", drug_class=None, drug_name=None, units_sold=3.0, unit_price=2.0),
        sale(
            "no key", drug_class=None, drug_name=None, units_sold=None, unit_price=None
        ),
        sale("no median", units_sold=None),
    ]
    expected = [
        ("kept", 3.0, 2.0, 6.0),
        ("no key", None, None, None),
        ("no median", None, 10.0, None),
    ]
    assert_same_rows(
        clean_sales(frame(spark, rows)).select(*ID_AND_MEASURE_COLUMNS), expected
    )


def test_duplicates_created_by_imputation_are_kept(spark):
    cleaning = Cleaning.of(frame(spark, [sale(), sale(units_sold=None)]))
    assert_same_rows(cleaning.clean, [sale(), sale()])
    assert ("duplicate_rows", 0, 1) in values(
        audits.cleaning_audit(
            cleaning.raw, cleaning.clean, cleaning.repairs.unit_fences
        )
    )


def test_validation_reports_extreme_revenue_without_failing(spark):
    sales_df = frame(spark, [sale(revenue=1e30), sale(revenue=5.0)])
    assert audits.validate_clean(sales_df, sales_df).first().total_revenue == 1e30


def test_sale_id_conflicts_treats_null_and_non_null_as_different(spark):
    rows = [sale("1"), sale("1"), sale("1", region=None, revenue=5.0)]
    rows += [sale("2"), sale("2"), sale(None), sale(None, year=1)]
    assert values(consistency.sale_id_conflicts(frame(spark, rows))) == [
        ("1", 3, 2, "region,revenue")
    ]


def test_value_counts_are_sorted_by_column_and_frequency(spark):
    sales_df = frame(spark, [sale(region=region) for region in ("N", "S", "S", None)])
    counts_df = profiling.value_counts(sales_df, ["region", "channel"])
    assert values(counts_df) == [
        ("channel", "Pharmacy", 4, 100.0),
        ("region", "S", 2, 50.0),
        ("region", "N", 1, 25.0),
    ]


def test_validation_saves_remaining_null_counts(spark, odd_dir, warehouse):
    summary = queries.validate_clean(spark, odd_dir, warehouse).first()
    null_counts = dict(
        values(warehouse.table("remaining_nulls"), "column_name", "missing_count")
    )
    assert sum(null_counts.values()) == summary.missing_cells
    assert null_counts["units_sold"] == summary.missing_units > 0


def assert_within_rank_error(estimate, column, probability):
    tolerance = 0.001 * len(column) + 1
    assert column.min() <= estimate <= column.max()
    assert (column < estimate).sum() <= probability * len(column) + tolerance
    assert (column > estimate).sum() <= (1 - probability) * len(column) + tolerance


def test_approx_iqr_fences_are_within_rank_error_with_exact_outlier_counts(
    spark, data_dir
):
    sales_pdf = pd.read_parquet(f"{data_dir}/fact_sales.parquet")
    profiles = queries.approx_iqr_fences(spark, data_dir).collect()
    assert len(profiles) == 4
    for name, count, q1, q3, lower, upper, outlier_count in profiles:
        column = sales_pdf[name].dropna()
        assert_within_rank_error(q1, column, 0.25)
        assert_within_rank_error(q3, column, 0.75)
        assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        assert (count, outlier_count) == (
            len(column),
            (~column.between(lower, upper)).sum(),
        )


def test_approx_medians_are_within_rank_error_for_every_group(spark, data_dir):
    sales_pdf = pd.read_parquet(f"{data_dir}/fact_sales.parquet")
    actual = {
        row[:2]: row[2:]
        for row in values(queries.approx_group_medians(spark, data_dir))
    }
    for value_col, group_col in (
        ("units_sold", "drug_class"),
        ("unit_price", "drug_name"),
    ):
        for group, column in sales_pdf.groupby(group_col)[value_col]:
            count, median = actual.pop((value_col, group))
            assert count == column.count()
            if count:
                assert_within_rank_error(median, column.dropna(), 0.5)
            else:
                assert median is None
    assert not actual


def test_approx_active_reps_is_within_tolerance_at_every_rollup_level(spark, data_dir):
    sql = """SELECT drug_name, year, quarter, count(*), count(DISTINCT rep_name) FROM fact_sales
        WHERE drug_name IS NOT NULL GROUP BY drug_name, ROLLUP (year, quarter)"""
    exact = {row[:4]: row[4] for row in run_duckdb(data_dir, sql)[1]}
    estimated = {
        row[:4]: row[4] for row in values(queries.approx_active_reps(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= 0.05 * count + 2 * bool(count)
        for key, count in exact.items()
    )


def test_approx_active_reps_is_accurate_at_high_cardinality_and_ignores_order_and_duplicates(
    spark,
):
    sales_df = spark.range(60_000).selectExpr(
        "string(id % 3) AS drug_name",
        "2024 AS year",
        "'Q1' AS quarter",
        "string(id) AS rep_name",
    )
    columns = ("drug_name", "year", "quarter", "active_reps")
    baseline = values(estimates.approx_active_reps(sales_df.coalesce(1)), *columns)
    assert np.allclose([row[-1] for row in baseline], 20_000, rtol=0.03)
    duplicated_df = (
        sales_df.union(sales_df)
        .repartition(1)
        .sortWithinPartitions(xxhash64("rep_name"))
    )
    assert_same_rows(
        estimates.approx_active_reps(duplicated_df).select(*columns), baseline
    )


def test_two_level_sketch_merge_preserves_error_bounds(spark, monkeypatch):
    monkeypatch.setattr(estimates, "SKETCHES_PER_MERGE", 3)
    df = spark.range(300_000, numPartitions=20).selectExpr(
        "'A' AS g", "pow(id % 99991, 2) + id DIV 1000 AS x"
    )
    column = df.toPandas().x
    profile = estimates.approx_iqr_fences(df, ["x"]).first()
    assert_within_rank_error(profile.q1, column, 0.25)
    assert_within_rank_error(profile.q3, column, 0.75)
    median = estimates.approx_group_medians(df, {"x": "g"}).first()
    assert median.value_count == 300_000
    assert_within_rank_error(median.median_value, column, 0.5)
