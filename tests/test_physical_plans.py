"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from rxtally.plans import analysis, charts, loading
from rxtally.quality import queries as quality
from rxtally.reports import dashboard, drugs, queries, regions, reps
from rxtally.rules import queries as rules
from rxtally.schema import SALES_SCHEMA
from rxtally.session import (
    GROUP_ROWS_THRESHOLD,
    PROBE_ROWS_THRESHOLD,
    TASK_ROWS_THRESHOLD,
)
from rxtally.sources.datasets import read_sales
from tests.helpers import get_query_plan, settings


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(df))
    return {
        field.partition(":")[0] for fields in schemas for field in fields.split(",")
    }


def test_report_scans_stored_table_once_with_column_pruning(spark, small_dir):
    report_df = regions.region_sales(read_sales(spark, small_dir))
    assert get_query_plan(report_df).count("ReadSchema") == 1
    assert get_scanned_columns(report_df) == {
        "sale_id",
        "region",
        "units_sold",
        "revenue",
    }


def test_clean_sales_avoids_shuffle_and_allows_column_pruning(spark, small_dir):
    assert "hashpartitioning" not in get_query_plan(
        quality.clean_sales(spark, small_dir)
    )
    required_columns = {
        "sale_id",
        "drug_name",
        "drug_class",
        "units_sold",
        "unit_price",
    }
    assert (
        get_scanned_columns(queries.class_share(spark, small_dir)) == required_columns
    )


def test_report_does_not_depend_on_persisted_rdds(spark, small_dir):
    report_df = queries.rep_performance(spark, small_dir)
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    assert report_df.count() > 0


def test_rank_limit_is_applied_before_shuffle(spark, small_dir):
    assert re.search(
        r"dense_rank.*, 3, Partial",
        get_query_plan(drugs.top_drugs(read_sales(spark, small_dir))),
    )


def test_dashboard_does_not_shuffle_replicated_rep_rows(spark, small_dir):
    shuffles = re.findall(
        r"hashpartitioning\(.*",
        get_query_plan(dashboard.dashboard_cube(read_sales(spark, small_dir))),
    )
    assert not any("rep_name" in keys and "subset" in keys for keys in shuffles)


def test_dashboard_partition_count_scales_with_rep_count(spark):
    sales_df = (
        spark.range(5000)
        .selectExpr("string(id) AS rep_name", "2024 AS year")
        .to(SALES_SCHEMA)
    )
    with settings(spark, {TASK_ROWS_THRESHOLD.key: "1000"}):
        cube_df = dashboard.dashboard_cube(sales_df)
    (num_partitions,) = re.findall(
        r"hashpartitioning\(rep_name#\d+, (\d+)\)", get_query_plan(cube_df)
    )
    assert int(num_partitions) >= 5000 * 8 / 1000
    assert [row.active_reps for row in cube_df.collect()] == [5000] * 8


def test_rep_ranking_windows_are_partitioned_by_block(spark, small_dir, monkeypatch):
    sales_df, plans = read_sales(spark, small_dir), []
    original_checkpoint = type(sales_df).checkpoint

    def record_checkpoint(df):
        plans.append(get_query_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(sales_df), "checkpoint", record_checkpoint)
    plans.append(get_query_plan(reps.rep_performance(sales_df)))
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", "".join(plans)
    )
    assert windows and all("_block" in window for window in windows)


@pytest.mark.parametrize(
    "query", [quality.clean_sales, queries.running_drug_revenue, rules.apply_factors]
)
def test_no_broadcast_above_threshold_without_hot_keys(
    spark, small_dir, at_scale, query
):
    with settings(spark, {GROUP_ROWS_THRESHOLD.key: str(GROUP_ROWS_THRESHOLD.default)}):
        assert "Broadcast" not in get_query_plan(query(spark, small_dir))


def test_five_of_the_six_charts_share_one_scan(spark, small_dir):
    tables = charts.build_chart_tables(read_sales(spark, small_dir))
    assert [
        name for name, df in tables.items() if "ReadSchema" in get_query_plan(df)
    ] == ["rep_achievement"]


def test_sql_rep_report_scans_sales_once(spark, small_dir, warehouse):
    warehouse.save(loading.CLEAN_TABLE, read_sales(spark, small_dir))
    report_df = analysis.build_sql_report(warehouse, "rep_performance")
    report_df.collect()
    final_plan = get_query_plan(report_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


def test_scratch_copy_of_large_table_has_only_required_columns(spark, small_dir):
    with settings(spark, {PROBE_ROWS_THRESHOLD.key: "0"}):
        scratch_files = queries.region_sales(spark, small_dir).inputFiles()
    required_columns = {
        "sale_id",
        "region",
        "drug_name",
        "drug_class",
        "units_sold",
        "unit_price",
    }
    assert set(spark.read.parquet(*scratch_files).columns) == required_columns
