"""Test that jobs limit their table scans and that steps sharing a scan match their standalone results."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from rxtally.errors import MissingInputError
from rxtally.plans import analysis, duckdb_sql, loading, phases, queries
from rxtally.quality import profiling
from rxtally.reports import drugs, periods, regions, reps
from rxtally.schema import SALES_SCHEMA
from tests import odd_dataset
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    count_scanned_rows,
    count_shuffled_rows,
    sale,
    stages_of,
    values,
)

ROW_COUNT = 10_000
BULK_SALES = [
    sale(f"S{i}", units_sold=float(i % 7), rep_name=f"r{i % 3}")
    for i in range(ROW_COUNT)
]
NULL_CATEGORIES = dict.fromkeys(
    ["drug_name", "drug_class", "region", "channel", "rep_name", "manager"]
)
NULL_MEASURES = dict.fromkeys(["units_sold", "unit_price", "revenue", "target_revenue"])
EDGE_CASE_SALES = {
    "empty": [],
    "only nulls": [sale(None, **NULL_CATEGORIES, **NULL_MEASURES)] * 2,
    "repeats": [
        *[sale("copied")] * 3,
        *[sale(None)] * 2,
        sale(None, "2023-12-31", region=None, rep_name=""),
        sale("reused", rep_name="r2"),
        sale(
            "reused",
            "2024-04-01",
            rep_name="r2",
            manager="m2",
            region="S",
            units_sold=90.0,
        ),
        sale("equal once filled"),
        sale("equal once filled", units_sold=None),
        sale("", **NULL_CATEGORIES, **NULL_MEASURES),
    ],
}


def test_quality_report_shares_scans_and_shuffles_ids_once_per_table(
    spark, tmp_path, warehouse
):
    phases.run_phases(
        warehouse,
        odd_dataset.write(tmp_path, {"fact_sales": BULK_SALES}),
        ["load", "clean"],
    )
    with stages_of(spark) as stages:
        phases.refresh_quality_report(warehouse)
    assert count_scanned_rows(spark, stages) // ROW_COUNT <= 14
    assert count_shuffled_rows(spark, stages) // ROW_COUNT <= 2


@pytest.mark.parametrize("case", EDGE_CASE_SALES)
def test_quality_report_counts_null_and_duplicate_ids(spark, tmp_path, case):
    input_dir = odd_dataset.write(tmp_path, {"fact_sales": EDGE_CASE_SALES[case]})
    assert_matches_sql(
        queries.run_quality_report(spark, input_dir),
        input_dir,
        duckdb_sql.RUN_QUALITY_REPORT,
    )


def test_quality_report_matches_sql_on_large_data_paths(spark, tmp_path, at_scale):
    input_dir = odd_dataset.write(tmp_path, {"fact_sales": EDGE_CASE_SALES["repeats"]})
    assert_matches_sql(
        queries.run_quality_report(spark, input_dir),
        input_dir,
        duckdb_sql.RUN_QUALITY_REPORT,
    )


def test_iqr_profile_includes_all_null_column(spark):
    df = frame(
        spark, [(None, value) for value in (1, 2, 3, 4, 50)], "blank double, whole int"
    )
    expected = [
        ("blank", None, None, None, None, None, 0),
        ("whole", 2.0, 4.0, 2.0, -1.0, 7.0, 1),
    ]
    assert_same_rows(profiling.iqr_profile(df, ["blank", "whole"]), expected)


def test_running_all_phases_avoids_redundant_scans(spark, tmp_path, warehouse):
    with stages_of(spark) as stages:
        phases.run_phases(
            warehouse, odd_dataset.write(tmp_path, {"fact_sales": BULK_SALES})
        )
    assert count_scanned_rows(spark, stages) // ROW_COUNT <= 20


def test_phase_raises_when_input_files_were_deleted_after_earlier_run(
    spark, tmp_path, warehouse
):
    input_dir = odd_dataset.write(tmp_path, {"fact_sales": [sale()]})
    phases.run_phases(warehouse, input_dir, ["load"])
    for uri in warehouse.table(loading.RAW_TABLE).inputFiles():
        Path(urlparse(uri).path).unlink()
    with pytest.raises(MissingInputError, match="clean"):
        phases.run_phases(warehouse, input_dir, ["clean"])


@pytest.mark.parametrize("case", EDGE_CASE_SALES)
def test_reports_from_subtotals_preserve_null_keys_and_duplicate_ids(
    spark, warehouse, case
):
    sales_df = frame(spark, EDGE_CASE_SALES[case])
    warehouse.save(loading.CLEAN_TABLE, sales_df)
    sql_reports = analysis.build_sql_reports(warehouse)
    views_df = spark.sql("SHOW VIEWS LIKE 'sales_*'")
    builders = (
        regions.region_sales,
        drugs.top_drugs,
        periods.monthly_growth,
        reps.rep_performance,
    )
    for name, build_report in zip(
        analysis.REPORTS, (*builders, periods.quarterly_summary), strict=True
    ):
        expected_df = build_report(sales_df)
        assert sql_reports[name].dtypes == expected_df.dtypes
        assert values(sql_reports[name]) == values(expected_df)
    assert views_df.isEmpty()


def test_consolidate_sales_shares_scan_across_reports(spark, tmp_path, warehouse):
    with stages_of(spark) as stages:
        queries.consolidate_sales(
            spark, odd_dataset.write(tmp_path, {"fact_sales": BULK_SALES}), warehouse
        )
    assert count_scanned_rows(spark, stages) // ROW_COUNT <= 11


def test_consolidate_sales_saves_reports_matching_clean_table_for_edge_cases(
    spark, odd_dir, warehouse
):
    queries.consolidate_sales(spark, odd_dir, warehouse)
    for name in analysis.REPORTS:
        assert_same_rows(
            warehouse.table(name), analysis.build_sql_report(warehouse, name)
        )
