"""Test jobs end to end: output tables, input validation, crash recovery and reruns."""

import gzip
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from rxtally.errors import MissingInputError, VerificationError
from rxtally.plans import (
    analysis,
    appending,
    duckdb_sql,
    loading,
    phases,
    queries,
    star_schema,
)
from rxtally.schema import SALES_SCHEMA
from rxtally.sources.datasets import read_sales
from rxtally.sources.warehouse import Warehouse
from tests import odd_dataset
from tests.helpers import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    frame,
    get_query_plan,
    sale,
    values,
)


@pytest.fixture
def saved(monkeypatch):
    """Record the names of saved tables, and simulate a crash after writing the table named by `saved.stop_at`."""

    class SavedTables(list):
        stop_at = None

    saved_tables = SavedTables()
    original_save = Warehouse.save

    def record_save(self, name, *args, **kwargs):
        result = original_save(self, name, *args, **kwargs)
        saved_tables.append(name)
        if name == saved_tables.stop_at:
            raise SimulatedCrash
        return result

    monkeypatch.setattr(Warehouse, "save", record_save)
    return saved_tables


def get_table_files(df):
    paths = [Path(urlparse(uri).path) for uri in sorted(df.inputFiles())]
    assert paths
    return paths


def test_layout_prunes_year_partitions_and_clusters_by_requested_column(
    spark, medium_dir, warehouse
):
    queries.layout_table(spark, medium_dir, warehouse, favour=["rep_name"])
    predicate = "year = 2023 AND rep_name LIKE 'B%'"
    filtered_df = warehouse.table(loading.RAW_TABLE).where(predicate)
    assert "PartitionFilters: [isnotnull(year" in get_query_plan(filtered_df)
    assert_same_rows(filtered_df, read_sales(spark, medium_dir).where(predicate))
    for path in get_table_files(warehouse.table(loading.RAW_TABLE)):
        rep_names = (
            pq.ParquetFile(path).read(["rep_name"])["rep_name"].drop_null().to_pylist()
        )
        assert rep_names == sorted(rep_names)


def test_reports_raise_when_clean_table_is_missing(spark, warehouse):
    with pytest.raises(MissingInputError, match="no namespace"):
        analysis.run_sql_reports(warehouse)
    warehouse.create(loading.RAW_TABLE, SALES_SCHEMA)
    with pytest.raises(MissingInputError, match=loading.CLEAN_TABLE):
        analysis.run_sql_reports(warehouse)


def test_interrupted_run_resumes_in_new_catalog_and_skips_completed_work(
    spark, small_dir, warehouse, saved
):
    for saved.stop_at in ("clean_sales", "top_drugs"):
        with pytest.raises(SimulatedCrash):
            phases.run_phases(warehouse, small_dir)
    saved.stop_at = None
    new_warehouse = Warehouse(spark, warehouse.root, f"{warehouse.namespace}_restarted")
    assert_matches_sql(
        queries.run_all_phases(spark, small_dir, new_warehouse),
        small_dir,
        duckdb_sql.RUN_ALL_PHASES,
    )
    assert len(set(saved)) == 13
    assert {name for name in saved if saved.count(name) > 1} == {
        "clean_sales",
        "top_drugs",
    }

    saved.clear()
    get_table_files(new_warehouse.table("class_share"))[-1].unlink()
    phases.run_phases(new_warehouse, small_dir)
    assert saved == ["class_share"]


def test_completed_phases_rerun_when_input_changes(spark, tmp_path, warehouse):
    for rows in ([sale("1")], [sale("1"), sale("2")]):
        phases.run_phases(
            warehouse,
            odd_dataset.write(tmp_path, {"fact_sales": rows}),
            ["load", "clean"],
        )
        assert_same_rows(warehouse.table(loading.CLEAN_TABLE), rows)


def test_source_directory_is_reloaded_only_after_append(
    spark, tmp_path, warehouse, saved
):
    for expected_loads in (1, 2):
        frame(spark, [sale()]).write.mode("append").parquet(
            str(tmp_path / "fact_sales.parquet")
        )
        for _ in range(2):
            phases.run_phases(warehouse, str(tmp_path), ["load"])
        assert (
            len(saved) == warehouse.table(loading.RAW_TABLE).count() == expected_loads
        )


@pytest.mark.parametrize("phase", phases.PHASES)
def test_phase_raises_when_input_is_missing(warehouse, tmp_path, phase):
    with pytest.raises(MissingInputError, match=phase):
        phases.run_phases(warehouse, str(tmp_path), [phase])


def test_star_schema_check_detects_missing_and_duplicate_keys(spark, warehouse):
    star_schema.build_star_schema(
        warehouse, frame(spark, [sale(rep_name="r1"), sale(rep_name=None)])
    )
    assert len(warehouse.table(star_schema.FACT_TABLE).columns) == 12
    for keys, expected_error in (
        ([1], "2 finds 0 rows"),
        ([1, 2, 2], "2 finds 2 rows"),
    ):
        warehouse.save("dim_rep", frame(spark, zip(keys), "rep_key long"))
        with pytest.raises(VerificationError, match=expected_error):
            star_schema.check_keys(warehouse, "dim_rep", "rep_key")


def test_incremental_load_skips_already_loaded_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    rejects_dir = str(tmp_path / "rejects")
    landing_dir.mkdir()
    line = odd_dataset.to_csv_line(sale("new").values())
    (landing_dir / "first.csv.gz").write_bytes(gzip.compress(line.encode()))
    table = appending.get_or_create_sourced_sales_table(
        spark, str(tmp_path / "table"), frame(spark, [])
    )
    assert appending.append_deliveries(table, str(landing_dir), rejects_dir) == 1
    # Corrupted on purpose: opening the file now would fail the job.
    (landing_dir / "first.csv.gz").write_bytes(b"not gzip")
    (landing_dir / "second [2] 100%.csv").write_text(line)
    assert appending.append_deliveries(table, str(landing_dir), rejects_dir) == 2
    assert_same_rows(
        appending.get_loaded_files(table), [("first.csv.gz",), ("second [2] 100%.csv",)]
    )
