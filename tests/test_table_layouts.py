"""Tests for table appends and for data skipping in partitioned, bucketed and clustered tables."""

import datetime as dt
import re
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod
from pyspark.sql.types import StructType

from rxtally.errors import InvalidQueryError
from rxtally.operators.z_order import z_order_key
from rxtally.plans import loading
from rxtally.plans.history import HISTORY_TABLE, SaleHistory
from rxtally.plans.lookups import LOOKUP_COLUMNS, run_lookups
from rxtally.schema import FEED_SCHEMA, SALES_SCHEMA
from rxtally.session import FILTER_KEYS_THRESHOLD, TASK_ROWS_THRESHOLD
from rxtally.sources import files
from rxtally.sources import warehouse as warehouse_module
from rxtally.sources.catalog import Buckets, CatalogEntry
from rxtally.sources.datasets import read_sales
from rxtally.sources.warehouse import Warehouse
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    frame,
    message,
    get_query_plan,
    sale,
    sum_scan_metric,
    settings,
    values,
)

KEY_VALUE_SCHEMA = StructType().add("k", "string").add("x", "integer")
LOOKUPS_SCHEMA = "lookup_column string, value string"


def get_input_paths(df):
    return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}


def corrupt_files(paths):
    """Overwrite files with invalid bytes so that reading them fails. Return a function that restores them."""
    contents = {path: path.read_bytes() for path in paths}
    for path, content in contents.items():
        path.write_bytes(b"?" * len(content))
    return lambda: [path.write_bytes(content) for path, content in contents.items()]


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root, f"{warehouse.namespace}_later")


def test_insert_preserves_layout_without_reading_existing_files(spark, warehouse):
    keys = ["a", None, "b/c=d 100%", "it's ${x}", "é"]
    batches = [
        [(key, (7 * n + batch_id) % 50) for n in range(50) for key in keys[batch_id:]]
        for batch_id in range(4)
    ]
    warehouse.create("t", KEY_VALUE_SCHEMA, partition_by=["k"], sort_by=["x"])
    for batch_id, rows in enumerate([*batches, []]):
        existing_paths = get_input_paths(warehouse.table("t"))
        restore = corrupt_files(existing_paths)
        assert warehouse.insert("t", frame(spark, rows, KEY_VALUE_SCHEMA)) == sum(
            map(len, batches[: batch_id + 1])
        )
        restore()
        assert existing_paths <= get_input_paths(warehouse.table("t"))
    for path in get_input_paths(warehouse.table("t")):
        file_values = pq.ParquetFile(path).read()["x"].to_pylist()
        assert file_values == sorted(file_values)
    for reader in (warehouse, reopen_warehouse(warehouse)):
        assert_same_rows(reader.table("t"), [row for rows in batches for row in rows])
        assert spark.table(
            reader.qualified("t")
        ).schema == KEY_VALUE_SCHEMA and reader.list_tables() == ["t"]
        assert (
            sum_scan_metric(reader.table("t").where("k = 'a'"), "numOutputRows") == 50
        )
    warehouse.save("t", frame(spark, [("z", 1)], KEY_VALUE_SCHEMA))
    assert values(warehouse.table("t")) == [("z", 1)]


@pytest.mark.parametrize(
    "owner, step",
    [
        (warehouse_module, "_check_count"),
        (CatalogEntry, "add_loads"),
        (files, "write_text"),
    ],
)
def test_insert_is_atomic_and_retryable_after_crash_at_any_step(
    spark, warehouse, monkeypatch, owner, step
):
    def simulate_crash(*_):
        raise SimulatedCrash

    warehouse.save("t", spark.range(1))
    for row_count in (1, 2):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(owner, step, simulate_crash)
            warehouse.insert("t", spark.range(row_count, row_count + 1))
        assert (
            owner is CatalogEntry
            or spark.table(warehouse.qualified("t")).count() == row_count
        )
        for reader in (warehouse, reopen_warehouse(warehouse)):
            assert_same_rows(reader.table("t"), spark.range(row_count))
        assert (
            warehouse.insert("t", spark.range(row_count, row_count + 1))
            == row_count + 1
        )
    assert_same_rows(warehouse.table("t"), spark.range(3))


def test_labelled_inserts_are_idempotent_and_visible_across_sessions(spark, warehouse):
    warehouse.save("t", spark.range(1))
    reopened = reopen_warehouse(warehouse)
    inserts = [
        (warehouse, "a"),
        (reopened, "a"),
        (reopened, "b"),
        (warehouse, "c"),
        (warehouse, "b"),
        (reopened, None),
    ]
    assert [writer.insert("t", spark.range(1), label) for writer, label in inserts] == [
        2,
        2,
        3,
        4,
        4,
        5,
    ]
    assert warehouse.table("t").count() == 5


def test_fetch_prunes_buckets_for_few_keys_and_uses_bucketed_join_for_many(
    spark, warehouse, at_scale
):
    df = spark.range(6000).selectExpr(
        "nullif(string(id % 2000), '0') AS k", "int(id) AS x"
    )
    warehouse.save("t", df.where("x < 4000"), buckets=Buckets("k", 32))
    warehouse.insert("t", df.where("x >= 4000"))
    reader = reopen_warehouse(warehouse)
    keys_df = frame(spark, zip(["17", "1234", "17", None]), "k string")
    assert len(get_input_paths(reader.table("t"))) == 64
    joined_df = reader.fetch("t", keys_df)
    assert (
        "Bucketed: true" in get_query_plan(joined_df)
        and len(re.findall(r"\d+\) Exchange", get_query_plan(joined_df))) == 1
    )
    with settings(spark, {"spark.rxtally.broadcastBytes": "1000"}):
        filtered_df = reader.fetch("t", keys_df)
    assert sum_scan_metric(filtered_df, "numOutputRows") < 500
    for result_df in (joined_df, filtered_df):
        assert_same_rows(result_df, df.where("k IN ('17', '1234')"))


def test_hot_key_bucket_is_written_by_multiple_tasks(spark, warehouse):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS k", "hash(id) AS x"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        warehouse.save("t", df, buckets=Buckets("k", 16))
    assert (
        max(
            pq.ParquetFile(path).metadata.num_rows
            for path in get_input_paths(warehouse.table("t"))
        )
        < 10_000
    )


def test_small_history_update_prunes_buckets_and_appends_only_changes(spark, warehouse):
    history = SaleHistory(
        warehouse, frame(spark, [sale(f"S{index}") for index in range(400)])
    )
    keys_df = frame(spark, [("S7",)], "sale_id string")
    bucket = keys_df.select(pmod(F.hash("sale_id"), lit(16))).first()[0]
    other_paths = [
        path
        for path in get_input_paths(warehouse.table(HISTORY_TABLE))
        if f"_{bucket:05d}." not in path.name
    ]
    assert len(other_paths) == 15
    restore = corrupt_files(other_paths)
    row_counts = []
    for day in (1, 2, 3, 3):
        history.update(
            frame(spark, [message(day, f"2026-01-0{day}", "S7")], FEED_SCHEMA)
        )
        row_counts.append(warehouse.receipt(HISTORY_TABLE).rows)
    expected = [
        (index or None, dt.datetime(2026, 1, index + 1)) for index in range(3)
    ] + [(3, None)]
    assert_same_rows(
        history.versions_of(keys_df).select("message_id", "valid_to"), expected
    )
    assert row_counts == [402, 404, 406, 406]
    restore()
    versions = values(history.read())
    history.compact()
    assert_same_rows(history.read(), versions)
    assert len(versions) == warehouse.receipt(HISTORY_TABLE).rows == 403


def test_z_order_key_interleaves_bits_of_quantile_bins(spark):
    grid_df = spark.range(16).selectExpr(
        "id % 4 AS x", "concat('it\\'s $', '{x}', id DIV 4) AS `y.z`"
    )
    z_values = values(
        grid_df.select(expr(z_order_key(grid_df, ["x", "y.z"], 16, bits=2)))
    )
    assert [z_value for (z_value,) in z_values] == [
        0,
        1,
        4,
        5,
        2,
        3,
        6,
        7,
        8,
        9,
        12,
        13,
        10,
        11,
        14,
        15,
    ]


def test_lookup_by_drug_or_rep_alone_skips_most_row_groups(spark, warehouse):
    column_exprs = (
        "2023 + int(id % 2) AS year",
        "concat('drug ', pmod(hash(id, 1), 200)) AS drug_name",
        "concat('rep ', pmod(hash(id, 2), 300)) AS rep_name",
        "string(pmod(hash(id, 3), 10)) AS region",
    )
    sales_df = spark.range(300_000).selectExpr(*column_exprs).to(SALES_SCHEMA)
    loading.write_clustered_sales(warehouse, loading.RAW_TABLE, sales_df)
    footers = [
        pq.ParquetFile(path).metadata
        for path in get_input_paths(warehouse.table(loading.RAW_TABLE))
    ]
    for column, value in (("drug_name", "drug 77"), ("rep_name", "rep 201")):
        ranges = [
            footer.row_group(group).column(footer.schema.names.index(column)).statistics
            for footer in footers
            for group in range(footer.num_row_groups)
        ]
        assert (
            len(ranges) > 100
            and sum(stats.min <= value <= stats.max for stats in ranges)
            < len(ranges) / 4
        )
        result_df = run_lookups(
            reopen_warehouse(warehouse), frame(spark, [(column, value)], LOOKUPS_SCHEMA)
        )
        assert sum_scan_metric(result_df, "numOutputRows") < 300_000 / 5
        assert_same_rows(
            result_df.drop("lookup_column"), sales_df.where(col(column) == value)
        )
    assert (
        sum_scan_metric(
            warehouse.table(loading.RAW_TABLE).where("region = '4'"), "numOutputRows"
        )
        < 300_000 * 0.6
    )


def test_clustered_write_scales_sort_task_count_with_table_size(spark, warehouse):
    sales_df = (
        spark.range(80_000)
        .selectExpr("2024 AS year", "concat('rep ', id % 400) AS rep_name")
        .to(SALES_SCHEMA)
    )
    with settings(spark, {TASK_ROWS_THRESHOLD.key: "2500"}):
        assert (
            loading.write_clustered_sales(warehouse, loading.RAW_TABLE, sales_df)
            == 80_000
        )
    assert (
        max(
            pq.ParquetFile(path).metadata.num_rows
            for path in get_input_paths(warehouse.table(loading.RAW_TABLE))
        )
        < 5000
    )
    assert (
        run_lookups(
            warehouse, frame(spark, [("rep_name", "rep 7")], LOOKUPS_SCHEMA)
        ).count()
        == 200
    )


def test_column_that_overflows_parquet_dictionary_gets_bloom_filter(spark, warehouse):
    sales_df = (
        spark.range(20_000)
        .selectExpr("2024 AS year", "md5(string(id)) AS rep_name")
        .to(SALES_SCHEMA)
    )
    loading.write_clustered_sales(warehouse, loading.RAW_TABLE, sales_df)
    missing_keys_df = frame(
        spark,
        [("rep_name", f"{digit}-absent") for digit in range(1, 10)],
        LOOKUPS_SCHEMA,
    )
    assert (
        sum_scan_metric(run_lookups(warehouse, missing_keys_df), "numOutputRows")
        < 5_000
    )


@pytest.mark.parametrize("filter_keys", ["10000", "1"])
def test_lookups_match_filters_and_reflect_table_overwrite(
    spark, odd_dir, warehouse, filter_keys
):
    sales_df = read_sales(spark, odd_dir)
    reader = reopen_warehouse(warehouse)
    rows = sales_df.collect()
    lookups = [
        (column, row[column] and str(row[column]))
        for row in rows[:12]
        for column in LOOKUP_COLUMNS
    ]
    lookups += [
        ("year", "never"),
        ("drug_name", "d\\"),
        ("rep_name", "o'r3"),
        ("rep_name", "nobody"),
    ]
    loading.write_clustered_sales(warehouse, loading.RAW_TABLE, sales_df)
    with settings(spark, {FILTER_KEYS_THRESHOLD.key: filter_keys}):
        result_df = run_lookups(reader, frame(spark, lookups, LOOKUPS_SCHEMA))
    assert_same_rows(
        result_df,
        [
            (c, *row)
            for row in rows
            for c in LOOKUP_COLUMNS
            if (c, str(row[c])) in lookups
        ],
    )
    loading.write_clustered_sales(
        warehouse, loading.RAW_TABLE, frame(spark, [sale("new", rep_name="nobody")])
    )
    assert values(
        run_lookups(reader, frame(spark, lookups[-2:], LOOKUPS_SCHEMA)), "sale_id"
    ) == [("new",)]
    assert run_lookups(reader, frame(spark, [], LOOKUPS_SCHEMA)).collect() == []
    with pytest.raises(InvalidQueryError, match="revenue"):
        run_lookups(reader, frame(spark, [("revenue", "1")], LOOKUPS_SCHEMA))
