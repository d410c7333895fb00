"""Round-trip tests for CSV files, catalog tables and transactional tables."""

import csv

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from rxtally.errors import MissingInputError, VerificationError
from rxtally.explore.storage import describe_csv_export
from rxtally.schema import CSV_LINES_SCHEMA, SALES_SCHEMA
from rxtally.sources import deliveries, files, queries
from rxtally.sources.master_data import MasterData
from rxtally.sources.sql_files import run_sql_file
from rxtally.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, frame, get_query_plan, sale, values
from tests.odd_dataset import to_csv_line

# Synthetic values that commonly break CSV parsing.
LINE_BREAKS = ["a\nb", "a\r\nb", "a\rb", "\n"]
EDGE_CASE_STRINGS = [
    *LINE_BREAKS,
    " a ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "\\",
    '\\"',
    "#a",
    "NA",
    "null",
    "é😀",
]
KEY_VALUE_SCHEMA = StructType().add("k", "string").add("x", "integer")


def test_inferred_csv_export_types_match_schema(spark, small_dir):
    column_types = values(
        describe_csv_export(spark, small_dir).orderBy("column_position"),
        "column_name",
        "data_type",
    )
    assert column_types == [
        (field.name, field.dataType.simpleString()) for field in SALES_SCHEMA
    ]


def test_reading_plain_files_preserves_file_names(spark, tmp_path):
    valid_line = to_csv_line(sale(units_sold="12 packs", region="NA").values())
    (tmp_path / "a b+c%20.csv").write_bytes(
        f"\ufeff{deliveries.HEADER}\r\n{valid_line}\r\n\r\nshort,line".encode()
    )
    validated_df = deliveries.validate_lines(
        deliveries.read_lines(spark, str(tmp_path))
    )
    assert values(deliveries.get_accepted_sales(validated_df)) == [
        ("a b+c%20.csv", *sale(units_sold=None, region=None).values())
    ]
    assert values(deliveries.build_delivery_report(validated_df)) == [
        ("a b+c%20.csv", 4, 2, 1, 0, 0, 1, 1)
    ]


def test_rejected_lines_are_quarantined_unchanged(spark, odd_dir, warehouse):
    report_df = queries.csv_delivery_report(spark, odd_dir)
    rejections_df = report_df.unpivot(
        "file_name", list(deliveries.REJECTIONS), "reason", "lines"
    ).where("lines > 0")
    queries.read_sales_csv(spark, odd_dir, warehouse)
    quarantined_df = spark.read.parquet(warehouse.path(deliveries.QUARANTINE))
    assert_same_rows(
        quarantined_df.groupBy("file_name", "reason").count(), rejections_df
    )
    archive_df = spark.read.parquet(f"{odd_dir}/sales_csv_lines.parquet").drop(
        "line_id"
    )
    assert quarantined_df.drop("reason").exceptAll(archive_df).isEmpty()


def test_csv_lines_are_parsed_once_despite_filters(spark, odd_dir):
    validated_df = deliveries.validate_lines(
        spark.read.parquet(f"{odd_dir}/sales_csv_lines.parquet")
    )
    assert (
        get_query_plan(
            deliveries.get_accepted_sales(validated_df).where("revenue > 0")
        ).count("from_csv")
        == 1
    )


def test_save_overwrites_all_partitions(spark, warehouse):
    warehouse.save(
        "sales", frame(spark, [sale(date="2020-01-01")]), partition_by=["year"]
    )
    assert (
        warehouse.save(
            "sales",
            frame(spark, [sale(), sale()]),
            partition_by=["year"],
            sort_by=["region"],
        )
        == 2
    )
    assert warehouse.table("sales").schema == SALES_SCHEMA
    assert_same_rows(warehouse.table("sales"), [sale(), sale()])
    warehouse.create("sales", SALES_SCHEMA)
    assert warehouse.table("sales").isEmpty()
    assert warehouse.list_tables() == ["sales"]


def test_raises_on_missing_namespace_table_or_rows(spark, warehouse):
    with pytest.raises(MissingInputError, match=warehouse.namespace):
        warehouse.list_tables()
    warehouse.save("numbers", spark.range(3))
    with pytest.raises(MissingInputError, match="other"):
        warehouse.table("other")
    with pytest.raises(VerificationError, match="3 rows instead of 4"):
        warehouse.verify("numbers", 4)


def test_sql_file_supports_comments_parameters_and_trailing_semicolon(spark, tmp_path):
    path = tmp_path / "report.sql"
    path.write_text(
        "-- a; comment\nSELECT /* {another} */ 'é', :n + 1;\n-- the end\n",
        encoding="utf-8",
    )
    assert values(run_sql_file(spark, str(path), n=2)) == [("é", 3)]


def test_inline_master_data_is_flattened_into_typed_tables(spark, warehouse):
    master = MasterData.inline(
        spark,
        products={"a": ("A", (1, 2.5))},
        territories={"N": ("m1", 1)},
        roster={"N": ["r2", "r1"], "S": []},
        season_factors={"A": {"1": 1.2, 2: 0.9}},
        growth_factors={},
    )
    assert_same_rows(
        master.publish(warehouse).entries(),
        [
            ("drug_class", "a", None, "A", None),
            ("price_min", "a", None, None, 1.0),
            ("price_max", "a", None, None, 2.5),
            ("manager", "N", None, "m1", None),
            ("region_factor", "N", None, None, 1.0),
            ("rep", "N", 1, "r2", None),
            ("rep", "N", 2, "r1", None),
            ("season_factor", "A", 1, None, 1.2),
            ("season_factor", "A", 2, None, 0.9),
        ],
    )


def test_unpack_archive_preserves_path_unsafe_file_names(spark, tmp_path):
    names = [
        "",
        "x" * 300,
        "../up",
        "_hidden",
        "a b/é%20*",
        "007",
        "__HIVE_DEFAULT_PARTITION__",
        "plain.csv",
    ]
    archive_df = frame(
        spark,
        [(index, name, f"line {index}") for index, name in enumerate(names)],
        CSV_LINES_SCHEMA,
    )
    deliveries.unpack_archive(archive_df, str(tmp_path / "landing"))
    assert_same_rows(
        deliveries.read_lines(spark, str(tmp_path / "landing")),
        archive_df.drop("line_id"),
    )


def test_inserted_rows_persist_after_reopen(spark, warehouse):
    warehouse.create("pairs", KEY_VALUE_SCHEMA)
    assert warehouse.insert("pairs", frame(spark, [("a", 1)], KEY_VALUE_SCHEMA)) == 1
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.namespace}_later")
    assert reopened.reopen("pairs").rows == 1
    assert (
        reopened.insert("pairs", frame(spark, [(2, "b"), (2, "b")], "x int, k string"))
        == 3
    )
    assert_same_rows(
        spark.table(reopened.qualified("pairs")), [("a", 1), ("b", 2), ("b", 2)]
    )


def test_failed_save_or_insert_leaves_table_unchanged(spark, warehouse):
    warehouse.save("numbers", spark.range(3))
    failing_df = spark.range(8).selectExpr("if(id < 7, id, raise_error('lost')) AS id")
    for write in (warehouse.save, warehouse.insert):
        with pytest.raises(PySparkException):
            write("numbers", failing_df)
    with pytest.raises(VerificationError):
        warehouse.save("numbers", spark.range(5), expected_rows=6)
    # Simulate a crash partway through writing the next commit record.
    files.write_text(
        spark, warehouse.path("_receipts/numbers/1.json"), '{"number": 1, "fol'
    )
    assert warehouse.reopen("numbers").rows == 3
    assert_same_rows(warehouse.table("numbers"), spark.range(3))
    assert warehouse.superseded_folders("numbers")
