"""Tests for sales import, consolidation and versioning, with hand-computed expected results."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from rxtally.plans import analysis, consolidation, importing, loading
from rxtally.plans.history import SaleHistory
from rxtally.schema import CSV_LINES_SCHEMA, FEED_SCHEMA
from rxtally.sources import files
from rxtally.sources.warehouse import Warehouse
from tests.helpers import SimulatedCrash, assert_same_rows, frame, message, sale, values
from tests.odd_dataset import to_csv_line


def test_imports_csv_into_declared_table_across_sessions(spark, tmp_path, warehouse):
    def write_csv(name, *records):
        (tmp_path / name).write_text("\n".join(["id,day,amount", *records]))
        return str(tmp_path / name)

    importing.declare_table(
        warehouse,
        "t",
        StructType.fromDDL("id long NOT NULL, day date NOT NULL, amount double"),
    )
    first_path = write_csv("first.csv", "1,2024-01-02,NaN", "?,,3.5")
    assert importing.import_csv(warehouse, "t", first_path, ["?", "NaN"]) == 1
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.namespace}_later")
    with pytest.raises(
        PySparkException, match="amount has a value that is no double: many"
    ):
        importing.import_csv(
            reopened,
            "t",
            write_csv("bad.csv", "2,2024-01-03,1", "3,2024-01-03,many"),
            ["?"],
        )
    assert (
        importing.import_csv(reopened, "t", write_csv("second.csv", "4,2024-01-04,0.1"))
        == 2
    )
    assert_same_rows(
        reopened.table("t"),
        [(1, dt.date(2024, 1, 2), None), (4, dt.date(2024, 1, 4), 0.1)],
    )
    assert values(reopened.table(importing.quarantine_table_name("t"))) == [
        ((None, None, 3.5), "id,day", first_path)
    ]


def test_import_accepts_any_column_name_and_retries_idempotently(
    tmp_path, warehouse, monkeypatch
):
    schema = StructType.fromDDL(
        "export int NOT NULL, missing_columns string, row string, `unit.price` double"
    )
    importing.declare_table(
        warehouse, "t", schema, partition_by=["export"], sort_by=["unit.price"]
    )
    path = tmp_path / "export [1].csv"
    original_write_text = files.write_text
    path.write_bytes(
        b'export,missing_columns,row,unit.price\r\n1,"a\r\nb",NA,2\r\n,c,d,NA\r\n'
    )

    def crash_on_table_commit(spark, target_path, text):
        if "/t/" in target_path:
            raise SimulatedCrash
        original_write_text(spark, target_path, text)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "write_text", crash_on_table_commit)
        importing.import_csv(warehouse, "t", str(path), ["NA"])
    assert warehouse.table("t").isEmpty()
    assert [
        importing.import_csv(warehouse, "t", str(path), ["NA"]) for _ in range(2)
    ] == [1, 1]
    assert values(warehouse.table("t")) == [(1, "a\r\nb", None, 2.0)]
    assert values(warehouse.table(importing.quarantine_table_name("t"))) == [
        ((None, "c", "d", None), "export", str(path))
    ]
    path.write_bytes(path.read_bytes().replace(b"1,", b"2,"))
    assert importing.import_csv(warehouse, "t", str(path), ["NA"]) == 2


def test_consolidate_selects_one_source_per_id_and_preserves_clean_table_on_failure(
    spark, warehouse, monkeypatch
):
    booked = [
        sale(sale_id) for sale_id in ("kept", "resent", "fed", "voided", None)
    ] + [sale("kept", region="S")]
    records = [
        sale("resent", region="first"),
        sale("resent", region="last"),
        sale("fed"),
        sale("voided"),
    ]
    records += [sale(None), sale(None, region="S"), sale(None, region="S")]
    lines = [
        (line_no, "a.csv", to_csv_line(record.values()))
        for line_no, record in enumerate(records)
    ]
    feed = [
        message(2, "2026-01-01", "fed"),
        message(1, "2026-01-02", "fed", region="W"),
    ]
    feed += [message(3, "2026-01-01", "voided", voided=True)]
    sources = (
        frame(spark, booked),
        frame(spark, [*lines, (9, "a.csv", "broken")], CSV_LINES_SCHEMA),
        frame(spark, feed, FEED_SCHEMA),
    )
    expected = [
        ("kept", "N", "booked"),
        ("kept", "S", "booked"),
        ("resent", "last", "delivery"),
        ("fed", "W", "feed"),
    ]
    expected += [(None, "N", "booked"), (None, "S", "delivery")]
    assert_same_rows(
        consolidation.consolidate(warehouse, *sources).select(
            "sale_id", "region", "source"
        ),
        expected,
    )
    assert set(analysis.REPORTS) <= set(warehouse.list_tables())
    assert values(spark.read.parquet(warehouse.path("quarantine"))) == [
        ("a.csv", "bad_field_count", "broken")
    ]

    monkeypatch.setattr(
        consolidation,
        "clean_sales",
        lambda raw: raw.where("raise_error('lost') IS NULL"),
    )
    with pytest.raises(PySparkException):
        consolidation.consolidate(warehouse, *sources)
    assert warehouse.reopen(loading.CLEAN_TABLE).rows == len(expected)


def test_money_overflow_raises_without_writing_reports(spark, warehouse):
    lines = frame(
        spark,
        [(1, "a.csv", to_csv_line(sale(unit_price=1e20).values()))],
        CSV_LINES_SCHEMA,
    )
    with pytest.raises(PySparkException, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        consolidation.consolidate(
            warehouse, frame(spark, []), lines, frame(spark, [], FEED_SCHEMA)
        )
    assert not set(analysis.REPORTS) & set(warehouse.list_tables())


@pytest.mark.parametrize(
    "instalments", [[[0, 1, 2, 3, 4]], [[4, 1], [3, 3], [2, 0, 1]]]
)
def test_history_is_independent_of_batching(spark, warehouse, instalments):
    ts_0900, ts_0910, ts_1100, ts_1200 = (
        dt.datetime(2026, 1, 1, *time) for time in ((9, 0), (9, 10), (11, 0), (12, 0))
    )
    feed = [
        message(1, ts_0900.isoformat(), "S", revenue=1.0),
        message(2, ts_0900.isoformat(), "S", revenue=2.0),
        message(3, ts_0910.isoformat(), "S", revenue=3.0),
        message(4, ts_1100.isoformat(), "S", voided=True),
        message(5, ts_1200.isoformat(), "S", revenue=5.0),
    ]
    booked = frame(spark, [sale("S"), sale("S"), sale(None, revenue=7.0)])
    for batch in instalments:
        history = SaleHistory(warehouse, booked)
        history.update(frame(spark, [feed[index] for index in batch], FEED_SCHEMA))
    assert_same_rows(
        history.read().select(
            "revenue", "message_id", "valid_from", "valid_to", "ended_by"
        ),
        [
            *[(10.0, None, None, ts_0900, "correction")] * 2,
            (2.0, 2, ts_0900, ts_0910, "correction"),
            (3.0, 3, ts_0910, ts_1100, "withdrawal"),
            (5.0, 5, ts_1200, None, None),
            (7.0, None, None, None, None),
        ],
    )
    for timestamp, revenues in (
        (dt.datetime(2025, 1, 1), [7.0, 10.0, 10.0]),
        (ts_0910, [3.0, 7.0]),
        (ts_1100, [7.0]),
    ):
        assert (
            sorted(row.revenue for row in history.as_of(timestamp).collect())
            == revenues
        )
