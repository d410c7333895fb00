"""Import CSV files from external systems into tables with a declared or inferred schema."""

from collections.abc import Sequence

from pyspark.sql import Column, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from rxtally.errors import InvalidCsvError, MissingInputError
from rxtally.functions.labels import concat_matching_labels
from rxtally.functions.numbers import parse_number, parse_whole_number
from rxtally.operators.sizing import store_columnar
from rxtally.schema import quoted
from rxtally.sources import files
from rxtally.sources.csv_files import read_csv, unless_token
from rxtally.sources.csv_records import read_fields
from rxtally.sources.deliveries import NULL_TOKENS, decode_uri
from rxtally.sources.warehouse import Warehouse


def quarantine_table_name(name: str) -> str:
    """Return the name of the table that holds each rejected `row` with its `missing_columns` and source `export`."""
    return f"{name}_quarantine"


def declare_table(
    warehouse: Warehouse, name: str, schema: StructType, **layout
) -> None:
    """Create or replace an empty table and its quarantine table. Non-nullable columns are required on import.

    Imports preserve the `layout`: partitioning, sort order and bucketing, as in `Warehouse.save`.
    """
    required_columns = [field.name for field in schema if not field.nullable]
    quarantine_schema = (
        StructType().add("row", schema.toNullable()).add("missing_columns", "string")
    )
    warehouse.create(
        quarantine_table_name(name), quarantine_schema.add("export", "string")
    )
    warehouse.create(name, schema, notes={"required": required_columns}, **layout)


def import_csv(
    warehouse: Warehouse,
    name: str,
    path: str,
    null_tokens: Sequence[str] = (),
    multi_line: bool = True,
) -> int:
    """Insert a CSV file or folder into a table declared in any session, and return the verified row count.

    `null_tokens` are read as null in every column. Rows missing a required value are quarantined. A record that does
    not match the schema fails the import before anything is written. Imports are idempotent: each is identified by
    its path and a checksum of its rows, so a retry or accidental rerun inserts no duplicates.
    """
    schema = warehouse.table(name).schema
    required_columns = warehouse.receipt(name).notes.get("required", [])
    observation = Observation()
    checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38, 0)"))
    df = read_csv(
        warehouse.spark,
        _resolve_input_path(warehouse, path),
        schema,
        null_tokens,
        multi_line,
    )
    df = store_columnar(df.observe(observation, checksum.alias("checksum")))
    idempotency_key = (
        f"{files.absolute(warehouse.spark, path)}:{observation.get['checksum']}"
    )
    missing_columns = concat_matching_labels(
        {column: isnull(quoted(column)) for column in required_columns}
    )
    rejected_df = df.where(missing_columns != "").select(
        struct("*").alias("row"),
        missing_columns.alias("missing_columns"),
        lit(path).alias("export"),
    )
    if not rejected_df.isEmpty():
        warehouse.insert(quarantine_table_name(name), rejected_df, idempotency_key)
    return warehouse.insert(name, df.where(missing_columns == ""), idempotency_key)


def load_csv(
    warehouse: Warehouse, name: str, path: str, null_tokens: Sequence[str] = NULL_TOKENS
) -> int:
    """Create or replace a table from a CSV file or folder, and return its verified row count.

    The files must share a header, which supplies the column names, but may differ in line endings and byte order
    marks. Each row is prefixed with `file_name` and `record_no`, its 1-based position in that file. `null_tokens` are
    read as null in every column. Types are inferred from all records; text, including dates, is stored unchanged.
    """
    records_df = read_fields(
        warehouse.spark,
        _resolve_input_path(warehouse, path),
        reserved=("file_name", "record_no"),
    )
    if records_df is None:
        raise InvalidCsvError(f"{path} has no header to take the columns from")
    columns = records_df.schema["fields"].dataType.names
    observation = Observation()
    raw_df = records_df.select(
        decode_uri(substring_index("origin._path", "/", -1)).alias("file_name"),
        "record_no",
        *(
            unless_token(col("fields")[column], null_tokens).alias(column)
            for column in columns
        ),
    )
    raw_df = store_columnar(raw_df.observe(observation, count("*").alias("records")))
    fields = [col(quoted(column)) for column in columns]
    dtypes = raw_df.agg(*map(_infer_field_type, fields)).first()
    typed_fields = (
        field.cast(dtype).alias(column)
        for field, dtype, column in zip(fields, dtypes, columns)
    )
    return warehouse.save(
        name,
        raw_df.select("file_name", "record_no", *typed_fields),
        expected_rows=observation.get["records"],
    )


def _resolve_input_path(warehouse: Warehouse, path: str) -> str:
    """Check that `path` exists and escape its glob characters so that Spark reads it literally."""
    if not files.exists(warehouse.spark, path):
        raise MissingInputError(f"there is no CSV file or folder {path}")
    return files.escape_glob(path)


def _infer_field_type(field: Column) -> Column:
    """Infer a pandas-style type: string if any value is non-numeric, bigint if all are non-null integers, else double."""
    return (
        when(count(parse_number(field)) < count(field), "string")
        .when(count(parse_whole_number(field)) == count("*"), "bigint")
        .otherwise("double")
    )
