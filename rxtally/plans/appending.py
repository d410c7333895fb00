"""Incrementally append CSV deliveries to the booked sales, and reconcile them before loading."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, count_if, isnotnull, lit, when
from pyspark.sql.types import StructType

from rxtally.errors import VerificationError
from rxtally.operators.joins import join_lookup
from rxtally.operators.sizing import checkpoint, measure, store_columnar
from rxtally.schema import SALES_SCHEMA, SALES_COLUMNS
from rxtally.session import run_concurrently
from rxtally.sources import deliveries
from rxtally.sources.commit_table import CommitTable

log = logging.getLogger(__name__)

SOURCED_SALES_SCHEMA = StructType([*SALES_SCHEMA]).add("source_file", "string")


def get_or_create_sourced_sales_table(
    spark: SparkSession, table_path: str, booked_df: DataFrame
) -> CommitTable:
    """Return the target table for deliveries. If it does not exist, seed it from `booked_df` with null `source_file`."""
    table = CommitTable(spark, table_path, SOURCED_SALES_SCHEMA)
    if not table.exists():
        table.replace(booked_df.withColumn("source_file", lit(None).cast("string")))
    return table


def append_deliveries(
    table: CommitTable, landing_path: str, quarantine_path: str
) -> int:
    """Append the valid rows of new files in `landing_path` to `table`, and return its total row count.

    Previously loaded files are not opened. The table and the quarantine each track source files in their own rows
    and append in atomic commits, so a failure at any point neither loses nor duplicates a row.
    """
    spark = table.spark
    quarantine = CommitTable(spark, quarantine_path, deliveries.REJECTED_LINES_SCHEMA)
    existing_df = table.read()
    # Safe to collect: these paths are a subset of the directory listing, which Spark already holds in memory.
    new_files = (
        _exclude_loaded_files(
            deliveries.list_files(spark, landing_path), get_loaded_files(table)
        )
        .select("path")
        .collect()
    )
    if not new_files:
        return existing_df.count()
    lines_df = deliveries.read_lines(
        spark, landing_path, paths=[row.path for row in new_files]
    )
    validated_df = store_columnar(deliveries.validate_lines(lines_df))
    rejected_df = _exclude_loaded_files(
        deliveries.rejected_lines(validated_df), quarantine.read()
    )
    accepted_df = deliveries.get_accepted_sales(validated_df).withColumnRenamed(
        "file_name", "source_file"
    )

    # Commit the quarantine first: once a file is in the table, it is never reprocessed.
    _, existing_count, new_count = run_concurrently(
        spark,
        lambda: quarantine.commit(rejected_df),
        existing_df.count,
        accepted_df.count,
    )
    if new_count:
        table.commit(accepted_df)
    total_count = table.read().count()
    if total_count != existing_count + new_count:
        raise VerificationError(
            f"the table holds {total_count} rows instead of {existing_count} + {new_count}"
        )
    log.info("appended %d rows to %d", new_count, existing_count)
    return total_count


def get_loaded_files(table: CommitTable) -> DataFrame:
    """Return the `file_name` of every delivery in `table`, after syncing the file manifest with the latest commits."""
    manifest = CommitTable(
        table.spark,
        f"{table.path}/_loaded_files",
        StructType().add("file_name", "string"),
    )
    next_manifest_commit = manifest.next_number()
    next_table_commit = table.next_number()
    if next_manifest_commit < next_table_commit:
        new_rows = table.written_since(next_manifest_commit).where(
            isnotnull("source_file")
        )
        manifest.commit(
            new_rows.select(col("source_file").alias("file_name")).distinct(),
            next_table_commit - 1,
        )
    return manifest.read()


def reconcile_deliveries(delivered_df: DataFrame, booked_df: DataFrame) -> DataFrame:
    """Classify each delivered sale ID as 'new', the 'same' as booked, or 'changed' if any delivered version differs."""
    incoming_df = checkpoint(
        delivered_df.where(isnotnull("sale_id")).select(*SALES_COLUMNS)
    )
    existing_df = join_lookup(
        booked_df,
        measure(incoming_df.select("sale_id").distinct()),
        ["sale_id"],
        "semi",
    )
    versions_df = (
        incoming_df.withColumn("is_delivery", lit(True))
        .unionByName(existing_df.withColumn("is_delivery", lit(False)))
        .groupBy(*SALES_COLUMNS)
        .agg(
            bool_or("is_delivery").alias("delivered"),
            bool_or(~col("is_delivery")).alias("stored"),
        )
    )
    status = (
        when(~bool_or("stored"), "new")
        .when(bool_and("stored"), "same")
        .otherwise("changed")
    )
    return versions_df.groupBy("sale_id").agg(
        count_if("delivered").alias("delivered_versions"),
        count_if("stored").alias("stored_versions"),
        status.alias("status"),
    )


def _exclude_loaded_files(df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    file_names = loaded_df.select("file_name").where(isnotnull("file_name")).distinct()
    return join_lookup(df, measure(file_names), ["file_name"], "anti")
