"""Queries that write intermediate output. Each uses a new warehouse in the shared scratch space."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from rxtally import schema
from rxtally.operators.sizing import store_columnar
from rxtally.plans.analysis import build_sql_report
from rxtally.plans.loading import CLEAN_TABLE, RAW_TABLE, write_clustered_sales
from rxtally.plans.releases import csv_folder, publish_release
from rxtally.quality.profiling import describe_table
from rxtally.quality.queries import clean_sales
from rxtally.session import make_scratch_path
from rxtally.sources.catalog import Buckets
from rxtally.sources.csv_files import read_csv, write_csv
from rxtally.sources.datasets import read_sales, read_table
from rxtally.sources.deliveries import NULL_TOKENS
from rxtally.sources.warehouse import Warehouse


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean sales as a table with a CSV export, and read the export back."""
    warehouse = Warehouse.scratch(spark)
    publish_release(warehouse, CLEAN_TABLE, clean_sales(spark, data_dir))
    return read_csv(spark, csv_folder(warehouse, CLEAN_TABLE), schema.SALES_SCHEMA)


def describe_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw sales to CSV, read them back with schema inference, and report the shape and column types."""
    export_dir = make_scratch_path(spark, "export")
    write_csv(read_sales(spark, data_dir), export_dir)
    return describe_table(
        store_columnar(read_csv(spark, export_dir, null_tokens=NULL_TOKENS))
    )


def store_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the clean table in the catalog, bucketed for lookups by sale id, and read it back."""
    warehouse = Warehouse.scratch(spark)
    buckets = Buckets.for_rows("sale_id", read_sales(spark, data_dir).count())
    warehouse.save(CLEAN_TABLE, clean_sales(spark, data_dir), buckets=buckets)
    return warehouse.table(CLEAN_TABLE)


def laid_out_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table partitioned by year, and read all rows back with the columns in schema order."""
    warehouse = Warehouse.scratch(spark)
    write_clustered_sales(warehouse, RAW_TABLE, read_sales(spark, data_dir))
    return warehouse.table(RAW_TABLE)


def fill_declared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty raw table partitioned by year, insert the sales in half-year batches, and read it back."""
    warehouse = Warehouse.scratch(spark)
    sales_df = read_sales(spark, data_dir)
    warehouse.create(
        RAW_TABLE, schema.SALES_SCHEMA, partition_by=["year"], sort_by=["date"]
    )
    for predicate in ("month <= 6", "month > 6"):
        warehouse.insert(RAW_TABLE, sales_df.where(predicate))
    return warehouse.table(RAW_TABLE)


def rep_performance_from_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the clean table and run the rep performance SQL report against it."""
    warehouse = Warehouse.scratch(spark)
    warehouse.save(CLEAN_TABLE, clean_sales(spark, data_dir))
    return build_sql_report(warehouse, "rep_performance")


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every table of the dataset into the catalog, and list the catalog's tables with their row counts."""
    warehouse = Warehouse.scratch(spark)
    warehouse.save_all(
        {name: read_table(spark, data_dir, name) for name in schema.TABLE_SCHEMAS}
    )
    count_dfs = (
        warehouse.table(name).agg(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name in warehouse.list_tables()
    )
    return reduce(DataFrame.union, count_dfs)


def loaded_rows_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw table and return its row count per year. Fails if the total row count differs from the source."""
    warehouse = Warehouse.scratch(spark)
    sales_df = read_sales(spark, data_dir)
    warehouse.save(RAW_TABLE, sales_df)
    warehouse.verify(RAW_TABLE, sales_df.count())
    return (
        warehouse.table(RAW_TABLE)
        .groupBy("year")
        .agg(count("*").alias("row_count"))
        .orderBy("year")
    )
