"""End-to-end jobs that run on the tables in a dataset folder.

Outputs are written to `warehouse`, which defaults to a new warehouse in the shared scratch space.
"""

from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxtally.operators.joins import attach_group_stat
from rxtally.plans import (
    analysis,
    appending,
    charts,
    consolidation,
    loading,
    phases,
    star_schema,
)
from rxtally.plans.history import SaleHistory
from rxtally.plans.lookups import run_lookups, build_lookups
from rxtally.plans.user_sql import run_user_query
from rxtally.quality.profiling import dataset_summary
from rxtally.quality.queries import clean_sales
from rxtally.session import run_concurrently
from rxtally.sources import deliveries
from rxtally.sources.datasets import (
    read_delivered_lines,
    read_sales,
    read_table,
    restore_deliveries,
)
from rxtally.sources.warehouse import Warehouse


def load_raw_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the raw sales to CSV files and a catalog table, and return a summary of the loaded data."""
    warehouse = warehouse or Warehouse.scratch(spark)
    loading.load_raw_sales(warehouse, read_sales(spark, data_dir))
    return dataset_summary(warehouse.table(loading.RAW_TABLE))


def layout_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    favour: Sequence[str] = loading.FILTER_COLUMNS,
) -> DataFrame:
    """Write the sales partitioned by year and clustered on the `favour` columns, and return control totals."""
    warehouse = warehouse or Warehouse.scratch(spark)
    loading.write_clustered_sales(
        warehouse, loading.RAW_TABLE, read_sales(spark, data_dir), favour
    )
    return loading.control_totals(warehouse.table(loading.RAW_TABLE))


def lookup_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the clustered table and look up sales for each class's highest-priced drugs and each region's first rep."""
    warehouse = warehouse or Warehouse.scratch(spark)
    loading.write_clustered_sales(
        warehouse, loading.RAW_TABLE, read_sales(spark, data_dir)
    )
    products_df, roster_df = (
        read_table(spark, data_dir, name) for name in ("products", "roster")
    )
    highest_priced_df = attach_group_stat(
        products_df, ["drug_class"], F.max("price_max").alias("top")
    ).where("price_max = top")
    first_reps_df = attach_group_stat(
        roster_df, ["region"], F.min("list_position").alias("top")
    ).where("list_position = top")
    return run_lookups(
        warehouse,
        build_lookups("drug_name", highest_priced_df).union(
            build_lookups("rep_name", first_reps_df)
        ),
    )


def clean_csv_deliveries(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Profile, clean, validate and publish the delivered CSV files, and return the clean table."""
    return loading.clean_deliveries(
        warehouse or Warehouse.scratch(spark), restore_deliveries(spark, data_dir)
    )


def run_sql_reports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the clean table, run the SQL reports against it, and return the headline metrics."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.save(loading.CLEAN_TABLE, clean_sales(spark, data_dir))
    return analysis.run_sql_reports(warehouse)


def export_chart_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the clean table, build the six chart tables from it, and return all chart data points."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.save(loading.CLEAN_TABLE, clean_sales(spark, data_dir))
    return charts.export_chart_tables(warehouse)


def run_all_phases(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run or resume the load, clean, report and chart phases, and return a summary of their outputs."""
    warehouse = warehouse or Warehouse.scratch(spark)
    phases.run_phases(warehouse, data_dir)
    return phases.summarise_outputs(warehouse)


def build_star_schema(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the sales as a star schema, and return the denormalized result."""
    warehouse = warehouse or Warehouse.scratch(spark)
    star_schema.build_star_schema(warehouse, read_sales(spark, data_dir))
    return star_schema.denormalize_sales(warehouse)


def append_deliveries(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append each delivered CSV file exactly once to a stored copy of the raw sales, and return that table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table, landing_dir = run_concurrently(
        spark,
        lambda: appending.get_or_create_sourced_sales_table(
            spark, warehouse.path("sourced_sales"), read_sales(spark, data_dir)
        ),
        lambda: restore_deliveries(spark, data_dir),
    )
    appending.append_deliveries(table, landing_dir, warehouse.path("rejected_lines"))
    return table.read()


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivered sale as new, unchanged or changed relative to the booked sales."""
    validated_df = deliveries.validate_lines(read_delivered_lines(spark, data_dir))
    return appending.reconcile_deliveries(
        deliveries.get_accepted_sales(validated_df), read_sales(spark, data_dir)
    )


def run_quality_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run or resume the load and clean phases, and return the stored quality report on the raw and clean data."""
    warehouse = warehouse or Warehouse.scratch(spark)
    phases.run_phases(warehouse, data_dir, ["load", "clean"])
    return phases.refresh_quality_report(warehouse)


def run_user_sql(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the raw and clean tables, and run an example analyst query that finds reps with many large sales."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: warehouse.save(loading.RAW_TABLE, read_sales(spark, data_dir)),
        lambda: warehouse.save(loading.CLEAN_TABLE, clean_sales(spark, data_dir)),
    )
    warehouse.save(
        "large_sales",
        run_user_query(warehouse, files("rxtally.plans") / "large_sales.sql"),
    )
    return warehouse.table("large_sales")


def consolidate_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge booked sales, deliveries and the feed, clean them, republish the reports, and return the clean table."""
    sources = (
        read_table(spark, data_dir, name)
        for name in ("fact_sales", "sales_csv_lines", "sales_feed")
    )
    return consolidation.consolidate(warehouse or Warehouse.scratch(spark), *sources)


def sale_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply the feed to the stored history of the raw sales, and return every version with its validity interval."""
    history = SaleHistory(
        warehouse or Warehouse.scratch(spark), read_sales(spark, data_dir)
    )
    history.update(read_table(spark, data_dir, "sales_feed"))
    return history.read()
