"""Read, write and validate the files and tables of a dataset folder.

Outputs are written to `warehouse`, which defaults to a new warehouse in the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from rxtally.operators.sizing import store_columnar
from rxtally.schema import SALES_SCHEMA
from rxtally.sources import deliveries
from rxtally.sources.datasets import (
    read_delivered_lines,
    read_sales,
    restore_deliveries,
)
from rxtally.sources.master_data import MasterData
from rxtally.sources.warehouse import Warehouse


def _quarantine_rejected_lines(
    validated_df: DataFrame, warehouse: Warehouse | None
) -> DataFrame:
    """Quarantine rejected lines and return all input lines, materialized so that each is parsed only once."""
    materialized_df = store_columnar(validated_df)
    deliveries.quarantine(
        materialized_df,
        (warehouse or Warehouse.scratch(validated_df.sparkSession)).path(
            deliveries.QUARANTINE
        ),
    )
    return materialized_df


def read_sales_csv(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse the delivered CSV files into typed sales rows. Invalid lines are quarantined."""
    validated_df = deliveries.validate_lines(
        deliveries.read_lines(spark, restore_deliveries(spark, data_dir))
    )
    return deliveries.get_accepted_sales(
        _quarantine_rejected_lines(validated_df, warehouse)
    )


def csv_delivery_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report the line validation results for each delivered file. Invalid lines are quarantined."""
    validated_df = deliveries.validate_lines(read_delivered_lines(spark, data_dir))
    return deliveries.build_delivery_report(
        _quarantine_rejected_lines(validated_df.drop(*SALES_SCHEMA.names), warehouse)
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file to reveal drift from the declared schema."""
    return deliveries.infer_types(read_delivered_lines(spark, data_dir))


def load_master_data(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the master data as lookup tables and return their entries."""
    return (
        MasterData.read(spark, data_dir)
        .publish(warehouse or Warehouse.scratch(spark))
        .entries()
    )
