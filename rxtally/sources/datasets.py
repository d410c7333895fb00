"""Read input tables from a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from rxtally import schema
from rxtally.operators.sizing import repartition_for_cores
from rxtally.session import make_scratch_path
from rxtally.sources.deliveries import unpack_archive


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(schema.TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales fact table."""
    return read_table(spark, data_dir, "fact_sales")


def read_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `file_name` and `line_text` directly from the archive of delivered CSV files."""
    return repartition_for_cores(
        read_table(spark, data_dir, "sales_csv_lines").drop("line_id")
    )


def restore_deliveries(spark: SparkSession, data_dir: str) -> str:
    """Unpack the dataset's archive of delivered CSV files into a new landing directory and return its path."""
    landing_dir = make_scratch_path(spark, "landing")
    unpack_archive(read_table(spark, data_dir, "sales_csv_lines"), landing_dir)
    return landing_dir
