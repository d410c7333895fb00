"""Load raw sales and build the clean table from a folder of CSV deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, monotonically_increasing_id

from rxtally.functions.money import money_sum
from rxtally.operators.selection import preview
from rxtally.operators.sizing import store_columnar, task_count
from rxtally.operators.z_order import z_order_key
from rxtally.plans.releases import publish_release
from rxtally.quality import audits, profiling
from rxtally.quality.cleaning import Cleaning
from rxtally.schema import SALES_SCHEMA
from rxtally.session import run_concurrently
from rxtally.sources import deliveries
from rxtally.sources.csv_files import export_csv
from rxtally.sources.warehouse import ExportFn, Warehouse

RAW_TABLE = "fact_sales"
CLEAN_TABLE = "clean_sales"

# Data-skipping columns within a year partition. The first two have the highest cardinality and are weighted equally.
FILTER_COLUMNS = ("drug_name", "rep_name", "region", "quarter", "channel", "drug_class")
# Data skipping works on row groups and pages. Target this many row groups per table, within the group size limits.
_ROW_GROUPS = 512
_FEWEST_GROUP_ROWS = 2_048
_MOST_GROUP_ROWS = 1_000_000
_PAGES, _MOST_PAGE_ROWS = 16, 20_000
# Z-order resolution grows with the table, but slowly enough that each cell still spans several pages.
_FEWEST_AXIS_BITS, _MOST_AXIS_BITS = 4, 6


def write_clustered_sales(
    warehouse: Warehouse,
    name: str,
    sales_df: DataFrame,
    cluster_by: Sequence[str] = FILTER_COLUMNS,
    export: ExportFn | None = None,
) -> int:
    """Copy stored sales to a table partitioned by year and clustered on the `cluster_by` columns.

    The first two columns are Z-ordered, so a filter on either one skips most row groups. The remaining columns sort
    rows within each Z-order cell, so a filter on the third can skip pages. Bloom filters cover row groups with too
    many distinct values for dictionary encoding. `export` is passed to `Warehouse.save`.

    Returns the table's row count, and fails if it differs from that of `sales_df`.
    """
    row_count = sales_df.count()
    z_order_columns = cluster_by[:2]
    rows_per_group = min(
        max(row_count // _ROW_GROUPS, _FEWEST_GROUP_ROWS), _MOST_GROUP_ROWS
    )
    axis_bits = min(
        max((row_count // rows_per_group).bit_length() // 2 - 2, _FEWEST_AXIS_BITS),
        _MOST_AXIS_BITS,
    )
    sort_keys = (
        [
            z_order_key(sales_df, z_order_columns, row_count, axis_bits),
            *cluster_by[2:],
            *z_order_columns,
        ]
        if z_order_columns
        else []
    )
    settings = {
        "block.row.count.limit": rows_per_group,
        "page.row.count.limit": min(rows_per_group // _PAGES, _MOST_PAGE_ROWS),
    }
    settings |= {
        f"bloom.filter.expected.ndv#{column}": rows_per_group
        for column in z_order_columns
    }
    options = {f"parquet.{key}": str(value) for key, value in settings.items()}
    # Use a row id as a tiebreaker so that even identical rows can be spread across several files.
    indexed_df = sales_df.to(SALES_SCHEMA).withColumn(
        "_place", monotonically_increasing_id()
    )
    # Per-row sort cost grows with partition size, so larger tables get more partitions, up to one per row group.
    num_partitions = min(
        task_count(warehouse.spark, row_count), max(row_count // rows_per_group, 1)
    )
    clustered_df = indexed_df.repartitionByRange(
        num_partitions, "year", *map(expr, sort_keys), "_place"
    ).drop("_place")
    return warehouse.save(
        name,
        clustered_df,
        ["year"],
        sort_keys,
        file_options=options,
        expected_rows=row_count,
        export=export,
    )


def control_totals(sales_df: DataFrame) -> DataFrame:
    """Return row count and booked revenue by year, quarter, region and channel, to reconcile a copy with its source."""
    return sales_df.groupBy("year", "quarter", "region", "channel").agg(
        count("*").alias("row_count"),
        money_sum("revenue").cast("double").alias("total_revenue"),
    )


def load_raw_sales(warehouse: Warehouse, sales_df: DataFrame) -> int:
    """Overwrite the raw table and its CSV export together with `sales_df` as is, and return the verified row count."""
    return write_clustered_sales(warehouse, RAW_TABLE, sales_df, export=export_csv)


def publish_clean_sales(warehouse: Warehouse, cleaning: Cleaning) -> int:
    """Publish the clean table and its CSV export, record the outlier fences used, and return the verified row count."""
    return publish_release(
        warehouse,
        CLEAN_TABLE,
        cleaning.clean,
        {"unit_fences": cleaning.repairs.unit_fences},
    )


def clean_deliveries(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Clean the CSV files in `landing_dir`, overwrite the clean table and its CSV export, and return the stored table.

    Rejected lines go to the quarantine folder. Profiles of the accepted records are written to the `raw_*` tables,
    and post-cleaning checks to `clean_validation`, `remaining_nulls` and `cleaning_audit`.
    """
    spark = warehouse.spark
    validated_df = store_columnar(
        deliveries.validate_lines(deliveries.read_lines(spark, landing_dir))
    )
    raw_df = deliveries.get_accepted_sales(validated_df).drop("file_name")

    def clean_and_validate() -> None:
        cleaning = Cleaning.of(raw_df)
        publish_clean_sales(warehouse, cleaning)
        clean_df = warehouse.table(CLEAN_TABLE)
        run_concurrently(
            spark,
            lambda: warehouse.save(
                "clean_validation", audits.validate_clean(raw_df, clean_df)
            ),
            lambda: audits.report_remaining_nulls(clean_df, warehouse),
            lambda: warehouse.save(
                "cleaning_audit",
                audits.cleaning_audit(raw_df, clean_df, cleaning.repairs.unit_fences),
            ),
        )

    run_concurrently(
        spark,
        clean_and_validate,
        lambda: deliveries.quarantine(
            validated_df, warehouse.path(deliveries.QUARANTINE)
        ),
        lambda: warehouse.save("raw_columns", profiling.describe_table(raw_df)),
        lambda: warehouse.save("raw_preview", preview(raw_df, ["date", "sale_id"])),
        lambda: warehouse.save("raw_nulls", profiling.null_profile(raw_df)),
        lambda: warehouse.save("raw_duplicates", profiling.duplicate_count(raw_df)),
        lambda: warehouse.save(
            "raw_outliers", profiling.iqr_profile(raw_df, ["units_sold"])
        ),
    )
    return warehouse.table(CLEAN_TABLE)
