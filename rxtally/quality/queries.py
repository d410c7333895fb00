"""Profiling, cleaning and validation queries for the sales in a dataset directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from rxtally.quality import (
    audits,
    cleaning,
    conforming,
    consistency,
    drift,
    estimates,
    profiling,
)
from rxtally.schema import CATEGORY_COLUMNS, MEASURE_COLUMNS
from rxtally.sources.datasets import read_sales, read_table
from rxtally.sources.master_data import MasterData
from rxtally.sources.warehouse import Warehouse


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's shape and each column's type and distinct count."""
    return profiling.describe_table(read_sales(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw table's size, date range, categories, missing values and booked revenue in a single row."""
    return profiling.dataset_summary(read_sales(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each raw column that has nulls."""
    return profiling.null_profile(read_sales(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in the raw sales."""
    return profiling.duplicate_count(read_sales(spark, data_dir))


def iqr_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR fences and outlier counts for raw units and revenue."""
    return profiling.iqr_profile(read_sales(spark, data_dir), ["units_sold", "revenue"])


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each category value to reveal skew and misspellings."""
    return profiling.value_counts(read_sales(spark, data_dir), CATEGORY_COLUMNS)


def unit_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw sales whose `units_sold` is an outlier, for review."""
    return profiling.find_outliers(read_sales(spark, data_dir), "units_sold")


def drug_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each drug's prices after deduplication. Cleaning imputes missing prices with this median."""
    return profiling.drug_price_profile(
        cleaning.deduplicate(read_sales(spark, data_dir))
    )


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and IQR fences for all four measures."""
    return estimates.approx_iqr_fences(read_sales(spark, data_dir), MEASURE_COLUMNS)


def approx_group_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median units per drug class and median price per drug."""
    return estimates.approx_group_medians(
        read_sales(spark, data_dir), cleaning.IMPUTATION_GROUP_KEYS
    )


def approx_active_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reps selling each drug per quarter, per year and overall."""
    return estimates.approx_active_reps(read_sales(spark, data_dir))


def sale_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale IDs shared by rows with conflicting values."""
    return consistency.sale_id_conflicts(read_sales(spark, data_dir))


def calendar_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose booked period does not match their date."""
    return consistency.find_calendar_mismatches(read_sales(spark, data_dir))


def master_data_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that conflict with the product, territory or roster master data."""
    return consistency.master_data_violations(
        read_sales(spark, data_dir), MasterData.read(spark, data_dir)
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names that differ from a more frequent spelling only in case or whitespace, along with that spelling."""
    return consistency.find_spelling_variants(
        read_sales(spark, data_dir), CATEGORY_COLUMNS
    )


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a region has no sales, which suggests a missing data delivery."""
    return consistency.find_missing_months(
        read_sales(spark, data_dir), read_table(spark, data_dir, "territories")
    )


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicate rows from the raw sales."""
    return cleaning.deduplicate(read_sales(spark, data_dir))


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing units and prices in the raw sales with group medians and flag the imputed values."""
    return cleaning.impute_group_medians(read_sales(spark, data_dir))


def recompute_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute raw revenue as units times price, keeping the booked value in `stored_revenue`."""
    return cleaning.recompute_revenue(
        read_sales(spark, data_dir).withColumn("stored_revenue", col("revenue"))
    )


def winsorize_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip units and revenue in the raw sales to their IQR fences."""
    return cleaning.winsorize_iqr(
        read_sales(spark, data_dir), ["units_sold", "revenue"]
    )


def clean_sales(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the cleaned sales used by the reports."""
    return cleaning.clean_sales(read_sales(spark, data_dir), columns)


def validate_clean(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report totals, ranges and remaining issues in the cleaned sales. Null counts per column are logged and saved."""
    cleaning_run = cleaning.Cleaning.of(read_sales(spark, data_dir))
    audits.report_remaining_nulls(
        cleaning_run.clean, warehouse or Warehouse.scratch(spark)
    )
    return audits.validate_clean(cleaning_run.raw, cleaning_run.clean)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, missing values, duplicates and unit outliers before and after cleaning."""
    cleaning_run = cleaning.Cleaning.of(read_sales(spark, data_dir))
    return audits.cleaning_audit(
        cleaning_run.raw, cleaning_run.clean, cleaning_run.repairs.unit_fences
    )


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booked revenue removed and adjusted by cleaning, per year and region."""
    return audits.cleaning_impact(cleaning.Cleaning.of(read_sales(spark, data_dir)))


def conform_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Conform names and classes to the master data, then save the conformed sales and any unmatched names."""
    warehouse = warehouse or Warehouse.scratch(spark)
    master_data = MasterData.read(spark, data_dir)
    warehouse.save(
        "conformed_sales",
        conforming.conform_sales(read_sales(spark, data_dir), master_data),
    )
    warehouse.save(
        "unlisted_names", conforming.unlisted_names(warehouse.table("conformed_sales"))
    )
    return warehouse.table("conformed_sales")
