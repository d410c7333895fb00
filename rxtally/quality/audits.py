"""Audits of cleaning changes and remaining data quality issues. Findings are reported and never fail a job."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, try_divide

from rxtally.functions.money import (
    cast_to_doubles,
    money_sum_as_double,
    money_sum_or_zero,
)
from rxtally.operators.distinct import count_rows_per_id, count_duplicate_rows
from rxtally.operators.joins import global_stat, join_null_safe
from rxtally.operators.quantiles import Fences
from rxtally.quality.cleaning import Cleaning
from rxtally.quality.profiling import null_profile, row_count, compute_table_metrics
from rxtally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _count_null_cells(df: DataFrame) -> Column:
    return count("*") * len(df.columns) - sum(map(count, df.columns))


def report_remaining_nulls(clean: DataFrame, warehouse: Warehouse) -> None:
    """Save the null profile as the `remaining_nulls` table and log a warning for each column that still has nulls."""
    warehouse.save("remaining_nulls", null_profile(clean))
    for row in warehouse.table("remaining_nulls").take(len(clean.columns)):
        log.warning("%s still has %d nulls (%.2f %%)", *row)


def validate_clean(
    raw: DataFrame, clean: DataFrame, copies: DataFrame | None = None
) -> DataFrame:
    """Return a one-row summary of the clean table: row count, remaining nulls, duplicate IDs, totals and ranges.

    Pass the clean table's stored `count_copies` result as `copies`, if available, to avoid shuffling its IDs.
    """
    if copies is None:
        id_counts = clean.where(isnotnull("sale_id")).groupBy("sale_id").count()
    else:
        id_counts = count_rows_per_id(copies, "sale_id")
    total_revenue = money_sum_as_double("revenue")
    null_counts = {
        "missing_cells": _count_null_cells(clean),
        "missing_ids": count_if(isnull("sale_id")),
        "missing_units": count_if(isnull("units_sold")),
        "missing_prices": count_if(isnull("unit_price")),
    }
    summary_stats = {
        "total_revenue": total_revenue,
        "avg_revenue": try_divide(total_revenue, count("revenue")),
        "min_units": F.min("units_sold"),
        "max_units": F.max("units_sold"),
        "first_date": F.min("date"),
        "last_date": F.max("date"),
    }
    return compute_table_metrics(
        clean, {"row_count": count("*")} | null_counts | summary_stats
    ).select(
        "row_count",
        (row_count(raw) - col("row_count")).alias("rows_removed"),
        *null_counts,
        global_stat(id_counts, count_if(col("count") > 1)).alias("repeated_ids"),
        *summary_stats,
    )


def cleaning_audit(
    raw: DataFrame,
    clean: DataFrame,
    unit_fences: Fences,
    copies: DataFrame | None = None,
) -> DataFrame:
    """Return measured counts of rows, null cells, duplicates and unit outliers before and after cleaning.

    Pass the clean table's stored `count_copies` result as `copies`, if available.
    """

    def count_issues(
        sales: DataFrame, duplicate_count: Column, output_column: str
    ) -> DataFrame:
        metrics = {
            "total_rows": count("*"),
            "missing_values": _count_null_cells(sales),
            "unit_outliers": count_if(unit_fences.excludes("units_sold")),
        }
        counts = compute_table_metrics(sales, metrics).withColumn(
            "duplicate_rows", duplicate_count
        )
        return counts.unpivot([], counts.columns, "issue", output_column)

    # Cleaning keeps one row per distinct raw row. Repairs can introduce new duplicates, so recount them afterwards.
    before_df = count_issues(raw, col("total_rows") - row_count(clean), "before_count")
    return before_df.join(
        count_issues(
            clean, count_duplicate_rows(clean, "sale_id", copies), "after_count"
        ),
        "issue",
    )


def cleaning_impact(cleaning: Cleaning) -> DataFrame:
    """Reconcile raw to clean revenue by year and region: subtract duplicates and add the net effect of repairs."""
    group_keys = ["year", "region"]
    raw_totals = cleaning.raw.groupBy(*group_keys).agg(
        count("*").alias("raw_rows"), money_sum_or_zero("revenue").alias("raw_revenue")
    )
    clean_totals = (
        cleaning.repairs.apply(
            cleaning.distinct.withColumn("stored_revenue", col("revenue"))
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("clean_rows"),
            money_sum_or_zero("stored_revenue").alias("kept_revenue"),
            money_sum_or_zero("revenue").alias("clean_revenue"),
        )
    )
    impact_df = join_null_safe(raw_totals, clean_totals, group_keys).selectExpr(
        *group_keys,
        "raw_rows",
        "clean_rows",
        "raw_revenue",
        "raw_revenue - kept_revenue AS duplicate_revenue",
        "clean_revenue - kept_revenue AS repair_revenue",
        "clean_revenue",
    )
    return impact_df.withColumns(
        cast_to_doubles(
            "raw_revenue", "duplicate_revenue", "repair_revenue", "clean_revenue"
        )
    )
