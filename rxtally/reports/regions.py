"""Revenue by region."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    try_divide,
)

from rxtally.functions.labels import currency_label, millions_label
from rxtally.functions.money import (
    cast_to_doubles,
    in_millions,
    money_mean,
    money_percent,
    money_sum,
    money_sum_or_zero,
)
from rxtally.operators.selection import top_and_bottom_rows
from rxtally.operators.windows import group_total


def _sum_revenue_by_region(sales: DataFrame) -> DataFrame:
    return sales.groupBy("region").agg(money_sum("revenue").alias("total_revenue"))


def region_sales(sales: DataFrame) -> DataFrame:
    """Compute transactions, units, revenue, average sale and revenue share per region, highest revenue first."""
    return (
        sales.groupBy("region")
        .agg(
            count("sale_id").alias("total_transactions"),
            F.sum("units_sold").alias("total_units"),
            money_sum("revenue").alias("total_revenue"),
            F.round(money_mean("revenue"), 2).alias("avg_revenue_per_sale"),
        )
        .withColumn(
            "revenue_share_pct",
            money_percent(col("total_revenue"), group_total("total_revenue"), 2),
        )
        .withColumns(cast_to_doubles("total_revenue", "avg_revenue_per_sale"))
        .orderBy(desc_nulls_last("total_revenue"), asc_nulls_last("region"))
    )


def get_top_and_bottom_regions(region_report: DataFrame) -> DataFrame:
    """Return the highest- and lowest-revenue rows of `region_sales`, labelled 'top' and 'weakest'."""
    extremes = top_and_bottom_rows(
        region_report, "total_revenue", ["region"], ("top", "weakest")
    )
    return extremes.select("extreme", "region", "total_revenue", "revenue_share_pct")


def region_revenue_labels(sales: DataFrame) -> DataFrame:
    """Return revenue per region formatted as currency, highest revenue first."""
    return (
        _sum_revenue_by_region(sales)
        .withColumns(
            {
                "revenue_label": currency_label(col("total_revenue")),
                **cast_to_doubles("total_revenue"),
            }
        )
        .orderBy(desc_nulls_last("total_revenue"), asc_nulls_last("region"))
    )


def region_vs_average(sales: DataFrame) -> DataFrame:
    """Compare each region's revenue in millions with the average across regions, lowest revenue first."""
    total = col("total_revenue")
    metrics = {
        "revenue_millions": in_millions(total),
        "avg_millions": in_millions(group_total("total_revenue"))
        / count(total).over(Window.partitionBy()),
        "revenue_label": millions_label(total),
    }
    return (
        _sum_revenue_by_region(sales)
        .withColumns(metrics | cast_to_doubles("total_revenue"))
        .orderBy(asc_nulls_last("total_revenue"), asc_nulls_last("region"))
    )


def compute_territory_productivity(sales: DataFrame) -> DataFrame:
    """Compute revenue per rep by year and region, and the headcount (`balanced_reps`) that would equalize it."""
    revenue = col("total_revenue").cast("double")
    annual_revenue_share = try_divide(
        revenue, group_total("total_revenue", ["year"]).cast("double")
    )
    return (
        sales.dropna(subset=["region", "rep_name"])
        .groupBy("year", "region")
        .agg(
            count_distinct("rep_name").alias("active_reps"),
            money_sum_or_zero("revenue").alias("total_revenue"),
        )
        .withColumns(
            {
                "total_revenue": revenue,
                "revenue_per_rep": revenue / col("active_reps"),
                "balanced_reps": group_total("active_reps", ["year"])
                * annual_revenue_share,
            }
        )
    )
