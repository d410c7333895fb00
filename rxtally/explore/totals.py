"""Aggregation queries: totals, counts and ranges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from rxtally.functions.dates import month_label
from rxtally.functions.labels import (
    currency_label,
    concat_distinct_values,
    millions_label,
)
from rxtally.functions.money import money_mean, money_sum
from rxtally.functions.numbers import percent_of
from rxtally.operators.bitmaps import count_distinct_by
from rxtally.operators.quantiles import Distribution
from rxtally.schema import MEASURE_COLUMNS
from rxtally.sources.datasets import read_sales


def manager_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue and target revenue by manager and year."""
    agg_exprs = (
        money_sum(name).cast("double").alias(name)
        for name in ("revenue", "target_revenue")
    )
    return read_sales(spark, data_dir).groupBy("manager", "year").agg(*agg_exprs)


def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and non-null sale ids by region and channel."""
    agg_exprs = count("*").alias("row_count"), count("sale_id").alias("transactions")
    return read_sales(spark, data_dir).groupBy("region", "channel").agg(*agg_exprs)


def average_sale_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean units and revenue per sale for each drug class."""
    agg_exprs = avg("units_sold").alias("avg_units"), money_mean("revenue").cast(
        "double"
    ).alias("avg_revenue")
    return read_sales(spark, data_dir).groupBy("drug_class").agg(*agg_exprs)


def value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum of the date column and each measure column."""
    agg_funcs = {"min": F.min, "max": F.max}
    agg_exprs = (
        func(name).alias(f"{agg}_{name}")
        for name in ("date", *MEASURE_COLUMNS)
        for agg, func in agg_funcs.items()
    )
    return read_sales(spark, data_dir).agg(*agg_exprs)


def drugs_per_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct drugs and distinct sale dates per rep."""
    return count_distinct_by(
        read_sales(spark, data_dir),
        ["rep_name"],
        {"drugs": "drug_name", "selling_days": "date"},
    )


def selling_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null rep names in the sales table."""
    return read_sales(spark, data_dir).select("rep_name").dropna().distinct()


def deal_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of revenue per sale."""
    probabilities = {
        f"p{percentile}": percentile / 100 for percentile in (1, 10, 25, 50, 75, 90, 99)
    }
    return Distribution.scanning(read_sales(spark, data_dir), "revenue").quantiles(
        probabilities
    )


def median_deal_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median revenue per sale for each region."""
    return Distribution.scanning(
        read_sales(spark, data_dir), "revenue", ["region"]
    ).quantiles({"median": 0.5})


def daily_revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of days with sales and the mean and maximum daily revenue for each booking year."""
    daily_revenue_df = (
        read_sales(spark, data_dir)
        .groupBy("year", "date")
        .agg(money_sum("revenue").alias("revenue"))
    )
    return daily_revenue_df.groupBy("year").agg(
        count("*").alias("selling_days"),
        (F.sum("revenue").cast("double") / count("revenue")).alias("average_day"),
        F.max("revenue").cast("double").alias("best_day"),
    )


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drug's return rate as a percentage of its sales with non-null units."""
    return_pct = percent_of(count_if(col("units_sold") < 0), count("units_sold"))
    return (
        read_sales(spark, data_dir)
        .groupBy("drug_name")
        .agg(return_pct.alias("return_pct"))
    )


def class_revenue_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each drug class's total revenue as currency strings, in full and in millions."""
    total_revenue = money_sum("revenue")
    labels = currency_label(total_revenue).alias("in_full"), millions_label(
        total_revenue
    ).alias("in_millions")
    return read_sales(spark, data_dir).groupBy("drug_class").agg(*labels)


def sales_by_calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by calendar month across all years."""
    month_name = month_label(col("month")).alias("month_name")
    return (
        read_sales(spark, data_dir)
        .groupBy("month")
        .agg(month_name, count("*").alias("sales"))
        .orderBy("month")
    )


def managers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each region's distinct manager names into a single string."""
    managers_df = read_sales(spark, data_dir).select("region", "manager").distinct()
    return managers_df.groupBy("region").agg(
        concat_distinct_values(col("manager")).alias("managers")
    )


def rep_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active reps by year and cohort (year of first sale), using chained CTEs."""
    query = """
        WITH rep_years AS (SELECT DISTINCT rep_name, year FROM {sales} WHERE rep_name IS NOT NULL),
        careers AS (SELECT year, min(year) OVER (PARTITION BY rep_name) AS first_year FROM rep_years)
        SELECT first_year, year, count(*) AS reps FROM careers GROUP BY first_year, year"""
    return spark.sql(query, sales=read_sales(spark, data_dir))
