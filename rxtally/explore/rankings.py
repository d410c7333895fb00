"""Ranking and window queries: top-N, ranks, period-over-period comparisons and running totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rxtally.functions.money import (
    cast_to_doubles,
    money_growth,
    money_percent,
    money_sum,
)
from rxtally.operators import selection, windows
from rxtally.operators.ordered import rank_within_groups
from rxtally.sources.datasets import read_sales


def _revenue_by(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return (
        read_sales(spark, data_dir)
        .groupBy(*keys)
        .agg(money_sum("revenue").alias("revenue"))
    )


def first_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three earliest sales as a preview of the table."""
    return selection.preview(read_sales(spark, data_dir), ["date", "sale_id"])


def top_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten reps by revenue."""
    rep_revenue_df = _revenue_by(spark, data_dir, "rep_name").dropna(subset="rep_name")
    return selection.top_k(rep_revenue_df, "revenue", ["rep_name"], 10).withColumns(
        cast_to_doubles("revenue")
    )


def latest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue for the 30 most recent days with sales."""
    return selection.last_n(
        _revenue_by(spark, data_dir, "date").withColumns(cast_to_doubles("revenue")),
        ["date"],
        30,
    )


def top_drugs_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drugs in the top three revenue ranks of each drug class, including ties."""
    revenue_df = _revenue_by(spark, data_dir, "drug_class", "drug_name")
    return selection.top_ranks_per_group(
        revenue_df, ["drug_class"], "revenue", 3
    ).withColumns(cast_to_doubles("revenue"))


def best_and_worst_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with the highest and lowest revenue."""
    daily_revenue_df = (
        _revenue_by(spark, data_dir, "date")
        .dropna()
        .withColumns(cast_to_doubles("revenue"))
    )
    return selection.top_and_bottom_rows(
        daily_revenue_df, "revenue", ["date"], ("best", "worst")
    )


def record_day_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's highest-revenue day, breaking ties by earliest date."""
    peak_date = selection.arg_extreme(col("date"), "revenue", ["date"]).alias("date")
    daily_revenue_df = _revenue_by(spark, data_dir, "region", "date")
    return daily_revenue_df.groupBy("region").agg(
        peak_date, F.max("revenue").cast("double").alias("revenue")
    )


def class_ranks_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense-rank drug classes by revenue within each year."""
    rank_cols = {"rank": windows.dense_rank_within("revenue", ["year"])}
    return _revenue_by(spark, data_dir, "year", "drug_class").withColumns(
        rank_cols | cast_to_doubles("revenue")
    )


def sale_ranks_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sales by units sold within each region."""
    return rank_within_groups(
        read_sales(spark, data_dir).select("sale_id", "region", "units_sold"),
        ["region"],
        "units_sold",
    )


def previous_quarter_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's quarterly revenue alongside the revenue of its previous quarter with sales."""
    lag_cols = {
        "previous_revenue": windows.previous_value(
            "revenue", ["year", "quarter"], ["region"]
        ).cast("double")
    }
    return _revenue_by(spark, data_dir, "region", "year", "quarter").withColumns(
        lag_cols | cast_to_doubles("revenue")
    )


def region_revenue_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date revenue by region and month."""
    ytd_cols = {
        "ytd_revenue": windows.cumulative_sum(
            "revenue", ["month"], ["region", "year"]
        ).cast("double")
    }
    return _revenue_by(spark, data_dir, "region", "year", "month").withColumns(
        ytd_cols | cast_to_doubles("revenue")
    )


def class_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drug class's share of revenue within each region."""
    share_cols = {
        "share_pct": money_percent(
            col("revenue"), windows.group_total("revenue", ["region"]), 2
        )
    }
    return _revenue_by(spark, data_dir, "region", "drug_class").withColumns(
        share_cols | cast_to_doubles("revenue")
    )


def class_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drug class's annual revenue and growth over its previous year with sales."""
    previous_revenue = windows.previous_value("revenue", ["year"], ["drug_class"])
    growth_cols = {"growth_pct": money_growth(col("revenue"), previous_revenue, 2)}
    return _revenue_by(spark, data_dir, "drug_class", "year").withColumns(
        growth_cols | cast_to_doubles("revenue")
    )


def class_launch_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drug's first sale date and a zero-based class ordinal, ordered by each class's first sale."""
    launches_df = (
        read_sales(spark, data_dir)
        .groupBy("drug_name", "drug_class")
        .agg(F.min("date").alias("launch_date"))
    )
    return windows.category_ordinal(
        launches_df, "drug_class", "launch_date", "class_ordinal"
    )
