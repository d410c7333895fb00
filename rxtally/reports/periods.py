"""Revenue over time, grouped by the stored booking period. Periods without sales are omitted, not gap-filled."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, isnotnull, try_divide

from rxtally.functions.dates import month_label
from rxtally.functions.labels import growth_label
from rxtally.functions.money import (
    cast_to_doubles,
    in_millions,
    money_growth,
    money_mean,
    money_percent,
    money_sum,
)
from rxtally.functions.numbers import percent_of
from rxtally.operators.selection import arg_extreme, last_n
from rxtally.operators.windows import group_total, previous_value, cumulative_sum

MONTH_KEYS = ("year", "month")


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue and growth relative to the previous month with sales."""
    growth = money_growth(col("monthly_revenue"), col("prev_month_revenue"), 2)
    return (
        sales.groupBy(*MONTH_KEYS)
        .agg(
            money_sum("revenue").alias("monthly_revenue"),
            count("sale_id").alias("transactions"),
        )
        .withColumn("prev_month_revenue", previous_value("monthly_revenue", MONTH_KEYS))
        .select(
            *MONTH_KEYS,
            "monthly_revenue",
            "prev_month_revenue",
            growth.alias("mom_growth_pct"),
            "transactions",
        )
        .withColumns(cast_to_doubles("monthly_revenue", "prev_month_revenue"))
        .orderBy(*MONTH_KEYS)
    )


def recent_months(growth_report: DataFrame, n: int = 18) -> DataFrame:
    """Return the last `n` rows of `monthly_growth`. Growth is already computed, so the first row keeps its rate."""
    return last_n(growth_report, MONTH_KEYS, n)


def growth_summary(growth_report: DataFrame) -> DataFrame:
    """Summarize `monthly_growth` in one row: unweighted mean rate, and best and worst months (earliest on ties)."""
    fields = {"year": "year", "month": "month", "growth_pct": "mom_growth_pct"}
    extremes = (
        arg_extreme(
            col(source), "mom_growth_pct", MONTH_KEYS, highest=prefix == "best"
        ).alias(f"{prefix}_{field}")
        for prefix in ("best", "worst")
        for field, source in fields.items()
    )
    return growth_report.agg(
        avg("mom_growth_pct").alias("avg_mom_growth_pct"), *extremes
    )


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue as one series per year, flagging Q4 months."""
    month = col("month")
    return (
        sales.groupBy(*MONTH_KEYS)
        .agg(
            month_label(month).alias("month_name"),
            month.between(10, 12).alias("is_q4"),
            money_sum("revenue").alias("total_revenue"),
        )
        .withColumns(
            {
                "revenue_millions": in_millions(col("total_revenue")),
                **cast_to_doubles("total_revenue"),
            }
        )
        .orderBy(*MONTH_KEYS)
    )


def quarterly_summary(sales: DataFrame) -> DataFrame:
    """Compute revenue, active reps, average deal size, YTD revenue and share of annual revenue per quarter."""
    annual_revenue = group_total("quarterly_revenue", ["year"])
    annual_metrics = {
        "cumulative_revenue_ytd": cumulative_sum(
            "quarterly_revenue", ["quarter"], ["year"]
        ).cast("double"),
        "pct_of_annual_revenue": money_percent(
            col("quarterly_revenue"), annual_revenue, 1
        ),
    }
    return (
        sales.groupBy("year", "quarter")
        .agg(
            money_sum("revenue").alias("quarterly_revenue"),
            count("sale_id").alias("transactions"),
            count_distinct("rep_name").alias("active_reps"),
            F.round(money_mean("revenue"), 2).alias("avg_deal_size"),
        )
        .withColumns(
            annual_metrics | cast_to_doubles("quarterly_revenue", "avg_deal_size")
        )
        .orderBy("year", "quarter")
    )


def yearly_growth(frame: DataFrame, amount: str = "revenue") -> DataFrame:
    """Sum `amount` per year and compute growth over the previous available year. Accepts sales or subtotals."""
    total = col("total_revenue")
    prev_total = col("earlier")
    return (
        frame.groupBy("year")
        .agg(money_sum(amount).alias("total_revenue"))
        .withColumn("earlier", previous_value("total_revenue", ["year"]))
        .select(
            "year",
            total.cast("double").alias("total_revenue"),
            percent_of(total - prev_total, prev_total).alias("yoy_growth_pct"),
            growth_label(total, prev_total).alias("growth_label"),
        )
        .orderBy("year")
    )


def transactions_by_year(sales: DataFrame) -> DataFrame:
    """Count sales with a non-null `sale_id` per year."""
    return (
        sales.groupBy("year")
        .agg(count("sale_id").alias("transactions"))
        .orderBy("year")
    )


def class_seasonality(sales: DataFrame) -> DataFrame:
    """Compute average units per drug class and calendar month, and a seasonal index relative to the class mean.

    Each month is averaged only over the years in which it had sales, so missing data is not mistaken for low demand.
    """
    year_count = count_distinct("year")
    class_mean = avg("avg_monthly_units").over(Window.partitionBy("drug_class"))
    return (
        sales.where(isnotnull("units_sold"))
        .groupBy("drug_class", "month")
        .agg(
            year_count.alias("years_seen"),
            (F.sum("units_sold") / year_count).alias("avg_monthly_units"),
        )
        .withColumn("seasonal_index", try_divide("avg_monthly_units", class_mean))
    )
