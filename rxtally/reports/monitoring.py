"""Reports on sales variance against the plan and on outliers against a rolling baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    date_sub,
    expr,
    lead,
    lit,
    size,
    sort_array,
    trunc,
    when,
    zeroifnull,
)

from rxtally.functions.money import cast_to_doubles, money_sum, money_sum_or_zero
from rxtally.functions.numbers import outside_range, percent_of
from rxtally.operators.joins import global_stat
from rxtally.operators.sizing import checkpoint

# One quarter. With 13 weeks, Q1 and Q3 are the 4th and 10th sorted values, so no interpolation is needed.
BASELINE_WEEKS = 13


def plan_vs_actual(planned_orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Compare planned and actual units and revenue per month, region and drug, including keys found on only one side.

    `planned_orders` must have demand factors applied. A null region or drug is its own group; null amounts count as 0.
    """
    keys = ["year", "month", "region", "drug_name"]
    is_order = col("is_order")
    planned = col("planned_revenue")
    actual = col("actual_revenue")
    order_rows = planned_orders.select(
        *keys, "planned_units", "planned_revenue", lit(True).alias("is_order")
    )
    sale_rows = sales.select(
        *keys, "units_sold", "revenue", lit(False).alias("is_order")
    )
    metrics = {
        "revenue_variance": (actual - planned).cast("double"),
        "achievement_pct": percent_of(actual, planned),
    }
    return (
        order_rows.unionByName(sale_rows, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            count_if(is_order).alias("planned_orders"),
            count_if(is_order & planned.isNull()).alias("unvalued_orders"),
            count_if(~is_order).alias("sale_rows"),
            zeroifnull(F.sum("planned_units")).alias("planned_units"),
            money_sum_or_zero(planned).alias("planned_revenue"),
            zeroifnull(F.sum("units_sold")).alias("actual_units"),
            money_sum_or_zero("revenue").alias("actual_revenue"),
        )
        .withColumns(metrics | cast_to_doubles("planned_revenue", "actual_revenue"))
    )


def revenue_alerts(sales: DataFrame) -> DataFrame:
    """Return weeks where a drug's revenue in a region is outside the 1.5 * IQR fences of the preceding 13 weeks.

    Weeks start on Monday, and weeks without sales are zero-filled. Each series runs from its first sale to the table's
    last complete week. Weeks with an incomplete baseline or a baseline IQR of zero are skipped.
    """
    series_keys = ["drug_name", "region"]
    weekly_sales = checkpoint(
        sales.dropna(subset=[*series_keys, "revenue"])
        .groupBy(*series_keys, trunc("date", "week").alias("sold_in"))
        .agg(money_sum("revenue").alias("revenue"), F.max("date").alias("last_date"))
    )
    last_complete_week = global_stat(
        weekly_sales, trunc(date_sub(F.max("last_date"), 6), "week")
    )
    next_sale_week = lead("sold_in").over(
        Window.partitionBy(*series_keys).orderBy("sold_in")
    )
    baseline_window = (
        Window.partitionBy(*series_keys)
        .orderBy("week_start")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    revenue, q1, q3 = col("weekly_revenue"), *(
        col("baseline")[BASELINE_WEEKS // 4 * n] for n in (1, 3)
    )
    iqr_margin = (q3 - q1) * 3 / 2
    is_outlier = (q3 > q1) & outside_range(revenue, q1 - iqr_margin, q3 + iqr_margin)
    return (
        weekly_sales.withColumn("last_week", last_complete_week)
        .where("sold_in <= last_week")
        .withColumn("quiet_until", coalesce(date_sub(next_sale_week, 7), "last_week"))
        .withColumn(
            "week_start",
            expr("explode(sequence(sold_in, quiet_until, INTERVAL 7 DAYS))"),
        )
        .withColumn("weekly_revenue", expr("if(week_start = sold_in, revenue, 0)"))
        .withColumn("baseline", sort_array(collect_list(revenue).over(baseline_window)))
        .where(when(size("baseline") == BASELINE_WEEKS, is_outlier))
        .select(
            *series_keys,
            "week_start",
            revenue.cast("double"),
            (q1 - iqr_margin).cast("double").alias("lower_fence"),
            (q3 + iqr_margin).cast("double").alias("upper_fence"),
            when(revenue < q1, "low").otherwise("high").alias("side"),
        )
    )
