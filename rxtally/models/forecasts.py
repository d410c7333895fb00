"""Revenue forecasts: a linear trend on yearly totals, and a seasonal forecast per drug class."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    first,
    greatest,
    grouping,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    log,
    regr_intercept,
    regr_slope,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from rxtally.functions.money import cast_to_doubles, money_sum, money_sum_or_zero
from rxtally.operators.sizing import checkpoint

# Sales count at which a month's own estimate and its centred three-month average are weighted equally.
# A month with no sales uses the average alone.
SMOOTHING_SALES = 200


def forecast_revenue(sales: DataFrame) -> DataFrame:
    """Forecast next year's revenue for the company and each region by linear regression on yearly totals."""
    yearly_totals = (
        sales.where(isnotnull("revenue"))
        .groupBy("region", "year")
        .agg(money_sum("revenue").alias("revenue"))
        .groupingSets([["year"], ["region", "year"]], "region", "year")
        .agg(
            when(grouping("region") == 1, "company").otherwise("region").alias("scope"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
        .where("scope = 'company' OR region IS NOT NULL")
        .withColumn("forecast_year", F.max("year").over(Window.partitionBy()) + 1)
    )
    # Measure years relative to the forecast year so that the intercept is the forecast.
    year_offset = col("year") - col("forecast_year")
    return yearly_totals.groupBy("scope", "region").agg(
        count("*").cast("int").alias("years_used"),
        regr_slope("revenue", year_offset).alias("yearly_slope"),
        F.max("forecast_year").alias("forecast_year"),
        regr_intercept("revenue", year_offset).alias("forecast_revenue"),
    )


def seasonal_revenue_forecast(sales: DataFrame) -> DataFrame:
    """Forecast each class's monthly revenue for the latest year from earlier years, and return it with the actuals.

    A month's forecast is its historical revenue projected along the company trend, smoothed with adjacent months
    when it has few sales. A month absent from the whole table is treated as missing data, not as zero demand.
    """
    monthly = checkpoint(
        sales.groupBy("drug_class", "year", "month").agg(
            money_sum_or_zero("revenue").alias("revenue"), count("*").alias("sales")
        )
    )
    latest_year = lit(monthly.agg(F.max("year")).first()[0]).cast("int")
    history = monthly.where(col("year") < latest_year)
    past_totals = history.groupBy("drug_class", "month").agg(
        F.sum("revenue").alias("past"), F.sum("sales").alias("sales")
    )
    actuals = monthly.where(col("year") == latest_year).selectExpr(
        "drug_class", "month", "revenue AS actual_revenue"
    )
    return (
        history.select("drug_class")
        .dropna()
        .distinct()
        .withColumn("month", explode(sequence(lit(1), lit(12))))
        .join(_trend_weights(history, latest_year), "month", "left")
        .join(past_totals, ["drug_class", "month"], "left")
        .join(actuals, ["drug_class", "month"], "left")
        .fillna(0, ["past", "sales", "actual_revenue"])
        .withColumn("carried", try_divide(col("past").cast("double"), "trend_weight"))
        .select(
            "drug_class",
            latest_year.alias("year"),
            "month",
            "actual_revenue",
            _smooth_adjacent_months().alias("forecast_revenue"),
        )
        .withColumns(cast_to_doubles("actual_revenue"))
    )


def _trend_weights(history: DataFrame, latest_year: Column) -> DataFrame:
    """Return each calendar month's ratio of total historical to latest-year revenue, as implied by the company trend.

    Growth is the pooled slope of log revenue within calendar months, so seasonality and partial years do not bias it.
    """
    log_revenue = log(col("revenue").cast("double"))
    year = when(log_revenue.isNotNull(), col("year"))
    global_window = Window.orderBy("year", "month").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        history.groupBy("year", "month")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("offset", year - avg(year).over(Window.partitionBy("month")))
        .withColumn(
            "growth", zeroifnull(regr_slope(log_revenue, "offset").over(global_window))
        )
        .groupBy("month")
        .agg(
            F.sum(exp(col("growth") * (col("year") - latest_year))).alias(
                "trend_weight"
            )
        )
    )


def _smooth_adjacent_months() -> Column:
    """Blend the projected revenue (`carried`) with that of adjacent months, wrapping from December to January."""
    window = Window.partitionBy("drug_class").orderBy("month")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    projected = col("carried")
    month = col("month")
    preceding = when(month == 1, last(projected).over(full_window)).otherwise(
        lag(projected).over(window)
    )
    following = when(month == 12, first(projected).over(full_window)).otherwise(
        lead(projected).over(window)
    )
    weight = col("sales") / (col("sales") + SMOOTHING_SALES)
    blended = (
        weight * projected + (1 - weight) * (preceding + projected + following) / 3
    )
    forecast = coalesce(
        blended,
        projected,
        (preceding + following) / 2,
        avg(projected).over(full_window),
    )
    return F.round(greatest(forecast, lit(0.0)), 2)
