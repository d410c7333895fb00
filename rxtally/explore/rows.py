"""Row-level queries over sales, orders and reps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    date_add,
    datediff,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    make_date,
    monotonically_increasing_id,
    try_divide,
    when,
)

from rxtally.functions.bands import performance_status
from rxtally.functions.dates import calendar_parts, format_date, parse_date
from rxtally.functions.labels import format_id
from rxtally.functions.money import money_mean, money_percent
from rxtally.functions.numbers import (
    clip,
    outside_range,
    parse_number,
    percent_of,
    round_half_even,
    truncate_at_least,
)
from rxtally.operators.joins import attach_group_stat, enrich, global_stat
from rxtally.rules.tiers import assign_tiers
from rxtally.rules.volumes import MIN_BASE_UNITS
from rxtally.schema import MEASURE_COLUMNS
from rxtally.sources import deliveries
from rxtally.sources.datasets import read_delivered_lines, read_sales, read_table


def _read_sales_with_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    prices_df = read_sales(spark, data_dir).select("sale_id", "drug_name", "unit_price")
    return enrich(
        prices_df,
        read_table(spark, data_dir, "products").drop("drug_class"),
        ["drug_name"],
    )


def _read_delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.split_fields(read_delivered_lines(spark, data_dir)).where(
        "is_record"
    )


def target_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual minus target revenue for each sale."""
    gap = round_half_even(col("revenue") - col("target_revenue"), 2)
    return read_sales(spark, data_dir).select(
        "sale_id", "rep_name", col("revenue").alias("actual"), gap.alias("gap")
    )


def returned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select sales with negative or zero units (returns and empty orders)."""
    return read_sales(spark, data_dir).where(col("units_sold") <= 0)


def complete_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select sales where both units sold and unit price are non-null."""
    return read_sales(spark, data_dir).dropna(subset=["units_sold", "unit_price"])


def off_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select sales priced outside the drug's list price range, along with the range bounds."""
    is_out_of_range = outside_range(
        col("unit_price"), col("price_min"), col("price_max")
    )
    return _read_sales_with_list_prices(spark, data_dir).where(is_out_of_range)


def prices_within_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's unit price alongside that price clipped to the drug's list price range."""
    clipped = clip(col("unit_price"), col("price_min"), col("price_max"))
    return _read_sales_with_list_prices(spark, data_dir).select(
        "sale_id", "unit_price", clipped.alias("allowed_price")
    )


def fractional_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select sales with fractional units, along with the truncated integer value."""
    sales_df = read_sales(spark, data_dir).select("sale_id", "units_sold")
    return sales_df.withColumn("whole_units", col("units_sold").cast("long")).where(
        "whole_units != units_sold"
    )


def overprecise_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select sales priced to more than two decimal places, along with the rounded price that cleaning produces."""
    sales_df = read_sales(spark, data_dir).select("sale_id", "unit_price")
    return sales_df.withColumn("rounded", round_half_even(col("unit_price"), 2)).where(
        "rounded != unit_price"
    )


def implied_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's unit price and, where it is null, the price derived from revenue and units sold."""
    implied_price = when(
        isnull("unit_price"), round_half_even(try_divide("revenue", "units_sold"), 2)
    )
    return read_sales(spark, data_dir).select(
        "sale_id", "unit_price", implied_price.alias("implied_price")
    )


def sale_achievements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's revenue as a percentage of target, rounded half away from zero to one decimal place."""
    achievement_pct = money_percent(col("revenue"), col("target_revenue"), 1)
    return read_sales(spark, data_dir).select(
        "sale_id", "region", achievement_pct.alias("achievement_pct")
    )


def sales_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales by region and performance status, comparing each sale with its own target."""
    status = performance_status(col("achievement_pct")).alias("performance_status")
    return (
        sale_achievements(spark, data_dir)
        .groupBy("region", status)
        .agg(count("*").alias("sales"))
    )


def current_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manager recorded on each sale alongside the region's current manager."""
    managers_df = read_table(spark, data_dir, "territories").select(
        "region", col("manager").alias("current_manager")
    )
    return enrich(
        read_sales(spark, data_dir).select("sale_id", "region", "manager"),
        managers_df,
        ["region"],
    )


def seasonally_adjusted_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each sale's units by the seasonal factor for its drug class and month."""
    sales_df = read_sales(spark, data_dir).select(
        "sale_id", "drug_class", "month", "units_sold"
    )
    enriched_df = enrich(
        sales_df, read_table(spark, data_dir, "season_factors"), ["drug_class", "month"]
    )
    return enriched_df.withColumn("adjusted_units", try_divide("units_sold", "factor"))


def days_since_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the drug's launch date (its first sale) and the number of days since launch."""
    sales_df = read_sales(spark, data_dir).select("sale_id", "drug_name", "date")
    enriched_df = attach_group_stat(
        sales_df, ["drug_name"], F.min("date").alias("launch_date")
    )
    return enriched_df.withColumn("days_on_market", datediff("date", "launch_date"))


def sales_against_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's revenue as a percentage of the overall mean."""
    sales_df = read_sales(spark, data_dir)
    pct_of_average = percent_of(
        col("revenue"), global_stat(sales_df, money_mean("revenue"))
    )
    return sales_df.select("sale_id", "revenue", pct_of_average.alias("pct_of_average"))


def late_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select sales dated before their booking month, with the month-end preceding that month and the days late."""
    month_start = make_date("year", "month", lit(1))
    close_date = date_add(month_start, -1).alias("missed_close")
    days_late = datediff(month_start, "date").alias("days_late")
    return (
        read_sales(spark, data_dir)
        .select("sale_id", "date", close_date, days_late)
        .where("days_late > 0")
    )


def sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all sales by region, then by revenue descending."""
    # Break ties by row position to avoid skew: otherwise all duplicates of a sale would be sorted by a single task.
    sort_keys = (
        asc_nulls_last("region"),
        desc_nulls_last("revenue"),
        monotonically_increasing_id(),
    )
    return read_sales(spark, data_dir).orderBy(*sort_keys)


def sales_with_text_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales with dates formatted as ISO strings, for systems without a date type."""
    return read_sales(spark, data_dir).withColumn("date", format_date(col("date")))


def booked_and_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the booked sales with the accepted CSV records, keeping duplicates. Nothing is written."""
    accepted_df = deliveries.get_accepted_sales(
        deliveries.validate_lines(read_delivered_lines(spark, data_dir))
    )
    return read_sales(spark, data_dir).unionByName(accepted_df.drop("file_name"))


def unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each date string in the CSV deliveries that is not a valid ISO date."""
    value_counts_df = (
        _read_delivered_records(spark, data_dir)
        .groupBy(col("date").alias("text"))
        .count()
    )
    return value_counts_df.where(isnotnull("text") & parse_date(col("text")).isNull())


def unreadable_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each string that parses to null, per numeric column of the CSV deliveries."""
    unpivoted_df = _read_delivered_records(spark, data_dir).unpivot(
        [], list(MEASURE_COLUMNS), "column_name", "text"
    )
    invalid_df = unpivoted_df.where(
        isnotnull("text") & parse_number(col("text")).isNull()
    )
    return invalid_df.groupBy("column_name", "text").count()


def order_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the booking year, month and quarter for each planned order."""
    orders_df = read_table(spark, data_dir, "base_volumes").select("volume_id", "date")
    return orders_df.withColumns(calendar_parts(col("date")))


def order_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each planned order's units to an integer, with the minimum order quantity as a lower bound."""
    quantity = truncate_at_least(col("base_units"), MIN_BASE_UNITS)
    return read_table(spark, data_dir, "base_volumes").select(
        "volume_id", "base_units", quantity.alias("quantity")
    )


def order_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a display id for each planned order."""
    label = format_id(col("volume_id"), prefix="ORD-")
    return read_table(spark, data_dir, "base_volumes").select(
        "volume_id", label.alias("order_label")
    )


def rep_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denormalized master data for each rep: region, tier, manager and regional demand factor."""
    reps_df = assign_tiers(read_table(spark, data_dir, "roster"))
    return enrich(reps_df, read_table(spark, data_dir, "territories"), ["region"])
