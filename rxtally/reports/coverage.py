"""Sales force coverage reports based on rep postings and account revenue potential."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    dayofyear,
    greatest,
    least,
    lit,
    make_date,
    try_divide,
    zeroifnull,
)

from rxtally.functions.money import cast_to_doubles, money_sum, money_sum_or_zero
from rxtally.functions.numbers import percent_of
from rxtally.operators.intervals import merge_periods, filter_outside_periods

POSTING_KEYS = ("rep_name", "region")


def market_coverage(
    sales: DataFrame, postings: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute market potential, penetration and rep effort per region for the latest year in `sales`.

    `rep_years` counts each day a rep was posted to the region once, even if postings overlap. A high
    `potential_per_rep` with a low `penetration_pct` indicates an understaffed region. Rows with a null region are
    excluded, and `market_potential` is null where no account has an estimate.
    """
    year = lit(sales.agg(F.max("year")).first()[0]).cast("int")
    year_start = make_date(year, lit(1), lit(1))
    year_end = make_date(year, lit(12), lit(31))
    posted_days = (
        datediff(least("end_date", year_end), greatest("start_date", year_start)) + 1
    )
    source_dfs = (
        sales.where(col("year") == year).select("region", "revenue"),
        merge_periods(postings, POSTING_KEYS)
        .select("region", posted_days.alias("days"))
        .where("days > 0"),
        accounts.select("region", "account_id", "potential_revenue"),
    )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), source_dfs
        )
        .dropna(subset="region")
        .groupBy(year.alias("year"), "region")
        .agg(
            count("account_id").alias("accounts"),
            money_sum("potential_revenue").alias("market_potential"),
            money_sum_or_zero("revenue").alias("total_revenue"),
            (zeroifnull(F.sum("days")) / dayofyear(year_end)).alias("rep_years"),
        )
        .withColumns(cast_to_doubles("market_potential", "total_revenue"))
        .withColumn(
            "penetration_pct", percent_of(col("total_revenue"), col("market_potential"))
        )
        .withColumn("potential_per_rep", try_divide("market_potential", "rep_years"))
    )


def sales_outside_postings(sales: DataFrame, postings: DataFrame) -> DataFrame:
    """Find sales credited to a rep who was not posted to that region on the sale date, for attribution review.

    `posted_at_other_times` is false if the rep was never posted there. Sales with a null rep or region cannot be
    checked and are excluded.
    """
    attributed_sales = sales.dropna(subset=POSTING_KEYS).select(
        "sale_id", "date", *POSTING_KEYS, "revenue"
    )
    unmatched_sales = filter_outside_periods(
        attributed_sales, "date", postings, POSTING_KEYS
    )
    return unmatched_sales.withColumnRenamed("has_periods", "posted_at_other_times")
