"""Revenue by drug, class and channel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    expr,
    isnotnull,
    when,
    year,
    zeroifnull,
)

from rxtally.functions.money import (
    cast_to_doubles,
    in_millions,
    money_growth,
    money_percent,
    money_sum,
    money_sum_or_zero,
)
from rxtally.functions.numbers import percent_of, round_half_even
from rxtally.operators.joins import global_stat, join_lookup
from rxtally.operators.selection import top_k, top_ranks_per_group
from rxtally.operators.sizing import checkpoint, measure
from rxtally.operators.windows import (
    category_ordinal,
    dense_rank_within,
    group_total,
    previous_value,
    cumulative_sum,
)


def top_drugs(sales: DataFrame, n: int = 3) -> DataFrame:
    """Return the drugs in each region's top `n` revenue ranks. Ties share a rank, so there may be more than `n`."""
    totals = sales.groupBy("region", "drug_name", "drug_class").agg(
        money_sum("revenue").alias("total_revenue"),
        F.sum("units_sold").alias("total_units"),
    )
    return (
        top_ranks_per_group(totals, ["region"], "total_revenue", n)
        .select(
            "region", "rank", "drug_name", "drug_class", "total_revenue", "total_units"
        )
        .withColumns(cast_to_doubles("total_revenue"))
        .orderBy("region", "rank", "drug_name", "drug_class")
    )


def leading_drug(top_drug_report: DataFrame) -> DataFrame:
    """Return the drug with the highest total revenue across the regions where it ranks first in `top_drugs`.

    The number of regions it leads is not a ranking criterion.
    """
    top_ranked = top_drug_report.where("rank = 1").dropna(
        subset=["drug_name", "total_revenue"]
    )
    totals = top_ranked.groupBy("drug_name").agg(
        money_sum("total_revenue").alias("total_revenue")
    )
    return (
        top_k(totals, "total_revenue", ["drug_name"], 1)
        .drop("place")
        .withColumns(cast_to_doubles("total_revenue"))
    )


def top_drugs_overall(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` drugs by revenue. `class_ordinal` indexes their classes for a chart legend."""
    totals = sales.groupBy("drug_name", "drug_class").agg(
        money_sum("revenue").alias("total_revenue")
    )
    return (
        top_k(totals, "total_revenue", ["drug_name", "drug_class"], k)
        .select("place", "drug_name", "drug_class", "total_revenue")
        .withColumns(
            {
                "revenue_millions": in_millions(col("total_revenue")),
                **cast_to_doubles("total_revenue"),
            }
        )
        .transform(category_ordinal, "drug_class", "place", "class_ordinal")
        .orderBy("place")
    )


def class_share(sales: DataFrame) -> DataFrame:
    """Return each drug class's revenue and revenue share, in descending order.

    Shares are rounded to 1 decimal place and are not adjusted to sum to 100.
    """
    share = money_percent(
        col("total_revenue"), group_total("total_revenue"), 1, half_even=True
    )
    return (
        sales.groupBy("drug_class")
        .agg(money_sum("revenue").alias("total_revenue"))
        .withColumns({"share_pct": share, **cast_to_doubles("total_revenue")})
        .orderBy(desc_nulls_last("total_revenue"), asc_nulls_last("drug_class"))
    )


def channel_mix(sales: DataFrame) -> DataFrame:
    """Compute each channel's share of revenue per year and drug class."""
    share = percent_of(
        col("total_revenue"), group_total("total_revenue", ["year", "drug_class"])
    )
    return (
        sales.groupBy("year", "drug_class", "channel")
        .agg(
            count("sale_id").alias("transactions"),
            F.sum("units_sold").alias("total_units"),
            money_sum("revenue").alias("total_revenue"),
        )
        .withColumns({"share_pct": share, **cast_to_doubles("total_revenue")})
    )


def drug_market_share(sales: DataFrame) -> DataFrame:
    """Compute each drug's share and rank by units and by revenue within its market (year, region and drug class)."""
    market_keys = ["year", "region", "drug_class"]
    market_metrics = {
        "unit_share_pct": percent_of(
            col("total_units"), group_total("total_units", market_keys)
        ),
        "revenue_share_pct": percent_of(
            col("total_revenue"), group_total("total_revenue", market_keys)
        ),
        "unit_rank": dense_rank_within("total_units", market_keys),
        "revenue_rank": dense_rank_within("total_revenue", market_keys),
    }
    return (
        sales.dropna(subset=["drug_name", "drug_class"])
        .groupBy(*market_keys, "drug_name")
        .agg(
            zeroifnull(F.sum("units_sold")).alias("total_units"),
            money_sum_or_zero("revenue").alias("total_revenue"),
        )
        .withColumns(market_metrics | cast_to_doubles("total_revenue"))
    )


def drug_region_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue per drug and region, with month-over-month and year-over-year growth.

    Month-over-month growth is measured against the previous month that had sales.
    """
    series_keys = ["drug_name", "region"]
    revenue = col("monthly_revenue")
    prior_year_window = (
        Window.partitionBy(*series_keys).orderBy("month_no").rangeBetween(-12, -12)
    )
    growth_metrics = {
        "mom_growth_pct": money_growth(
            revenue, previous_value("monthly_revenue", ["month_no"], series_keys), 2
        ),
        "yoy_growth_pct": money_growth(
            revenue, F.max(revenue).over(prior_year_window), 2
        ),
    }
    return (
        sales.groupBy(*series_keys, "year", "month")
        .agg(money_sum("revenue").alias("monthly_revenue"))
        .withColumn("month_no", col("year").cast("long") * 12 + col("month"))
        .withColumns(growth_metrics | cast_to_doubles("monthly_revenue"))
        .drop("month_no")
    )


def price_volume_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each drug class's year-over-year revenue change into volume, price and portfolio effects.

    For a drug with positive units in both years, `volume_effect` is its change in units at the prior year's average
    price and `price_effect` is the remainder. The change for any other drug, such as a new or discontinued one, is
    `portfolio_effect`. The three effects sum exactly to the total change.
    """
    drug_keys = ["drug_class", "drug_name"]
    yearly = checkpoint(
        sales.where(isnotnull("revenue"))
        .groupBy(*drug_keys, "year")
        .agg(F.sum("units_sold").alias("units"), money_sum("revenue").alias("revenue"))
    )
    prior_year = yearly.selectExpr(
        *drug_keys,
        "year + 1 AS year",
        "units AS prior_units",
        "revenue AS prior_revenue"
    )
    agg_exprs = (
        zeroifnull(F.sum(name)).alias(name)
        for name in ("units", "revenue", "prior_units", "prior_revenue")
    )
    is_comparable = expr("units > 0 AND prior_units > 0")
    revenue_change = col("revenue") - col("prior_revenue")
    drug_volume_effect = round_half_even(
        expr("(units - prior_units) * double(prior_revenue) / prior_units"), 2
    )
    volume_effect = money_sum_or_zero(when(is_comparable, drug_volume_effect))
    bridge_metrics = {
        "prior_revenue": F.sum("prior_revenue"),
        "volume_effect": volume_effect,
        "price_effect": F.sum(when(is_comparable, revenue_change).otherwise(0))
        - volume_effect,
        "portfolio_effect": F.sum(when(is_comparable, 0).otherwise(revenue_change)),
        "revenue": F.sum("revenue"),
    }
    return (
        yearly.unionByName(prior_year, allowMissingColumns=True)
        .where(
            col("year").between(
                global_stat(yearly, F.min("year") + 1),
                global_stat(yearly, F.max("year")),
            )
        )
        .groupBy(*drug_keys, "year")
        .agg(*agg_exprs)
        .groupBy("drug_class", "year")
        .agg(
            *(
                metric.cast("double").alias(name)
                for name, metric in bridge_metrics.items()
            )
        )
    )


def running_drug_revenue(sales: DataFrame) -> DataFrame:
    """Return each sale with its drug's year-to-date revenue through that day and its share of the drug's annual total.

    The running total is computed on daily aggregates and joined back, so a high-volume drug's sales never have to fit
    in a single task.
    """
    partition_keys = ["drug_name", "date_year"]
    daily_totals = (
        sales.groupBy("drug_name", "date")
        .agg(money_sum("revenue").alias("day_revenue"))
        .withColumn("date_year", year("date"))
        .select(
            "drug_name",
            "date",
            cumulative_sum("day_revenue", ["date"], partition_keys)
            .cast("double")
            .alias("ytd_revenue"),
            group_total("day_revenue", partition_keys)
            .cast("double")
            .alias("year_revenue"),
        )
    )
    share = percent_of(col("revenue"), col("year_revenue"))
    return join_lookup(sales, measure(daily_totals), ["drug_name", "date"]).select(
        "sale_id",
        "date",
        "drug_name",
        "revenue",
        "ytd_revenue",
        share.alias("share_of_year_pct"),
    )
