"""Entry points that fit each model to the sales in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from rxtally.models import (
    demand,
    fences,
    forecasts,
    realignment,
    rep_tiers,
    target_miss,
    units,
)
from rxtally.quality import cleaning
from rxtally.quality.queries import clean_sales, deduplicate
from rxtally.sources.datasets import read_sales, read_table


def iterated_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute converged outlier fences for units sold per drug class."""
    return fences.compute_iterated_fences(
        deduplicate(spark, data_dir), "units_sold", ["drug_class"]
    )


def fit_demand_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate season, region and growth factors from the cleaned sales."""
    return demand.fit_demand_factors(
        clean_sales(spark, data_dir, ["year", "month", "region"])
    )


def learn_rep_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reps into weak, average and star tiers by sales volume."""
    return rep_tiers.learn_rep_tiers(
        clean_sales(spark, data_dir, ["year", "region", "rep_name"])
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's revenue from the linear trend, for the company and each region."""
    return forecasts.forecast_revenue(
        clean_sales(spark, data_dir, ["year", "month", "region"])
    )


def seasonal_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each class's monthly booked revenue a year ahead, holding out the latest year for evaluation."""
    return forecasts.seasonal_revenue_forecast(deduplicate(spark, data_dir))


def predict_missing_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict imputation values for missing units, holding out the latest year for evaluation."""
    sales = cleaning.deduplicate(read_sales(spark, data_dir), reused=True)
    features = [
        "year",
        "month",
        "drug_name",
        "drug_class",
        "region",
        "channel",
        "rep_name",
    ]
    return units.predict_missing_units(sales.select("sale_id", *features, "units_sold"))


def predict_target_miss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each rep's probability of missing a quarterly target, holding out the latest year for evaluation."""
    return target_miss.predict_target_miss(deduplicate(spark, data_dir))


def territory_realignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend which reps to move, add or release in each region to increase revenue."""
    roster = read_table(spark, data_dir, "roster")
    territories = read_table(spark, data_dir, "territories")
    sales = clean_sales(
        spark, data_dir, ["year", "region", "rep_name", "target_revenue"]
    )
    return realignment.realign_territories(sales, roster, territories)
