"""Entry points that build reports directly from the raw sales in a dataset directory.

Each call reruns the cleaning. To run several reports, persist the cleaned table once with `rxtally.plans.phases`.
"""

from pyspark.sql import DataFrame, SparkSession

from rxtally.quality import cleaning
from rxtally.quality.queries import clean_sales, deduplicate
from rxtally.reports import (
    coverage,
    dashboard,
    drugs,
    monitoring,
    periods,
    regions,
    reps,
)
from rxtally.rules import volumes
from rxtally.sources.datasets import read_sales, read_table
from rxtally.sources.master_data import MasterData
from rxtally.sources.warehouse import Warehouse

_REP_COLUMNS = (*reps.REP_KEY_COLUMNS, "target_revenue")


def region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which regions drive revenue."""
    return regions.region_sales(clean_sales(spark, data_dir, ["region", "sale_id"]))


def region_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions with the highest and lowest revenue."""
    return regions.get_top_and_bottom_regions(region_sales(spark, data_dir))


def region_revenue_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per region formatted as currency."""
    return regions.region_revenue_labels(clean_sales(spark, data_dir, ["region"]))


def region_vs_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's revenue with the average across regions."""
    return regions.region_vs_average(clean_sales(spark, data_dir, ["region"]))


def territory_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per rep and revenue-proportional headcount by year and region."""
    return regions.compute_territory_productivity(
        clean_sales(spark, data_dir, ["year", "region", "rep_name"])
    )


def market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's market penetration and rep headcount for the latest year."""
    postings, accounts = (
        read_table(spark, data_dir, name)
        for name in ("rep_postings", "market_potential")
    )
    return coverage.market_coverage(
        clean_sales(spark, data_dir, ["year", "region"]), postings, accounts
    )


def sales_outside_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked sales whose rep was not assigned to the sale's region on the sale date."""
    return coverage.sales_outside_postings(
        read_sales(spark, data_dir), read_table(spark, data_dir, "rep_postings")
    )


def top_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drugs in the top three revenue ranks of each region."""
    return drugs.top_drugs(clean_sales(spark, data_dir, ["region"]))


def leading_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drug with the highest total revenue across the regions where it ranks first."""
    return drugs.leading_drug(top_drugs(spark, data_dir))


def top_drugs_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drugs by revenue."""
    return drugs.top_drugs_overall(clean_sales(spark, data_dir, []))


def class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and revenue share per drug class."""
    return drugs.class_share(clean_sales(spark, data_dir, []))


def get_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each drug class's yearly revenue by channel."""
    return drugs.channel_mix(
        clean_sales(spark, data_dir, ["year", "channel", "sale_id"])
    )


def drug_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drug's share of its class by volume and revenue, per region and year."""
    return drugs.drug_market_share(clean_sales(spark, data_dir, ["year", "region"]))


def drug_region_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in booked revenue per drug and region."""
    return drugs.drug_region_growth(deduplicate(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each drug class's yearly growth into the effects of volume, price and new or discontinued drugs."""
    return drugs.price_volume_bridge(clean_sales(spark, data_dir, ["year"]))


def running_drug_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its drug's year-to-date booked revenue."""
    return drugs.running_drug_revenue(
        cleaning.deduplicate(read_sales(spark, data_dir), reused=True)
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and month-over-month growth."""
    return periods.monthly_growth(
        clean_sales(spark, data_dir, ["year", "month", "sale_id"])
    )


def recent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and growth for the latest 18 months with sales."""
    return periods.recent_months(monthly_growth(spark, data_dir))


def growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average monthly growth and the best and worst months."""
    return periods.growth_summary(monthly_growth(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue as one series per year."""
    return periods.monthly_trend(clean_sales(spark, data_dir, ["year", "month"]))


def quarterly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, active reps, average deal size and year-to-date revenue per quarter."""
    return periods.quarterly_summary(
        clean_sales(spark, data_dir, ["year", "quarter", "sale_id", "rep_name"])
    )


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly revenue and year-over-year growth."""
    return periods.yearly_growth(clean_sales(spark, data_dir, ["year"]))


def transactions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean transactions per year. Deduplication is sufficient, since repairs change neither IDs nor years."""
    return periods.transactions_by_year(deduplicate(spark, data_dir))


def class_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal index per drug class and calendar month."""
    return periods.class_seasonality(clean_sales(spark, data_dir, ["year", "month"]))


def rep_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rep's revenue against target, with a performance status and regional rank."""
    return reps.rep_performance(clean_sales(spark, data_dir, _REP_COLUMNS))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reps who met, nearly met or missed their targets."""
    return reps.status_distribution(
        reps.compute_rep_achievement(clean_sales(spark, data_dir, _REP_COLUMNS))
    )


def rep_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best and worst reps by target achievement."""
    return reps.get_best_and_worst_reps(
        reps.compute_rep_achievement(clean_sales(spark, data_dir, _REP_COLUMNS))
    )


def team_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rep results for each manager's team."""
    return reps.aggregate_by_team(
        reps.compute_rep_achievement(clean_sales(spark, data_dir, _REP_COLUMNS))
    )


def rep_achievement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute target achievement and band per rep and region for the achievement chart."""
    return reps.rep_achievement(
        clean_sales(spark, data_dir, ["rep_name", "region", "target_revenue"])
    )


def rep_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Pareto analysis of booked revenue across reps."""
    return reps.rep_pareto(deduplicate(spark, data_dir))


def rep_ytd_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rep's year-to-date booked revenue and target by month."""
    return reps.compute_rep_ytd_performance(deduplicate(spark, data_dir))


def rep_selling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rep's selling days, longest gap between sales and idle days."""
    return reps.compute_rep_selling_gaps(read_sales(spark, data_dir))


def rep_territory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each rep's region assignment history from sales."""
    return reps.build_rep_territory_history(deduplicate(spark, data_dir))


def dashboard_cube(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write totals for every dashboard filter combination to `dashboard_cube` and return the saved table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.save(
        "dashboard_cube", dashboard.dashboard_cube(clean_sales(spark, data_dir))
    )
    return warehouse.table("dashboard_cube")


def plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and actual volume and revenue per month, region and drug."""
    orders = volumes.enrich_volumes(
        read_table(spark, data_dir, "base_volumes"), MasterData.read(spark, data_dir)
    )
    sales = clean_sales(spark, data_dir, ["year", "month", "region"])
    return monitoring.plan_vs_actual(volumes.apply_factors(orders), sales)


def revenue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weeks where a drug's revenue in a region is an outlier against its rolling baseline."""
    return monitoring.revenue_alerts(clean_sales(spark, data_dir, ["date", "region"]))
