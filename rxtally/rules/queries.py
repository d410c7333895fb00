"""Entry points that apply the planning rules to the tables in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from rxtally.operators import sampling
from rxtally.rules import assignment, defects, tiers, volumes
from rxtally.sources.datasets import read_sales, read_table
from rxtally.sources.master_data import MasterData


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "base_volumes")


def assign_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rep a tier based on their roster position within the region."""
    return tiers.assign_tiers(read_table(spark, data_dir, "roster"))


def set_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's target from its revenue and the rep's tier."""
    targets = tiers.set_targets(
        read_sales(spark, data_dir), read_table(spark, data_dir, "roster")
    )
    return targets.select(
        "sale_id", "date", "rep_name", "revenue", "tier", "new_target"
    )


def enrich_volumes(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Look up master data attributes for each planned order. With `strict`, an unmatched key fails the job."""
    orders = _read_orders(spark, data_dir)
    enriched = volumes.enrich_volumes(orders, MasterData.read(spark, data_dir), strict)
    return enriched.drop(*(name for name in orders.columns if name != "volume_id"))


def apply_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute planned units and revenue, adjusted for season, region, rep tier and yearly growth."""
    enriched = volumes.enrich_volumes(
        _read_orders(spark, data_dir), MasterData.read(spark, data_dir)
    )
    return volumes.apply_factors(enriched).select(
        "volume_id", "planned_units", "planned_revenue"
    )


def assign_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign planned orders to the hospital (40%) or pharmacy (60%) channel."""
    return assignment.assign_channels(
        _read_orders(spark, data_dir).select("volume_id", "drug_name", "region")
    )


def assign_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign planned orders to hospitals or pharmacies, weighted by their region's booked sale counts."""
    channel_sales = read_sales(spark, data_dir).where(
        col("channel").isin(*assignment.CHANNEL_SHARES)
    )
    channel_weights = channel_sales.groupBy("region", "channel").agg(
        count("*").alias("weight")
    )
    orders = _read_orders(spark, data_dir).select("volume_id", "region")
    return assignment.assign_weighted(orders, channel_weights, ["region"], "channel")


def assign_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order without a rep to a uniformly sampled rep from its region."""
    orders = _read_orders(spark, data_dir).select("volume_id", "region", "rep_name")
    return assignment.assign_reps(orders, read_table(spark, data_dir, "roster"))


def number_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate sequential transaction IDs for the planned orders."""
    return volumes.number_sales(_read_orders(spark, data_dir).select("volume_id"))


def plan_sales(
    spark: SparkSession, data_dir: str, noise_seed: int | None = None
) -> DataFrame:
    """Convert planned orders to complete sales rows by applying all planning rules. Noise is disabled by default."""
    return volumes.plan_sales(
        _read_orders(spark, data_dir),
        MasterData.read(spark, data_dir),
        noise_seed=noise_seed,
    )


def sample_disjoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four disjoint random samples of 20, 15, 5 and 10 sale IDs."""
    sizes = list(defects.DEFECT_COUNTS.values())
    return sampling.sample_disjoint(
        read_sales(spark, data_dir), "sale_id", sizes, defects.DEFECT_SEED
    )


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the planned orders with defects injected and labelled."""
    return defects.inject_defects(
        _read_orders(spark, data_dir), "volume_id", "base_units", "unit_price"
    )
