"""Derive performance tiers from the roster and compute tier-based sales targets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rxtally.functions.draws import uniform
from rxtally.functions.numbers import round_half_even
from rxtally.operators.joins import attach_group_stat, enrich
from rxtally.operators.sizing import measure

# Each tier's sales multiplier relative to an average rep, and its target as a multiple of revenue.
STAR_TIER, AVERAGE_TIER, WEAK_TIER = 1.5, 1.0, 0.7
STAR_TARGET = 0.95
AVERAGE_TARGET = 1.05
WEAK_TARGET = 1.15
# Range of the optional noise multiplier applied to targets.
TARGET_NOISE_RANGE = (0.92, 1.08)


def assign_tiers(roster: DataFrame) -> DataFrame:
    """Assign `tier` by roster position per region: star for the first or only rep, weak for the last, else average."""
    position = col("list_position")
    with_bounds = attach_group_stat(
        roster, ["region"], F.min(position).alias("head"), F.max(position).alias("tail")
    )
    tier = when(position == col("head"), STAR_TIER).when(
        position == col("tail"), WEAK_TIER
    )
    return with_bounds.select(
        "rep_name", "region", tier.otherwise(AVERAGE_TIER).alias("tier")
    )


def with_tier(frame: DataFrame, roster: DataFrame, strict: bool = False) -> DataFrame:
    """Add `tier` by joining on `rep_name`, regardless of region. The tier is null for reps not on the roster."""
    return enrich(
        frame, measure(assign_tiers(roster).drop("region")), ["rep_name"], strict
    )


def compute_sale_target(noise_seed: int | None = None) -> Column:
    """Compute a target from `revenue` and `tier` that star reps exceed, average reps nearly meet and weak reps miss.

    If `noise_seed` is set, apply deterministic noise keyed on `sale_id`.
    """
    tier = col("tier")
    multiplier = when(tier >= STAR_TIER, STAR_TARGET).when(
        tier <= WEAK_TIER, WEAK_TARGET
    )
    target = col("revenue") * multiplier.when(tier.isNotNull(), AVERAGE_TARGET)
    if noise_seed is not None:
        target = target * uniform(
            col("sale_id"), noise_seed, "target", *TARGET_NOISE_RANGE
        )
    return round_half_even(target, 2)


def set_targets(
    sales: DataFrame, roster: DataFrame, noise_seed: int | None = None
) -> DataFrame:
    """Add `tier` and `new_target` to each sale."""
    return with_tier(sales, roster).withColumn(
        "new_target", compute_sale_target(noise_seed)
    )
