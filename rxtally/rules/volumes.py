"""Enrich planned orders with master data, apply demand factors and assign sale IDs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from rxtally.functions.dates import calendar_parts
from rxtally.functions.draws import uniform
from rxtally.functions.labels import format_id, concat_matching_labels
from rxtally.functions.numbers import round_half_even, truncate_at_least
from rxtally.operators.joins import enrich
from rxtally.operators.ordered import add_row_numbers
from rxtally.operators.sizing import checkpoint
from rxtally.rules.assignment import ASSIGNMENT_SEED, assign_channels, assign_reps
from rxtally.rules.tiers import compute_sale_target, with_tier
from rxtally.schema import SALES_COLUMNS
from rxtally.sources.master_data import MasterData

# Minimum units per order before and after applying demand factors, and the range of the optional noise multiplier.
MIN_BASE_UNITS = 10
MIN_PLANNED_UNITS = 5
DEMAND_NOISE_RANGE = (0.85, 1.15)

# Maps each lookup to a column that is non-null if and only if the lookup matched.
_LOOKUP_COLUMNS = {
    "product": "drug_class",
    "region": "region_factor",
    "season": "season_factor",
    "growth": "growth_factor",
    "rep": "tier",
}


def enrich_volumes(
    orders: DataFrame, master_data: MasterData, strict: bool = False
) -> DataFrame:
    """Add calendar fields, product data, manager, demand factors and tier to each order.

    `missing_lookups` lists the lookups with no match. With `strict`, the first unmatched key fails the job instead.
    """

    def rename_factor(df: DataFrame, name: str) -> DataFrame:
        return df.withColumnRenamed("factor", name)

    return (
        orders.withColumns(calendar_parts(col("date")))
        .transform(enrich, master_data.products, ["drug_name"], strict)
        .transform(
            enrich,
            rename_factor(master_data.territories, "region_factor"),
            ["region"],
            strict,
        )
        .transform(
            enrich,
            rename_factor(master_data.season_factors, "season_factor"),
            ["drug_class", "month"],
            strict,
        )
        .transform(
            enrich,
            rename_factor(master_data.growth_factors, "growth_factor"),
            ["year"],
            strict,
        )
        .transform(with_tier, master_data.roster, strict)
        .withColumn(
            "missing_lookups",
            concat_matching_labels(
                {name: isnull(column) for name, column in _LOOKUP_COLUMNS.items()}
            ),
        )
    )


def apply_factors(
    enriched_orders: DataFrame, noise_seed: int | None = None
) -> DataFrame:
    """Add `planned_units` and `planned_revenue` to enriched orders; both are null if any factor is null.

    If `noise_seed` is set, apply deterministic noise to each order's demand.
    """
    units = truncate_at_least(col("base_units"), MIN_BASE_UNITS)
    # Multiplication order matters: floating-point rounding differences can change the truncated result.
    for factor in ("season_factor", "region_factor", "tier", "growth_factor"):
        units = units * col(factor)
    if noise_seed is not None:
        units = units * uniform(
            col("volume_id"), noise_seed, "demand", *DEMAND_NOISE_RANGE
        )
    planned = enriched_orders.withColumn(
        "planned_units", truncate_at_least(units, MIN_PLANNED_UNITS)
    )
    return planned.withColumn(
        "planned_revenue", round_half_even(col("planned_units") * col("unit_price"), 2)
    )


def number_sales(orders: DataFrame) -> DataFrame:
    """Add a gapless `sequence_no` ordered by `volume_id`, and a `sale_id` derived from it."""
    numbered = add_row_numbers(orders, [], ["volume_id"], "sequence_no")
    return numbered.withColumn("sale_id", format_id(col("sequence_no")))


def plan_sales(
    orders: DataFrame,
    master_data: MasterData,
    seed: int = ASSIGNMENT_SEED,
    noise_seed: int | None = None,
) -> DataFrame:
    """Apply all planning rules and return rows in the sales schema, usable by any report.

    Each order gets an ID, a rep, a channel, adjusted units and a target. Unmatched lookups leave nulls. `seed` controls
    rep and channel assignment. Noise is applied to units and targets only if `noise_seed` is set.
    """
    assigned = checkpoint(
        assign_channels(assign_reps(orders, master_data.roster, seed), seed=seed)
    )
    return (
        number_sales(apply_factors(enrich_volumes(assigned, master_data), noise_seed))
        .withColumns(
            {
                "units_sold": col("planned_units").cast("double"),
                "revenue": col("planned_revenue"),
            }
        )
        .withColumn("target_revenue", compute_sale_target(noise_seed))
        .select(*SALES_COLUMNS)
    )
