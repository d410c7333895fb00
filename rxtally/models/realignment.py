"""Recommend which reps to move, add or release in each region.

A region's revenue is modelled as proportional to headcount raised to an elasticity below 1, calibrated to its latest
year. Additional positions therefore have diminishing returns, and total revenue is maximised when marginal revenue is
equal across regions. The proposal moves towards that optimum while keeping total headcount roughly constant.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    format_string,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from rxtally.functions.bands import BELOW_TARGET, achievement_columns
from rxtally.functions.money import money_sum_or_zero
from rxtally.operators.ordered import add_row_numbers
from rxtally.operators.sizing import checkpoint, measure
from rxtally.operators.windows import group_total

# Percentage increase in revenue per 1% increase in headcount. This is a planning assumption, not an estimate.
ELASTICITY = 0.5
_POSITIONS_PER_TASK = 100_000


def realign_territories(
    sales: DataFrame,
    roster: DataFrame,
    territories: DataFrame,
    elasticity: float = ELASTICITY,
) -> DataFrame:
    """Return one row per proposed `action`, with its `reason` and the `expected_gain` in yearly revenue.

    The lowest-revenue reps in an overstaffed region are surplus. Those rated below target get a 'release'; the others
    'move' to open positions, with the highest-revenue rep taking the most valuable one. Unfilled positions become an
    'add', and unmatched reps stay in their region. A release alone loses revenue, but the add it funds gains more.
    """
    if not 0 < elasticity < 1:
        raise ValueError("elasticity must lie between 0 and 1")
    yearly_totals = checkpoint(
        sales.groupBy("year", "region", "rep_name").agg(
            money_sum_or_zero("revenue").alias("revenue"),
            money_sum_or_zero("target_revenue").alias("target"),
        )
    )
    latest_totals = yearly_totals.where(
        col("year") == yearly_totals.agg(F.max("year")).first()[0]
    )
    plan = measure(_plan_headcount(latest_totals, roster, territories, elasticity))
    surplus_reps = checkpoint(
        _find_surplus_reps(latest_totals, roster, plan.for_join(), elasticity)
    )
    is_released = col("performance_status") == BELOW_TARGET

    transfer_candidates = add_row_numbers(
        surplus_reps.where(~is_released), [], [desc("rep_revenue"), "rep_name"], "turn"
    )
    openings = add_row_numbers(
        _find_open_positions(plan.frame, elasticity),
        [],
        [desc("gained"), "to_region", "seat"],
        "turn",
    )
    action = (
        when(isnull("to_region"), "release")
        .when(isnull("rep_name"), "add")
        .otherwise("move")
    )
    reason = concat_ws(
        "; ", "surplus", "shortage", when(is_released, "the rep is below target")
    )
    return (
        openings.join(transfer_candidates, "turn", "left")
        .unionByName(surplus_reps.where(is_released), allowMissingColumns=True)
        .select(
            action.alias("action"),
            "rep_name",
            "from_region",
            "to_region",
            "rep_revenue",
            "achievement_pct",
            F.round(zeroifnull("gained") - zeroifnull("lost"), 2).alias(
                "expected_gain"
            ),
            reason.alias("reason"),
        )
    )


def _plan_headcount(
    latest_totals: DataFrame,
    roster: DataFrame,
    territories: DataFrame,
    elasticity: float,
) -> DataFrame:
    """Return each territory's current `headcount`, `proposed` headcount and `potential` (revenue with a single rep).

    A territory without reps or revenue cannot be calibrated, so it falls back to the average revenue per rep, scaled
    by its demand factor. Every territory is allocated at least one rep.
    """
    revenue = col("revenue")
    headcount = col("headcount")
    potential = col("potential")
    revenue_per_rep = try_divide(group_total("revenue"), group_total("headcount"))
    fallback_potential = revenue_per_rep * try_divide(
        "factor", avg("factor").over(Window.partitionBy())
    )
    calibrated_potential = when(
        (revenue > 0) & (headcount > 0), revenue / headcount**elasticity
    )
    optimal_headcount = try_divide("pull", group_total("pull")) * group_total(
        "headcount"
    )
    return (
        territories.join(
            latest_totals.groupBy("region").agg(
                F.sum(revenue).cast("double").alias("revenue")
            ),
            "region",
            "left",
        )
        .join(
            roster.groupBy("region").agg(count("*").alias("headcount")),
            "region",
            "left",
        )
        .fillna(0, ["revenue", "headcount"])
        .withColumn(
            "potential",
            greatest(coalesce(calibrated_potential, fallback_potential), lit(0.0)),
        )
        .withColumn("pull", potential ** (1 / (1 - elasticity)))
        .withColumn(
            "proposed",
            greatest(
                coalesce(F.round(optimal_headcount).cast("long"), headcount), lit(1)
            ),
        )
        .select("region", "headcount", "proposed", "potential")
    )


def _find_surplus_reps(
    latest_totals: DataFrame, roster: DataFrame, plan: DataFrame, elasticity: float
) -> DataFrame:
    """Return reps whose revenue rank exceeds their region's proposed headcount, with the marginal revenue `lost`."""
    rep_totals = latest_totals.groupBy("rep_name").agg(
        F.sum("revenue").alias("revenue"), F.sum("target").alias("target")
    )
    candidates = (
        roster.join(plan, "region")
        .where("headcount > proposed")
        .join(rep_totals, "rep_name", "left")
        .withColumns(
            {
                "rep_revenue": zeroifnull("revenue").cast("double"),
                **achievement_columns("revenue", "target"),
            }
        )
    )
    return (
        add_row_numbers(
            candidates, ["region"], [desc("rep_revenue"), "rep_name"], "seat"
        )
        .where("seat > proposed")
        .select(
            "rep_name",
            col("region").alias("from_region"),
            "rep_revenue",
            "achievement_pct",
            "performance_status",
            _marginal_revenue(elasticity).alias("lost"),
            _staffing_message().alias("surplus"),
        )
    )


def _find_open_positions(plan: DataFrame, elasticity: float) -> DataFrame:
    """Return one row per open position in an understaffed region, with the marginal revenue `gained`."""
    batch_start = col("first_seat")
    last_position = col("proposed")
    return (
        plan.where("proposed > headcount")
        .withColumn(
            "first_seat",
            explode(
                sequence(col("headcount") + 1, last_position, lit(_POSITIONS_PER_TASK))
            ),
        )
        .repartition("region", "first_seat")
        .withColumn(
            "seat",
            explode(
                sequence(
                    batch_start,
                    least(batch_start + _POSITIONS_PER_TASK - 1, last_position),
                )
            ),
        )
        .select(
            col("region").alias("to_region"),
            "seat",
            _marginal_revenue(elasticity).alias("gained"),
            _staffing_message().alias("shortage"),
        )
    )


def _marginal_revenue(elasticity: float) -> Column:
    """Return the marginal revenue of position `seat`: the revenue curve's slope at the position's midpoint."""
    return col("potential") * elasticity * (col("seat") - 0.5) ** (elasticity - 1)


def _staffing_message() -> Column:
    return format_string(
        "%s has %d reps and needs %d", "region", "headcount", "proposed"
    )
