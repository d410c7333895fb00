"""Deterministic random assignment of planned orders. Each random value depends only on the order ID and the seed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
)

from rxtally.functions.draws import uniform, uniform_index, weighted_choice
from rxtally.operators.joins import enrich
from rxtally.operators.ordered import add_row_numbers
from rxtally.operators.sizing import measure
from rxtally.operators.windows import cumulative_sum

ASSIGNMENT_SEED = 42
# Share of orders assigned to each channel.
CHANNEL_SHARES = {"Hospital": 0.4, "Pharmacy": 0.6}


def assign_channels(
    orders: DataFrame,
    shares: Mapping[str, float] = CHANNEL_SHARES,
    seed: int = ASSIGNMENT_SEED,
) -> DataFrame:
    """Add a `channel` to each order, sampled with the probabilities in `shares`."""
    return orders.withColumn(
        "channel", weighted_choice(col("volume_id"), seed, "channel", shares)
    )


def assign_weighted(
    orders: DataFrame,
    choices: DataFrame,
    group_keys: Sequence[str],
    column: str,
    seed: int = ASSIGNMENT_SEED,
) -> DataFrame:
    """Add `column`, sampled from the `choices` for the order's group with probability proportional to `weight`.

    The value is null if the group has no choices. Intended for a few choices per group; `assign_reps` scales to any
    number.
    """
    option = struct(cumulative_sum("weight", [column], group_keys).alias("end"), column)
    options_by_group = (
        choices.where("weight > 0")
        .withColumn("option", option)
        .groupBy(*group_keys)
        .agg(
            sort_array(collect_list("option")).alias("_options"),
            F.max("option.end").alias("_total"),
        )
    )
    random_value = uniform(col("volume_id"), seed, column) * col("_total")
    sampled_value = get(
        F.filter("_options", lambda candidate: candidate["end"] > random_value), 0
    )[column]
    return enrich(orders, measure(options_by_group), group_keys).select(
        *orders.columns, sampled_value.alias(column)
    )


def assign_reps(
    orders: DataFrame, roster: DataFrame, seed: int = ASSIGNMENT_SEED
) -> DataFrame:
    """Assign each order without a rep to a uniformly sampled rep from its region, and flag it `newly_assigned`.

    Reps are indexed within each region and orders join on a random index, so no task has to hold an entire team.
    Orders that already have a rep bypass the join.
    """
    indexed_reps = measure(
        add_row_numbers(roster, ["region"], ["list_position", "rep_name"], "seat").drop(
            "list_position"
        )
    )
    team_sizes = measure(roster.groupBy("region").agg(count("*").alias("team_size")))
    newly_assigned = (
        orders.where(isnull("rep_name"))
        .drop("rep_name")
        .transform(enrich, team_sizes, ["region"])
        .withColumn(
            "seat", uniform_index(col("volume_id"), seed, "rep", col("team_size")) + 1
        )
        .transform(enrich, indexed_reps, ["region", "seat"])
        .select(*orders.columns, isnotnull("rep_name").alias("newly_assigned"))
    )
    return (
        orders.where(isnotnull("rep_name"))
        .withColumn("newly_assigned", lit(False))
        .unionByName(newly_assigned)
    )
