"""Running totals, ranks and row numbers for groups that are too large for a window.

A window sorts each group in one task. These operators range-partition the rows into blocks, sum each block
independently, and add the totals of the preceding blocks as an offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from rxtally.operators.joins import join_lookup, join_null_safe
from rxtally.operators.sizing import checkpoint, measure

# `monotonically_increasing_id` stores the row counter in this many low bits, and the partition ID above them.
_COUNTER_BITS = 33


def add_partition_running_counts(
    df: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """For each named condition, add a per-partition running count of matching rows, including the current row.

    Unlike a window, this needs no shuffle or sort. Spark's row counter only increments when evaluated, so one guarded
    by a condition numbers the matching rows, and one guarded by its negation the rest. Conditions must not be null.
    """

    def partition_row_index() -> Column:
        return monotonically_increasing_id() % (1 << _COUNTER_BITS)

    for name, cond in conditions.items():
        counters = {
            "_all": partition_row_index(),
            "_met": when(cond, partition_row_index()),
            "_unmet": when(~cond, partition_row_index()),
        }
        count = coalesce(col("_met") + 1, col("_all") - col("_unmet"))
        df = df.withColumns(counters).withColumn(name, count).drop(*counters)
    return df


def add_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """For each entry in `amounts`, add its cumulative sum within the group, including the current row.

    `order_by` must be unique within each group; use `add_running_totals` if there can be ties.
    """
    keys = [*group_cols, "_block"]
    # Checkpoint to fix the sampled range boundaries, so that both reads below see the same blocks.
    blocks = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        blocks.groupBy(*keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *keys,
            F.count("*").over(offset_window).alias("_earlier_blocks"),
            struct(
                *(F.sum(name).over(offset_window).alias(name) for name in amounts)
            ).alias("_carried"),
        )
        .where("_earlier_blocks > 0")
    )
    block_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = blocks.withColumns(
        {name: F.sum(amount).over(block_window) for name, amount in amounts.items()}
    )
    # Only a block's first group can continue from the previous block, so the broadcast has at most one row per block.
    return (
        join_null_safe(local_sums, broadcast(offsets), keys, "left")
        .withColumns(
            {
                name: _add_skipping_nulls(col(name), col("_carried")[name])
                for name in amounts
            }
        )
        .drop("_block", "_earlier_blocks", "_carried")
    )


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add a 1-based row number per group as column `name`. `order_by` must be unique within each group."""
    return add_prefix_sums(df, group_cols, order_by, {name: lit(1)})


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    amounts: Mapping[str, Column],
    descending: bool = False,
) -> DataFrame:
    """Add `rank` and the running total of each amount, ordered by `order_col` with nulls last.

    Tied rows share their rank and totals, and ranks have gaps after ties. Ties are aggregated before sorting, so a
    frequent value does not create a skewed block. `df` is read more than once.
    """
    value_totals = df.groupBy(*group_cols, order_col).agg(
        F.count("*").alias("_tied"),
        *(F.sum(amount).alias(name) for name, amount in amounts.items()),
    )
    sort_key = desc_nulls_last(order_col) if descending else asc_nulls_last(order_col)
    prefix_sums = add_prefix_sums(
        value_totals,
        group_cols,
        [sort_key],
        {"_reached": col("_tied"), **{name: col(name) for name in amounts}},
    )
    ranked = prefix_sums.select(
        *group_cols,
        order_col,
        (col("_reached") - col("_tied") + 1).alias("rank"),
        *amounts,
    )
    return join_lookup(df, measure(ranked), [*group_cols, order_col])


def rank_within_groups(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add `rank` within each group by `order_col` descending, with gaps after ties. Nulls tie for last."""
    return add_running_totals(df, group_cols, order_col, {}, descending=True)


def _add_skipping_nulls(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
