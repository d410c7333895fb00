"""Window expressions for pre-aggregated data, such as one row per month, region or drug.

Each group is processed by a single task. For groups that grow with the data, see `rxtally.operators.ordered`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, dense_rank, desc_nulls_last, lag


def group_total(column: str, group_cols: Sequence[str] = ()) -> Column:
    """Return the sum of `column` over the row's group, for use as the denominator of a share."""
    return F.sum(column).over(Window.partitionBy(*group_cols))


def cumulative_sum(
    column: str, order_by: Sequence[str], group_cols: Sequence[Column | str] = ()
) -> Column:
    """Return the running total of `column` within each group. Tied rows get the same total."""
    return F.sum(column).over(Window.partitionBy(*group_cols).orderBy(*order_by))


def previous_value(
    column: str, order_by: Sequence[str], group_cols: Sequence[str] = ()
) -> Column:
    """Return `column` from the previous row, regardless of time gaps, or null for the first row of a group."""
    return lag(column).over(Window.partitionBy(*group_cols).orderBy(*order_by))


def dense_rank_within(column: str, group_cols: Sequence[str] = ()) -> Column:
    """Return the dense rank within each group, ordered by `column` descending with nulls last."""
    return dense_rank().over(
        Window.partitionBy(*group_cols).orderBy(desc_nulls_last(column))
    )


def category_ordinal(
    frame: DataFrame, category: str, position: str, name: str
) -> DataFrame:
    """Add a 0-based index for the values of `category` as column `name`, in order of first appearance by `position`."""
    return (
        frame.withColumn(
            "_first_seen", F.min(position).over(Window.partitionBy(category))
        )
        .withColumn(
            name,
            dense_rank().over(Window.orderBy("_first_seen", asc_nulls_last(category)))
            - 1,
        )
        .drop("_first_seen")
    )
