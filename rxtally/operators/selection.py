"""Top-k and rank-based row selection. Each task keeps only its local top rows, which avoids a full sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from rxtally.operators.windows import dense_rank_within


def _ranking_order(value_col: str, tiebreak_cols: Sequence[str]) -> list[Column]:
    return [desc_nulls_last(value_col), *map(asc_nulls_last, tiebreak_cols)]


def top_k(
    df: DataFrame, value_col: str, tiebreak_cols: Sequence[str], k: int
) -> DataFrame:
    """Return the top `k` rows by `value_col` with a 1-based `place`. `tiebreak_cols` break ties; nulls sort last."""
    order_by = _ranking_order(value_col, tiebreak_cols)
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("place", row_number().over(Window.orderBy(*order_by)))
    )


def top_ranks_per_group(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n: int
) -> DataFrame:
    """Return the rows in each group's top `n` dense ranks, with their `rank`. Ties can yield more than `n` rows."""
    return df.withColumn("rank", dense_rank_within(value_col, group_cols)).where(
        col("rank") <= n
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 3) -> DataFrame:
    """Return the first `n` rows by `order_by`, nulls last. The other columns break ties for a deterministic result."""
    tiebreak_cols = [name for name in df.columns if name not in order_by]
    return df.orderBy(*map(asc_nulls_last, [*order_by, *tiebreak_cols])).limit(n)


def last_n(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the last `n` rows by `order_by`, in ascending order."""
    return df.orderBy(*map(desc, order_by)).limit(n).orderBy(*order_by)


def top_and_bottom_rows(
    df: DataFrame, value_col: str, tiebreak_cols: Sequence[str], labels: tuple[str, str]
) -> DataFrame:
    """Return the first and last rows in `top_k` order, computed in one pass and labelled in the `extreme` column.

    A single input row is returned under both labels. Empty input returns no rows.
    """
    keys = [-col(value_col), *map(col, tiebreak_cols)]
    sort_key = struct(*(field for key in keys for field in (key.isNull(), key)))
    row = struct(*df.columns)
    extremes = df.agg(
        min_by(row, sort_key).alias(labels[0]), max_by(row, sort_key).alias(labels[1])
    )
    return (
        extremes.unpivot([], list(labels), "extreme", "row")
        .where(col("row").isNotNull())
        .select("extreme", "row.*")
    )


def arg_extreme(
    result: Column, value_col: str, tiebreak_cols: Sequence[str], highest: bool = True
) -> Column:
    """Aggregate to `result` at the highest (or lowest) non-null `value_col`. Ties use `tiebreak_cols` ascending."""
    value = col(value_col)
    return min_by(
        result,
        when(value.isNotNull(), struct(-value if highest else value, *tiebreak_cols)),
    )
