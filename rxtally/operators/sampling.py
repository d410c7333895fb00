"""Disjoint random samples of exact sizes.

Keys are sorted by a deterministic pseudo-random value, and each sample takes the next consecutive range. The result
depends only on the keys and the seed.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from rxtally.functions.draws import uniform
from rxtally.operators.ordered import add_row_numbers
from rxtally.operators.sizing import measure
from rxtally.session import GROUP_ROWS_THRESHOLD

# Up to this many keys are sampled with a top-k, where every task sends that many candidates to one final task.
_FEW_KEYS = 100


def assign_sample_number(
    df: DataFrame, key: str, sizes: Sequence[int], seed: int, row_count: int
) -> Column:
    """Return an expression for each row's 1-based sample number, or null if the row is not sampled.

    `key` must be unique and non-null, and `row_count` is the size of `df`. Samples fill in order until rows run out.
    Only the boundary key of each sample is collected, so the expression needs no join regardless of sample size.
    """
    draw = _draw(key, seed)
    boundaries = [min(end, row_count) for end in accumulate(sizes)]
    unsampled = lit(None).cast("int")
    if not any(boundaries):
        return unsampled
    candidates = _select_lowest_draws(
        df.select(draw.alias("_draw"), key), boundaries[-1], row_count
    )
    boundary_rows = (
        add_row_numbers(candidates, [], ["_draw", key], "_place")
        .where(col("_place").isin(boundaries))
        .collect()
    )
    within_boundary = {
        row["_place"]: (draw < row["_draw"])
        | ((draw == row["_draw"]) & (col(key) <= row[key]))
        for row in boundary_rows
    }
    return coalesce(
        *(when(within_boundary[end], i) for i, end in enumerate(boundaries, 1) if end),
        unsampled
    )


def sample_disjoint(
    df: DataFrame, key: str, sizes: Sequence[int], seed: int
) -> DataFrame:
    """Sample the distinct non-null values of `key` uniformly. Return one row per sampled value, with `sample_no`."""
    keys = df.select(key).dropna().distinct()
    if sum(sizes) > min(_FEW_KEYS, GROUP_ROWS_THRESHOLD.of(df.sparkSession)):
        keys, row_count, _ = measure(keys)
        return keys.select(
            assign_sample_number(keys, key, sizes, seed, row_count).alias("sample_no"),
            key,
        ).dropna()
    order_by = [_draw(key, seed), key]
    row_number = F.row_number().over(Window.orderBy(*order_by))
    sample_number = coalesce(
        *(when(row_number <= end, i) for i, end in enumerate(accumulate(sizes), 1))
    )
    return (
        keys.orderBy(*order_by)
        .limit(sum(sizes))
        .select(sample_number.alias("sample_no"), key)
    )


def _draw(key: str, seed: int) -> Column:
    return uniform(col(key), seed, "sample")


def _select_lowest_draws(draws: DataFrame, min_rows: int, row_count: int) -> DataFrame:
    """Return at least `min_rows` rows with the lowest random draws, doubling the threshold until enough qualify."""
    threshold = (min_rows + 6 * math.sqrt(min_rows) + 6) / row_count
    while True:
        candidates = measure(draws.where(col("_draw") < threshold))
        if candidates.rows >= min_rows or threshold >= 1:
            return candidates.frame
        threshold *= 2
