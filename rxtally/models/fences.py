"""Outlier fences recomputed iteratively so that the outliers themselves do not widen them."""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by

from rxtally.operators.joins import join_null_safe
from rxtally.operators.quantiles import Distribution
from rxtally.operators.sizing import measure


def compute_iterated_fences(
    df: DataFrame, column: str, group_keys: Sequence[str], k: float = 1.5
) -> DataFrame:
    """Remove outliers and recompute each group's fences until no outliers remain.

    Rows are aggregated to value counts once. Each iteration uses those counts, and skips groups that have converged.
    """
    remaining = Distribution.of(df.where(isnotnull(column)), column, group_keys)
    has_outliers = (col("lowest") < col("lower_fence")) | (
        col("highest") > col("upper_fence")
    )
    is_inlier = col("value").between(col("lower_fence"), col("upper_fence"))
    fence_history = []
    for iteration in count():
        fences = measure(remaining.fences(k))
        fence_history.append(fences.frame.withColumn("pass_no", lit(iteration)))
        inliers = join_null_safe(remaining.counts, fences.for_join(), group_keys).where(
            has_outliers & is_inlier
        )
        remaining = Distribution.from_counts(inliers, group_keys)
        if not remaining.entries:
            break
    return (
        reduce(DataFrame.union, fence_history)
        .groupBy(*group_keys)
        .agg(
            F.max("pass_no").alias("rounds"),
            F.min("value_count").alias("kept_rows"),
            (F.max("value_count") - F.min("value_count")).alias("outlier_rows"),
            max_by("lower_fence", "pass_no").alias("lower_fence"),
            max_by("upper_fence", "pass_no").alias("upper_fence"),
        )
    )
