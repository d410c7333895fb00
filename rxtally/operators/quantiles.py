"""Exact quantiles with linear interpolation, for columns of any size.

Spark's `percentile` is exact but holds all distinct values of a group in one task. Large groups are therefore first
aggregated to value counts. While a group still has too many values, they are binned, and consecutive bins that contain
no target rank are merged into one weighted entry. This preserves the requested quantiles.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnull,
    lit,
    log,
    percentile,
    when,
)

from rxtally.functions.numbers import outside_range
from rxtally.operators.joins import join_null_safe
from rxtally.operators.sizing import broadcast_if_small, checkpoint, measure
from rxtally.session import GROUP_ROWS_THRESHOLD

# Bins per factor of e for each merge pass. A bin in the last pass holds at most a few thousand distinct doubles.
_RESOLUTIONS = (2.0**6, 2.0**18, 2.0**30, 2.0**42)
# Lower bound on the natural logarithm of any positive double.
_MIN_LOG = -746


@dataclass(frozen=True)
class Distribution:
    """Value frequencies per group: `counts` has the grouping columns in `by`, plus `value` and `weight`.

    Null values are counted too, and null keys form their own groups. `entries` is an upper bound on the rows per
    group in `counts`, or None if unknown.
    """

    counts: DataFrame
    by: tuple[str, ...]
    entries: int | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        value: Column | str,
        group_cols: Sequence[str] = (),
        weight_col: str | None = None,
    ) -> "Distribution":
        """Compute value counts for `df` in one pass, weighting each row by `weight_col` if given."""
        frequency = F.sum(weight_col) if weight_col else count("*")
        value = col(value) if isinstance(value, str) else value
        return cls.from_counts(
            df.groupBy(*group_cols, value.alias("value")).agg(
                frequency.alias("weight")
            ),
            group_cols,
        )

    @classmethod
    def scanning(
        cls,
        df: DataFrame,
        value_col: str,
        group_cols: Sequence[str] = (),
        largest_group: int | None = None,
    ) -> "Distribution":
        """Build a distribution for a stored, high-cardinality column. It is scanned twice instead of shuffled,
        unless the `largest_group` row count shows that every group already fits in one task.
        """
        fits_in_task = (
            largest_group is not None
            and largest_group <= GROUP_ROWS_THRESHOLD.of(df.sparkSession)
        )
        values = df.select(
            *group_cols, col(value_col).alias("value"), lit(1).alias("weight")
        )
        return cls(values, tuple(group_cols), largest_group if fits_in_task else None)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, group_cols: Sequence[str]
    ) -> "Distribution":
        """Checkpoint counts that already have one row per group and value."""
        sized_counts = measure(counts.select(*group_cols, "value", "weight"))
        return cls(sized_counts.frame, tuple(group_cols), sized_counts.rows)

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return one row per group with a column for each named quantile, plus `lowest`, `highest` and
        `value_count`. Null values are ignored, so an all-null group gets nulls and a count of 0.
        """
        probs = list(probabilities.values())
        counts = self.condensed(probs).counts
        if self.by:
            # Shuffling the counts is cheaper than shuffling the partial aggregation buffers of `percentile`.
            counts = counts.repartition(*self.by)
        percentiles = percentile("value", probs, col("weight"))
        return counts.groupBy(*self.by).agg(
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(probabilities)
            ),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            weighted_count_if(col("value").isNotNull()).alias("value_count"),
        )

    def fences(self, k: float = 1.5) -> DataFrame:
        """Compute the quartiles `q1` and `q3`, the `iqr`, and Tukey's fences at `k` IQRs beyond the quartiles."""
        q1, q3 = col("q1"), col("q3")
        iqr = q3 - q1
        return self.quantiles({"q1": 0.25, "q3": 0.75}).withColumns(
            {"iqr": iqr, "lower_fence": q1 - k * iqr, "upper_fence": q3 + k * iqr}
        )

    def condensed(self, probabilities: Sequence[float]) -> "Distribution":
        """Compact each group to fit in one task, preserving its min, max and quantiles at `probabilities`."""
        distribution = self
        for resolution in _RESOLUTIONS:
            if distribution._groups_are_small():
                break
            distribution = distribution._merge_stretches(
                [*probabilities, 1.0], resolution
            )
        return distribution

    def _groups_are_small(self) -> bool:
        max_rows = GROUP_ROWS_THRESHOLD.of(self.counts.sparkSession)
        if self.entries is None:
            return False
        if self.entries <= max_rows:
            return True
        return (
            bool(self.by)
            and self.counts.groupBy(*self.by)
            .count()
            .where(col("count") > max_rows)
            .isEmpty()
        )

    def _merge_stretches(
        self, probabilities: Sequence[float], resolution: float
    ) -> "Distribution":
        """Keep bins that contain a target rank for `probabilities`, and merge each run of other bins into one entry."""
        keys = [*self.by, "_stretch"]
        counts = self.counts.withColumn("_stretch", _stretch(col("value"), resolution))
        window = Window.partitionBy(*self.by)
        bin_weight = when(col("value").isNotNull(), col("weight"))
        cum_weight = F.sum(bin_weight).over(window.orderBy("_stretch"))
        max_rank = F.sum(bin_weight).over(window) - 1
        has_target_rank = reduce(
            or_,
            (
                (cum_weight > floor(max_rank * p))
                & (cum_weight - bin_weight <= ceil(max_rank * p))
                for p in probabilities
            ),
        )
        min_value = F.min("value").alias("value")
        total_weight = F.sum("weight").alias("weight")
        bins = checkpoint(
            counts.groupBy(*keys)
            .agg(min_value, total_weight)
            .withColumn("_kept", isnull("value") | has_target_rank)
            .withColumn("_run", count_if("_kept").over(window.orderBy("_stretch")))
        )
        exact_counts = (
            join_null_safe(
                counts,
                broadcast_if_small(bins.where("_kept").select(*keys)),
                keys,
                "semi",
            )
            .groupBy(*self.by, "value")
            .agg(total_weight)
        )
        merged_counts = (
            bins.where("NOT _kept")
            .groupBy(*self.by, "_run")
            .agg(min_value, total_weight)
            .drop("_run")
        )
        return self.from_counts(exact_counts.unionByName(merged_counts), self.by)


class Fences(NamedTuple):
    """Lower and upper outlier bounds. Both are None if the column has no non-null values."""

    lower: float | None
    upper: float | None

    @classmethod
    def of(cls, distribution: Distribution, k: float = 1.5) -> "Fences":
        """Compute the fences of an ungrouped distribution."""
        return cls(*distribution.fences(k).select("lower_fence", "upper_fence").first())

    def excludes(self, column: str) -> Column:
        """Return whether the value in `column` is an outlier. Values equal to a fence are not outliers."""
        return outside_range(col(column), *self)


def weighted_count_if(condition: Column) -> Column:
    """Return an aggregate over `Distribution.counts` that sums the weights of rows matching `condition`."""
    return coalesce(F.sum(when(condition, col("weight"))), lit(0))


def _stretch(value: Column, resolution: float) -> Column:
    """Map `value` to a monotonically non-decreasing bin index. The log scale keeps outliers from widening the bins."""
    bin_index = floor((log(F.abs(value)) - _MIN_LOG) * resolution)
    return when(value > 0, bin_index).when(value < 0, -bin_index).when(value == 0, 0)
