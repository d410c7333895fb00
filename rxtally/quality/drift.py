"""Detect distribution drift between new data and the historical data whose medians are used for imputation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    sqrt,
    stack,
    try_divide,
    when,
    zeroifnull,
)

from rxtally.operators.joins import join_lookup
from rxtally.operators.ordered import add_prefix_sums
from rxtally.operators.quantiles import Distribution, weighted_count_if
from rxtally.operators.sizing import measure

# The two-sample Kolmogorov-Smirnov test rejects at the 1 % level beyond this multiple of sqrt(1/n + 1/m).
KS_CRITICAL_VALUE = 1.63
_GROUP = ["column_name", "group_name"]
_SIDES = ("history", "feed")


def detect_drift(
    history: DataFrame, feed: DataFrame, group_keys: Mapping[str, str]
) -> DataFrame:
    """Compare each column in `group_keys` between `history` and `feed`, per non-null value of its grouping key.

    Returns the value counts and exact medians of both samples, the KS statistic (`distance`, the maximum difference
    between their CDFs), and a `drifted` flag. The last two are null unless both samples have values.
    """
    stacked = stack(
        lit(len(group_keys)),
        *(arg for name, by in group_keys.items() for arg in (lit(name), by, name)),
    )
    combined_df = history.select(
        lit("history").alias("side"), stacked.alias(*_GROUP, "value")
    ).union(feed.select(lit("feed"), stacked))
    distribution = Distribution.of(
        combined_df.where(isnotnull("group_name")), "value", [*_GROUP, "side"]
    )
    side_filters = {side: col("side") == side for side in _SIDES}

    def get_side_metric(side: str, metric: str) -> Column:
        return F.max(when(side_filters[side], col(metric)))

    sample_sizes = (
        zeroifnull(get_side_metric(side, "value_count")).alias(f"{side}_values")
        for side in _SIDES
    )
    medians = (
        get_side_metric(side, "median").alias(f"{side}_median") for side in _SIDES
    )
    summary = measure(
        distribution.quantiles({"median": 0.5})
        .groupBy(*_GROUP)
        .agg(*sample_sizes, *medians)
    )
    value_counts = (
        distribution.counts.where(isnotnull("value"))
        .groupBy(*_GROUP, "value")
        .agg(
            *(
                weighted_count_if(condition).alias(side)
                for side, condition in side_filters.items()
            )
        )
    )
    cumulative_counts = add_prefix_sums(
        value_counts, _GROUP, ["value"], {side: col(side) for side in _SIDES}
    )
    cdf_diff = F.abs(
        try_divide("history", "history_values") - try_divide("feed", "feed_values")
    )
    ks_stats = (
        join_lookup(cumulative_counts, summary, _GROUP)
        .groupBy(*_GROUP)
        .agg(F.max(cdf_diff).alias("distance"))
    )
    threshold = KS_CRITICAL_VALUE * sqrt(
        sum(try_divide(lit(1), f"{side}_values") for side in _SIDES)
    )
    return summary.frame.join(ks_stats, _GROUP, "left").withColumn(
        "drifted", col("distance") > threshold
    )
