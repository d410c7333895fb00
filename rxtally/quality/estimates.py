"""Approximate profiling with mergeable sketches, for tables where exact profiling is too expensive."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode_outer,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from rxtally.functions.numbers import outside_range
from rxtally.operators.quantiles import Distribution
from rxtally.session import run_concurrently

# Relative rank error is at most 1 / QUANTILE_ACCURACY from the sketch and 1 / SUMMARY_POINTS from its summary.
QUANTILE_ACCURACY, SUMMARY_POINTS = 4_000, 2_000
# Number of input partitions whose sketches are merged into one.
SKETCHES_PER_MERGE = 256
# Each HyperLogLog sketch has 2 ** SKETCH_BITS registers, giving a standard error of 0.8 %.
SKETCH_BITS = 14


def approx_distribution(
    frame: DataFrame, columns: Sequence[str], group_keys: Sequence[str] = ()
) -> Distribution:
    """Estimate the distribution of each column's values, grouped by `column_name` and `group_keys`.

    Aggregation has two stages. Sketches from adjacent partitions are merged and summarized as evenly spaced, weighted
    points, then the points from all summaries are ranked exactly. Per-task input stays bounded as the data grows.
    """
    percentiles = expr(
        f"array({', '.join(f'{(i + 1e-4) / SUMMARY_POINTS}D' for i in range(SUMMARY_POINTS))})"
    )
    summaries = (
        struct(
            lit(name).alias("column_name"),
            count(name).alias("size"),
            percentile_approx(name, percentiles, QUANTILE_ACCURACY).alias("points"),
        )
        for name in columns
    )
    weighted_points = (
        frame.withColumn("_merge", floor(spark_partition_id() / SKETCHES_PER_MERGE))
        .groupBy(*group_keys, "_merge")
        .agg(array(*summaries).alias("summaries"))
        .select(*group_keys, inline("summaries"))
        .select(
            *group_keys,
            "column_name",
            "size",
            posexplode_outer("points").alias("point", "value"),
        )
        .withColumn(
            "weight",
            expr(
                f"(point + 1) * size DIV {SUMMARY_POINTS} - point * size DIV {SUMMARY_POINTS}"
            ),
        )
        .where("weight > 0 OR size = 0")
    )
    return Distribution.of(
        weighted_points, "value", ["column_name", *group_keys], "weight"
    )


def approx_iqr_fences(
    frame: DataFrame, columns: Sequence[str], k: float = 1.5
) -> DataFrame:
    """Return approximate quartiles and IQR fences per column, with an exact count of values outside those fences."""
    quartile_rows = (
        approx_distribution(frame, columns)
        .quantiles({"q1": 0.25, "q3": 0.75})
        .collect()
    )
    quartiles = {row.column_name: (row.q1, row.q3) for row in quartile_rows}
    profiles = []
    for name in columns:
        q1, q3 = (
            lit(quartile).cast("double")
            for quartile in quartiles.get(name, (None, None))
        )
        lower = q1 - k * (q3 - q1)
        upper = q3 + k * (q3 - q1)
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                count(name).alias("value_count"),
                q1.alias("q1"),
                q3.alias("q3"),
                lower.alias("lower_fence"),
                upper.alias("upper_fence"),
                count_if(outside_range(col(name), lower, upper)).alias("outlier_rows"),
            )
        )
    return frame.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def approx_group_medians(frame: DataFrame, group_keys: Mapping[str, str]) -> DataFrame:
    """Estimate the median of each column in `group_keys`, per non-null value of its grouping key."""

    def estimate_medians(column: str, group_key: str) -> DataFrame:
        values_df = frame.where(isnotnull(group_key)).select(
            col(group_key).alias("group_name"), column
        )
        medians = approx_distribution(values_df, [column], ["group_name"]).quantiles(
            {"median_value": 0.5}
        )
        return medians.select(
            "column_name", "group_name", "value_count", "median_value"
        )

    estimates = run_concurrently(
        frame.sparkSession,
        *(partial(estimate_medians, *pair) for pair in group_keys.items()),
    )
    return reduce(DataFrame.union, estimates)


def approx_active_reps(sales: DataFrame) -> DataFrame:
    """Estimate the number of distinct reps selling each drug per quarter, per year and overall.

    HyperLogLog sketches are built once at quarterly grain, then merged for the yearly and overall rollups.
    """
    rep_hash = when(isnotnull("rep_name"), xxhash64("rep_name"))
    quarterly_sketches = (
        sales.where(isnotnull("drug_name"))
        .groupBy("drug_name", "year", "quarter")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(rep_hash, SKETCH_BITS).alias("reps"),
        )
    )
    grouping_sets = [
        ["drug_name", "year", "quarter"],
        ["drug_name", "year"],
        ["drug_name"],
    ]
    rollup_df = quarterly_sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("rows").alias("row_count"), hll_union_agg("reps").alias("reps")
    )
    # An unmerged sketch's estimate depends on update order. Union it with itself to make the result deterministic.
    return rollup_df.withColumn(
        "active_reps", hll_sketch_estimate(hll_union("reps", "reps"))
    ).drop("reps")
