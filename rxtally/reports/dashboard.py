"""Precomputed aggregates for dashboard filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    count,
    explode,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from rxtally.functions.labels import concat_matching_labels
from rxtally.functions.money import money_sum
from rxtally.operators.sizing import store_columnar, task_count

FILTER_DIMENSIONS = ("year", "region", "drug_class")


def dashboard_cube(
    sales: DataFrame, dimensions: Sequence[str] = FILTER_DIMENSIONS
) -> DataFrame:
    """Aggregate sales for every grouping set of `dimensions`. `sliced_by` lists the grouped dimensions, or is 'all'.

    Each row contributes to every grouping set, so sales are pre-aggregated before being expanded. The expansion uses
    `explode` rather than `cube` to keep each rep's rows in one partition, so the distinct count stays partition-local.
    Spark would size those tasks by input bytes, so reps are repartitioned based on the expanded row count instead.
    """
    is_grouped = {
        name: bit_get("subset", lit(bit)) == 1 for bit, name in enumerate(dimensions)
    }

    def expand_cube(df: DataFrame) -> DataFrame:
        expanded = df.withColumn(
            "subset", explode(lit(list(range(2 ** len(dimensions)))))
        )
        return expanded.withColumns(
            {name: when(is_grouped[name], col(name)) for name in dimensions}
        )

    metrics = {
        "total_units": F.sum("units_sold"),
        "total_revenue": money_sum("revenue"),
        "target_revenue": money_sum("target_revenue"),
    }
    totals = sales.groupBy(*dimensions).agg(
        count("sale_id").alias("transactions"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    reps = store_columnar(
        sales.where(isnotnull("rep_name")).select("rep_name", *dimensions).distinct()
    )
    by_rep = reps.repartition(
        task_count(sales.sparkSession, reps.count() * 2 ** len(dimensions)), "rep_name"
    )
    rep_counts = (
        expand_cube(by_rep)
        .distinct()
        .groupBy("subset", *dimensions)
        .agg(count("*").alias("active_reps"))
    )
    sliced_by = (
        when(col("subset") == 0, "all")
        .otherwise(concat_matching_labels(is_grouped))
        .alias("sliced_by")
    )
    return (
        expand_cube(totals)
        .unionByName(rep_counts, allowMissingColumns=True)
        .groupBy(sliced_by, *dimensions)
        .agg(
            F.sum("transactions").alias("transactions"),
            zeroifnull(F.sum("active_reps")).alias("active_reps"),
            *(F.sum(name).cast("double").alias(name) for name in metrics),
        )
    )
