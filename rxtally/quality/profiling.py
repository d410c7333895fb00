"""Exact data profiling of a stored table: shape, nulls, duplicates, value frequencies and outliers."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql.types import DateType

from rxtally.functions.labels import concat_distinct_values
from rxtally.functions.money import cast_to_doubles, money_mean, money_sum
from rxtally.functions.numbers import clip, outside_range, percent_of, round_half_even
from rxtally.operators.bitmaps import build_sparse_bitmaps, is_bitmap_compatible
from rxtally.operators.distinct import count_duplicate_rows
from rxtally.operators.joins import global_stat, join_null_safe
from rxtally.operators.quantiles import Distribution, Fences, weighted_count_if
from rxtally.schema import quoted


def row_count(frame: DataFrame) -> Column:
    """Return the row count of `frame` as a scalar subquery."""
    return global_stat(frame, count("*"))


def compute_table_metrics(frame: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Compute named aggregates over all of `frame` and return them as a single row.

    Uses a scalar subquery because Spark merges a query's scalar subqueries on the same table into a single scan.
    """
    metrics_struct = global_stat(
        frame, struct(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return (
        frame.sparkSession.range(1, numPartitions=1)
        .select(metrics_struct.alias("row"))
        .select("row.*")
    )


def cells(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot columns of the same type into `column_name` and `value` rows, dropping nulls."""
    return frame.unpivot([], list(map(quoted, columns)), "column_name", "value").where(
        isnotnull("value")
    )


def _unpivot_by_position(
    frame: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Unpivot non-null values into `place` and `value`. A column index is cheaper to hash and shuffle than a name."""
    return frame.select(posexplode(array(*columns)).alias("place", "value")).where(
        isnotnull("value")
    )


def describe_table(
    frame: DataFrame, known: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row per column with its position, type and exact distinct count, plus the table's shape.

    Integer and date columns share a scan and are counted with bitmaps. The remaining columns share one scan per type;
    counting them side by side would instead expand every row once per column. `known` supplies precomputed distinct
    counts as scalar subqueries, and those columns are not recounted.
    """
    known, bitmap_columns, columns_by_type = known or {}, {}, defaultdict(list)
    count_dfs = [
        frame.sparkSession.range(1, numPartitions=1).select(lit(name), known[name])
        for name in known
    ]
    for field in frame.drop(*known).schema:
        if is_bitmap_compatible(field.dataType):
            value = col(quoted(field.name))
            bitmap_columns[field.name] = (
                unix_date(value) if field.dataType == DateType() else value
            )
        else:
            columns_by_type[field.dataType].append(field.name)
    if bitmap_columns:
        bitmaps = build_sparse_bitmaps(
            _unpivot_by_position(frame, list(bitmap_columns.values())),
            ["place"],
            "value",
        )
        count_dfs.append(
            bitmaps.select(get(lit(list(bitmap_columns)), "place"), bit_count("_bits"))
        )
    for same_type_columns in columns_by_type.values():
        distinct_values = _unpivot_by_position(
            frame, list(map(quoted, same_type_columns))
        ).distinct()
        count_dfs.append(
            distinct_values.select(get(lit(same_type_columns), "place"), lit(1))
        )
    partial_counts = reduce(DataFrame.union, count_dfs).toDF("column_name", "values")
    distinct_counts = partial_counts.groupBy("column_name").agg(
        F.sum("values").alias("count")
    )
    names, types = zip(*frame.dtypes)
    columns = frame.sparkSession.range(1).select(
        posexplode(lit(list(names))).alias("index", "column_name")
    )
    return columns.join(distinct_counts, "column_name", "left").select(
        "column_name",
        (col("index") + 1).alias("column_position"),
        get(lit(list(types)), "index").alias("data_type"),
        row_count(frame).alias("row_count"),
        lit(len(names)).alias("column_count"),
        coalesce("count", lit(0)).alias("distinct_values"),
    )


def null_profile(frame: DataFrame) -> DataFrame:
    """Return the null count and percentage, rounded to 2 decimal places, for each column that has nulls."""
    total = count("*")
    counts = compute_table_metrics(
        frame, {"_rows": total} | {name: total - count(name) for name in frame.columns}
    )
    missing_pct = round_half_even(try_divide("missing_count", "_rows") * 100, 2)
    return (
        counts.unpivot("_rows", frame.columns, "column_name", "missing_count")
        .where("missing_count > 0")
        .select("column_name", "missing_count", missing_pct.alias("missing_pct"))
    )


def duplicate_count(sales: DataFrame, copies: DataFrame | None = None) -> DataFrame:
    """Return a single row counting total rows, distinct rows and the duplicates that would inflate revenue.

    Pass the table's `count_copies` result as `copies` if it is already materialized.
    """
    num_duplicates = count_duplicate_rows(sales, "sale_id", copies)
    counts = compute_table_metrics(sales, {"total_rows": count("*")}).withColumn(
        "duplicate_rows", num_duplicates
    )
    return counts.selectExpr(
        "total_rows", "total_rows - duplicate_rows AS distinct_rows", "duplicate_rows"
    )


def value_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the frequency of each non-null value in the string `columns`, as a count and a percentage of all rows."""
    return (
        cells(frame, columns)
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
        .withColumn("pct_of_rows", percent_of(col("row_count"), row_count(frame)))
        .orderBy("column_name", desc("row_count"), "value")
    )


def iqr_profile(frame: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Compute each column's exact quartiles, IQR fences and count of rows strictly outside them, in shared scans."""
    stat_names = ("q1", "q3", "iqr", "lower_fence", "upper_fence")
    distribution = Distribution.scanning(
        _unpivot_by_position(frame, columns), "value", ["place"]
    )
    stats_by_position = {
        row.place: row
        for row in distribution.fences(k).select("place", *stat_names).collect()
    }

    def profile_column(position: int, column: str) -> DataFrame:
        stats = stats_by_position.get(position, dict.fromkeys(stat_names))
        is_outlier = outside_range(
            col(column), stats["lower_fence"], stats["upper_fence"]
        )
        return compute_table_metrics(
            frame, {"outlier_rows": count_if(is_outlier)}
        ).select(
            lit(column).alias("column_name"),
            *(lit(stats[name]).cast("double").alias(name) for name in stat_names),
            "outlier_rows",
        )

    return reduce(
        DataFrame.union,
        (profile_column(position, column) for position, column in enumerate(columns)),
    )


def find_outliers(frame: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Return rows where `column` is outside its IQR fences, with the `side` and the `fence` that was crossed."""
    fences = Fences.of(Distribution.of(frame, column), k)
    value = col(column)
    side = when(value < fences.lower, "low").otherwise("high")
    return frame.where(fences.excludes(column)).withColumns(
        {"side": side, "fence": clip(value, *fences)}
    )


def drug_price_profile(sales: DataFrame) -> DataFrame:
    """Return each drug's non-null and null price counts and its exact price range, quartiles and mean."""
    prices = Distribution.of(sales, "unit_price", ["drug_name"])
    quartiles = prices.quantiles(
        {"q1_price": 0.25, "median_price": 0.5, "q3_price": 0.75}
    )
    totals = prices.counts.groupBy("drug_name").agg(
        weighted_count_if(isnull("value")).alias("missing_prices"),
        F.sum(col("value") * col("weight")).alias("total"),
    )
    return join_null_safe(quartiles, totals, ["drug_name"]).select(
        "drug_name",
        col("value_count").alias("priced_rows"),
        "missing_prices",
        col("lowest").alias("min_price"),
        "q1_price",
        "median_price",
        "q3_price",
        col("highest").alias("max_price"),
        try_divide("total", "value_count").alias("mean_price"),
    )


def dataset_summary(sales: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Summarize a sales table in a single row. Revenue includes only rows that have both units and price.

    Pass the distinct `cells` output for its category columns as `labels` if it is already materialized.
    """
    if labels is None:
        labels = cells(
            sales, ["region", "channel", "drug_class", "drug_name", "rep_name"]
        ).distinct()

    def get_category_values(column: str) -> Column:
        return when(col("column_name") == column, col("value"))

    categories = global_stat(
        labels,
        struct(
            concat_distinct_values(get_category_values("region")).alias("regions"),
            concat_distinct_values(get_category_values("channel")).alias("channels"),
            count(get_category_values("drug_class")).alias("drug_classes"),
            count(get_category_values("drug_name")).alias("drugs"),
            count(get_category_values("rep_name")).alias("reps"),
        ),
    )
    revenue = when(isnotnull("units_sold") & isnotnull("unit_price"), col("revenue"))
    table_metrics = {
        "total_rows": count("*"),
        "column_count": lit(len(sales.columns)),
        "first_date": F.min("date"),
        "last_date": F.max("date"),
    }
    sales_metrics = {
        "missing_units": count_if(isnull("units_sold")),
        "missing_prices": count_if(isnull("unit_price")),
        "total_revenue": money_sum(revenue),
        "avg_revenue": money_mean(revenue),
    }
    return (
        compute_table_metrics(sales, table_metrics | sales_metrics)
        .withColumns(
            {
                "categories": categories,
                **cast_to_doubles("total_revenue", "avg_revenue"),
            }
        )
        .select(*table_metrics, "categories.*", *sales_metrics)
    )
