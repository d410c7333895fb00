"""Date interval operators: merge overlapping periods and find rows that fall outside all periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    exists,
    isnotnull,
    lit,
    nullif,
    struct,
)

from rxtally.operators.joins import join_lookup
from rxtally.operators.sizing import measure


def merge_periods(periods: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each group's overlapping or adjacent periods (`start_date` to `end_date`, inclusive).

    A null end date means open-ended and is preserved. Periods with a null start, or an end before the start, are
    dropped. Periods with the same start are aggregated first, so the window sorts at most one row per group and day.
    """
    max_date = lit("9999-12-31").cast("date")
    valid_periods = periods.withColumn(
        "end_date", coalesce("end_date", max_date)
    ).where("start_date <= end_date")
    window = Window.partitionBy(*group_cols).orderBy("start_date")
    prev_max_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        valid_periods.groupBy(*group_cols, "start_date")
        .agg(F.max("end_date").alias("end_date"))
        .withColumn("_after_gap", datediff("start_date", prev_max_end) > 1)
        .withColumn("_run", count_if("_after_gap").over(window))
        .groupBy(*group_cols, "_run")
        .agg(
            F.min("start_date").alias("start_date"),
            nullif(F.max("end_date"), max_date).alias("end_date"),
        )
        .drop("_run")
    )


def filter_outside_periods(
    df: DataFrame, date_col: str, periods: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return rows whose `date_col` is outside all of their group's periods; `has_periods` flags groups that have any.

    Merged periods are collected into one lookup row per group, so the join is many-to-one even if periods overlap.
    """
    period_list = collect_list(struct("start_date", "end_date"))
    period_lookup = (
        merge_periods(periods, group_cols)
        .groupBy(*group_cols)
        .agg(period_list.alias("_runs"))
    )
    in_period = exists(
        "_runs",
        lambda p: col(date_col).between(
            p.start_date, coalesce(p.end_date, col(date_col))
        ),
    )
    outside_df = join_lookup(df, measure(period_lookup), group_cols).where(
        ~in_period.eqNullSafe(True)
    )
    return outside_df.select(*df.columns, isnotnull("_runs").alias("has_periods"))
