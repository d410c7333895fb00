"""Sales rep and team performance. The rep count grows with the data, so no window partition spans many reps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    struct,
    trunc,
    try_divide,
    when,
)

from rxtally.functions.bands import (
    TARGET_MET_THRESHOLD,
    NEAR_TARGET_THRESHOLD,
    TARGET_MET,
    achievement_columns,
    performance_status,
)
from rxtally.functions.money import cast_to_doubles, money_sum, money_sum_or_zero
from rxtally.functions.numbers import percent_of, round_half_even
from rxtally.operators.joins import global_stat
from rxtally.operators.ordered import rank_within_groups, add_running_totals
from rxtally.operators.selection import arg_extreme, top_and_bottom_rows
from rxtally.operators.sizing import checkpoint
from rxtally.operators.windows import group_total, previous_value, cumulative_sum

REP_KEY_COLUMNS = ("rep_name", "manager", "region")
TOTAL_COLUMNS = ("actual_revenue", "target_revenue")


def _sum_actual_and_target(sales: DataFrame, *keys: str) -> DataFrame:
    return sales.groupBy(*keys).agg(
        money_sum("revenue").alias("actual_revenue"),
        money_sum("target_revenue").alias("target_revenue"),
    )


def compute_rep_achievement(
    sales: DataFrame,
    met: float = TARGET_MET_THRESHOLD,
    near: float = NEAR_TARGET_THRESHOLD,
) -> DataFrame:
    """Compute exact revenue, target, achievement and status per rep, manager and region, without ranking."""
    return _sum_actual_and_target(sales, *REP_KEY_COLUMNS).withColumns(
        achievement_columns(*TOTAL_COLUMNS, met, near)
    )


def rep_performance(
    sales: DataFrame,
    met: float = TARGET_MET_THRESHOLD,
    near: float = NEAR_TARGET_THRESHOLD,
) -> DataFrame:
    """Return each rep's revenue against target, sorted by achievement. `rank` is by revenue within the region."""
    rep_metrics = checkpoint(compute_rep_achievement(sales, met, near))
    return (
        rank_within_groups(rep_metrics, ["region"], "actual_revenue")
        .select(col("rank").cast("int"), *rep_metrics.columns)
        .withColumns(cast_to_doubles(*TOTAL_COLUMNS))
        .orderBy(
            desc_nulls_last("achievement_pct"), *map(asc_nulls_last, REP_KEY_COLUMNS)
        )
    )


def status_distribution(rep_metrics: DataFrame) -> DataFrame:
    """Count `compute_rep_achievement` or `rep_performance` rows by status. Statuses with no rows are omitted."""
    return (
        rep_metrics.groupBy("performance_status")
        .agg(count("*").alias("reps"))
        .withColumn("reps_pct", percent_of(col("reps"), group_total("reps")))
        .orderBy(desc("reps"), "performance_status")
    )


def get_best_and_worst_reps(rep_metrics: DataFrame) -> DataFrame:
    """Return the best and worst rows of `compute_rep_achievement` or `rep_performance`. Null achievement ranks last."""
    return top_and_bottom_rows(
        rep_metrics.select(*REP_KEY_COLUMNS, "achievement_pct"),
        "achievement_pct",
        REP_KEY_COLUMNS,
        ("best", "worst"),
    )


def aggregate_by_team(rep_metrics: DataFrame) -> DataFrame:
    """Aggregate `compute_rep_achievement` by manager and region. Null reps count toward totals but not headcount."""
    has_rep = isnotnull("rep_name")
    return (
        rep_metrics.groupBy("manager", "region")
        .agg(
            count_if(has_rep).alias("reps"),
            count_if(has_rep & (col("performance_status") == TARGET_MET)).alias(
                "reps_met"
            ),
            *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
        )
        .withColumns(
            achievement_columns(*TOTAL_COLUMNS) | cast_to_doubles(*TOTAL_COLUMNS)
        )
    )


def rep_achievement(sales: DataFrame) -> DataFrame:
    """Compute target achievement and band per rep and region, regardless of manager, lowest achievement first.

    This chart metric uses doubles and half-even rounding, so it can differ from `rep_performance` by 0.1.
    """
    return (
        _sum_actual_and_target(sales, "rep_name", "region")
        .withColumns(cast_to_doubles(*TOTAL_COLUMNS))
        .withColumn(
            "achievement_pct", round_half_even(try_divide(*TOTAL_COLUMNS) * 100, 1)
        )
        .withColumn("band", performance_status(col("achievement_pct")))
        .orderBy(*map(asc_nulls_last, ("achievement_pct", "rep_name", "region")))
    )


def rep_pareto(sales: DataFrame) -> DataFrame:
    """Compute cumulative shares of reps and revenue for each rep, over all reps with equal or higher revenue."""
    valid_sales = sales.dropna(subset=["rep_name", "revenue"])
    totals = checkpoint(
        valid_sales.groupBy("rep_name").agg(money_sum("revenue").alias("total_revenue"))
    )
    amounts = {"cumulative_reps": lit(1), "cumulative_revenue": col("total_revenue")}
    shares = (
        percent_of(col(name), global_stat(totals, F.sum(amount))).alias(f"{name}_pct")
        for name, amount in amounts.items()
    )
    return (
        add_running_totals(totals, [], "total_revenue", amounts, descending=True)
        .select("rep_name", "total_revenue", "rank", *shares)
        .withColumns(cast_to_doubles("total_revenue"))
    )


def compute_rep_ytd_performance(sales: DataFrame) -> DataFrame:
    """Compute each rep's year-to-date revenue, target and performance status for every month with sales."""
    ytd_columns = {
        name: cumulative_sum(name, ["month"], ["rep_name", "year"])
        for name in ("ytd_revenue", "ytd_target")
    }
    return (
        sales.where(isnotnull("rep_name"))
        .groupBy("rep_name", "year", "month")
        .agg(
            money_sum_or_zero("revenue").alias("ytd_revenue"),
            money_sum_or_zero("target_revenue").alias("ytd_target"),
        )
        .withColumns(ytd_columns)
        .withColumns(achievement_columns(*ytd_columns) | cast_to_doubles(*ytd_columns))
    )


def compute_rep_selling_gaps(sales: DataFrame) -> DataFrame:
    """Compute each rep's selling days, longest sales gap (earliest on ties) and idle days at the table's last date."""
    prev_date = col("earlier")
    # Negate the gap length so that min() over the struct picks the longest gap, breaking ties by earliest start.
    gap = when(
        prev_date.isNotNull(),
        struct(datediff(prev_date, "date").alias("minus_days"), prev_date),
    )
    longest_gap_days = -col("gap.minus_days")
    return (
        sales.select("rep_name", "date")
        .dropna()
        .distinct()
        .withColumn("earlier", previous_value("date", ["date"], ["rep_name"]))
        .groupBy("rep_name")
        .agg(
            count("*").alias("selling_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.min(gap).alias("gap"),
        )
        .withColumns(
            {
                "longest_gap_days": longest_gap_days,
                "gap_start": col("gap.earlier"),
                "gap_end": date_add("gap.earlier", longest_gap_days),
                "idle_days": datediff(global_stat(sales, F.max("date")), "last_date"),
            }
        )
        .drop("gap")
    )


def build_rep_territory_history(sales: DataFrame) -> DataFrame:
    """Infer each rep's successive region assignments from sales, since the roster keeps no history.

    A rep's region in a month is the one with their highest sale count, so an occasional sale elsewhere does not end
    an assignment.
    """
    primary_region = arg_extreme(col("region"), "sales", ["region"])
    region_changed = ~col("region").eqNullSafe(
        previous_value("region", ["month"], ["rep_name"])
    )
    return (
        sales.dropna(subset=["rep_name", "region"])
        .groupBy("rep_name", trunc("date", "month").alias("month"), "region")
        .agg(count("*").alias("sales"))
        .repartition("rep_name")
        .groupBy("rep_name", "month")
        .agg(primary_region.alias("region"), F.sum("sales").alias("sales"))
        .withColumn("moved", region_changed.cast("int"))
        .withColumn("stint", cumulative_sum("moved", ["month"], ["rep_name"]))
        .groupBy("rep_name", "stint", "region")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.sum("sales").alias("sales"),
        )
    )
