"""Predict which reps are likely to miss their quarterly targets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from rxtally.functions.money import money_sum
from rxtally.operators.joins import global_stat
from rxtally.operators.sizing import checkpoint

# Weight of the prior (the company-wide miss rate), in quarters of a rep's own history.
PRIOR_QUARTERS = 1.0


def quarterly_outcomes(sales: DataFrame) -> DataFrame:
    """Flag whether each rep `missed` each quarter's target, using only sales with both revenue and a target."""
    return (
        sales.dropna(subset=["rep_name", "revenue", "target_revenue"])
        .groupBy("rep_name", "year", "quarter")
        .agg((money_sum("revenue") < money_sum("target_revenue")).alias("missed"))
    )


def predict_target_miss(
    sales: DataFrame, prior_quarters: float = PRIOR_QUARTERS
) -> DataFrame:
    """Return the latest year's outcomes with a `miss_probability` estimated from earlier years only.

    The probability is the posterior mean of a beta-binomial model: the rep's own miss rate, shrunk towards the
    company rate when the rep has little history. A new rep gets the company rate.
    """
    outcomes = checkpoint(quarterly_outcomes(sales))
    latest_year = outcomes.agg(F.max("year")).first()[0]
    history = outcomes.where(col("year") < latest_year)
    misses = count_if("missed")
    quarters = count("*")
    company_rate = global_stat(history, (misses + 0.5) / (quarters + 1))
    rep_stats = history.groupBy("rep_name").agg(
        misses.alias("misses"), quarters.alias("quarters")
    )
    probability = (zeroifnull("misses") + company_rate * prior_quarters) / (
        zeroifnull("quarters") + prior_quarters
    )
    return (
        outcomes.where(col("year") == latest_year)
        .join(rep_stats, "rep_name", "left")
        .select(*outcomes.columns, probability.alias("miss_probability"))
    )
