"""Find the most frequent values of a column without shuffling a count for every distinct value.

Each task summarises its rows in a fixed-size frequent-items sketch (Misra and Gries, 1982), whose error stays bounded
when sketches are merged. This yields a short list of candidates, and only those are counted exactly.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    floor,
    inline,
    spark_partition_id,
    zeroifnull,
)

from rxtally.operators.sizing import SizedFrame, checkpoint, measure

# This many counters per requested value keeps the sketch error below one sixth of the threshold.
_COUNTERS_PER_VALUE = 16
# The largest sketch that Spark allows.
_MAX_COUNTERS = 1_000_000
# Number of per-task sketches combined in each merge.
_SKETCHES_PER_MERGE = 256
# Sketch input is downsampled so that a value at the threshold keeps this many rows, a margin of eight standard errors.
_SKETCHED_ROWS_PER_VALUE = 2_500


def heavy_hitters(
    df: DataFrame, value: Column, max_items: int, min_rows: int = 0
) -> SizedFrame:
    """Return each non-null `value` whose exact `count` exceeds both `min_rows` and `1 / max_items` of non-null rows.

    Fewer than `max_items` values can qualify. `max_items` is capped at 62,500 by Spark's maximum sketch size.
    `df` is scanned once if no value is near the threshold, and twice otherwise.
    """
    max_items = min(max_items, _MAX_COUNTERS // _COUNTERS_PER_VALUE)
    values = df.select(value.alias("value"))
    candidates = _find_candidates(values, max_items, min_rows)
    if not candidates.rows:
        return candidates
    observation = Observation()
    matched = values.observe(observation, count("value").alias("rows")).join(
        broadcast(candidates.frame), "value", "semi"
    )
    counts = checkpoint(matched.groupBy("value").count())
    return measure(
        counts.where(col("count") > max(min_rows, observation.get["rows"] // max_items))
    )


def _find_candidates(values: DataFrame, max_items: int, min_rows: int) -> SizedFrame:
    """Return the values whose estimated `count` exceeds half the threshold. There are at most `3 * max_items`.

    Each merged sketch reports every value that reaches a third of its share of the threshold, so summing the estimates
    undercounts by less than a third of the threshold. The merge work per task stays bounded as the table grows.
    """
    fraction = min(1.0, _SKETCHED_ROWS_PER_VALUE / max(min_rows, 1))
    observation = Observation()
    top_k = expr(
        f"approx_top_k(value, {6 * max_items}, {_COUNTERS_PER_VALUE * max_items})"
    )
    sketches = checkpoint(
        values.sample(fraction, 0)
        .dropna()
        .withColumn("merge", floor(spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("merge")
        .agg(top_k.alias("frequent"), count("*").alias("rows"))
        .observe(observation, zeroifnull(F.sum("rows")).alias("rows"))
    )
    estimates = (
        sketches.select(inline("frequent"))
        .groupBy("item")
        .sum("count")
        .toDF("value", "count")
    )
    return measure(
        estimates.where(
            2 * col("count")
            > max(min_rows * fraction, observation.get["rows"] / max_items)
        )
    )
