"""Convert the feed into a changelog of additions to and retractions from the current sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, posexplode, struct
from pyspark.sql.internal import InternalFunction

from rxtally.plans.merging import VERSION_COLUMNS, deciding_messages

# By default Spark rejects chained aggregations in update mode: the second sees a key once per micro-batch, and a
# watermark could drop rows between the two. `build_signed_changelog` relies on the former and uses no watermark.
CHAINED_AGGREGATION_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def build_signed_changelog(feed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit `columns` with `sign` 1 for each new current version of a sale, and -1 for the version it supersedes.

    Two aggregations share one shuffle. The first emits a sale's latest message once in every micro-batch that has a
    message for that sale. Its output never reverts to an older version, so the top two, kept by the second aggregation,
    are the sale after and before the batch. A stale or duplicate message leaves them equal and emits no row. State is
    bounded at three versions per sale. Requires the update output mode and `CHAINED_AGGREGATION_SETTINGS`.
    """
    latest_df = deciding_messages(
        feed_df.select(*VERSION_COLUMNS, struct(*columns).alias("sale"))
    )
    version = struct("sent_at", "message_id", "voided", "sale")
    top_two_df = latest_df.groupBy("sale_id").agg(
        _collect_top_two(version).alias("versions")
    )
    return (
        top_two_df.where(~get("versions", 0).eqNullSafe(get("versions", 1)))
        .select(posexplode("versions").alias("age", "version"))
        .where("NOT version.voided")
        .select("version.sale.*", (1 - 2 * col("age")).alias("sign"))
    )


def _collect_top_two(column: Column) -> Column:
    """Collect the two largest values, descending, including duplicates. This top-k heap is not public in Spark 4.1."""
    return InternalFunction.collect_top_k(column, 2, False)
