"""SCD Type 2 sales history: every version of each sale with its validity interval, for point-in-time reporting."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from rxtally.operators.joins import join_lookup, join_sparse
from rxtally.operators.sizing import checkpoint, measure
from rxtally.schema import SALES_SCHEMA, SALES_COLUMNS
from rxtally.sources.catalog import Buckets
from rxtally.sources.warehouse import Warehouse

HISTORY_TABLE = "sale_history"
VERSION_SCHEMA = (
    StructType([*SALES_SCHEMA])
    .add("message_id", "long")
    .add("valid_from", "timestamp_ntz")
    .add("valid_to", "timestamp_ntz")
    .add("ended_by", "string")
)
# Withdrawals are stored as tombstones because they must also close late-arriving versions.
_EVENT_SCHEMA = StructType([*VERSION_SCHEMA]).add("voided", "boolean")
# Identifies one message, or all booked rows of a sale. A later `revision` supersedes stored rows with the same key.
_VERSION_KEY = ("sale_id", "valid_from")


class SaleHistory:
    """A persisted sales history. A new table is seeded with each `booked_df` row as a version with unbounded validity.

    The table is bucketed by `sale_id`, with the default bucket count based on the size of `booked_df`. Operations on a
    few sales read only the matching buckets, and updates are append-only.
    """

    def __init__(
        self, warehouse: Warehouse, booked_df: DataFrame, buckets: int | None = None
    ):
        self.warehouse = warehouse
        if warehouse.receipt(HISTORY_TABLE) is None:
            bucket_spec = (
                Buckets("sale_id", buckets)
                if buckets
                else Buckets.for_rows("sale_id", booked_df.count())
            )
            self._replace(
                booked_df.withColumn("voided", lit(False)).to(_EVENT_SCHEMA),
                bucket_spec,
            )

    def update(self, feed_df: DataFrame) -> None:
        """Apply feed messages, which may be duplicated or out of order, with a single insert of the changed versions.

        Messages with the same `sale_id` and `sent_at` are deduplicated by keeping the highest `message_id`.
        """
        existing_df = self._events_of(feed_df)
        messages_df = checkpoint(
            existing_df.where(isnotnull("valid_from"))
            .union(feed_df.withColumnRenamed("sent_at", "valid_from").to(_EVENT_SCHEMA))
            .groupBy(*_VERSION_KEY)
            .agg(max_by(struct(*_EVENT_SCHEMA.names), "message_id").alias("message"))
            .select("message.*")
        )
        changed_df = (
            _with_valid_to(existing_df.where(isnull("valid_from")), messages_df)
            .select(*_EVENT_SCHEMA.names)
            .exceptAll(existing_df)
        )
        revision = self.warehouse.receipt(HISTORY_TABLE).number + 1
        self.warehouse.insert(
            HISTORY_TABLE, changed_df.withColumn("revision", lit(revision))
        )

    def read(self) -> DataFrame:
        """Return all versions.

        `valid_to` is exclusive and `ended_by` is 'correction' or 'withdrawal'. Both are null for current versions.
        """
        return _events_to_versions(
            _get_latest_revisions(self.warehouse.table(HISTORY_TABLE))
        )

    def versions_of(self, sales_df: DataFrame) -> DataFrame:
        """Return the rows of `read` for the `sale_id`s in `sales_df`."""
        return _events_to_versions(self._events_of(sales_df))

    def as_of(self, timestamp: dt.datetime) -> DataFrame:
        """Return a snapshot of the sales as of `timestamp`, in the senders' event time (`sent_at`)."""
        as_of_ts = lit(timestamp.isoformat()).cast("timestamp_ntz")
        has_started = isnull("valid_from") | (col("valid_from") <= as_of_ts)
        return (
            self.read()
            .where(has_started & (isnull("valid_to") | (col("valid_to") > as_of_ts)))
            .select(*SALES_COLUMNS)
        )

    def compact(self) -> None:
        """Rewrite the table as a single load without superseded rows. This is optional and does not affect results."""
        self._replace(
            _get_latest_revisions(self.warehouse.table(HISTORY_TABLE)),
            self.warehouse.receipt(HISTORY_TABLE).buckets,
        )

    def _replace(self, events_df: DataFrame, buckets: Buckets) -> None:
        self.warehouse.save(
            HISTORY_TABLE, events_df.withColumn("revision", lit(0)), buckets=buckets
        )

    def _events_of(self, sales_df: DataFrame) -> DataFrame:
        return _get_latest_revisions(
            checkpoint(self.warehouse.fetch(HISTORY_TABLE, sales_df.select("sale_id")))
        )


def _get_latest_revisions(history_df: DataFrame) -> DataFrame:
    """Return the rows of the latest revision for each version key."""
    max_revisions = measure(
        history_df.where("revision > 0")
        .groupBy(*_VERSION_KEY)
        .agg(F.max("revision").alias("latest"))
    )
    return (
        join_sparse(history_df, max_revisions, _VERSION_KEY)
        .where("revision = zeroifnull(latest)")
        .select(*_EVENT_SCHEMA.names)
    )


def _events_to_versions(events_df: DataFrame) -> DataFrame:
    return events_df.where("NOT voided").select(*VERSION_SCHEMA.names)


def _with_valid_to(booked_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Set each row's `valid_to` and `ended_by` from the next message for the same sale.

    To avoid skew, the window is partitioned by sale and hour, which spreads a frequently updated sale across tasks.
    The last message in each partition is closed by the first message in the sale's next hour with any messages.
    """
    event = struct("valid_from", "voided")
    hour_key = ["sale_id", "hour"]
    messages_df = messages_df.withColumn(
        "hour", expr("timestampdiff(HOUR, TIMESTAMP_NTZ '0001-01-01', valid_from)")
    )
    hourly_df = checkpoint(
        messages_df.groupBy(*hour_key).agg(F.min(event).alias("first"))
    )
    next_hour_df = hourly_df.select(
        *hour_key,
        lead("first").over(Window.partitionBy("sale_id").orderBy("hour")).alias("next")
    )
    next_in_hour = lead(event).over(Window.partitionBy(*hour_key).orderBy("valid_from"))
    with_next_df = (
        messages_df.join(next_hour_df, hour_key)
        .withColumn("next", coalesce(next_in_hour, "next"))
        .drop("hour")
    )
    first_messages = measure(
        hourly_df.groupBy("sale_id").agg(F.min("first").alias("next"))
    )
    next_voided = col("next.voided")
    end_columns = {
        "valid_to": col("next.valid_from"),
        "ended_by": when(next_voided, "withdrawal").when(~next_voided, "correction"),
    }
    return (
        join_lookup(booked_df, first_messages, ["sale_id"])
        .unionByName(with_next_df)
        .withColumns(end_columns)
    )
