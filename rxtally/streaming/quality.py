"""Clean and monitor the streaming feed using statistics computed from historical booked sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from rxtally.operators.quantiles import Fences
from rxtally.operators.sizing import checkpoint
from rxtally.quality.cleaning import Repairs
from rxtally.schema import FEED_SCHEMA, MESSAGE_SALES_SCHEMA
from rxtally.sources.commit_table import CommitTable
from rxtally.streaming import runner
from rxtally.streaming.totals import add_stored_totals

DAILY_COUNTS_SCHEMA = (
    StructType()
    .add("sent_date", "date")
    .add("messages", "long")
    .add("redeliveries", "long")
    .add("missing_units", "long")
    .add("missing_prices", "long")
    .add("unit_outliers", "long")
)


def flag_new_messages(
    batch_df: DataFrame, seen_table: CommitTable, batch_id: int
) -> DataFrame:
    """Deduplicate a micro-batch, adding a `copies` count and `is_new` (absent from `seen_table` before this batch).

    IDs increase in arrival order, so filtering on the batch's ID range lets Parquet skip older data.
    """
    messages_df = checkpoint(
        batch_df.groupBy(*batch_df.columns).agg(count("*").alias("copies"))
    )
    id_range = messages_df.agg(F.min("message_id"), F.max("message_id")).first()
    seen_df = (
        seen_table.read(before=batch_id, keys=messages_df.select("message_id"))
        .where(col("message_id").between(*id_range))
        .select("message_id", lit(False).alias("is_new"))
    )
    return messages_df.join(seen_df, "message_id", "left").fillna({"is_new": True})


class FeedCleaner:
    """Maintains the `messages` table: deduplicated, non-voided messages with the same repairs as the booked sales."""

    def __init__(self, spark: SparkSession, folder: str, repairs: Repairs):
        self.folder = folder
        self.repairs = repairs
        self.messages = CommitTable(spark, f"{folder}/messages", MESSAGE_SALES_SCHEMA)

    def start(self, feed_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over the feed messages."""
        non_voided_df = feed_df.where("NOT voided").select(*MESSAGE_SALES_SCHEMA.names)
        return runner.start(
            non_voided_df, f"{self.folder}/checkpoint", self.apply_batch, every
        )

    def read(self) -> DataFrame:
        """Return the messages cleaned so far."""
        return self.messages.read()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Clean and append the messages in a micro-batch that are not already in the table."""
        new_messages_df = flag_new_messages(batch_df, self.messages, batch_id).where(
            "is_new"
        )
        self.messages.commit(self.repairs.apply(new_messages_df), batch_id)


class QualityMonitor:
    """Maintains the `daily` table: counts of messages, redeliveries, missing values and unit outliers by sent date."""

    def __init__(self, spark: SparkSession, folder: str, unit_fences: Fences):
        self.folder = folder
        self.unit_fences = unit_fences
        self.seen = CommitTable(
            spark, f"{folder}/seen", StructType([FEED_SCHEMA["message_id"]])
        )
        self.daily = CommitTable(
            spark, f"{folder}/daily", DAILY_COUNTS_SCHEMA, key=["sent_date"]
        )

    def start(self, feed_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over the feed messages."""
        monitored_df = feed_df.selectExpr(
            "message_id", "date(sent_at) AS sent_date", "units_sold", "unit_price"
        )
        return runner.start(
            monitored_df, f"{self.folder}/checkpoint", self.apply_batch, every
        )

    def read(self) -> DataFrame:
        """Return the current daily counts."""
        return self.daily.read()

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add one micro-batch to the daily counts."""
        messages_df = flag_new_messages(batch_df, self.seen, batch_id)
        is_new = col("is_new")
        counts_df = messages_df.groupBy("sent_date").agg(
            count_if(is_new).alias("messages"),
            (F.sum("copies") - count_if(is_new)).alias("redeliveries"),
            count_if(is_new & isnull("units_sold")).alias("missing_units"),
            count_if(is_new & isnull("unit_price")).alias("missing_prices"),
            count_if(is_new & self.unit_fences.excludes("units_sold")).alias(
                "unit_outliers"
            ),
        )
        self.daily.commit(add_stored_totals(self.daily, counts_df, batch_id), batch_id)
        self.seen.commit(messages_df.where(is_new), batch_id)
