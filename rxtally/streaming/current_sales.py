"""Upsert the current version of each sale from a stream of new sales, corrections and voids."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rxtally.plans.merging import deciding_messages
from rxtally.schema import MESSAGE_SALES_SCHEMA
from rxtally.sources.commit_table import CommitTable
from rxtally.streaming import runner


class SalesUpsertJob:
    """Maintains the `sales` table, with one row per sale whose latest message is not voided.

    The state store holds each sale's latest message, including voids, so an older message that arrives late has no
    effect and a micro-batch never has to read the table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.sales = CommitTable(
            spark, f"{folder}/sales", MESSAGE_SALES_SCHEMA, key=["sale_id"]
        )

    def start(self, feed_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over the feed messages."""
        upsert_batch = partial(self.sales.commit, removed=col("voided"))
        return runner.start(
            deciding_messages(feed_df), f"{self.folder}/checkpoint", upsert_batch, every
        )

    def read(self) -> DataFrame:
        """Return the current sales."""
        return self.sales.read()
