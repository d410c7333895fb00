"""Ingest CSV deliveries as they arrive, dropping exact duplicates across files."""

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rxtally.operators.sizing import checkpoint
from rxtally.schema import MEASURE_COLUMNS, SALES_SCHEMA
from rxtally.sources import deliveries
from rxtally.sources.commit_table import CommitTable
from rxtally.streaming import runner


def deduplicate_accepted_records(validated_df: DataFrame) -> DataFrame:
    """Deduplicate accepted records in a stream of validated lines, keeping first occurrences and all rejected lines.

    The state holds a 16-byte digest per record rather than its columns. Each Arrow batch is deduplicated before the
    shuffle, so a heavily duplicated record does not cause skew.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.take(pc.index_in(batch["_digest"].unique(), batch["_digest"]))

    # Adding zero normalizes -0.0 to 0.0, so that equal values hash identically.
    fields = (
        (col(name) + 0.0).alias(name) if name in MEASURE_COLUMNS else name
        for name in SALES_SCHEMA.names
    )
    dedup_key = when(
        col("verdict") == deliveries.ACCEPTED, to_json(struct(*fields))
    ).otherwise(expr("uuid()"))
    hashed_df = validated_df.withColumn(
        "_digest", substring(unhex(sha2(dedup_key, 256)), 1, 16)
    )
    return (
        hashed_df.mapInArrow(deduplicate_batches, hashed_df.schema)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )


class CsvIngestJob:
    """Writes distinct accepted records to the `sales` table and all rejected lines to the `quarantine` table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.sales = CommitTable(spark, f"{folder}/sales", SALES_SCHEMA)
        self.quarantine = CommitTable(
            spark, f"{folder}/{deliveries.QUARANTINE}", deliveries.REJECTED_LINES_SCHEMA
        )

    def start(self, lines_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over the delivered lines, parsing each line once."""
        deduplicated_df = deduplicate_accepted_records(
            deliveries.validate_lines(lines_df)
        )
        return runner.start(
            deduplicated_df, f"{self.folder}/checkpoint", self.apply_batch, every
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append one micro-batch to both tables. Idempotent: a table skips any batch it has already committed."""
        checkpointed_df = checkpoint(batch_df)
        self.quarantine.commit(deliveries.rejected_lines(checkpointed_df), batch_id)
        self.sales.commit(deliveries.get_accepted_sales(checkpointed_df), batch_id)

    def follow(self, landing_dir: str, every: str | None = None) -> None:
        """Ingest all available files in `landing_dir` or, with `every`, run until the query is stopped or fails."""
        spark = self.sales.spark
        runner.await_all(
            [
                self.start(
                    deliveries.read_lines(
                        spark, landing_dir, runner.create_stream_reader(spark)
                    ),
                    every,
                )
            ]
        )

    def read(self) -> DataFrame:
        """Return the records ingested so far."""
        return self.sales.read()
