"""Shared stream readers and query lifecycle helpers for the streaming jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from rxtally.schema import FEED_SCHEMA
from rxtally.sources.files import escape_glob

# Approximate input size per micro-batch when processing a backlog. Limits the work lost on failure.
BYTES_PER_BATCH = 256 * 1024**3

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that limits micro-batches by size, or by `files_per_batch` if given."""
    # By default Spark ignores a file whose timestamp is a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the feed as a stream from a Parquet landing folder or a single Parquet file."""
    pattern = escape_glob(path)
    if pattern.endswith(".parquet"):
        # The file source requires a literal path to be a directory, but a glob pattern may match a single file.
        pattern = pattern.removesuffix(".parquet") + "[.]parquet"
    return (
        create_stream_reader(spark, files_per_batch)
        .schema(FEED_SCHEMA)
        .parquet(pattern)
    )


def start(
    stream_df: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch's new or updated rows to `write_batch`.

    The query stops after all available input unless `every` sets a trigger interval such as '5 minutes'. State is
    unbounded, so it is kept on disk in RocksDB unless another store is configured. `settings` apply only to this query.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
    spark = stream_df.sparkSession
    with _override_settings(
        spark,
        {
            _STATE_STORE_PROVIDER_KEY: spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
            or _ROCKSDB_PROVIDER,
            **(settings or {}),
        },
    ):
        return writer.foreachBatch(write_batch).start()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query started inside the block keeps its own copy of them."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
