"""Reliably checkpoint intermediate results, measure their size, and broadcast only the small ones."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, octet_length, zeroifnull

from rxtally.schema import quoted
from rxtally.session import (
    BROADCAST_BYTES_THRESHOLD,
    TASK_ROWS_THRESHOLD,
    get_checkpoint_root,
    make_scratch_path,
)

# With this many input splits per core, uneven split sizes balance out without a repartition.
_SPLITS_PER_CORE = 8


class SizedFrame(NamedTuple):
    """A checkpointed DataFrame with its measured size."""

    frame: DataFrame
    rows: int
    size_bytes: int

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= BROADCAST_BYTES_THRESHOLD.of(self.frame.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if small, else a sort-merge hint, overriding Spark's estimate."""
        return broadcast(self.frame) if self.is_small else self.frame.hint("merge")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize `frame` in the shared checkpoint directory, so that it survives executor loss."""
    get_checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_and_release(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` and delete its shuffle files, which Spark would otherwise keep until garbage collection."""
    checkpointed = checkpoint(frame)
    frame.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def measure(frame: DataFrame) -> SizedFrame:
    """Checkpoint `frame`, counting its rows and estimating its size in bytes in the same pass."""
    row_bytes = lit(8 + 8 * len(frame.columns))
    for name, data_type in frame.dtypes:
        if data_type.startswith(("string", "binary", "array", "map", "struct")):
            row_bytes += zeroifnull(octet_length(col(quoted(name)).cast("string")))
    observation = Observation()
    checkpointed = checkpoint(
        frame.observe(
            observation, count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
        )
    )
    metrics = observation.get
    return SizedFrame(checkpointed, metrics["rows"], metrics["bytes"] or 0)


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Add a join hint based on measured size. Spark knows file sizes but can only estimate the size of an aggregate."""
    return measure(frame).for_join()


def count_rows(frame: DataFrame, group_col: str) -> tuple[int, int]:
    """Return the total row count and the largest group's row count, from one scan of `group_col`."""
    counts = (
        frame.groupBy(group_col)
        .count()
        .agg(zeroifnull(F.sum("count")), zeroifnull(F.max("count")))
    )
    return tuple(counts.first())


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for each task's rows to fit in memory, as a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(
        math.ceil(row_count / (cores * TASK_ROWS_THRESHOLD.of(spark))), 1
    )


def store_columnar(frame: DataFrame) -> DataFrame:
    """Stage a large DataFrame as temporary Parquet to truncate its lineage and allow column pruning on later reads."""
    spark = frame.sparkSession
    path = make_scratch_path(spark, "rows")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def repartition_for_cores(frame: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, unless it is streaming or has many splits."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    if frame.isStreaming or frame.rdd.getNumPartitions() > _SPLITS_PER_CORE * cores:
        return frame
    return frame.repartition(cores)
