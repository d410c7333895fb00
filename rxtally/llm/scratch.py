"""Checkpoint the steps of a long job to scratch storage, leaving only each step's result on disk."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rxtally.session import make_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files as soon as it finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_to_scratch(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage, where it survives executor loss, and clean up its shuffle files."""
    return _materialise_parquet(frame, make_scratch_path(frame.sparkSession, "step"))


@contextmanager
def passing_step(frame: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint a large temporary table like `checkpoint_to_scratch`, deleting its directory after the `with` block."""
    spark = frame.sparkSession
    path = make_scratch_path(spark, "step")
    yield _materialise_parquet(frame, path)
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def _materialise_parquet(frame: DataFrame, path: str) -> DataFrame:
    with releasing_shuffles(frame.sparkSession):
        frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def repartition_for_fan_out(frame: DataFrame, partition_key: str) -> DataFrame:
    """Use all shuffle partitions before a fan-out step. Spark would otherwise coalesce them based on the input size."""
    return frame.repartition(
        int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")), partition_key
    )
