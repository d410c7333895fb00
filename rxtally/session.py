"""Spark session setup, shared scratch storage and configurable size thresholds."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class SizeThreshold(NamedTuple):
    """A size above which an operator switches execution strategy. It never affects results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a derived table that is broadcast rather than shuffled.
BROADCAST_BYTES_THRESHOLD = SizeThreshold(
    "spark.rxtally.broadcastBytes", 64 * 1024 * 1024
)
# Maximum rows per group or key assigned to a single task. Sorting this many takes about a second.
GROUP_ROWS_THRESHOLD = SizeThreshold("spark.rxtally.groupRows", 250_000)
# Target rows per task for in-memory sorting or deduplication.
TASK_ROWS_THRESHOLD = SizeThreshold("spark.rxtally.taskRows", 250_000)
# Maximum row count for trying an exact list of duplicate IDs first. Larger tables use Bloom filters directly.
PROBE_ROWS_THRESHOLD = SizeThreshold("spark.rxtally.probeRows", 1_000_000_000)
# Maximum number of keys inlined in a filter for data skipping. Larger key sets use a join.
FILTER_KEYS_THRESHOLD = SizeThreshold("spark.rxtally.filterKeys", 10_000)
# Maximum row count for an uncompressed CSV export, roughly the row limit of a spreadsheet.
PLAIN_CSV_ROWS_THRESHOLD = SizeThreshold("spark.rxtally.plainCsvRows", 1_000_000)

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single job has enough stages to exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("rxtally").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session falls back to a temporary folder: on a cluster that would be a different disk on each machine.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="rxtally-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared scratch storage."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
