"""Run the streaming jobs on the tables of a dataset folder.

A job processes all available input and stops or, given the trigger interval `every`, runs until stopped. Its
checkpoint and tables are written to `warehouse`, or to a new folder in the shared scratch space if none is given.
Rerunning with the same warehouse resumes from the checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from rxtally.operators.quantiles import Distribution, Fences
from rxtally.quality.cleaning import Cleaning, Repairs
from rxtally.session import make_scratch_path
from rxtally.sources.datasets import read_sales, restore_deliveries, get_table_path
from rxtally.sources.warehouse import Warehouse
from rxtally.streaming import runner
from rxtally.streaming.current_sales import SalesUpsertJob
from rxtally.streaming.ingest import CsvIngestJob
from rxtally.streaming.quality import FeedCleaner, QualityMonitor
from rxtally.streaming.totals import (
    MONTHLY_REVENUE_ROLLUP,
    REP_STATUS_ROLLUP,
    RunningTotalsJob,
)

FeedJob = SalesUpsertJob | FeedCleaner | QualityMonitor | RunningTotalsJob


def _resolve_output_path(
    spark: SparkSession, warehouse: Warehouse | None, name: str
) -> str:
    return warehouse.path(name) if warehouse else make_scratch_path(spark, name)


def _run_feed_job(
    spark: SparkSession, data_dir: str, job: FeedJob, every: str | None
) -> DataFrame:
    runner.await_all(
        [
            job.start(
                runner.read_feed(spark, get_table_path(data_dir, "sales_feed")), every
            )
        ]
    )
    return job.read()


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived CSV deliveries into a new table of deduplicated records."""
    job = CsvIngestJob(spark, make_scratch_path(spark, "csv_ingest"))
    job.follow(restore_deliveries(spark, data_dir))
    return job.read()


def stream_upsert_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the feed into a table holding the current version of each sale."""
    return _run_feed_job(
        spark,
        data_dir,
        SalesUpsertJob(spark, _resolve_output_path(spark, warehouse, "current_sales")),
        every,
    )


def stream_clean_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean feed messages using the medians and outlier fences of the booked sales, which are saved on first use."""
    output_path = _resolve_output_path(spark, warehouse, "clean_feed")
    repairs = Repairs.load(spark, f"{output_path}/repairs")
    if repairs is None:
        repairs = Cleaning.of(read_sales(spark, data_dir)).repairs
        repairs.save(f"{output_path}/repairs")
    return _run_feed_job(
        spark, data_dir, FeedCleaner(spark, output_path, repairs), every
    )


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update monthly revenue per region from the feed."""
    job = RunningTotalsJob(
        spark,
        _resolve_output_path(spark, warehouse, "monthly_revenue"),
        MONTHLY_REVENUE_ROLLUP,
    )
    return _run_feed_job(spark, data_dir, job, every)


def stream_rep_status(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each rep's target achievement and performance status from the feed."""
    job = RunningTotalsJob(
        spark, _resolve_output_path(spark, warehouse, "rep_status"), REP_STATUS_ROLLUP
    )
    return _run_feed_job(spark, data_dir, job, every).drop("transactions")


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count the feed's redeliveries, missing values and unit outliers per day."""
    fences = Fences.of(Distribution.of(read_sales(spark, data_dir), "units_sold"))
    job = QualityMonitor(
        spark, _resolve_output_path(spark, warehouse, "quality_monitor"), fences
    )
    return _run_feed_job(spark, data_dir, job, every)
