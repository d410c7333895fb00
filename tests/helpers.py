"""Test data builders and result assertions."""

import datetime as dt
import io
import math
import re
import uuid
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxtally import schema

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def sale(sale_id="S1", date="2024-01-15", **changes):
    """Build a synthetic sale dict. Period fields are derived from `date` unless overridden in `changes`."""
    sale_date = dt.date.fromisoformat(date)
    return {
        "sale_id": sale_id,
        "date": sale_date,
        "year": sale_date.year,
        "month": sale_date.month,
        "quarter": f"Q{(sale_date.month + 2) // 3}",
        "drug_name": "a",
        "drug_class": "A",
        "region": "N",
        "channel": "Pharmacy",
        "rep_name": "r1",
        "manager": "m1",
        "units_sold": 1.0,
        "unit_price": 10.0,
        "revenue": 10.0,
        "target_revenue": 10.0,
    } | changes


def message(message_id, sent_at, sale_id, voided=False, **changes):
    """Build a synthetic feed message dict."""
    envelope = {
        "message_id": message_id,
        "sent_at": dt.datetime.fromisoformat(sent_at),
        "voided": voided,
    }
    return envelope | sale(sale_id, **changes)


def to_arrow_table(rows, spark_schema):
    """Convert dict or tuple rows to an Arrow table with the types of the given Spark schema."""
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def frame(spark, rows, spark_schema=schema.SALES_SCHEMA):
    spark_schema = (
        StructType.fromDDL(spark_schema)
        if isinstance(spark_schema, str)
        else spark_schema
    )
    return spark.createDataFrame(to_arrow_table(rows, spark_schema), spark_schema)


def values(df, *columns):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(actual, expected, tolerance=1e-12):
    """Assert that two row collections are equal, ignoring order and comparing doubles within `tolerance`."""

    def sort_rows(rows):
        rows = [
            tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in rows
        ]
        return sorted(rows, key=lambda row: [_sort_key(value) for value in row])

    actual, expected = (
        sort_rows(rows.collect() if hasattr(rows, "collect") else rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(value):
    return value is None, float(f"{value:.9g}") if isinstance(value, float) else value


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-9)
    return actual == expected


def run_duckdb(data_dir, sql):
    """Run DuckDB SQL against the Parquet tables in `data_dir` and return (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def sum_scan_metric(df, metric_name):
    """Run a query and sum a metric, such as the number of decoded rows, across its Parquet scans."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = df.select("*")
        executed_df.collect()
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    assert scans
    return sum(scan.metrics().apply(metric_name).value() for scan in scans)


@contextmanager
def stages_of(spark):
    """Yield a set that is populated on exit with the IDs of the stages run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stage_ids = set()
    sc.setJobGroup(job_group, "measured")
    try:
        yield stage_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids.update(
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )


def count_shuffled_rows(spark, stage_ids):
    """Return the total number of shuffle records written by the given stages."""
    store = spark.sparkContext._jsc.sc().statusStore()
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteRecords() for stage_id in stage_ids
    )


def count_scanned_rows(spark, stage_ids):
    """Return the total number of records the given stages read from files and checkpoints."""
    store = spark.sparkContext._jsc.sc().statusStore()
    return sum(
        store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def max_task_shuffle_read_rows(spark, stage_ids):
    """Return the maximum number of shuffle records read by any single task in the given stages."""
    store = spark.sparkContext._jsc.sc().statusStore()
    task_lists = [store.taskList(stage_id, 0, 10_000) for stage_id in stage_ids]
    task_metrics = [
        tasks.apply(i).taskMetrics()
        for tasks in task_lists
        for i in range(tasks.size())
    ]
    return max(
        metrics.get().shuffleReadMetrics().recordsRead()
        for metrics in task_metrics
        if metrics.isDefined()
    )


def assert_matches_sql(df, data_dir, sql):
    """Assert that `df` matches the DuckDB query's schema and rows, with no Python UDFs or cross joins in its plan."""
    assert not re.search(
        "EvalPython|InPandas|CartesianProduct|NestedLoopJoin", get_query_plan(df)
    )
    expected_dtypes, expected_rows = run_duckdb(data_dir, sql)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df, expected_rows)


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session configs, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
