"""Tests that streaming jobs produce the same tables regardless of batching, input order or restarts."""

import random
import re

import pyarrow.parquet as pq
import pytest

from rxtally.operators.quantiles import Distribution, Fences
from rxtally.quality.cleaning import Cleaning
from rxtally.schema import FEED_SCHEMA, SALES_SCHEMA
from rxtally.sources.datasets import read_table
from rxtally.streaming import duckdb_sql, queries, runner
from rxtally.streaming.changes import (
    CHAINED_AGGREGATION_SETTINGS,
    build_signed_changelog,
)
from rxtally.streaming.current_sales import SalesUpsertJob
from rxtally.streaming.quality import FeedCleaner, QualityMonitor
from rxtally.streaming.totals import (
    MONTHLY_REVENUE_ROLLUP,
    REP_STATUS_ROLLUP,
    RunningTotalsJob,
)
from tests.helpers import (
    to_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    message,
    sale,
    settings,
    values,
)

FEED_JOBS = {
    "STREAM_UPSERT_SALES": lambda spark, job_dir, booked_df: SalesUpsertJob(
        spark, job_dir
    ),
    "STREAM_MONTHLY_REVENUE": lambda spark, job_dir, booked_df: RunningTotalsJob(
        spark, job_dir, MONTHLY_REVENUE_ROLLUP
    ),
    "STREAM_REP_STATUS": lambda spark, job_dir, booked_df: RunningTotalsJob(
        spark, job_dir, REP_STATUS_ROLLUP
    ),
    "STREAM_CLEAN_FEED": lambda spark, job_dir, booked_df: FeedCleaner(
        spark, job_dir, Cleaning.of(booked_df).repairs
    ),
    "STREAM_QUALITY_MONITOR": lambda spark, job_dir, booked_df: QualityMonitor(
        spark, job_dir, Fences.of(Distribution.of(booked_df, "units_sold"))
    ),
}


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def write_landing_file(landing_dir, name, messages):
    """Write messages to a Parquet file atomically, so a running stream never reads a partial file."""
    pq.write_table(to_arrow_table(messages, FEED_SCHEMA), landing_dir / "_incoming")
    (landing_dir / "_incoming").rename(landing_dir / f"{name}.parquet")


def test_jobs_apply_corrections_voids_and_restores_but_ignore_stale_messages(
    spark, tmp_path, landing
):
    upsert_job = SalesUpsertJob(spark, str(tmp_path / "current"))
    totals_job = RunningTotalsJob(
        spark, str(tmp_path / "totals"), MONTHLY_REVENUE_ROLLUP
    )
    steps = [
        (message(1, "2026-01-02", "S", month=1, revenue=5.0), [(1, 5.0)]),
        (message(2, "2026-01-02", "S", month=2, revenue=6.0), [(2, 6.0)]),
        (message(3, "2026-01-04", "S", voided=True), []),
        (message(4, "2026-01-03", "S", month=3), []),
        (message(5, "2026-01-05", "S", month=4, revenue=7.0), [(4, 7.0)]),
    ]
    for msg, expected in steps:
        write_landing_file(landing, msg["message_id"], [msg])
        for query in [
            job.start(runner.read_feed(spark, str(landing)))
            for job in (upsert_job, totals_job)
        ]:
            query.awaitTermination()
        assert values(upsert_job.read(), "month", "revenue") == expected
        assert values(totals_job.read(), "month", "monthly_revenue") == expected


def test_job_with_trigger_interval_processes_new_files_and_uses_rocksdb_state(
    spark, tmp_path, landing
):
    job = SalesUpsertJob(spark, str(tmp_path / "job"))
    query = job.start(runner.read_feed(spark, str(landing)), every="100 milliseconds")
    try:
        for count in (1, 2):
            write_landing_file(
                landing, count, [message(count, "2026-01-01", f"S{count}")]
            )
            query.processAllAvailable()
            assert job.read().count() == count
    finally:
        query.stop()
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job" / "checkpoint" / "offsets" / "0").read_text()
    )


def test_query_resumes_from_warehouse_with_persisted_cleaning_parameters(
    spark, tmp_path, warehouse
):
    feed_dir = tmp_path / "sales_feed.parquet"
    feed_dir.mkdir()
    for message_id, booked_units in enumerate([4.0, 9.0]):
        pq.write_table(
            to_arrow_table([sale(units_sold=booked_units)], SALES_SCHEMA),
            tmp_path / "fact_sales.parquet",
        )
        write_landing_file(
            feed_dir,
            message_id,
            [message(message_id, "2026-01-01", "S", units_sold=None)],
        )
        cleaned_df = queries.stream_clean_feed(spark, str(tmp_path), warehouse)
    assert_same_rows(
        cleaned_df.select("message_id", "units_sold"), [(0, 4.0), (1, 4.0)]
    )


def test_message_date_is_independent_of_session_time_zone(spark, odd_dir):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_matches_sql(
            queries.stream_quality_monitor(spark, odd_dir),
            odd_dir,
            duckdb_sql.STREAM_QUALITY_MONITOR,
        )


def test_batch_cost_is_constant_across_history_growth_compaction_and_restart(
    spark, tmp_path, landing
):
    progress = []
    for batch_ids in (range(20), range(20, 40)):
        for batch_id in batch_ids:
            inserts = [
                message(
                    100 * batch_id + n, "2026-01-01", f"S{batch_id}{n:02d}", revenue=1.0
                )
                for n in range(50)
            ]
            # Each batch also moves one sale from the first batch to February.
            correction = message(
                100 * batch_id + 99,
                "2026-01-02",
                f"S0{batch_id:02d}",
                month=2,
                revenue=3.0,
            )
            write_landing_file(landing, batch_id, [*inserts, correction])
        job = RunningTotalsJob(spark, str(tmp_path / "job"), MONTHLY_REVENUE_ROLLUP)
        with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
            query = job.start(runner.read_feed(spark, str(landing), files_per_batch=1))
            query.awaitTermination()
        progress += query.recentProgress
    assert_same_rows(
        job.read(), [(2024, 1, "N", 1960, 1960.0), (2024, 2, "N", 40, 120.0)]
    )
    assert [batch.numInputRows for batch in progress] == [51] * 40
    state_rows_updated = [
        [operator.numRowsUpdated for operator in batch.stateOperators]
        for batch in progress
    ]
    assert state_rows_updated == [[50, 50]] + [[51, 51]] * 39
    assert {path.name for path in (tmp_path / "job").iterdir()} == {
        "checkpoint",
        "totals",
    }
    assert job.totals.superseded_folders()


def test_changelog_emits_exact_inserts_and_retractions_per_batch(
    spark, tmp_path, landing
):
    rng, feed = random.Random(7), []
    for message_id in range(1800):
        # One hot key gets a third of the messages, and the remaining keys overflow the aggregate's hash table.
        sale_id = "edited" if message_id % 3 == 0 else f"S{rng.randrange(500)}"
        fields = {
            "region": rng.choice(["N", "S" * 300, None]),
            "revenue": rng.choice([None, float(message_id)]),
        }
        feed.append(
            message(
                message_id,
                f"2026-01-0{rng.randint(1, 9)}",
                sale_id,
                rng.random() < 0.2,
                **fields,
            )
        )
    latest, expected, actual = {}, [], []

    def get_sort_key(msg):
        return msg["sent_at"], msg["message_id"]

    for batch_id in range(4):
        batch_messages, previous = rng.choices(feed, k=900), dict(latest)
        for msg in batch_messages:
            latest[msg["sale_id"]] = max(
                latest.get(msg["sale_id"], msg), msg, key=get_sort_key
            )
        for sale_id in (key for key in latest if latest[key] != previous.get(key)):
            signed_versions = (latest[sale_id], 1), (previous.get(sale_id), -1)
            deltas = (
                (version, sign)
                for version, sign in signed_versions
                if version and not version["voided"]
            )
            expected += [
                (batch_id, sale_id, version["region"], version["revenue"], sign)
                for version, sign in deltas
            ]
        write_landing_file(landing, batch_id, batch_messages)
        changelog_df = build_signed_changelog(
            runner.read_feed(spark, str(landing)), ["sale_id", "region", "revenue"]
        )
        with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
            runner.start(
                changelog_df,
                str(tmp_path / "checkpoint"),
                lambda batch_df, epoch_id: actual.extend(
                    (epoch_id, *row) for row in batch_df.collect()
                ),
                settings=CHAINED_AGGREGATION_SETTINGS,
            ).awaitTermination()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("rollup", [MONTHLY_REVENUE_ROLLUP, REP_STATUS_ROLLUP])
def test_running_totals_use_one_shuffle_and_no_python_worker(
    spark, tmp_path, landing, capsys, rollup
):
    write_landing_file(landing, "first", [message(1, "2026-01-01", "S")])
    query = RunningTotalsJob(spark, str(tmp_path / "job"), rollup).start(
        runner.read_feed(spark, str(landing))
    )
    assert all(
        spark.conf.get(key, None) is None for key in CHAINED_AGGREGATION_SETTINGS
    )
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert (plan.count("StateStoreSave"), plan.count("Exchange")) == (2, 1)
    assert not re.search("Python|Pandas|Arrow", plan)
