"""Tests that sparse joins avoid shuffling unchanged rows, even when the change set is too large to broadcast."""

import pytest
from pyspark.sql.functions import lit

from rxtally.operators.joins import join_null_safe, join_sparse
from rxtally.operators.sizing import measure
from rxtally.plans.consolidation import merge_sources
from rxtally.plans.history import SaleHistory
from rxtally.schema import FEED_SCHEMA
from rxtally.session import BROADCAST_BYTES_THRESHOLD
from tests.helpers import (
    assert_same_rows,
    frame,
    message,
    count_shuffled_rows,
    sale,
    settings,
    stages_of,
    values,
)

BOOKED_SALES = [sale(f"S{index}") for index in range(10_000)]
CORRECTIONS = [
    message(index, "2026-01-01", f"S{index}", region="W") for index in range(200)
]


@pytest.fixture(autouse=True)
def small_broadcasts(spark):
    with settings(
        spark,
        {
            BROADCAST_BYTES_THRESHOLD.key: "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("keys", [5, 1200, 2500])
def test_sparse_join_matches_null_safe_join_for_any_lookup_size(spark, how, keys):
    df = spark.range(6000).selectExpr("nullif(id % 3000, 0) AS k", "id AS x")
    lookup_df = spark.range(keys).selectExpr("int(nullif(id, 0)) AS k", "-id AS y")
    assert_same_rows(
        join_sparse(df, measure(lookup_df), ["k"], how),
        join_null_safe(df, lookup_df, ["k"], how),
    )


def test_history_read_shuffles_only_updated_sales(spark, warehouse):
    history = SaleHistory(warehouse, frame(spark, BOOKED_SALES))
    history.update(frame(spark, CORRECTIONS, FEED_SCHEMA))
    with stages_of(spark) as stages:
        versions = values(history.read(), "region", "ended_by")
    assert_same_rows(
        versions, [("N", None)] * 9800 + [("N", "correction"), ("W", None)] * 200
    )
    assert count_shuffled_rows(spark, stages) < len(BOOKED_SALES) / 4


def test_merge_sources_shuffles_only_replaced_sales(spark):
    delivered_df = frame(spark, [sale("S500", region="E")]).withColumn(
        "line_id", lit(1)
    )
    with stages_of(spark) as stages:
        merged_df = merge_sources(
            frame(spark, [*BOOKED_SALES, sale(None)]),
            delivered_df,
            frame(spark, CORRECTIONS, FEED_SCHEMA),
        )
        actual = values(merged_df, "region", "source")
    assert_same_rows(
        actual, [("N", "booked")] * 9800 + [("W", "feed")] * 200 + [("E", "delivery")]
    )
    assert count_shuffled_rows(spark, stages) < len(BOOKED_SALES) / 4
