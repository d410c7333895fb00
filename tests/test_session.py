"""Test scratch path resolution, and property inheritance and error handling for concurrent actions."""

from types import SimpleNamespace

import pytest

from rxtally.session import get_checkpoint_root, run_concurrently, make_scratch_path
from tests.helpers import SimulatedCrash


def make_stub_session(master, conf):
    """Return a stub Spark session with no checkpoint directory set."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    first, second = (make_scratch_path(session, "rows") for _ in range(2))
    assert first != second
    assert first.startswith("hdfs:///shared/rows-")


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(make_stub_session("yarn", {}))
    assert get_checkpoint_root(make_stub_session("local[2]", {}))


def test_concurrent_actions_preserve_result_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "sales")
    try:
        assert run_concurrently(
            spark, lambda: context.getLocalProperty("team"), spark.range(3).count
        ) == ["sales", 3]
    finally:
        context.setLocalProperty("team", None)


def test_action_error_is_raised_after_other_actions_finish(spark):
    results = []

    def fail():
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, fail, lambda: results.append(spark.range(3).count()))
    assert results == [3]
