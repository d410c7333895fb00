"""Fixtures shared by all tests."""

import os
import uuid

import pytest

from rxtally.session import (
    BROADCAST_BYTES_THRESHOLD,
    GROUP_ROWS_THRESHOLD,
    build_session,
)
from rxtally.sources.warehouse import Warehouse
from tests import odd_dataset
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def dataset(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the dataset {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return dataset("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return dataset("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_dataset.write(tmp_path_factory.mktemp("odd"), odd_dataset.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_dataset.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def at_scale(spark):
    """Force the large-data code paths on small inputs: no broadcasts, many blocks and merged quantile ranges."""
    overrides = {
        BROADCAST_BYTES_THRESHOLD.key: "-1",
        GROUP_ROWS_THRESHOLD.key: "12",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield
