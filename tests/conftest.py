from __future__ import annotations

import os
from pathlib import Path

import pytest

from hourmesh.session import build_session
from hourmesh.storage.warehouse import ZONE_BYTES_KEY, Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone is neither UTC nor local, as results must not depend on it.

    Failed tasks are retried, as on a cluster.
    """
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_DATA_SETS", "sf0.01").split(",")
)
def data_dir(request) -> str:
    """Return the folder of input tables for each dataset in the comma-separated TEST_DATA_SETS."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles exercise partition boundaries."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that joins shuffle, as they would on large tables."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(conf_key, "-1")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def small_zones(spark):
    """Lower the zone size threshold to a few kilobytes so that small tables split like large ones."""
    spark.conf.set(ZONE_BYTES_KEY, "8000")
    yield
    spark.conf.unset(ZONE_BYTES_KEY)
