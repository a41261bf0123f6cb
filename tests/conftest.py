"""Shared fixtures for the Spark session and the exported table directories."""

import os
from pathlib import Path

import pytest

from tests.odd_exports import write_edge_case_exports
from tripyard.operators.joins import BROADCAST_LIMIT_SETTING
from tripyard.runtime import build_session
from tripyard.sinks.dataset import Dataset
from tripyard.sources.landing import Landing


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to catch expressions that shift wall-clock times.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.ui.retainedExecutions": "20",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_exports(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["supplied", "odd"])
def exports_dir(request, data_dir, odd_dir) -> str:
    return odd_dir if request.param == "odd" else str(data_dir / "sf0.001")


@pytest.fixture
def dataset(spark, tmp_path) -> Dataset:
    return Dataset(spark, str(tmp_path / "dataset"))


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins to simulate joining two large tables."""
    settings = (BROADCAST_LIMIT_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for setting in settings:
        spark.conf.set(setting, "-1")
    yield
    for setting in settings:
        spark.conf.unset(setting)
