"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample datasets."""

import os
from pathlib import Path

import pytest

from hourtide.session import build_session
from hourtide.sources.store import JobOutput
from tests import awkward_data


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose any step that does not treat timestamps as wall-clock times.
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data set sf0.001",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_data.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(spark, tmp_path):
    return JobOutput(spark, str(tmp_path / "output"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_option(name, value):
        original_settings.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcasts(configure):
    """Disable size-based broadcast joins to simulate a very large input."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
