"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from lagwood.operators.groups import HEAVY_ROWS_SETTING, HEAVY_SHARE_SETTING
from lagwood.session import create_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.showConsoleProgress": "false",
        # Tests write many tiny tables, and Hadoop starts a process for every local file.
        "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Use a zone with daylight saving time to verify that results are time zone independent.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_folder(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data():
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder, seed=1)
    return str(folder)


@pytest.fixture
def tiny_blocks(spark):
    """Treat groups over eight rows as skewed, so small datasets exercise the blocked code path."""
    spark.conf.set(HEAVY_ROWS_SETTING, "8")
    spark.conf.set(HEAVY_SHARE_SETTING, "0")
    yield
    spark.conf.unset(HEAVY_ROWS_SETTING)
    spark.conf.unset(HEAVY_SHARE_SETTING)


@pytest.fixture(params=["whole", "blocked"])
def either_path(request):
    """Run a test once with plain windows and once with skewed groups split into blocks."""
    if request.param == "blocked":
        request.getfixturevalue("tiny_blocks")
