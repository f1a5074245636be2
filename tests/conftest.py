"""Fixtures for a shared local SparkSession and the sample data under TEST_DATA_DIR."""

import os

import pytest

from tremorlake.session import build_session

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session", autouse=True)
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with a half-hour offset exposes calculations that are not done in UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
