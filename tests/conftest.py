import os
import time

import pytest

# Timestamps come back to Python as naive local times; pin them to UTC.
os.environ["TZ"] = "UTC"
time.tzset()

from eventide.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]", app_name="eventide-tests",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.default.parallelism": "8",
              "spark.driver.memory": "4g",
              "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")
