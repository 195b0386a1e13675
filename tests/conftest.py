"""Shared fixtures: one local Spark session for the whole test run."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def _build_session(*args):
    from tidewater.session import build_session
    return build_session(*args)


@pytest.fixture(scope="session")
def spark():
    session = _build_session("local[4]", "tidewater-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    # Use the shared folder the session names; tests set their own only when it is unset.
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None) \
            and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-tests-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh scratch folder for one test."""
    return tempfile.mkdtemp(prefix="tidewater-test-")


def lines_df(spark, rows, file_name="abcwq2014.csv", folder="incoming/t000"):
    """A sensor_lines-shaped DataFrame from (line_no, line) pairs of one file."""
    path = f"{folder}/{file_name}"
    return spark.createDataFrame([(path, file_name, n, text) for n, text in rows],
                                 "file_path string, file_name string, line_no int, line string")
