"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 (and the ``odd`` copy with nulls,
repeated rows and repeated keys) comes from the TEST_DATA_DIR variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from adtrail.session import build_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="adtrail-test-")
    session = build_session(
        "local[4]", app_name="adtrail-tests", shuffle_partitions=8,
        extra_conf={
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "4g",
        })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()
