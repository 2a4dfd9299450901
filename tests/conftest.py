"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from strata.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "strata-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
