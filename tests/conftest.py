"""Shared fixtures: a local Spark session and the table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from adpulse.session import build_session


def data_root(name: str) -> str:
    """Folder of one test-table set (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "adpulse-tests", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adpulse-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd_root():
    return data_root("odd")
