"""Shared fixtures: one local Spark session and the test data folder.

The folder holding the scale-factor subfolders (sf0.001, sf0.01, sf0.1) comes
from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

import pytest

from rebuy.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("rebuy-tests", master="local[8]", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path
