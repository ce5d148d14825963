"""Shared fixtures: one local Spark session and the data folders."""

from __future__ import annotations

import os

import pytest

from bracketeer.session import build_session
from compare import data_root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A local test session has no shared folder of its own: give it one.
    s = build_session(master="local[4]", app_name="bracketeer-tests", shuffle_partitions=8,
                      extra={"spark.driver.memory": "4g",
                             "spark.checkpoint.dir": str(tmp_path_factory.mktemp("store"))})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
