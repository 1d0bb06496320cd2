"""Shared fixtures: one local Spark session and table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from lending_tables import data_dir

from riskspark.session import ensure_checkpoint_dir, local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app_name="riskspark-tests")
    s.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="riskspark-ckpt-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
