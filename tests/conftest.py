"""Shared fixtures: one local Spark session and the stored test tables.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from crossrate.session import build_session

PROJECT_TABLES = ("crawl_pages", "film_catalog", "film_reviews", "country_names", "map_regions")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="crossrate-tests-")
    session = build_session(
        master="local[*]", app_name="crossrate-tests", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": scratch, "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def any_dir(request) -> str:
    return os.path.join(data_root(), request.param)


@pytest.fixture
def tmp_out(tmp_path) -> str:
    return str(tmp_path)
