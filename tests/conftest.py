"""Shared fixtures: one local session per test run and the sample table folders."""

from __future__ import annotations

import functools
import os
import tempfile

import pytest

from civicflow.plans import inputs
from civicflow.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="civicflow-tests-")
    session = build_session("local[4]", "civicflow-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": checkpoints})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def stored_views(spark):
    """The folders of the staged weather and the mart of a data folder, by the names that SQL knows them by."""
    @functools.cache
    def store(data_dir: str) -> dict[str, str]:
        root = tempfile.mkdtemp(prefix="stored-views-")
        for name, job in (("stg_weather_daily", inputs.weather), ("mart", inputs.mart)):
            job(spark, data_dir).write.parquet(f"{root}/{name}")
        return {name: f"{root}/{name}" for name in ("stg_weather_daily", "mart")}
    return store


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
