"""Shared fixtures.

Tests that use ``data`` run twice: on small synthetic tables of edge cases, and on the sample tables in
``TEST_DATA_DIR``. Set ``TEST_DATA_SIZE`` to override the default sample scale factor, ``sf0.01``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from crowdtab.session import build_session
from tests.support.dataset import Dataset
from tests.support.odd_tables import EdgeCaseTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "crowdtab-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.log.level": "FATAL",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the session time zone, so use one with an unusual offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    return Dataset.write(tmp_path_factory.mktemp("odd"), **EdgeCaseTables().rows)


def _load_sample_dataset(scale_factor: str) -> Dataset:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Dataset(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample() -> Dataset:
    return _load_sample_dataset(os.environ.get("TEST_DATA_SIZE", "sf0.01"))


@pytest.fixture(scope="session")
def large_sample() -> Dataset:
    """Return a sample dataset large enough to evaluate model quality."""
    return _load_sample_dataset("sf0.1")


@pytest.fixture(scope="session", params=["odd", "sample"])
def data(request: pytest.FixtureRequest) -> Dataset:
    return request.getfixturevalue(request.param)
