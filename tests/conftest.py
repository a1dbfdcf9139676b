"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_shop
from tillworks.session import build_session
from tillworks.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a Spark session with a large UTC offset so that time-zone-dependent results fail the tests."""
    spark_conf = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # On small inputs, rendering the full query plan takes longer than executing it.
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    with ExitStack() as stack:

        def set_conf(key: str, value: object) -> None:
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, str(value))

        yield set_conf


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return shop data directories: three scale factors in ``TEST_DATA_DIR``, plus edge-case, skewed and empty data."""
    sf_dirs = {
        sf: str(Path(os.environ["TEST_DATA_DIR"]) / sf)
        for sf in ("sf0.001", "sf0.01", "sf0.1")
    }
    return {
        **sf_dirs,
        "odd": odd_shop.write(
            tmp_path_factory.mktemp("odd"), odd_shop.generate_edge_case_tables(seed=1)
        ),
        "skewed": odd_shop.write(
            tmp_path_factory.mktemp("skewed"), odd_shop.generate_skewed_tables(seed=3)
        ),
        "empty": odd_shop.write(tmp_path_factory.mktemp("empty"), {}),
    }
