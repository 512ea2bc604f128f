"""Shared pytest fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from loanloom.session import build_session
from loanloom.sources.registry import ModelRegistry
from tests.building import make_toy_run


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "loanloom-tests",
        {
            "spark.master": "local[4, 2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def toy_registry(spark, tmp_path_factory) -> ModelRegistry:
    registry = ModelRegistry(spark, str(tmp_path_factory.mktemp("models")))
    registry.save(make_toy_run(run_id="toy"))
    return registry


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(set_conf) -> None:
    """Spread even small inputs over many shuffle partitions to simulate a large table."""
    set_conf("spark.sql.shuffle.partitions", 8)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
