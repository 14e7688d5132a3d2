from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from equitide.market import Market
from equitide.operators.ordered import MAX_GROUP_ROWS_SETTING
from equitide.session import build_session
from equitide.sources.store import Store
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.stage.maxConsecutiveAttempts": "30",
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark, data_root) -> Market:
    return Market(spark, str(data_root / "sf0.01"))


@pytest.fixture
def market_of(spark, tmp_path_factory) -> Callable[..., Market]:
    """Return a factory that builds a Market from rows per table. Omitted tables are empty."""

    def build_market(**tables: list[dict]) -> Market:
        return Market(spark, write_tables(tmp_path_factory.mktemp("data"), tables))

    return build_market


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(settings: dict) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def tiny_tasks(configure) -> None:
    """Treat groups over five rows as skewed, and disable AQE coalescing so they stay split."""
    configure(
        {
            MAX_GROUP_ROWS_SETTING: 5,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
