from __future__ import annotations

from collections.abc import Iterator

import pytest

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
LEAF_PARALLELISM_SETTING = "spark.sql.leafNodeDefaultParallelism"


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark) -> Iterator[None]:
    """Use two partitions, enough to distribute rows without starting many Python workers."""
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
    spark.conf.set(SHUFFLE_PARTITIONS_SETTING, 2)
    spark.conf.set(LEAF_PARALLELISM_SETTING, 2)
    yield
    spark.conf.set(SHUFFLE_PARTITIONS_SETTING, original_partitions)
    spark.conf.unset(LEAF_PARALLELISM_SETTING)
