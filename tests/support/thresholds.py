"""Threshold overrides that force small test tables through the code paths for large, skewed data."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from clickmill.scaling import joins, pairs
from tests.support.sessions import settings

_FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def tiny_thresholds(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins, and treat keys with four rows as hot and sets of four items as oversized."""
    with pytest.MonkeyPatch.context() as patch, settings(spark, _FORCE_SHUFFLE_CONF):
        patch.setattr(joins, "BROADCAST_BYTES", 0)
        patch.setattr(joins, "ROWS_PER_SALT", 3)
        patch.setattr(pairs, "TILE_ITEMS", 3)
        yield
