"""Intermediate tables in the cluster's shared storage."""

import threading
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clickmill.session import new_work_path

# Rows can be several megabytes, so the writer must check the row group size after every row.
WIDE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _ShuffleCleanup:
    """Enables shuffle file cleanup while any thread in a session needs it, then restores the setting."""

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self._earlier_values = defaultdict(list)

    @contextmanager
    def enabled(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            self._earlier_values[id(spark)].append(spark.conf.get(_SHUFFLE_CLEANUP))
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            yield
        finally:
            with self._lock:
                spark.conf.set(_SHUFFLE_CLEANUP, self._earlier_values[id(spark)].pop())


_shuffle_cleanup = _ShuffleCleanup()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table that survives executor loss.

    The upstream shuffle files are no longer needed, so Spark deletes them immediately.
    """
    spark = df.sparkSession
    path = new_work_path(spark, label)
    with _shuffle_cleanup.enabled(spark):
        df.write.options(**WIDE_ROW_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
