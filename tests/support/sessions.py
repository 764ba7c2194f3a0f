"""Local SparkSession helpers for tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from clickmill.session import session_builder

# The tests run thousands of tiny jobs, which do not benefit from the optimising JIT compiler (C2).
_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a local SparkSession in a time zone far from UTC to catch time-zone-dependent results."""
    options = {
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = (
        session_builder("clickmill tests")
        .master("local[6]")
        .config(map=options)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override config values on the shared session, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
