"""Spark session defaults and shared storage for intermediate results."""

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# These settings do not affect results. They optimize skewed joins even at the cost of an extra
# shuffle, cache generated code for loops and streams, list a few months of date partitions without
# launching a job, clean up unreferenced checkpoints, and disable the UI and debugging features that
# unattended jobs do not need.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "clickmill") -> SparkSession.Builder:
    """Return a session builder with the recommended settings; the caller sets the master."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


@functools.cache
def _create_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="clickmill-")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _create_temp_folder()


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for one run's tables."""
    return f"{get_shared_folder(spark)}/clickmill/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return frame.checkpoint()


def snapshot(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared folder as Parquet and read it back.

    Prefer this to :func:`materialize` for large results and iterative state. Parquet is smaller than
    a checkpoint and supports column pruning. A checkpoint also inherits its plan's size estimate,
    which for a join is the product of both sides. With iterative self-joins, the estimate soon has
    millions of digits and planning takes hours. A Parquet table's estimate is just its file size.
    """
    path = new_work_path(frame.sparkSession, "snapshot")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
