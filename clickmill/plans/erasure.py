"""Deletion of user data from the data lake for right-to-be-forgotten requests."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmill.operators.profiling import daily_volume
from clickmill.plans import layers
from clickmill.plans.compaction import list_leftover_folders
from clickmill.plans.lake import DataLake
from clickmill.scaling.joins import lookup_join
from clickmill.schemas import BRONZE, SILVER
from clickmill.session import materialize, snapshot
from clickmill.sources import filesystem, parquet


class ErasureFailed(RuntimeError):
    """Raised when a requested user's data remains, or would remain, in the lake."""


def erase_users(lake: DataLake, requests: DataFrame) -> DataFrame:
    """Delete all bronze and silver rows for the users in ``requests``, and rebuild both gold tables.

    Only affected date partitions are rewritten, so the job is idempotent. Returns the deleted row count
    (``n_events``) by ``layer`` and ``event_date``. The message log, dead letters and streaming tables are
    not part of the lake, and need their own retention policy.

    Compaction backups are never modified. If one contains a requested user, the job still deletes the
    rows from the tables, and then fails with the list of directories that must be removed.
    """
    spark = requests.sparkSession
    if lake.bronze.has_commit_log(spark):
        raise ErasureFailed(
            f"Compact {lake.bronze.table} first: its commit log would still list the old files"
        )
    users = snapshot(requests.select(F.col("user_id").cast("long")).dropna().distinct())
    bronze_counts = _erase_from_table(users, lake.bronze.table, BRONZE).withColumn(
        "layer", F.lit("bronze")
    )
    silver_counts = _erase_from_table(users, lake.silver, SILVER).withColumn(
        "layer", F.lit("silver")
    )
    silver = parquet.read_parquet(spark, lake.silver, SILVER)
    layers.publish_gold(silver, lake)
    leftover_paths = [
        *list_leftover_folders(spark, lake.bronze.table),
        *list_leftover_folders(spark, lake.silver),
    ]
    if affected := [path for path in leftover_paths if _contains_any_user(users, path)]:
        raise ErasureFailed(
            f"The tables are erased, but remove these old copies of them too: {', '.join(affected)}"
        )
    return bronze_counts.union(silver_counts)


def _contains_any_user(users: DataFrame, path: str) -> bool:
    spark = users.sparkSession
    if not filesystem.find_data_file(spark, path):
        return False
    # Use a glob to bypass the backup's commit log, which still lists the files at their original paths.
    stored_users = spark.read.schema(users.schema).parquet(f"{path}/event_date=*")
    return not stored_users.distinct().join(users, "user_id", "semi").isEmpty()


def _erase_from_table(
    users: DataFrame, path: str, declared_schema: StructType
) -> DataFrame:
    spark = users.sparkSession
    schema = parquet.read_stored_schema(spark, path, declared_schema)

    def join_users(how: str, dates: set[date | None] | None = None) -> DataFrame:
        df = parquet.read_parquet(spark, path, schema)
        if dates:
            df = df.filter(parquet.partition_filter("event_date", dates))
        return lookup_join(df, users, ["user_id"], how)

    erased_counts = materialize(daily_volume(join_users("semi")))
    if dates := parquet.collect_partition_values(erased_counts):
        remaining = join_users("anti", dates)
        parquet.replace_partitions(
            remaining, path, emptied=dates - parquet.collect_partition_values(remaining)
        )
        if not join_users("semi").isEmpty():
            raise ErasureFailed(f"{path} still holds rows of requested users")
    return erased_counts
