"""A star schema of the cleaned events: one fact table with date, user and product dimensions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmill.functions.times import week_start
from clickmill.scaling.joins import join_null_safe, lookup_join
from clickmill.scaling.scans import with_row_number
from clickmill.session import snapshot
from clickmill.sources import parquet
from clickmill.sources.deltas import MergeOnReadTable
from clickmill.sources.upsert import insert_missing

PRODUCT_COLUMNS = ("product_id", "category_id", "category_code", "brand")

_TABLE_SCHEMAS = {
    "dates": "date_key int, event_date date, week_start date",
    "products": "product_key long, product_id long, category_id long, category_code string, brand string",
    "users": "user_key long, user_id long, user_first_date date, user_last_date date, bucket long",
    "facts": (
        "event_time string, event_type string, price double, user_session string, "
        "product_key long, user_key long, date_key int"
    ),
}
_USER_BUCKETS = 16


class ReferentialIntegrityError(RuntimeError):
    """A fact's foreign key matches zero or multiple rows in a dimension."""


def _date_key(date_col: Column) -> Column:
    """Encode a date as a yyyyMMdd integer, or 0 if it is null."""
    return F.coalesce(
        F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.day(date_col), F.lit(0)
    ).alias("date_key")


def _aggregate_user_lifetimes(users: DataFrame) -> DataFrame:
    date_bounds = F.min("user_first_date").alias("user_first_date"), F.max(
        "user_last_date"
    ).alias("user_last_date")
    return users.groupBy("user_key", "user_id", "bucket").agg(*date_bounds)


@dataclass(frozen=True)
class Warehouse:
    """The fact and dimension tables under ``root``. Surrogate keys are consecutive from 1 and never change."""

    spark: SparkSession
    root: str

    def _read(self, table: str) -> DataFrame:
        return parquet.read_or_empty(
            self.spark,
            f"{self.root}/{table}",
            StructType.fromDDL(_TABLE_SCHEMAS[table]),
        )

    @property
    def _users(self) -> MergeOnReadTable:
        return MergeOnReadTable(
            f"{self.root}/users",
            StructType.fromDDL(_TABLE_SCHEMAS["users"]),
            "bucket",
            _aggregate_user_lifetimes,
        )

    def dimensions(self) -> dict[str, DataFrame]:
        """Return the dimension tables by key column name, each with one row per key."""
        users = self._users.read(self.spark).drop("bucket")
        return {
            "date_key": self._read("dates"),
            "product_key": self._read("products"),
            "user_key": users,
        }

    def load(self, events: DataFrame) -> None:
        """Append a batch's new dimension and fact rows. The load is idempotent, even after a failure."""
        event_date = F.col("event_date")
        new_dates = events.select(
            _date_key(event_date),
            event_date,
            week_start(event_date).alias("week_start"),
        ).subtract(self._read("dates"))
        new_dates.write.parquet(f"{self.root}/dates", mode="append")

        new_products = _build_new_dimension_rows(
            events, self._read("products"), PRODUCT_COLUMNS, "product_key"
        )
        new_products.write.parquet(f"{self.root}/products", mode="append")

        existing_users = self._users.read(self.spark).select("user_id", "user_key")
        batch_users = events.groupBy("user_id").agg(
            F.min(event_date).alias("user_first_date"),
            F.max(event_date).alias("user_last_date"),
        )
        users = join_null_safe(
            batch_users,
            existing_users.union(
                _build_new_dimension_rows(
                    events, existing_users, ["user_id"], "user_key"
                )
            ),
            ["user_id"],
        )
        users = snapshot(users.withColumn("bucket", F.col("user_key") % _USER_BUCKETS))
        self._users.append(users)

        facts = lookup_join(events, self._read("products"), PRODUCT_COLUMNS)
        facts = lookup_join(
            facts, users.select("user_id", "user_key"), ["user_id"]
        ).select("*", _date_key(event_date))
        insert_missing(
            snapshot(facts.select(*self._read("facts").columns)),
            f"{self.root}/facts",
            by="date_key",
        )

    def check(self) -> None:
        """Raise :class:`ReferentialIntegrityError` unless every fact matches exactly one row in each dimension."""
        for key, dimension in self.dimensions().items():
            unique_keys = dimension.groupBy(key).count().filter(F.col("count") == 1)
            if (
                not self._read("facts")
                .select(key)
                .distinct()
                .join(unique_keys, key, "anti")
                .isEmpty()
            ):
                raise ReferentialIntegrityError(
                    f"Some facts have a {key} without exactly one member"
                )

    def events(self) -> DataFrame:
        """Return the fact table joined to all three dimensions."""
        facts = self._read("facts")
        for key, dimension in self.dimensions().items():
            facts = lookup_join(facts, dimension, [key])
        return facts


def _build_new_dimension_rows(
    events: DataFrame,
    dimension: DataFrame,
    natural_key: Sequence[str],
    surrogate_key: str,
) -> DataFrame:
    """Build the rows missing from ``dimension`` for ``events``, with surrogate keys after the current maximum."""
    max_key = dimension.agg(F.max(surrogate_key)).first()[0] or 0
    new_rows = join_null_safe(
        events.select(*natural_key).distinct(),
        dimension.select(*natural_key),
        natural_key,
        "anti",
    )
    return with_row_number(new_rows, surrogate_key, natural_key).withColumn(
        surrogate_key, F.col(surrogate_key) + max_key
    )
