"""A product dimension table maintained incrementally from event attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampType

from clickmill.functions.validity import has_usable_price
from clickmill.schemas import BRONZE, LOG_POSITION, extend
from clickmill.session import materialize
from clickmill.sources.deltas import MergeOnReadTable

ATTRIBUTES = ("price", "category_id", "category_code", "brand")

# Part of the table's storage layout: a product must always hash to the same bucket.
_NUM_BUCKETS = 16

# Each attribute is versioned by the event that set it, so that an older event cannot overwrite it.
_VERSION_COLUMNS = ("event_ts", *LOG_POSITION)
_STORED_SCHEMA = extend(
    StructType([BRONZE["product_id"]]),
    **{
        name: StructType([BRONZE[field] for field in (*_VERSION_COLUMNS, name)])
        for name in ATTRIBUTES
    },
    first_seen=TimestampType(),
    last_seen=TimestampType(),
    bucket=LongType(),
)


def _latest(sightings: DataFrame) -> DataFrame:
    products = sightings.groupBy("product_id").agg(
        *(F.max(name).alias(name) for name in ATTRIBUTES),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return products.withColumn(
        "bucket", F.pmod(F.xxhash64("product_id"), F.lit(_NUM_BUCKETS))
    )


def _get_product_table(path: str) -> MergeOnReadTable:
    return MergeOnReadTable(path, _STORED_SCHEMA, "bucket", _latest)


def upsert_products(bronze: DataFrame, path: str) -> None:
    """Upsert a batch of bronze rows into the product table, without rereading earlier events.

    The merge uses only min and max aggregates, so it is idempotent and independent of batch order.
    Writes one row per product in the batch.
    """
    valid_df = bronze.filter(has_usable_price()).dropna(
        subset=["product_id", "event_ts"]
    )
    updates = valid_df.select(
        "product_id",
        *(
            F.when(F.col(a).isNotNull(), F.struct(*_VERSION_COLUMNS, a)).alias(a)
            for a in ATTRIBUTES
        ),
        F.col("event_ts").alias("first_seen"),
        F.col("event_ts").alias("last_seen"),
    )
    _get_product_table(path).append(materialize(_latest(updates)))


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Return each product's latest known attributes and its first-seen and last-seen timestamps."""
    return (
        _get_product_table(path)
        .read(spark)
        .select(
            "product_id",
            *(F.col(a)[a].alias(a) for a in ATTRIBUTES),
            "first_seen",
            "last_seen",
        )
    )
