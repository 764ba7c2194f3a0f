"""Event schemas for each stage of the pipeline."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def extend(base: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``base`` with additional nullable columns."""
    return StructType(
        [*base.fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


def _build_schema(**columns: DataType) -> StructType:
    return extend(StructType(), **columns)


# Event types in funnel order.
EVENT_TYPES = ("view", "cart", "purchase")

# Deduplication key for events. Price is not part of the key.
EVENT_KEY = ("user_id", "user_session", "product_id", "event_time", "event_type")

# Session tokens are not unique across accounts, so the session key includes the user ID.
SESSION_KEY = ("user_id", "user_session")

# Position of an ingested row in the message log.
LOG_POSITION = ("kafka_partition", "kafka_offset")

CATEGORY_LEVELS = ("category_l1", "category_l2", "category_l3")

ID_FIELDS = ("product_id", "category_id", "user_id")

EVENT = _build_schema(
    event_time=StringType(),
    event_type=StringType(),
    product_id=LongType(),
    category_id=LongType(),
    category_code=StringType(),
    brand=StringType(),
    price=DoubleType(),
    user_id=LongType(),
    user_session=StringType(),
)

EVENT_FIELDS = tuple(EVENT.names)

EXPORT_LINES = _build_schema(
    file_id=LongType(), line_no=LongType(), line_text=StringType()
)

EXPORT_ROWS = _build_schema(
    row_no=LongType(), **dict.fromkeys(EVENT_FIELDS, StringType())
)

PAYLOAD = extend(EVENT, ingested_at=StringType())

MESSAGES = _build_schema(
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    msg_timestamp=TimestampType(),
)

BRONZE = extend(
    PAYLOAD,
    kafka_partition=IntegerType(),
    kafka_offset=LongType(),
    event_ts=TimestampType(),
    event_date=DateType(),
)

SILVER = extend(
    EVENT,
    event_ts=TimestampType(),
    event_date=DateType(),
    **dict.fromkeys(CATEGORY_LEVELS, StringType()),
)

DAILY_VOLUME = _build_schema(event_date=DateType(), n_events=LongType())

DAILY_METRICS = _build_schema(
    event_date=DateType(),
    unique_users=LongType(),
    views=LongType(),
    carts=LongType(),
    purchases=LongType(),
    revenue=DoubleType(),
    avg_order_value=DoubleType(),
    view_to_cart_rate=DoubleType(),
    cart_to_purchase_rate=DoubleType(),
)

CATEGORY_FUNNEL = _build_schema(
    category_l1=StringType(),
    views=LongType(),
    carts=LongType(),
    purchases=LongType(),
    revenue=DoubleType(),
    view_to_cart_rate=DoubleType(),
    cart_to_purchase_rate=DoubleType(),
)
