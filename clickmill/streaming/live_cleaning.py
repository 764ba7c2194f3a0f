"""Streaming jobs that clean bronze rows and detect price outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickmill.functions.validity import has_usable_price
from clickmill.plans.incremental import append_new_events
from clickmill.scaling.joins import fits_broadcast, salted_join
from clickmill.scaling.quantiles import exact_percentiles
from clickmill.schemas import LOG_POSITION
from clickmill.session import materialize
from clickmill.streaming.rewrites import rewrite_guarded_sink
from clickmill.streaming.sinks import StreamTarget, batch_sink

PRICE_ALERTS_SCHEMA = (
    "kafka_partition int, kafka_offset bigint, product_id bigint, "
    "price double, usual_price double, direction string"
)


def keep_silver(bronze: DataFrame, target: StreamTarget) -> DataStreamWriter:
    """Append valid events to the silver table, dropping duplicates no matter how late they arrive.

    Spark's streaming ``dropDuplicates`` would keep every key in state indefinitely and send all
    duplicates of an event to one task. Instead, each batch is cleaned independently and deduplicated
    against the affected date partitions, which also makes replays idempotent.
    """
    return batch_sink(
        bronze, target, lambda batch_df, _: append_new_events(batch_df, target.table)
    )


def flag_unusual_prices(
    bronze: DataFrame, history_df: DataFrame, target: StreamTarget, factor: float = 2.0
) -> DataStreamWriter:
    """Append an alert for each price above ``baseline * factor`` or below ``baseline / factor``.

    The baseline is the product's lower median price in ``history_df``, computed once at startup.
    If the baselines are too large to broadcast, each batch salts its hot product keys for the join.
    """
    baseline_df = materialize(
        exact_percentiles(history_df, ["product_id"], "price", {"usual_price": 50})
    )
    can_broadcast = fits_broadcast(baseline_df)
    price = F.col("price")
    baseline_price = F.col("usual_price")
    direction = F.when(price > baseline_price * factor, "high").when(
        price < baseline_price / factor, "low"
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        joined_df = (
            batch_df.join(F.broadcast(baseline_df), "product_id")
            if can_broadcast
            else salted_join(batch_df, baseline_df, ["product_id"])
        )
        alerts_df = joined_df.withColumn("direction", direction).filter(
            F.col("direction").isNotNull()
        )
        alerts_df.hint("rebalance").write.parquet(
            f"{target.table}/batch_id={batch_id}", mode="overwrite"
        )

    priced_df = bronze.filter(has_usable_price() & F.col("product_id").isNotNull())
    return rewrite_guarded_sink(
        priced_df.select(*LOG_POSITION, "product_id", "price"), target, write_alerts
    )
