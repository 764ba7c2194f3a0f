"""A keyed message log backed by either a Kafka topic or a Parquet folder."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from clickmill.scaling.scans import (
    MergeableAggregate,
    serial_block,
    with_preceding_aggregates,
)
from clickmill.schemas import MESSAGES, extend
from clickmill.session import snapshot
from clickmill.sources import filesystem, parquet

KAFKA_FORMAT = "kafka"


class PublishReceipt(NamedTuple):
    """The number of messages sent and the last non-null ``event_time`` among them."""

    sent: int
    last_event_time: str | None


def _observe_messages(messages: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the messages and an attached observation that collects publish metrics during the write."""
    observation = Observation()
    last_event_time = F.max(
        F.when(F.col("event_time").isNotNull(), F.struct("row_no", "event_time"))
    )["event_time"]
    return (
        messages.observe(
            observation,
            F.count("*").alias("sent"),
            last_event_time.alias("last_event_time"),
        ),
        observation,
    )


class MessageLog(Protocol):
    """Backend-independent interface for consuming and publishing messages."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages from the earliest offset, using the ``MESSAGES`` schema."""

    def append(self, messages: DataFrame) -> PublishReceipt:
        """Publish ``(row_no, msg_key, msg_value, event_time)`` rows in ``row_no`` order per key.

        Raises if any message is not delivered.
        """


@dataclass(frozen=True)
class FolderLog:
    """A Parquet-backed log for replays and brokerless deployments. Supports one publisher at a time."""

    path: str
    partitions: int = 3
    batch_bytes: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        return parquet.stream_parquet(spark, self.path, MESSAGES, self.batch_bytes)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages, each with the ``row_no`` of its source export row."""
        return parquet.read_or_empty(
            spark, self.path, extend(MESSAGES, row_no=LongType())
        )

    def next_offsets(self, spark: SparkSession) -> list[int]:
        """Return the next offset for each partition.

        The latest offsets are persisted alongside the messages so that the next call can skip older ones.
        """
        if not filesystem.exists(spark, self.path):
            return [0] * self.partitions
        offsets_path = f"{self.path}/_offsets/last"
        positions = self.read(spark).select("msg_partition", "msg_offset")
        for partition, offset in parquet.read_or_empty(
            spark, offsets_path, positions.schema
        ).collect():
            positions = positions.filter(
                (F.col("msg_partition") != partition) | (F.col("msg_offset") >= offset)
            )
        last_offsets_df = positions.groupBy("msg_partition").agg(
            F.max("msg_offset").alias("msg_offset")
        )
        parquet.replace_report(last_offsets_df, offsets_path, F.col("msg_partition"))
        last_offsets = dict(
            parquet.read_parquet(spark, offsets_path, positions.schema).collect()
        )
        return [
            last_offsets.get(partition, -1) + 1 for partition in range(self.partitions)
        ]

    def append(self, messages: DataFrame) -> PublishReceipt:
        partition = F.pmod(F.xxhash64("msg_key"), F.lit(self.partitions)).cast("int")
        numbered = with_preceding_aggregates(
            messages.withColumn("msg_partition", partition),
            keys=["msg_partition"],
            block=serial_block("row_no"),
            order=["row_no"],
            sent_before=MergeableAggregate(F.sum, F.lit(1)),
        ).fillna(0, ["sent_before"])
        base_offset = F.get(
            F.lit(self.next_offsets(messages.sparkSession)), "msg_partition"
        )
        numbered, observation = _observe_messages(numbered)
        numbered.select(
            "msg_key",
            "msg_value",
            "msg_partition",
            (base_offset + F.col("sent_before")).alias("msg_offset"),
            F.current_timestamp().alias("msg_timestamp"),
            "row_no",
        ).write.parquet(self.path, mode="append")
        return PublishReceipt(**observation.get)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed message log. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``options`` are passed to the connector, for example ``kafka.security.protocol`` or
    ``maxOffsetsPerTrigger``. Delivery is at-least-once: a retried task resends its messages, and
    the cleaning stage deduplicates them.
    """

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)
    wave_rows: int = 20_000_000

    def reader_options(self, parallelism: int) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "minPartitions": str(parallelism),
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        options = self.reader_options(spark.sparkContext.defaultParallelism)
        records = spark.readStream.format(KAFKA_FORMAT).options(**options).load()
        return records.select(
            [F.col(name.removeprefix("msg_")).alias(name) for name in MESSAGES.names]
        )

    def append(self, messages: DataFrame) -> PublishReceipt:
        messages, observation = _observe_messages(messages)
        for batch in split_into_ordered_batches(messages, self.wave_rows):
            batch.write.format(KAFKA_FORMAT).options(**self.writer_options()).save(
                mode="append"
            )
        return PublishReceipt(**observation.get)


def open_log(address: str) -> MessageLog:
    """Open ``kafka://HOST:PORT[,HOST:PORT]/TOPIC[?OPTION=VALUE]`` as a topic, anything else as a folder."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderLog(address)
    topic = url.path.strip("/")
    if not (url.netloc and topic):
        raise ValueError(f"{address} must name both the servers and the topic")
    return KafkaTopic(url.netloc, topic, dict(parse_qsl(url.query)))


def split_into_ordered_batches(
    messages: DataFrame, wave_rows: int
) -> Iterator[DataFrame]:
    """Split messages into ``(key, value)`` batches that preserve per-key order if sent sequentially.

    Kafka guarantees ordering only per producer, so a user's messages must be sent by one task at a
    time. Batches of about ``wave_rows`` rows limit how much that task sorts, and resends on retry.
    Messages without a user key need no ordering and are distributed across all tasks.
    """
    staged = snapshot(messages.select("row_no", "msg_key", "msg_value"))
    row_no = F.col("row_no")
    total_rows = staged.count()
    quantiles = [
        n_rows / total_rows for n_rows in range(wave_rows, total_rows, wave_rows)
    ]
    accuracy = max(10_000, 10 * len(quantiles))
    boundaries = (
        staged.agg(F.percentile_approx(row_no, quantiles, accuracy)).first()[0]
        if quantiles
        else []
    )
    partition_key = F.xxhash64(
        "msg_key", F.when(F.coalesce(F.length("msg_key"), F.lit(0)) == 0, row_no)
    )
    for lower, upper in zip(
        [-(2**63), *(boundary + 1 for boundary in boundaries)], [*boundaries, 2**63 - 1]
    ):
        yield (
            staged.filter(row_no.between(lower, upper))
            .repartition(partition_key)
            .sortWithinPartitions("row_no")
            .select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        )
