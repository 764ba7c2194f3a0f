"""Test producing to and consuming from a Kafka topic, as far as possible without a broker."""

import json

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from clickmill.operators.messages import encode_messages
from clickmill.plans.intake import publish
from clickmill.schemas import BRONZE, EXPORT_ROWS
from clickmill.sources import message_log
from clickmill.sources.message_log import (
    FolderLog,
    KafkaTopic,
    open_log,
    split_into_ordered_batches,
)
from clickmill.streaming.landing import land_messages
from clickmill.streaming.sinks import StreamTarget
from tests.support import connector
from tests.support.rows import make_df, collect_sorted_rows
from tests.support.sessions import settings


@pytest.fixture
def records(spark):
    """Return export rows assigned round-robin to four users, with product_id set to the row number."""
    rows = (
        {"row_no": n, "user_id": str(n % 4), "product_id": str(n)} for n in range(25)
    )
    return make_df(spark, rows, EXPORT_ROWS)


def test_open_log_resolves_uri_to_topic_or_folder():
    topic = open_log("kafka://one:9092,two:9092/events?maxOffsetsPerTrigger=5")
    assert topic == KafkaTopic(
        "one:9092,two:9092", "events", {"maxOffsetsPerTrigger": "5"}
    )
    assert topic.reader_options(64).items() >= {
        ("startingOffsets", "earliest"),
        ("minPartitions", "64"),
    }
    assert topic.writer_options()["kafka.acks"] == "all"
    assert open_log("hdfs:///logs/events") == FolderLog("hdfs:///logs/events")
    with pytest.raises(ValueError, match="topic"):
        open_log("kafka://one:9092")


def test_batches_preserve_per_key_order(records):
    batches = [
        batch_df.collect()
        for batch_df in split_into_ordered_batches(
            encode_messages(records), wave_rows=10
        )
    ]
    assert [len(batch) for batch in batches] == [10, 10, 5]
    for user in range(4):
        values = [
            value for batch in batches for key, value in batch if int(key) == user
        ]
        assert [json.loads(value)["product_id"] for value in values] == list(
            range(user, 25, 4)
        )


def test_keyless_messages_are_distributed_across_tasks(spark):
    keyless_df = encode_messages(
        make_df(spark, ({"row_no": n} for n in range(90)), EXPORT_ROWS)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        (batch_df,) = split_into_ordered_batches(keyless_df, wave_rows=100)
        assert (
            max(
                n for _, n in batch_df.groupBy(F.spark_partition_id()).count().collect()
            )
            < 45
        )


def test_topic_round_trip_preserves_per_user_order(
    spark, records, tmp_path, monkeypatch
):
    cloudpickle.register_pickle_by_value(connector)
    spark.dataSource.register(connector.FakeKafkaDataSource)
    monkeypatch.setattr(
        message_log, "KAFKA_FORMAT", connector.FakeKafkaDataSource.name()
    )
    topic = KafkaTopic(str(tmp_path), "events", wave_rows=20)
    target = StreamTarget(str(tmp_path / "bronze"))

    assert publish(records, topic).sent == 25
    query = land_messages(topic.stream(spark), target).start()
    query.processAllAvailable()
    query.stop()

    ingested_rows = collect_sorted_rows(
        target.read(spark, BRONZE), "user_id", "kafka_offset", "product_id"
    )
    assert [(user, product) for user, _, product in ingested_rows] == sorted(
        (n % 4, n) for n in range(25)
    )
