"""A fake Spark Kafka connector that uses the same columns and options but needs no broker.

``kafka.bootstrap.servers`` points to a directory, where each topic is a file holding one partition.
"""

import pickle
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)


class _FileBackedTopic:
    def __init__(self, options, topic_option):
        self.file = Path(options["kafka.bootstrap.servers"], options[topic_option])

    def records(self):
        return pickle.loads(self.file.read_bytes()) if self.file.exists() else []


@dataclass
class _ProducerCommitMessage(WriterCommitMessage):
    records: list


class _Producer(_FileBackedTopic, DataSourceWriter):
    def write(self, rows):
        return _ProducerCommitMessage([(row["key"], row["value"]) for row in rows])

    def commit(self, messages):
        new_records = [record for message in messages for record in message.records]
        self.file.write_bytes(pickle.dumps(self.records() + new_records))


class _Consumer(_FileBackedTopic, SimpleDataSourceStreamReader):
    def initialOffset(self):
        return {"offset": 0}

    def read(self, start):
        now = datetime.now(UTC)
        rows = [
            (*record, self.file.name, 0, offset, now, 0)
            for offset, record in enumerate(self.records())
        ]
        return iter(rows[start["offset"] :]), {"offset": len(rows)}


class FakeKafkaDataSource(DataSource):
    def schema(self):
        return (
            "key binary, value binary, topic string, partition int, offset long, "
            "timestamp timestamp, timestampType int"
        )

    def writer(self, schema, overwrite):
        return _Producer(self.options, "topic")

    def simpleStreamReader(self, schema):
        return _Consumer(self.options, "subscribe")
