"""Shuffle many small integer records as a few compressed rows.

One Spark row per word would make the shuffle many times larger than the corpus. Instead, each group
packs all its records for a destination group into a single message row, and Spark shuffles those.
Senders pre-aggregate their records to one per key to avoid hot keys.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from clickmill.llm.common.arrays import mix64, find_runs
from clickmill.llm.common.batches import repartition_and_group

MESSAGE_SCHEMA = "address long, records binary"

FAN_OUT = 512


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress equal-length integer columns one byte plane at a time, skipping constant planes."""
    records = np.ascontiguousarray(columns, np.int64)
    constant_bits = np.bitwise_and.reduce(records, axis=1)
    varying_bits = np.bitwise_or.reduce(records, axis=1) & ~constant_bits
    header = np.concatenate([records.shape, constant_bits, varying_bits])
    planes = _byte_planes(records)[varying_bits.view(np.uint8).reshape(-1, 8) != 0]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        header.nbytes + planes.nbytes
    )
    parts = [compressor.compress(header.tobytes())]
    for plane in planes:
        parts += [
            compressor.compress(plane.tobytes()),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, compressor.flush()])


def unpack(packed: pa.Scalar) -> np.ndarray:
    """Decompress the output of :func:`pack` into a matrix with one row per original column."""
    data = zstandard.decompress(packed.as_py())
    n_columns, n_records = np.frombuffer(data, np.int64, 2)
    constant_bits, varying_bits = np.frombuffer(
        data, np.int64, 2 * n_columns, 16
    ).reshape(2, n_columns)
    records = np.repeat(constant_bits[:, None], n_records, axis=1)
    mask = varying_bits.view(np.uint8).reshape(-1, 8) != 0
    _byte_planes(records)[mask] = np.frombuffer(data, np.uint8)[
        16 + 16 * n_columns :
    ].reshape(mask.sum(), n_records)
    return records


def _byte_planes(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(*records.shape, 8).transpose(0, 2, 1)


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def _build_messages(records: np.ndarray, span: int, sender: int) -> pa.Table:
    """Build one message per bucket of ``span`` addresses, routed within the bucket by a hash of ``sender``."""
    buckets = records[0] // span
    order = _stable_argsort(buckets)
    starts, sizes = find_runs(buckets[order])
    payloads = [
        pack(records.take(order[start : start + size], axis=1))
        for start, size in zip(starts, sizes)
    ]
    addresses = buckets[order[starts]] * span + mix64(np.array([sender])) % span
    return pa.table({"address": addresses, "records": pa.array(payloads, pa.binary())})


def _make_relay(span: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def repack(key: tuple, messages: pa.Table) -> pa.Table:
        return _build_messages(
            np.hstack([unpack(payload) for payload in messages["records"]]),
            span,
            key[0].as_py(),
        )

    return repack


@dataclass(frozen=True)
class MessageRouter:
    """Routes messages to groups with addresses in ``range(count)``.

    Each sender emits at most ``FAN_OUT`` messages. With more receivers than that, additional shuffles
    merge and split the messages, so each holds many records regardless of corpus size.
    """

    count: int

    def _spans(self) -> list[int]:
        spans = [1]
        while self.count > spans[0] * FAN_OUT:
            spans.insert(0, spans[0] * FAN_OUT)
        return spans

    def send(
        self, sender: int, addresses: np.ndarray, *columns: np.ndarray
    ) -> pa.Table:
        """Build the ``MESSAGE_SCHEMA`` rows that route each record to its address. Runs inside a task."""
        records = np.stack(
            [addresses, np.full(len(addresses), sender), *columns], dtype=np.int64
        )
        return _build_messages(records, self._spans()[0], sender)

    def relayed(self, messages: DataFrame) -> DataFrame:
        """Shuffle and repack the output of :meth:`send` until each message has a single receiver."""
        for span in self._spans()[1:]:
            messages = self.holding(messages).applyInArrow(
                _make_relay(span), MESSAGE_SCHEMA
            )
        return messages

    def holding(self, rows: DataFrame) -> GroupedData:
        """Group rows by receiver ``address``."""
        # Re-alias the columns so a DataFrame can be cogrouped with messages derived from it.
        return repartition_and_group(rows.toDF(*rows.columns), "address", self.count)

    def gather(self, messages: DataFrame) -> GroupedData:
        """Group the output of :meth:`send` by final receiver."""
        return self.holding(self.relayed(messages))


def receive(messages: pa.Table, n_columns: int) -> np.ndarray:
    """Unpack each record's sender and ``n_columns`` values, sorted by sender and then by send order."""
    parts = sorted(
        (unpack(payload)[1:] for payload in messages["records"]),
        key=lambda part: part[0, 0],
    )
    records = np.hstack([np.empty((n_columns + 1, 0), np.int64), *parts])
    is_sorted = (records[0, 1:] >= records[0, :-1]).all()
    return records if is_sorted else records.take(_stable_argsort(records[0]), axis=1)


def align_responses(
    messages: pa.Table, request_addresses: np.ndarray, n_columns: int
) -> np.ndarray:
    """Reorder responses to match ``request_addresses``. Expects one response per request."""
    positions = np.empty(len(request_addresses), np.int64)
    positions[_stable_argsort(request_addresses)] = np.arange(len(request_addresses))
    return receive(messages, n_columns)[1:].take(positions, axis=1)


def build_group_row(key: tuple, **values: bytes | float) -> pa.Table:
    """Build a single-row table with a group's packed records and totals."""
    return pa.table(
        {
            "address": [key[0].as_py()],
            **{name: [value] for name, value in values.items()},
        }
    )


def map_rows(
    table: DataFrame, func: Callable[..., pa.Table], schema: str = MESSAGE_SCHEMA
) -> DataFrame:
    """Call ``func`` with each row's address followed by its packed columns."""

    def apply_per_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address, *packed in zip(*batch.columns):
                yield from func(address.as_py(), *packed).to_batches()

    return table.mapInArrow(apply_per_row, schema)
