"""Test ingestion of CSV exports and messages. All invalid values and corrupted payloads are synthetic."""

import csv
import gzip
import io
import math
import random

import pytest

from clickmill.functions.csv_text import split_fields
from clickmill.operators import exports, messages, sampling
from clickmill.plans import delivery, intake
from clickmill.scaling import scans
from clickmill.schemas import EVENT_FIELDS, EXPORT_ROWS, MESSAGES
from clickmill.sources.csv_files import (
    read_csv,
    read_export_lines,
    replace_csv,
    scan_exports,
)
from clickmill.sources.message_log import FolderLog
from tests.support import rows
from tests.support.rows import make_df, collect_sorted_rows
from tests.support.sessions import settings


def export(spark, *records):
    return make_df(
        spark,
        ({"row_no": n, **record} for n, record in enumerate(records)),
        EXPORT_ROWS,
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    windows_csv = (
        b'\xef\xbb\xbfuser_id,brand\r\n1,"x, ""y"""\r\n\r\nuser_id,brand\r\n2\r\n'
    )
    (tmp_path / "a.csv").write_bytes(windows_csv)
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b"brand,channel,user_id\n z ,web,3,surplus\n")
    )
    records_df = exports.parse_export_records(read_export_lines(spark, str(tmp_path)))
    assert collect_sorted_rows(
        records_df, "row_no", "file_id", "line_no", "user_id", "brand", "n_fields"
    ) == [
        (2, 1, 2, "1", 'x, "y"', 2),
        (5, 1, 5, "2", None, 1),
        (7, 2, 2, "3", " z ", 4),
    ]
    single_pass_df = exports.split_records(skimmed(spark, str(tmp_path)))
    assert collect_sorted_rows(single_pass_df, *EVENT_FIELDS) == collect_sorted_rows(
        records_df, *EVENT_FIELDS
    )


def test_line_numbers_are_stable_across_input_split_sizes(spark, tmp_path):
    (tmp_path / "long.csv").write_text("".join(f"{n}\n" for n in range(1, 3_001)))
    expected = [(n, str(n)) for n in range(1, 3_001)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        lines_df = read_export_lines(spark, str(tmp_path))
        assert collect_sorted_rows(lines_df, "line_no", "line_text") == expected
    # Splits change size in the same way when the cluster loses an executor.
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
        assert collect_sorted_rows(lines_df, "line_no", "line_text") == expected


def numbered(spark, path):
    return exports.extract_record_lines(read_export_lines(spark, path))


def skimmed(spark, path):
    return exports.with_layout(*scan_exports(spark, path))


@pytest.mark.parametrize("read", [numbered, skimmed])
def test_sample_preserves_all_records_of_sampled_users_verbatim(spark, tmp_path, read):
    brands = [
        " padded ",
        'the "z"',
        "x, y",
        "back\\slash",
        "null",
        "#1",
        "ö🧭",
        "tab\t",
    ]
    source_rows = [
        (f"t{n}", f" {n % 5:03}", brand) for n, brand in enumerate(brands * 5)
    ]
    with (tmp_path / "export.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("event_time", "user_id", "brand"), *source_rows])

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        lines_df = read(spark, str(tmp_path / "export.csv"))
        report = intake.write_sample(lines_df, str(tmp_path / "sample"), modulus=3)

    expected = [record for record in source_rows if int(record[1]) % 3 == 0]
    parts = sorted((tmp_path / "sample").glob("*.csv"))
    written_rows = [
        row
        for part in parts
        for row in csv.DictReader(part.read_text("utf-8").splitlines())
    ]
    assert [
        (row["event_time"], row["user_id"], row["brand"]) for row in written_rows
    ] == expected
    assert report == intake.SampleReport(3, 40, 16, "t0", "t38")


def test_rejects_out_of_range_modulus_and_limit(spark):
    with pytest.raises(ValueError, match="at least 1"):
        sampling.sample_users(export(spark), modulus=0)
    with pytest.raises(ValueError, match="0 or more"):
        messages.take_first_rows(export(spark), -1)


def test_limit_above_top_k_threshold_selects_same_rows(spark, monkeypatch):
    monkeypatch.setattr(messages, "TOP_K_ROWS", 2)
    records_df = spark.range(0, 300, 3).toDF("row_no").repartition(4)
    assert collect_sorted_rows(messages.take_first_rows(records_df, 50)) == [
        (n,) for n in range(0, 150, 3)
    ]


def test_offsets_are_contiguous_across_publishes(spark, tmp_path):
    log = FolderLog(str(tmp_path))
    records_df = export(
        spark, *({"row_no": n * 50_000, "user_id": str(n % 7)} for n in range(30))
    )
    assert intake.publish(records_df, log, limit=10).sent == 10
    assert intake.publish(records_df, log).sent == 30

    stored_rows = collect_sorted_rows(
        log.read(spark), "msg_partition", "msg_offset", "row_no"
    )
    for partition in range(log.partitions):
        offsets = [
            offset
            for msg_partition, offset, _ in stored_rows
            if msg_partition == partition
        ]
        assert offsets == list(range(len(offsets)))
    assert [row_no // 50_000 for _, _, row_no in stored_rows if row_no % 7 == 0] == [
        0,
        7,
        0,
        7,
        14,
        21,
        28,
    ]


def test_saved_offsets_are_only_lower_bounds_for_offset_lookup(spark, tmp_path):
    log = FolderLog(str(tmp_path), partitions=1)
    records_df = export(spark, {"user_id": "1"}, {"user_id": "2"})
    for _ in range(3):
        intake.publish(records_df, log)
    assert collect_sorted_rows(log.read(spark), "msg_offset") == [
        (offset,) for offset in range(6)
    ]


def test_strict_publish_sends_nothing_if_any_value_is_invalid(spark, tmp_path):
    log = FolderLog(str(tmp_path))
    valid_row = {"event_time": "2019-10-01 00:00:00 UTC", "price": ""}
    with pytest.raises(exports.FaultyExport, match=r"price: 1 \(first in row 1\)"):
        intake.publish(
            export(spark, valid_row, {**valid_row, "price": "12,50"}), log, strict=True
        )
    assert log.read(spark).isEmpty()
    assert (
        intake.publish(export(spark, valid_row), log, strict=True).last_event_time
        == valid_row["event_time"]
    )


def test_publishing_fails_if_messages_cannot_be_delivered(spark, tmp_path):
    (tmp_path / "file").write_text("not a folder")
    with pytest.raises(Exception, match="Mkdirs failed|not a directory"):
        intake.publish(
            export(spark, {"user_id": "1"}), FolderLog(str(tmp_path / "file" / "log"))
        )


EVENT_TIME_JSON = b'"event_time": "2019-10-01 00:00:00"'

# Each case is (payload, expected user_id, expected price, expected dead-letter reason).
PAYLOADS = [
    (
        b'{%s, "user_id": 1, "price": 2, "extra": {"price": 3}}' % EVENT_TIME_JSON,
        1,
        2.0,
        None,
    ),
    (
        b'{%s, "user_id": 9223372036854775807, "price": 1e-2}' % EVENT_TIME_JSON,
        2**63 - 1,
        0.01,
        None,
    ),
    (b'{%s, "User_ID": 1, "price": null}' % EVENT_TIME_JSON, None, None, None),
    (b'{%s, "user_id": "x", "user_id": 2}' % EVENT_TIME_JSON, 2, None, None),
    (b'{"user_id": 1, "user_id": "2", "price": 0.10}', None, 0.1, "bad_field"),
    (b'{"user_id": 1, "price": "2.5"}', 1, None, "bad_field"),
    (b'{"user_id": 1, "price": "NaN"}', 1, None, "bad_field"),
    (b'{"user_id": 1.0, "price": true}', None, None, "bad_field"),
    (b'{"user_id": 9223372036854775808, "price": [2]}', None, None, "bad_field"),
    (b'{"user_id": 1}', 1, None, "bad_time"),
    (b'{"user_id": 1} and more', None, None, "malformed"),
    (b'[{"user_id": 1}]', None, None, "malformed"),
    (b"{'user_id': 1}", None, None, "malformed"),
    (b'{"user_id": 1, "price": 2', None, None, "malformed"),
    (b'{"user_id": 1, "brand": "\xff"}', None, None, "malformed"),
    (b'{"user_id": 1, "price": Infinity}', None, None, "malformed"),
    (b'{"user_id": 1, "price": +INF}', None, None, "malformed"),
    (b'{"user_id": 1, "brand": "\\"Infinity"}', 1, None, "bad_time"),
    (b"", None, None, "empty"),
    (None, None, None, "empty"),
]


def test_decoding_is_strict_and_drops_no_messages(spark):
    messages_df = make_df(
        spark, rows.messages(payload for payload, *_ in PAYLOADS), MESSAGES
    )
    reasons = dict(
        collect_sorted_rows(messages.dead_letters(messages_df), "msg_offset", "reason")
    )
    decoded_rows = collect_sorted_rows(
        messages.decode_messages(messages_df), "kafka_offset", "user_id", "price"
    )
    assert [
        (PAYLOADS[n][0], user, price, reasons.get(n)) for n, user, price in decoded_rows
    ] == PAYLOADS


def test_unquoted_nan_price_decodes_as_nan(spark):
    messages_df = make_df(spark, rows.messages([b'{"price": NaN}']), MESSAGES)
    assert math.isnan(messages.decode_messages(messages_df).first()["price"])


def test_number_in_string_field_is_preserved_verbatim(spark):
    tokens = [
        "1.50",
        "1e3",
        "-0",
        "12345678901234567890.123",
        "1E999",
        "NaN",
        "true",
        "7",
    ]
    quoted = {'"1.50"': "1.50", '"\\"NaN\\""': '"NaN"'}
    payloads = (
        b'{"price": 2.50, "user_session": "a-1", "brand": %s}' % token.encode()
        for token in [*tokens, *quoted]
    )
    decoded_df = messages.decode_messages(
        make_df(spark, rows.messages(payloads), MESSAGES)
    )
    expected = [
        (n, text, 2.5, "a-1") for n, text in enumerate([*tokens, *quoted.values()])
    ]
    assert (
        collect_sorted_rows(
            decoded_df, "kafka_offset", "brand", "price", "user_session"
        )
        == expected
    )


def test_csv_round_trip_preserves_line_breaks(spark, tmp_path):
    records = [("1", "a\nb"), ("2", '"\r\n,'), ("3", None), ("4", "c\rd"), ("5", " \\")]
    replace_csv(
        spark.createDataFrame(records, "user_id string, brand string"), str(tmp_path)
    )
    assert (
        collect_sorted_rows(read_csv(spark, str(tmp_path), ["user_id", "brand"]))
        == records
    )


def test_multiline_records_match_python_csv_reader(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scans, "_SERIAL_BLOCK_BITS", 4)
    text = (
        "".join(
            random.Random(1).choices(["a", ",", ",", '"', '"', "\n", "\r\n"], k=6_000)
        )
        + "z"
    )
    (tmp_path / "tangled.csv").write_text(text, newline="")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        df = read_export_lines(spark, str(tmp_path), multi_line=True).filter(
            "line_text != ''"
        )
    actual = [
        fields
        for (fields,) in df.orderBy("line_no")
        .select(split_fields(df["line_text"]))
        .collect()
    ]
    assert actual == [
        fields for fields in csv.reader(io.StringIO(text, newline="")) if fields
    ]


def test_sample_delivery_writes_header_to_each_part_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(delivery, "LINES_PER_PART", 10)
    (tmp_path / "export.csv").write_text(
        "\nuser_id,event_time\n" + "".join(f'{n},"t\n{n}",x\n' for n in range(30))
    )
    delivery.sample_delivery(
        spark, str(tmp_path / "export.csv"), str(tmp_path / "sample"), modulus=2
    )
    assert [file.read_text().split()[0] for file in tmp_path.rglob("part-*")] == [
        "user_id,event_time"
    ] * 6
    expected = [
        ["user_id", "event_time"],
        *([str(n), f"t\n{n}", "x"] for n in range(0, 30, 2)),
    ]
    sample_df = delivery.read_samples(spark, str(tmp_path / "sample"))
    assert collect_sorted_rows(sample_df, "record_no", "fields") == list(
        enumerate(expected)
    )


def test_replay_reports_repaired_events_that_silver_will_deduplicate(spark, tmp_path):
    events = [rows.event(0, category_id="55"), rows.event(1, price="2.50")]
    dead_letters_df = messages.dead_letters(
        make_df(spark, rows.messages(events), MESSAGES)
    )
    assert intake.replay_dead_letters(
        dead_letters_df, FolderLog(str(tmp_path))
    ) == intake.ReplayReport(2, 1)


def test_replays_dead_letters_only_if_all_numeric_fields_parse(spark, tmp_path):
    repairable = rows.event(0, user_id=" 07", price="2.50")
    unrepairable = rows.event(1, user_id="7", product_id="sku-7")
    dead_letters_df = messages.dead_letters(
        make_df(spark, rows.messages([unrepairable, repairable, b"{"]), MESSAGES)
    )
    log = FolderLog(str(tmp_path))
    intake.replay_dead_letters(dead_letters_df, log)

    repaired = {**repairable, "user_id": 7, "price": 2.5}
    replayed_rows = collect_sorted_rows(
        messages.with_payload_fields(log.read(spark)), "msg_key", *EVENT_FIELDS
    )
    assert replayed_rows == [(b"7", *(repaired[name] for name in EVENT_FIELDS))]
