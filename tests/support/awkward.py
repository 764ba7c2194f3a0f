"""Generate a small dataset with many edge cases.

All data is synthetic, including the deliberately corrupted payloads and lines.
Low-cardinality users, products and timestamps make ties common, timestamps fall on the boundaries
that jobs depend on, and nulls are injected into each column independently.
"""

import csv
import io
import random
from pathlib import Path

from clickmill.schemas import EVENT_FIELDS, EVENT_KEY
from tests.support.rows import at, write_dataset, event, payload

_DAYS = [-18_170, -1, 0, 0, 0, 1, 7, 7, 8, 11, 15, 17, 23, 24, 24, 30, 31, 4_000]
_SECONDS = [
    0,
    0,
    1,
    59,
    60,
    120,
    121,
    1_799,
    1_800,
    3_599,
    3_600,
    3_601,
    7_200,
    84_600,
    86_399,
]
_USERS = [1_050] * 12 + [-1_050, 0, 2**63 - 1, -(2**63), *range(70, 82)]
_PRODUCTS = [5] * 5 + [-3, 0, 2**63 - 1, -(2**63), *range(6, 12)]
_SESSIONS = ["a", "a", "a", "A", "a ", "", None, "é" * 300]
_CODES = [
    None,
    "",
    ".",
    "a",
    "a.b",
    "a.b.c",
    "a.b.c.d",
    "a..c.",
    "A.b",
    " a",
    "ｚ.b",
    "🧭.b",
]
_BRANDS = [None, "", "null", "x, y", 'the "z"', "back\\slash", " x ", "ö", "ö", '"']
_PRICES = [0.1, 0.2, 0.3, 0.335, 1.0, 1.005, 1.01, 2.0, 2.01, 4.0, 99_999.99]
_NULLABLE_COLUMNS = (
    "event_time",
    "event_ts",
    "event_date",
    "category_l1",
    "category_l2",
    "category_id",
)

_INVALID_OVERRIDES = [
    {"user_id": None},
    {"product_id": None},
    {"user_id": None, "price": None},
    *({"event_type": name} for name in (None, "VIEW", "cart ", "refund")),
    *({"price": price} for price in (None, 0.0, -2.5, float("nan"), float("inf"))),
]

_EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"7",
    b'[{"user_id": 1}]',
    b"{'user_id': 1}",
    b'{"user_id": 1} and more',
    b'{"user_id": 1}{"user_id": 2}',
    b'{"user_id": 1},{"user_id": 2}',
    b'{"user_id": 1}]',
    b'{"user_id": 1, "brand": "cut',
    b'{"user_id": 1, "brand": "\xff"}',
    b' \n{"user_id": 1}\n',
    b'{"user_id": 1, "user_id": "2", "brand": "a", "brand": "b"}',
    b'{"user_id": "1", "user_id": 2, "price": 3, "price": null}',
    b'{"User_ID": 1, "": 2, "extra": {"user_id": 3, "user_id": [4]}, "tags": [], "ok": false}',
    b'{"price": "NaN", "event_type": "view"}',
    b'{"price": NaN, "event_time": "2019-10-01 00:00:00"}',
    b'{"price": true, "brand": true, "user_session": 12, "category_code": "{\\"a\\": 1}"}',
    b'{"product_id": 7.0, "category_id": 9223372036854775808, "user_id": -9223372036854775808}',
    b'{"product_id": [7], "category_id": {"id": 1}, "price": 12}',
    b'{"event_time": "2019-10-01 00:00:00 UTC\\n"}',
    b'{"event_time": 1571300000}',
]

_EDGE_CASE_FIELD_VALUES = {
    "event_time": [
        *("", "2019-02-29 00:00:00", "2019-10-01 24:00:00", "2019-10-01 23:59:60"),
        *(
            "2019-10-4 7:5:9",
            " 2019-10-01 00:00:00",
            "0000-01-01 00:00:00",
            "1582-10-10 00:00:00",
        ),
    ],
    "user_id": [
        "",
        " ",
        " +001050 ",
        "-1050",
        "1050.0",
        "1e3",
        "١٠٥٠",
        "\t1050",
        "9" * 23,
        "guest",
    ],
    "product_id": ["sku-7", "7 ", "+", "0x7", "9223372036854775808"],
    "price": [
        "",
        ".99",
        "5.",
        "1E3",
        "1e999",
        "NaN",
        "Infinity",
        "1.5d",
        "12,50",
        ".",
        " 2 ",
        "-1",
    ],
}


def _generate_events(rng: random.Random, n: int) -> list[dict]:
    rows = []
    for _ in range(n):
        day = rng.choice(_DAYS)
        row = event(
            day * 86_400 + rng.choice(_SECONDS),
            rng.choice(["view", "view", "cart", "purchase"]),
            user_id=rng.choice(_USERS),
            product_id=rng.choice(_PRODUCTS),
            user_session=rng.choice([*_SESSIONS, *[f"day {day}"] * 5]),
            category_id=rng.choice([1, 2, 2**60, 2**60 + 1]),
            category_code=rng.choice(_CODES),
            brand=rng.choice(_BRANDS),
            price=rng.choice(_PRICES),
        )
        if rng.random() < 0.2:
            row["event_time"] = row["event_time"].removesuffix(" UTC")
        rows.append(row)
    return rows


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {**row, **{name: None for name in _NULLABLE_COLUMNS if rng.random() < 0.04}}


def _generate_dirty_events(rng: random.Random, n: int) -> list[dict]:
    rows = _generate_events(rng, n)
    rows += [
        {**row, "price": rng.choice(_PRICES)}
        for row in rng.choices(rows[: n // 4], k=n // 2)
    ]
    rng.shuffle(rows)
    return [
        {**row, **(rng.choice(_INVALID_OVERRIDES) if rng.random() < 0.15 else {})}
        for row in rows
    ]


def silver_rows(seed: int, n: int = 900) -> list[dict]:
    rng = random.Random(seed)
    rows = (_inject_nulls(rng, row) for row in _generate_events(rng, n))
    return list({tuple(row[name] for name in EVENT_KEY): row for row in rows}.values())


def bronze_rows(seed: int, n: int = 500) -> list[dict]:
    rng = random.Random(seed)
    offsets = {0: -1, 1: 2**17 - 70, 2: 2**62}
    rows = []
    for row in [*_generate_dirty_events(rng, n), {}, {}, {}]:
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 40 + [2, 64, 65, 2**17])
        seconds = (
            rng.choice(_DAYS) * 86_400 + rng.choice(_SECONDS) + rng.choice([0, 0.25])
        )
        ingested_at = (
            at(seconds)
            .isoformat()
            .replace("+00:00", rng.choice(["+00:00", "Z", "-05:30", ""]))
        )
        ingestion_metadata = {
            "ingested_at": rng.choice([ingested_at] * 8 + [None, "pending"]),
            "kafka_partition": partition,
            "kafka_offset": offsets[partition],
        }
        rows.append(_inject_nulls(rng, row) | ingestion_metadata)
    return rows


def _generate_message_rows(rng: random.Random) -> list[dict]:
    payloads = [*map(payload, _generate_dirty_events(rng, 200)), *_EDGE_CASE_PAYLOADS]
    return [
        {
            "msg_key": rng.choice([None, b"", b"1"]),
            "msg_value": value,
            "msg_partition": rng.choice([0, 1]) if offset else 2,
            "msg_offset": offset,
            "msg_timestamp": at(
                86_400 * (rng.choice([3, 15, 20, 24, 27]) if offset else 27)
            ),
        }
        for offset, value in enumerate(payloads)
    ]


def _generate_text_records(rng: random.Random) -> list[dict]:
    def stringify_fields(row: dict) -> dict:
        return {
            name: "" if row[name] is None else str(row[name]) for name in EVENT_FIELDS
        }

    records = [stringify_fields(row) for row in _generate_dirty_events(rng, 150)]
    valid_record = stringify_fields(event(0, user_id=1_050))
    records += [
        {**valid_record, name: value}
        for name, values in _EDGE_CASE_FIELD_VALUES.items()
        for value in values
    ]
    return [*records, {"event_time": "cut short"}]


def _generate_export_lines(rng: random.Random) -> list[dict]:
    def generate_csv_lines(columns: list[str]) -> list[str]:
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer, columns, extrasaction="ignore", lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(_generate_text_records(rng))
        return buffer.getvalue().splitlines()

    standard_lines = generate_csv_lines(list(EVENT_FIELDS))
    malformed_lines = [
        "",
        " ",
        standard_lines[0],
        ",,,,,,,1050",
        ',,,,,"a"b,,1050,"open, ""end',
        'x,y"z,,,,,,0,s,more,',
    ]
    files = {
        1: dict(enumerate(standard_lines + malformed_lines, 1)),
        2: dict(enumerate(generate_csv_lines(["channel", *reversed(EVENT_FIELDS)]), 1)),
        3: dict(enumerate(generate_csv_lines(["event_time", "price"])[:5], 1)),
        4: dict(enumerate(standard_lines[1:5], 2)),
        5: {1: standard_lines[0]},
        6: {1: '"user_id","brand"', 7: '"1050",""'},
    }
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in files.items()
        for line_no, text in lines.items()
    ]


def write_edge_case_dataset(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    valid_day_events = [event(5 * 86_400 + second) for second in range(3)]
    return write_dataset(
        data_dir,
        export_lines=_generate_export_lines(rng),
        export_rows=[
            {"row_no": 3 * n - 9, **row}
            for n, row in enumerate(_generate_text_records(rng))
        ],
        event_messages=_generate_message_rows(rng),
        bronze_events=bronze_rows(seed),
        silver_events=silver_rows(seed),
        silver_staged=[
            *(_inject_nulls(rng, row) for row in _generate_dirty_events(rng, 120)),
            *valid_day_events,
        ],
    )
