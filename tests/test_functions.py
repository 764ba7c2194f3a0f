"""Test column expressions against Python's standard parsers and exact arithmetic."""

import contextlib
import csv
import json
import math
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickmill.functions import numbers, payloads, times
from clickmill.functions.csv_text import split_fields
from tests.support.rows import at


def evaluate(spark, function, *columns):
    table = pa.table({f"c{index}": column for index, column in enumerate(columns)})
    result = spark.createDataFrame(table).select(
        function(*map(F.col, table.column_names))
    )
    return result.toArrow().column(0).to_pylist()


def assert_maps(spark, function, expected):
    assert dict(zip(expected, evaluate(spark, function, list(expected)))) == expected


def test_parse_id_accepts_only_plain_64_bit_integers(spark):
    valid = {"7": 7, " +007 ": 7, "-70": -70, str(2**63 - 1): 2**63 - 1}
    invalid = [None, "", " ", "7.0", "1e3", "\t7", "7\n", "٧", "sku-7", str(2**63)]
    assert_maps(spark, numbers.parse_id, valid | dict.fromkeys(invalid))


def test_parse_price_accepts_only_finite_decimal_numbers(spark):
    valid = {"15": 15.0, ".99": 0.99, "5.": 5.0, " -1E3 ": -1000.0}
    invalid = [None, ".", "12,50", "1.5d", "0x1p3", "NaN", "Infinity", "1e999"]
    assert_maps(spark, numbers.parse_price, valid | dict.fromkeys(invalid))


@given(
    st.lists(st.tuples(st.integers(-(10**11), 10**11), st.integers(0, 8)), min_size=100)
)
def test_quotients_round_half_up_exactly(spark, cases):
    cents, counts = zip((201, 2), (-201, 2), *cases)
    expected = [
        (
            float((Decimal(amount) / count).quantize(1, ROUND_HALF_UP) / 100)
            if count
            else None
        )
        for amount, count in zip(cents, counts)
    ]
    assert (
        evaluate(spark, numbers.rounded_quotient, [c / 100 for c in cents], counts)
        == expected
    )


@given(st.lists(st.integers(1, 10**7), min_size=100))
def test_exact_sum_does_not_accumulate_floating_point_error(spark, cents):
    assert evaluate(spark, numbers.exact_sum, [c / 100 for c in cents]) == [
        sum(cents) / 100
    ]


def test_exact_sum_returns_same_double_for_equal_sub_cent_totals(spark):
    cases = [
        [0.006],
        [0.003, 0.003],
        [0.001] * 6,
        [12.345, -12.339],
        [0.005999999, 1e-9],
    ]
    assert {
        total
        for amounts in cases
        for total in evaluate(spark, numbers.exact_sum, amounts)
    } == {0.006}


def test_exact_sum_handles_large_and_high_precision_amounts(spark):
    for amounts in (
        [2e13 + 0.25, 0.01, -2e13],
        [0.1234567890123, 0.2, -0.1234567890122],
        [9e11 + 0.01] * 1_001,
    ):
        expected = float(sum(Decimal(repr(amount)) for amount in amounts))
        assert evaluate(spark, numbers.exact_sum, amounts) == [expected]


def test_exact_sum_includes_amounts_not_representable_as_decimals(spark):
    assert evaluate(spark, numbers.exact_sum, [1.0, 1e300]) == [1e300]
    assert evaluate(spark, numbers.exact_sum, [1e-20, 1e-20]) == [2e-20]
    assert math.isnan(*evaluate(spark, numbers.exact_sum, [1.0, math.nan]))


def test_parse_event_time_requires_valid_timestamp_in_exact_format(spark):
    valid = {"2019-10-01 00:00:04 UTC": at(4), "2019-10-01 00:00:04": at(4)}
    out_of_range = [
        "2019-02-29 00:00:00",
        "1500-02-29 00:00:00",
        "2019-10-01 24:00:00",
        "2019-10-01 23:59:60",
    ]
    malformed = [
        None,
        "2019-10-1 0:0:4",
        "2019-10-01T00:00:04",
        "2019-10-01 00:00:04 CET",
    ]
    assert_maps(
        spark, times.parse_event_time, valid | dict.fromkeys(out_of_range + malformed)
    )


def test_parse_iso_instant_requires_utc_offset(spark):
    expected = {
        "2019-10-01T02:00:04.5+02:00": at(4.5),
        "2019-10-01T00:00:04": None,
        "pending": None,
    }
    assert_maps(spark, times.parse_iso_instant, expected)


@given(
    st.lists(st.datetimes(datetime(1900, 1, 1), timezones=st.just(UTC)), min_size=50)
)
def test_format_iso_instant_uses_utc(spark, instants):
    expected = [instant.isoformat(timespec="microseconds") for instant in instants]
    assert evaluate(spark, times.format_iso_instant, instants) == expected


def test_elapsed_seconds_round_down(spark):
    assert evaluate(
        spark, times.seconds_between, [at(0), at(0)], [at(1.9), at(-0.1)]
    ) == [1, -1]


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        times.Period(date(2019, 10, 2), date(2019, 10, 1))


@given(st.lists(st.text('a,,"" \\é', min_size=1), min_size=200))
def test_split_fields_matches_python_csv_reader(spark, lines):
    assert evaluate(spark, split_fields, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_split_fields_preserves_very_long_quoted_field(spark):
    assert evaluate(spark, split_fields, ['"' + 'a,""' * 200_000 + '",b']) == [
        ['a,"' * 200_000, "b"]
    ]


_JSON_VALUES = st.one_of(
    st.tuples(st.just("null"), st.none()),
    st.tuples(st.just("boolean"), st.booleans()),
    st.tuples(st.just("number"), st.integers() | st.floats(allow_infinity=False)),
    st.tuples(
        st.just("string"), st.text("1{[\"'\\é\n") | st.sampled_from(["true", "null"])
    ),
    st.tuples(st.just("array"), st.lists(st.text('"]'))),
    st.tuples(st.just("object"), st.dictionaries(st.text('"}'), st.integers())),
)


@given(st.lists(st.dictionaries(st.text("aA'\"\\é"), _JSON_VALUES), min_size=40))
def test_field_types_match_encoded_json_types(spark, objects):
    values = [
        json.dumps({name: value for name, (_, value) in o.items()}).encode()
        for o in objects
    ]
    expected = [
        [
            {"field_name": name, "json_type": json_type}
            for name, (json_type, _) in o.items()
        ]
        for o in objects
    ]
    assert evaluate(spark, payloads.field_types, values) == expected


@pytest.fixture(scope="module")
def corrupted():
    """Return payloads of a synthetic event with a few characters randomly inserted, deleted or replaced."""
    rng = random.Random(1)

    def corrupt(text):
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(text) + 1)
            inserted = "".join(rng.choices('"\\{}[]:, 0.e\n', k=rng.randrange(3)))
            text = text[:position] + inserted + text[position + rng.randrange(2) :]
        return text.encode()

    valid_json = json.dumps(
        {
            "brand": 'a"b',
            "user_id": 107,
            "price": 12.5,
            "tags": [1, "c"],
            "user_session": "d",
        }
    )
    return sorted({corrupt(valid_json) for _ in range(8_000)})


def parse_json_object(payload):
    with contextlib.suppress(ValueError):
        parsed = json.loads(payload)
        return parsed if isinstance(parsed, dict) else None


def test_decoding_corrupted_payloads_matches_python_json_parser(spark, corrupted):
    def get_numeric_fields(event):
        types = {"user_id": int, "price": int | float}
        return event and {
            name: event[name]
            for name in types
            if isinstance(event.get(name), types[name])
        }

    def decode(payload):
        return F.replace(
            F.to_json(payloads.decode_payload(payload)),
            F.lit('"Infinity"'),
            F.lit("Infinity"),
        )

    for payload, decoded in zip(corrupted, evaluate(spark, decode, corrupted)):
        assert get_numeric_fields(
            decoded and json.loads(decoded)
        ) == get_numeric_fields(parse_json_object(payload)), payload


def test_skeleton_preserves_payload_field_types_and_parse_errors(spark, corrupted):
    skeleton_types = evaluate(
        spark, lambda value: payloads.field_types(payloads.skeleton(value)), corrupted
    )
    payload_types = evaluate(spark, payloads.field_types, corrupted)
    for payload, actual, expected in zip(corrupted, skeleton_types, payload_types):
        assert actual == expected and (actual is None) == (
            parse_json_object(payload) is None
        ), payload
