"""Tests for tokenisation, fingerprinting, array helpers and message routing."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.llm.common import parcels
from clickmill.llm.common.arrays import bounded_slices, coverage_mask, dense_ranks
from clickmill.llm.common.words import (
    Words,
    alphanumeric,
    non_space,
    unpunctuated,
    winnow,
)

TEXTS = st.lists(
    st.text(st.sampled_from("aB1 \n\t.é漢🙂 \x00"), max_size=30), min_size=1, max_size=6
)


@pytest.mark.parametrize(
    ("rule", "pattern"),
    [(non_space, r"[^\x20\x09-\x0D]+"), (alphanumeric, r"[0-9A-Za-z\x80-\U0010FFFF]+")],
)
@settings(max_examples=200)
@given(texts=TEXTS)
def test_words_and_spans_match_reference_regex(rule, pattern, texts):
    words = Words(pa.array(["skipped", *texts])[1:], rule)
    matches = [
        (text_index, match)
        for text_index, text in enumerate(texts)
        for match in re.finditer(pattern, text)
    ]
    assert words.vocabulary.take(words.codes).to_pylist() == [
        match[0].encode() for _, match in matches
    ]
    spans = words.character_spans(np.arange(len(words)), np.arange(len(words)) + 1)
    assert list(zip(words.owners, *spans)) == [
        (text_index, *match.span()) for text_index, match in matches
    ]


def test_splits_words_on_unicode_punctuation():
    words = Words(pa.array(["“Grüße”—«là»。漢字🙂ok"]), unpunctuated)
    assert words.vocabulary.cast(pa.string()).to_pylist() == [
        "Grüße",
        "là",
        "漢字",
        "ok",
    ]


@settings(max_examples=100)
@given(
    st.lists(st.sampled_from("abc"), min_size=8, max_size=8),
    st.text("abc ", max_size=30),
)
def test_winnowing_fingerprint_is_independent_of_context(tokens, prefix):
    words = Words(pa.array([" ".join(tokens), f"{prefix} {' '.join(tokens)}"]))
    starts, positions, hashes = winnow(words, 3, 8)
    assert (positions[0] - starts[0], hashes[0]) == (
        positions[-1] - starts[-1],
        hashes[-1],
    )


@settings(max_examples=100)
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 9))))
def test_coverage_mask_marks_positions_within_spans(spans):
    starts, sizes = np.array(spans, np.int64).reshape(-1, 2).T
    expected = {
        position for start, size in spans for position in range(start, start + size)
    }
    assert set(np.flatnonzero(coverage_mask(starts, starts + sizes, 30))) == expected


@settings(max_examples=100)
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**63 - 1)))
def test_dense_ranks_handles_small_and_large_values(values):
    distinct, ranks = dense_ranks(np.array(values, np.int64))
    assert (distinct.tolist(), distinct[ranks].tolist()) == (
        sorted(set(values)),
        values,
    )


def test_bounded_slices_isolates_oversized_item():
    assert list(bounded_slices(np.array([2, 2, 9, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]


@settings(max_examples=100)
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300), st.just(-7))
    )
)
def test_packing_round_trip(records):
    columns = np.array(records, np.int64).reshape(-1, 3).T
    assert parcels.unpack(pa.scalar(parcels.pack(columns))).tolist() == columns.tolist()


@pytest.mark.parametrize("fan_out", [3, 512])
def test_router_delivers_all_records_in_order(spark, monkeypatch, fan_out):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    router = parcels.MessageRouter(20)
    values = np.arange(200)
    sent = [
        router.send(sender, (values * 7 + sender) % 20, values) for sender in range(9)
    ]
    assert max(map(len, sent)) <= fan_out
    delivered = router.relayed(spark.createDataFrame(pa.concat_tables(sent))).toArrow()
    for address in range(20):
        received = parcels.receive(
            delivered.filter(delivered["address"].to_numpy() == address), 1
        )
        assert received.T.tolist() == [
            [s, v] for s in range(9) for v in values if (v * 7 + s) % 20 == address
        ]
