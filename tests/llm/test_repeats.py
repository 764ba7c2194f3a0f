"""Tests for substring deduplication against a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from clickmill.llm import repeats
from clickmill.llm.common.words import Words
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_overlapping_texts,
    generate_text,
    mutate_text,
    split,
)


def reference_deduplicated_words(texts, window):
    seen = set()
    for words in map(split, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        yield [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def assert_matches_reference(spark, texts, window):
    rows = list(enumerate(texts, -5))
    actual = collect_by_id(
        repeats.remove_repeats(documents(spark, reversed(rows)), window)
    )
    for (doc_id, text), expected_words in zip(
        rows, reference_deduplicated_words(texts, window)
    ):
        row, remaining_text = actual[doc_id], text or ""
        assert split(row["text"]) == expected_words
        assert (row["n_words"], row["n_removed"]) == (
            len(split(text)),
            len(split(text)) - len(expected_words),
        )
        for span in reversed(row["removed"]):
            remaining_text = (
                remaining_text[: span["start"]] + remaining_text[span["end"] :]
            )
        assert remaining_text == row["text"]


@pytest.mark.parametrize("window", [1, 3, 20])
def test_matches_brute_force(spark, window):
    assert_matches_reference(spark, generate_overlapping_texts(window), window)


def test_many_near_duplicates_across_shards_and_automata(
    spark, many_groups, monkeypatch
):
    for name, limit in {
        "SHARD_WORDS": 1_500,
        "AUTOMATON_BYTES": 500,
        "RUN_WINDOWS": 17,
    }.items():
        monkeypatch.setattr(repeats, name, limit)
    rng = random.Random(1)
    base_text = generate_text(rng, 100)
    assert_matches_reference(
        spark,
        generate_overlapping_texts(7)
        + [mutate_text(rng, base_text, i % 3) for i in range(40)],
        20,
    )


def test_detects_duplicate_at_end_of_long_text(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 20)
    assert_matches_reference(
        spark, [passage, f"{generate_text(rng, 400_000, 10**6)} {passage}"], 20
    )


def test_hash_collisions_are_not_treated_as_duplicates(monkeypatch):
    monkeypatch.setattr(repeats, "gram_hashes", lambda hashes, _: np.zeros_like(hashes))
    words = Words(pa.array(["a b c d", "e f c d"]))
    ((starts, stops),) = repeats._later_occurrences(
        words, *repeats._recurring_passages(words, 2)
    )
    assert (starts.tolist(), stops.tolist()) == ([6], [8])


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [(None, "a b c"), (7, "a b c"), (7, "a b c"), (8, "x y"), (8, "x y z")]
    actual_df = repeats.remove_repeats(documents(spark, rows), 2).select(
        "doc_id", "n_removed"
    )
    assert actual_df.orderBy("doc_id", "n_removed").collect() == [
        (None, 3),
        (7, 0),
        (7, 0),
        (8, 0),
        (8, 2),
    ]
