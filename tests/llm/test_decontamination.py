"""Test benchmark overlap detection against a brute-force reference."""

import random
import re

import pytest

from clickmill.llm import decontamination
from tests.llm.corpora import (
    collect_by_id,
    documents,
    max_partition_share,
    lower,
    generate_overlapping_texts,
    generate_text,
)

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 50)
    if request.param == "shuffled":
        monkeypatch.setattr(decontamination, "BROADCAST_TEXT_BYTES", -1)


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def reference_overlap(text, items):
    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in items:
        size = min(len(item := tokenize(item)), 10)
        ngrams = {item[start : start + size] for start in range(len(item) - size + 1)}
        for start in range(len(words) if size else 0):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return [words[position] for position in sorted(matched_positions)], sorted(
        map(str, item_ids - {None})
    )


def test_overlaps_match_brute_force(spark, many_groups, either_join):
    rng = random.Random(5)
    texts = generate_overlapping_texts(5)
    items = [
        (100, None),
        (101, "?!"),
        (102, "ONE"),
        (103, "la " * 40),
        (None, "漢字"),
        (102, "çödé"),
    ]
    for item_id in range(25):
        words = tokenize(rng.choice(texts))
        start = rng.randrange(len(words) + 1)
        excerpt = ", ".join(words[start : start + rng.choice([3, 7, 9, 10, 11, 25])])
        items.append(
            (
                item_id,
                (
                    excerpt
                    if item_id % 2
                    else f"{generate_text(rng, 8)} {excerpt} {generate_text(rng, 8)}"
                ),
            )
        )
    benchmark = spark.createDataFrame(items + items[-3:], BENCHMARK_SCHEMA)
    overlaps_by_id = collect_by_id(
        decontamination.benchmark_overlaps(
            documents(spark, enumerate(texts)), benchmark
        )
    )
    for doc_id, text in enumerate(texts):
        row, (matched_words, item_ids) = overlaps_by_id[doc_id], reference_overlap(
            text, items
        )
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(tokenize(text)),
            len(matched_words),
            item_ids,
        )
        assert [
            word
            for span in row["spans"]
            for word in tokenize(text[span["start"] : span["end"]])
        ] == matched_words


def test_ngrams_respect_text_boundaries_and_clean_rows_are_preserved(
    spark, either_join
):
    benchmark = spark.createDataFrame(
        [(1, "a b c d e f g h i j"), (2, "k l m n o p q r s t")], BENCHMARK_SCHEMA
    )
    clean_rows = [
        (1, "a b c d e"),
        (1, "a b c d e"),
        (2, "f g h i j k l m n o"),
        (3, None),
        (None, "b c d e f g h i j"),
    ]
    long_text = f"{generate_text(random.Random(1), 300_000)} A-B-C-D-E-F-G-H-I-J"
    filtered_df = decontamination.drop_contaminated(
        documents(spark, [*clean_rows, (1, long_text)]), benchmark
    )
    assert sorted(filtered_df.collect(), key=str) == sorted(
        documents(spark, clean_rows).collect(), key=str
    )


def test_empty_benchmark_produces_no_matches(spark, either_join):
    overlaps_df = decontamination.benchmark_overlaps(
        documents(spark, [(1, "a b")]), spark.createDataFrame([], BENCHMARK_SCHEMA)
    )
    assert overlaps_df.collect() == [(1, 2, 0, [], [])]


def test_duplicate_contaminated_texts_do_not_skew_partitions(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(decontamination, "BROADCAST_TEXT_BYTES", -1)
    benchmark = spark.createDataFrame(
        [(1, "a b c d e f g h i j"), (2, "a b c d e f g h i j k")], BENCHMARK_SCHEMA
    )
    overlaps_df = decontamination.benchmark_overlaps(
        documents(spark, enumerate(["z a b c d e f g h i j"] * 300)), benchmark
    )
    assert [
        (row["n_hit"], row["item_ids"]) for row in collect_by_id(overlaps_df).values()
    ] == [(10, ["1", "2"])] * 300
    assert max_partition_share(overlaps_df) < 0.5
