"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import itertools
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from clickmill.llm import simhash
from tests.llm.corpora import (
    collect_by_id,
    documents,
    lower,
    generate_overlapping_texts,
    generate_text,
    mutate_text,
    split,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def plain_fingerprint(text):
    words = split(lower(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_fingerprints_and_groups_match_brute_force(spark, many_groups):
    rng = random.Random(3)
    base_text = generate_text(rng, 600)
    texts = (
        generate_overlapping_texts(3)
        + [mutate_text(rng, base_text, i % 4) for i in range(30)]
        + ["A b", "a  B"]
    )
    fingerprints = list(map(plain_fingerprint, texts))
    doc_ids = range(len(texts))
    edges = [
        pair
        for pair in itertools.combinations(doc_ids, 2)
        if distance(*(fingerprints[n] for n in pair)) <= 3
    ]
    assert any(fingerprints[src] != fingerprints[dst] for src, dst in edges)
    actual = collect_by_id(
        simhash.find_near_duplicate_groups(documents(spark, enumerate(texts)))
    )
    assert [actual[n]["fingerprint"] for n in doc_ids] == fingerprints
    assert {
        n: actual[n]["component_id"] for n in doc_ids
    } == reference_connected_components(doc_ids, edges)


@pytest.mark.parametrize(
    ("max_distance", "segment_bits", "tile_points"),
    [(3, 2, 1_024), (3, 2, 8), (2, 8, 30)],
)
def test_components_match_brute_force_on_random_walks(
    spark, monkeypatch, max_distance, segment_bits, tile_points
):
    monkeypatch.setattr(simhash, "TILE_POINTS", tile_points)
    monkeypatch.setattr(simhash, "_PAIRS_AT_ONCE", 1_000)
    rng = random.Random(4)
    fingerprints = [0, -1, -(2**63), rng.getrandbits(63)]
    for _ in range(400):
        fingerprints.append(
            to_signed_int64(
                rng.choice(fingerprints)
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
        )
    fingerprints = set(fingerprints)
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    expected = [
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    edges = simhash.find_near_duplicate_edges(df, max_distance, segment_bits).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, expected)


def test_segment_counts_returns_popcount_per_segment(spark):
    value = F.lit(to_signed_int64(0xF000_0000_0000_1A6E))
    assert spark.range(1).select(simhash.segment_counts(value, 4)).first()[
        0
    ] == to_signed_int64(0xF000_0000_0000_1337)


def test_band_masks_scale_with_corpus_size_and_tolerate_three_bit_flips():
    masks = simhash.build_band_masks(10**11, 3, 2)
    assert len(masks) > len(simhash.build_band_masks(1_000, 3, 2))
    for bits in itertools.combinations(range(0, 64, 3), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = [
        (None, "a b c"),
        (5, "A B C"),
        (5, "A B C"),
        (6, "a b c"),
        (None, "x y"),
        (2, None),
        (1, ""),
        (5, "k"),
    ]
    df = documents(spark, rows)
    deduplicated_rows = simhash.drop_near_duplicates(df).orderBy("text").collect()
    assert (
        deduplicated_rows
        == documents(spark, [(1, ""), (5, "A B C"), (5, "k"), (None, "x y")]).collect()
    )
    group_sizes_df = (
        simhash.find_near_duplicate_groups(df).groupBy("component_id").count()
    )
    assert dict(group_sizes_df.collect()) == {5: 5, None: 1, 1: 2}
