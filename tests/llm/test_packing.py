"""Test the cutting-stock solver against brute force and verify that sequence packing is lossless."""

import itertools
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickmill.llm import cutting_stock
from clickmill.llm.packing import (
    Vocabulary,
    build_sequences,
    tokenize_and_split,
    assign_to_sequences,
)
from clickmill.llm.queries import WORD_BPE
from tests.llm.corpora import documents, generate_overlapping_texts


def test_pricing_finds_maximum_value_patterns():
    rng = np.random.default_rng(0)
    widths = np.array([3, 5, 7, 11, 13])
    feasible_patterns = np.array(
        [
            p
            for p in itertools.product(*(range(30 // w + 1) for w in widths))
            if p @ widths <= 30
        ]
    )
    for _ in range(50):
        prices = widths * rng.uniform(-0.2, 1, 5)
        for item, pattern in enumerate(
            cutting_stock.solve_pricing_problem(widths, prices, 30)
        ):
            assert pattern @ widths <= 30 and pattern[item] >= 1
            assert pattern @ prices == pytest.approx(
                (feasible_patterns[feasible_patterns[:, item] > 0] @ prices).max()
            )


def count_planned_sequences(histogram, **options):
    plan = cutting_stock.plan_sequences(histogram, **options)
    lengths = np.flatnonzero(histogram)
    demand = np.bincount(np.searchsorted(plan.widths, lengths), histogram[lengths])
    assert (plan.uses @ plan.patterns).tolist() == demand.tolist()
    assert (plan.patterns @ plan.widths < len(histogram)).all()
    return plan.uses.sum()


def test_finds_optimum_for_first_fit_decreasing_worst_case():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = [600, 600, 600, 1_200]
    assert count_planned_sequences(histogram) == 900


@pytest.mark.parametrize("copies", [1, 10**7])
def test_padding_overhead_is_low_at_any_scale(copies):
    lengths = np.random.default_rng(1).lognormal(6.3, 1, 20_000).astype(int) % 2_048 + 1
    histogram = np.bincount([*lengths, *[1] * 10_000], minlength=2_049) * copies
    assert count_planned_sequences(histogram, max_classes=96) * 2_048 < 1.02 * (
        histogram @ np.arange(2_049)
    )


@pytest.mark.parametrize(
    "vocabulary",
    [WORD_BPE, Vocabulary("byte_bpe_50k.json", 50_256)],
    ids=["words", "bytes"],
)
def test_document_tokens_round_trip_through_packed_sequences(
    spark, many_groups, vocabulary
):
    edge_case_text = "It's  ΟΔΟΣ İ é ́x a<|endoftext|>b <|startoftext|> '\ts 12\x0b3 ~ a~ J\u030c It'S. a., .a. Ab,"
    texts = [*generate_overlapping_texts(8, 30), edge_case_text]
    assigned_df = assign_to_sequences(
        tokenize_and_split(documents(spark, enumerate(texts)), vocabulary, 100), 100, 20
    ).cache()
    sequences = {
        row.sequence_id: row
        for row in build_sequences(assigned_df, 100, pad_id=7).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    for row in sequences.values():
        token_ids = np.frombuffer(row.ids, "<u4")
        assert len(token_ids) == (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 100
        )
        assert (
            sum(row.lengths) == row.n_tokens and (token_ids[row.n_tokens :] == 7).all()
        )

    reconstructed = [[] for _ in texts]
    for segment in assigned_df.orderBy("doc_id", "start").collect():
        assert segment.start == len(reconstructed[segment.doc_id])
        token_ids = np.frombuffer(sequences[segment.sequence_id].ids, "<u4")
        reconstructed[segment.doc_id] += token_ids[
            segment.offset : segment.offset + segment.length
        ].tolist()
    tokenizer = Tokenizer.from_str(vocabulary.read())
    assert reconstructed == [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, vocabulary.end_id]
        for t in texts
    ]


def test_duplicate_rows_and_null_ids_get_unique_positions(spark):
    segments_df = tokenize_and_split(
        documents(spark, [(None, None)] * 6 + [(1, "")] * 6), WORD_BPE, 4
    )
    assigned_rows = assign_to_sequences(
        segments_df.selectExpr("*", "'old' AS offset", "'kept' AS class"), 4
    ).collect()
    assert sorted((row.sequence_id, row.offset) for row in assigned_rows) == list(
        itertools.product(range(3), range(4))
    )
    assert Counter((row.doc_id, row["class"]) for row in assigned_rows) == {
        (None, "kept"): 6,
        (1, "kept"): 6,
    }


def test_rejects_segment_longer_than_sequence(spark):
    with pytest.raises(ValueError, match="no length"):
        assign_to_sequences(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, start long, length long"),
            8,
        )
