"""Tests for the Bloom filter used to prefilter large joins."""

import numpy as np
import pytest

from clickmill.llm.common import sieve


@pytest.mark.parametrize(
    ("n_keys", "max_bytes", "most_strangers"),
    [(5_000, 1 << 20, 0.01), (5_000, 4_096, 0.1), (0, 8, 0)],
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, monkeypatch, n_keys, max_bytes, most_strangers
):
    monkeypatch.setattr(sieve, "MAX_SIEVE_BYTES", max_bytes)
    keys_df = spark.range(n_keys).selectExpr("xxhash64(id) AS word")
    bloom_filter = sieve.BloomFilter(keys_df, "word")
    assert bloom_filter.passes(keys_df.toArrow()["word"].to_numpy()).all()
    assert (
        bloom_filter.passes(
            np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)
        ).mean()
        <= most_strangers
    )
