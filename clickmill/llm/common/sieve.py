"""Bloom filter for dropping non-matching join keys before a shuffle."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum filter size. The false positive rate rises beyond roughly ten million keys.
MAX_SIEVE_BYTES = 16 << 20

_KEYS_PER_WORD = 2

# A key's low bits select three bits within a 64-bit word, and its remaining bits select the word.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12), 18


class BloomFilter:
    """A broadcast Bloom filter over a column of 64-bit hashes, built with a per-word Spark aggregation."""

    def __init__(self, rows: DataFrame, column: str) -> None:
        n_words = min(rows.count() // _KEYS_PER_WORD + 1, MAX_SIEVE_BYTES // 8)
        offsets = F.array(
            *(F.shiftrightunsigned(column, shift) % 64 for shift in _BIT_SHIFTS)
        )
        bits = rows.select(
            F.shiftrightunsigned(column, _WORD_SHIFT) % n_words, F.explode(offsets)
        ).toDF("word", "bit")
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.col("bit").cast("int")
        )
        word_masks = bits.groupBy("word").agg(F.bit_or(mask).alias("mask")).toArrow()
        words = np.zeros(n_words, np.int64)
        words[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
        self._words = rows.sparkSession.sparkContext.broadcast(words.view(np.uint64))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        words, hashes = self._words.value, hashes.view(np.uint64)
        masks = np.bitwise_or.reduce(
            [np.uint64(1) << (hashes >> shift & 63) for shift in _BIT_SHIFTS]
        )
        return words[(hashes >> _WORD_SHIFT) % len(words)] & masks == masks
