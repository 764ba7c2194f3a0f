"""Benchmark decontamination by winnowing.

Documents and benchmark items are fingerprinted with the minimum k-gram hash of every sliding window.
The two sets of fingerprints are joined, and each hit is extended word by word in both directions. A
shared window selects the same k-gram on both sides, so there are no false negatives, and the extension
compares the actual words, so there are no false positives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm.common.arrays import (
    bounded_slices,
    run_start_mask,
    coverage_mask,
    distinct,
    factorize,
    build_list_array,
    mix64,
    positions_in,
    expand_ranges,
    find_runs,
    build_struct_array,
    sum_by_code,
)
from clickmill.llm.common.batches import (
    BroadcastObject,
    apply_text_udf,
    row_hash,
    estimate_text_bytes,
    coerce_text,
)
from clickmill.llm.common.scratch import stored
from clickmill.llm.common.sieve import BloomFilter
from clickmill.llm.common.words import (
    FingerprintIndex,
    Words,
    alphanumeric,
    gram_hashes,
    winnow,
)
from clickmill.scaling.joins import salted_join

# A benchmark within this size is indexed once and broadcast; a larger one uses a shuffle join.
BROADCAST_TEXT_BYTES = 8 << 20

GRAM_WORDS = 6

_HITS_AT_ONCE = 250_000
_OVERLAP_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, end: long>>"


def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find every span where a document contains ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lower-cased. Items shorter than the window must match in full, and
    items with no words never match. Each output row has ``doc_id``, ``n_words``, ``n_hit``, the distinct
    ``item_ids`` as sorted strings, and the matched ``spans`` as code point offsets.

    Rows are checked independently, regardless of id. Items with a null id match but are not listed.
    """
    return _with_overlap(documents, benchmark, window).select("row.doc_id", "overlap.*")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows in which :func:`benchmark_overlaps` finds no overlap, keeping all columns."""
    return (
        _with_overlap(documents, benchmark, window)
        .filter(F.col("overlap.n_hit") == 0)
        .select("row.*")
    )


def _with_overlap(documents: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("A window needs at least one word")
    rows = documents.select(F.struct("*").alias("row"))
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), coerce_text().alias("text")
    )
    if estimate_text_bytes(items) <= BROADCAST_TEXT_BYTES:
        index = BroadcastObject(
            documents.sparkSession, _ItemIndex(items.toArrow(), window)
        )
        overlap = apply_text_udf(
            lambda texts: index.value.overlaps(texts), _OVERLAP_SCHEMA, "row.text"
        )
        return rows.withColumn("overlap", overlap)

    def match_candidates(texts: pa.Array, candidates: pa.ListArray) -> pa.StructArray:
        table = pa.Table.from_struct_array(candidates.flatten())
        return _ItemIndex(
            table.group_by(table.column_names, use_threads=False).aggregate([]), window
        ).overlaps(texts)

    keyed_rows = rows.withColumn("row_hash", row_hash())
    joined = keyed_rows.join(
        _candidate_items(keyed_rows, items, window), "row_hash", "left"
    )
    return joined.select(
        "row",
        apply_text_udf(
            match_candidates, _OVERLAP_SCHEMA, "row.text", F.col("items")
        ).alias("overlap"),
    )


def _candidate_items(keyed_rows: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Return, for each ``row_hash``, the ``items`` that share a fingerprint with the row's text.

    Row fingerprints are pruned with a Bloom filter of the benchmark's before the shuffle. Both joins are
    salted to handle skew, because a single leaked item may appear in a large part of the corpus.
    """
    span = apply_text_udf(
        lambda texts: pa.array(np.minimum(_words(texts).counts, window)), "long", "text"
    )
    items = stored(
        items.distinct().withColumns(
            {"span": span, "item": F.xxhash64("item_id", "text")}
        ),
        "items",
    )
    spans = [
        row.span for row in items.filter("span > 0").select("span").distinct().collect()
    ]

    def explode_fingerprints(text_col: str, sieve: BloomFilter | None = None) -> Column:
        return F.explode(
            apply_text_udf(
                partial(_fingerprint_lists, spans, sieve), "array<long>", text_col
            )
        ).alias("fingerprint")

    item_fingerprints = stored(
        items.select("item", explode_fingerprints("text")), "item-fingerprints"
    )
    row_fingerprints = stored(
        keyed_rows.select(
            "row_hash",
            explode_fingerprints(
                "row.text", BloomFilter(item_fingerprints, "fingerprint")
            ),
        ),
        "fingerprints",
    )
    pairs = stored(
        salted_join(row_fingerprints, item_fingerprints, ["fingerprint"])
        .select("row_hash", "item")
        .distinct(),
        "candidates",
    )
    candidates = salted_join(pairs, items, ["item"])
    return candidates.groupBy("row_hash").agg(
        F.collect_list(F.struct("item_id", "text")).alias("items")
    )


def _words(texts: pa.Array) -> Words:
    return Words(texts, alphanumeric, lower=True)


def _fingerprints(words: Words, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint positions and hashes that guarantee a hit in every shared run of ``span`` words."""
    _, positions, hashes = winnow(words, min(GRAM_WORDS, span), span)
    is_run_start = run_start_mask(positions)
    return positions[is_run_start], hashes[is_run_start]


def _fingerprint_lists(
    spans: list[int], sieve: BloomFilter | None, texts: pa.Array
) -> pa.ListArray:
    words = _words(texts)
    positions, hashes = np.hstack(
        [np.empty((2, 0), np.int64), *(_fingerprints(words, span) for span in spans)]
    )
    unique_idx, _ = factorize(hashes ^ mix64(words.owners[positions]))
    if sieve is not None:
        unique_idx = unique_idx[sieve.passes(hashes[unique_idx])]
    unique_idx = unique_idx[np.argsort(positions[unique_idx])]
    return build_list_array(
        words.owners[positions[unique_idx]], hashes[unique_idx], len(texts)
    )


def _pad_with_sentinels(
    words: Words, codes: np.ndarray, sentinel: int, pad_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes with ``pad_width`` sentinels around every text, and each word's padded position."""
    padded_pos = np.arange(len(words)) + (words.owners + 1) * pad_width
    padded_codes = np.full(
        len(words) + (len(words.counts) + 1) * pad_width, sentinel, np.int32
    )
    padded_codes[padded_pos] = codes
    return padded_codes, padded_pos


class _ItemIndex:
    """Benchmark items and their winnowed fingerprints, with one index per window length."""

    def __init__(self, items: pa.Table, window: int) -> None:
        items = items.sort_by("item_id")
        words = _words(items["text"].combine_chunks())
        ids = items["item_id"].combine_chunks()
        self._window = window
        self._vocabulary = words.vocabulary
        self._ids = ids.drop_null().unique()
        self._codes, padded_pos = _pad_with_sentinels(words, words.codes, -2, window)
        self._id_numbers, _ = _pad_with_sentinels(
            words, positions_in(ids, self._ids)[words.owners], -1, window
        )
        context_hashes = gram_hashes(mix64(self._codes.astype(np.int64)), 2 * window)
        spans = np.minimum(words.counts, window)
        self._by_span = {}
        for span in distinct(spans[spans > 0]).tolist():
            positions, hashes = _fingerprints(words, span)
            span_mask = spans[words.owners[positions]] == span
            positions = positions[span_mask]
            hashes = hashes[span_mask]
            # Deduplicate by item and context, or a repetitive item would multiply the hits of a repetitive text.
            unique_idx, _ = factorize(
                context_hashes[padded_pos[positions] - window]
                ^ mix64(words.owners[positions])
            )
            self._by_span[span] = FingerprintIndex(
                hashes[unique_idx], padded_pos[positions[unique_idx]]
            )

    def overlaps(self, texts: pa.Array) -> pa.StructArray:
        words = _words(texts)
        hits = np.zeros(len(words), bool)
        n_ids = max(len(self._ids), 1)
        text_item_keys = np.empty(0, np.int64)
        for run_starts, run_stops, ids in self._shared_runs(words):
            hits |= coverage_mask(run_starts, run_stops, len(words))
            text_item_keys = distinct(
                np.concatenate(
                    [text_item_keys, (words.owners[run_starts] * n_ids + ids)[ids >= 0]]
                )
            )
        hits = np.flatnonzero(hits)
        run_starts, run_lengths = find_runs(
            words.owners[hits], hits - np.arange(len(hits))
        )
        text_idx = words.owners[hits[run_starts]]
        start, end = words.character_spans(
            hits[run_starts], hits[run_starts] + run_lengths
        )
        return build_struct_array(
            n_words=words.counts,
            n_hit=sum_by_code(text_idx, run_lengths, len(texts)),
            item_ids=build_list_array(
                text_item_keys // n_ids,
                self._ids.take(text_item_keys % n_ids),
                len(texts),
            ),
            spans=build_list_array(
                text_idx, build_struct_array(start=start, end=end), len(texts)
            ),
        )

    def _shared_runs(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Join on fingerprints, extend the hits, and yield the runs that are at least one window long."""
        vocab_codes = positions_in(words.vocabulary, self._vocabulary)
        codes, padded_pos = _pad_with_sentinels(
            words, vocab_codes[words.codes], -1, self._window
        )
        for span, index in self._by_span.items():
            positions, hashes = _fingerprints(words, span)
            found, starts, sizes = index.probe(hashes)
            for batch in bounded_slices(sizes, _HITS_AT_ONCE):
                hits, entries = expand_ranges(starts[batch], sizes[batch])
                text_pos = positions[found[batch][hits]]
                item_pos = index.positions[entries]
                n_forward = self._agreement(
                    codes, padded_pos[text_pos], item_pos, range(span)
                )
                n_backward = self._agreement(
                    codes, padded_pos[text_pos], item_pos, range(-1, -span, -1)
                )
                is_match = (n_forward > 0) & (n_forward + n_backward >= span)
                yield (text_pos - n_backward)[is_match], (text_pos + n_forward)[
                    is_match
                ], self._id_numbers[item_pos[is_match]]

    def _agreement(
        self,
        codes: np.ndarray,
        text_pos: np.ndarray,
        item_pos: np.ndarray,
        offsets: range,
    ) -> np.ndarray:
        """Count the offsets at which the text and item words match, up to the first mismatch."""
        match_lengths = np.zeros(len(text_pos), np.int64)
        still_matching = np.ones(len(text_pos), bool)
        for offset in offsets:
            still_matching &= codes[text_pos + offset] == self._codes[item_pos + offset]
            match_lengths += still_matching
        return match_lengths
