"""Pack tokenised documents into fixed-length sequences with little padding.

A document is split only if it exceeds the sequence length. The histogram of piece lengths is solved
as a cutting-stock problem, which yields packing patterns and a repeat count for each. Pieces are then
ranked within each length class, and the rank determines a piece's pattern, sequence and position.
"""

import os
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickmill.llm.common.arrays import (
    binary_array,
    binary_buffers,
    sizes_to_offsets,
    positions_in,
    expand_ranges,
)
from clickmill.llm.common.batches import select_id_and_text, map_chunks
from clickmill.llm.common.scratch import stored
from clickmill.llm.common.words import Words
from clickmill.llm.cutting_stock import Plan, plan_sequences
from clickmill.scaling.scans import with_row_number

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 500_000
_WORDS_PER_CALL = 256
_WORD_SEPARATOR = " ~ "
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class Vocabulary(NamedTuple):
    """The path to a ``tokenizers`` file and its end-of-document token id.

    A relative ``path`` is resolved against ``TOKENIZER_DIR``. Set ``by_word`` for a tokenizer that
    drops whitespace and never merges across it: each distinct word is then encoded only once.
    """

    path: str
    end_id: int
    by_word: bool = False

    def read(self) -> str:
        return Path(os.environ.get("TOKENIZER_DIR", ""), self.path).read_text(
            encoding="utf-8"
        )


def tokenize_and_split(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = 2048
) -> DataFrame:
    """Tokenise each document, append the end token, and split it into pieces of at most ``capacity`` tokens.

    A piece has ``doc_id``, ``start``, ``length``, ``doc_tokens``, and its ``ids`` as little-endian uint32
    values. Null or empty text yields only the end token. Duplicate rows and null ids are preserved.
    """
    encoder = _Encoder(
        documents.sparkSession.sparkContext.broadcast(vocabulary.read()),
        vocabulary.by_word,
    )

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], vocabulary.end_id)
        doc_lengths = np.diff(offsets) + 1
        row_idx, piece_idx = expand_ranges(
            np.zeros_like(doc_lengths), -(-doc_lengths // capacity)
        )
        lengths = np.minimum(doc_lengths[row_idx] - piece_idx * capacity, capacity)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "start": piece_idx * capacity,
                "length": lengths,
                "doc_tokens": doc_lengths[row_idx],
                "ids": binary_array(
                    ids.view(np.uint8), sizes_to_offsets(lengths) * ID_TYPE.itemsize
                ).cast(pa.binary()),
            }
        )

    return map_chunks(select_id_and_text(documents), tokenize_batch, _PIECES_SCHEMA)


class _Encoder:
    """Per-task tokenizer that caches token ids by word."""

    def __init__(self, definition: Broadcast, by_word: bool) -> None:
        self._definition = definition
        self._by_word = by_word
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _one_by_one(self, strings: Sequence[str]) -> pa.Array:
        return pa.array(
            [self._ids(string).tobytes() for string in strings], pa.large_binary()
        )

    def _in_one_call(self, words: Sequence[str]) -> pa.Array:
        """Encode delimited words in one call, falling back to a call per word if the delimiter is ambiguous."""
        delimiter = self._ids(_WORD_SEPARATOR)
        ids = self._ids(_WORD_SEPARATOR.join([*words, ""]))
        if len(delimiter) != 1 or len(ends := np.flatnonzero(ids == delimiter)) != len(
            words
        ):
            return self._one_by_one(words)
        offsets = np.append(0, ends - np.arange(len(ends))) * ID_TYPE.itemsize
        return binary_array(np.delete(ids, ends).view(np.uint8), offsets)

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        cached_words = self._known_words[:_WORD_CACHE_SIZE]
        cached_ids = self._known_ids[:_WORD_CACHE_SIZE]
        word_idx = positions_in(cached_words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        uncached = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(cached_words) + np.arange(len(uncached))
        strings = uncached.cast(pa.string()).to_numpy(zero_copy_only=False)
        new_ids = (
            self._in_one_call(strings[i : i + _WORDS_PER_CALL])
            for i in range(0, len(uncached), _WORDS_PER_CALL)
        )
        self._known_words = pa.concat_arrays([cached_words, uncached])
        self._known_ids = pa.concat_arrays([cached_ids, *new_ids])
        return self._known_ids.take(cache_idx)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._by_word:
            data, offsets = binary_buffers(self._one_by_one(texts.to_pylist()))
            return data.view(ID_TYPE), offsets // ID_TYPE.itemsize
        can_normalise = np.array_equal(self._ids("Ab, Cd."), self._ids("ab , cd ."))
        words = Words(_normalise_texts(texts) if can_normalise else texts)
        data, offsets = binary_buffers(
            self._ids_of_words(words.vocabulary).take(words.codes)
        )
        return data.view(ID_TYPE), offsets[words.offsets] // ID_TYPE.itemsize


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII initials and split off trailing full stops and commas, for tokenizers that do so anyway."""
    words = Words(texts)
    data = words.data.copy()
    punct_idx = words.ends - 1

    def is_letter(positions: np.ndarray) -> np.ndarray:
        return (data[positions] | 0x20) - np.uint8(ord("a")) < 26

    data[words.starts[is_letter(words.starts) & is_letter(words.starts + 1)]] |= 0x20
    punct_idx = punct_idx[
        np.isin(data[punct_idx], list(b".,")) & is_letter(punct_idx - 1)
    ]
    return binary_array(
        np.insert(data, punct_idx, 0x20),
        words.text_starts + np.searchsorted(punct_idx, words.text_starts),
    )


def assign_to_sequences(
    pieces: DataFrame, capacity: int = 2048, max_classes: int = 256
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence; both start at 0 and leave no gaps.

    ``pieces`` needs ``doc_id``, ``start`` and ``length``; other columns are passed through. Lengths are
    rounded up to at most ``max_classes`` widths for planning. Ties are broken by ``doc_id`` and ``start``.
    """
    pieces = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("piece"))
    pieces = stored(
        pieces.withColumn("piece_no", F.monotonically_increasing_id()), "pieces"
    )
    piece_lengths = pieces.select(
        "piece_no", "piece.doc_id", "piece.start", "piece.length"
    )
    plan = plan_sequences(_histogram(piece_lengths, capacity), max_classes)

    length_to_class = F.lit(np.searchsorted(plan.widths, np.arange(capacity + 1)))
    classified = piece_lengths.withColumn(
        "class", F.get(length_to_class, F.col("length").cast("int"))
    )
    ranked = with_row_number(
        classified, "rank", ["length", "doc_id", "start", "piece_no"], ["class"]
    )
    relative_rank = F.col("rank") - 1 - F.col("first_rank")
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("class"), "rank")
    assignments = (
        ranked.join(
            F.broadcast(_build_pattern_allocations(pieces.sparkSession, plan)), "class"
        )
        .filter(
            (relative_rank >= 0)
            & (relative_rank < F.col("uses") * F.col("per_sequence"))
        )
        .withColumn(
            "sequence_id", F.col("first_sequence") + relative_rank % F.col("uses")
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - F.col("length"))
    )
    assigned_pieces = pieces.join(
        assignments.select("piece_no", "sequence_id", "offset").hint("shuffle_hash"),
        "piece_no",
    )
    return assigned_pieces.select("piece.*", "sequence_id", "offset")


def _histogram(piece_lengths: DataFrame, capacity: int) -> np.ndarray:
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for value, count in piece_lengths.groupBy(length).count().collect():
        histogram[value] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _build_pattern_allocations(spark: SparkSession, plan: Plan) -> DataFrame:
    """Build a lookup table of the rank range allocated to each pattern within each length class.

    There are at most three patterns per class, so the table size is bounded by the number of classes.
    """
    slot_counts = plan.patterns * plan.uses[:, None]
    patterns, classes = np.nonzero(slot_counts)
    allocations = {
        "class": classes,
        "first_rank": (np.cumsum(slot_counts, axis=0) - slot_counts)[patterns, classes],
        "per_sequence": plan.patterns[patterns, classes],
        "first_sequence": sizes_to_offsets(plan.uses)[patterns],
        "uses": plan.uses[patterns],
    }
    return spark.createDataFrame(pa.table(allocations))


def build_sequences(
    assigned_pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate assigned pieces into one row per ``sequence_id``, with its token ``ids`` and piece ``lengths``.

    A sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
    padded = F.rpad(
        ids,
        (length * ID_TYPE.itemsize).cast("int"),
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        F.col("pieces.length").alias("lengths"),
        "n_tokens",
    )
