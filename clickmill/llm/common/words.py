"""Tokenize batches of text into flat arrays and fingerprint word n-grams."""

import re
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from clickmill.llm.common.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    binary_buffers,
    mix64,
    sizes_to_offsets,
    expand_ranges,
    find_runs,
)

_ALPHANUMERIC = np.array(
    [bool(re.match(rb"[0-9A-Za-z\x80-\xFF]", bytes([byte]))) for byte in range(256)]
)

# UTF-8 punctuation, symbol and emoji blocks: (lead byte, min second byte, max second byte, byte length).
_SYMBOL_BLOCKS = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0xAF, 3),
    (0xE3, 0x80, 0x80, 3),
    (0xF0, 0x9F, 0x9F, 4),
)


def non_space(data: np.ndarray) -> np.ndarray:
    """Return a byte mask selecting everything except ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a byte mask selecting ASCII letters, digits and all non-ASCII characters."""
    return _ALPHANUMERIC[data]


def unpunctuated(data: np.ndarray) -> np.ndarray:
    """Like :func:`alphanumeric`, but also treat typographic quotes, dashes, symbols and emoji as delimiters."""
    word_mask = alphanumeric(data)
    for lead_byte, low, high, length in _SYMBOL_BLOCKS:
        starts = np.flatnonzero(data == lead_byte)
        starts = starts[(data[starts + 1] >= low) & (data[starts + 1] <= high)]
        word_mask[starts[:, None] + np.arange(length)] = False
    return word_mask


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string's bytes that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values)
    ).view(np.int64)


class Words:
    """A tokenized batch of non-null texts, with words indexed consecutively across the batch.

    Text ``i`` contains the words in ``[offsets[i], offsets[i + 1])``. ``starts`` and ``ends`` are
    byte offsets into ``data``, where each text is newline-terminated. ``lower`` lowercases A-Z only.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = non_space,
        lower: bool = False,
    ) -> None:
        texts = (pc.ascii_lower(texts) if lower else texts).cast(pa.binary())
        self.data, self.text_starts = binary_buffers(
            pc.binary_join_element_wise(texts, b"", b"\n")
        )
        self._inside = is_word_byte(self.data)
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        tokens = binary_array(
            self.data[self._inside], sizes_to_offsets(self.ends - self.starts)
        )
        return pc.dictionary_encode(tokens)

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words, as bytes."""
        return self._encoded.dictionary

    @cached_property
    def codes(self) -> np.ndarray:
        """Each word's index in ``vocabulary``."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Concatenate all words with a space after each. Return the bytes and word offsets."""
        data, mask = self.data.copy(), self._inside.copy()
        data[self.ends], mask[self.ends] = 0x20, True
        return data[mask].tobytes(), sizes_to_offsets(self.ends - self.starts + 1)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within one text."""
        return expand_ranges(
            self.offsets[:-1], np.maximum(self.counts - length + 1, 0)
        )[1]

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)

    def characters_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets."""
        return byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)

    def character_spans(
        self, start_idx: np.ndarray, stop_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert half-open word ranges to start and end code point offsets within their texts."""
        text_offsets = self.characters_before(self.text_starts[self.owners[start_idx]])
        starts, ends = (
            self.characters_before(
                np.stack([self.starts[start_idx], self.ends[stop_idx - 1]])
            )
            - text_offsets
        )
        return starts, ends


def gram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of ``length`` consecutive values, indexed by start position."""
    hashes = hashes.view(np.uint64)
    count = max(len(hashes) - length + 1, 0)
    ngram_hashes = np.full(count, length, np.uint64)
    for offset in range(length):
        ngram_hashes ^= ngram_hashes >> 29
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + count]
    return mix64(ngram_hashes)


def winnow(
    words: Words, ngram_size: int, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word window's start, and the start and hash of its minimum-hash n-gram.

    Selection depends only on the window, so identical windows select the same n-gram at the same
    offset, and adjacent windows usually share one (Schleimer, Wilkerson and Aiken, 2003).
    """
    starts = words.window_starts(window_size)
    if not len(starts):
        return starts, starts, starts
    ngram_hashes = gram_hashes(words.hashes, ngram_size)
    min_positions = (
        starts
        + sliding_window_view(ngram_hashes, window_size - ngram_size + 1).argmin(
            axis=1
        )[starts]
    )
    return starts, min_positions, ngram_hashes[min_positions]


def compute_minhashes(words: Words, seed: int = 0, length: int = 5) -> np.ndarray:
    """Compute one MinHash per text. Exact duplicates always match, and near-duplicates usually do.

    Texts shorter than one shingle fall back to the sum of their word hashes.
    """
    minhashes = np.diff(sizes_to_offsets(words.hashes)[words.offsets])
    starts = words.window_starts(length)
    text_offsets, _ = find_runs(words.owners[starts])
    shingle_hashes = mix64(gram_hashes(words.hashes, length)[starts] + seed)
    minhashes[words.counts >= length] = np.minimum.reduceat(
        shingle_hashes, text_offsets
    )
    return minhashes


class FingerprintIndex:
    """An inverted index from fingerprints to the positions where they occur."""

    def __init__(self, fingerprints: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(fingerprints, kind="stable")
        self.fingerprints = fingerprints[order]
        self.positions = positions[order]
        # Nearly all lookups miss, and this prefilter rejects most of them without a binary search.
        self._mask = (1 << max(16, len(order).bit_length() + 3)) - 1
        self._present = np.zeros(self._mask + 1, bool)
        self._present[fingerprints & self._mask] = True

    def probe(
        self, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of matching fingerprints, and the start and size of their runs in ``positions``."""
        candidates = np.flatnonzero(self._present[fingerprints & self._mask])
        starts = np.searchsorted(self.fingerprints, fingerprints[candidates])
        sizes = (
            np.searchsorted(self.fingerprints, fingerprints[candidates], "right")
            - starts
        )
        return candidates[sizes > 0], starts[sizes > 0], sizes[sizes > 0]
