"""Find license texts and notices in documents.

The templates' winnowed fingerprints form an inverted index. Every word trigram of a document is looked
up in it, and hits that agree on a template and start offset (diagonal) form a candidate. A banded local
alignment around that diagonal then determines the template's coverage and the location of the match.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.llm.common.arrays import (
    build_list_array,
    positions_in,
    expand_ranges,
    find_runs,
    build_struct_array,
)
from clickmill.llm.common.batches import BroadcastObject, apply_text_udf
from clickmill.llm.common.words import (
    FingerprintIndex,
    Words,
    gram_hashes,
    unpunctuated,
    winnow,
)
from clickmill.llm.license_templates import TEMPLATES, Template

GRAM_WORDS = 3

# Winnowing guarantee threshold: any run of this many template words contains a fingerprint.
GUARANTEED_WORDS = 5

MAX_TEMPLATE_BYTES = 32 << 20

_MAX_DRIFT = 32
_MATCH, _MISMATCH, _GAP = 2, -1, 1
_MATCHES_SCHEMA = "array<struct<license: string, form: string, coverage: double, start: long, end: long>>"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Return one row per match: ``doc_id``, ``license``, ``form``, ``coverage``, ``start`` and ``end``.

    Offsets are in code points. Coverage is the fraction of template words that were aligned, ignoring
    case, punctuation and layout. Where matches overlap, the best is kept, with ties going to the earlier
    template. A document with no match, such as a null text, produces one row that is null except for
    its id. Rows are scanned independently, regardless of id.
    """
    if sum(len(template.text.encode()) for template in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            "The templates are too large to broadcast; scan for them in several parts"
        )
    index = BroadcastObject(
        documents.sparkSession, _TemplateIndex(templates, min_coverage)
    )
    return documents.select(
        "doc_id",
        F.inline_outer(
            apply_text_udf(
                lambda texts: index.value.scan(texts), _MATCHES_SCHEMA, "text"
            )
        ),
    )


def banded_alignment(match_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the template and text positions of matching words in the best banded Smith-Waterman alignment.

    ``match_matrix[i, d]`` is true if word ``i`` of the template equals word ``i + d`` of the text.
    """
    match_scores = np.where(match_matrix, _MATCH, _MISMATCH)
    gap_penalties = np.arange(match_matrix.shape[1]) * _GAP
    scores = np.zeros((len(match_matrix) + 1, match_matrix.shape[1] + 1), np.int64)
    for row, row_match_scores in enumerate(match_scores):
        from_prev_row = np.maximum(
            np.maximum(scores[row, :-1] + row_match_scores, scores[row, 1:] - _GAP), 0
        )
        scores[row + 1, :-1] = (
            np.maximum.accumulate(from_prev_row + gap_penalties) - gap_penalties
        )

    pairs = []
    row, col = np.unravel_index(scores.argmax(), scores.shape)
    while score := scores[row, col]:
        if score == scores[row - 1, col] + match_scores[row - 1, col]:
            row -= 1
            if match_matrix[row, col]:
                pairs.append((row, row + col))
        elif score == scores[row - 1, col + 1] - _GAP:
            row, col = row - 1, col + 1
        else:
            col -= 1
    template_pos, text_pos = np.array(pairs[::-1], np.int64).reshape(-1, 2).T
    return template_pos, text_pos


class _Match(NamedTuple):
    """A template match that sorts best first: ``demerit`` counts missing and extra words minus matched words."""

    demerit: int
    template: int
    first: int
    stop: int
    coverage: float


def _words(texts: pa.Array) -> Words:
    return Words(texts, unpunctuated, lower=True)


class _TemplateIndex:
    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        words = _words(pa.array([template.text for template in templates], pa.string()))
        if not templates or words.counts.min() < GRAM_WORDS:
            raise ValueError(
                f"There must be templates, each of at least {GRAM_WORDS} words"
            )
        self._licenses, self._forms, _ = map(pa.array, zip(*templates))
        self._min_coverage = min_coverage
        self._vocabulary = words.vocabulary
        self._owners = words.owners
        self._offsets = words.offsets
        self._codes = words.codes
        self._required = np.zeros(len(words), bool)
        for brace_match in re.finditer(rb"\{[^{}]*\}", words.data.tobytes()):
            self._required[
                slice(*np.searchsorted(words.starts, brace_match.span()))
            ] = True

        gram_starts = words.window_starts(GRAM_WORDS)
        short_template_grams = gram_starts[
            words.counts[words.owners[gram_starts]] < 2 * GUARANTEED_WORDS
        ]
        fingerprint_pos = np.union1d(
            winnow(words, GRAM_WORDS, GUARANTEED_WORDS)[1], short_template_grams
        )
        self._index = FingerprintIndex(
            gram_hashes(words.hashes, GRAM_WORDS)[fingerprint_pos], fingerprint_pos
        )
        # Scattered edits leave about min_coverage**GRAM_WORDS of the fingerprints intact; require half that many hits.
        self._needed_hits = (
            np.bincount(words.owners[fingerprint_pos]) * min_coverage**GRAM_WORDS / 2
        )

    def scan(self, texts: pa.Array) -> pa.ListArray:
        words = _words(texts)
        found, starts, sizes = self._index.probe(gram_hashes(words.hashes, GRAM_WORDS))
        vocab_codes = positions_in(words.vocabulary, self._vocabulary)
        matches, alignment_cache = [], {}
        for first, count in zip(*find_runs(words.owners[found])):
            text_idx = words.owners[found[first]]
            offset, end = words.offsets[text_idx : text_idx + 2]
            hits, entries = expand_ranges(
                starts[first : first + count], sizes[first : first + count]
            )
            text_pos = found[first + hits] - offset
            index_pos = self._index.positions[entries]
            text_matches = _drop_overlapping_matches(
                self._align(
                    vocab_codes[words.codes[offset:end]],
                    text_pos,
                    index_pos,
                    alignment_cache,
                ),
                end - offset,
            )
            matches += [
                (
                    offset + match.first,
                    offset + match.stop,
                    match.template,
                    match.coverage,
                )
                for match in text_matches
            ]

        *int_columns, coverage = np.array(sorted(matches)).reshape(-1, 4).T
        match_starts, match_stops, template_ids = np.array(int_columns, np.int64)
        start, end = words.character_spans(match_starts, match_stops)
        license = self._licenses.take(template_ids)
        form = self._forms.take(template_ids)
        values = build_struct_array(
            license=license, form=form, coverage=coverage, start=start, end=end
        )
        return build_list_array(words.owners[match_starts], values, len(texts))

    def _align(
        self,
        text_codes: np.ndarray,
        text_pos: np.ndarray,
        index_pos: np.ndarray,
        cache: dict,
    ) -> Iterator[_Match]:
        """Align one text with each template that has enough hits, memoising alignments in ``cache``."""
        template_ids = self._owners[index_pos]
        diagonals = text_pos - (index_pos - self._offsets[template_ids])
        order = np.lexsort((diagonals, template_ids))
        is_present = (
            np.bincount(text_codes[text_codes >= 0], minlength=len(self._vocabulary))
            > 0
        )
        for first, count in zip(*find_runs(template_ids[order])):
            template_id = template_ids[order[first]]
            hit_diagonals = diagonals[order[first : first + count]]
            template_slice = slice(*self._offsets[template_id : template_id + 2])
            template = self._codes[template_slice]
            required = self._required[template_slice]
            if not self._suffices(is_present[template], required):
                continue
            band_radius = min(len(template) // 3, _MAX_DRIFT)
            support = np.searchsorted(
                hit_diagonals, hit_diagonals + band_radius, "right"
            ) - np.searchsorted(hit_diagonals, hit_diagonals - band_radius)
            # Matched words are masked out so that later diagonals only find additional occurrences.
            pad_width = len(template) + band_radius
            unmatched_codes = np.pad(text_codes, pad_width, constant_values=-1)
            candidates, votes = np.unique(
                hit_diagonals[support >= self._needed_hits[template_id]],
                return_counts=True,
            )
            for diagonal in candidates[np.argsort(-votes, kind="stable")]:
                region = unmatched_codes[pad_width + diagonal - band_radius :][
                    : len(template) + 2 * band_radius
                ]
                match_matrix = (
                    sliding_window_view(region, 2 * band_radius + 1)
                    == template[:, None]
                )
                if not self._suffices(match_matrix.any(axis=1), required):
                    continue
                if (key := (template_id, match_matrix.tobytes())) not in cache:
                    cache[key] = banded_alignment(match_matrix)
                template_pos, region_pos = cache[key]
                if self._suffices(
                    np.bincount(template_pos, minlength=len(template)) > 0, required
                ):
                    region[region_pos] = -1
                    start = diagonal - band_radius + region_pos[0]
                    stop = diagonal - band_radius + region_pos[-1] + 1
                    penalty = len(template) + stop - start - 3 * len(template_pos)
                    yield _Match(
                        penalty,
                        template_id,
                        start,
                        stop,
                        len(template_pos) / len(template),
                    )

    def _suffices(self, matched: np.ndarray, required: np.ndarray) -> bool:
        return (
            matched.any()
            and matched[required].all()
            and matched.mean() >= self._min_coverage
        )


def _drop_overlapping_matches(
    matches: Iterator[_Match], n_words: int
) -> Iterator[_Match]:
    is_covered = np.zeros(n_words, bool)
    for match in sorted(matches):
        if is_covered[match.first : match.stop].mean() < 0.5:
            is_covered[match.first : match.stop] = True
            yield match
