"""Substring deduplication with sharded Aho-Corasick automata.

1. Winnowing selects one n-gram in each word window as its *anchor*. Anchors are counted across the
   corpus. A window with a unique anchor cannot be a duplicate; any other is assigned to its *owner*,
   the first document containing its anchor. All occurrences of a window therefore share an owner.
2. A second pass splits documents into *excerpts*, runs of windows with the same owner. Excerpts are
   hash-partitioned by owner, so each text is scanned only by automata that can match it.
3. Each shard verifies its recurring passages word by word, compiles them into automata, and scans
   its excerpts in corpus order. Every occurrence after the first is a repeat.

An owner too large for one shard, such as a heavily duplicated page, is salted across several. The first
occurrences within each of those shards then go through step 3 again, partitioned by text.
"""

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm.common.arrays import (
    binary_array,
    bounded_slices,
    run_start_mask,
    coverage_mask,
    factorize,
    build_list_array,
    merge_spans,
    sizes_to_offsets,
    find_runs,
    build_struct_array,
    sum_by_code,
)
from clickmill.llm.common.batches import (
    CORPUS_ORDER_KEY,
    select_id_and_text,
    group_into_blocks,
    partition_count,
    apply_text_udf,
    place,
    repartition_and_group,
)
from clickmill.llm.common.parcels import (
    MESSAGE_SCHEMA,
    MessageRouter,
    align_responses,
    receive,
)
from clickmill.llm.common.scratch import stored
from clickmill.llm.common.words import Words, gram_hashes, winnow
from clickmill.scaling.joins import lookup_join

SHARD_WORDS = 200_000
AUTOMATON_BYTES = 500_000

# Longer runs of windows are split into multiple excerpts or passages. This does not affect the result.
RUN_WINDOWS = 1_000

_ANCHOR_WORDS = 8
_BLOCKS_PER_ANCHOR_GROUP = 8
_EXCERPTS_SCHEMA = "rank long, version long, start long, n_words long, text binary"
_CLEANED_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeats(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that has an earlier occurrence.

    Words are split on ASCII whitespace and compared exactly. An occurrence is earlier if it is in a
    document with a smaller id, or starts at a lower offset in the same document. Windows are matched
    against the original input. Each output row has ``doc_id``, the remaining ``text``, ``n_words``,
    ``n_removed``, and the ``removed`` spans as code point offsets into the input. Removing a word
    also removes its trailing whitespace.

    Null ids sort last. Different texts with the same id are ordered by hash. Rows with the same id and
    text are treated as one document, and each receives the same result. A null text has no words.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    rows = select_id_and_text(documents, *place())
    repeats = _find_repeats(
        stored(_find_candidate_excerpts(rows, window), "excerpts"), window
    )
    repeats_by_document = repeats.groupBy(*CORPUS_ORDER_KEY).agg(
        F.collect_list(F.struct("start", "n_words")).alias("repeats")
    )
    cleaned = apply_text_udf(
        _remove_repeated_spans, _CLEANED_SCHEMA, "text", F.col("repeats")
    )
    # Repeats scale with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    rows_with_repeats = rows.join(
        repeats_by_document.hint("shuffle_hash"), CORPUS_ORDER_KEY, "left"
    )
    return rows_with_repeats.select("doc_id", cleaned.alias("cleaned")).select(
        "doc_id", "cleaned.*"
    )


class _AnchoredBlock:
    """A block of documents in corpus order, with its sorted distinct anchors."""

    def __init__(self, block: pa.Table, window: int) -> None:
        block = block.sort_by([(name, "ascending") for name in CORPUS_ORDER_KEY])
        self.documents = block.filter(
            run_start_mask(*(block[name].to_numpy() for name in CORPUS_ORDER_KEY))
        )
        self.words = Words(self.documents["text"].combine_chunks())
        self.windows, anchor_positions, hashes = winnow(
            self.words, min(_ANCHOR_WORDS, window), window
        )
        run_starts, self._windows_per_pick = find_runs(anchor_positions)
        self.anchors, first_indices, self._codes, self.counts = np.unique(
            hashes[run_starts],
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        self.first_ranks = self.documents["rank"].to_numpy()[
            self.words.owners[anchor_positions[run_starts[first_indices]]]
        ]

    def by_window(self, anchor_values: np.ndarray) -> np.ndarray:
        return np.repeat(anchor_values[self._codes], self._windows_per_pick)


def _find_candidate_excerpts(rows: DataFrame, window: int) -> DataFrame:
    """Return the excerpts that may occur more than once, each with its ``owner``."""
    blocks, n_blocks = group_into_blocks(rows)
    block_router = MessageRouter(n_blocks)
    anchor_router = MessageRouter(partition_count(n_blocks, _BLOCKS_PER_ANCHOR_GROUP))

    def emit_anchor_counts(key: tuple, documents: pa.Table) -> pa.Table:
        block = _AnchoredBlock(documents, window)
        partition_ids = block.anchors % anchor_router.count
        return anchor_router.send(
            key[0].as_py(),
            partition_ids,
            block.anchors,
            block.counts,
            block.first_ranks,
        )

    def assign_owners(key: tuple, messages: pa.Table) -> pa.Table:
        senders, anchors, counts, ranks = receive(messages, 3)
        first_indices, codes = factorize(anchors)
        owners = ranks[first_indices]
        np.minimum.at(owners, codes, ranks)
        is_recurring = (sum_by_code(codes, counts, len(first_indices)) > 1)[codes]
        return block_router.send(
            key[0].as_py(), senders, is_recurring, owners[codes] * is_recurring
        )

    def extract_excerpts(documents: pa.Table, messages: pa.Table) -> pa.Table:
        block = _AnchoredBlock(documents, window)
        is_recurring, owners = map(
            block.by_window,
            align_responses(messages, block.anchors % anchor_router.count, 2),
        )
        windows = block.windows[is_recurring == 1]
        owners = owners[is_recurring == 1]
        text_indices = block.words.owners[windows]
        segment_ids = (windows - block.words.offsets[text_indices]) // RUN_WINDOWS
        run_starts, run_lengths = find_runs(
            text_indices, segment_ids, owners, windows - np.arange(len(windows))
        )
        excerpts = _build_excerpt_table(
            block.documents,
            block.words,
            windows[run_starts],
            windows[run_starts] + run_lengths + window - 1,
        )
        return excerpts.append_column("owner", pa.array(owners[run_starts]))

    anchor_counts = anchor_router.gather(
        blocks.applyInArrow(emit_anchor_counts, MESSAGE_SCHEMA)
    )
    owners = block_router.gather(
        anchor_counts.applyInArrow(assign_owners, MESSAGE_SCHEMA)
    )
    return blocks.cogroup(owners).applyInArrow(
        extract_excerpts, f"{_EXCERPTS_SCHEMA}, owner long"
    )


def _build_excerpt_table(
    sources: pa.Table,
    words: Words,
    starts: np.ndarray,
    stops: np.ndarray,
    with_text: bool = True,
) -> pa.Table:
    """Build an ``_EXCERPTS_SCHEMA`` table from word spans of the source documents or excerpts."""
    row_indices = words.owners[starts]
    base_offsets = (
        sources["start"].to_numpy()[row_indices]
        if "start" in sources.column_names
        else 0
    )
    texts = [None] * len(row_indices)
    if with_text:
        spaced_text, byte_offsets = words.spaced()
        texts = [
            spaced_text[start:end]
            for start, end in zip(
                byte_offsets[starts].tolist(), byte_offsets[stops].tolist()
            )
        ]
    return pa.table(
        {
            **{name: sources[name].take(row_indices) for name in CORPUS_ORDER_KEY},
            "start": base_offsets + starts - words.offsets[row_indices],
            "n_words": stops - starts,
            "text": pa.array(texts, pa.binary()),
        }
    )


def _find_repeats(excerpts: DataFrame, window: int) -> DataFrame:
    """Return the word spans that duplicate earlier text. Spans may overlap."""
    skewed_owners = (
        excerpts.groupBy("owner")
        .agg(F.ceil(F.sum("n_words") / SHARD_WORDS).alias("salts"))
        .filter(F.col("salts") > 1)
    )
    salted = lookup_join(excerpts, skewed_owners, ["owner"], "left")
    salt = F.pmod(F.xxhash64(*CORPUS_ORDER_KEY, "start"), "salts")
    first_pass = _scan_shards(
        salted, F.xxhash64("owner", salt), F.col("salts").isNotNull(), window
    )
    unresolved = first_pass.filter(F.col("text").isNotNull())
    second_pass = _scan_shards(unresolved, F.xxhash64("text"), F.lit(False), window)
    return first_pass.filter(F.col("text").isNull()).unionByName(second_pass)


def _scan_shards(
    excerpts: DataFrame, shard_key: Column, is_partial: Column, window: int
) -> DataFrame:
    n_shards = partition_count(
        excerpts.agg(F.sum("n_words")).first()[0] or 0, SHARD_WORDS
    )
    sharded = excerpts.select(
        *CORPUS_ORDER_KEY,
        "start",
        "text",
        is_partial.alias("is_partial"),
        F.pmod(shard_key, F.lit(n_shards)).alias("shard"),
    )
    results = repartition_and_group(sharded, "shard", n_shards).applyInArrow(
        lambda shard: _scan_shard(shard, window), _EXCERPTS_SCHEMA
    )
    return stored(results, "repeats")


def _scan_shard(excerpts: pa.Table, window: int) -> pa.Table:
    """Return one shard's repeats (with null text) and unresolved windows (with text).

    A window is unresolved if another shard may contain an earlier occurrence.
    """
    excerpts = excerpts.sort_by(
        [(name, "ascending") for name in (*CORPUS_ORDER_KEY, "start")]
    )
    words = Words(excerpts["text"].combine_chunks())
    is_repeat = np.zeros(len(words), bool)
    for starts, stops in _later_occurrences(words, *_recurring_passages(words, window)):
        is_repeat |= coverage_mask(starts, stops - window + 1, len(words))
    windows = words.window_starts(window)
    repeat_starts = windows[is_repeat[windows]]
    unresolved_starts = windows[
        ~is_repeat[windows] & excerpts["is_partial"].to_numpy()[words.owners[windows]]
    ]
    return pa.concat_tables(
        [
            _build_excerpt_table(
                excerpts,
                words,
                *merge_spans(repeat_starts, repeat_starts + window),
                with_text=False,
            ),
            _build_excerpt_table(
                excerpts, words, unresolved_starts, unresolved_starts + window
            ),
        ]
    )


def _recurring_passages(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop word indices of one occurrence of each recurring passage.

    Windows that always occur consecutively are merged, so every occurrence of a recurring window falls
    within an occurrence of its passage, and a duplicated page yields one pattern instead of thousands.
    """
    windows = words.window_starts(window)
    first_indices, codes = factorize(gram_hashes(words.hashes, window)[windows])
    representatives = windows[first_indices][codes]
    is_exact_match = np.ones(len(windows), bool)
    for offset in range(window):
        is_exact_match &= (
            words.codes[windows + offset] == words.codes[representatives + offset]
        )
    # A window that matches its representative only by hash collision may still have its own duplicates.
    collisions = windows[~is_exact_match]
    windows = windows[is_exact_match]
    representatives = representatives[is_exact_match]

    counts = np.bincount(representatives, minlength=len(words))
    is_continuation = (
        (np.diff(windows) == 1)
        & (np.diff(representatives) == 1)
        & (np.diff(words.owners[windows]) == 0)
    )
    continuation_counts = np.bincount(
        representatives[1:][is_continuation], minlength=len(words)
    )
    recurring = np.flatnonzero(counts > 1)
    extends_previous = (continuation_counts[recurring] == counts[recurring]) & (
        counts[recurring - 1] == counts[recurring]
    )
    starts, run_lengths = find_runs(
        np.cumsum(~extends_previous), recurring // RUN_WINDOWS
    )
    starts = np.concatenate([recurring[starts], collisions])
    return (
        starts,
        starts + np.concatenate([run_lengths, np.ones_like(collisions)]) + window - 1,
    )


def _later_occurrences(
    words: Words, starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compile the passages into size-bounded automata and yield all but the first match of each passage."""
    spaced_text, byte_offsets = words.spaced()
    # Latin-1 decodes each byte to one character. Padding patterns with spaces ensures whole-word matches.
    haystack = " " + spaced_text.decode("latin-1")
    text_bounds = byte_offsets[words.offsets].tolist()
    for batch in bounded_slices(
        byte_offsets[stops] - byte_offsets[starts], AUTOMATON_BYTES
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_id in range(batch.start, batch.stop):
            automaton.add_word(
                haystack[
                    byte_offsets[starts[passage_id]] : byte_offsets[stops[passage_id]]
                    + 1
                ],
                passage_id,
            )
        automaton.make_automaton()
        matches = [
            (start + end, passage_id)
            for start, stop in zip(text_bounds, text_bounds[1:])
            for end, passage_id in automaton.iter(haystack[start : stop + 1])
        ]
        ends, passage_ids = np.array(matches).T
        repeat_indices = np.delete(np.arange(len(ends)), factorize(passage_ids)[0])
        ends = np.searchsorted(byte_offsets, ends[repeat_indices])
        yield ends - (stops - starts)[passage_ids[repeat_indices]], ends


def _remove_repeated_spans(texts: pa.Array, repeats: pa.ListArray) -> pa.StructArray:
    """Remove the repeated words and their trailing whitespace from the texts."""
    words, spans = Words(texts), repeats.flatten()
    text_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(repeats).fill_null(0).to_numpy()
    )
    starts = words.offsets[text_indices] + spans.field("start").to_numpy()
    removed_words = np.flatnonzero(
        coverage_mask(starts, starts + spans.field("n_words").to_numpy(), len(words))
    )
    starts, run_lengths = find_runs(
        words.owners[removed_words], removed_words - np.arange(len(removed_words))
    )
    starts, stops, text_indices = (
        removed_words[starts],
        removed_words[starts] + run_lengths,
        words.owners[removed_words[starts]],
    )

    text_ends = words.text_starts[1:] - 1
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[stops], text_ends[text_indices]
    )
    drop_mask = coverage_mask(byte_starts, byte_ends, len(words.data))
    drop_mask[text_ends] = True
    output_sizes = (
        text_ends
        - words.text_starts[:-1]
        - sum_by_code(text_indices, byte_ends - byte_starts, len(texts))
    )
    base_offsets, char_starts, char_ends = map(
        words.characters_before,
        (words.text_starts[text_indices], byte_starts, byte_ends),
    )
    return build_struct_array(
        text=binary_array(words.data[~drop_mask], sizes_to_offsets(output_sizes)).cast(
            pa.string()
        ),
        n_words=words.counts,
        n_removed=sum_by_code(text_indices, run_lengths, len(texts)),
        removed=build_list_array(
            text_indices,
            build_struct_array(
                start=char_starts - base_offsets, end=char_ends - base_offsets
            ),
            len(texts),
        ),
    )
