"""Encode texts as word ids and aggregate bigram and word counts.

In Chinese restaurant process terms, each bigram is a dish in the restaurant of its context word.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickmill.llm.common.arrays import dense_ranks, factorize, mix64, sum_by_code
from clickmill.llm.common.batches import group_into_blocks, partition_count
from clickmill.llm.common.parcels import (
    MESSAGE_SCHEMA,
    MessageRouter,
    align_responses,
    build_group_row,
    map_rows,
    pack,
    receive,
    unpack,
)
from clickmill.llm.common.scratch import stored
from clickmill.llm.common.words import Words, hash_strings
from clickmill.llm.pitman_yor.restaurants import Prior

# The end-of-document token also serves as the context of a document's first word.
END = 0

_BLOCKS_PER_BIGRAM_GROUP = 2
_BLOCKS_PER_WORD_GROUP = 4


class PartitionLayout(NamedTuple):
    """Partitioning of blocks, words and bigrams. A word id encodes its group and its index within that group."""

    blocks: MessageRouter
    words: MessageRouter
    dishes: MessageRouter

    def word_groups(self, ids: np.ndarray) -> np.ndarray:
        return ids % self.words.count

    def places(self, ids: np.ndarray) -> np.ndarray:
        return ids // self.words.count

    def dish_groups(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        return mix64(mix64(words) + contexts) % self.dishes.count


def encode(rows: DataFrame) -> tuple[DataFrame, PartitionLayout]:
    """Encode and store each document block as word ids. Frequent words get small ids, which pack compactly."""
    text_blocks, n_blocks = group_into_blocks(rows)
    layout = PartitionLayout(
        *(
            MessageRouter(partition_count(n_blocks, n))
            for n in (1, _BLOCKS_PER_WORD_GROUP, _BLOCKS_PER_BIGRAM_GROUP)
        )
    )

    def build_vocabulary(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = Words(block["text"].combine_chunks(), lower=True)
        hashes, codes = np.unique(hash_strings(words.vocabulary), return_inverse=True)
        return hashes, codes[words.codes], words.offsets

    def request_word_ids(key: tuple, block: pa.Table) -> pa.Table:
        hashes, codes, _ = build_vocabulary(block)
        return layout.words.send(
            key[0].as_py(), layout.word_groups(hashes), hashes, np.bincount(codes)
        )

    def assign_word_ids(key: tuple, messages: pa.Table) -> pa.Table:
        senders, hashes, counts = receive(messages, 2)
        first_idx, codes = factorize(hashes)
        ranks = np.argsort(
            np.argsort(-sum_by_code(codes, counts, len(first_idx)), kind="stable")
        )
        return layout.blocks.send(
            key[0].as_py(),
            senders,
            (ranks[codes] + 1) * layout.words.count + key[0].as_py(),
        )

    def encode_block(key: tuple, block: pa.Table, messages: pa.Table) -> pa.Table:
        hashes, codes, offsets = build_vocabulary(block)
        (ids,) = align_responses(messages, layout.word_groups(hashes), 1)
        metadata = [
            block["doc_id"].fill_null(0),
            block["doc_id"].is_null(),
            block["is_training"],
        ]
        documents = pack(
            [*(column.to_numpy() for column in metadata), np.diff(offsets) + 1]
        )
        return build_group_row(
            key,
            documents=documents,
            tokens=pack([np.insert(ids[codes], offsets[1:], END)]),
        )

    ids = layout.words.gather(
        text_blocks.applyInArrow(request_word_ids, MESSAGE_SCHEMA)
    ).applyInArrow(assign_word_ids, MESSAGE_SCHEMA)
    schema = "address long, documents binary, tokens binary"
    return (
        stored(
            text_blocks.cogroup(layout.blocks.gather(ids)).applyInArrow(
                encode_block, schema
            ),
            "tokens",
        ),
        layout,
    )


def extract_bigrams(
    tokens: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted word ids, its sorted distinct bigrams as indices into them, and each token's bigram index."""
    ids, codes = dense_ranks(tokens)
    bigrams, token_to_bigram = dense_ranks(np.roll(codes, 1) * len(ids) + codes)
    contexts = bigrams // len(ids)
    return ids, contexts, bigrams - contexts * len(ids), token_to_bigram


def hash_bigrams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(contexts) + words


def count_bigrams(
    blocks: DataFrame, layout: PartitionLayout, prior: Prior
) -> DataFrame:
    """Count training bigrams per group, split into ``singles`` (always one table) and ``repeated`` with initial ``tables``."""

    def emit_partial_counts(
        block_id: int, documents: pa.Scalar, tokens: pa.Scalar
    ) -> pa.Table:
        *_, is_training, doc_lengths = unpack(documents)
        ids, contexts, words, token_to_bigram = extract_bigrams(unpack(tokens)[0])
        counts = sum_by_code(
            token_to_bigram, np.repeat(is_training, doc_lengths), len(words)
        )
        contexts = ids[contexts[counts > 0]]
        words = ids[words[counts > 0]]
        counts = counts[counts > 0]
        return layout.dishes.send(
            block_id, layout.dish_groups(contexts, words), contexts, words, counts
        )

    def merge_counts(key: tuple, messages: pa.Table) -> pa.Table:
        _, contexts, words, counts = receive(messages, 3)
        first_idx, codes = factorize(hash_bigrams(contexts, words))
        bigrams = np.stack(
            [
                contexts[first_idx],
                words[first_idx],
                sum_by_code(codes, counts, len(first_idx)),
            ]
        )
        bigrams = bigrams.take(np.argsort(bigrams[0], kind="stable"), axis=1)
        singletons = bigrams[:2, bigrams[2] == 1]
        repeated = bigrams[:, bigrams[2] > 1]
        tables = np.rint(repeated[2] ** prior.discount)
        return build_group_row(
            key,
            singles=pack(singletons),
            repeated=pack(repeated),
            tables=pack([tables]),
        )

    schema = "address long, singles binary, repeated binary, tables binary"
    return stored(
        layout.dishes.gather(map_rows(blocks, emit_partial_counts)).applyInArrow(
            merge_counts, schema
        ),
        "dishes",
    )


def index_bigram_words(
    contexts: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bigrams' sorted distinct word ids, and each bigram's context and word as indices into them."""
    ids, codes = dense_ranks(np.concatenate([contexts, words]))
    return ids, *codes.reshape(2, -1)


def count_words(bigrams: DataFrame, layout: PartitionLayout) -> DataFrame:
    """Count each word's occurrences and the singleton bigrams it starts and ends, ordered by index within its group."""

    def emit_partial_counts(
        group_id: int, singletons: pa.Scalar, repeated: pa.Scalar
    ) -> pa.Table:
        contexts, words, counts = concat_bigram_counts(singletons, repeated)
        ids, contexts, words = index_bigram_words(contexts, words)
        agg_inputs = (contexts, counts), (contexts, counts == 1), (words, counts == 1)
        return layout.words.send(
            group_id,
            layout.word_groups(ids),
            ids,
            *(sum_by_code(*args, len(ids)) for args in agg_inputs),
        )

    def merge_counts(key: tuple, messages: pa.Table) -> pa.Table:
        _, ids, *count_columns = receive(messages, 4)
        counts = [
            sum_by_code(layout.places(ids), column, 0) for column in count_columns
        ]
        return build_group_row(
            key,
            counts=pack(counts),
            n_tokens=counts[0].sum(),
            n_words=np.count_nonzero(counts[0]),
        )

    partial_counts = layout.words.gather(
        map_rows(bigrams.select("address", "singles", "repeated"), emit_partial_counts)
    )
    return stored(
        partial_counts.applyInArrow(
            merge_counts, "address long, counts binary, n_tokens long, n_words long"
        ),
        "words",
    )


def concat_bigram_counts(singletons: pa.Scalar, repeated: pa.Scalar) -> np.ndarray:
    """Return the context, word and count of each bigram in a group, with repeated bigrams before singletons."""
    return np.hstack([unpack(repeated), np.insert(unpack(singletons), 2, 1, axis=0)])
