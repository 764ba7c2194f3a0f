"""Score documents by log-likelihood, using predictive probabilities averaged over Gibbs samples."""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.llm.common.arrays import sizes_to_offsets, positions_in
from clickmill.llm.common.parcels import (
    MESSAGE_SCHEMA,
    align_responses,
    map_rows,
    receive,
    unpack,
)
from clickmill.llm.pitman_yor.counts import (
    PartitionLayout,
    concat_bigram_counts,
    extract_bigrams,
    hash_bigrams,
)
from clickmill.llm.pitman_yor.gibbs import Sampler, Seating

# Additive smoothing constant for the unigram model, which is scored in the same pass.
SMOOTHING = 0.1

_SCORES_SCHEMA = "doc_id long, is_training boolean, n_tokens long, n_known long, log_counts double, score double"


def _collect_by_address(dfs: list[DataFrame], col_name: str) -> DataFrame:
    """Collect a packed column from all DataFrames into one array per address, preserving the order of ``dfs``."""
    indexed = (
        df.select("address", F.struct(F.lit(i), col_name).alias("one"))
        for i, df in enumerate(dfs)
    )
    grouped = reduce(DataFrame.union, indexed).groupBy("address")
    return grouped.agg(F.sort_array(F.collect_list("one"))[col_name].alias(col_name))


def score_blocks(
    blocks: DataFrame,
    bigrams: DataFrame,
    seatings: list[Seating],
    n_words: int,
    layout: PartitionLayout,
    sampler: Sampler,
) -> DataFrame:
    """Look up each block's bigram and word counts for every sampled seating, then score its documents."""

    def request_bigram_counts(block_id: int, tokens: pa.Scalar) -> pa.Table:
        ids, contexts, words, _ = extract_bigrams(unpack(tokens)[0])
        return layout.dishes.send(
            block_id,
            layout.dish_groups(ids[contexts], ids[words]),
            ids[contexts],
            ids[words],
        )

    def request_word_counts(block_id: int, tokens: pa.Scalar) -> pa.Table:
        ids, _ = np.unique(unpack(tokens)[0], return_counts=True)
        return layout.words.send(block_id, layout.word_groups(ids), ids)

    tokens = blocks.select("address", "tokens")
    tables = _collect_by_address([seating.dishes for seating in seatings], "tables")
    bigram_responses = (
        layout.dishes.holding(
            bigrams.drop("tables").unionByName(tables, allowMissingColumns=True)
        )
        .cogroup(layout.dishes.gather(map_rows(tokens, request_bigram_counts)))
        .applyInArrow(
            partial(_send_bigram_counts, layout, len(seatings)), MESSAGE_SCHEMA
        )
    )
    word_responses = (
        layout.words.holding(
            _collect_by_address([seating.words for seating in seatings], "state")
        )
        .cogroup(layout.words.gather(map_rows(tokens, request_word_counts)))
        .applyInArrow(partial(_send_word_counts, layout, len(seatings)), MESSAGE_SCHEMA)
    )
    bigram_messages, word_messages = (
        layout.blocks.relayed(responses).withColumn(
            "of_dishes", F.lit(responses is bigram_responses)
        )
        for responses in (bigram_responses, word_responses)
    )
    root_totals = [
        (seating.root_customers, seating.root_tables) for seating in seatings
    ]
    return (
        layout.blocks.holding(blocks)
        .cogroup(layout.blocks.holding(bigram_messages.union(word_messages)))
        .applyInArrow(
            partial(_score_block, layout, sampler, root_totals, n_words), _SCORES_SCHEMA
        )
    )


# Most bigrams and words have equal table and customer counts, so responses encode the difference.


def _send_bigram_counts(
    layout: PartitionLayout, samples: int, key: tuple, own: pa.Table, parcels: pa.Table
) -> pa.Table:
    senders, *requested = receive(parcels, 2)
    response = np.zeros((1 + samples, len(senders)), np.int64)
    if len(own):
        singletons, repeated, seatings = (
            own[name].drop_null()[0] for name in ("singles", "repeated", "tables")
        )
        *bigrams, counts = concat_bigram_counts(singletons, repeated)
        bigram_idx = positions_in(hash_bigrams(*requested), hash_bigrams(*bigrams))
        response[0] = counts[bigram_idx] * (bigram_idx >= 0)
        is_repeated = response[0] > 1
        for row, tables in zip(response[1:], seatings):
            row[is_repeated] = (
                response[0, is_repeated] - unpack(tables)[0, bigram_idx[is_repeated]]
            )
    return layout.blocks.send(key[0].as_py(), senders, *response)


def _send_word_counts(
    layout: PartitionLayout, samples: int, key: tuple, own: pa.Table, parcels: pa.Table
) -> pa.Table:
    senders, ids = receive(parcels, 1)
    states = (
        [unpack(state) for state in own["state"][0]]
        if len(own)
        else np.zeros((samples, 4, 0), np.int64)
    )
    rows = [states[0][0]]
    for counts, context_tables, customers, root_tables in states:
        rows += [counts - context_tables, counts - customers, root_tables]
    # Words unseen in training may be out of bounds, so clip their indices to a trailing column of zeros.
    response = np.pad(rows, ((0, 0), (0, 1))).take(
        layout.places(ids), axis=1, mode="clip"
    )
    return layout.blocks.send(key[0].as_py(), senders, *response)


def _score_block(
    layout: PartitionLayout,
    sampler: Sampler,
    root_totals: list[tuple[int, int]],
    n_words: int,
    own: pa.Table,
    parcels: pa.Table,
) -> pa.Table:
    ids, contexts, words, token_to_bigram = extract_bigrams(unpack(own["tokens"][0])[0])
    is_bigram_response = parcels["of_dishes"].to_numpy()
    samples = len(root_totals)
    bigram_groups = layout.dish_groups(ids[contexts], ids[words])
    bigram_counts, *bigram_deltas = align_responses(
        parcels.filter(is_bigram_response), bigram_groups, 1 + samples
    )
    counts, *word_stats = align_responses(
        parcels.filter(~is_bigram_response), layout.word_groups(ids), 1 + 3 * samples
    )

    prob_sums = np.zeros(len(words))
    for sample, totals in enumerate(root_totals):
        context_deltas, customer_deltas, root_tables = word_stats[
            3 * sample : 3 * sample + 3
        ]
        root_probs = sampler.root.probability(
            counts - customer_deltas, root_tables, *totals, 1 / (n_words + 1)
        )
        context_totals = counts[contexts], (counts - context_deltas)[contexts]
        prob_sums += sampler.context.probability(
            bigram_counts,
            bigram_counts - bigram_deltas[sample],
            *context_totals,
            root_probs[words]
        )

    doc_ids, is_null_id, is_training, doc_lengths = unpack(own["documents"][0])

    def sum_by_document(bigram_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            bigram_values[token_to_bigram], sizes_to_offsets(doc_lengths)[:-1]
        )

    return pa.table(
        {
            "doc_id": pa.array(doc_ids, mask=is_null_id == 1),
            "is_training": is_training == 1,
            "n_tokens": doc_lengths,
            "n_known": sum_by_document(np.sign(counts)[words]),
            "log_counts": sum_by_document(np.log10(counts + SMOOTHING)[words]),
            "score": sum_by_document(np.log10(prob_sums / samples)),
        }
    )
