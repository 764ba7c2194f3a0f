"""Parallel Gibbs sampling over all restaurants. Each sweep is materialised to avoid recomputation."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.llm.common.arrays import sum_by_code
from clickmill.llm.common.parcels import (
    MESSAGE_SCHEMA,
    align_responses,
    build_group_row,
    map_rows,
    pack,
    receive,
    unpack,
)
from clickmill.llm.common.scratch import stored
from clickmill.llm.pitman_yor.counts import PartitionLayout, index_bigram_words
from clickmill.llm.pitman_yor.restaurants import Prior


class Sampler(NamedTuple):
    """Gibbs sampler settings: context and root priors, burn-in sweeps, and the number of samples to average."""

    context: Prior = Prior(discount=0.8, strength=100.0)
    root: Prior = Prior(discount=0.6, strength=100.0)
    burn_in: int = 4
    samples: int = 3
    seed: int = 0

    def random(self, sweep: int, step: str, group_id: int = 0) -> np.random.Generator:
        """Return a deterministically seeded generator, so draws are reproducible across executors and retries."""
        return np.random.default_rng([self.seed, sweep, group_id, *step.encode()])


class Seating(NamedTuple):
    """Sampler state: table counts per repeated bigram, counts per word, and root totals."""

    dishes: DataFrame
    words: DataFrame
    root_customers: int
    root_tables: int
    root_mass: float


def sample_seatings(
    bigrams: DataFrame,
    words: DataFrame,
    n_words: int,
    layout: PartitionLayout,
    sampler: Sampler,
) -> list[Seating]:
    """Alternately sample root and context table counts, and return the seatings after burn-in."""
    repeated = bigrams.select("address", "repeated")
    tables = bigrams.select("address", "tables")
    seatings = [
        _sample_root_tables(
            repeated, tables, words, n_words, n_words, layout, sampler, 0
        )
    ]
    for sweep in range(1, sampler.burn_in + sampler.samples + 1):
        tables = _sample_context_tables(
            repeated, seatings[-1], n_words, layout, sampler, sweep
        )
        prev_root_tables = seatings[-1].root_tables
        seatings.append(
            _sample_root_tables(
                repeated,
                tables,
                words,
                n_words,
                prev_root_tables,
                layout,
                sampler,
                sweep,
            )
        )
    return seatings[-sampler.samples :]


def _draw_masses(
    sampler: Sampler,
    sweep: int,
    group_id: int,
    customers: np.ndarray,
    tables: np.ndarray,
) -> np.ndarray:
    """Sample the unnormalised root distribution given its seating."""
    return sampler.random(sweep, "masses", group_id).gamma(
        customers - sampler.root.discount * tables
    )


def _sample_root_tables(
    repeated: DataFrame,
    tables: DataFrame,
    words: DataFrame,
    n_words: int,
    prev_root_tables: int,
    layout: PartitionLayout,
    sampler: Sampler,
    sweep: int,
) -> Seating:
    """Aggregate context table counts into root customer counts, then sample the root table counts."""
    weight = sampler.root.draw_appetite(
        prev_root_tables, sampler.random(sweep, "root")
    ) / (n_words + 1)

    def emit_table_counts(
        group_id: int, bigrams: pa.Scalar, tables: pa.Scalar
    ) -> pa.Table:
        (ids, *index_arrays), (tables,) = index_bigram_words(
            *unpack(bigrams)[:2]
        ), unpack(tables)
        return layout.words.send(
            group_id,
            layout.word_groups(ids),
            ids,
            *(sum_by_code(idx, tables, len(ids)) for idx in index_arrays)
        )

    def sample_tables(key: tuple, group_data: pa.Table, messages: pa.Table) -> pa.Table:
        group_id, (counts, context_tables, customers) = key[0].as_py(), unpack(
            group_data["counts"][0]
        )
        _, ids, partial_context_tables, partial_customers = receive(messages, 3)
        context_tables += sum_by_code(
            layout.places(ids), partial_context_tables, len(counts)
        )
        customers += sum_by_code(layout.places(ids), partial_customers, len(counts))
        rng = sampler.random(sweep, "seat", group_id)
        root_tables = sampler.root.draw_tables(
            customers, np.full(len(counts), weight), rng
        )
        mass = _draw_masses(sampler, sweep, group_id, customers, root_tables).sum()
        state = pack([counts, context_tables, customers, root_tables])
        return build_group_row(
            key,
            state=state,
            customers=customers.sum(),
            tables=root_tables.sum(),
            mass=mass,
        )

    partial_counts = layout.words.gather(
        map_rows(repeated.join(tables, "address"), emit_table_counts)
    )
    schema = "address long, state binary, customers long, tables long, mass double"
    root_state = stored(
        layout.words.holding(words)
        .cogroup(partial_counts)
        .applyInArrow(sample_tables, schema),
        "root-seating",
    )
    totals = root_state.agg(*map(F.sum, ("customers", "tables", "mass"))).first()
    return Seating(
        tables, root_state.select("address", "state"), *(total or 0 for total in totals)
    )


def _sample_context_tables(
    repeated: DataFrame,
    prev_state: Seating,
    n_words: int,
    layout: PartitionLayout,
    sampler: Sampler,
    sweep: int,
) -> DataFrame:
    """Sample the root distribution and each context's auxiliary variable, then the bigram table counts."""
    base_mass = sampler.random(sweep, "rest").gamma(
        sampler.root.strength + sampler.root.discount * prev_state.root_tables
    )
    total_mass = prev_state.root_mass + base_mass

    def request_factors(group_id: int, bigrams: pa.Scalar) -> pa.Table:
        ids, *_ = index_bigram_words(*unpack(bigrams)[:2])
        return layout.words.send(group_id, layout.word_groups(ids), ids)

    def send_factors(key: tuple, group_data: pa.Table, messages: pa.Table) -> pa.Table:
        group_id, (_, context_tables, customers, root_tables) = key[0].as_py(), unpack(
            group_data["state"][0]
        )
        masses = _draw_masses(sampler, sweep - 1, group_id, customers, root_tables)
        root_probs = (masses + base_mass / (n_words + 1)) / total_mass
        aux_weights = sampler.context.draw_appetite(
            context_tables, sampler.random(sweep, "appetite", group_id)
        )
        senders, ids = receive(messages, 1)
        factors = np.stack([aux_weights, root_probs]).astype(np.float32).view(np.int32)
        return layout.dishes.send(
            group_id, senders, *factors.take(layout.places(ids), axis=1)
        )

    def sample_tables(key: tuple, group_data: pa.Table, messages: pa.Table) -> pa.Table:
        contexts, words, counts = unpack(group_data["repeated"][0])
        ids, contexts, words = index_bigram_words(contexts, words)
        aux_weights, root_probs = (
            align_responses(messages, layout.word_groups(ids), 2)
            .astype(np.int32)
            .view(np.float32)
        )
        weights = aux_weights[contexts].astype(float) * root_probs[words]
        rng = sampler.random(sweep, "dishes", key[0].as_py())
        return build_group_row(
            key, tables=pack([sampler.context.draw_tables(counts, weights, rng)])
        )

    requests = layout.words.gather(map_rows(repeated, request_factors))
    factors = layout.dishes.gather(
        layout.words.holding(prev_state.words)
        .cogroup(requests)
        .applyInArrow(send_factors, MESSAGE_SCHEMA)
    )
    context_state = (
        layout.dishes.holding(repeated)
        .cogroup(factors)
        .applyInArrow(sample_tables, "address long, tables binary")
    )
    return stored(context_state, "context-seating")
