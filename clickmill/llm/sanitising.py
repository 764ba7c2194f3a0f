"""Information-theoretic sanitisation of personal data, based on Sánchez and Batet (2016).

Redacting an e-mail address is of little use if a rare surname next to it remains. Mentioning an entity
``c`` discloses its information content, ``-log p(c)``. A term ``t`` discloses their pointwise mutual
information, ``log p(c | t) / p(c)``. Both are estimated from the whole corpus. A term that discloses
too large a fraction of a protected entity's information is generalised, or removed if its
generalisation also discloses too much.

Frequencies are counted in *witnesses*: groups of duplicate or near-duplicate documents that share a
MinHash. One witness is enough to redact a term in the texts that contain the entity. It is redacted
in other texts only if it still meets the threshold with the first witness excluded.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.llm.common.arrays import (
    coverage_mask,
    distinct,
    build_list_array,
    positions_in,
    build_struct_array,
)
from clickmill.llm.common.batches import (
    map_chunks,
    apply_text_udf,
    row_hash,
    coerce_text,
)
from clickmill.llm.common.scratch import stored
from clickmill.llm.common.sieve import BloomFilter
from clickmill.llm.common.words import (
    Words,
    hash_strings,
    compute_minhashes,
    unpunctuated,
)
from clickmill.llm.identifiers import IDENTIFIER_PATTERNS, find
from clickmill.scaling.joins import estimate_size_bytes, salted_join

# Broadcast revealing terms up to this size; above it, fall back to a shuffle join with the texts.
BROADCAST_TERM_BYTES = 16 << 20

SPAN_KINDS = (*IDENTIFIER_PATTERNS, "protected", "generalised", "removed")

_SANITISED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)


@dataclass(frozen=True)
class Policy:
    """Sanitisation settings: words to protect in addition to identifiers, and disclosure thresholds.

    ``protected`` lists lowercase words, and ``broader`` maps lowercase words to their generalisations.
    Any other word is generalised to its initial, and a number to its first two digits. A term co-occurs
    with an entity if a document contains both, at any distance. It reveals the entity if it discloses
    at least ``max_disclosure`` of its information and they co-occur in at least ``min_witnesses`` witnesses.
    Duplicate and near-duplicate documents count as one witness for terms, entities and their pairs.
    """

    protected: tuple[str, ...] = ()
    broader: Mapping[str, str] = field(default_factory=dict)
    max_disclosure: float = 0.9
    min_witnesses: int = 1


def redact_personal_data(documents: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return each row's ``doc_id``, sanitised ``text``, and the ``spans`` of the input that were changed.

    Spans are code point offsets, sorted by start and then in ``SPAN_KINDS`` order. Identifiers of different
    kinds may overlap. Every row is returned regardless of its id; a null text stays null and has no spans.
    """
    redacted = _marked(documents, policy)
    return redacted.select("row.doc_id", "row.text", "spans")


def sanitise(documents: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return all rows and columns, with ``text`` redacted as in :func:`redact_personal_data`."""
    return _marked(documents, policy).select("row.*")


def revealing_terms(documents: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return each ``term`` or generalisation that reveals an entity corpus-wide, with its maximum ``disclosure``."""
    return _find_disclosures(documents, policy)[0]


def _version_hash(text: str) -> Column:
    return F.xxhash64(coerce_text(text)).alias("version")


def _disclosure_risk(
    pair_count: Column, term_count: Column, corpus_size: int
) -> Column:
    """Compute the fraction of an entity's information content that a term discloses.

    The entity count is read from the ``with_entity`` column.
    """
    prior = F.col("with_entity") / max(corpus_size, 1)
    return F.round(
        F.try_divide(
            F.log(F.try_divide(pair_count, term_count) / prior), -F.log(prior)
        ),
        12,
    )


def _find_disclosures(
    documents: DataFrame, policy: Policy
) -> tuple[DataFrame, DataFrame]:
    """Return the global and local revealing terms.

    Global terms are those of :func:`revealing_terms`. Local terms pair each text ``version`` with
    each ``term`` that reveals an entity in that text.
    """
    occurrences, pairs, corpus_size = _co_occurrences(
        documents.select(coerce_text().alias("text"), _version_hash("text")), policy
    )
    pair_count = F.col("witnesses")
    term_count = F.col("with_term")
    is_revealing = (pair_count >= policy.min_witnesses) & (
        _disclosure_risk(pair_count, term_count, corpus_size) >= policy.max_disclosure
    )
    pairs = stored(pairs.filter(is_revealing), "revealing-pairs")
    # The first witness made the term a candidate, so exclude it from the evidence for redacting other texts.
    global_terms = (
        pairs.groupBy("term")
        .agg(
            F.max(_disclosure_risk(pair_count - 1, term_count - 1, corpus_size)).alias(
                "disclosure"
            )
        )
        .filter(F.col("disclosure") >= policy.max_disclosure)
    )
    local_terms = salted_join(
        occurrences, pairs.select("entity", "term"), ["entity", "term"], "semi"
    )
    return global_terms, local_terms.select("version", "term").distinct()


def _co_occurrences(
    texts: DataFrame, policy: Policy
) -> tuple[DataFrame, DataFrame, int]:
    """Return the potentially revealing entity-term co-occurrences, counts per pair, and the corpus size."""
    schema = "version long, witness long, entities array<long>"
    profiles = stored(
        map_chunks(texts, partial(_profile_texts, policy), schema), "profiles"
    )
    # Boilerplate can give unrelated texts the same MinHash, so counting witnesses would understate the corpus size.
    corpus_size = profiles.select("version").distinct().count()
    duplicate_filter = BloomFilter(
        profiles.groupBy("witness").count().filter(F.col("count") > 1), "witness"
    )
    term_counts = (
        map_chunks(
            texts,
            partial(_witness_counts, policy, duplicate_filter),
            "term string, witness long, count long",
        )
        .groupBy("term", "witness")
        .agg(F.sum("count").alias("count"))
        .groupBy("term")
        .agg(
            F.sum(F.when(F.col("witness").isNull(), F.col("count")).otherwise(1)).alias(
                "with_term"
            )
        )
    )
    candidate_texts = (
        texts if policy.protected else texts.filter(F.col("text").rlike("[0-9@]"))
    )
    text_terms = stored(
        map_chunks(
            candidate_texts,
            partial(_extract_co_occurring_terms, policy),
            "version long, term string",
        ),
        "held",
    )
    # A pair's count cannot exceed its entity or term count, so this only prunes pairs that cannot reach the threshold.
    risk_upper_bound = _disclosure_risk(
        F.least("with_entity", "with_term"), F.col("with_term"), corpus_size
    )
    occurrences = salted_join(text_terms, term_counts, ["term"]).join(
        _distinct_mentions(profiles), "version"
    )
    occurrences = stored(
        occurrences.filter(risk_upper_bound >= policy.max_disclosure), "sightings"
    )
    pairs = occurrences.groupBy("entity", "term", "with_entity", "with_term")
    return (
        occurrences,
        pairs.agg(F.count_distinct("witness").alias("witnesses")),
        corpus_size,
    )


def _distinct_mentions(profiles: DataFrame) -> DataFrame:
    """Return distinct ``(version, witness, entity)`` rows, with the entity's witness count as ``with_entity``.

    Entities that occur in exactly the same texts are revealed by the same terms, so only one representative
    is kept. Otherwise a contact directory would produce the cross product of its addresses and names.
    """
    mentions = profiles.select(
        "version", "witness", F.explode("entities").alias("entity")
    ).distinct()
    entities = (
        mentions.groupBy("entity")
        .agg(
            F.count_distinct("witness").alias("with_entity"),
            F.bit_xor("version").alias("texts"),
        )
        .groupBy("texts", "with_entity")
        .agg(F.min("entity").alias("entity"))
    )
    return salted_join(mentions, entities.drop("texts"), ["entity"])


def _marked(documents: DataFrame, policy: Policy) -> DataFrame:
    global_terms, local_terms = _find_disclosures(documents, policy)
    global_terms = stored(global_terms.select("term"), "revealing-terms")
    local_terms = stored(local_terms, "local-terms")
    rows = documents.select(F.struct("*").alias("row"), _version_hash("text"))
    if (
        estimate_size_bytes(global_terms) + estimate_size_bytes(local_terms)
        <= BROADCAST_TERM_BYTES
    ):
        global_term_array = global_terms.toArrow()["term"].combine_chunks()
        terms_by_version = local_terms.groupBy("version").agg(
            F.collect_set("term").alias("terms")
        )
        rows = rows.join(F.broadcast(terms_by_version), "version", "left")
    else:
        global_term_array = pa.array([], pa.string())
        rows = _with_revealing_terms(rows, global_terms, local_terms, policy)
    broadcast_terms = documents.sparkSession.sparkContext.broadcast(global_term_array)
    result = apply_text_udf(
        lambda texts, terms: _Chunk(texts, policy).sanitised(
            broadcast_terms.value, terms
        ),
        _SANITISED_SCHEMA,
        "row.text",
        F.col("terms"),
    )
    text = F.when(F.col("row.text").isNotNull(), F.col("result.text"))
    return rows.withColumn("result", result).select(
        F.col("row").withField("text", text).alias("row"), "result.spans"
    )


def _with_revealing_terms(
    rows: DataFrame, global_terms: DataFrame, local_terms: DataFrame, policy: Policy
) -> DataFrame:
    """Add each row's revealing ``terms``, prefiltering with a Bloom filter to reduce the shuffle."""
    term_hash = apply_text_udf(
        lambda terms: pa.array(hash_strings(terms)), "long", "term"
    )
    bloom_filter = BloomFilter(global_terms.select(term_hash.alias("hash")), "hash")
    candidate_terms = apply_text_udf(
        lambda texts: _Chunk(texts, policy).term_lists(bloom_filter),
        "array<string>",
        "row.text",
    )
    rows = rows.withColumn("row_hash", row_hash())
    candidates = stored(
        rows.select("row_hash", F.explode(candidate_terms).alias("term")),
        "suspected-terms",
    )
    versions = stored(rows.select("row_hash", "version").distinct(), "versions")
    matched_terms = salted_join(candidates, global_terms, ["term"], "semi")
    matched_terms = matched_terms.unionByName(
        salted_join(versions, local_terms, ["version"]).drop("version")
    )
    return rows.join(
        matched_terms.groupBy("row_hash").agg(F.collect_set("term").alias("terms")),
        "row_hash",
        "left",
    )


def _generalise_terms(terms: pa.Array, broader: Mapping[str, str]) -> pa.Array:
    is_number = pc.and_(
        pc.ascii_is_decimal(terms), pc.greater(pc.binary_length(terms), 3)
    )
    prefixes = pc.if_else(
        is_number,
        pc.utf8_slice_codeunits(terms, 0, 2),
        pc.utf8_slice_codeunits(terms, 0, 1),
    )
    specific_terms, general_terms = (
        pa.array(list(words), pa.string()) for words in (broader, broader.values())
    )
    return pc.coalesce(
        general_terms.take(pc.index_in(terms, specific_terms)),
        pc.binary_join_element_wise(prefixes, "*", ""),
    )


class _Edit(NamedTuple):
    text: int
    start: int
    kind: int
    end: int
    replacement: bytes


class _Chunk:
    """A batch of texts with their entity mentions and the terms outside those mentions."""

    def __init__(self, texts: pa.Array, policy: Policy) -> None:
        self.texts = texts
        self.words = Words(texts, unpunctuated)
        self._data = self.words.data.tobytes()
        lowercase_vocab = pc.utf8_lower(self.words.vocabulary.cast(pa.string()))
        encoded = pc.dictionary_encode(
            pa.concat_arrays(
                [lowercase_vocab, _generalise_terms(lowercase_vocab, policy.broader)]
            )
        )
        # Each vocabulary word maps to two terms: the word itself and its generalisation.
        self.terms = encoded.dictionary
        self.terms_of = encoded.indices.to_numpy().reshape(2, -1)

        mentions = [
            (start, end, SPAN_KINDS.index(kind), value)
            for kind, pattern in IDENTIFIER_PATTERNS.items()
            for text_index in np.flatnonzero(
                pc.match_substring_regex(texts, pattern.sign)
            )
            for start, end, value in find(
                pattern,
                self._data,
                *self.words.text_starts[text_index : text_index + 2],
            )
        ]
        is_protected = np.asarray(
            pc.is_in(lowercase_vocab, pa.array(policy.protected, pa.string()))
        )
        for word_index in np.flatnonzero(is_protected[self.words.codes]):
            value = lowercase_vocab[self.words.codes[word_index]].as_py().encode()
            mentions.append(
                (
                    self.words.starts[word_index],
                    self.words.ends[word_index],
                    SPAN_KINDS.index("protected"),
                    value,
                )
            )
        self._mentions = np.array(
            [mention[:3] for mention in mentions], np.int64
        ).reshape(-1, 3)
        self.entities = hash_strings(
            pa.array([mention[3] for mention in mentions], pa.binary())
        )
        starts, ends, _ = self._mentions.T
        self.mentioned_in = np.searchsorted(self.words.text_starts, starts, "right") - 1
        self.firsts = np.searchsorted(self.words.ends, starts, "right")
        self.stops = np.searchsorted(self.words.starts, ends)
        has_words = self.firsts < self.stops
        self.is_term = ~coverage_mask(
            self.firsts[has_words], self.stops[has_words], len(self.words)
        )

    def held_terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct terms as parallel arrays of text indices and term indices."""
        keys = self.words.owners * len(self.terms) + self.terms_of[:, self.words.codes]
        return np.divmod(
            distinct(keys[:, self.is_term].ravel()), max(len(self.terms), 1)
        )

    def term_lists(self, bloom_filter: BloomFilter) -> pa.ListArray:
        text_indices, term_indices = self.held_terms()
        is_candidate = bloom_filter.passes(hash_strings(self.terms))[term_indices]
        return build_list_array(
            text_indices[is_candidate],
            self.terms.take(term_indices[is_candidate]),
            len(self.texts),
        )

    def _revealing(
        self, global_terms: pa.Array, local_terms: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the words that match ``global_terms`` or their text's ``local_terms``.

        Return the word indices and a mask of those whose generalisation also matches.
        """
        words = self.words
        local_indices = positions_in(local_terms.flatten(), self.terms)
        text_indices = np.repeat(
            np.arange(len(local_terms)),
            pc.list_value_length(local_terms).fill_null(0).to_numpy(),
        )
        local_keys = (text_indices * len(self.terms) + local_indices)[
            local_indices >= 0
        ]
        is_global = np.asarray(pc.is_in(self.terms, global_terms))
        is_candidate = is_global | (
            np.bincount(local_indices[local_indices >= 0], minlength=len(self.terms))
            > 0
        )
        candidates = np.flatnonzero(
            is_candidate[self.terms_of[0]][words.codes] & self.is_term
        )
        term_indices = self.terms_of[:, words.codes[candidates]]
        word_reveals, generalisation_reveals = is_global[term_indices] | np.isin(
            words.owners[candidates] * len(self.terms) + term_indices, local_keys
        )
        return candidates[word_reveals], generalisation_reveals[word_reveals]

    def _edits(self, global_terms: pa.Array, local_terms: pa.ListArray) -> list[_Edit]:
        edits = [
            _Edit(
                text_index, start, kind, end, f"[{SPAN_KINDS[kind].upper()}]".encode()
            )
            for text_index, (start, end, kind) in zip(
                self.mentioned_in.tolist(), self._mentions.tolist()
            )
        ]
        words = self.words
        for word_index, generalisation_reveals in zip(
            *self._revealing(global_terms, local_terms)
        ):
            kind, replacement = (
                "generalised",
                self.terms[self.terms_of[1, words.codes[word_index]]].as_py(),
            )
            if generalisation_reveals:
                kind, replacement = "removed", "[REMOVED]"
            start, end = words.starts[word_index], words.ends[word_index]
            edits.append(
                _Edit(
                    words.owners[word_index],
                    start,
                    SPAN_KINDS.index(kind),
                    end,
                    replacement.encode(),
                )
            )
        return sorted(edits)

    def sanitised(
        self, global_terms: pa.Array, per_text: pa.ListArray
    ) -> pa.StructArray:
        edits = self._edits(global_terms, per_text)
        text_starts = self.words.text_starts
        redacted_texts = []
        for text_index, per_text in groupby(edits, attrgetter("text")):
            parts, cursor = [], text_starts[text_index]
            for edit in per_text:
                if edit.start >= cursor:
                    parts += [self._data[cursor : edit.start], edit.replacement]
                cursor = max(cursor, edit.end)
            redacted_texts.append(
                b"".join(
                    [*parts, self._data[cursor : text_starts[text_index + 1] - 1]]
                ).decode()
            )

        text_indices, starts, kinds, ends = (
            np.array([edit[:4] for edit in edits], np.int64).reshape(-1, 4).T
        )
        base_offsets, starts, ends = map(
            self.words.characters_before, (text_starts[text_indices], starts, ends)
        )
        spans = build_struct_array(
            kind=pa.array(SPAN_KINDS).take(kinds),
            start=starts - base_offsets,
            end=ends - base_offsets,
        )
        is_edited = np.bincount(text_indices, minlength=len(self.texts)) > 0
        return build_struct_array(
            text=pc.replace_with_mask(
                self.texts, is_edited, pa.array(redacted_texts, self.texts.type)
            ),
            spans=build_list_array(text_indices, spans, len(self.texts)),
        )


def _profile_texts(policy: Policy, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each text's version hash, MinHash (``witness``) and entity hashes."""
    chunk = _Chunk(batch["text"], policy)
    order = np.argsort(chunk.mentioned_in)
    entities = build_list_array(
        chunk.mentioned_in[order], chunk.entities[order], len(batch)
    )
    return pa.record_batch(
        {
            "version": batch["version"],
            "witness": compute_minhashes(chunk.words),
            "entities": entities,
        }
    )


def _witness_counts(
    policy: Policy, copied: BloomFilter, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Compute partial witness counts for each term in a batch.

    Texts without duplicates are pre-aggregated under a null witness. The rest produce one row per
    distinct term and witness.
    """
    chunk = _Chunk(batch["text"], policy)
    (text_indices, term_indices), n_terms = chunk.held_terms(), max(len(chunk.terms), 1)
    witnesses, witness_codes = np.unique(
        compute_minhashes(chunk.words), return_inverse=True
    )
    maybe_duplicate = copied.passes(witnesses)[witness_codes][text_indices]
    counts = np.bincount(term_indices[~maybe_duplicate])
    aggregated_terms = np.flatnonzero(counts)
    witness_indices, witness_terms = np.divmod(
        distinct(
            witness_codes[text_indices[maybe_duplicate]] * n_terms
            + term_indices[maybe_duplicate]
        ),
        n_terms,
    )
    return pa.record_batch(
        {
            "term": chunk.terms.take(np.concatenate([aggregated_terms, witness_terms])),
            "witness": pa.concat_arrays(
                [
                    pa.nulls(len(aggregated_terms), pa.int64()),
                    pa.array(witnesses[witness_indices]),
                ]
            ),
            "count": np.concatenate(
                [counts[aggregated_terms], np.ones_like(witness_terms)]
            ),
        }
    )


def _extract_co_occurring_terms(
    policy: Policy, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the distinct terms of each text that mentions an entity."""
    chunk = _Chunk(batch["text"], policy)
    text_indices, term_indices = chunk.held_terms()
    has_entity = np.isin(text_indices, chunk.mentioned_in)
    return pa.record_batch(
        {
            "version": batch["version"].take(text_indices[has_entity]),
            "term": chunk.terms.take(term_indices[has_entity]),
        }
    )
