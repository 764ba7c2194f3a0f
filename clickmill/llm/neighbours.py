"""Approximate nearest neighbour search using multi-index hashing.

Vectors are hashed to binary codes with a rotation learnt by iterative quantisation (Gong and Lazebnik,
2011). Each code is split into substrings, and each substring is indexed. By the pigeonhole principle,
two codes within a Hamming radius must be within a fraction of that radius in some substring, so probing
those few buckets finds every such code (Norouzi, Punjani and Fleet, 2012). The candidates are then
reranked by exact cosine similarity.

Rows are hash-partitioned into separately indexed shards, and each query block is replicated to every shard.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.llm.common.arrays import distinct, sizes_to_offsets, expand_ranges
from clickmill.llm.common.batches import partition_count, repartition_and_group
from clickmill.llm.common.scratch import stored

CODE_BITS = 64

# Target number of vector components per index shard and per query block.
SHARD_VALUES = 1 << 20
QUERY_BLOCK_VALUES = 1 << 19

_ROTATION_STEPS = 50
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double, hamming int"


class Hasher(NamedTuple):
    """Hashes vectors to binary codes using the signs of their normalised, centred and rotated coordinates."""

    centre: np.ndarray
    projection: np.ndarray

    @property
    def bits(self) -> int:
        return self.projection.shape[1]

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        signs = (_l2_normalise(vectors) - self.centre) @ self.projection > 0
        return signs @ (np.uint64(1) << np.arange(self.bits, dtype=np.uint64))


def fit_hasher(sample: np.ndarray, seed: int = 0) -> Hasher:
    """Fit a PCA projection and a rotation that minimises the binary quantisation error."""
    unit_vectors = np.unique(_l2_normalise(sample), axis=0)
    centre = unit_vectors.mean(axis=0)
    centred = unit_vectors - centre
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
    projected = centred @ components
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(components.shape[1],) * 2)
    ).Q
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
        rotation = u @ vt
    return Hasher(centre, components @ rotation)


class MultiIndex:
    """Hamming index with one hash table per code substring, each with roughly one bucket per code."""

    def __init__(self, codes: np.ndarray, bits: int) -> None:
        self._codes, self._tables = codes, []
        n_tables = math.ceil(bits / max(len(codes).bit_length(), 1))
        for bit_positions in np.array_split(np.arange(bits), n_tables):
            shift = int(bit_positions[0])
            n_buckets = 1 << len(bit_positions)
            substrings = ((codes >> shift) & (n_buckets - 1)).astype(np.int64)
            offsets = sizes_to_offsets(np.bincount(substrings, minlength=n_buckets))
            popcounts = np.bitwise_count(np.arange(n_buckets)).astype(np.int8)
            self._tables.append((shift, popcounts, offsets, np.argsort(substrings)))

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the indices of all codes within Hamming distance ``radius`` of ``code``."""
        matches = []
        for table_idx, (shift, popcounts, offsets, rows) in enumerate(self._tables):
            # A code that exceeds the per-table radius in every table also exceeds the total radius.
            flip_masks = np.flatnonzero(
                popcounts <= (radius - table_idx) // len(self._tables)
            )
            probes = flip_masks ^ (int(code) >> shift) % len(popcounts)
            candidates = rows[
                expand_ranges(offsets[probes], offsets[probes + 1] - offsets[probes])[1]
            ]
            matches.append(
                candidates[np.bitwise_count(self._codes[candidates] ^ code) <= radius]
            )
        return distinct(np.concatenate(matches))


class _Vectors(NamedTuple):
    rows: DataFrame
    count: int
    dimensions: int


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    target_recall: float = 0.99,
    fit_rows: int = 8_192,
    calibration_rows: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Return each query's top ``k`` cosine neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. A query never matches its own id, and ties go to the
    smaller id. The rotation is fitted on at most ``fit_rows`` vectors. A brute-force search finds the
    exact neighbours of ``calibration_rows`` of them, and the Hamming radius is the smallest that
    achieves ``target_recall`` on those. The radius is increased for queries with fewer than ``k`` results.

    A vector is dropped if its id is null, if it is null or zero, if a component is null or not finite,
    or if its dimension is not the most common one. Ids are deduplicated by keeping the minimum embedding.
    """
    index = _filter_valid_vectors(embeddings)
    if not index.count:
        return _rank_neighbours(
            embeddings.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA), k
        ).drop("hamming")
    sample = (
        index.rows.orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(fit_rows).toArrow()
    )
    hasher = fit_hasher(_to_scaled_matrix(sample), seed)
    calibration_queries = _filter_valid_vectors(
        embeddings.sparkSession.createDataFrame(sample[:calibration_rows]),
        index.dimensions,
    )
    distances = (
        _search(index, calibration_queries, hasher, k, None)
        .select("hamming")
        .toArrow()["hamming"]
        .to_numpy()
    )
    radius = (
        int(np.quantile(distances, target_recall, method="higher"))
        if len(distances)
        else 0
    )

    pending = _filter_valid_vectors(queries, index.dimensions)
    results = None
    while True:
        matches = stored(
            _search(index, pending, hasher, k, radius).drop("hamming"), "neighbours"
        )
        if radius < hasher.bits:
            matches = matches.join(
                matches.filter(F.col("rank") == k).select("query_id"),
                "query_id",
                "semi",
            )
            remaining = pending.rows.join(
                matches.select(F.col("query_id").alias("vec_id")), "vec_id", "anti"
            )
            pending = pending._replace(rows=remaining, count=remaining.count())
        results = matches if results is None else results.unionByName(matches)
        if radius >= hasher.bits or not pending.count:
            return results
        radius = min(radius + max(4, radius // 2), hasher.bits)


def _filter_valid_vectors(
    embeddings: DataFrame, dimensions: int | None = None
) -> _Vectors:
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )
    rows = embeddings.filter(F.col("vec_id").isNotNull() & is_valid)
    if dimensions is None:
        dimensions = (
            rows.agg(F.mode(F.size(vector), deterministic=True)).first()[0] or 0
        )
    rows = rows.filter(F.size(vector) == dimensions).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    rows = stored(rows.agg(F.min("embedding").alias("embedding")), "vectors")
    return _Vectors(rows, rows.count(), dimensions)


def _search(
    index: _Vectors, queries: _Vectors, hasher: Hasher, k: int, radius: int | None
) -> DataFrame:
    """Search every shard with every query block. A ``radius`` of ``None`` runs a brute-force search."""
    n_shards = partition_count(index.count * index.dimensions, SHARD_VALUES)
    n_blocks = partition_count(queries.count * index.dimensions, QUERY_BLOCK_VALUES)
    shard_id, block_id = (
        F.pmod(F.xxhash64("vec_id"), F.lit(count)) for count in (n_shards, n_blocks)
    )
    index_keys = F.sequence(shard_id * n_blocks, (shard_id + 1) * n_blocks - 1)
    query_keys = F.sequence(block_id, F.lit(n_shards * n_blocks - 1), F.lit(n_blocks))
    shards, blocks = (
        repartition_and_group(
            side.rows.toDF("vec_id", "embedding").withColumn("visit", F.explode(keys)),
            "visit",
            n_shards * n_blocks,
        )
        for side, keys in ((index, index_keys), (queries, query_keys))
    )
    return _rank_neighbours(
        shards.cogroup(blocks).applyInArrow(
            partial(_search_shard, hasher, k, radius), _NEIGHBOURS_SCHEMA
        ),
        k,
    )


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "hamming"
    ).filter(F.col("rank") <= k)


def _search_shard(
    hasher: Hasher, k: int, radius: int | None, rows: pa.Table, queries: pa.Table
) -> pa.Table:
    results = {"query_id": [], "vec_id": [], "score": [], "hamming": []}
    if len(rows) and len(queries):
        ids = rows["vec_id"].to_numpy()
        vectors = _to_scaled_matrix(rows)
        query_vectors = _to_scaled_matrix(queries)
        codes = hasher.codes(vectors)
        norms = _norms(vectors)
        retrieve = _make_retriever(codes, hasher.bits, radius)
        for query_id, query, code in zip(
            queries["vec_id"].to_pylist(), query_vectors, hasher.codes(query_vectors)
        ):
            candidates = retrieve(code)
            candidates = candidates[ids[candidates] != query_id]
            # Unlike a matrix product, this gives identical vectors identical scores regardless of row position.
            scores = (vectors[candidates] * query).sum(axis=1) / (
                norms[candidates] * _norms(query)
            )
            top_k = _top_k_indices(scores, ids[candidates], k)
            results["query_id"] += [query_id] * len(top_k)
            results["vec_id"] += ids[candidates[top_k]].tolist()
            results["score"] += scores[top_k].tolist()
            results["hamming"] += np.bitwise_count(
                codes[candidates[top_k]] ^ code
            ).tolist()
    return pa.table(
        results,
        pa.schema(zip(results, (pa.int64(), pa.int64(), pa.float64(), pa.int32()))),
    )


def _make_retriever(
    codes: np.ndarray, bits: int, radius: int | None
) -> Callable[[np.uint64], np.ndarray]:
    if radius is None:
        return lambda code: np.arange(len(codes))
    return partial(MultiIndex(codes, bits).within, radius=radius)


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    candidates = np.flatnonzero(
        scores >= (np.partition(scores, -k)[-k] if len(scores) > k else -np.inf)
    )
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Return the embeddings as a float64 matrix, scaling each row by a power of two so squaring cannot overflow."""
    values = (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .cast(pa.float64())
        .to_numpy()
        .reshape(len(rows), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / _norms(vectors)[:, None]
