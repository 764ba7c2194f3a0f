"""SimHash near-duplicates, found by a grid range join on segment popcounts.

A fingerprint is cut into segments, and the bit counts of those are its coordinates. Flipping a bit
moves a point by one, so the Manhattan distance of two points is a lower bound of the Hamming
distance of their fingerprints.

Counts crowd around their mean, so one grid with cells as wide as the range would put most points
into the same few cells. Instead there are several grids with unit cells, each of which ignores a
different part of the axes. Points within range ``r`` differ along at most ``r`` axes and so share a
cell in some grid. Cell mates are filtered by Manhattan distance and then verified bit by bit.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.graphs.components import connected_components
from clickmill.llm.common.arrays import (
    bounded_slices,
    sizes_to_offsets,
    expand_ranges,
    find_runs,
)
from clickmill.llm.common.batches import (
    CORPUS_ORDER_KEY,
    apply_text_udf,
    place,
    row_hash,
)
from clickmill.llm.common.scratch import stored
from clickmill.llm.common.words import Words
from clickmill.scaling.joins import lookup_join, salted_join

BITS = 64
SEED = 42

# Larger cells are split into tiles of about this many points, with tile pairs distributed across tasks.
TILE_POINTS = 1_024

_PAIRS_AT_ONCE = 500_000
_POINTS_PER_CELL = 32


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the text's 64-bit SimHash as a signed long, or 0 if it has no words.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles. A-Z are
    lowercased, and a text shorter than ``shingle_words`` words is treated as a single shingle.
    """
    return apply_text_udf(partial(_fingerprints, shingle_words), "long", text)


def _fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words(texts, lower=True)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices, shingle_starts = expand_ranges(words.offsets[:-1], shingle_counts)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, words.offsets[1:][text_indices]
    )
    buffer, offsets = words.spaced()
    shingles = [
        buffer[start:end]
        for start, end in zip(
            offsets[shingle_starts].tolist(), (offsets[shingle_ends] - 1).tolist()
        )
    ]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles)
    )
    has_words = shingle_counts > 0
    fingerprints = np.zeros(len(texts), np.uint64)
    hash_offsets = sizes_to_offsets(shingle_counts)[:-1][has_words]
    for bit in range(BITS):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, hash_offsets).astype(np.int64)
        fingerprints[has_words] |= (2 * bit_counts > shingle_counts[has_words]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def segment_counts(fingerprints: Column, segment_bits: int) -> Column:
    """Replace each fingerprint segment with its unary-encoded popcount.

    With this encoding, the Manhattan distance between two points is the number of differing bits.
    """

    def encode_unary(shift: int) -> Column:
        count = F.bit_count(
            F.shiftrightunsigned(fingerprints, shift).bitwiseAND(
                (1 << segment_bits) - 1
            )
        )
        return F.shiftleft(
            F.call_function("shiftleft", F.lit(1).cast("long"), count) - 1, shift
        )

    return reduce(
        lambda acc, segment: acc.bitwiseOR(segment),
        map(encode_unary, range(0, BITS, segment_bits)),
    )


def build_band_masks(n_points: int, max_distance: int, segment_bits: int) -> list[int]:
    """Return one bitmask per grid, selecting the axes that the grid uses.

    Axes are assigned to bands round-robin, and each grid ignores a different set of ``max_distance``
    bands. Larger inputs use more bands to keep cells small; the band count does not affect the result.
    """
    n_axes = BITS // segment_bits
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
    n_bands = min(max_distance + 3, n_axes)
    while (
        n_bands < n_axes
        and n_points * collision_prob ** (n_axes * (1 - max_distance / n_bands))
        > _POINTS_PER_CELL
    ):
        n_bands += 1
    bit_to_band = np.arange(BITS) // segment_bits % n_bands
    return [
        int(
            np.packbits(~np.isin(bit_to_band, ignored_bands), bitorder="little").view(
                np.int64
            )[0]
        )
        for ignored_bands in combinations(range(n_bands), max_distance)
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 3, segment_bits: int = 2
) -> DataFrame:
    """Return ``(node, parent)`` edges that transitively connect all pairs within ``max_distance`` bits.

    The ``fingerprint`` column must be deduplicated. Each task emits a spanning forest of its verified
    pairs, so the edge count grows linearly with the size of a near-duplicate cluster. Wider segments
    are less selective: 2-bit popcounts retain 45 of the 64 bits of information, and 4-bit popcounts 30.
    """
    if (
        segment_bits not in (1, 2, 4, 8, 16)
        or not 0 <= max_distance < BITS // segment_bits
    ):
        raise ValueError(
            "Segments must have 1, 2, 4, 8 or 16 bits, and outnumber the allowed distance"
        )
    masks = F.lit(
        build_band_masks(fingerprints.count(), max_distance, segment_bits)
    ).cast("array<long>")
    points = stored(
        fingerprints.select(
            "fingerprint",
            segment_counts(F.col("fingerprint"), segment_bits).alias("point"),
        ),
        "points",
    )
    bucketed_points = points.withColumn("mask", F.explode(masks)).select(
        "fingerprint",
        "point",
        F.xxhash64("mask", F.col("point").bitwiseAND(F.col("mask"))).alias("cell"),
    )
    tasks = (
        _assign_tile_pairs(bucketed_points)
        .repartition("task")
        .sortWithinPartitions("task", "side")
    )
    return tasks.mapInArrow(
        partial(_link_bucket_batches, max_distance), "node long, parent long"
    )


def _assign_tile_pairs(bucketed_points: DataFrame) -> DataFrame:
    """Assign each point to its tile-pair tasks. Side 0 is compared with itself, and side 1 with side 2."""
    skewed_cells = (
        bucketed_points.groupBy("cell")
        .agg(F.ceil(F.count("*") / TILE_POINTS).alias("tiles"))
        .filter("tiles > 1")
    )
    tile = F.pmod(F.xxhash64("fingerprint"), "tiles")
    other_tile = F.col("other")
    return (
        lookup_join(bucketed_points, skewed_cells, ["cell"], "left")
        .fillna(1, ["tiles"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            F.xxhash64(
                "cell", F.least(tile, other_tile), F.greatest(tile, other_tile)
            ).alias("task"),
            F.when(tile == other_tile, 0)
            .when(tile < other_tile, 1)
            .otherwise(2)
            .cast("long")
            .alias("side"),
            "point",
            "fingerprint",
        )
    )


def _link_bucket_batches(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending_rows = np.empty((4, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending_rows, np.stack([column.to_numpy() for column in batch.columns])]
        )
        ready_rows, pending_rows = np.hsplit(
            rows, [np.searchsorted(rows[0], rows[0, -1])]
        )
        yield _compute_spanning_edges(max_distance, *ready_rows)
    yield _compute_spanning_edges(max_distance, *pending_rows)


def _compute_spanning_edges(
    max_distance: int,
    tasks: np.ndarray,
    sides: np.ndarray,
    points: np.ndarray,
    fingerprints: np.ndarray,
) -> pa.RecordBatch:
    def get_run_ends(*columns: np.ndarray) -> np.ndarray:
        starts, sizes = find_runs(*columns)
        return np.repeat(starts + sizes, sizes)

    candidate_starts = np.where(
        sides == 0, np.arange(len(tasks)) + 1, get_run_ends(tasks, sides)
    )
    n_candidates = get_run_ends(tasks) - candidate_starts
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for row_slice in bounded_slices(n_candidates, _PAIRS_AT_ONCE):
        left, right = expand_ranges(
            candidate_starts[row_slice], n_candidates[row_slice]
        )
        left += row_slice.start
        in_range = (
            np.bitwise_count((points[left] ^ points[right]).view(np.uint64))
            <= max_distance
        )
        left, right = left[in_range], right[in_range]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        roots = _union_sets(
            roots, node_indices[left[is_match]], node_indices[right[is_match]]
        )
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each node pair; ``roots`` maps each node to the smallest member of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_id``, sort key, ``fingerprint`` and ``root`` (its component's minimum fingerprint)."""
    fingerprints = documents.select(
        "doc_id", *place(), fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = stored(fingerprints, "fingerprints")
    edges = find_near_duplicate_edges(
        fingerprints.select("fingerprint").distinct(), max_distance
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    with_roots = salted_join(fingerprints, roots, ["fingerprint"], "left")
    return stored(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint")), "groups"
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its component's minimum ID).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Null and empty
    texts have fingerprint 0. Duplicate rows and rows with a null ID each get a result based on their own
    text. ``component_id`` is null if every ID in the group is null.
    """
    components = _assign_components(documents, shingle_words, max_distance)
    component_ids = components.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return salted_join(components, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest ID is kept, with nulls ordered last. Ties are broken by row content.
    """
    groups = _assign_components(documents, shingle_words, max_distance).groupBy("root")
    canonical_keys = groups.agg(
        F.min(F.struct(*CORPUS_ORDER_KEY)).alias("first")
    ).select("first.*")
    dedup_window = Window.partitionBy(*CORPUS_ORDER_KEY).orderBy(row_hash())
    return (
        documents.select(*place(), F.struct("*").alias("row"))
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter(F.col("copy") == 1)
        .join(canonical_keys.hint("shuffle_hash"), CORPUS_ORDER_KEY, "semi")
        .select("row.*")
    )
