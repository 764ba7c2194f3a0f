"""Test multi-index hashing against brute-force nearest-neighbour search."""

import numpy as np
import pytest

from clickmill.llm import neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<double>, rank string, visit string"


def make_vectors_df(spark, rows):
    return spark.createDataFrame([(*row, "x", "y") for row in rows], VECTORS_SCHEMA)


def generate_clustered_vectors(n_rows, dimensions):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, dimensions)) * np.linspace(2, 0.2, dimensions)
    return centres[rng.integers(40, size=n_rows)] + 0.3 * rng.normal(
        size=(n_rows, dimensions)
    )


def compute_recall(results, vectors):
    """Validate ranks and scores, and return recall@5. Each vector's ID is its index in ``vectors``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    query_ids, hits = range(0, len(vectors), 50), 0
    for query_id in query_ids:
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -2
        top_k = sorted(
            (row for row in results if row["query_id"] == query_id),
            key=lambda row: row["rank"],
        )
        assert [row["rank"] for row in top_k] == [1, 2, 3, 4, 5]
        assert top_k == sorted(top_k, key=lambda row: (-row["score"], row["vec_id"]))
        assert [row["score"] for row in top_k] == pytest.approx(
            [similarities[row["vec_id"]] for row in top_k], abs=1e-12
        )
        hits += len(
            {row["vec_id"] for row in top_k} & set(np.argsort(-similarities)[:5])
        )
    return hits / (5 * len(query_ids))


@pytest.mark.parametrize(
    ("bits", "n_codes"), [(64, 3_000), (64, 1), (20, 500), (3, 100)]
)
def test_probing_returns_exactly_the_codes_within_hamming_radius(bits, n_codes):
    rng = np.random.default_rng(1)
    bit_flips = rng.random((n_codes, bits)) < rng.random((n_codes, 1)) / 2
    codes = bit_flips @ (np.uint64(1) << np.arange(bits, dtype=np.uint64))
    index = neighbours.MultiIndex(codes, bits)
    for code in codes[:5]:
        for radius in range(bits + 1):
            expected = np.flatnonzero(np.bitwise_count(codes ^ code) <= radius)
            assert index.within(code, radius).tolist() == expected.tolist()


def test_fitted_rotation_has_lower_quantisation_error_than_random_rotation(monkeypatch):
    vectors = generate_clustered_vectors(2_000, 32)

    def compute_quantisation_score(hasher):
        assert hasher.projection.T @ hasher.projection == pytest.approx(
            np.eye(32), abs=1e-9
        )
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.abs((unit_vectors - hasher.centre) @ hasher.projection).mean()

    fitted_score = compute_quantisation_score(neighbours.fit_hasher(vectors))
    monkeypatch.setattr(neighbours, "_ROTATION_STEPS", 0)
    assert fitted_score > 1.05 * compute_quantisation_score(
        neighbours.fit_hasher(vectors)
    )


def test_recall_across_multiple_shards_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VALUES", 80_000)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_VALUES", 2_000)
    vectors = generate_clustered_vectors(3_000, 96)
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    neighbours_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), fit_rows=500
    )
    assert compute_recall(neighbours_df.collect(), vectors) >= 0.9


def test_ignores_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [1e300, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 50)]
    )
    neighbours_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 50")
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 4, -1.0),
    ]


def test_search_radius_expands_for_query_far_from_duplicate_vectors(spark):
    duplicates_df = make_vectors_df(
        spark, [(n, [1.0, n % 2.0, 0.0, 0.5] * 4) for n in range(1, 60)]
    )
    neighbours_df = neighbours.nearest_neighbours(
        duplicates_df, make_vectors_df(spark, [(0, [-1.0, 0.3, 2.0, 0.1] * 4)]), k=3
    )
    assert [row.vec_id for row in neighbours_df.orderBy("rank").collect()] == [1, 3, 5]
