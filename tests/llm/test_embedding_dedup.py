import math

import numpy as np
import pytest

from beckon.llm.binary_codes import Quantiser
from beckon.llm.embedding_dedup import near_duplicate_vectors
from beckon.llm.queries import embedding_duplicates
from tests.llm.support import assert_matches_definition, least_reachable
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosine):
    """Return a random vector with exactly the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors, threshold=0.95):
    adjacency = (
        normalize_rows(vectors) @ normalize_rows(vectors).T >= threshold
    ) & ~np.eye(len(vectors), dtype=bool)
    component_ids = least_reachable(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (row, int(adjacency[row].sum()), component_ids[row], component_ids[row] == row)
        for row in range(len(vectors))
    ]


def make_near_duplicate_vectors(rng, dim):
    """Generate pairs on both sides of the threshold, a loose cluster, exact and scaled duplicates, and a chain on an arc."""
    base = normalize_rows(rng.normal(size=(100, dim)))
    cluster = random_vectors_at_cosine(rng, np.tile(base[0], (200, 1)), 0.975)
    arc = np.zeros((20, dim))
    arc[:, 0], arc[:, 1] = np.cos(np.arange(20) * 0.2), np.sin(np.arange(20) * 0.2)
    parts = [
        base,
        random_vectors_at_cosine(rng, base, 0.9501),
        random_vectors_at_cosine(rng, base, 0.9499),
        cluster,
        cluster[:30],
        3 * base[:9],
        arc,
    ]
    return rng.permutation(np.vstack(parts))


def test_cosine_estimates_are_unbiased_and_within_error_bound():
    rng = np.random.default_rng(0)
    data_vector = normalize_rows(rng.normal(size=(1, 100)))
    query_vector = random_vectors_at_cosine(rng, data_vector, 0.6)
    errors, bounds = [], []
    for seed in range(300):
        quantiser = Quantiser(100, seed)
        codes, factors = quantiser.encode(data_vector)
        errors.append(
            quantiser.estimate(codes, factors, quantiser.rotate(query_vector)).item()
            - 0.6
        )
        bounds.append(quantiser.error_bound(factors, 0.6, 1.0).item())
    assert abs(np.mean(errors)) < 0.01
    assert np.std(errors) == pytest.approx(np.mean(bounds), rel=0.15)
    assert (np.abs(errors) < 4.5 * np.array(bounds)).all()


@pytest.mark.parametrize("width", [3, 100])
def test_edges_and_components_match_brute_force_with_small_tiles(frame, width):
    vectors = make_near_duplicate_vectors(np.random.default_rng(width), width)
    result = near_duplicate_vectors(
        frame(VECTORS_SCHEMA, *enumerate(vectors.tolist())), tile_rows=64
    )
    assert collect_sorted_rows(result) == brute_force_dedup(vectors)


def test_finds_pairs_just_above_threshold(frame):
    rng = np.random.default_rng(5)
    base = normalize_rows(rng.normal(size=(5000, 64)))
    vectors = np.vstack([base, random_vectors_at_cosine(rng, base, 0.950001)])
    result = near_duplicate_vectors(frame(VECTORS_SCHEMA, *enumerate(vectors.tolist())))
    assert collect_sorted_rows(result, "vec_id", "n_links", "component_id") == [
        (n, 1, n % 5000) for n in range(10_000)
    ]


def test_embedding_duplicates_matches_sql_definition(spark, frame, corpus):
    rows = [
        *enumerate(make_near_duplicate_vectors(np.random.default_rng(3), 64).tolist()),
        (-1, None),
        (-2, [0.0] * 64),
    ]
    corpus_dir = corpus(
        embeddings=frame("vec_id long, embedding array<float>", *rows, rows[5])
    )
    assert_matches_definition(
        embedding_duplicates(spark, corpus_dir), "embedding_duplicates", corpus_dir
    )


def test_handles_edge_case_vectors_and_ids(frame):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (None, [1e300]),
        (11, [1e-300]),
        (None, None),
    ]
    result = near_duplicate_vectors(
        frame(f"{VECTORS_SCHEMA}, kept int, node int", *[(*row, 1, 2) for row in rows])
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
    duplicates = [(10, 3, 10, True), (10, 3, 10, True), (11, 3, 10, False)]
    assert collect_sorted_rows(result) == [
        (None, 0, None, False),
        (None, 3, 10, False),
        *singletons,
        *duplicates,
    ]


def test_empty_input_returns_no_rows(frame):
    assert near_duplicate_vectors(frame(VECTORS_SCHEMA)).count() == 0
