import math

import numpy as np
import pytest

from beckon.llm.queries import top_inner_products
from beckon.llm.top_k import top_k
from tests.llm.support import assert_matches_definition
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(queries, candidates, k):
    result = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), id_)
            for id_, vector in candidates
            if id_ != query_id
        ]
        result += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(result)


def test_query_matches_definition(spark, medium_dir):
    assert_matches_definition(
        top_inner_products(spark, medium_dir), "top_inner_products", medium_dir
    )


def test_breaks_ties_by_id_across_refinements_and_tiles(frame):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-4, 5, (240, 6))
    vectors[::3] = [4, 4, 4, -4, 4, 4]
    rows = list(zip(rng.permutation(240).tolist(), vectors.tolist(), strict=True))
    result = top_k(
        frame(VECTORS_SCHEMA, *rows[:70]),
        frame(VECTORS_SCHEMA, *rows),
        7,
        bins=6,
        tile_rows=50,
    )
    assert collect_sorted_rows(result) == brute_force_top_k(rows[:70], rows, 7)


def test_skips_invalid_rows_and_ranks_duplicates(spark, frame, corpus):
    rows = [
        (0, [1.0, -0.001], "x"),
        (0, [1.0, -0.001], None),
        (1, [0.5, 0.5], "x"),
        (1, [0.5, 0.5], "x"),
        (2, [], "x"),
        (3, [1.0], "x"),
        (None, [9.0, 9.0], "x"),
        (50, None, "x"),
        (100, [None, 1.0], "x"),
        (150, [math.nan, 1.0], "x"),
        (7, [math.inf, 1.0], "x"),
    ]
    data_dir = corpus(
        embeddings=frame("vec_id long, embedding array<float>, score string", *rows)
    )
    expected = [(0, 1, 3, 65536), (0, 2, 1, 32640), (0, 3, 1, 32640), (0, 4, 2, 0)]
    assert collect_sorted_rows(top_inner_products(spark, data_dir)) == expected


def test_scores_beyond_double_precision_are_exact_and_overflow_raises(frame):
    rows = [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 3]), (3, [2**30, 2])]
    vectors = frame(
        f"{VECTORS_SCHEMA}, node int, cell int", *[(*row, 0, 1) for row in rows]
    )
    assert collect_sorted_rows(
        top_k(vectors.limit(1), vectors, 2, bins=2**16)
    ) == brute_force_top_k(rows[:1], rows, 2)
    overflow_df = frame(VECTORS_SCHEMA, (0, [2**40]), (1, [2**40]))
    with pytest.raises(ValueError, match="64 bits"):
        top_k(overflow_df, overflow_df, 1)


def test_empty_input_or_single_vector_returns_no_rows(frame):
    empty_df = frame(VECTORS_SCHEMA)
    single_df = frame(VECTORS_SCHEMA, (0, [1]))
    assert [
        top_k(*inputs, 3).count()
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]
