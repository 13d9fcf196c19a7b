"""Tests for threshold-algorithm top-k search against brute-force scoring of all pairs."""

import math
import random
from operator import mul

import numpy as np
import pytest

from flowlytics.llm.top_k import (
    SortedLists,
    quantize,
    threshold_top_k,
    top_inner_products,
)
from tests.llm.support import add_conflicting_columns
from tests.support import collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(vectors: dict, query_ids: list[int], k: int) -> list[tuple]:
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    results = []
    for query_id in sorted(query_ids):
        ranked = sorted(
            (-sum(map(mul, quantized[query_id], quantized[vec_id])), vec_id)
            for vec_id in quantized
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def search_top_k(spark, rows, query_filter: str = "true", **options) -> list[tuple]:
    vectors_df = quantize(
        add_conflicting_columns(
            spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), "vector", "score"
        )
    )
    return collect_sorted_rows(
        top_inner_products(vectors_df.where(query_filter), vectors_df, **options)
    )


@pytest.mark.parametrize("blocks", [{}, {"candidate_block": 40, "query_block": 25}])
@pytest.mark.parametrize(("dimensions", "levels"), [(2, 3), (3, 1000), (24, 1000)])
def test_results_match_brute_force(spark, dimensions, levels, blocks):
    rng = random.Random(dimensions)
    vectors = {
        vec_id: [rng.randrange(levels) / levels - 0.4 for _ in range(dimensions)]
        for vec_id in range(-150, 150)
    }
    actual = search_top_k(spark, list(vectors.items()), "vec_id % 5 = 0", **blocks)
    assert actual == brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 5 == 0], 5
    )


def test_terminates_early_when_no_unseen_vector_can_enter_top_k():
    vectors = np.random.default_rng(1).integers(-10, 10, (400, 3)).astype(float)
    vectors[[17, 250]] = 100
    top_indices, scan_depths = threshold_top_k(
        SortedLists(vectors), np.array([[1.0, 2, 3]]), 2
    )
    assert sorted(top_indices[0]) == [17, 250] and scan_depths[0] <= 100


def test_most_queries_terminate_early_on_dense_vectors():
    vectors = np.floor(32 * np.random.default_rng(1).standard_normal((2000, 64)))
    top_indices, scan_depths = threshold_top_k(SortedLists(vectors), vectors[:100], 5)
    expected = np.argsort(-vectors[:100] @ vectors.T, axis=1, kind="stable")[:, :5]
    assert (np.sort(top_indices) == np.sort(expected)).all() and np.mean(
        scan_depths < 1000
    ) > 0.8


def test_scores_are_exact_for_large_components(spark):
    vectors = {
        vec_id: [2.0**21 + vec_id / 256, -(2.0**21) + vec_id % 3]
        for vec_id in range(12)
    }
    assert search_top_k(spark, list(vectors.items()), k=3) == brute_force_top_k(
        vectors, list(vectors), 3
    )


def test_every_finite_vector_is_a_candidate(spark):
    vectors = {
        0: [1.0, 0.0],
        1: [1e7, 0.0],
        2: [0.5, 1e30],
        3: [-1e30, 0.0],
        4: [0.25, 0.0],
    }
    actual = search_top_k(spark, list(vectors.items()), "vec_id = 0", k=3)
    assert actual == brute_force_top_k(vectors, [0], 3) and [
        row[2] for row in actual
    ] == [1, 2, 4]


def test_raises_when_returned_score_overflows_int64(spark):
    with pytest.raises(Exception, match="The score of vectors 0 and 1 overflows"):
        search_top_k(spark, [(0, [1.0]), (1, [1e30]), (2, [1.0])], "vec_id = 0", k=1)


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {1: [1.0, -0.001], 2: [0.0, 0.0], 3: [0.5], 4: []}
    invalid_vectors = [None, [None, 1.0], [math.nan, 1.0], [math.inf], [-math.inf]]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [1.0]),
        (1, valid_vectors[1]),
        (3, [0.25]),
    ]
    assert search_top_k(spark, rows) == brute_force_top_k(
        valid_vectors, list(valid_vectors), 5
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_fewer_than_two_vectors_returns_no_results(spark, rows):
    assert search_top_k(spark, rows) == []
