"""Tests for approximate nearest neighbour search against brute-force scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest

from climalert.llm.search.forest import Forest
from climalert.llm.search.neighbours import NeighbourIndex
from tests.llm.support import add_conflicting_columns
from tests.support.comparing import collect_sorted_rows


def create_vectors_df(spark, rows):
    rows = list(rows)
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    vectors = pa.array([vector for _, vector in rows], pa.list_(pa.float32()))
    table = pa.table({"vec_id": ids, "embedding": vectors})
    return add_conflicting_columns(spark.createDataFrame(table))


def make_clustered_vectors(count: int) -> np.ndarray:
    """Generate clustered vectors with varying norms, a third of which are identical."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=count)]
    vectors = (vectors + 0.3 * rng.normal(size=vectors.shape)) * rng.uniform(
        0.7, 1.3, (count, 1)
    )
    vectors[::3] = vectors[0]
    return vectors.astype(np.float32).astype(np.float64)


def test_forest_search_visits_every_leaf_exactly_once():
    vectors = make_clustered_vectors(300)
    forest = Forest.grow(
        vectors, np.linalg.norm(vectors, axis=1).max(), trees=3, depth=4, seed=0
    )
    assert sorted(forest.search(vectors[1])) == list(range(3 * 16))
    assert forest.sample_counts.sum() == 3 * len(vectors)


def test_index_trained_on_sample_meets_recall_target_with_exact_scores(spark):
    vectors, k = make_clustered_vectors(6000), 10
    index = NeighbourIndex.build(
        create_vectors_df(spark, enumerate(vectors)), 8, 32, sample_rows=1000
    )
    queries_df = create_vectors_df(spark, list(enumerate(vectors))[::20])
    tuning = index.tune(queries_df, k, max_queries=100)
    assert tuning.recall >= 0.95 and tuning.probes < index.forest.n_leaves / 5

    results = collect_sorted_rows(
        index.search(queries_df, k, tuning.probes, block_rows=200)
    )
    assert results == collect_sorted_rows(index.search(queries_df, k, tuning.probes))
    hits = 0
    for i, query_id in enumerate(range(0, len(vectors), 20)):
        query_ids, ranks, ids, scores = zip(*results[k * i : k * (i + 1)])
        exact_scores = (vectors * vectors[query_id]).sum(axis=1)
        exact_scores[query_id] = -math.inf
        assert set(query_ids) == {query_id} and ranks == tuple(range(1, k + 1))
        assert scores == pytest.approx(exact_scores[list(ids)], rel=1e-12)
        assert list(ids) == sorted(
            ids, key=lambda vec_id: (-exact_scores[vec_id], vec_id)
        )
        hits += len(set(ids) & set(np.argsort(-exact_scores, kind="stable")[:k]))
    assert hits >= 0.9 * len(results)


def test_search_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, -math.inf]]
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [2, 1]),
        (2, [3, 3]),
        (3, [2]),
        (None, [9, 9]),
    ]
    vectors_df = create_vectors_df(spark, [*rows, *enumerate(invalid_vectors, 10)])
    assert collect_sorted_rows(
        NeighbourIndex.build(vectors_df).search(vectors_df, k=5)
    ) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 3, 4.0),
        (2, 2, 1, 2.0),
        (3, 1, 2, 4.0),
        (3, 2, 1, 2.0),
    ]


def test_empty_index_or_queries_return_no_neighbours(spark):
    empty_df = create_vectors_df(spark, [])
    single_vector_df = create_vectors_df(spark, [(1, [1, 2])])
    assert NeighbourIndex.build(empty_df).search(single_vector_df, k=3).collect() == []
    assert NeighbourIndex.build(single_vector_df).search(empty_df, k=3).collect() == []
