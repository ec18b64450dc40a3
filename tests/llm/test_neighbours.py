"""Test the approximate nearest neighbour graph index against brute-force search."""

import math

import numpy as np
import pytest

from tallyhaul.llm.neighbours import build_index, measure_recall, search_index
from tallyhaul.llm.pruned_graph import (
    NO_NODE,
    GraphConfig,
    beam_search,
    build_graph,
    robust_prune,
)
from tallyhaul.sources.scratch import materialize
from tests.llm.support import table
from tests.support import to_multiset


@pytest.fixture
def embeddings(spark):
    return lambda rows: table(spark, rows, "vec_id long, embedding array<float>")


def make_skewed_vectors(count, dimensions):
    vectors = np.random.default_rng(1).normal(size=(count, dimensions))
    vectors[::3] = vectors[0] + vectors[::3] / 100
    return vectors.astype(np.float32).astype(np.float64)


def exact_nearest_neighbours(vectors, query, k):
    return np.argsort(np.sum((vectors - query) ** 2, axis=1), kind="stable")[:k]


def test_pruning_keeps_diverse_edges_and_relaxation_increases_degree():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [20, 0]], float)

    def prune(relaxation):
        candidates = np.array([[4, 3, NO_NODE, 2, 1]])
        neighbours = robust_prune(
            points, np.array([0]), candidates, GraphConfig(4, 4, relaxation)
        )
        return neighbours[neighbours != NO_NODE].tolist()

    assert (prune(1.0), prune(1.2), prune(3)) == ([1, 3], [1, 3, 4], [1, 3, 2, 4])


def test_beam_search_has_high_recall_and_visits_few_nodes():
    vectors = make_skewed_vectors(3000, 32)
    results, visited = beam_search(
        build_graph(vectors, GraphConfig()), vectors[:100], 64
    )
    hits = [
        set(neighbours[:10]) & set(exact_nearest_neighbours(vectors, q, 10))
        for q, neighbours in zip(vectors, results)
    ]
    assert np.mean([len(query_hits) for query_hits in hits]) >= 9
    assert np.sum(visited != NO_NODE, axis=1).max() < 150


def test_all_nodes_are_reachable_at_minimum_degree():
    vectors = make_skewed_vectors(200, 4)
    results, _ = beam_search(
        build_graph(vectors, GraphConfig(degree=1, beam=2)), vectors[:1], 200
    )
    assert sorted(results[0]) == list(range(200))


def test_sharded_index_has_high_recall_and_exact_scores(embeddings):
    vectors = make_skewed_vectors(3000, 64)
    df = embeddings(enumerate(vectors.tolist()))
    index_df = materialize(build_index(df, shard_size=1000))
    queries_df = df.where("vec_id % 10 = 0")
    assert sum(len(row.ids) for row in index_df.select("ids").collect()) == 3000
    results = search_index(index_df, queries_df).collect()
    ground_truth = {
        (q, n)
        for q in range(0, 3000, 10)
        for n in exact_nearest_neighbours(vectors, vectors[q], 11)[1:]
    }
    recall = len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )
    assert recall >= 0.9
    assert measure_recall(index_df, queries_df) == pytest.approx(recall)
    exact_distances = [
        math.dist(vectors[row.query_id], vectors[row.vec_id]) for row in results
    ]
    assert [row.score for row in results] == pytest.approx(exact_distances, rel=1e-14)


def test_duplicate_vectors_break_ties_by_smallest_id(embeddings):
    df = embeddings([(vec_id, [1, vec_id % 2]) for vec_id in range(300)])
    result_df = search_index(
        build_index(df, shard_size=100), df.where("vec_id = 4"), k=3
    )
    assert to_multiset(result_df) == to_multiset(
        [(4, 1, 0, 0.0), (4, 2, 2, 0.0), (4, 3, 6, 0.0)]
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(embeddings):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [1, -math.inf]]
    valid_rows = [
        (1, [3, 0]),
        (2, [3, 4]),
        (2, [9, 9]),
        (3, [2**100, 0]),
        (3, [2**100, 0]),
        (4, [1]),
    ]
    float_rows = [(vec_id, list(map(float, vector))) for vec_id, vector in valid_rows]
    df = embeddings([*enumerate(invalid_vectors, 10), (None, [3, 1]), *float_rows])
    result_df = search_index(build_index(df), df.where("vec_id NOT IN (2, 3)"))
    assert to_multiset(result_df) == to_multiset([(1, 1, 2, 4.0), (1, 2, 3, 2.0**100)])


def test_preserves_double_precision(spark):
    vectors = [(1, [1.0, 0.0]), (2, [1.0 + 2**-40, 0.0]), (3, [1.0 + 2**-45, 0.0])]
    df = table(spark, vectors, "vec_id long, embedding array<double>")
    result_df = search_index(build_index(df), df.where("vec_id = 1"))
    assert to_multiset(result_df) == to_multiset([(1, 1, 3, 2**-45), (1, 2, 2, 2**-40)])


def test_empty_index_returns_no_results(embeddings):
    assert search_index(build_index(embeddings([])), embeddings([(1, [1.0])])).isEmpty()
