"""Tests for the vector index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from hustings.llm.jobs import nearest_embeddings
from hustings.llm.kmeans_tree import KMeansTree
from hustings.llm.neighbours import VectorIndex
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm.corpora import stored, table

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def compute_exact_neighbours(rows, query_ids, k):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows], np.float32).astype(float)
    neighbours = []
    for query_id in query_ids:
        scores = (vectors * vectors[ids == query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        neighbours += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual, expected):
    pairs = {(row[0], row[2]) for row in collect_sorted_rows(actual)}
    return np.mean([(query_id, vec_id) in pairs for query_id, _, vec_id, _ in expected])


def test_sample_embeddings_meet_recall_target(spark, large_sample_data):
    rows = stored(large_sample_data, "embeddings", "vec_id", "embedding")
    expected = compute_exact_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
    )
    actual = nearest_embeddings(spark, large_sample_data).toArrow()
    assert actual.num_rows == len(expected)
    assert recall(actual, expected) >= 0.9


def test_clustered_vectors_with_varying_norms_and_duplicate_skew(spark, as_if_large):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))[rng.integers(40, size=2000)]
    vectors = (centroids + rng.normal(0, 0.3, (2000, 16))) * rng.uniform(
        0.5, 2, (2000, 1)
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = table(spark, rows, EMBEDDING_SCHEMA)
    queries_df = embeddings_df.filter("vec_id % 5 = 0")
    expected = compute_exact_neighbours(rows, range(0, 2000, 5), 10)

    index = VectorIndex(
        embeddings_df, branching=8, leaf_size=12, sample_values=16_000, shard_rows=200
    )
    calibration = index.calibrate(queries_df, 10, trials=100)
    assert calibration.leaf_visits < 30
    assert (
        recall(index.search(queries_df, 10, calibration.leaf_visits), expected) >= 0.9
    )
    assert_rows(index.search(queries_df, 10, leaf_visits=10**6), expected)


def test_exhaustive_search_is_exact_with_duplicates_and_hot_shard(spark, as_if_large):
    vectors = np.random.default_rng(2).integers(-9, 10, (600, 6)).astype(float)
    vectors[::3] = 20.0
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = table(spark, rows, EMBEDDING_SCHEMA)
    index = VectorIndex(embeddings_df, branching=4, leaf_size=20, shard_rows=100)

    candidates_df, _ = index._contenders(k=5)
    duplicates_df = candidates_df.filter("vec_id % 3 = 0").select("vec_id")
    assert_rows(duplicates_df, [(vec_id,) for vec_id in range(0, 18, 3)])
    neighbours_df = index.search(embeddings_df, 5, leaf_visits=10**6, lane_queries=64)
    assert_rows(neighbours_df, compute_exact_neighbours(rows, range(600), 5))


def test_handles_invalid_duplicate_and_short_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (3, [3.0]),
        (2, [1.0, 1.0]),
        (None, [5.0, 5.0]),
    ]
    embeddings_df = table(
        spark, [*rows, *enumerate(invalid_vectors, 10)], EMBEDDING_SCHEMA
    )
    neighbours_df = VectorIndex(embeddings_df, leaf_size=1).search(
        embeddings_df, k=20, leaf_visits=1
    )
    ranked_ids = {1: (2, 3), 2: (1, 3), 3: (1, 2)}
    assert_rows(
        neighbours_df,
        [
            (q, rank, v, 3.0)
            for q in ranked_ids
            for rank, v in enumerate(ranked_ids[q], 1)
        ],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_has_no_neighbours(spark, rows):
    embeddings_df = table(spark, rows, EMBEDDING_SCHEMA)
    index = VectorIndex(embeddings_df)
    assert (
        index.search(
            embeddings_df, 5, index.calibrate(embeddings_df, 5).leaf_visits
        ).count()
        == 0
    )


def test_tree_traversal_visits_every_leaf_once():
    sample = np.random.default_rng(1).normal(size=(500, 4))
    tree = KMeansTree.fit(sample, branching=3, leaf_size=10)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert sorted(tree.best_bins(sample[0])) == leaves
    assert set(tree.leaves_of(sample)) <= set(leaves)
