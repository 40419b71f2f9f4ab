"""Test nearest-neighbour search against brute force, and check the properties of cross-polytope LSH."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EMBEDDINGS_SCHEMA, EDGE_CASE_VECTORS, table
from tillhouse.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from tillhouse.llm.neighbours import (
    LshSearchConfig,
    exact_neighbours,
    nearest_neighbours,
)


def brute_force_knn(vectors, query_id, k=10):
    distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
    return [n for n in np.argsort(distances, kind="stable").tolist() if n != query_id][
        :k
    ]


def group_by_query(neighbours_df):
    results = {}
    for row in sorted(neighbours_df.collect()):
        results.setdefault(row.query_id, []).append(row)
        assert row.rank == len(results[row.query_id])
    return results


def test_recall_generalizes_beyond_tuning_queries_with_exact_scores_and_tie_breaking(
    spark,
):
    rng = np.random.default_rng(8)
    vectors = 5 + rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, size=(3000, 1))
    vectors[2000:] = vectors[1990]
    df = table(
        spark,
        [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)],
        EMBEDDINGS_SCHEMA,
    )
    config = LshSearchConfig(tuning_queries=80, slice_rows=300)
    results = group_by_query(
        nearest_neighbours(df, df.filter(F.col("vec_id") % 10 == 0), 10, config)
    )
    assert sorted(results) == list(range(0, 3000, 10))
    recalls = []
    for query_id, hits in results.items():
        ids = [hit.vec_id for hit in hits]
        assert len(set(ids)) == 10 and hits == sorted(
            hits, key=lambda hit: (hit.score, hit.vec_id)
        )
        distances = np.linalg.norm(vectors[ids] - vectors[query_id], axis=1)
        assert [hit.score for hit in hits] == pytest.approx(distances, abs=1e-12)
        if query_id >= 1990:
            assert ids == brute_force_knn(vectors, query_id)
        else:
            recalls.append(len(set(ids) & set(brute_force_knn(vectors, query_id))) / 10)
    assert np.mean(recalls) >= 0.9


@pytest.mark.parametrize("search", [nearest_neighbours, exact_neighbours])
def test_returns_all_valid_vectors_when_fewer_than_k(spark, search):
    vectors = np.random.default_rng(1).normal(size=(5, 8))
    rows = [
        (n, vector, None)
        for n, vector in enumerate([*vectors.tolist(), *EDGE_CASE_VECTORS, [1.0, 2.0]])
    ]
    df = table(spark, [*rows, rows[2], (None, [1.0] * 8, 1)], EMBEDDINGS_SCHEMA)
    actual = {
        query_id: [hit.vec_id for hit in hits]
        for query_id, hits in group_by_query(search(df, df, 10)).items()
    }
    assert actual == {
        query_id: brute_force_knn(vectors, query_id) for query_id in range(5)
    }


def test_falls_back_to_exact_search_when_probes_miss_neighbours(spark):
    outlier, inlier = np.random.default_rng(3).normal(size=(2, 384))
    df = table(
        spark,
        [(n, (inlier if n else outlier).tolist(), 0) for n in range(15)],
        EMBEDDINGS_SCHEMA,
    )
    hits = group_by_query(nearest_neighbours(df, df.filter("vec_id = 0"), 10))[0]
    assert [hit.vec_id for hit in hits] == list(range(1, 11))
    assert [hit.score for hit in hits] == pytest.approx(
        [np.linalg.norm(outlier - inlier)] * 10
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        nearest_neighbours(
            table(spark, [], EMBEDDINGS_SCHEMA), table(spark, [], EMBEDDINGS_SCHEMA), 10
        ).collect()
        == []
    )


def test_hadamard_transform_is_orthonormal_with_equal_magnitude_entries():
    matrix = hadamard_transform(np.eye(16))
    assert np.allclose(matrix @ matrix.T, np.eye(16)) and np.allclose(
        np.abs(matrix), 0.25
    )


def test_probe_sequences_are_prefix_consistent_and_cover_all_buckets():
    hasher = CrossPolytopeHash(np.zeros(6), tables=1, bits=10, seed=0)
    vectors = np.random.default_rng(2).normal(size=(50, 6))
    all_probes = hasher.probes(vectors, 0, 2000)
    assert (np.sort(all_probes, axis=1) == np.arange(1024)).all()
    for num_probes in (1, 2, 20):
        assert (
            hasher.probes(vectors, 0, num_probes) == all_probes[:, :num_probes]
        ).all()
