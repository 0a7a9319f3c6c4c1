"""Tests for nearest neighbour search, compared against brute force."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from doortally.llm import neighbours, queries
from doortally.llm.kmeans_tree import KMeansTree
from doortally.llm.neighbours import build_index, nearest_neighbours
from tests.llm import corpus
from tests.rows import values


def create_embeddings_df(spark, rows):
    table = pa.Table.from_pylist(
        [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows],
        pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}),
    )
    return corpus.with_clashing_columns(spark.createDataFrame(table).repartition(3))


def brute_force_knn(matrix, query_ids, k=5):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        nearest = sorted(
            (n for n in range(len(matrix)) if n != query_id), key=lambda n: -scores[n]
        )[:k]
        yield from (
            (query_id, rank, n, pytest.approx(scores[n], abs=1e-14))
            for rank, n in enumerate(nearest, 1)
        )


def compute_recall(result, expected):
    ground_truth = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(ground_truth & set(values(result, "query_id", "vec_id"))) / len(
        ground_truth
    )


def generate_clustered_vectors(count, dimension=16):
    rng = np.random.default_rng(0)
    return rng.normal(size=(40, dimension))[rng.integers(40, size=count)] + rng.normal(
        0, 0.2, (count, dimension)
    )


def test_best_bin_first_visits_each_leaf_once_starting_with_assigned_leaf():
    points = generate_clustered_vectors(600)
    tree = KMeansTree.fit(
        points / np.linalg.norm(points, axis=1, keepdims=True),
        branching=3,
        leaf_size=10,
    )
    for point, assigned_leaf in zip(
        points[:20], tree.leaves_of(points[:20]), strict=True
    ):
        visited_leaves = list(tree.best_bin_first(point))
        assert visited_leaves[0] == assigned_leaf and sorted(visited_leaves) == list(
            range(tree.leaves)
        )


def test_full_recall_matches_brute_force_with_many_duplicate_vectors(fragmented):
    matrix = generate_clustered_vectors(2100)
    matrix[::3] = matrix[0]
    vectors = create_embeddings_df(fragmented, enumerate(matrix.tolist()))
    result = nearest_neighbours(
        build_index(vectors, max_sample=500),
        vectors.filter("vec_id % 100 = 0"),
        recall=1,
    )
    assert values(result, *result.columns) == list(
        brute_force_knn(matrix, range(0, 2100, 100))
    )


def test_calibration_on_query_subset_meets_recall_while_probing_few_leaves(
    spark, monkeypatch
):
    matrix = generate_clustered_vectors(4000)
    probe_counts = []
    original_search = neighbours._search
    monkeypatch.setattr(
        neighbours,
        "_search",
        lambda *args: probe_counts.append(args[-1]) or original_search(*args),
    )
    vectors = create_embeddings_df(spark, enumerate(matrix.tolist()))
    index = build_index(vectors, max_sample=2000, branching=6, leaf_size=20)
    result = nearest_neighbours(
        index, vectors.filter("vec_id % 10 = 0"), max_calibration=80
    )
    assert (
        index.leaf_sizes.sum() == 4000 and probe_counts[-1] < len(index.leaf_sizes) / 5
    )
    assert compute_recall(result, brute_force_knn(matrix, range(0, 4000, 10))) >= 0.93


def test_skips_invalid_vectors_and_keeps_extreme_magnitudes(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid = [
        (0, [1e200, 0.0]),
        (0, [1e200, 0.0]),
        (1, [3e-200, 4e-200]),
        (2, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors = create_embeddings_df(spark, [*valid, *enumerate(invalid, 10)])
    result = nearest_neighbours(
        build_index(vectors, leaf_size=1),
        vectors.filter("vec_id not in (1, 2)"),
        recall=0,
    )
    assert values(result, *result.columns) == [
        (0, 1, 1, pytest.approx(0.6)),
        (0, 2, 2, -1),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]], ids=["empty", "alone"])
def test_returns_no_neighbours_without_candidates(spark, rows):
    vectors = create_embeddings_df(spark, rows)
    assert nearest_neighbours(build_index(vectors), vectors).collect() == []


def test_query_meets_target_recall_on_sample_data(spark, sample):
    table = pq.read_table(f"{sample('sf0.1')}/embeddings.parquet").sort_by("vec_id")
    assert table["vec_id"].to_pylist() == list(range(len(table)))
    expected = brute_force_knn(
        np.array(table["embedding"].to_pylist()), range(0, len(table), 50)
    )
    assert (
        compute_recall(queries.nearest_embeddings(spark, sample("sf0.1")), expected)
        >= 0.97
    )
