"""Tests comparing the graph-based nearest neighbour index with brute-force search."""

import math

import numpy as np
import pytest

from lintel.llm.graph import scale_and_pad, robust_prune
from lintel.llm.neighbours import build_index, measure_recall, search
from lintel.llm.queries import nearest_embeddings
from lintel.session import create_literal_df
from tests.support import assert_rows, read_source_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def find_exact_neighbours(matrix: np.ndarray, k: int = 20) -> set[tuple[int, int]]:
    scores = matrix[::20].astype(float) @ matrix.astype(float).T
    scores[np.arange(len(scores)), np.arange(0, len(matrix), 20)] = -np.inf
    top_k = np.argsort(-scores.round(9), kind="stable")[:, :k]
    return {
        (20 * query_index, int(neighbour_id))
        for query_index, row in enumerate(top_k)
        for neighbour_id in row
    }


def make_vector_distributions() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(3000, 32))
    return {
        "uniform": noise,
        "tight clusters": rng.normal(size=(25, 32))[rng.integers(25, size=3000)]
        + 0.05 * noise,
        "uneven lengths": noise * rng.lognormal(size=(3000, 1)),
        "a third equal": np.where(rng.random((3000, 1)) < 1 / 3, noise[0], noise),
    }


@pytest.mark.parametrize("shape", make_vector_distributions())
def test_recall(spark, shape):
    matrix = make_vector_distributions()[shape].astype(np.float32)
    vectors = create_literal_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    index = build_index(vectors, shard_rows=1600)
    queries = vectors.filter("vec_id % 20 = 0")
    neighbours = search(index, queries, 20, block_rows=100)
    pairs = {(row.query_id, row.vec_id) for row in neighbours.collect()}
    expected = find_exact_neighbours(matrix)
    recall = len(pairs & expected) / len(expected)
    assert len(pairs) == len(expected) and recall > 0.95
    assert measure_recall(index, queries, neighbours, 20) == pytest.approx(recall)


def test_pruning_drops_occluded_edge_unless_threshold_is_relaxed():
    angles = np.radians([0, 10, 40, -30])
    points = scale_and_pad(np.column_stack([np.cos(angles), np.sin(angles)]))
    node = np.array([0])
    candidates = np.array([[3, 2, 1, 0, 1]])
    assert robust_prune(points, node, candidates, 3, 1.2).tolist() == [[1, 3, 4]]
    assert robust_prune(points, node, candidates, 3, 1.5).tolist() == [[1, 3, 2]]


def test_handles_edge_case_rows_ties_and_conflicting_columns(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (3, [2.0, 0.0]),
        (1, [0.0, 1.0]),
        (2, [0.0, 1.0]),
        (2, [0.0, 1.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [
        (4, [3.0, 3.0]),
        (None, [9.0, 9.0]),
        (5, [9.0, 9.0, 9.0]),
        *enumerate(invalid_embeddings, 20),
    ]
    vectors = create_literal_df(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "'x' AS shard", "'y' AS dimensions", "1 AS score"
    )
    neighbours = search(
        build_index(vectors, shard_rows=3),
        vectors.filter("vec_id = 0 OR vec_id >= 5"),
        20,
    )
    assert_rows(
        neighbours, [(0, 1, 4, 9.0), (0, 2, 1, 2.0), (0, 3, 2, 2.0), (0, 4, 3, 2.0)]
    )


def test_empty_input_returns_no_rows(spark):
    vectors = create_literal_df(spark, [], VECTORS_SCHEMA)
    assert search(build_index(vectors), vectors, 20).collect() == []


def test_recall_and_scores_on_sample_data(spark, sample):
    rows = sorted(read_source_rows(sample, "embeddings"), key=lambda row: row["vec_id"])
    matrix = np.array([row["embedding"] for row in rows])
    actual = nearest_embeddings(spark, sample).collect()
    expected = find_exact_neighbours(matrix)
    assert len({(row.query_id, row.vec_id) for row in actual} & expected) > 0.98 * len(
        expected
    )
    assert all(
        row.score == pytest.approx(matrix[row.query_id] @ matrix[row.vec_id], abs=1e-14)
        for row in actual
    )
