"""Tests for the inverted multi-index, using brute-force search as the reference."""

import math

import numpy as np
import pyarrow.parquet as pq

from quadtrail.llm import queries
from quadtrail.llm.multi_index import MultiIndex

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * matrix[ids == query_id], axis=1)[:, -1]
        top_indices = [
            idx for idx in np.lexsort((ids, -scores)) if ids[idx] != query_id
        ][:k]
        rows += [
            (query_id, rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(top_indices, 1)
        ]
    return rows


def recall(actual, expected):
    """Return the fraction of expected neighbours retrieved. A neighbour counts only if its score matches exactly."""
    assert [row[:2] for row in sorted(actual)] == [row[:2] for row in sorted(expected)]
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def test_traversal_visits_every_cell_once_nearest_first():
    vectors = np.random.default_rng(0).normal(size=(300, 5))
    index = MultiIndex(vectors, 7)
    centroids = np.array(
        [
            [*first, *second]
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    assert (
        list(index.traverse(vectors[0])) == np.argsort(-centroids @ vectors[0]).tolist()
    )
    assert np.array_equal(
        index.cells(vectors),
        np.linalg.norm(vectors[:, None] - centroids, axis=2).argmin(axis=1),
    )
