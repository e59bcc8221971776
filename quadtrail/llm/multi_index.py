"""Cell assignment and probe order for an inverted multi-index.

Each half of a vector is quantised with its own codebook, and the pair of centroids identifies the
vector's cell. Two codebooks of K centroids thus give K * K cells. See Babenko and Lempitsky, "The
Inverted Multi-Index", 2012.
"""

import heapq
from collections.abc import Iterator

import numpy as np

_KMEANS_ITERATIONS = 15
_ROW_BATCH_SIZE = 4096


class MultiIndex:
    """Two codebooks of `num_centroids` entries, fitted by k-means to the two halves of the sample vectors."""

    def __init__(self, sample: np.ndarray, num_centroids: int):
        self.codebooks = [
            _fit_kmeans(subvectors, num_centroids)
            for subvectors in np.array_split(sample, 2, axis=1)
        ]
        self.width = len(self.codebooks[1])
        self.cell_count = len(self.codebooks[0]) * self.width

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell ID of each vector."""
        first_codes, second_codes = map(
            _find_nearest_centroids, np.array_split(vectors, 2, axis=1), self.codebooks
        )
        return first_codes * self.width + second_codes

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all cells, ordered by the summed distance (negated inner product) of their two centroids.

        With both codebooks sorted by distance, a pair becomes a candidate only after the previous pair
        in its row, or the one above it in the first column. The heap thus holds at most K pairs.
        """
        distances = [
            -(codebook @ subvector)
            for codebook, subvector in zip(self.codebooks, np.array_split(query, 2))
        ]
        row_order, column_order = (
            np.argsort(distance, kind="stable").tolist() for distance in distances
        )
        row_distances, column_distances = (
            np.sort(distance).tolist() for distance in distances
        )
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield row_order[row] * self.width + column_order[column]
            if column + 1 < len(column_distances):
                heapq.heappush(
                    frontier,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < len(row_distances):
                heapq.heappush(
                    frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised with the first distinct points. May return fewer than `num_centroids`."""
    _, first_indices = np.unique(points, axis=0, return_index=True)
    centroids = points[np.sort(first_indices)[:num_centroids]].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // _ROW_BATCH_SIZE + 1)
    return np.concatenate(
        [
            np.argmax(batch @ centroids.T - half_squared_norms, axis=1)
            for batch in batches
        ]
    )
