"""Coarse quantizer for an inverted multi-index, based on Babenko and Lempitsky (2012).

Vectors are split into two subvectors, each with its own codebook, and a cell is a pair of
centroids. The distance from a query to a centroid is their negative inner product, so the distance
to a cell is the sum of the two subvector distances.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 15


@dataclass(frozen=True)
class Quantizer:
    """Product quantizer with equal-sized codebooks for the first and second subvectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Quantizer":
        """Train both codebooks with k-means. `sample` must already be shuffled."""
        return cls(
            *(
                _kmeans(subvectors, num_centroids)
                for subvectors in _split_subvectors(sample)
            )
        )

    @property
    def cells(self) -> int:
        """The number of cells."""
        return len(self.first) * len(self.second)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell ID of each vector."""
        first, second = _split_subvectors(vectors)
        return _nearest_centroids(first, self.first) * len(
            self.second
        ) + _nearest_centroids(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield cell IDs by increasing distance to `query`. The heap holds only the frontier."""
        first, second = _split_subvectors(query)
        rows, row_distances = _sort_distances(-self.first @ first)
        columns, column_distances = _sort_distances(-self.second @ second)
        num_centroids = len(columns)
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield rows[i] * num_centroids + columns[j]
            if j + 1 < num_centroids:
                heapq.heappush(
                    heap, (row_distances[i] + column_distances[j + 1], i, j + 1)
                )
            if j == 0 and i + 1 < num_centroids:
                heapq.heappush(
                    heap, (row_distances[i + 1] + column_distances[0], i + 1, 0)
                )


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _sort_distances(distances: np.ndarray) -> tuple[list[int], list[float]]:
    order = np.argsort(distances, kind="stable")
    return order.tolist(), distances[order].tolist()


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (2 * points @ centroids.T - (centroids**2).sum(axis=1)).argmax(axis=1)


def _kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        members = (
            _nearest_centroids(points, centroids) == np.arange(len(centroids))[:, None]
        )
        nonempty = members.any(axis=1)
        centroids[nonempty] = (
            members[nonempty] @ points / members[nonempty].sum(axis=1, keepdims=True)
        )
    return centroids
