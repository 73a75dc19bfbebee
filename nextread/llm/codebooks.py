"""Codebooks for an inverted multi-index. Each cell is a pair of centroids, one for each half of a vector."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from nextread.functions.matrices import add_to_rows

_KMEANS_ITERATIONS = 10
_ROWS_PER_CHUNK = 2048


@dataclass(frozen=True)
class Codebooks:
    """Two equal-sized codebooks, one per vector half. The centroid pair (i, j) has cell id i * size + j."""

    halves: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int, seed: int) -> "Codebooks":
        """Run k-means on each half of the sampled vectors."""
        rng = np.random.default_rng(seed)
        return cls(
            tuple(
                _fit_kmeans(half, n_centroids, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def size(self) -> int:
        return len(self.halves[0])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the nearest cell for each vector."""
        first_ids, second_ids = map(
            _find_nearest_centroids, np.array_split(vectors, 2, axis=1), self.halves
        )
        return first_ids * self.size + second_ids

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids, nearest first, by the sum of the squared distances from `query` to both centroids.

        With each codebook sorted by distance, a pair only becomes a candidate after its predecessor is yielded.
        A heap over that frontier therefore produces the nearest cells without scanning the rest.
        """
        distances = self._gaps(query)
        first_ids, second_ids = (
            np.argsort(half, kind="stable").tolist() for half in distances
        )
        first_dists, second_dists = (np.sort(half).tolist() for half in distances)
        frontier = [(first_dists[0] + second_dists[0], 0, 0)]
        size = self.size
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield first_ids[i] * size + second_ids[j]
            if j + 1 < size:
                heapq.heappush(
                    frontier, (first_dists[i] + second_dists[j + 1], i, j + 1)
                )
            if j == 0 and i + 1 < size:
                heapq.heappush(
                    frontier, (first_dists[i + 1] + second_dists[0], i + 1, 0)
                )

    def steps_to(self, query: np.ndarray, cell_ids: list[int]) -> list[int]:
        """Return an upper bound on the number of steps `walk` takes to reach each given cell."""
        distances = np.add.outer(*self._gaps(query)).ravel()
        return [
            int(np.count_nonzero(distances <= distances[cell_id]))
            for cell_id in cell_ids
        ]

    def _gaps(self, query: np.ndarray) -> list[np.ndarray]:
        return [
            np.square(codebook - half).sum(axis=1)
            for codebook, half in zip(self.halves, np.array_split(query, 2))
        ]


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = np.square(centroids).sum(axis=1)
    chunks = np.split(vectors, range(_ROWS_PER_CHUNK, len(vectors), _ROWS_PER_CHUNK))
    return np.concatenate(
        [(squared_norms - 2 * chunk @ centroids.T).argmin(axis=1) for chunk in chunks]
    )


def _fit_kmeans(
    vectors: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = vectors[
        rng.choice(len(vectors), n_centroids, replace=len(vectors) < n_centroids)
    ]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(vectors, centroids)
        sums = np.zeros(centroids.shape)
        add_to_rows(sums, assignments, vectors)
        counts = np.bincount(assignments, minlength=n_centroids)[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
