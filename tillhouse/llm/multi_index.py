"""An inverted multi-index over unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector is quantized with its own codebook. Two codebooks of k centroids form a grid
of k * k cells, and a vector's squared distance to a cell is the sum of those of its two halves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

from tillhouse.llm.fitting import k_means, squared_distances


@dataclass(frozen=True)
class MultiIndex:
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, centres: int) -> MultiIndex:
        return cls(
            *(k_means(half, centres) for half in np.array_split(points, 2, axis=1))
        )

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cells(self) -> int:
        return len(self.first) * len(self.second)

    def traverse(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each point's next nearest cell, using a vectorized multi-sequence algorithm.

        With both codebooks sorted by distance, the visited cells form a prefix of each row. The
        nearest unvisited cell is therefore the next cell in a started row, or the first cell in the
        row after them.
        """
        halves = np.array_split(points, 2, axis=1)
        row_dists, col_dists = map(squared_distances, halves, (self.first, self.second))
        row_order = row_dists.argsort(axis=1)
        col_order = col_dists.argsort(axis=1)
        row_dists.sort(axis=1)
        col_dists = np.c_[np.sort(col_dists, axis=1), np.full(len(points), np.inf)]
        frontier = row_dists + col_dists[:, :1]
        visited_counts = np.zeros(row_dists.shape, np.int32)
        point_ids = np.arange(len(points))
        for step in range(self.cells):
            row = frontier[:, : step + 1].argmin(axis=1)
            col = visited_counts[point_ids, row]
            yield row_order[point_ids, row] * len(self.second) + col_order[
                point_ids, col
            ]
            visited_counts[point_ids, row] += 1
            frontier[point_ids, row] = (
                row_dists[point_ids, row] + col_dists[point_ids, col + 1]
            )

    def nearest_cells(self, points: np.ndarray, depth: int) -> np.ndarray:
        """Return a row of the ``depth`` nearest cells per point, with its assigned cell first."""
        return np.stack(list(islice(self.traverse(points), depth)), axis=1)

    def depth_for(
        self, points: np.ndarray, neighbors: np.ndarray, recall: float
    ) -> int:
        """Return the number of cells to probe to find the points' neighbors at this ``recall``."""
        neighbor_cells = next(self.traverse(neighbors))
        hits = 0
        for depth, cells in enumerate(self.traverse(points), start=1):
            hits += np.count_nonzero(cells == neighbor_cells)
            if hits >= recall * len(points):
                return depth
        return self.cells
