"""Array-backed BK-trees over 64-bit fingerprints, with vectorised batch search.

Each edge is labelled with the Hamming distance from the parent to every node in that subtree. By
the triangle inequality, a query at distance d from a node need only follow edges from d - radius
to d + radius (Burkhard and Keller, "Some approaches to best-match file searching", 1973).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillhouse.llm.kernels import positions_in_runs

# Edges are encoded as parent * _NUM_DISTANCES + distance.
_NUM_DISTANCES = 65


def hamming(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


class BKForest(NamedTuple):
    """One BK-tree per bucket. Roots come first, sorted by bucket, then other nodes by edge."""

    buckets: np.ndarray
    fingerprints: np.ndarray
    # The incoming edge of each node, or -1 for a root.
    edges: np.ndarray

    @classmethod
    def grow(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> BKForest:
        """Insert distinct fingerprints level by level, giving each free edge to its first match."""
        pending = np.arange(len(buckets))
        target_edges = buckets
        nodes, edges, num_nodes = [], [], 0
        while len(pending):
            new_edges, first_idx, parent_idx = np.unique(
                target_edges, return_index=True, return_inverse=True
            )
            nodes.append(pending[first_idx])
            edges.append(new_edges if num_nodes else np.full(len(new_edges), -1))
            distance = hamming(
                fingerprints[pending], fingerprints[nodes[-1][parent_idx]]
            )
            target_edges = np.delete(
                (num_nodes + parent_idx) * _NUM_DISTANCES + distance, first_idx
            )
            pending = np.delete(pending, first_idx)
            num_nodes = num_nodes + len(new_edges)
        order = np.concatenate(nodes)
        return cls(buckets[order], fingerprints[order], np.concatenate(edges))

    def search(
        self, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per level, the query and node indices of same-bucket matches within ``radius``."""
        root_buckets = self.buckets[: np.searchsorted(self.edges, 0)]
        node_idx = np.searchsorted(root_buckets, buckets)
        query_idx = np.flatnonzero(root_buckets.take(node_idx, mode="clip") == buckets)
        node_idx = node_idx[query_idx]
        while len(query_idx):
            distance = hamming(fingerprints[query_idx], self.fingerprints[node_idx])
            yield query_idx[distance <= radius], node_idx[distance <= radius]
            min_edge = node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            max_edge = node_idx * _NUM_DISTANCES + np.minimum(
                distance + radius, _NUM_DISTANCES - 1
            )
            first_child = np.searchsorted(self.edges, min_edge)
            num_children = np.searchsorted(self.edges, max_edge, "right") - first_child
            query_idx = np.repeat(query_idx, num_children)
            node_idx = np.repeat(first_child, num_children) + positions_in_runs(
                num_children
            )
