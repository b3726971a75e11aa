"""BK-trees over 64-bit fingerprints, stored in flat arrays and traversed breadth-first.

Each edge is keyed by the Hamming distance between parent and child. By the triangle inequality,
a query at distance d from a node can only have matches in the subtrees under edges d - radius to
d + radius (Burkhard and Keller, 1973).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tenure.llm.arrays import expand_ranges

_NUM_DISTANCES = 65
_ROOT = -1


@dataclass(frozen=True)
class BKForest:
    """A forest with one BK-tree per distinct value of `fingerprints & mask`."""

    mask: np.uint64
    fingerprints: np.ndarray
    """Distinct unsigned values, sorted by their masked bits."""
    edges: np.ndarray
    """Each node's incoming edge, encoded as parent * 65 + distance, or -1 for a root."""

    @classmethod
    def grow(cls, mask: np.uint64, fingerprints: np.ndarray) -> BKForest:
        """Bulk-insert fingerprints level by level. The first to reach an unused edge becomes its child node."""
        fingerprints = fingerprints[np.lexsort((fingerprints, fingerprints & mask))]
        keys = fingerprints & mask
        roots = np.searchsorted(keys, keys)
        pending = np.flatnonzero(roots != np.arange(len(keys)))
        parents = roots[pending]
        edges = np.full(len(keys), _ROOT, np.int32)
        while len(pending):
            target_edges = parents * _NUM_DISTANCES + np.bitwise_count(
                fingerprints[pending] ^ fingerprints[parents]
            )
            unique_edges, first_idx, inverse = np.unique(
                target_edges, return_index=True, return_inverse=True
            )
            edges[pending[first_idx]] = unique_edges
            parents = pending[first_idx][inverse]
            is_pending = parents != pending
            pending = pending[is_pending]
            parents = parents[is_pending]
        return cls(mask, fingerprints, edges)

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, fingerprint) pairs with equal masked bits and Hamming distance at most `radius`."""
        edge_order = np.argsort(self.edges, kind="stable")
        sorted_edges = self.edges[edge_order]
        roots = edge_order[sorted_edges == _ROOT]
        root_keys = self.fingerprints[roots] & self.mask
        queries = queries[np.isin(queries & self.mask, root_keys)]
        nodes = roots[np.searchsorted(root_keys, queries & self.mask)]
        matches = [np.empty((2, 0), np.uint64)]
        while len(queries):
            distances = np.bitwise_count(queries ^ self.fingerprints[nodes]).astype(
                np.int64
            )
            matches.append(
                np.stack([queries, self.fingerprints[nodes]])[:, distances <= radius]
            )
            min_edges = nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            max_edges = nodes * _NUM_DISTANCES + np.minimum(
                distances + radius, _NUM_DISTANCES - 1
            )
            query_idx, edge_idx = expand_ranges(
                np.searchsorted(sorted_edges, min_edges),
                np.searchsorted(sorted_edges, max_edges, side="right"),
            )
            queries = queries[query_idx]
            nodes = edge_order[edge_idx]
        return tuple(np.hstack(matches))
