"""A Burkhard-Keller tree of 64-bit fingerprints, built and searched level by level with NumPy."""

from typing import NamedTuple

import numpy as np

N_BITS = 64
_N_DISTANCES = N_BITS + 1


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the element-wise Hamming distance between two int64 arrays."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKTree(NamedTuple):
    """A BK-tree stored in breadth-first order. Each child is keyed by its Hamming distance to its parent.

    ``edges[i]`` is ``parent * 65 + distance`` for node ``i + 1``. Edges are sorted, so a node's children within a
    range of distances are contiguous in both arrays.
    """

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> "BKTree":
        """Build a tree from one or more distinct fingerprints, equivalent to inserting them in order."""
        values = fingerprints[:1]
        edges = np.empty(0, np.int64)
        pending = fingerprints[1:]
        parents = np.zeros(len(fingerprints) - 1, np.int64)
        while len(pending):
            edge_keys = parents * _N_DISTANCES + hamming(pending, values[parents])
            new_edges, inserted_idx, child_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(values) + child_idx, inserted_idx)
            values = np.concatenate([values, pending[inserted_idx]])
            edges = np.concatenate([edges, new_edges])
            pending = np.delete(pending, inserted_idx)
        return cls(values, edges)

    def search(self, queries: np.ndarray, radius: int) -> np.ndarray:
        """Return all (query, value) pairs with a Hamming distance of at most ``radius``.

        At distance d from a node, the triangle inequality prunes all edges outside [d - radius, d + radius].
        """
        matches = [np.empty((0, 2), np.int64)]
        nodes = np.zeros(len(queries), np.int64)
        while len(queries):
            distances = hamming(queries, self.values[nodes])
            is_match = distances <= radius
            matches.append(
                np.column_stack([queries[is_match], self.values[nodes[is_match]]])
            )
            base_key = nodes * _N_DISTANCES
            first = np.searchsorted(
                self.edges, base_key + np.maximum(distances - radius, 0)
            )
            n_children = (
                np.searchsorted(
                    self.edges,
                    base_key + np.minimum(distances + radius, N_BITS),
                    "right",
                )
                - first
            )
            queries = np.repeat(queries, n_children)
            nodes = (
                1
                + np.repeat(first + n_children - n_children.cumsum(), n_children)
                + np.arange(len(queries))
            )
        return np.concatenate(matches)
