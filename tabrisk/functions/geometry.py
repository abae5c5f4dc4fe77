"""NumPy helpers for nearest-neighbour search, run on executors over one bounded-size cell or sample at a time."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

# Process queries in chunks of this size so that the distance matrix fits in the CPU cache.
QUERY_CHUNK_SIZE = 128
PAIR_CHUNK_SIZE = 2048

# Above this many (point, node) pairs, traverse the two sides of a split separately to bound memory use.
MAX_WALKERS = 8192

# Number of candidate directions in a random-projection tree. Each split uses the one with the largest spread.
N_DIRECTIONS = 32

# Relative margin added to the approximate distance bounds, well above their rounding error.
_RELATIVE_TOLERANCE = 1e-11

NeighbourMatches = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Cuts:
    """A k-d tree of axis-aligned splits, stored in arrays as a complete binary tree.

    Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``. Nodes past the end of the arrays are the
    leaf cells. A point exactly on a split is assigned by its random tie-breaker, so cells stay balanced even with
    duplicate coordinates. If ``seed`` is set, the axes refer to the output of ``project_points``, not the raw points.

    Below the stored splits, ``blind_levels`` extra levels halve each cell at random. They use no memory, but a
    query that reaches one of these subcells must visit all of them.
    """

    axes: np.ndarray
    positions: np.ndarray
    ties: np.ndarray
    seed: int | None = None
    blind_levels: int = 0

    @classmethod
    def of(
        cls,
        depth: int,
        nodes: np.ndarray,
        axes: np.ndarray,
        positions: np.ndarray,
        ties: np.ndarray,
    ) -> "Cuts":
        """Build a tree from per-node splits. A node without a split routes all points to its left child."""
        tree = cls(
            np.zeros(2**depth, np.int16),
            np.full(2**depth, np.inf),
            np.zeros(2**depth, np.float32),
        )
        tree.axes[nodes], tree.positions[nodes], tree.ties[nodes] = (
            axes,
            positions,
            ties,
        )
        return tree

    @property
    def depth(self) -> int:
        """The number of splits between the root and a leaf cell."""
        return len(self.axes).bit_length() - 1 + self.blind_levels

    def cell_of(self, points: np.ndarray, tie_breakers: np.ndarray) -> np.ndarray:
        """Return the leaf cell that each point belongs to."""
        points, nodes = project_points(points, self.seed), np.ones(
            len(points), np.int64
        )
        for _ in range(self.depth - self.blind_levels):
            values = points[np.arange(len(points)), self.axes[nodes]]
            positions = self.positions[nodes]
            nodes = 2 * nodes + (
                (values > positions)
                | ((values == positions) & (tie_breakers >= self.ties[nodes]))
            )
        # The splits order points by the high bits of the tie-breaker, so only the low bits are still random.
        return (nodes << self.blind_levels) + (tie_breakers * 2**53).astype(
            np.int64
        ) % 2**self.blind_levels

    def cells_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all cells within each point's radius, as (point index, cell) arrays sorted by point index."""
        matches = []
        # Each entry holds point indices, their nodes, and their per-axis squared distances to the nodes' boxes.
        stack = [
            (
                np.arange(len(points)),
                np.ones(len(points), np.int64),
                np.zeros(points.shape),
            )
        ]
        while stack:
            index, nodes, sq_dists = stack.pop()
            if nodes[0] >= len(self.axes):
                matches.append((index, nodes))
                continue
            offsets = points[index, self.axes[nodes]] - self.positions[nodes]
            far_sq_dists = sq_dists.copy()
            far_sq_dists[np.arange(len(index)), self.axes[nodes]] = offsets**2
            in_range = np.sqrt(far_sq_dists.sum(axis=1)) <= radii[index] * (
                1 + _RELATIVE_TOLERANCE
            )
            children = 2 * nodes + (offsets > 0)
            branches = [
                (index, children, sq_dists),
                (index[in_range], children[in_range] ^ 1, far_sq_dists[in_range]),
            ]
            if in_range.any() and len(index) > MAX_WALKERS:
                stack.extend(branches)
            else:
                stack.append(tuple(map(np.concatenate, zip(*branches))))
        index, cells = map(np.concatenate, zip(*matches))
        order = np.argsort(index)
        subcells = np.arange(2**self.blind_levels)
        return (
            index[order].repeat(len(subcells)),
            np.add.outer(cells[order] << self.blind_levels, subcells).ravel(),
        )


def project_points(points: np.ndarray, seed: int | None) -> np.ndarray:
    """Project the points onto random unit vectors, or return them unchanged if ``seed`` is None."""
    if seed is None:
        return points
    directions = np.random.default_rng(seed).normal(
        size=(points.shape[1], N_DIRECTIONS)
    )
    return points @ (directions / np.linalg.norm(directions, axis=0))


def generate_median_splits(
    points: np.ndarray, tie_breakers: np.ndarray, node: int, levels: int
) -> Iterator[tuple[int, int, float, float]]:
    """Recursively split a sample at the median of its widest axis, yielding (node, axis, position, tie-breaker)."""
    if levels == 0 or len(points) < 2:
        return
    axis = int(np.abs(points - np.median(points, axis=0)).mean(axis=0).argmax())
    left, right = np.array_split(np.lexsort((tie_breakers, points[:, axis])), 2)
    yield node, axis, float(points[right[0], axis]), float(tie_breakers[right[0]])
    yield from generate_median_splits(
        points[left], tie_breakers[left], 2 * node, levels - 1
    )
    yield from generate_median_splits(
        points[right], tie_breakers[right], 2 * node + 1, levels - 1
    )


def find_nearest_neighbours(
    queries: np.ndarray,
    query_ids: np.ndarray,
    radii: np.ndarray,
    points: np.ndarray,
    point_ids: np.ndarray,
    k: int,
) -> NeighbourMatches:
    """Find each query's ``k`` nearest neighbours within its radius, excluding its own id. Ties go to the smaller id.

    Returns (query index, point index, distance), sorted by query and then by distance. Candidates are selected with
    a matrix product; their distances are then recomputed from differences to avoid catastrophic cancellation.
    """
    centre = np.median(points, axis=0)
    centred = points - centre
    augmented = np.vstack([-2 * centred.T, (centred**2).sum(axis=1)])
    kth = min(k, len(points) - 1)
    matches = []
    for start in range(0, len(queries), QUERY_CHUNK_SIZE):
        chunk = queries[start : start + QUERY_CHUNK_SIZE] - centre
        sq_norms = (chunk**2).sum(axis=1)
        partial_sq_dists = np.column_stack([chunk, np.ones(len(chunk))]) @ augmented
        sq_radii = radii[start : start + QUERY_CHUNK_SIZE] ** 2
        candidate_mask = _within_radius_mask(partial_sq_dists, sq_norms, sq_radii)
        # Top-k selection is the most expensive step, so skip it when a tight radius leaves few candidates.
        if np.count_nonzero(candidate_mask) > 2 * (k + 1) * len(chunk):
            sq_radii = np.minimum(
                np.partition(partial_sq_dists, kth, axis=1)[:, kth] + sq_norms, sq_radii
            )
            candidate_mask = _within_radius_mask(partial_sq_dists, sq_norms, sq_radii)
        q_idx, p_idx = np.divmod(np.flatnonzero(candidate_mask), len(points))
        q_idx += start
        not_self = query_ids[q_idx] != point_ids[p_idx]
        q_idx, p_idx = q_idx[not_self], p_idx[not_self]
        matches.append(
            _select_top_k(
                q_idx,
                p_idx,
                _pair_distances(queries, q_idx, points, p_idx),
                point_ids,
                k,
            )
        )
    q_idx, p_idx, distance = map(np.concatenate, zip(*matches))
    return q_idx, p_idx, distance


def find_approximate_neighbours(
    points: np.ndarray, ids: np.ndarray, k: int, cell_points: int, seeds: Iterable[int]
) -> NeighbourMatches:
    """Run ``find_nearest_neighbours`` among the points in each cell of one random-projection tree per seed.

    If a point's ``k`` neighbours are closer than every split around it, they are exact and it skips later trees.
    """
    best = np.empty(0, int), np.empty(0, int), np.empty(0)
    radii = np.full(len(points), np.inf)
    max_margins = np.zeros(len(points))
    for seed in seeds:
        matches = [best]
        is_active = ~(radii < max_margins)
        root = np.arange(len(points)), np.full(len(points), np.inf)
        for members, margins in _partition_into_cells(
            project_points(points, seed), *root, max(cell_points, 2 * k + 1)
        ):
            max_margins[members] = np.maximum(max_margins[members], margins)
            if len(active_idx := members[is_active[members]]):
                query_args = points[active_idx], ids[active_idx], radii[active_idx]
                q_idx, p_idx, distance = find_nearest_neighbours(
                    *query_args, points[members], ids[members], k
                )
                matches.append((active_idx[q_idx], members[p_idx], distance))
        best = q_idx, _, distance = _select_top_k(
            *map(np.concatenate, zip(*matches)), ids, k
        )
        is_kth = _rank_within_query(q_idx) == k - 1
        radii[q_idx[is_kth]] = distance[is_kth]
    return best


def _partition_into_cells(
    coordinates: np.ndarray, members: np.ndarray, margins: np.ndarray, cell_points: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Recursively bisect on the widest axis, yielding each cell's members and their distances to the nearest split."""
    if len(members) <= cell_points:
        yield members, margins
        return
    member_coords = coordinates[members]
    values = member_coords[
        :, np.abs(member_coords - member_coords.mean(axis=0)).sum(axis=0).argmax()
    ]
    order = np.argsort(values, kind="stable")
    margins = np.minimum(margins, np.abs(values - values[order[len(order) // 2]]))
    for side in np.split(order, [len(order) // 2]):
        yield from _partition_into_cells(
            coordinates, members[side], margins[side], cell_points
        )


def _within_radius_mask(
    partial_sq_dists: np.ndarray, sq_norms: np.ndarray, sq_radii: np.ndarray
) -> np.ndarray:
    return ~(
        partial_sq_dists
        > (sq_radii * (1 + _RELATIVE_TOLERANCE) - sq_norms * (1 - _RELATIVE_TOLERANCE))[
            :, None
        ]
    )


def _pair_distances(
    queries: np.ndarray, q_idx: np.ndarray, points: np.ndarray, p_idx: np.ndarray
) -> np.ndarray:
    """Compute each pair's Euclidean distance, summing squares in axis order for bitwise reproducibility."""
    sq_dists = np.zeros(len(q_idx))
    for start in range(0, len(q_idx), PAIR_CHUNK_SIZE):
        pairs = slice(start, start + PAIR_CHUNK_SIZE)
        sq_dists[pairs] = ((queries[q_idx[pairs]] - points[p_idx[pairs]]) ** 2).cumsum(
            axis=1
        )[:, -1]
    return np.sqrt(sq_dists)


def _select_top_k(
    q_idx: np.ndarray,
    p_idx: np.ndarray,
    distance: np.ndarray,
    point_ids: np.ndarray,
    k: int,
) -> NeighbourMatches:
    """Deduplicate the matches and keep the ``k`` nearest per query, sorted by query and then by distance."""
    order = np.lexsort((point_ids[p_idx], distance, q_idx))
    order = order[
        np.diff(q_idx[order] * len(point_ids) + p_idx[order], prepend=-1) != 0
    ]
    order = order[_rank_within_query(q_idx[order]) < k]
    return q_idx[order], p_idx[order], distance[order]


def _rank_within_query(q_idx: np.ndarray) -> np.ndarray:
    return np.arange(len(q_idx)) - np.searchsorted(q_idx, q_idx)
