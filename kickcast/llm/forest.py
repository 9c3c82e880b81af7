"""Random-projection trees over points on the unit sphere, with vectorized construction and search.

All trees are complete and share one binary heap layout: the roots are nodes ``[n_trees, 2 * n_trees)``, and the
children of node i are 2i and 2i + 1. Leaves are indexed from 0 across the whole forest.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from kickcast.llm.arrays import expand_ranges, run_offsets

# Row pairs are multiplied in chunks of this many values so that they fit in the CPU cache.
_CACHED_VALUES = 1 << 15


def paired_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair of rows. Summation order is fixed, so equal vectors tie exactly."""
    products = np.empty(len(left_rows), left.dtype)
    chunk_size = 1 + _CACHED_VALUES // left.shape[1]
    for start in range(0, len(products), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "nd,nd->n", left.take(left_rows[chunk], 0), right.take(right_rows[chunk], 0)
        )
    return products


class RandomProjectionForest:
    """A forest that splits each node at the median projection onto the line between two of the node's points.

    A branch's cost for a query is the sum of squared margins of the hyperplanes separating them. The number of
    ``points`` must be at least the number of leaves per tree. Each of the ``n_refinements`` iterations realigns the
    normal with the centroids of the two halves, which leaves fewer points near the split but reduces tree diversity.
    """

    def __init__(
        self,
        points: np.ndarray,
        n_trees: int,
        depth: int,
        seed: int,
        n_refinements: int = 0,
    ):
        self.n_trees = n_trees
        self.depth = depth
        self.n_leaves = n_trees << depth
        rng = np.random.default_rng(seed)
        members = np.tile(np.arange(len(points)), n_trees)
        # The noise avoids a zero normal when a node's two sampled points coincide.
        self.normals = 1e-6 * rng.standard_normal(
            (self.n_leaves, points.shape[1]), np.float32
        )
        self.thresholds = np.zeros(self.n_leaves, np.float32)
        for level in range(depth):
            nodes = np.arange(n_trees << level, 2 * n_trees << level)
            child_offsets = np.arange(2 * len(nodes) + 1) * len(points) >> level + 1
            starts = child_offsets[:-1:2]
            midpoints = child_offsets[1::2]
            sizes = np.diff(child_offsets[::2])
            pivot_a = rng.integers(sizes)
            pivot_b = (pivot_a + rng.integers(1, sizes)) % sizes
            member_nodes = nodes.repeat(sizes)
            noise = self.normals[nodes]
            centers = points[
                members[np.column_stack([starts + pivot_a, starts + pivot_b]).ravel()]
            ]
            for iteration in range(n_refinements + 1):
                if iteration:
                    centers = (
                        np.add.reduceat(points[members], child_offsets[:-1])
                        / np.diff(child_offsets)[:, None]
                    )
                normals = centers[1::2] - centers[::2] + noise
                self.normals[nodes] = normals / np.linalg.norm(
                    normals, axis=1, keepdims=True
                )
                projections = paired_products(
                    points, members, self.normals, member_nodes
                )
                # Projections lie in [-1, 1], so this sorts by node and then by projection.
                order = np.argsort(4.0 * member_nodes + projections, kind="stable")
                members = members[order]
                projections = projections[order]
            self.thresholds[nodes] = (
                projections[midpoints - 1] + projections[midpoints]
            ) / 2
        self._members, self._offsets = (
            members,
            np.arange(self.n_leaves + 1) * len(points) >> depth,
        )

    def members(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated point indices of ``leaves`` and the size of each leaf."""
        sizes = self._offsets[leaves + 1] - self._offsets[leaves]
        return self._members[expand_ranges(self._offsets[leaves], sizes)], sizes

    @cached_property
    def padded_members(self) -> np.ndarray:
        """A matrix of :meth:`members` with one row per leaf, padded by repeating the leaf's last point."""
        members, sizes = self.members(np.arange(self.n_leaves))
        return members[
            self._offsets[:-1, None]
            + np.minimum(np.arange(sizes.max()), sizes[:, None] - 1)
        ]

    def member_leaves(self) -> np.ndarray:
        """Return each training point's leaf in every tree."""
        leaves = np.arange(self.n_leaves).repeat(np.diff(self._offsets))
        return leaves[np.argsort(self._members, kind="stable")].reshape(
            -1, self.n_trees
        )

    def first_leaves(self, points: np.ndarray) -> np.ndarray:
        """Route each point down the first tree and return its leaf."""
        rows = np.arange(len(points))
        nodes = np.full(len(points), self.n_trees)
        for _ in range(self.depth):
            nodes = 2 * nodes + (self._margins(points, rows, nodes) > 0)
        return nodes - self.n_leaves

    def costs(self, queries: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return the cost of each leaf for the query at the same index."""
        rows = np.arange(len(queries))
        nodes = leaves + self.n_leaves
        costs = np.zeros(len(queries))
        for _ in range(self.depth):
            nodes, sides = np.divmod(nodes, 2)
            margins = self._margins(queries, rows, nodes)
            costs += ((margins > 0) != sides) * margins**2
        return costs

    def search(
        self, queries: np.ndarray, base_costs: np.ndarray, max_costs: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield query indices, leaves and costs in rounds until each query has visited all leaves within its cost limit.

        Each query has one priority queue shared across all trees, initialized with the roots at its ``base_costs``
        value. Each round pops the lowest-cost branches from every queue, up to twice as many as the previous round,
        descends to their nearest leaves and enqueues the siblings. The caller may lower ``max_costs`` between rounds.
        """
        query_ids = np.arange(len(queries)).repeat(self.n_trees)
        pop_limit = self.n_trees
        nodes = np.tile(self.n_trees + np.arange(self.n_trees), len(queries))
        costs = base_costs[query_ids]
        while len(order := np.flatnonzero(costs <= max_costs[query_ids])):
            exceeds_pop_limit = (np.bincount(query_ids[order]) > pop_limit)[
                query_ids[order]
            ]
            drained = order[~exceeds_pop_limit]
            order = order[exceeds_pop_limit]
            order = order[
                np.lexsort(
                    (
                        costs[order],
                        query_ids[order].astype(np.min_scalar_type(len(queries))),
                    )
                )
            ]
            lengths = np.diff(run_offsets(query_ids[order]))
            should_pop = expand_ranges(np.zeros_like(lengths), lengths) < pop_limit
            popped = np.append(drained, order[should_pop])
            pending = order[~should_pop]
            queued = [(query_ids[pending], nodes[pending], costs[pending])]
            active = popped
            while len(active := active[nodes[active] < self.n_leaves]):
                margins = self._margins(queries, query_ids[active], nodes[active])
                nodes[active] = 2 * nodes[active] + (margins > 0)
                queued.append(
                    (query_ids[active], nodes[active] ^ 1, costs[active] + margins**2)
                )
            yield query_ids[popped], nodes[popped] - self.n_leaves, costs[popped]
            query_ids, nodes, costs = map(np.concatenate, zip(*queued))
            pop_limit *= 2

    def _margins(
        self, points: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        return (
            paired_products(points, rows, self.normals, nodes) - self.thresholds[nodes]
        )
