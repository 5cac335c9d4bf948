"""Cover tree index over a block of vectors, and dual-tree maximum inner product search (MIPS).

Pruning bounds follow Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from loadwright.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts

# A child's radius is at most its parent's radius divided by this factor.
BASE = 1.3
LEAF_POINTS = 64

# Computing a bound costs far more than one score in a matrix product. A node is scored by brute
# force if each bound on its children would cover fewer than this many scores.
SCORES_PER_BOUND = 32

# Number of data points scored per tile, which limits the memory used by the score matrix.
TILE_POINTS = 1024

# Relative tolerance applied to bounds to allow for rounding error.
TOLERANCE = 1e-9

_BIGINT = np.iinfo(np.int64)


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree. `ids`, `points` and `norms` are per point; the rest are per node.

    A node contains the points in [`start`, `stop`). The first point is its centre, and all lie
    within `radius` of it. Node 0 is the root, and each node's children are stored contiguously.
    """

    ids: np.ndarray
    points: np.ndarray
    norms: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    greatest_norm: np.ndarray
    first_child: np.ndarray
    child_count: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> CoverTree:
        """Build the tree breadth-first. Requires at least one point."""
        float_points = points.astype(np.float64)
        order = np.arange(len(points))
        norms = np.linalg.norm(float_points, axis=1)
        # Each queue entry holds the point offsets that delimit the children of one node.
        queue = [np.array([0, len(points)])]
        nodes = []
        node_count = 1
        for offsets in queue:
            members = order[offsets[0] : offsets[-1]]
            starts = offsets[:-1] - offsets[0]
            sizes = np.diff(offsets)
            centred_points = float_points[members]
            centred_points -= np.repeat(centred_points[starts], sizes, axis=0)
            radius = np.maximum.reduceat(np.linalg.norm(centred_points, axis=1), starts)
            greatest_norm = np.maximum.reduceat(norms[members], starts)
            child_count = np.zeros_like(sizes)
            for node in np.flatnonzero(
                (sizes > LEAF_POINTS) & (radius > 0) & (radius < np.inf)
            ):
                node_slice = slice(starts[node], starts[node] + sizes[node])
                child_order, child_sizes = _greedy_cover(
                    centred_points[node_slice] / radius[node]
                )
                members[node_slice] = members[node_slice][child_order]
                queue.append(offsets[node] + lengths_to_offsets(child_sizes))
                child_count[node] = len(child_sizes)
            first_child = node_count + lengths_to_offsets(child_count)[:-1]
            node_count += child_count.sum()
            nodes.append(
                (
                    offsets[:-1],
                    offsets[1:],
                    radius,
                    greatest_norm,
                    first_child,
                    child_count,
                )
            )
        return cls(
            ids[order], points[order], norms[order], *map(np.concatenate, zip(*nodes))
        )

    @classmethod
    def from_bytes(cls, serialized: bytes) -> CoverTree:
        arrays = np.load(io.BytesIO(serialized))
        return cls(
            **{name: _upcast_integers(values) for name, values in arrays.items()}
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(
            buffer,
            **{name: _downcast_integers(values) for name, values in vars(self).items()},
        )
        return buffer.getvalue()

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.child_count[nodes])

    def sizes(self, nodes: np.ndarray) -> np.ndarray:
        return self.stop[nodes] - self.start[nodes]

    def rows(self, nodes: np.ndarray) -> np.ndarray:
        """Return the row indices of all points under the given nodes."""
        return concat_ranges(self.start[nodes], self.sizes(nodes))

    def groups(self, nodes: np.ndarray) -> list[np.ndarray]:
        """Batch leaves into groups of about LEAF_POINTS points; each internal node gets its own."""
        is_leaf = self.child_count[nodes] == 0
        leaves = nodes[is_leaf]
        starts = find_run_starts(
            lengths_to_offsets(self.sizes(leaves))[:-1] // LEAF_POINTS
        )
        return [*nodes[~is_leaf, None], *np.split(leaves, starts)[1:]]


class DualTreeSearch:
    """Top-k inner product search that traverses a query tree and a data tree together.

    `floors` holds a lower bound on each query's k-th best score and is tightened during traversal.
    A node pair is pruned if its upper bound is below the smallest lower bound in the query node.
    In high dimensions most leaves hold only one or two points, so sibling query leaves are
    processed as a group, each with its own bound.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        exclude_self: bool,
        floors: np.ndarray,
    ) -> None:
        self.queries, self.data, self.k = queries, data, k
        self.floors = floors.copy()
        self.scored_pairs = 0
        self._greatest_score = queries.greatest_norm[0] * data.greatest_norm[0]
        self._data_floats = data.points.astype(np.float64, copy=False)
        self._may_be_own = np.isin(data.ids, queries.ids) & exclude_self

    def run(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query ids, data ids, scores) for each query's top k that meet its lower bound."""
        queries, data = self.queries, self.data
        stack = [(np.array([0]), np.array([0]))]
        while stack:
            query_nodes, data_nodes = stack.pop()
            data_nodes = self._survivors(query_nodes, data_nodes)
            is_leaf = not queries.child_count[query_nodes].any()
            is_wider = data.radius[data_nodes] >= queries.radius[query_nodes].max()
            expand_mask = self._is_worth_opening(query_nodes, data_nodes) & (
                is_leaf | is_wider
            )
            if expand_mask.any():
                stack.append(
                    (
                        query_nodes,
                        np.append(
                            data_nodes[~expand_mask],
                            data.children(data_nodes[expand_mask]),
                        ),
                    )
                )
            elif data_nodes.size and not is_leaf:
                stack += [
                    (group, data_nodes)
                    for group in queries.groups(queries.children(query_nodes))
                ]
            elif data_nodes.size:
                yield from self._best(queries.rows(query_nodes), data.rows(data_nodes))

    def _is_worth_opening(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> np.ndarray:
        score_counts = self.queries.sizes(query_nodes).sum() * self.data.sizes(
            data_nodes
        )
        bound_counts = len(query_nodes) * self.data.child_count[data_nodes]
        return (bound_counts > 0) & (score_counts >= SCORES_PER_BOUND * bound_counts)

    def _survivors(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> np.ndarray:
        """Prune `data_nodes` to those that may hold a top-k match for a query in `query_nodes`."""
        queries, data = self.queries, self.data
        query_centres = queries.start[query_nodes]
        data_centres = data.start[data_nodes]
        query_radii = queries.radius[query_nodes, None]
        data_radii = data.radius[data_nodes]
        query_norms = queries.norms[query_centres, None]
        data_norms = data.norms[data_centres]
        products = (
            queries.points[query_centres].astype(np.float64)
            @ self._data_floats[data_centres].T
        )
        upper_bounds = np.minimum(
            products
            + query_radii * data_norms
            + data_radii * (query_norms + query_radii),
            queries.greatest_norm[query_nodes, None] * data.greatest_norm[data_nodes],
        )
        # Centres are data points, so score the best ones to tighten the lower bounds before pruning.
        query_rows = queries.rows(query_nodes)
        top_centres = data_centres[np.argsort(-products.max(axis=0))[: 4 * self.k]]
        self._raise_floors(
            query_rows, _kth_largest(self.k, *self._score(query_rows, top_centres))
        )
        lower_bounds = np.minimum.reduceat(
            self.floors[query_rows], lengths_to_offsets(queries.sizes(query_nodes))[:-1]
        )
        return data_nodes[
            (
                upper_bounds + TOLERANCE * self._greatest_score >= lower_bounds[:, None]
            ).any(axis=0)
        ]

    def _best(self, query_rows: np.ndarray, data_rows: np.ndarray) -> Iterator[tuple]:
        for query_chunk in _iter_chunks(query_rows, LEAF_POINTS):
            candidates = (
                self._contenders(query_chunk, tile)
                for tile in _iter_chunks(data_rows, TILE_POINTS)
            )
            query_indices, ids, scores = _top_k(
                self.k, *map(np.concatenate, zip(*candidates))
            )
            starts = find_run_starts(query_indices)
            kth = (
                starts[np.diff(starts, append=len(query_indices)) == self.k]
                + self.k
                - 1
            )
            self._raise_floors(query_indices[kth], scores[kth])
            yield self.queries.ids[query_indices], ids, scores.astype(
                self.queries.points.dtype
            )

    def _contenders(
        self, query_rows: np.ndarray, data_rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (query rows, data ids, scores) for a small superset of each query's top k."""
        scores, is_candidate = self._score(query_rows, data_rows)
        # Sorting a few candidates later is cheaper than running top-k selection on all scores now.
        needs_pruning = np.count_nonzero(is_candidate) > 2 * self.k * len(query_rows)
        if needs_pruning:
            self._raise_floors(query_rows, _kth_largest(self.k, scores, is_candidate))
            is_candidate &= scores >= self.floors[query_rows, None]
        query_indices, data_indices = np.divmod(
            np.flatnonzero(is_candidate), len(data_rows)
        )
        pairs = (
            query_rows[query_indices],
            self.data.ids[data_rows[data_indices]],
            scores[query_indices, data_indices],
        )
        return _top_k(self.k, *pairs) if needs_pruning else pairs

    def _score(
        self, query_rows: np.ndarray, data_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score distinct data points and flag eligible pairs that meet the query's lower bound."""
        scores = self._products(query_rows, data_rows)
        self.scored_pairs += scores.size
        is_candidate = scores >= self.floors[query_rows, None]
        overlap = np.flatnonzero(self._may_be_own[data_rows])
        is_candidate[:, overlap] &= (
            self.queries.ids[query_rows, None] != self.data.ids[data_rows[overlap]]
        )
        return scores, is_candidate

    def _raise_floors(self, query_rows: np.ndarray, kth_best: np.ndarray) -> None:
        lower_bounds = kth_best - TOLERANCE * self._greatest_score
        self.floors[query_rows] = np.maximum(self.floors[query_rows], lower_bounds)

    def _products(self, query_rows: np.ndarray, data_rows: np.ndarray) -> np.ndarray:
        """Compute pairwise inner products. Integer results are exact, clamped to the BIGINT range."""
        query_points = self.queries.points[query_rows]
        if query_points.dtype.kind == "f" or self._greatest_score < 2**52:
            return query_points.astype(np.float64) @ self._data_floats[data_rows].T
        exact_products = (
            query_points.astype(object) @ self.data.points[data_rows].astype(object).T
        )
        return exact_products.clip(_BIGINT.min, _BIGINT.max).astype(np.int64)


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast integers to the smallest dtype that fits. Quantized values need only 1-2 bytes."""
    if values.dtype.kind == "i":
        for limits in map(np.iinfo, (np.int8, np.int16, np.int32)):
            if (
                limits.min <= values.min(initial=0)
                and values.max(initial=0) <= limits.max
            ):
                return values.astype(limits.dtype)
    return values


def _upcast_integers(values: np.ndarray) -> np.ndarray:
    return values.astype(np.int64, copy=False) if values.dtype.kind == "i" else values


def _kth_largest(k: int, scores: np.ndarray, is_candidate: np.ndarray) -> np.ndarray:
    """Return the k-th largest candidate score per row, or -inf if there are fewer than k."""
    if scores.shape[1] < k:
        return np.full(len(scores), -np.inf)
    return np.partition(np.where(is_candidate, scores, -np.inf), -k, axis=1)[:, -k]


def _top_k(
    k: int, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each query's top k pairs by descending score, breaking ties by smaller id."""
    order = np.lexsort((~ids, scores, -query_rows))[::-1]
    starts = find_run_starts(query_rows[order])
    top_indices = order[
        concat_ranges(starts, np.diff(starts, append=len(query_rows)).clip(max=k))
    ]
    return query_rows[top_indices], ids[top_indices], scores[top_indices]


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _greedy_cover(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cover points in the unit ball with balls of radius 1 / BASE, starting at the origin.

    Centres are chosen by farthest-first traversal, so they are more than one radius apart.
    Returns the indices that sort points by ball (centre first) and the point count of each ball.
    """
    sq_norms = np.einsum("ij,ij->i", points, points)
    min_sq_distances = sq_norms.copy()
    assignments = np.zeros(len(points), np.intp)
    centres = [0]
    while min_sq_distances[centre := min_sq_distances.argmax()] > BASE**-2:
        sq_distances = sq_norms + sq_norms[centre] - 2 * (points @ points[centre])
        assignments[sq_distances < min_sq_distances] = len(centres)
        np.minimum(min_sq_distances, sq_distances, out=min_sq_distances)
        centres.append(centre)
    min_sq_distances[centres] = -1
    return np.lexsort((min_sq_distances, assignments)), np.bincount(assignments)
