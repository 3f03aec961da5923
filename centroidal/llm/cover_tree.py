"""Cover trees over integer vectors, and dual-tree maximum inner product search (MIPS).

A node's centre is one of its points. Its first child has the same centre (nesting), each of its points is within
radius / `BASE` of a child centre (covering), and child centres are further apart than that (separation). See
Beygelzimer et al. (2006) for the tree, and Curtin and Ram (2014) for the search.
"""

import pickle
from typing import NamedTuple

import numpy as np

from centroidal.llm.batches import sizes_to_offsets, concat_ranges, slices_by_size

BASE = 1.3
LEAF_POINTS = 32
NO_SCORE = -np.inf

# Integer addition and multiplication are exact in double precision as long as every sum stays below this limit.
EXACT_DOUBLE_LIMIT = 2.0**52

# Leaves are compared in batches of roughly these sizes to amortise the overhead of each matrix multiplication.
_QUERY_BATCH_SIZE = 64
_POINT_BATCH_SIZE = 1024


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T, 0
    )


def farthest_first_traversal(
    points: np.ndarray, radius: float, max_centres: int
) -> tuple[list[int], np.ndarray]:
    """Select centres, starting at point 0, until all points are within `radius` of one or `max_centres` is reached.

    Returns the centre indices and the nearest centre of each point.
    """
    points = points - points[0]
    sq_norms = (points**2).sum(axis=1)
    centres = [0]
    nearest = np.zeros(len(points), np.int64)
    min_sq_dists = sq_norms.copy()
    while (
        len(centres) < max_centres
        and min_sq_dists[farthest := int(min_sq_dists.argmax())] > radius**2
    ):
        sq_dists = sq_norms + sq_norms[farthest] - 2 * (points @ points[farthest])
        nearest[sq_dists < min_sq_dists] = len(centres)
        np.minimum(min_sq_dists, sq_dists, out=min_sq_dists)
        centres.append(farthest)
    return centres, nearest


class Balls(NamedTuple):
    """Bounding balls for sets of vectors, each with a centre, a covering radius and the maximum norm of its members."""

    centres: np.ndarray
    radii: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray) -> "Balls":
        return Balls(*(values[indices] for values in self))

    def best_scores(self, other: "Balls") -> np.ndarray:
        """Return an upper bound on the inner product between the members of each pair of balls."""
        norms = np.linalg.norm(self.centres, axis=1)[:, None]
        other_norms = np.linalg.norm(other.centres, axis=1)
        radii = self.radii[:, None]
        lengths = self.lengths[:, None]
        products = self.centres @ other.centres.T
        radius_bound = (
            products + radii * other_norms + other.radii * norms + radii * other.radii
        )
        # 2 q·x = |q|² + |x|² - |q - x|² gives a tighter bound when the vectors have similar norms.
        min_distance = (
            np.sqrt(np.maximum(norms**2 + other_norms**2 - 2 * products, 0))
            - radii
            - other.radii
        )
        distance_bound = (
            lengths**2 + other.lengths**2 - np.maximum(min_distance, 0) ** 2
        ) / 2
        rounding_tolerance = 1e-6 * (lengths + norms + other.lengths + other_norms) ** 2
        return np.minimum(radius_bound, distance_bound) + rounding_tolerance


class CoverTree(NamedTuple):
    """An array-backed cover tree. Node 0 is the root, and each node's points and children are stored contiguously."""

    ids: np.ndarray
    points: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray
    radii: np.ndarray
    lengths: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "CoverTree":
        order = np.arange(len(ids))
        points = vectors.astype(np.float64)
        norms = np.linalg.norm(points, axis=1)
        spans, nodes = [(0, len(ids))], []
        for start, size in spans:
            members = order[start : start + size]
            radius = (
                np.linalg.norm(points[members] - points[members[0]], axis=1).max()
                if size > 1
                else 0.0
            )
            first_child = len(spans)
            max_norm = norms[members].max()
            if size > LEAF_POINTS:
                if radius:
                    centres, assignments = farthest_first_traversal(
                        points[members], radius / BASE, size
                    )
                else:
                    centres = [0]
                    assignments = np.arange(size) // LEAF_POINTS
                members[:] = members[
                    np.lexsort((~np.isin(np.arange(size), centres), assignments))
                ]
                child_sizes = np.bincount(assignments)
                spans += zip(
                    (start + sizes_to_offsets(child_sizes)).tolist(),
                    child_sizes.tolist(),
                )
            nodes.append(
                (start, size, first_child, len(spans) - first_child, radius, max_norm)
            )
        max_abs = np.abs(points).max()
        storage_dtype = (
            np.min_scalar_type(-int(max_abs) - 1)
            if max_abs < EXACT_DOUBLE_LIMIT
            else vectors.dtype
        )
        return cls(
            ids[order],
            vectors[order].astype(storage_dtype),
            *map(np.array, zip(*nodes)),
        )

    def to_bytes(self) -> bytes:
        return pickle.dumps(tuple(self))

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        return cls(*pickle.loads(data))

    def balls(self) -> Balls:
        return Balls(
            self.points[self.starts].astype(np.float64), self.radii, self.lengths
        )

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.starts[nodes], self.sizes[nodes])

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.n_children[nodes])


def _inner_products(
    left: np.ndarray, right: np.ndarray, may_lose_precision: bool
) -> np.ndarray:
    """Compute exact pairwise inner products, falling back to Python integers only where doubles may lose precision."""
    scores = left.astype(np.float64) @ right.astype(np.float64).T
    if may_lose_precision:
        left_norms, right_norms = (
            np.linalg.norm(vectors.astype(np.float64), axis=1)
            for vectors in (left, right)
        )
        for row, column in np.argwhere(
            np.outer(left_norms, right_norms) >= EXACT_DOUBLE_LIMIT
        ):
            scores = scores.astype(object, copy=False)
            scores[row, column] = sum(
                int(a) * int(b)
                for a, b in zip(left[row].tolist(), right[column].tolist())
            )
    return scores


class DualSearch:
    """Top-k search across the visited data trees, ranked by descending score, then ascending id, without self-matches.

    `floors` are known lower bounds on each query's kth-best score, so lower scores can be pruned. They tighten
    from visit to visit. `scores` and `ids` have one row per query, with `NO_SCORE` marking empty slots.
    Scores are stored as doubles until one may lose precision, and as arbitrary-precision Python integers afterwards.
    """

    def __init__(self, queries: CoverTree, k: int, floors: np.ndarray | None = None):
        self._queries = queries
        self._query_balls = queries.balls()
        self._k = k
        self.floors = (
            np.full(len(queries.ids), NO_SCORE) if floors is None else floors.copy()
        )
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros(self.scores.shape, np.int64)
        self.pairs_scored = 0

    def visit(self, data: CoverTree) -> "DualSearch":
        self._data, self._data_balls, root = data, data.balls(), np.zeros(1, np.int64)
        self._may_be_huge = (
            self._queries.lengths[0] * data.lengths[0] >= EXACT_DOUBLE_LIMIT
        )
        self._descend(root, root)
        del self._data, self._data_balls
        return self

    def margins(self, nodes: np.ndarray, balls: Balls) -> np.ndarray:
        """Return each ball's largest possible margin over a query node's lowest kth score. Negative means prunable."""
        floors = self.floors[self._queries.members(nodes)]
        node_floors = np.minimum.reduceat(
            floors, sizes_to_offsets(self._queries.sizes[nodes])[:-1]
        )
        return (
            self._query_balls.take(nodes).best_scores(balls) - node_floors[:, None]
        ).max(axis=0)

    def _descend(self, query_nodes: np.ndarray, candidates: np.ndarray) -> None:
        """Prune candidate data nodes against the query nodes, then expand the side with the larger radius."""
        queries, data = self._queries, self._data
        at_leaves = not queries.n_children[query_nodes].any()
        while True:
            candidates = candidates[
                self.margins(query_nodes, self._data_balls.take(candidates)) >= 0
            ]
            has_larger_radius = data.radii[candidates] > queries.radii[query_nodes[0]]
            should_expand = (data.n_children[candidates] > 0) & (
                at_leaves | has_larger_radius
            )
            if not should_expand.any():
                break
            candidates = np.concatenate(
                [candidates[~should_expand], data.children(candidates[should_expand])]
            )
        if at_leaves:
            self._scan(query_nodes, candidates)
        elif len(candidates):
            children = queries.children(query_nodes)
            leaves = children[queries.n_children[children] == 0]
            for batch in (
                slices_by_size(queries.sizes[leaves], _QUERY_BATCH_SIZE)
                if len(leaves)
                else ()
            ):
                self._descend(leaves[batch], candidates)
            for child in children[queries.n_children[children] > 0]:
                self._descend(child[None], candidates)

    def _scan(self, query_nodes: np.ndarray, leaves: np.ndarray) -> None:
        """Score data leaves in descending order of upper bound, pruning the rest as the lower bounds tighten."""
        rows = self._queries.members(query_nodes)
        offsets = sizes_to_offsets(self._queries.sizes[query_nodes])[:-1]
        upper_bounds = self._query_balls.take(query_nodes).best_scores(
            self._data_balls.take(leaves)
        )
        pending = np.argsort(-upper_bounds.max(axis=0))
        while len(pending):
            batch_size = slices_by_size(
                self._data.sizes[leaves[pending]], _POINT_BATCH_SIZE
            )[0].stop
            self._score(rows, self._data.members(leaves[pending[:batch_size]]))
            pending = pending[batch_size:]
            node_floors = np.minimum.reduceat(self.floors[rows], offsets)
            pending = pending[
                (upper_bounds[:, pending] >= node_floors[:, None]).any(axis=0)
            ]

    def _score(self, rows: np.ndarray, columns: np.ndarray) -> None:
        k, ids = self._k, self._data.ids[columns]
        scores = _inner_products(
            self._queries.points[rows], self._data.points[columns], self._may_be_huge
        )
        scores[self._queries.ids[rows, None] == ids] = NO_SCORE
        self.pairs_scored += scores.size
        # Rounding is monotonic, so comparing against the lower bounds as doubles never drops a valid candidate.
        floors = self.floors[rows]
        rounded = scores.astype(np.float64, copy=False)
        if len(ids) > k and floors.min() == NO_SCORE:
            floors = np.maximum(floors, np.partition(rounded, -k, axis=1)[:, -k])
        row, column = np.nonzero(rounded >= floors[:, None])
        all_scores = np.concatenate([self.scores[rows].ravel(), scores[row, column]])
        all_ids = np.concatenate([self.ids[rows].ravel(), ids[column]])
        row = np.concatenate([np.repeat(np.arange(len(rows)), k), row])
        sort_keys = (
            np.unique(all_scores, return_inverse=True)[1]
            if all_scores.dtype == object
            else all_scores
        )
        top_k = np.lexsort((all_ids, -sort_keys, row))[
            sizes_to_offsets(np.bincount(row))[:-1, None] + np.arange(k)
        ]
        self.scores = self.scores.astype(all_scores.dtype, copy=False)
        self.scores[rows], self.ids[rows] = all_scores[top_k], all_ids[top_k]
        self.floors[rows] = np.maximum(floors, self.scores[rows, -1].astype(np.float64))
