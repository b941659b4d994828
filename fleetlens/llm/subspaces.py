"""Geometry for the subspace pigeonhole join over vectors of equal dimension.

Unit vectors with cosine similarity at least c are within a squared distance of 2 - 2c. A rotation
preserves that distance and spreads it evenly over the coordinates. If these are split into equal
blocks, then in at least one block the pair is within that block's proportional share of the
distance. So a range join in each low-dimensional block finds every pair, with few false positives.

Coordinates are integers stored as doubles, so their sums are exact and all tasks agree on the
first block in which a pair is within range. The pair is verified and counted only in that block.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fleetlens.operators.components import find_component_roots

# Each block shuffles all vectors, so high-dimensional vectors use wider blocks, not more blocks.
MAX_BLOCKS = 16

_FINE = 2.0**24
_SCALE = 2.0**18
_LEAF_ROWS = 256
_PROBE_ROWS = 2048


class Subspaces(NamedTuple):
    """A rotation of shape (block, input, coordinate) and a per-block squared-distance threshold."""

    rotation: np.ndarray
    budget: float
    cosine: float

    @classmethod
    def for_vectors(cls, dims: int, cosine: float, block_dims: int) -> "Subspaces":
        """Build a random rotation with a fixed seed. Vectors are padded to fill the last block."""
        width = max(min(block_dims, dims), math.ceil(dims / MAX_BLOCKS))
        num_blocks = math.ceil(dims / width)
        basis, _ = np.linalg.qr(
            np.random.default_rng(0).normal(size=(num_blocks * width, dims))
        )
        rotation = (
            np.rint(basis * _FINE).reshape(num_blocks, width, dims).transpose(0, 2, 1)
        )
        rounding_error = (1 + 2 * math.sqrt(dims) * _SCALE / _FINE) * math.sqrt(width)
        radius = _SCALE * math.sqrt((2 - 2 * cosine) / num_blocks) + rounding_error
        return cls(rotation, radius**2, cosine)

    def points(self, vectors: np.ndarray, block: int) -> np.ndarray:
        """Project the vectors onto one block's coordinates."""
        vectors = _rescale(vectors)
        normalized = np.rint(vectors * (_FINE / _norms(vectors))[:, None])
        return np.rint(normalized @ self.rotation[block] * (_SCALE / _FINE**2))

    def links(
        self,
        block: int,
        vectors: np.ndarray,
        build_rows: np.ndarray,
        probe_rows: np.ndarray,
        order,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Range-join `build_rows` with the `probe_rows` that come later in `order`.

        Yields (build rows, probe rows, match matrix) batches for pairs first found in this block.
        """
        points = self.points(vectors, block)
        for leaf, candidates in _near_leaves(
            points, build_rows, probe_rows, self.budget
        ):
            for chunk in np.split(
                candidates, range(_PROBE_ROWS, len(candidates), _PROBE_ROWS)
            ):
                rows, columns, matches = _drop_unmatched(
                    leaf, chunk, self._close(points[leaf], points[chunk])
                )
                matches &= order[rows, None] < order[columns]
                matches &= (
                    _cosine_similarities(vectors[rows], vectors[columns]) >= self.cosine
                )
                for prev_block in range(block):
                    rows, columns, matches = _drop_unmatched(rows, columns, matches)
                    if matches.size:
                        projections = (
                            self.points(vectors[side], prev_block)
                            for side in (rows, columns)
                        )
                        matches &= ~self._close(*projections)
                if matches.any():
                    yield _drop_unmatched(rows, columns, matches)

    def _close(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        left = np.column_stack([a, np.ones(len(a))])
        right = np.column_stack([-2 * b, (b * b).sum(axis=1)])
        return (
            left @ right.T <= (math.floor(self.budget) - (a * a).sum(axis=1))[:, None]
        )


class Cells(NamedTuple):
    """A k-d tree over one block. Node 1 is the root, and node i has children 2i and 2i + 1."""

    cuts: np.ndarray
    depth: int

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> "Cells":
        """Split at the sample medians. The choice of splits does not affect the join result."""
        splits = np.zeros(1 << depth)
        node = np.ones(len(sample), np.int64)
        for level in range(depth):
            values = sample[:, level % sample.shape[1]]
            order = np.lexsort((values, node))
            nodes, starts, counts = np.unique(
                node[order], return_index=True, return_counts=True
            )
            splits[nodes] = values[order[starts + counts // 2]]
            node = 2 * node + (values >= splits[node])
        return cls(splits, depth)

    def visits(self, points: np.ndarray, max_sq_dist: float) -> tuple[np.ndarray, ...]:
        """Return each point's cell, and point and cell indices for probing later cells in range."""
        own_node = np.ones(len(points), np.int64)
        point_idx = np.arange(len(points))
        node = own_node
        sq_dists = np.zeros_like(points)
        for level in range(self.depth):
            axis = level % points.shape[1]
            own_node = 2 * own_node + (points[:, axis] >= self.cuts[own_node])
            delta = points[point_idx, axis] - self.cuts[node]
            far_sq_dists = sq_dists.copy()
            far_sq_dists[:, axis] = np.maximum(sq_dists[:, axis], delta * delta)
            point_idx = np.tile(point_idx, 2)
            sq_dists = np.vstack([sq_dists, far_sq_dists])
            node = np.concatenate([2 * node + (delta >= 0), 2 * node + (delta < 0)])
            mask = (sq_dists.sum(axis=1) <= max_sq_dist) & (node >= own_node[point_idx])
            point_idx = point_idx[mask]
            node = node[mask]
            sq_dists = sq_dists[mask]
        is_probe = node != own_node[point_idx]
        return (
            own_node - len(self.cuts),
            point_idx[is_probe],
            node[is_probe] - len(self.cuts),
        )


def aggregate_links(
    links: Iterator[tuple], weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's total neighbour weight and the lowest index in its connected component."""
    totals = np.zeros(len(weights), np.int64)
    roots = np.arange(len(weights))
    for rows, columns, matches in links:
        totals[rows] += matches @ weights[columns]
        totals[columns] += weights[rows] @ matches
        i, j = np.nonzero(matches & (roots[rows, None] != roots[columns]))
        roots = find_component_roots(len(roots), roots[rows[i]], roots[columns[j]])[
            roots
        ]
    return totals, roots


def _near_leaves(
    points: np.ndarray,
    build_rows: np.ndarray,
    probe_rows: np.ndarray,
    max_sq_dist: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split `build_rows` into leaves, each with the probe rows in range of its bounding box."""
    if not len(build_rows) or not len(probe_rows):
        return
    low = points[build_rows].min(axis=0)
    high = points[build_rows].max(axis=0)
    deltas = points[probe_rows]
    deltas -= deltas.clip(low, high)
    probe_rows = probe_rows[np.einsum("ij,ij->i", deltas, deltas) <= max_sq_dist]
    if len(build_rows) <= _LEAF_ROWS:
        yield build_rows, probe_rows
        return
    build_rows = build_rows[np.argsort(points[build_rows, np.argmax(high - low)])]
    for half in np.array_split(build_rows, 2):
        yield from _near_leaves(points, half, probe_rows, max_sq_dist)


def _drop_unmatched(
    rows: np.ndarray, columns: np.ndarray, matches: np.ndarray
) -> tuple[np.ndarray, ...]:
    row_mask = matches.any(axis=1)
    column_mask = matches.any(axis=0)
    return rows[row_mask], columns[column_mask], matches[:, column_mask][row_mask]


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale exactly by a power of two so squares do not over- or underflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _cosine_similarities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = _rescale(a), _rescale(b)
    return a @ b.T / np.outer(_norms(a), _norms(b))
