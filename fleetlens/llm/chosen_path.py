"""Candidate generation for the chosen-path set similarity join.

This follows Christiani, Pagh and Sivertsen ("Scalable and robust set similarity join", 2018). Each
tree node samples MinHash tokens and assigns its members to one child per token value, so similar
sets tend to share a child and dissimilar sets do not. Small nodes compare their members' sketches
pairwise. Dense members are similar to most of their node and cannot be separated by any token, so
they are removed from the recursion and linked to the node as a whole. Independent trees raise the
recall to a target.

A node that fits in one task is fully processed there. A larger node is hash-partitioned into
slices, each of which takes the same branches and returns its members' paths for the next pass. The
output is a set of edges connecting the candidates, rather than all pairs: at most one edge per row
that a task reads.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    concat_ranges,
    run_bounds,
    rebatch_by_group,
)
from fleetlens.llm.shingle_sets import TOKENS
from fleetlens.operators.components import find_component_roots
from fleetlens.operators.joins import join_skewed
from fleetlens.sources.scratch import materialize

LEAF_SIZE = 32
# Prune a pair only if its sketch similarity is this many standard deviations below the threshold.
SKETCH_MARGIN = 4.5
# Maximum depth at which the target recall holds. Nearly all pairs share a leaf at depth 1.
RECALL_DEPTH = 4

_LEVELS_PER_PASS = 3
_DENSE_MARGIN = 0.1
_DENSE_SHARE = 1 / 16


def required_tree_count(similarity: float, recall: float) -> int:
    """Return the number of trees needed to reach `recall` for pairs at exactly `similarity`."""
    num_children, extra_prob = divmod(1 / similarity, 1)
    survival_prob = 1.0
    for _ in range(RECALL_DEPTH - 1):
        branch_miss_prob = 1 - similarity * survival_prob
        survival_prob = 1 - branch_miss_prob**num_children * (
            1 - extra_prob + extra_prob * branch_miss_prob
        )
    tree_miss_prob = max(1 - similarity * survival_prob, 1e-12)
    return min(math.ceil(math.log(1 - recall) / math.log(tree_miss_prob)), TOKENS)


def root_nodes(tokens: np.ndarray, num_trees: int) -> np.ndarray:
    """Return each set's depth-1 node id per tree. Tree i branches on the full value of token i."""
    return mix64(
        tokens[:, :num_trees] + GOLDEN_RATIO_64 * np.arange(num_trees, dtype=np.uint64)
    ).view(np.int64)


def build_sketches(tokens: np.ndarray) -> np.ndarray:
    """Truncate each token to one byte, which is enough for branching and similarity estimates."""
    return tokens.astype(np.uint8)


def candidate_edges(sets_df: DataFrame, similarity: float, task_size: int) -> DataFrame:
    """Return edges (`a`, `b`) connecting candidates, given `member`, `roots` and `sketch`."""

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "slice"):
            yield from _TreeTraversal(batch, similarity).results()

    paths_df = sets_df.select("member", F.explode("roots").alias("node"))
    edge_dfs = []
    while True:
        num_slices = F.ceil(F.count("*") / task_size)
        nodes_df = paths_df.groupBy("node").agg(
            num_slices.alias("slices"),
            F.min("member").alias("hub"),
            F.count("*").alias("size"),
        )
        node_members_df = join_skewed(
            paths_df, nodes_df.filter("size > 1"), "node", spread_by="member"
        )
        slice_id = F.xxhash64(
            "node", F.pmod(F.xxhash64("node", "member"), F.col("slices"))
        )
        results_df = materialize(
            node_members_df.join(sets_df.select("member", "sketch"), "member")
            .select(
                slice_id.alias("slice"), "node", "slices", "hub", "member", "sketch"
            )
            .repartition("slice")
            .sortWithinPartitions("slice")
            .mapInArrow(
                traverse_partition, "member BIGINT, partner BIGINT, node BIGINT"
            )
        )
        edge_dfs.append(
            results_df.filter(F.isnull("node")).selectExpr(
                "member AS a", "partner AS b"
            )
        )
        paths_df = results_df.filter(F.isnotnull("node")).select("member", "node")
        if not paths_df.count():
            return reduce(DataFrame.union, edge_dfs).distinct()


class _TreeTraversal:
    """Traversal of a batch of nodes and node slices. Members are addressed by row index."""

    def __init__(self, batch: pa.RecordBatch, similarity: float):
        self._batch, self._similarity = batch, similarity
        self._members = batch["member"].to_numpy()
        sketch_bytes = b"".join(batch["sketch"].to_pylist())
        self._sketches = np.frombuffer(sketch_bytes, np.uint8).reshape(-1, TOKENS)
        stddev = math.sqrt(similarity * (1 - similarity) / TOKENS)
        self._plausible = similarity - SKETCH_MARGIN * stddev
        self._edges = [np.empty((2, 0), np.int64)]
        self._paths = [np.empty((2, 0), np.int64)]

    def results(self) -> Iterator[pa.RecordBatch]:
        """Yield spanning forest edges (`member`, `partner`), then next paths (`member`, `node`)."""
        bounds = run_bounds(self._batch["slice"].to_numpy())
        nodes, hubs, num_slices = (
            self._batch[name].to_numpy()[bounds[:-1]]
            for name in ("node", "hub", "slices")
        )
        rows = np.arange(bounds[-1])
        is_leaf = (np.diff(bounds) <= LEAF_SIZE) & (num_slices == 1)
        self._compare_leaves(rows, bounds, is_leaf)
        for i in np.flatnonzero(~is_leaf):
            traverse = self._finish if num_slices[i] == 1 else self._pass_on
            traverse(rows[bounds[i] : bounds[i + 1]], nodes[i], hubs[i])

        members, endpoints = np.unique(
            np.hstack(self._edges).ravel(), return_inverse=True
        )
        roots = members[find_component_roots(len(members), *np.split(endpoints, 2))]
        members, roots = members[members != roots], roots[members != roots]
        column_names = ["member", "partner", "node"]
        yield pa.record_batch(
            [members, roots, pa.nulls(len(members), "int64")], column_names
        )
        members, nodes = np.hstack(self._paths)
        yield pa.record_batch(
            [members, pa.nulls(len(members), "int64"), nodes], column_names
        )

    def _finish(self, rows: np.ndarray, node: int, hub: int) -> None:
        """Traverse an unsliced node down to its leaves."""
        stack = [(rows, node, hub)]
        while stack:
            rows, node, hub = stack.pop()
            rows = self._without_dense(rows, hub, least=1)
            rows, children = self._branch(rows, np.full(len(rows), node))
            order = np.argsort(children)
            rows, children = rows[order], children[order]
            bounds = run_bounds(children)
            is_leaf = np.diff(bounds) <= LEAF_SIZE
            self._compare_leaves(rows, bounds, is_leaf)
            for start, stop in zip(bounds[:-1][~is_leaf], bounds[1:][~is_leaf]):
                stack.append(
                    (rows[start:stop], children[start], self._members[rows[start]])
                )

    def _pass_on(self, rows: np.ndarray, node: int, hub: int) -> None:
        """Advance a slice by `_LEVELS_PER_PASS` levels and record its paths for the next pass.

        Dense members are removed only if they are common enough to occur in every slice.
        """
        rows = self._without_dense(rows, hub, least=len(rows) * _DENSE_SHARE)
        nodes = np.full(len(rows), node)
        for _ in range(_LEVELS_PER_PASS):
            rows, nodes = self._branch(rows, nodes)
        self._paths.append(np.stack([self._members[rows], nodes]))

    def _branch(
        self, rows: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign rows to child nodes. The node id seeds a sample of 1 / similarity tokens on
        average, so a pair at the threshold shares one child in expectation."""
        seeds = mix64(nodes.view(np.uint64))
        sample_counts = (1 / self._similarity + seeds / 2.0**64).astype(np.int64)
        sample_ids = concat_ranges(np.ones_like(sample_counts), sample_counts).view(
            np.uint64
        )
        rows = np.repeat(rows, sample_counts)
        seeds = mix64(np.repeat(seeds, sample_counts) + sample_ids * GOLDEN_RATIO_64)
        token_values = self._sketches[rows, (seeds % np.uint64(TOKENS)).view(np.int64)]
        return rows, mix64(seeds + token_values).view(np.int64)

    def _without_dense(self, rows: np.ndarray, hub: int, least: float) -> np.ndarray:
        """Remove dense members, whose mean similarity to the node is near or above the threshold.

        They are linked to the hub, as is every member that could be similar to one of them by the
        triangle inequality. Nothing is removed if fewer than `least` members are dense.
        """
        bins = self._sketches[rows] + np.arange(TOKENS) * 256
        mean_matches = np.bincount(bins.ravel())[bins].mean(axis=1)
        mean_similarity = (mean_matches - 1) / max(len(rows) - 1, 1)
        is_dense = mean_similarity >= self._similarity - _DENSE_MARGIN
        if is_dense.sum() < least:
            return rows
        candidates = self._members[
            rows[mean_similarity >= self._plausible - (1 - self._similarity)]
        ]
        self._edges.append(np.stack([candidates, np.full(len(candidates), hub)]))
        self._edges.append(
            np.stack([self._members[rows[is_dense]], np.full(is_dense.sum(), hub)])
        )
        return rows[~is_dense]

    def _compare_leaves(
        self, rows: np.ndarray, bounds: np.ndarray, is_leaf: np.ndarray
    ) -> None:
        """Compare sketches pairwise in each leaf segment of `rows` and record candidate edges."""
        sizes = np.diff(bounds)[is_leaf]
        positions = concat_ranges(bounds[:-1][is_leaf], sizes)
        stops = np.repeat(bounds[1:][is_leaf], sizes)
        for offset in range(1, sizes.max(initial=0)):
            in_bounds = positions + offset < stops
            positions = positions[in_bounds]
            stops = stops[in_bounds]
            pairs = np.stack([rows[positions], rows[positions + offset]])
            match_counts = (self._sketches[pairs[0]] == self._sketches[pairs[1]]).sum(
                1, np.int16
            )
            self._edges.append(
                self._members[pairs[:, match_counts >= self._plausible * TOKENS]]
            )
