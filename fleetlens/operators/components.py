"""Connected components of a graph with BIGINT nodes.

This is randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020), with each task contracting its whole partition instead of one neighbourhood.
Every iteration shrinks the graph by at least a constant factor, regardless of its diameter, and
the edges of high-degree nodes are distributed across tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.joins import join_skewed
from fleetlens.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def with_component(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add a `component` ID for each `node`, shared by all nodes connected by `edges` (`a`, `b`).

    The ID is one of the component's nodes. The result is materialized.
    """
    labelled = nodes.join(
        find_connected_components(edges, edges_per_task), "node", "left"
    )
    return materialize(
        labelled.withColumn("component", F.coalesce("label", "node")).drop("label")
    )


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the component `label` of every `node` with an edge (`a`, `b`) to another node."""
    return _label_components(edges.select("a", "b"), edges_per_task, seed=0)


def _label_components(edges: DataFrame, edges_per_task: int, seed: int) -> DataFrame:
    edges = materialize(edges.filter(F.col("a") != F.col("b")))
    num_partitions = math.ceil(edges.count() / edges_per_task)
    if num_partitions <= 1:
        return _contract_edges(edges.coalesce(1), seed).select("node", "label")

    local_labels = materialize(
        _contract_edges(edges.repartitionByRange(num_partitions, "a", "b"), seed)
    )
    parents = materialize(
        local_labels.groupBy("node").agg(F.min_by("label", "lot").alias("chosen"))
    )

    # Nodes connected within one partition may have received different labels from other partitions.
    links = local_labels.join(parents, "node").selectExpr(
        "label AS node", "chosen AS a"
    )
    links = join_skewed(
        links.distinct(), parents.toDF("node", "b"), "node", spread_by="a"
    )
    contracted = links.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()

    parent_labels = _label_components(contracted, edges_per_task, seed + 1).toDF(
        "chosen", "label"
    )
    labelled = join_skewed(
        parents, parent_labels, "chosen", spread_by="node", how="left"
    )
    return materialize(
        labelled.select("node", F.coalesce("label", "chosen").alias("label"))
    )


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the reachable node of lowest seeded hash (`lot`), per partition."""
    hashes = {
        f"{endpoint}_lot": F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b")
    }
    schema = "node BIGINT, label BIGINT, lot BIGINT"
    return edges.withColumns(hashes).mapInArrow(_contract_partition, schema)


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered = list(batches)
    if not buffered:
        return
    a, b, a_hash, b_hash = (
        column.to_numpy() for column in pa.Table.from_batches(buffered).columns
    )
    # The hash is one-to-one on BIGINT, so indexing the unique hashes also indexes the nodes.
    hashes, first_idx, endpoints = np.unique(
        np.r_[a_hash, b_hash], return_index=True, return_inverse=True
    )
    nodes = np.r_[a, b][first_idx]
    roots = find_component_roots(len(nodes), *np.split(endpoints, 2))
    yield pa.record_batch({"node": nodes, "label": nodes[roots], "lot": hashes[roots]})


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each partition-local node, 0 to `num_nodes` - 1."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
