"""Spatial planning on the street-block grid: enforcement zones and charging dock placement."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import BLOCKS_PER_DEGREE
from fleetlens.operators.components import with_component
from fleetlens.operators.joins import join_skewed
from fleetlens.operators.violations import CELL_COLUMNS, count_violations_per_block
from fleetlens.sources.scratch import materialize

# Wider than a grid row, so row-major node IDs don't wrap around and create false neighbours.
_ROW_WIDTH = 400 * BLOCKS_PER_DEGREE

_DOCK_SCHEMA = "dock INT, cell_y BIGINT, cell_x BIGINT, gained BIGINT, covered BIGINT"


def cluster_violation_zones(messages: DataFrame, min_violations: int = 3) -> DataFrame:
    """Cluster blocks with at least `min_violations` into zones (8-connected components)."""
    node = F.col("node")
    dense_blocks = materialize(
        count_violations_per_block(messages)
        .filter(F.col("violations") >= min_violations)
        .withColumn("node", F.col("cell_y") * _ROW_WIDTH + F.col("cell_x"))
    )
    forward_neighbours = F.array(
        *(node + offset for offset in (1, _ROW_WIDTH - 1, _ROW_WIDTH, _ROW_WIDTH + 1))
    )
    edges = dense_blocks.select(
        node.alias("a"), F.explode(forward_neighbours).alias("b")
    ).join(dense_blocks.select(node.alias("b")), "b", "left_semi")
    members = with_component(dense_blocks, edges)
    zones = members.groupBy("component").agg(
        F.min_by("cell_y", node).alias("zone_y"),
        F.min_by("cell_x", node).alias("zone_x"),
        F.count("*").alias("zone_cells"),
        F.sum("violations").alias("zone_violations"),
    )
    return join_skewed(members, zones, "component", spread_by="node").drop(
        "component", "node"
    )


def select_dock_sites(
    messages: DataFrame, docks: int = 20, reach: int = 5
) -> DataFrame:
    """Greedily select dock sites, each maximizing the number of newly covered violations.

    A dock covers blocks up to `reach` away, so it only reduces the marginal gain of sites within
    twice that distance. With one more top candidate than the number of sites that can be affected,
    at least one candidate always keeps its full gain, and no pruned site can beat it. The number
    of blocks needed for the greedy step is therefore bounded by `docks` and `reach` alone: at most
    a million with the defaults.
    """
    blocks = materialize(count_violations_per_block(messages))
    candidates = (
        _compute_site_coverage(blocks, reach)
        .orderBy(F.desc("worth"), *CELL_COLUMNS)
        .limit((docks - 1) * (4 * reach + 1) ** 2 + 1)
    )
    offsets = F.explode(F.sequence(F.lit(-reach), F.lit(reach)))
    reachable_cells = (
        candidates.withColumn("north", offsets)
        .withColumn("east", offsets)
        .groupBy(
            (F.col("cell_y") + F.col("north")).alias("cell_y"),
            (F.col("cell_x") + F.col("east")).alias("cell_x"),
        )
        .agg(F.max(F.expr("IF(north = 0 AND east = 0, worth, 0)")).alias("worth"))
    )
    coverable_blocks = (
        blocks.join(reachable_cells, CELL_COLUMNS)
        .repartition(1)
        .sortWithinPartitions(*CELL_COLUMNS)
    )
    return coverable_blocks.mapInArrow(
        partial(_select_sites_greedily, docks, reach), _DOCK_SCHEMA
    )


def _compute_site_coverage(blocks: DataFrame, reach: int) -> DataFrame:
    """Sum the violations within `reach` of each block, first along y and then along x."""
    x_window = (
        Window.partitionBy("cell_y").orderBy("cell_x").rangeBetween(-reach, reach)
    )
    return (
        blocks.withColumn("north", F.explode(F.sequence(F.lit(-reach), F.lit(reach))))
        .groupBy((F.col("cell_y") + F.col("north")).alias("cell_y"), "cell_x")
        .agg(
            F.sum("violations").alias("in_column"),
            F.expr("bool_or(north = 0) AS is_site"),
        )
        .withColumn("worth", F.sum("in_column").over(x_window))
        .filter("is_site")
        .select(*CELL_COLUMNS, "worth")
    )


def _select_sites_greedily(
    docks: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run greedy maximum coverage on blocks in grid order; only candidates have nonzero `worth`."""
    non_empty_batches = [batch for batch in batches if batch.num_rows]
    if not non_empty_batches:
        return
    blocks = pa.Table.from_batches(non_empty_batches)
    y, x, uncovered, marginal_gain = (
        column.to_numpy().copy() for column in blocks.columns
    )
    all_blocks = np.arange(len(marginal_gain))
    candidates = np.flatnonzero(marginal_gain)

    def find_within_reach(block: int, indices: np.ndarray) -> np.ndarray:
        return indices[
            (abs(y[indices] - y[block]) <= reach)
            & (abs(x[indices] - x[block]) <= reach)
        ]

    selected, gains = [], []
    while len(selected) < docks and marginal_gain.any():
        best_site = marginal_gain.argmax()
        selected.append(best_site)
        gains.append(marginal_gain[best_site])
        for block in find_within_reach(best_site, all_blocks):
            marginal_gain[find_within_reach(block, candidates)] -= uncovered[block]
            uncovered[block] = 0
    yield pa.record_batch(
        {
            "dock": np.arange(1, len(selected) + 1, dtype=np.int32),
            "cell_y": y[selected],
            "cell_x": x[selected],
            "gained": np.array(gains),
            "covered": np.cumsum(gains),
        }
    )
