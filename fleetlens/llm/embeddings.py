"""Near-duplicate embeddings: an exact cosine similarity join by the subspace pigeonhole principle.

Identical vectors are deduplicated first. For each block of coordinates (`subspaces.py`), a k-d tree
partitions the distinct vectors into cells. Each vector is assigned to a home cell and also probes
the later cells within its distance budget. Cells with too many vectors or probes for one task are
split into tiles. Each tile verifies its candidates against the full vectors and emits a count and
one edge per vector rather than every matching pair.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    rebatch_by_group,
)
from fleetlens.llm.frames import wide_hash, with_component_leader
from fleetlens.llm.subspaces import Cells, Subspaces, aggregate_links
from fleetlens.operators.joins import join_skewed
from fleetlens.session import get_parallelism
from fleetlens.sources.scratch import materialize

# Maximum size (rows x dimensions) of the sample used to fit the k-d trees.
MAX_SAMPLE_VALUES = 1 << 23

_SAMPLE_ROWS_PER_CELL = 256
_MIN_ROWS_PER_CELL = 8
_ROUTING_BATCH_ROWS = 2048
# Bit flags for a row's role in a tile. A visitor is a probe from another cell.
_HOME, _PROBE, _VISITOR = 1, 2, 4


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    cosine: float = 0.95,
    block_dims: int = 8,
    tile_rows: int = 8_192,
) -> DataFrame:
    """Link all rows (`vec_id`, `embedding`) whose cosine similarity is at least `cosine`.

    Similarity is computed in double precision. Returns one row per input row with `vec_id`,
    `n_links` (the number of other rows linked directly), `component_id` (the minimum id in the
    row's connected component) and `kept` (whether `component_id` equals `vec_id`).

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    and vectors of different lengths are not compared. Duplicate rows link to each other. Ids may be
    duplicated or null; a component with only null ids gets a null id. Other columns are ignored,
    and empty input produces an empty result.
    """
    if not 0 < cosine < 1:
        raise ValueError("cosine must be between 0 and 1")
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists(vector, lambda x: x != 0)
    digest = F.when(
        is_valid, wide_hash(F.xxhash64(vector), F.xxhash64(F.lit(1), vector))
    )
    hashed = embeddings.select(F.col("vec_id").cast("long"), vector, digest)
    hashed = hashed.toDF("vec_id", "vector", "digest")

    distinct = materialize(
        hashed.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(F.first("vector"), F.count("*"), F.min("vec_id"))
        .toDF("digest", "vector", "copies", "first")
        .withColumn("node", F.monotonically_increasing_id())
    )
    joins = [
        _similarity_join(
            distinct.filter(F.size("vector") == dims),
            count,
            dims,
            cosine,
            block_dims,
            tile_rows,
        )
        for dims, count in distinct.groupBy(F.size("vector"))
        .count()
        .filter("count > 1")
        .collect()
    ]
    empty_matches = distinct.selectExpr(
        "node", "copies AS partners", "node AS root"
    ).limit(0)
    matches = materialize(reduce(DataFrame.union, joins, empty_matches))

    neighbor_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    nodes = distinct.drop("vector").join(neighbor_counts, "node", "left")
    nodes = with_component_leader(
        nodes, matches.selectExpr("node AS a", "root AS b").distinct(), by="first"
    )
    hashed = materialize(
        hashed.drop("vector").withColumn("lot", F.monotonically_increasing_id())
    )
    component_id = F.coalesce("leader", "vec_id")
    return join_skewed(hashed, nodes, "digest", spread_by="lot", how="left").select(
        "vec_id",
        (F.zeroifnull("partners") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


class _Tiling(NamedTuple):
    """Tile layout for one block. Each cell is split into a grid of home slices x probe slices."""

    cells: Cells
    home_slices: np.ndarray
    probe_slices: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, depth: int, budget: float, tile_fraction: float
    ) -> "_Tiling":
        """Fit a tiling in which each sample point represents `tile_fraction` of a tile's side."""
        cells = Cells.fit(sample, depth)
        home_counts, visitor_counts = np.zeros((2, len(cells.cuts)))
        for points in np.split(
            sample, range(_ROUTING_BATCH_ROWS, len(sample), _ROUTING_BATCH_ROWS)
        ):
            home_cells, _, visited_cells = cells.visits(points, budget)
            home_counts += np.bincount(home_cells, minlength=len(home_counts))
            visitor_counts += np.bincount(visited_cells, minlength=len(home_counts))
        slice_counts = (
            np.maximum(np.rint(n * tile_fraction), 1)
            for n in (home_counts, (home_counts + visitor_counts) / 2)
        )
        return cls(cells, *(counts.astype(np.int64) for counts in slice_counts))

    def places(
        self, points: np.ndarray, salts: np.ndarray, budget: float
    ) -> tuple[np.ndarray, ...]:
        """Return tile assignments as (point, tile, role) arrays, using `salts` to pick slices."""
        home_cells, visitor_idx, visited_cells = self.cells.visits(points, budget)
        all_idx = np.arange(len(points))
        tile_offsets = lengths_to_offsets(self.home_slices * self.probe_slices)
        keys, roles = [], []
        for point_idx, cell, role in (
            (all_idx, home_cells, _HOME),
            (all_idx, home_cells, _PROBE),
            (visitor_idx, visited_cells, _PROBE | _VISITOR),
        ):
            n_replicas = (self.probe_slices if role == _HOME else self.home_slices)[
                cell
            ]
            point_idx = np.repeat(point_idx, n_replicas)
            cell = np.repeat(cell, n_replicas)
            replica_idx = concat_ranges(np.zeros_like(n_replicas), n_replicas)
            grid_width = self.probe_slices[cell]
            if role == _HOME:
                tile = (
                    salts[point_idx] % self.home_slices[cell] * grid_width + replica_idx
                )
            else:
                tile = replica_idx * grid_width + salts[point_idx] % grid_width
            keys.append((tile_offsets[cell] + tile) * len(points) + point_idx)
            roles.append(np.full(len(point_idx), role))
        keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        tile, point_idx = np.divmod(keys, len(points))
        return (
            point_idx,
            tile,
            np.bincount(inverse, np.concatenate(roles)).astype(np.int8),
        )


def _similarity_join(
    vectors: DataFrame,
    n_vectors: int,
    dims: int,
    cosine: float,
    block_dims: int,
    tile_rows: int,
) -> DataFrame:
    """Return the neighbor row count (`partners`) and `root` of each linked `node`, per tile."""
    subspaces = Subspaces.for_vectors(dims, cosine, block_dims)
    n_blocks = len(subspaces.rotation)
    depth = max(math.ceil(math.log2(n_vectors / tile_rows)), 0)
    sample = _sample_vectors(vectors, n_vectors, dims, _SAMPLE_ROWS_PER_CELL << depth)
    depth = min(depth, (len(sample) // _MIN_ROWS_PER_CELL).bit_length())
    tile_fraction = n_vectors / max(len(sample), 1) / tile_rows
    tilings = [
        _Tiling.fit(
            subspaces.points(sample, block), depth, subspaces.budget, tile_fraction
        )
        for block in range(n_blocks)
    ]

    def route_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROUTING_BATCH_ROWS):
                chunk = batch[start : start + _ROUTING_BATCH_ROWS]
                matrix = _to_matrix(chunk["vector"], dims)
                salts = chunk["lot"].to_numpy()
                for block, tiling in enumerate(tilings):
                    row_idx, tile, role = tiling.places(
                        subspaces.points(matrix, block), salts, subspaces.budget
                    )
                    routed = (
                        chunk.drop_columns("lot")
                        .take(row_idx)
                        .append_column("role", pa.array(role))
                    )
                    yield routed.append_column(
                        "tile", pa.array(tile * n_blocks + block)
                    )

    def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tile"):
            bounds = run_bounds(batch["tile"].to_numpy())
            for start, stop in zip(bounds[:-1], bounds[1:]):
                yield _join_tile(batch[start:stop], subspaces, dims)

    payload = vectors.select("node", "copies", "vector")
    schema = f"node BIGINT, copies BIGINT, vector {payload.dtypes[-1][1]}, role TINYINT, tile BIGINT"
    n_tiles = sum(int(tiling.home_slices @ tiling.probe_slices) for tiling in tilings)
    n_partitions = max(
        min(n_tiles, get_parallelism(vectors.sparkSession)), n_tiles // n_blocks
    )
    return (
        payload.withColumn("lot", F.xxhash64("node"))
        .mapInArrow(route_to_tiles, schema)
        .repartitionById(n_partitions, F.pmod("tile", F.lit(n_partitions)).cast("int"))
        .sortWithinPartitions("tile")
        .mapInArrow(join_tiles, "node BIGINT, partners BIGINT, root BIGINT")
    )


def _sample_vectors(
    vectors: DataFrame, n_vectors: int, dims: int, target_size: int
) -> np.ndarray:
    size = max(min(target_size, MAX_SAMPLE_VALUES // dims), 1)
    sample = vectors.filter(
        F.pmod(F.xxhash64("digest"), F.lit(n_vectors)) < size
    ).limit(size)
    return _to_matrix(
        sample.select("vector").toArrow()["vector"].combine_chunks(), dims
    )


def _to_matrix(vectors: pa.ListArray, dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dims)


def _join_tile(tile: pa.RecordBatch, subspaces: Subspaces, dims: int) -> pa.RecordBatch:
    nodes = tile["node"].to_numpy()
    roles = tile["role"].to_numpy()
    home_idx = np.flatnonzero(roles & _HOME)
    probe_idx = np.flatnonzero(roles & _PROBE)
    # Pairs within a cell appear as both (a, b) and (b, a). Order by node id to count each once.
    order = np.where(roles & _VISITOR, np.iinfo(np.int64).max, nodes)
    block = tile["tile"][0].as_py() % len(subspaces.rotation)
    links = subspaces.links(
        block, _to_matrix(tile["vector"], dims), home_idx, probe_idx, order
    )
    neighbor_counts, roots = aggregate_links(links, tile["copies"].to_numpy())
    result = pa.record_batch(
        {"node": nodes, "partners": neighbor_counts, "root": nodes[roots]}
    )
    return result.filter(neighbor_counts > 0)
