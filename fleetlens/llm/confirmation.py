"""Verify near-duplicate candidates against their full shingle sets.

Candidates are grouped into clusters. A small cluster is verified in a single tile. A large one
takes three steps, which avoid an all-pairs comparison both for large groups of near-duplicates and
for many texts that share a passage:

1. Prune members with too many unique shingles to reach the threshold with any other member.
2. Hash-partition the rest into slices, and replicate a few pivots, the most representative
   members, to every slice.
3. Compare only the unmatched members, those outside the largest component, with the other slices.
   Start with a few slices and add more on each pass until the member joins that component.

No step loses a match, and tasks return spanning forests rather than all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    bounded_batches,
    bounded_slices,
    list_array,
    lengths_to_offsets,
    run_bounds,
    rebatch_by_group,
)
from fleetlens.llm.frames import join_lookup
from fleetlens.llm.shingle_sets import ShingleSets
from fleetlens.operators.components import find_component_roots, with_component
from fleetlens.operators.joins import join_skewed
from fleetlens.sources.scratch import materialize

PIVOTS = 8
# Initial number of slices to compare unmatched members with, and its growth factor per pass.
PIVOT_GROWTH_FACTOR = 8

# When sizing slices, each this many bytes of a text count as one member.
_MEMBER_BYTES = 8_000
_COUNT_BATCH_BYTES = 1 << 22
_MULTIPLE_OWNERS = -1


@dataclass(frozen=True)
class CandidateVerifier:
    """Verifier for candidate rows with `member` (a non-negative id), `cluster` and `text`."""

    shingle_words: int
    percent: int
    slice_size: int

    def edges(self, members_df: DataFrame) -> DataFrame:
        """Return edges (`a`, `b`) with the same connected components as all in-cluster matches."""
        weight = F.greatest(F.length("text") / _MEMBER_BYTES, F.lit(1))
        members_df = members_df.withColumn(
            "weight", F.least(weight, F.lit(self.slice_size / 4))
        )
        sizes_df = members_df.groupBy("cluster").agg(
            self._slices(F.sum("weight")).alias("slices")
        )
        large_clusters_df = materialize(sizes_df.filter("slices > 1"))
        members_df = join_lookup(
            members_df, large_clusters_df, "cluster", spread_by="member", how="left"
        )
        small_cluster_edges_df = self._linked(
            _assign_tiles(
                members_df.filter(F.isnull("slices")), "both", F.lit(0), F.lit(0)
            )
        )
        if not large_clusters_df.count():
            return small_cluster_edges_df
        members_df = self._sliced(
            self.hopeful(members_df.filter(F.isnotnull("slices")))
        )
        is_pivot = F.array_contains("pivots", F.col("member"))
        slice_ids = F.when(is_pivot, _all_slice_ids("slices")).otherwise(
            F.array(_own("slices"))
        )
        slice_edges_df = materialize(
            self._linked(
                _assign_tiles(members_df, "both", F.explode(slice_ids), F.lit(0))
            )
        )
        return small_cluster_edges_df.union(
            self._with_strays(members_df, slice_edges_df)
        )

    def hopeful(self, members_df: DataFrame) -> DataFrame:
        """Keep members with enough shared shingles for a possible match, and add `own_share`.

        A pair's overlap is bounded by the shingles either member shares with its whole cluster.
        That bound must reach the threshold relative to both the member's own set and its union
        with the smallest candidate. `own_share` is the fraction of shingles unique to the member.
        """
        counts_df = self._shingle_counts(members_df)
        size = F.col("size")
        num_shared = F.col("size") - F.col("own")
        prefiltered_df = materialize(
            counts_df.filter(100 * num_shared >= self.percent * size)
        )
        min_sizes_df = prefiltered_df.groupBy("cluster").agg(
            F.min("size").alias("least")
        )
        candidates_df = join_skewed(
            prefiltered_df, min_sizes_df, "cluster", spread_by="member"
        ).filter(
            100 * num_shared >= self.percent * (size + F.col("least") - num_shared)
        )
        return members_df.join(
            candidates_df.selectExpr("member", "own / size AS own_share"), "member"
        )

    def _shingle_counts(self, members_df: DataFrame) -> DataFrame:
        """Count each member's shingles (`size`) and those unique to it in its cluster (`own`)."""
        width = self.shingle_words

        def emit_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in bounded_batches(batches, limit=_COUNT_BATCH_BYTES):
                bounds = run_bounds(batch["cluster"].to_numpy())
                for start, stop in zip(bounds[:-1], bounds[1:]):
                    yield _partition_shingles(batch[start:stop], width)

        def count_unique_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_group(batches, "heap"):
                bounds = run_bounds(batch["heap"].to_numpy())
                for start, stop in zip(bounds[:-1], bounds[1:]):
                    columns = (
                        batch[name][start:stop].flatten()
                        for name in ("shingles", "holders")
                    )
                    _, owners = _find_shingle_owners(
                        *(values.to_numpy() for values in columns)
                    )
                    owner_counts = np.unique(
                        owners[owners != _MULTIPLE_OWNERS], return_counts=True
                    )
                    yield pa.record_batch(list(owner_counts), ["member", "own"])

        @F.arrow_udf("bigint")
        def count_shingles(texts: pa.Array) -> pa.Array:
            chunks = (
                _build_shingle_sets(texts[rows], width).sizes
                for rows in bounded_slices(texts)
            )
            return pa.array(np.concatenate(list(chunks)))

        schema = (
            "cluster BIGINT, part BIGINT, shingles ARRAY<BIGINT>, holders ARRAY<BIGINT>"
        )
        unique_counts_df = (
            members_df.sortWithinPartitions("cluster", "member")
            .mapInArrow(emit_shingles, schema)
            .withColumn("heap", F.xxhash64("cluster", "part"))
            .repartition("heap")
            .sortWithinPartitions("heap")
            .mapInArrow(count_unique_shingles, "member BIGINT, own BIGINT")
            .groupBy("member")
            .agg(F.sum("own").alias("own"))
        )
        sizes_df = members_df.select(
            "cluster", "member", count_shingles("text").alias("size")
        )
        return sizes_df.join(unique_counts_df, "member", "left").fillna(0, "own")

    def _sliced(self, members_df: DataFrame) -> DataFrame:
        """Add the cluster's slice count (`slices`) and `pivots` to each member."""
        members_df = materialize(members_df.drop("slices"))
        bucket = F.pmod(F.hash("member"), F.lit(PIVOTS))
        pivots = (
            F.min_by("member", F.when(bucket == n, F.col("own_share")))
            for n in range(PIVOTS)
        )
        clusters_df = members_df.groupBy("cluster").agg(
            self._slices(F.sum("weight")).alias("slices"),
            F.array(*pivots).alias("pivots"),
        )
        return join_lookup(
            members_df, materialize(clusters_df), "cluster", spread_by="member"
        )

    def _with_strays(self, members_df: DataFrame, edges_df: DataFrame) -> DataFrame:
        """Add edges for unmatched members, those outside their cluster's largest (core) component.

        A member that never joins the core component is compared with every slice.
        """
        nodes_df = members_df.select(
            F.col("member").alias("node"), "cluster", "weight", "slices"
        )
        labelled_df = with_component(nodes_df, edges_df)
        sizes_df = labelled_df.groupBy("cluster", "component").agg(
            F.sum("weight").alias("weight")
        )
        largest_component = F.max(F.struct("weight", "component"))["component"]
        seeds_df = (
            sizes_df.groupBy("cluster")
            .agg(largest_component.alias("node"))
            .select("node")
        )
        slice_start, slice_stop = 0, PIVOT_GROWTH_FACTOR
        while True:
            cores_df = labelled_df.join(seeds_df, "node").selectExpr(
                "cluster", "component AS core"
            )
            unmatched_df = join_skewed(
                labelled_df, cores_df, "cluster", spread_by="node"
            )
            unmatched_df = materialize(
                unmatched_df.filter(f"component != core AND slices > {slice_start}")
            )
            if max_slices := unmatched_df.agg(F.zeroifnull(F.max("slices"))).first()[0]:
                tiles_df = self._meetings(
                    members_df, unmatched_df, slice_start, slice_stop
                )
                edges_df = edges_df.union(materialize(self._linked(tiles_df)))
            if max_slices <= slice_stop:
                return edges_df
            labelled_df = with_component(nodes_df, edges_df)
            slice_start = slice_stop
            slice_stop = slice_stop * PIVOT_GROWTH_FACTOR

    def _meetings(
        self,
        members_df: DataFrame,
        unmatched_df: DataFrame,
        slice_start: int,
        slice_stop: int,
    ) -> DataFrame:
        """Build tiles pairing unmatched members with cluster slices [slice_start, slice_stop)."""
        tile_rows_df = unmatched_df.groupBy("cluster").agg(
            self._slices(F.sum("weight")).alias("rows")
        )
        members_df = join_lookup(
            members_df, materialize(tile_rows_df), "cluster", spread_by="member"
        )
        unmatched_members_df = members_df.join(
            unmatched_df.selectExpr("node AS member"), "member", "left_semi"
        )
        tile_columns = F.explode(
            F.sequence(F.lit(slice_start), F.least("slices", F.lit(slice_stop)) - 1)
        )
        in_range_df = members_df.filter(
            _own("slices").between(slice_start, slice_stop - 1)
        )
        column_side_df = _assign_tiles(
            in_range_df, "column", F.explode(_all_slice_ids("rows")), _own("slices")
        )
        return _assign_tiles(
            unmatched_members_df, "row", _own("rows"), tile_columns
        ).union(column_side_df)

    def _slices(self, weight: Column) -> Column:
        return F.ceil(weight / self.slice_size)

    def _linked(self, tiles_df: DataFrame) -> DataFrame:
        """Return a spanning forest of the matches between each tile's row and column sides."""
        width, percent = self.shingle_words, self.percent

        def verify_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_group(bounded_batches(batches), "tile"):
                yield _link_tiles(batch, width, percent)

        # Sort deterministically so that a retried task returns the same forest.
        sorted_tiles_df = tiles_df.repartition("tile").sortWithinPartitions(
            "tile", "member", "side"
        )
        return sorted_tiles_df.mapInArrow(verify_partition, "a BIGINT, b BIGINT")


def _own(num_slices_col: str) -> Column:
    return F.pmod(F.xxhash64("member"), F.col(num_slices_col))


def _all_slice_ids(num_slices_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(num_slices_col) - 1)


def _assign_tiles(
    members_df: DataFrame, side: str, row: Column, column: Column
) -> DataFrame:
    assigned_df = members_df.select(
        "cluster", "member", "text", row.alias("row"), column.alias("column")
    )
    tile_id = F.xxhash64("cluster", "row", "column").alias("tile")
    return assigned_df.select(tile_id, F.lit(side).alias("side"), "member", "text")


def _build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    chunks = [
        ShingleSets.of(texts[rows].to_pylist(), width) for rows in bounded_slices(texts)
    ]
    return ShingleSets(*map(np.concatenate, zip(*chunks)))


def _find_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and each one's sole owner or `_MULTIPLE_OWNERS`."""
    order = np.argsort(shingles)
    bounds = run_bounds(shingles[order])
    first_indices = order[bounds[:-1]]
    return shingles[first_indices], np.where(
        np.diff(bounds) == 1, owners[first_indices], _MULTIPLE_OWNERS
    )


def _partition_shingles(members: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Hash-partition the distinct shingles of a single-cluster batch into `slices` partitions."""
    shingle_sets = _build_shingle_sets(members["text"], width)
    owners = np.repeat(members["member"].to_numpy(), shingle_sets.sizes)
    shingles, owners = _find_shingle_owners(shingle_sets.hashes.view(np.int64), owners)
    partition_ids = shingles % members["slices"][0].as_py()
    order = np.argsort(partition_ids)
    bounds = run_bounds(partition_ids[order])
    return pa.record_batch(
        {
            "cluster": pa.repeat(members["cluster"][0], len(bounds) - 1),
            "part": partition_ids[order[bounds[:-1]]],
            "shingles": list_array(bounds, shingles[order]),
            "holders": list_array(bounds, owners[order]),
        }
    )


def _link_tiles(batch: pa.RecordBatch, width: int, percent: int) -> pa.RecordBatch:
    members = batch["member"].to_numpy()
    sides = batch["side"].to_numpy(zero_copy_only=False)
    hashes, sizes = _build_shingle_sets(batch["text"], width)
    offsets = lengths_to_offsets(sizes)
    bounds = run_bounds(batch["tile"].to_numpy())
    roots = np.empty_like(members)
    for start, stop in zip(bounds[:-1], bounds[1:]):
        shingle_sets = ShingleSets(
            hashes[offsets[start] : offsets[stop]], sizes[start:stop]
        )
        rows, columns = (
            np.flatnonzero(sides[start:stop] != other_side)
            for other_side in ("column", "row")
        )
        i, j = np.nonzero(shingle_sets.similar(rows, columns, percent))
        roots[start:stop] = members[
            start + find_component_roots(stop - start, rows[i], columns[j])
        ]
    return pa.record_batch(
        {"a": members[members != roots], "b": roots[members != roots]}
    )
