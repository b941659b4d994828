"""Nearest-neighbour search for the closest other operational drone at the time of each alert.

Alerts are joined to positions on a spatiotemporal grid. In a dense cell, comparing each alert with
every position in range would be quadratic, so dense cells are searched separately: first on a grid
fine enough to split them, then on coarser grids for only the alerts that are still unmatched.
The nearest drone within a small radius is also the nearest overall, so the result is exact. In
dense cells an alert is joined once per other drone rather than once per position, so a cell
filled by a single drone id does not cause a join explosion.
"""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.clock import has_valid_time
from fleetlens.functions.geo import (
    AXES,
    GPS_FIX_COLUMNS,
    cartesian,
    distance_m,
    gps_fix,
    has_valid_position,
)
from fleetlens.functions.messages import is_alert
from fleetlens.operators.joins import join_skewed
from fleetlens.operators.sequences import SequenceSpec, with_running_aggregates
from fleetlens.operators.tracks import readings, with_next_reading
from fleetlens.sources.scratch import materialize

CROWD = 256
ZOOM = 8
SMALLEST_RADIUS_M = 0.05
# Each cell id is eight bytes.
MAX_BROADCAST_CELLS = 2_000_000

# The columns that fully determine a search query. Duplicate alerts share one query.
_CALL = ["drone_id", *GPS_FIX_COLUMNS]


@dataclass(frozen=True)
class _SpatialGrid:
    """Grid index for finding positions up to `radius` metres away and `max_age` seconds old.

    Cells are identified by a hash. A collision only adds a few candidate pairs to check.
    """

    radius: float
    max_age: int

    def place(self, df: DataFrame) -> DataFrame:
        """Add `cell`, the id of the grid cell containing each row."""
        cell = F.xxhash64(*self._indexes().values())
        return df.withColumns(cartesian()).withColumn("cell", cell).drop(*AXES)

    def probe(self, queries: DataFrame) -> DataFrame:
        """Explode each query into one row per `cell` in its search range.

        This yields about sixteen rows per query, but Spark still estimates the output to be smaller
        than the input. Callers must force a sort-merge join, or Spark would broadcast it.
        """
        padded_radius = self.radius + 1e-6
        lower = self._indexes(-padded_radius, -self.max_age)
        upper = self._indexes(padded_radius)
        probes = queries.withColumns(cartesian())
        for name in lower:
            probes = probes.withColumn(
                name, F.explode(F.sequence(lower[name], upper[name]))
            )
        return probes.select(*_CALL, F.xxhash64(*lower).alias("cell"))

    def crowds(self, df: DataFrame, crowd: int, *distinct_cols: str) -> DataFrame:
        """Return the dense cells: those with more than `crowd` distinct values of `distinct_cols`.

        The count is approximate, which affects performance but not the search results.
        """
        size = F.approx_count_distinct(F.xxhash64(*distinct_cols), rsd=0.2).alias(
            "size"
        )
        return self.place(df).groupBy("cell").agg(size).filter(F.col("size") > crowd)

    def nearest(self, queries: DataFrame, positions: DataFrame) -> DataFrame:
        """Return the queries that have another drone in range, with the nearest as `helper`."""
        pairs = self.probe(queries).hint("merge").join(self._seen(positions), "cell")
        return self._best_in_reach(
            pairs.filter(F.col("seen.drone_id") != F.col("drone_id"))
        )

    def nearest_in_crowd(self, queries: DataFrame, positions: DataFrame) -> DataFrame:
        """Compute `nearest` with an as-of join to each other drone's latest position per cell."""
        time = F.col("seen.time").alias("time")
        observations = self._seen(positions).select(
            "*", F.col("seen.drone_id").alias("other"), time
        )
        cell_drones = observations.select("cell", "other").distinct()
        pairs = join_skewed(
            self.probe(queries), cell_drones, "cell", spread_by="time", merge=True
        )
        pairs = materialize(pairs.filter(F.col("other") != F.col("drone_id")))
        events = pairs.unionByName(observations, True).withColumn(
            "is_call", F.isnull("seen")
        )
        spec = SequenceSpec(["cell", "other"], ["time", "is_call"], F.floor("time"))
        matched = with_running_aggregates(
            events, spec, maxima={"latest": F.struct(time, "seen")}
        )
        return self._best_in_reach(
            matched.filter("is_call").withColumn("seen", F.col("latest.seen"))
        )

    def _seen(self, positions: DataFrame) -> DataFrame:
        position = F.struct(*_CALL, "msg_offset", "replaced_at")
        return self.place(positions).select("cell", position.alias("seen"))

    def _best_in_reach(self, pairs: DataFrame) -> DataFrame:
        position, time = F.col("seen"), F.col("time")
        is_current = (time - position["time"]).between(0, self.max_age) & (
            time < position["replaced_at"]
        )
        candidate = F.struct(
            distance_m(gps_fix(), position).alias("distance_m"),
            position["drone_id"].alias("helper_id"),
            position["msg_offset"].alias("helper_offset"),
        )
        candidates = pairs.filter(is_current).withColumn("helper", candidate)
        return _select_nearest_candidates(
            candidates.filter(F.col("helper.distance_m") <= self.radius)
        )

    def _indexes(self, metres: float = 0, seconds: float = 0) -> dict[str, Column]:
        """Return a row's cell indexes after offsetting it by `metres` per axis and by `seconds`."""
        cell_size = 2 * self.radius
        spatial_indexes = {
            f"cell_{axis}": F.floor((F.col(axis) + metres) / cell_size) for axis in AXES
        }
        return spatial_indexes | {
            "cell_time": F.floor((F.col("time") + seconds) / self.max_age)
        }


def find_nearest_drone_to_alert(
    messages: DataFrame, radius_m: float = 2000, max_age: int = 120, crowd: int = CROWD
) -> DataFrame:
    """Return each alert with the nearest eligible helper drone, or nulls if there is none.

    A drone is eligible if its latest position as of the alert is at most `max_age` seconds old,
    is within `radius_m` metres and has a positive battery level. Ties go to the smallest drone id.
    """
    valid_messages = messages.filter(has_valid_time() & has_valid_position())
    grid = _SpatialGrid(radius_m, max_age)
    alerts = materialize(
        valid_messages.filter(is_alert()).select("msg_offset", *_CALL).distinct()
    )
    queries = alerts.select(*_CALL).distinct()
    positions = _build_position_intervals(valid_messages, max_age)

    dense_cells = materialize(grid.crowds(valid_messages, crowd, "drone_id", "time"))
    if dense_count := dense_cells.count():
        dense_cells = (
            F.broadcast(dense_cells)
            if dense_count <= MAX_BROADCAST_CELLS
            else dense_cells
        )
        positions = materialize(grid.place(positions).join(dense_cells, "cell", "left"))
        dense_queries = (
            grid.probe(queries)
            .join(dense_cells, "cell", "left_semi")
            .drop("cell")
            .distinct()
        )
        dense_matches = _search_expanding_radius(
            dense_queries, positions.filter("size IS NOT NULL"), grid, crowd
        )
        sparse_matches = grid.nearest(queries, positions.filter("size IS NULL"))
        matches = _select_nearest_candidates(dense_matches.union(sparse_matches))
    else:
        matches = grid.nearest(queries, positions)

    join_key = F.struct(*_CALL).alias("call")
    keyed_alerts = alerts.select("msg_offset", join_key)
    lookup = matches.select(join_key, "helper")
    return join_skewed(
        keyed_alerts, lookup, "call", spread_by="msg_offset", how="left"
    ).select(
        "msg_offset",
        "call.drone_id",
        "helper.helper_id",
        "helper.helper_offset",
        "helper.distance_m",
    )


def _build_position_intervals(messages: DataFrame, max_age: int) -> DataFrame:
    """Return operational drones' positions, each valid until the next reading (`replaced_at`)."""
    positions = readings(
        messages, "msg_offset", "battery", "drone_latitude", "drone_longitude"
    )
    replaced_at = F.coalesce("next.time", F.lit(float("inf"))).alias("replaced_at")
    return (
        with_next_reading(positions, max_age)
        .filter("battery > 0")
        .select(*_CALL, "msg_offset", replaced_at)
    )


def _search_expanding_radius(
    queries: DataFrame, positions: DataFrame, base_grid: _SpatialGrid, crowd: int
) -> DataFrame:
    """Compute the same result as `base_grid.nearest` by searching progressively larger radii."""
    positions = materialize(_prune_colocated_positions(positions))
    grids = [replace(base_grid, radius=base_grid.radius / ZOOM)]
    while grids[0].radius / ZOOM >= SMALLEST_RADIUS_M:
        if grids[0].crowds(positions, crowd, "drone_id").isEmpty():
            break
        grids.insert(0, replace(base_grid, radius=grids[0].radius / ZOOM))

    matches = []
    for grid in grids:
        joined = materialize(
            queries.join(grid.nearest_in_crowd(queries, positions), _CALL, "left")
        )
        matches.append(joined.filter(F.isnotnull("helper")))
        queries = joined.filter(F.isnull("helper")).drop("helper")
    return reduce(
        DataFrame.union, matches, base_grid.nearest_in_crowd(queries, positions)
    )


def _prune_colocated_positions(positions: DataFrame) -> DataFrame:
    """Keep the two smallest drone ids per GPS fix and validity interval.

    No grid can separate colocated drones, but only these two can win the tie-break. The second
    is needed because the first may be the drone that raised the alert.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*GPS_FIX_COLUMNS, "replaced_at").orderBy("drone_id")
    )
    return (
        positions.withColumn("turn", row_number).filter(F.col("turn") <= 2).drop("turn")
    )


def _select_nearest_candidates(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy(*_CALL).agg(F.min("helper").alias("helper"))
