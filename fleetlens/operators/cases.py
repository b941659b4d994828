"""Cluster sightings into cases by violation code and proximity in space and time.

Pairwise comparison is quadratic at hotspots. Sightings are instead bucketed into space-time
boxes small enough that all sightings in a box are linked, and the boxes become the graph nodes.
Each box has a bounded number of neighbours, and one linked pair is enough to connect two boxes.

Boxes are compared using a few representative sightings (the `witnesses` column). If those show
no link, but the boxes hold more sightings and are close enough to have one, both are subdivided
and the comparison repeats on their sub-boxes until the pair is resolved. The result is exact.
"""

import math
from dataclasses import dataclass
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
    aggregate_fix,
)
from fleetlens.functions.messages import is_violation
from fleetlens.operators.components import with_component
from fleetlens.operators.joins import join_skewed
from fleetlens.sources.scratch import materialize

MAX_REPRESENTATIVES = 32
SPLITS_PER_AXIS = 4
# Tile width for the spatial join between boxes, as a multiple of the linking distance.
TILE_WIDTH = 8

# Distance tolerance. A box smaller than this is treated as a single point.
PRECISION_M = 1e-7


@dataclass(frozen=True)
class LinkageCriteria:
    """Thresholds for linking sightings with the same code, and the box grid derived from them."""

    metres: float = 30
    seconds: float = 1800
    witnesses: int = MAX_REPRESENTATIVES

    @property
    def edge(self) -> float:
        """The width of an unsplit box, whose diagonal is just under the linking distance."""
        return self.metres / math.sqrt(3) * 0.9999

    def box(self, depth: int) -> Column:
        """Return a sighting's box key after `depth` splits."""
        subdivisions = SPLITS_PER_AXIS**depth
        indices = [
            F.floor(F.col(axis) / self.edge * subdivisions).alias(axis) for axis in AXES
        ]
        slot = F.floor(F.col("time") / self.seconds)
        # Hash the code (one-to-one): a double in the key would make Spark reshuffle on every use.
        return F.struct(
            F.xxhash64("violation_code").alias("code"), slot.alias("slot"), *indices
        )

    def links(self, left: Column, right: Column) -> Column:
        """Check whether two GPS fixes are within the time and distance thresholds."""
        within_time_limit = F.abs(left["time"] - right["time"]) <= self.seconds
        return within_time_limit & (distance_m(left, right) <= self.metres)


def violation_cases(
    messages: DataFrame, linkage: LinkageCriteria = LinkageCriteria()
) -> DataFrame:
    """Label each sighting with its case's ID (minimum offset), sighting count and drone count."""
    sightings = materialize(
        messages.filter(is_violation() & has_valid_time() & has_valid_position())
        .select("msg_offset", "drone_id", "violation_code", *GPS_FIX_COLUMNS)
        .distinct()
        .withColumns(cartesian())
        .withColumn("box", linkage.box(0))
    )
    boxes = materialize(_summarize_boxes(sightings, linkage))
    nodes = boxes.select("box", F.col("first_offset").alias("node"))
    components = with_component(
        nodes, _build_box_edges(sightings, boxes, linkage)
    ).drop("node")

    members = sightings.select("msg_offset", "drone_id", "box")
    members = materialize(
        join_skewed(members, components, "box", "msg_offset").drop("box")
    )
    cases = members.groupBy("component").agg(
        F.min("msg_offset").alias("case_id"),
        F.count("*").alias("sightings"),
        F.count_distinct("drone_id").alias("drones"),
    )
    return join_skewed(members, cases, "component", "msg_offset").drop(
        "component", "drone_id"
    )


def _summarize_boxes(sightings: DataFrame, linkage: LinkageCriteria) -> DataFrame:
    """Compute each box's bounds and representatives, and whether they cover all its sightings."""
    row_number = F.row_number().over(
        Window.partitionBy("box").orderBy("time", "msg_offset")
    )
    earliest = (
        sightings.withColumn("turn", row_number)
        .filter(F.col("turn") <= linkage.witnesses)
        .groupBy("box")
        .agg(F.collect_list(gps_fix()).alias("earliest"))
    )
    extents = sightings.groupBy("box").agg(
        F.count("*").alias("size"),
        F.min("msg_offset").alias("first_offset"),
        aggregate_fix(F.max_by, gps_fix()).alias("latest"),
        F.struct(*(F.min(name).alias(name) for name in (*AXES, "time"))).alias("low"),
        F.struct(*(F.max(name).alias(name) for name in (*AXES, "time"))).alias("high"),
    )
    # If all sightings share one position, a link to any of them implies one to the first or last.
    width = F.greatest(*(F.col("high")[axis] - F.col("low")[axis] for axis in AXES))
    within_limit = F.col("size") <= linkage.witnesses
    fixes = F.col("earliest")
    representatives = F.when(within_limit, fixes).otherwise(
        F.array_append(fixes, F.col("latest"))
    )
    return extents.join(earliest, "box").select(
        "box",
        "first_offset",
        "low",
        "high",
        representatives.alias("witnesses"),
        (within_limit | (width < PRECISION_M)).alias("complete"),
    )


def _build_box_edges(
    sightings: DataFrame, boxes: DataFrame, linkage: LinkageCriteria
) -> DataFrame:
    """Build edges (`a`, `b`) between boxes with a linked pair, using first offsets as node IDs."""
    pairs = _evaluate_box_pairs(_find_candidate_pairs(boxes, linkage), linkage)
    edge_dfs, depth = [], 0
    while True:
        linked = pairs.filter("linked").select("a", "b")
        edge_dfs.append(linked)
        unresolved = pairs.filter("NOT linked").join(linked, ["a", "b"], "left_anti")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        depth += 1
        sightings = _split_boxes(sightings, unresolved, linkage.box(depth))
        sub_boxes = _summarize_boxes(sightings, linkage)
        pairs = _evaluate_box_pairs(
            _expand_to_sub_box_pairs(unresolved, sub_boxes), linkage
        )


def _find_candidate_pairs(boxes: DataFrame, linkage: LinkageCriteria) -> DataFrame:
    """Return each pair of boxes that could be linked once, with the earlier box as `one`."""
    radius = linkage.metres + PRECISION_M

    def to_tile(metres: Column) -> Column:
        return F.floor(metres / (TILE_WIDTH * linkage.metres))

    # Index each box by its minimum corner, which is at most one box width below its sightings.
    low = F.col("low")
    high = F.col("high")
    slot = F.col("box.slot")
    tiles = [to_tile(low[axis]).alias(axis) for axis in AXES]
    indexed = boxes.select(F.struct("*").alias("other"), "box.code", slot, *tiles)
    probes = boxes.select(F.struct("*").alias("one"), "box.code", slot, low, high)
    probes = probes.withColumn("slot", F.explode(F.array("slot", F.col("slot") + 1)))
    for axis in AXES:
        tile_range = F.sequence(
            to_tile(low[axis] - radius - linkage.edge), to_tile(high[axis] + radius)
        )
        probes = probes.withColumn(axis, F.explode(tile_range))
    return (
        probes.join(indexed, ["code", "slot", *AXES])
        .filter(F.col("one.box") < F.col("other.box"))
        .selectExpr("one.first_offset AS a", "other.first_offset AS b", "one", "other")
    )


def _evaluate_box_pairs(pairs: DataFrame, linkage: LinkageCriteria) -> DataFrame:
    """Keep the pairs that are `linked` by their representatives or are still unresolved."""
    left, right = F.col("one"), F.col("other")

    def gap(dimension: str) -> Column:
        gap_below = left["low"][dimension] - right["high"][dimension]
        gap_above = right["low"][dimension] - left["high"][dimension]
        return F.greatest(gap_below, gap_above, F.lit(0.0))

    min_distance = F.sqrt(sum(gap(axis) * gap(axis) for axis in AXES))
    is_linked = F.exists(
        left["witnesses"],
        lambda fix_a: F.exists(
            right["witnesses"], lambda fix_b: linkage.links(fix_a, fix_b)
        ),
    )
    return materialize(
        pairs.filter(
            (min_distance <= linkage.metres + PRECISION_M)
            & (gap("time") <= linkage.seconds)
        )
        .withColumn("linked", F.explode(F.array(is_linked)))
        .filter(F.col("linked") | ~(left["complete"] & right["complete"]))
        .select(
            "a",
            "b",
            "linked",
            left["box"].alias("one_box"),
            right["box"].alias("other_box"),
        )
    )


def _split_boxes(
    sightings: DataFrame, unresolved: DataFrame, sub_box_key: Column
) -> DataFrame:
    """Select the sightings in `unresolved` box pairs and reassign each to its sub-box."""
    box_keys = unresolved.select(
        F.explode(F.array("one_box", "other_box")).alias("box")
    ).distinct()
    matched = join_skewed(sightings, box_keys, "box", spread_by="msg_offset")
    return materialize(matched.withColumn("box", sub_box_key))


def _expand_to_sub_box_pairs(unresolved: DataFrame, sub_boxes: DataFrame) -> DataFrame:
    """Expand each unresolved box pair into sub-box pairs. A box has at most 64 sub-boxes."""
    indices = [
        F.floor(F.col("box")[axis] / SPLITS_PER_AXIS).alias(axis) for axis in AXES
    ]
    parent_key = F.struct("box.code", "box.slot", *indices)
    for side in ("one", "other"):
        side_boxes = sub_boxes.select(
            parent_key.alias(f"{side}_box"), F.struct("*").alias(side)
        )
        unresolved = unresolved.join(side_boxes, f"{side}_box")
    return unresolved
