"""Segment drones by behaviour using k-means clustering.

Centroids are initialized from the best equal-frequency binning on a single feature, and each
iteration lowers the cost. The result is therefore deterministic and never worse than that binning,
which MLlib's random initialization cannot guarantee. Each iteration is one aggregation over drones.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.messages import (
    COLD,
    HOT,
    is_failure,
    is_violation,
    temperature_band,
)
from fleetlens.operators.sequences import SequenceSpec, with_running_aggregates
from fleetlens.sources.scratch import materialize

FEATURES = ("failure_share", "violation_share", "cold_share", "hot_share")
# Convergence tolerance: stop when at most this fraction of drones would change cluster.
RESTLESS_SHARE = 0.01

_SCALED_FEATURES = tuple(f"scaled_{name}" for name in FEATURES)


def segment_drones(
    messages: DataFrame, num_segments: int = 4, min_messages: int = 20
) -> DataFrame:
    """Return each drone's features and `segment`, numbered from 1 by minimum `drone_id`."""
    drones = materialize(_build_drone_features(messages, min_messages))
    stddevs = [
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in FEATURES
    ]
    fleet_size, *stddevs = drones.agg(F.count("*"), *stddevs).first()
    points = drones.withColumns(
        {
            scaled_name: F.col(name) / stddev if stddev else F.lit(0.0)
            for scaled_name, name, stddev in zip(_SCALED_FEATURES, FEATURES, stddevs)
        }
    )

    centroids = np.array(
        points.select(*_SCALED_FEATURES).distinct().head(num_segments + 1)
    )
    if len(centroids) == 0:
        return drones.withColumn("segment", F.lit(None).cast("int"))
    if len(centroids) > num_segments:
        centroids = _settle(points, _init_centroids(points, fleet_size, num_segments))

    clustered = points.withColumn("group", _nearest_centroid(centroids)["group"])
    min_drone_ids = dict(clustered.groupBy("group").agg(F.min("drone_id")).collect())
    segment = F.array_position(
        F.lit(sorted(min_drone_ids, key=min_drone_ids.get)), F.col("group")
    )
    return clustered.select(*drones.columns, segment.cast("int").alias("segment"))


def _build_drone_features(messages: DataFrame, min_messages: int) -> DataFrame:
    band, total = temperature_band(), F.count("*")
    conditions = (is_failure(), is_violation(), band == COLD, band == HOT)
    shares = [
        (F.count_if(cond) / total).alias(name)
        for name, cond in zip(FEATURES, conditions)
    ]
    drones = messages.groupBy("drone_id").agg(total.alias("messages"), *shares)
    return drones.filter(F.col("messages") >= min_messages).drop("messages")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the nearest centroid's squared `distance` and cluster index (`group`)."""

    def distance_sql(cluster: int, centroid: list[float]) -> str:
        squares = (
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(_SCALED_FEATURES, centroid)
        )
        return f"named_struct('distance', {' + '.join(squares)}, 'group', {cluster})"

    candidates = (
        distance_sql(i, centroid) for i, centroid in enumerate(centroids.tolist())
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _init_centroids(points: DataFrame, fleet_size: int, num_bins: int) -> np.ndarray:
    """Return the bin means of the lowest-cost equal-frequency binning on a single feature.

    Bins follow ascending feature order, with any remainder assigned to the first bins.
    """
    exploded_features = F.posexplode(F.array(*FEATURES)).alias("feature", "value")
    by_feature = points.select("drone_id", *_SCALED_FEATURES, exploded_features)
    partitioned = by_feature.repartitionByRange("feature", "value", "drone_id")
    partitioned = materialize(partitioned.withColumn("range", F.spark_partition_id()))
    rank_spec = SequenceSpec(["feature"], ["value", "drone_id"], F.col("range"))
    ranked = with_running_aggregates(partitioned, rank_spec, sums={"rank": F.lit(1)})

    bin_size, remainder = divmod(fleet_size, num_bins)
    bin_starts = [
        bin_id * bin_size + min(bin_id, remainder) for bin_id in range(1, num_bins)
    ]
    bin_id = sum(
        ((F.col("rank") >= start).cast("int") for start in bin_starts), F.lit(0)
    )
    cost = F.count("*") * sum(F.var_pop(name) for name in _SCALED_FEATURES)
    summaries = ranked.groupBy("feature", bin_id).agg(
        cost, *(F.avg(name) for name in _SCALED_FEATURES)
    )
    bin_stats = np.array(sorted(summaries.collect())).reshape(
        len(FEATURES), num_bins, -1
    )
    return bin_stats[bin_stats[:, :, 2].sum(axis=1).argmin(), :, 3:]


def _settle(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm until an update would reassign at most `RESTLESS_SHARE` of the points.

    Every iteration that reassigns a point lowers the cost, so assignments never repeat and the loop
    terminates.
    """
    num_clusters, previous = len(centroids), None
    while True:
        reassigned = (
            F.lit(True)
            if previous is None
            else _nearest_centroid(previous)["group"] != F.col("group")
        )
        cluster_stats = sorted(
            points.withColumn("group", _nearest_centroid(centroids)["group"])
            .groupBy("group")
            .agg(
                F.count("*"),
                F.count_if(reassigned),
                *(F.avg(name) for name in _SCALED_FEATURES),
            )
            .collect()
        )
        _, sizes, reassignments, *means = np.array(cluster_stats).T
        if reassignments.sum() <= RESTLESS_SHARE * sizes.sum():
            break
        previous = centroids
        centroids = np.transpose(means)
        while len(centroids) < num_clusters:
            farthest = points.orderBy(
                _nearest_centroid(centroids)["distance"].desc(), "drone_id"
            )
            previous = None
            centroids = np.vstack(
                [centroids, farthest.select(*_SCALED_FEATURES).first()]
            )
    return centroids if previous is None else previous
