"""Approximate aggregations using sketches of bounded size."""

import datetime
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.clock import (
    arrival_day,
    arrival_lag_seconds,
    has_valid_time,
    message_day,
)
from fleetlens.functions.geo import block, has_valid_position
from fleetlens.functions.messages import hemisphere
from fleetlens.operators.decoding import decode_valid_messages
from fleetlens.operators.history import get_records_with_address

ACTIVITY_SCHEMA = "day DATE, drones BINARY, cells BINARY"
HEAVY_ADDRESSES_SCHEMA = "address STRING, estimate BIGINT, total BIGINT"

# 2^14 registers: at most 16 KB, with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# KLL sketches of this size use at most 400 KB, with a rank error of about 0.02%.
QUANTILE_SKETCH_SIZE = 16_384
# Number of intermediate buckets that per-task sketches are merged into before the final merge.
MERGE_FAN_IN = 512
# Bounds the count error to 0.03% of the total record count.
MAX_TRACKED_ADDRESSES = 10_000


def build_daily_activity_sketches(messages: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches of active drones and visited blocks."""
    cell_hash = F.when(has_valid_position(), F.xxhash64(*block().values()))
    return (
        messages.filter(has_valid_time())
        .groupBy(message_day().alias("day"))
        .agg(
            F.hll_sketch_agg(F.xxhash64("drone_id"), DISTINCT_SKETCH_BITS).alias(
                "drones"
            ),
            F.hll_sketch_agg(cell_hash, DISTINCT_SKETCH_BITS).alias("cells"),
        )
    )


def estimate_active_fleet(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct drones and blocks per day and trailing week from the daily sketches."""
    day = F.col("day")
    sketch_cols = ("drones", "cells")
    is_last_day = F.col("week_end") == day
    return (
        daily_sketches.withColumn(
            "week_end", F.explode(F.sequence(day, F.date_add(day, 6)))
        )
        .groupBy("week_end")
        .agg(
            *(
                F.max(F.when(is_last_day, F.hll_sketch_estimate(name))).alias(name)
                for name in sketch_cols
            ),
            *(_estimate_distinct(name).alias(f"{name}_7d") for name in sketch_cols),
        )
        .filter(F.isnotnull("drones"))
        .withColumnRenamed("week_end", "day")
    )


def estimate_active_between(
    daily_sketches: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Estimate distinct drones and blocks in an inclusive date range from the daily sketches."""
    in_range = daily_sketches.filter(F.col("day").between(start_date, end_date))
    return in_range.agg(
        _estimate_distinct("drones").alias("drones"),
        _estimate_distinct("cells").alias("cells"),
    )


def _estimate_distinct(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def estimate_sensor_quantiles(
    messages: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate battery and temperature percentiles per hemisphere."""
    sensor_cols = ["battery", "temperature"]
    return (
        _estimate_percentiles(
            messages.select(hemisphere().alias("hemisphere"), *sensor_cols), percentiles
        )
        .unpivot(["hemisphere", "messages"], sensor_cols, "sensor", "percentiles")
        .select("*", F.explode("percentiles").alias("p", "estimate"))
        .select("hemisphere", "sensor", "p", "messages", "estimate")
    )


def estimate_arrival_lag_quantiles(
    topic: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of arrival lag, in seconds, per arrival day."""
    valid_messages = decode_valid_messages(topic).filter(has_valid_time())
    return (
        _estimate_percentiles(
            valid_messages.select(
                arrival_day().alias("day"), arrival_lag_seconds().alias("lag")
            ),
            percentiles,
        )
        .select("*", F.explode("lag").alias("p", "lag_s"))
        .select("day", "p", "messages", "lag_s")
    )


def _estimate_percentiles(df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Group by the first column and estimate percentiles of the remaining columns.

    Returns the row count as `messages` and a percentile-to-estimate map for each value column.
    The input is not repartitioned. Per-partition sketches are merged with a two-level tree
    aggregation so that no single task receives all of them.
    """
    group_col, *value_cols = df.columns
    ranks = F.lit([percentile / 100 for percentile in percentiles])

    def build_sketch(name: str) -> Column:
        return F.kll_sketch_agg_double(name, QUANTILE_SKETCH_SIZE).alias(name)

    def build_percentile_map(name: str) -> Column:
        merged = F.kll_merge_agg_double(name, QUANTILE_SKETCH_SIZE)
        quantiles = F.kll_sketch_get_quantile_double(merged, ranks)
        return F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias(name)

    return (
        df.withColumn("branch", F.spark_partition_id() % MERGE_FAN_IN)
        .groupBy(group_col, "branch")
        .agg(F.count("*").alias("messages"), *map(build_sketch, value_cols))
        .groupBy(group_col)
        .agg(
            F.sum("messages").alias("messages"), *map(build_percentile_map, value_cols)
        )
    )


def build_address_summary(history: DataFrame, min_share: float) -> DataFrame:
    """Aggregate records with an address into one row: their `total` and top addresses (`leaders`).

    The top addresses come from a frequent-items sketch. In a streaming query, no per-address
    state is kept outside the sketch.
    """
    k = F.lit(math.ceil(2 / min_share))
    top_addresses = F.call_function(
        "approx_top_k", F.col("address"), k, F.lit(MAX_TRACKED_ADDRESSES)
    )
    return get_records_with_address(history).agg(
        F.count("*").alias("total"), top_addresses.alias("leaders")
    )


def find_frequent_addresses(summary: DataFrame, min_share: float) -> DataFrame:
    """Return addresses from `build_address_summary` with an estimated share >= `min_share`."""
    top_addresses = summary.select(
        F.inline("leaders").alias("address", "estimate"), "total"
    )
    return top_addresses.filter(F.col("estimate") >= F.col("total") * min_share)
