"""Per-drone time series: deduplicated readings, position jumps and status history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.clock import HOUR, has_valid_time
from fleetlens.functions.geo import distance_m, gps_fix, has_valid_position
from fleetlens.functions.messages import drone_key
from fleetlens.operators.sequences import (
    SLICE_COLUMN,
    SequenceSpec,
    with_running_aggregates,
    preceding_frame,
    find_runs,
    filter_with_previous,
)
from fleetlens.sources.scratch import materialize

# Upper bound on plausible drone speed, in metres per second.
MAX_SPEED = 50.0


def drone_time_sequence(slice_seconds: int = HOUR) -> SequenceSpec:
    """Return a sequence spec that orders each drone's readings by time.

    Even for a hot key, the time range bounds the number of slices and the clock resolution bounds
    the rows per slice.
    """
    return SequenceSpec(["drone_key"], ["time"], F.floor(F.col("time") / slice_seconds))


def readings(messages: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by `drone_id` and valid `time`, taking `columns` from the lowest offset.

    This is a separate aggregation rather than part of the downstream windows, so that duplicates
    are combined map-side before the shuffle.
    """
    first_values = [F.min_by(name, "msg_offset").alias(name) for name in columns]
    deduplicated = (
        messages.filter(has_valid_time()).groupBy("drone_id", "time").agg(*first_values)
    )
    return deduplicated.withColumn("drone_key", drone_key())


def with_next_reading(
    df: DataFrame, lookahead_seconds: int, *columns: str, matching: Column | None = None
) -> DataFrame:
    """Add a `next` struct with the `time` and `columns` of the drone's next `matching` reading.

    `next` is null if there is no such reading within `lookahead_seconds`. Each hourly slice can
    therefore be processed independently once the start of the next hour is replicated into it.
    """
    time = F.col("time")
    reading = F.struct(time, *columns)
    candidate = reading if matching is None else F.when(matching, reading)
    event_hour = F.floor(time / HOUR)
    desc_window = Window.partitionBy("drone_key", SLICE_COLUMN).orderBy(time.desc())
    return (
        df.withColumn(
            SLICE_COLUMN,
            F.explode(
                F.sequence(F.floor((time - lookahead_seconds) / HOUR), event_hour)
            ),
        )
        .repartition("drone_key", SLICE_COLUMN)
        .withColumn(
            "next",
            F.last(candidate, ignorenulls=True).over(preceding_frame(desc_window)),
        )
        .filter(F.col(SLICE_COLUMN) == event_hour)
        .withColumn(
            "next",
            F.when(F.col("next.time") - time <= lookahead_seconds, F.col("next")),
        )
        .drop("drone_key", SLICE_COLUMN)
    )


def position_jumps(messages: DataFrame, max_speed: float = MAX_SPEED) -> DataFrame:
    """Find consecutive positions of a drone whose implied speed exceeds `max_speed` (m/s)."""
    positions = readings(messages, "msg_offset", "drone_latitude", "drone_longitude")
    distance = distance_m(F.col("previous"), gps_fix())
    speed = distance / (F.col("time") - F.col("previous.time"))
    return filter_with_previous(
        positions.filter(has_valid_position()), drone_time_sequence(), speed > max_speed
    ).select(
        "msg_offset",
        F.col("previous.msg_offset").alias("previous_offset"),
        "drone_id",
        distance.alias("distance_m"),
        speed.alias("speed"),
    )


def status_history(messages: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 history of each drone's `stat_message`, numbered by `version`."""
    periods = find_runs(
        readings(messages, "stat_message"), drone_time_sequence(), "stat_message"
    )
    periods = periods.withColumn("valid_to", F.col("after.time")).drop(
        "last", "before", "after"
    )
    return with_running_aggregates(
        materialize(periods), drone_time_sequence(), sums={"earlier": F.lit(1)}
    ).select(
        "drone_id",
        (F.col("earlier") + 1).alias("version"),
        "stat_message",
        F.col("time").alias("valid_from"),
        "valid_to",
        F.col("length").alias("readings"),
    )
