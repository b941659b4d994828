"""Sessionize drone readings into flights separated by an inactivity gap.

Time is bucketed into slices the length of that gap, so a flight can only start at a slice's first
reading. Slices are aggregated in parallel, and only the aggregates are sorted per drone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.clock import DAY, has_valid_time
from fleetlens.functions.geo import (
    block,
    distance_m,
    gps_fix,
    has_valid_position,
    aggregate_fix,
)
from fleetlens.functions.messages import (
    drone_key,
    is_failure,
    is_violation,
    temperature_band,
)
from fleetlens.functions.numbers import sum_columns
from fleetlens.operators.sequences import (
    SLICE_COLUMN,
    SequenceSpec,
    with_running_aggregates,
    preceding_frame,
    cumulative_frame,
)
from fleetlens.operators.tracks import drone_time_sequence, readings
from fleetlens.sources.scratch import materialize

# Session timeout: a longer gap between consecutive readings ends a flight.
FLIGHT_GAP_SECONDS = 900

_COUNT_COLUMNS = ("readings", "violations", "failures", "unplaced")
_MAX_COLUMNS = ("top_speed", "largest_drop", "largest_rise", "longest_pause")


def flight_sessions(messages: DataFrame, gap: int = FLIGHT_GAP_SECONDS) -> DataFrame:
    """Return one row per flight, with its battery usage, violations, failures and distance."""
    return build_flight_profiles(messages, gap).drop(
        "unplaced", "first_fix", "last_fix", *_MAX_COLUMNS
    )


def build_flight_profiles(
    messages: DataFrame, gap: int = FLIGHT_GAP_SECONDS
) -> DataFrame:
    """Return the `flight_sessions` columns plus first and last GPS fixes and per-step maxima."""
    rows = readings(
        messages, "battery", "violation_code", "drone_latitude", "drone_longitude"
    )
    conditions = (F.lit(True), is_violation(), is_failure(), ~has_valid_position())
    segment_cols = {
        **dict.fromkeys(("start_time", "end_time"), F.col("time")),
        **dict.fromkeys(("start_battery", "end_battery"), F.col("battery")),
        **dict.fromkeys(
            ("first_fix", "last_fix"), F.when(has_valid_position(), gps_fix())
        ),
        **{
            name: condition.cast("int")
            for name, condition in zip(_COUNT_COLUMNS, conditions)
        },
        **dict.fromkeys(("distance_m", *_MAX_COLUMNS), F.lit(None).cast("double")),
    }
    slices = _merge_segments(
        drone_time_sequence(gap).arrange(rows).withColumns(segment_cols), SLICE_COLUMN
    )
    return _merge_segments(_assign_flight_numbers(slices, gap), "flight").drop(
        "drone_key"
    )


def estimate_flight_endurance(
    messages: DataFrame, gap: int = FLIGHT_GAP_SECONDS
) -> DataFrame:
    """Estimate Kaplan-Meier battery survival past each `minute`, per take-off temperature band.

    Flights without a failure are right-censored at landing. Flights that started with an empty
    battery are excluded.
    """

    def aggregate_segments(segments: DataFrame, group_col: str) -> DataFrame:
        return segments.groupBy("drone_key", group_col).agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.min("failed_at").alias("failed_at"),
            F.min_by("temperature", "start_time").alias("temperature"),
        )

    time = F.col("time")
    start = F.col("start_time")
    failed_at = F.col("failed_at")
    rows = drone_time_sequence(gap).cut(readings(messages, "battery", "temperature"))
    segment_cols = {
        "start_time": time,
        "end_time": time,
        "failed_at": F.when(is_failure(), time),
    }
    flights = aggregate_segments(
        _assign_flight_numbers(
            aggregate_segments(rows.withColumns(segment_cols), SLICE_COLUMN), gap
        ),
        "flight",
    )
    minute = F.floor((F.coalesce(failed_at, "end_time") - start) / 60)
    outcomes = (
        flights.filter(~failed_at.eqNullSafe(start))
        .groupBy(temperature_band().alias("band"), minute.alias("minute"))
        .agg(
            F.count(failed_at).alias("failed"),
            F.count_if(failed_at.isNull()).alias("landed"),
        )
    )
    # The window partition size is bounded by the longest flight's duration in minutes.
    window = Window.partitionBy("band")
    at_risk = F.sum(F.col("failed") + F.col("landed")).over(
        window.orderBy(F.desc("minute"))
    )
    survival = F.product(1 - F.col("failed") / F.col("at_risk")).over(
        window.orderBy("minute")
    )
    risk_table = outcomes.select(
        "band", "minute", at_risk.alias("at_risk"), "failed", "landed"
    )
    return risk_table.withColumn("survival", survival)


def compute_patrol_gaps(
    messages: DataFrame, gap: int = FLIGHT_GAP_SECONDS
) -> DataFrame:
    """Compute visit counts, violation counts and gaps in drone coverage per street block.

    A pause of over `gap` seconds ends a visit. `idle_s` is measured to the fleet's latest message.
    """
    block_keys, time = list(block()), F.col("time")
    valid_messages = messages.filter(
        has_valid_time() & has_valid_position()
    ).withColumns(block())
    # A pause within a slice cannot end a visit, and the date range bounds the slices per block.
    slices = valid_messages.groupBy(*block_keys, F.floor(time / gap)).agg(
        F.min(time).alias("first"),
        F.max(time).alias("last"),
        F.count_distinct(F.when(is_violation(), F.col("msg_offset"))).alias(
            "violations"
        ),
    )
    pause = F.col("first") - F.lag("last").over(
        Window.partitionBy(*block_keys).orderBy("first")
    )
    blocks = materialize(
        slices.withColumn("gap", F.when(pause > gap, pause))
        .groupBy(*block_keys)
        .agg(
            (F.count("gap") + 1).alias("visits"),
            *sum_columns("violations"),
            F.median("gap").alias("median_gap_s"),
            F.max("gap").alias("longest_gap_s"),
            F.max("last").alias("last"),
        )
    )
    latest_time = blocks.agg(F.max("last")).scalar()
    return blocks.withColumn("idle_s", latest_time - F.col("last")).drop("last")


def _merge_segments(segments: DataFrame, group_col: str) -> DataFrame:
    """Merge segments by drone and `group_col`, including the steps between consecutive segments."""
    window = Window.partitionBy("drone_key", group_col).orderBy("start_time")
    previous_fix = F.col("earlier_fix")
    battery_drop = F.col("drop")
    step_distance = distance_m(previous_fix, F.col("first_fix"))
    speed = step_distance / (F.col("first_fix.time") - previous_fix["time"])
    step_cols = {
        "earlier_fix": F.last("last_fix", ignorenulls=True).over(
            preceding_frame(window)
        ),
        "drop": F.lag("end_battery").over(window) - F.col("start_battery"),
        "pause": F.col("start_time") - F.lag("end_time").over(window),
    }
    step_metrics = zip(
        _MAX_COLUMNS, (speed, battery_drop, -battery_drop, F.col("pause"))
    )
    return (
        segments.withColumns(step_cols)
        .groupBy("drone_key", group_col, "drone_id")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.min_by("start_battery", "start_time").alias("start_battery"),
            F.max_by("end_battery", "start_time").alias("end_battery"),
            *sum_columns(*_COUNT_COLUMNS),
            F.sum(F.zeroifnull("distance_m") + F.zeroifnull(step_distance)).alias(
                "distance_m"
            ),
            aggregate_fix(F.min_by, F.col("first_fix")).alias("first_fix"),
            aggregate_fix(F.max_by, F.col("last_fix")).alias("last_fix"),
            *(
                F.max(F.greatest(name, metric)).alias(name)
                for name, metric in step_metrics
            ),
        )
        .drop(group_col)
    )


def _assign_flight_numbers(slices: DataFrame, gap: int) -> DataFrame:
    window = Window.partitionBy("drone_key").orderBy("start_time")
    pause = F.col("start_time") - F.lag("end_time").over(window)
    flight_number = F.count_if(F.col("pause") > gap).over(cumulative_frame(window))
    return (
        slices.withColumn("pause", pause)
        .withColumn("flight", flight_number)
        .drop("pause")
    )


def compute_flight_intervals(
    messages: DataFrame, gap: int = FLIGHT_GAP_SECONDS
) -> DataFrame:
    """Return each flight's `start_time` and `end_time` without shuffling individual messages."""
    slices = (
        messages.filter(has_valid_time())
        .groupBy(drone_key().alias("drone_key"), F.floor(F.col("time") / gap))
        .agg(F.min("time").alias("start_time"), F.max("time").alias("end_time"))
    )
    return (
        _assign_flight_numbers(slices, gap)
        .groupBy("drone_key", "flight")
        .agg(
            F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time")
        )
        .select("start_time", "end_time")
    )


def compute_peak_concurrent_flights(
    messages: DataFrame, gap: int = FLIGHT_GAP_SECONDS
) -> DataFrame:
    """Compute daily peak concurrent flights using a sweep line over take-offs and landings."""
    start = F.col("start_time")
    end = F.col("end_time")
    day = F.col("day")

    def make_event(instant: Column, takeoffs: int, landings: int) -> Column:
        return F.struct(
            instant.alias("instant"),
            F.lit(takeoffs).alias("up"),
            F.lit(landings).alias("down"),
        )

    takeoff = make_event(F.greatest(start, day * DAY), 1, 0)
    landing = make_event(F.least(end, (day + 1) * DAY), 0, 1)
    event_counts = (
        compute_flight_intervals(messages, gap)
        .withColumn(
            "day", F.explode(F.sequence(F.floor(start / DAY), F.floor(end / DAY)))
        )
        .select(day, F.inline(F.array(takeoff, landing)))
        .groupBy(day, "instant")
        .agg(*sum_columns("up", "down"))
    )
    spec = SequenceSpec(["day"], ["instant"], F.floor(F.col("instant") / 60))
    active_flights = F.col("already_up") + F.col("up")
    return (
        with_running_aggregates(
            event_counts, spec, sums={"already_up": F.col("up") - F.col("down")}
        )
        .groupBy(F.date_from_unix_date(day.cast("int")).alias("day"))
        .agg(
            F.sum("up").alias("flights"),
            F.max(active_flights).alias("peak"),
            F.max_by("instant", F.struct(active_flights, -F.col("instant"))).alias(
                "peak_time"
            ),
        )
    )
