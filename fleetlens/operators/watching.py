"""Stateful per-drone rules, evaluated one micro-batch at a time.

Each rule reads the state from earlier batches and produces the state for the next. The rules use
set-based operations rather than per-key callbacks, so the hot key (one drone with a third of the
traffic) is still distributed across tasks.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.clock import MICROS, has_valid_time
from fleetlens.functions.messages import drone_key, is_failure
from fleetlens.functions.numbers import sum_columns
from fleetlens.operators.sequences import (
    SequenceSpec,
    with_running_aggregates,
    preceding_frame,
)
from fleetlens.operators.spacing import throttle_events

THROTTLE_STATE_SCHEMA = "drone_id DOUBLE, arrived_us BIGINT, held_back BIGINT"
BATTERY_STATE_SCHEMA = "drone_id DOUBLE, time DOUBLE, battery DOUBLE"
CONTACT_SESSION_SCHEMA = (
    "drone_id DOUBLE, first_time DOUBLE, last_time DOUBLE, last_offset BIGINT,"
    " drone_latitude DOUBLE, drone_longitude DOUBLE, battery DOUBLE"
)

# Sentinel offset that sorts state rows before all real records in a batch.
_STATE_OFFSET = -(2**63)
# Offsets are unique, so a slice holds at most 2^22 (about four million) records.
_OFFSET_SLICE_BITS = 22
_HISTOGRAM_BINS = 10_000


def split_offset_ranges(
    records: DataFrame, first_offset: int, last_offset: int, max_records: int
) -> list[tuple[int, int]]:
    """Split an inclusive offset range into ascending ranges of at most `max_records` records."""
    offset = F.col("msg_offset")
    bin_width = math.ceil((last_offset - first_offset + 1) / _HISTOGRAM_BINS)
    bins = records.filter(offset.between(first_offset, last_offset)).groupBy(
        offset - F.pmod(offset, F.lit(bin_width))
    )
    bins = bins.agg(F.min(offset), F.max(offset), F.count("*"))
    ranges, remaining_capacity = [], 0
    for _, low, high, count in sorted(bins.collect()):
        if count <= remaining_capacity:
            ranges[-1], remaining_capacity = (
                ranges[-1][0],
                high,
            ), remaining_capacity - count
        else:
            should_split = count > max_records and low < high
            ranges += (
                split_offset_ranges(records, low, high, max_records)
                if should_split
                else [(low, high)]
            )
            remaining_capacity = max_records - count
    return ranges


def update_last_offsets(records: DataFrame, states: DataFrame) -> DataFrame:
    """Advance each drone's `last_offset` and report any out-of-order offset in `behind`."""
    offset = F.col("msg_offset")
    last_offset = F.col("last_offset")
    combined = records.select("drone_id", offset).unionByName(
        states.select("drone_id", last_offset), True
    )
    return combined.groupBy("drone_id").agg(
        F.greatest(F.max(offset), F.max(last_offset)).alias("last_offset"),
        F.when(F.min(offset) <= F.max(last_offset), F.min(offset)).alias("behind"),
    )


def _drone_offset_sequence() -> SequenceSpec:
    return SequenceSpec(
        ["drone_id"], ["msg_offset"], F.shiftright("msg_offset", _OFFSET_SLICE_BITS)
    )


def _prepend_state(states: DataFrame, records: DataFrame) -> DataFrame:
    state_rows = states.withColumn("msg_offset", F.lit(_STATE_OFFSET))
    return records.unionByName(state_rows, allowMissingColumns=True)


def throttle_alerts(
    alerts: DataFrame, states: DataFrame, cooldown_seconds: int
) -> DataFrame:
    """Return the alerts to send, at most one per drone every `cooldown_seconds`.

    `held_back` counts the alerts suppressed since the previous one was sent.
    """
    sequenced = with_running_aggregates(
        _prepend_state(states, alerts),
        _drone_offset_sequence(),
        sums={"position": F.zeroifnull("held_back") + 1},
        maxima={"latest_us": F.col("arrived_us")},
    )
    # An alert is only eligible if it arrived later than every alert before it in the stream.
    in_order_alerts = sequenced.filter(
        F.isnull("latest_us") | (F.col("arrived_us") > F.col("latest_us"))
    )
    candidates = in_order_alerts.select(*alerts.columns, "position")
    sent_alerts = throttle_events(
        candidates, "drone_id", "arrived_us", cooldown_seconds * MICROS
    )
    # At most one row per drone and cooldown period remains, so an unsliced window is safe.
    drone_window = Window.partitionBy("drone_id").orderBy("position")
    previous_position = F.lag("position", default=-1).over(drone_window)
    return (
        sent_alerts.withColumn("held_back", F.col("position") - previous_position - 1)
        .filter(F.col("msg_offset") != _STATE_OFFSET)
        .drop("position")
    )


def update_throttle_states(
    alerts: DataFrame, states: DataFrame, sent_alerts: DataFrame
) -> DataFrame:
    """Return the arrival time of each drone's last sent alert and the count suppressed since."""
    increments = alerts.select("drone_id", F.lit(None), F.lit(1))
    decrements = sent_alerts.select("drone_id", "arrived_us", -1 - F.col("held_back"))
    by_drone = states.union(increments).union(decrements).groupBy("drone_id")
    return by_drone.agg(
        F.max("arrived_us").alias("arrived_us"), *sum_columns("held_back")
    )


def _recency_key() -> Column:
    """Return a key that sorts messages by time; on ties, the lowest offset compares greatest."""
    return F.struct("time", F.bitwise_not("msg_offset").alias("earliness"), "battery")


def detect_battery_events(messages: DataFrame, states: DataFrame) -> DataFrame:
    """Detect 'failed' and 'recovered' battery transitions, ignoring out-of-order messages."""
    records = _prepend_state(states, messages.filter(has_valid_time()))
    records = with_running_aggregates(
        records, _drone_offset_sequence(), maxima={"known": _recency_key()}
    )
    is_newer = F.isnull("known") | (F.col("time") > F.col("known.time"))
    had_failed = F.col("known.battery").eqNullSafe(0)
    return (
        records.filter(
            (F.col("msg_offset") != _STATE_OFFSET)
            & is_newer
            & (is_failure() != had_failed)
        )
        .withColumn("event", F.when(is_failure(), "failed").otherwise("recovered"))
        .drop("known")
    )


def update_battery_states(messages: DataFrame, states: DataFrame) -> DataFrame:
    """Return the time and battery level of each drone's latest message."""
    by_drone = _prepend_state(states, messages.filter(has_valid_time())).groupBy(
        "drone_id"
    )
    latest = by_drone.agg(F.max(_recency_key()).alias("known"))
    return latest.select("drone_id", "known.time", "known.battery")


def update_contact_sessions(
    messages: DataFrame, sessions: DataFrame, gap_seconds: int
) -> DataFrame:
    """Merge `messages` into `sessions`, splitting on inactivity longer than `gap_seconds`.

    Each session stores its last message and the start of the next session as `resumed_time`.
    Messages may arrive out of order: a late one can merge two sessions or create one between them.
    """
    last_message_cols = (
        "last_time",
        "last_offset",
        "drone_latitude",
        "drone_longitude",
        "battery",
    )

    def merge_sessions(df: DataFrame, group_key: Column) -> DataFrame:
        last_message = F.max_by(
            F.struct(*last_message_cols),
            F.struct("last_time", F.bitwise_not("last_offset")),
        )
        return (
            df.withColumn("group", group_key)
            .groupBy("drone_key", "group", "drone_id")
            .agg(F.min("first_time").alias("first_time"), last_message.alias("last"))
            .select("drone_key", "drone_id", "first_time", "last.*")
        )

    time = F.col("time")
    first_time = F.col("first_time")
    session_cols = {
        "first_time": time,
        "last_time": time,
        "last_offset": F.col("msg_offset"),
    }
    message_sessions = messages.withColumns({"drone_key": drone_key(), **session_cols})
    # Pre-aggregate to one row per drone and `gap_seconds` bucket to limit skew from hot keys.
    partial_sessions = merge_sessions(message_sessions, F.floor(time / gap_seconds))
    existing_sessions = sessions.withColumn("drone_key", drone_key()).select(
        *partial_sessions.columns
    )

    drone_window = Window.partitionBy("drone_key").orderBy(first_time)
    idle_seconds = first_time - F.max("last_time").over(preceding_frame(drone_window))
    session_id = F.count_if(F.col("pause") > gap_seconds).over(drone_window)
    merged = merge_sessions(
        partial_sessions.union(existing_sessions).withColumn("pause", idle_seconds),
        session_id,
    )
    return merged.withColumn(
        "resumed_time", F.lead(first_time).over(drone_window)
    ).drop("drone_key")
