"""Maintenance of the data lake and its derived tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.clock import HOUR, has_valid_time, message_day, period_start
from fleetlens.functions.messages import (
    is_failure,
    is_violation,
    message_counts,
    has_photo_id,
)
from fleetlens.schemas import MESSAGE_FIELDS

# Each hash is eight bytes.
MAX_BROADCAST_HASHES = 2_000_000
# Maximum number of time ranges in a scan filter.
MAX_TIME_RANGES = 24


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages, keeping the smallest `msg_offset` and the row count as `copies`."""
    grouped = messages.groupBy(*MESSAGE_FIELDS)
    deduplicated = grouped.agg(
        F.min("msg_offset").alias("msg_offset"), F.count("*").alias("copies")
    )
    return deduplicated.select("msg_offset", *MESSAGE_FIELDS, "copies")


def find_new_messages(
    messages: DataFrame,
    stored: DataFrame,
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return the distinct messages missing from `stored`, each with its smallest `msg_offset`.

    The scan of `stored` is limited to the time ranges covered by `messages`. If the batch is small
    enough to broadcast its hashes, only stored rows with a matching hash are shuffled.
    """
    time = F.col("time")
    message_hash = F.xxhash64(*MESSAGE_FIELDS)
    valid_time = F.when(has_valid_time(), time)
    # Safe to collect: the valid time range bounds the number of hours.
    by_hour = messages.groupBy(F.floor(valid_time / HOUR))
    hourly_stats = by_hour.agg(
        F.min(valid_time), F.max(valid_time), F.count("*")
    ).collect()
    time_ranges = sorted(
        (start, end) for hour, start, end, _ in hourly_stats if hour is not None
    )
    scan_filter = (
        F.lit(False) if len(time_ranges) == len(hourly_stats) else ~has_valid_time()
    )
    for start, end in _merge_time_ranges(time_ranges):
        scan_filter |= time.between(start, end)
    existing = stored.filter(scan_filter)
    batch_size = sum(row[-1] for row in hourly_stats)
    if batch_size <= max_broadcast_hashes:
        batch_hashes = F.broadcast(messages.select(message_hash.alias("wanted")))
        existing = existing.join(
            batch_hashes, message_hash == F.col("wanted"), "left_semi"
        )

    # Unlike an anti join, partial aggregation collapses duplicates before the shuffle.
    return (
        messages.select(*MESSAGE_FIELDS, "msg_offset", F.lit(False).alias("is_stored"))
        .union(existing.select(*MESSAGE_FIELDS, F.lit(None), F.lit(True)))
        .groupBy(*MESSAGE_FIELDS)
        .agg(
            F.min("msg_offset").alias("msg_offset"),
            F.bool_or("is_stored").alias("is_stored"),
        )
        .filter("NOT is_stored")
        .select("msg_offset", *MESSAGE_FIELDS)
    )


def _merge_time_ranges(ranges: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """Merge sorted ranges into at most `MAX_TIME_RANGES` ranges, splitting at the widest gaps."""
    indexes_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    splits = sorted({0, *indexes_by_gap[: MAX_TIME_RANGES - 1], len(ranges)})
    return [
        (ranges[start][0], ranges[stop - 1][1])
        for start, stop in zip(splits, splits[1:])
    ]


def lowest_offset(stored: DataFrame) -> int:
    """Return the minimum negative `msg_offset`, or 0 if there is none."""
    return (
        stored.filter("msg_offset < 0")
        .agg(F.zeroifnull(F.min("msg_offset")))
        .first()[0]
    )


def synthetic_offset(min_offset: int) -> Column:
    """Generate unique offsets below `min_offset` for messages that did not come from a topic."""
    return min_offset - 1 - F.monotonically_increasing_id()


def get_latest_per_drone(messages: DataFrame) -> DataFrame:
    """Return each drone's latest row by `time`.

    Ties prefer rows whose `source` is 'stream', then the highest offset.
    """
    recency = F.struct("time", F.col("source") == "stream", "msg_offset")
    latest = F.max_by(F.struct(*messages.columns), recency).alias("latest")
    return (
        messages.filter(has_valid_time())
        .groupBy("drone_id")
        .agg(latest)
        .select("latest.*")
    )


def compute_daily_totals(messages: DataFrame) -> DataFrame:
    """Count messages, violations, alerts and failures per day and drone."""
    valid_messages = messages.filter(has_valid_time())
    return valid_messages.groupBy(message_day().alias("day"), "drone_id").agg(
        *message_counts()
    )


def has_expired(cutoff: float) -> Column:
    """Return whether a message predates `cutoff` and has no violation, photo or failure."""
    is_exempt = is_violation() | has_photo_id() | is_failure()
    return has_valid_time() & (F.col("time") < cutoff) & ~is_exempt


def build_hourly_summaries(messages: DataFrame) -> DataFrame:
    """Aggregate the message count (`expired`) and min/max readings per drone and hour."""
    return messages.groupBy("drone_id", _hour_start()).agg(
        F.count("*").alias("expired"),
        F.min("battery").alias("min_battery"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
    )


def compute_hourly_retention(messages: DataFrame, summaries: DataFrame) -> DataFrame:
    """Count retained messages (`kept`) and roll up `summaries` per drone and hour.

    `summaries` holds rows produced by `build_hourly_summaries`.
    """
    retained = messages.select("drone_id", _hour_start(), F.lit(True).alias("kept"))
    return (
        retained.unionByName(summaries, allowMissingColumns=True)
        .groupBy("drone_id", "hour_start")
        .agg(
            F.count("kept").alias("kept"),
            F.zeroifnull(F.sum("expired")).alias("expired"),
            F.min("min_battery").alias("min_battery"),
            F.min("min_temperature").alias("min_temperature"),
            F.max("max_temperature").alias("max_temperature"),
        )
    )


def _hour_start() -> Column:
    return (
        F.when(has_valid_time(), period_start(F.col("time"), HOUR))
        .otherwise(-1)
        .alias("hour_start")
    )
