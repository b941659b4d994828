"""Event time and arrival time expressions. Dates are UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3_600
DAY = 86_400
MICROS = 1_000_000

# Epoch seconds outside this range come from clocks that were reset or report milliseconds.
EARLIEST_TIME = 1e9
LATEST_TIME = 4e9


def has_valid_time() -> Column:
    """Check whether the message's `time` is within the valid range."""
    return (F.col("time") >= EARLIEST_TIME) & (F.col("time") < LATEST_TIME)


def utc_day(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_seconds / DAY).cast("int"))


def message_day() -> Column:
    """Return the date of the message's `time`, or null if the time is invalid."""
    return F.when(has_valid_time(), utc_day(F.col("time")))


def period_start(seconds: Column, period_length: int) -> Column:
    """Round `seconds` down to a multiple of `period_length`."""
    return F.floor(seconds / period_length) * period_length


def utc_wall_clock(timestamp: Column) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC, the format topics use for arrival times."""
    return _epoch() + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(timestamp)


def arrival_day() -> Column:
    """Return the date on which the record arrived in its topic."""
    return F.col("arrived_at").cast("date")


def arrival_micros() -> Column:
    """Return `arrived_at` in epoch microseconds. A cast would depend on the session time zone."""
    epoch_seconds = (F.col("arrived_at") - _epoch()).cast("decimal(18,6)")
    return (epoch_seconds * MICROS).cast("bigint")


def arrival_lag_seconds() -> Column:
    """Return the seconds from event time to arrival; negative if the drone's clock is ahead."""
    return arrival_micros() / MICROS - F.col("time")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
