"""Message classification rules: violations, alerts, failures, hemispheres and temperature bands."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Violation codes that require immediate human attention.
ALERT_CODES = (4.0,)

# Temperature band thresholds in degrees; the boundary values count as mild.
COLD_BELOW = 10.0
HOT_ABOVE = 20.0

# Valid range of the temperature sensor, in degrees.
MIN_VALID_TEMPERATURE = -60.0
MAX_VALID_TEMPERATURE = 90.0

# Labels as they appear in reports.
NORTH = "Hemisphere_nord"
SOUTH = "Hemisphere_sud"
EQUATOR = "Equator"
COLD, HOT, MILD = "Cold", "Hot", "Mild"
ALERT, NON_ALERT, CORRUPT = ROUTES = ("alert", "non_alert", "corrupt")


def drone_key() -> Column:
    """Hash `drone_id` to a BIGINT partition key. The hash is collision-free for numbers.

    Windows and aggregates on this key can share one shuffle. With a double key, Spark shuffles
    separately for each.
    """
    return F.xxhash64("drone_id")


def drone_bucket(num_buckets: int) -> Column:
    """Return the drone's hash bucket in a per-drone table."""
    return F.pmod(drone_key(), F.lit(num_buckets)).cast("int")


def topic_key() -> Column:
    """Return `drone_id` as the record's string `msg_key`."""
    return F.col("drone_id").cast("string").alias("msg_key")


def is_violation() -> Column:
    """Check for a non-null violation code, including zero, negative and fractional codes."""
    return F.col("violation_code").isNotNull()


def is_alert(codes: Sequence[float] = ALERT_CODES) -> Column:
    """Check whether the violation code is in `codes`; false if the code is null."""
    return is_violation() & F.col("violation_code").isin(*codes)


def is_failure() -> Column:
    """Check whether the battery level is exactly zero. Low and negative levels are not failures."""
    return F.col("battery") == 0


def has_photo_id() -> Column:
    """Check whether the message has a photo ID."""
    return F.col("image").isNotNull()


def has_valid_temperature() -> Column:
    """Check whether the temperature is within the sensor's valid range."""
    return F.col("temperature").between(MIN_VALID_TEMPERATURE, MAX_VALID_TEMPERATURE)


def hemisphere() -> Column:
    """Classify the latitude as north, south or, if exactly zero, the equator."""
    latitude = F.col("drone_latitude")
    return F.when(latitude > 0, NORTH).when(latitude < 0, SOUTH).otherwise(EQUATOR)


def temperature_band(
    cold_below: float = COLD_BELOW, hot_above: float = HOT_ABOVE
) -> Column:
    """Classify the temperature as cold, hot or mild. The mild band includes both thresholds."""
    temperature = F.col("temperature")
    return (
        F.when(temperature < cold_below, COLD)
        .when(temperature > hot_above, HOT)
        .otherwise(MILD)
    )


def degrees_of_cold() -> Column:
    """Return the degrees below the cold threshold, or zero if not below it."""
    return F.greatest(COLD_BELOW - F.col("temperature"), F.lit(0.0))


def degrees_of_heat() -> Column:
    """Return the degrees above the hot threshold, or zero if not above it."""
    return F.greatest(F.col("temperature") - HOT_ABOVE, F.lit(0.0))


def is_valid() -> Column:
    """Check whether a decoded record is a valid message."""
    return F.col("reject_reason").isNull()


def route(codes: Sequence[float] = ALERT_CODES) -> Column:
    """Return a decoded record's route. Invalid records are corrupt regardless of their code."""
    return (
        F.when(~is_valid(), CORRUPT).when(is_alert(codes), ALERT).otherwise(NON_ALERT)
    )


def message_counts() -> list[Column]:
    """Return the count aggregates `messages`, `violations`, `alerts` and `failures`."""
    return [
        F.count("*").alias("messages"),
        F.count("violation_code").alias("violations"),
        F.count_if(is_alert()).alias("alerts"),
        F.count_if(is_failure()).alias("failures"),
    ]
