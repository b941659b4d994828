"""Explicit schemas as DDL strings. No job infers a schema from its input."""

REQUIRED_FIELDS = (
    "drone_id",
    "stat_message",
    "drone_latitude",
    "drone_longitude",
    "time",
    "battery",
    "temperature",
)
OPTIONAL_FIELDS = ("violation_code", "image")
MESSAGE_FIELDS = REQUIRED_FIELDS + OPTIONAL_FIELDS

# The legacy semicolon-separated format has no status field.
FLAT_FIELDS = tuple(name for name in MESSAGE_FIELDS if name != "stat_message")

MESSAGE_SCHEMA = ", ".join(f"{name} DOUBLE" for name in MESSAGE_FIELDS)
LAKE_SCHEMA = f"msg_offset BIGINT, {MESSAGE_SCHEMA}"
LAKE_BY_DAY_SCHEMA = f"{LAKE_SCHEMA}, day DATE"
LAKE_WITH_PAYLOAD_SCHEMA = (
    f"msg_offset BIGINT, msg_key STRING, payload STRING, {MESSAGE_SCHEMA}"
)
RAW_LAKE_SCHEMA = "_1 STRING, _2 STRING"
QUARANTINE_SCHEMA = (
    "msg_offset BIGINT, msg_key STRING, payload STRING, reject_reason STRING"
)
LATE_MESSAGE_SCHEMA = f"{LAKE_SCHEMA}, arrived_at TIMESTAMP_NTZ, lag DOUBLE"
HOURLY_SUMMARY_SCHEMA = (
    "drone_id DOUBLE, hour_start BIGINT, expired BIGINT,"
    " min_battery DOUBLE, min_temperature DOUBLE, max_temperature DOUBLE"
)

TEXT_TOPIC_SCHEMA = (
    "msg_offset BIGINT, arrived_at TIMESTAMP_NTZ, msg_key STRING, payload STRING"
)
BINARY_TOPIC_SCHEMA = (
    "msg_offset BIGINT, arrived_at TIMESTAMP_NTZ, msg_key STRING, payload BINARY"
)

TEXT_FILES_SCHEMA = "file_name STRING, content STRING"
BINARY_FILES_SCHEMA = "file_name STRING, content BINARY"
FLAT_STORE_SCHEMA = "line_id BIGINT, line STRING"
