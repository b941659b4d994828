"""Query plans for streaming reports and windowed aggregations."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans import sql_parts as sql
from fleetlens.sources.dataset import table_path
from fleetlens.sources.scratch import new_run_folder
from fleetlens.streaming.drones import SilentDrones
from fleetlens.streaming.monitors import (
    BatchMonitor,
    FailureRate,
    LiveFleetReport,
    ViolationWindows,
)

_TIMELY = f"(SELECT * FROM {sql.STREAMED_MESSAGES_SQL} WHERE {sql.LAG_EXPR} BETWEEN -60 AND 600)"


def stream_fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the five fleet report metrics up to date from the telemetry stream."""
    topic = table_path(data_dir, "iot_topic")
    table = new_run_folder(spark, "live_fleet_report")
    return LiveFleetReport(spark, topic=topic, table=table).catch_up()


STREAM_FLEET_REPORT_SQL = sql.fleet_report_sql(sql.STREAMED_MESSAGES_SQL)


def stream_batch_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the record count and first ten records of each ten-second telemetry window."""
    topic = table_path(data_dir, "iot_topic")
    table = new_run_folder(spark, "batch_monitor")
    return BatchMonitor(spark, topic=topic, table=table).catch_up()


STREAM_BATCH_MONITOR_SQL = """
    SELECT floor(epoch(arrived_at) / 10)::BIGINT * 10 AS batch_start,
        min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS records,
        list(payload ORDER BY msg_offset)[:10] AS preview
    FROM iot_topic GROUP BY batch_start
"""


def stream_violation_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed violations per code and hour, routing late records to a separate table."""
    topic = table_path(data_dir, "iot_topic")
    run_dir = new_run_folder(spark, "violation_windows")
    return ViolationWindows(
        spark, topic=topic, table=f"{run_dir}/hours", late=f"{run_dir}/late"
    ).catch_up()


STREAM_VIOLATION_WINDOWS_SQL = f"""
    SELECT floor(time / 3600)::BIGINT * 3600 AS window_start, violation_code,
        count(*) AS violations, count(image) AS with_photo
    FROM {_TIMELY} WHERE violation_code IS NOT NULL GROUP BY ALL
"""


def stream_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the empty-battery message rate by temperature band over a one-hour sliding window."""
    topic = table_path(data_dir, "iot_topic")
    table = new_run_folder(spark, "failure_rate")
    return FailureRate(spark, topic=topic, table=table).catch_up()


STREAM_FAILURE_RATE_SQL = f"""
    SELECT (floor(time / 900)::BIGINT - back) * 900 AS window_start, {sql.TEMPERATURE_BAND_EXPR} AS band,
        count(*) AS messages, count(*) FILTER (battery = 0) AS failures,
        100e0 * failures / messages AS failure_pct
    FROM (SELECT *, unnest(range(4)) AS back FROM {_TIMELY}) GROUP BY window_start, band
"""


def stream_silent_drones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each telemetry gap over five minutes, with the drone's last position and battery."""
    topic = table_path(data_dir, "iot_topic")
    table = new_run_folder(spark, "silent_drones")
    return SilentDrones(spark, topic=topic, table=table).catch_up()


STREAM_SILENT_DRONES_SQL = f"""
    WITH used AS (
        SELECT * FROM {_TIMELY}
        QUALIFY row_number() OVER (PARTITION BY drone_id, time ORDER BY msg_offset) = 1
    )
    SELECT drone_id, time AS last_time, drone_latitude, drone_longitude, battery,
        lead(time) OVER (PARTITION BY drone_id ORDER BY time) AS resumed_time
    FROM used QUALIFY coalesce(resumed_time, max(time) OVER ()) - time > 300
"""
