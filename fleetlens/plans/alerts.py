"""Alerts: routing, notifications, throttling and reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import alerts
from fleetlens.operators.decoding import decode_messages
from fleetlens.plans import sql_parts as sql
from fleetlens.sources.dataset import read_table, table_path
from fleetlens.sources.scratch import new_run_folder
from fleetlens.streaming.alerts import AlertOutbox, AlertRouting
from fleetlens.streaming.drones import AlertThrottle, BatteryAlerts
from fleetlens.streaming.flows import AlertsToOutbox


def alert_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stream's alerts to a new topic and return its decoded records."""
    topic = table_path(data_dir, "iot_topic")
    alert_topic = new_run_folder(spark, "alert_routing")
    published = AlertRouting(spark, topic=topic, alert_topic=alert_topic).catch_up()
    return decode_messages(published).drop("arrived_at", "reject_reason")


# Omits `payload` because its number formatting is unspecified.
ROUTED_ALERTS_SQL = f"""
    SELECT msg_offset, NULL::VARCHAR AS msg_key, {sql.MESSAGE_COLUMNS_SQL}
    FROM {sql.STREAMED_MESSAGES_SQL} WHERE violation_code = 4
"""


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one notification per alert topic record to a new outbox."""
    topic = table_path(data_dir, "alert_topic")
    outbox = new_run_folder(spark, "alert_outbox")
    return AlertOutbox(spark, topic=topic, outbox=outbox).catch_up()


ALERT_OUTBOX_SQL = """
    SELECT msg_offset, 'alerts@example.com' AS sender, 'dispatch@example.com' AS recipient,
        'ALERT! DRONE !' AS subject, payload AS body
    FROM alert_topic
"""


def alerts_to_outbox_with_photo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end alert pipeline, from the raw stream to notifications with photos."""
    topic = table_path(data_dir, "iot_topic")
    photos = table_path(data_dir, "photo_files")
    run_dir = new_run_folder(spark, "alerts_to_outbox")
    outbox = AlertsToOutbox(
        spark, topic=topic, photos=photos, output=run_dir
    ).catch_up()
    columns = (
        "msg_offset",
        "drone_id",
        "time",
        "image",
        "subject",
        "body",
        "photo_status",
    )
    return outbox.select(*columns, F.md5("photo").alias("photo_md5"))


# Omits `body` because its number formatting is unspecified.
ILLUSTRATED_ALERTS_SQL = f"""
    SELECT msg_offset, drone_id, time, image, 'ALERT! DRONE !' AS subject,
        CASE WHEN image IS NULL THEN 'none' WHEN content IS NULL THEN 'missing'
            ELSE 'attached' END AS photo_status,
        md5(content) AS photo_md5
    FROM {sql.STREAMED_MESSAGES_SQL} LEFT JOIN photo_files ON file_name = {sql.PHOTO_NAME_EXPR}
    WHERE violation_code = 4
"""


def alert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake's alerts with the alert topic to find lost and duplicate notifications."""
    lake = read_table(spark, data_dir, "telemetry_lake")
    return alerts.reconcile_alerts(lake, read_table(spark, data_dir, "alert_topic"))


ALERT_RECONCILIATION_SQL = f"""
    SELECT {sql.MESSAGE_COLUMNS_SQL}, count(DISTINCT in_lake) AS stored, count(in_topic) AS published,
        CASE WHEN stored = 0 THEN 'unexpected' WHEN published < stored THEN 'lost'
            WHEN published > stored THEN 'repeated' ELSE 'ok' END AS status
    FROM (
        SELECT {sql.MESSAGE_COLUMNS_SQL}, msg_offset AS in_lake FROM telemetry_lake WHERE violation_code = 4
        UNION ALL BY NAME
        SELECT {sql.MESSAGE_COLUMNS_SQL}, msg_offset AS in_topic FROM {sql.valid_messages_sql("alert_topic")}
    )
    GROUP BY {sql.MESSAGE_COLUMNS_SQL}
"""


def alert_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily percentage of alerts published within a minute of their event time."""
    return alerts.compute_alert_timeliness(read_table(spark, data_dir, "alert_topic"))


ALERT_TIMELINESS_SQL = f"""
    SELECT arrived_at::DATE AS day, count(*) AS alerts, count(*) - count(delay) AS untimed,
        count(*) FILTER (delay <= 60) AS on_time, max(delay) AS longest_delay,
        100e0 * on_time / nullif(count(delay), 0) AS on_time_pct
    FROM (
        SELECT *, CASE WHEN {sql.HAS_VALID_TIME} AND {sql.LAG_EXPR} >= 0 THEN {sql.LAG_EXPR} END AS delay
        FROM (
            SELECT time, min(arrived_at) AS arrived_at FROM {sql.valid_messages_sql("alert_topic")}
            WHERE violation_code = 4 GROUP BY {sql.MESSAGE_COLUMNS_SQL}
        )
    )
    GROUP BY day
"""


def stream_alert_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send at most one alert per drone every ten minutes, and count the suppressed alerts."""
    topic = table_path(data_dir, "iot_topic")
    outbox = new_run_folder(spark, "alert_throttle")
    return AlertThrottle(spark, topic=topic, outbox=outbox).catch_up().drop("body")


STREAM_ALERT_THROTTLE_SQL = f"""
    WITH RECURSIVE alerts AS MATERIALIZED (
        SELECT msg_offset, drone_id, time, arrived_at,
            row_number() OVER (PARTITION BY drone_id ORDER BY msg_offset) AS turn
        FROM {sql.STREAMED_MESSAGES_SQL} WHERE violation_code = 4
    ), next_due AS MATERIALIZED (
        SELECT a.drone_id, a.turn, min(b.turn) AS due
        FROM alerts a JOIN alerts b ON a.drone_id = b.drone_id AND b.turn > a.turn
            AND b.arrived_at >= a.arrived_at + INTERVAL 600 SECONDS
        GROUP BY ALL
    ), sent(drone_id, turn, held_back) AS (
        SELECT drone_id, turn, 0::BIGINT FROM alerts WHERE turn = 1
        UNION ALL
        SELECT drone_id, due, due - turn - 1 FROM sent JOIN next_due USING (drone_id, turn)
    )
    SELECT msg_offset, drone_id, time, held_back FROM sent JOIN alerts USING (drone_id, turn)
"""


def stream_battery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notify once when a drone's battery is depleted and once when it recovers."""
    topic = table_path(data_dir, "iot_topic")
    outbox = new_run_folder(spark, "battery_alerts")
    return BatteryAlerts(spark, topic=topic, outbox=outbox).catch_up()


STREAM_BATTERY_ALERTS_SQL = f"""
    WITH accepted AS (
        SELECT * FROM {sql.STREAMED_MESSAGES_SQL} WHERE {sql.HAS_VALID_TIME}
        QUALIFY time > coalesce(max(time) OVER (
            PARTITION BY drone_id ORDER BY msg_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0)
    )
    SELECT msg_offset, drone_id, time, battery, temperature,
        CASE WHEN battery = 0 THEN 'failed' ELSE 'recovered' END AS event
    FROM accepted
    QUALIFY (battery = 0)
        <> lag(battery = 0, 1, false) OVER (PARTITION BY drone_id ORDER BY msg_offset)
"""
