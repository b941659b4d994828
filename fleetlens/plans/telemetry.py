"""Telemetry ingestion, format conversion, lake maintenance and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens import batch
from fleetlens.functions.messages import route
from fleetlens.operators import quality
from fleetlens.operators.decoding import (
    decode_flat_records,
    decode_messages,
    get_rejected_records,
)
from fleetlens.plans import sql_parts as sql
from fleetlens.schemas import FLAT_FIELDS, MESSAGE_FIELDS, QUARANTINE_SCHEMA
from fleetlens.sources.dataset import read_table, table_path
from fleetlens.sources.scratch import new_run_folder
from fleetlens.sources.tables import AppendTable, Load
from fleetlens.streaming.flows import Fanout
from fleetlens.streaming.telemetry import (
    DedupIngest,
    QuarantineRecovery,
    TelemetryIngest,
)
from fleetlens.streaming.upserts import DailyTotalsUpsert, StatusUpsert


def telemetry_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded fields and route of each telemetry record without writing any output."""
    decoded_df = decode_messages(read_table(spark, data_dir, "iot_topic"))
    return decoded_df.select(
        "msg_offset", *MESSAGE_FIELDS, "reject_reason", route().alias("route")
    )


TELEMETRY_DECODE_SQL = f"""
    WITH records AS MATERIALIZED {sql.decoded("iot_topic")}
    SELECT msg_offset, {sql.MESSAGE_COLUMNS_SQL}, reject_reason,
        CASE WHEN violation_code = 4 THEN 'alert' ELSE 'non_alert' END AS route
    FROM records WHERE reject_reason IS NULL
    UNION ALL BY NAME
    SELECT msg_offset, reject_reason, 'corrupt' AS route
    FROM records WHERE reject_reason IS NOT NULL
"""


def telemetry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the telemetry topic into a new lake and return the ingested rows."""
    run_dir = new_run_folder(spark, "telemetry_ingest")
    topic_path = table_path(data_dir, "iot_topic")
    job = TelemetryIngest(
        spark,
        topic=topic_path,
        lake=f"{run_dir}/lake",
        quarantine=f"{run_dir}/quarantine",
    )
    return job.catch_up()


TELEMETRY_INGEST_SQL = f"SELECT msg_offset, msg_key, payload, {sql.MESSAGE_COLUMNS_SQL} FROM {sql.STREAMED_MESSAGES_SQL}"


def telemetry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid telemetry records with their reject reasons."""
    topic_path = table_path(data_dir, "iot_topic")
    quarantine_dir = new_run_folder(spark, "quarantine")
    rejected_df = batch.quarantine_rejects(
        spark, topic=topic_path, quarantine=quarantine_dir
    )
    return rejected_df.select("msg_offset", "payload", "reject_reason")


TELEMETRY_REJECTS_SQL = f"""
    SELECT msg_offset, payload, reject_reason
    FROM {sql.decoded("iot_topic")} WHERE reject_reason IS NOT NULL
"""


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win back the rejects that failed only for quoted numbers or miscased names."""
    run_dir = new_run_folder(spark, "quarantine_recovery")
    paths = {
        name: f"{run_dir}/{name}" for name in ("quarantine", "lake", "alert_topic")
    }
    rejected_df = get_rejected_records(read_table(spark, data_dir, "iot_topic"))
    AppendTable(spark, paths["quarantine"], QUARANTINE_SCHEMA).append(
        rejected_df, Load("Rejects")
    )
    return QuarantineRecovery(spark, **paths).catch_up()


_REJECTS = f"(SELECT msg_offset, payload FROM ({TELEMETRY_REJECTS_SQL}))"
_REPAIRED = rf"""(
    SELECT msg_offset, '{{' || array_to_string([
        to_json(CASE WHEN strlen(names[i]) = length(names[i]) THEN lower(names[i]) ELSE '' END)
        || ':' || regexp_replace(
            coalesce(texts[i]::VARCHAR, 'null'),
            '^"(-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][-+]?[0-9]+)?)"$', '\1'
        ) FOR i IN range(1, len(names) + 1)
    ], ',') || '}}' AS payload
    FROM {sql.json_members_sql(_REJECTS)}
)"""

QUARANTINE_RECOVERY_SQL = f"""
    SELECT msg_offset, {sql.MESSAGE_COLUMNS_SQL}, coalesce(violation_code = 4, false) AS alerted
    FROM {sql.valid_messages_sql(_REPAIRED)}
"""


def stream_dedup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the telemetry topic into a new lake, deduplicating resent messages."""
    run_dir = new_run_folder(spark, "stream_dedup_ingest")
    job = DedupIngest(
        spark,
        topic=table_path(data_dir, "iot_topic"),
        lake=f"{run_dir}/lake",
        quarantine=f"{run_dir}/quarantine",
        late=f"{run_dir}/late",
    )
    return job.catch_up().select(*MESSAGE_FIELDS)


STREAM_DEDUP_INGEST_SQL = f"""
    SELECT DISTINCT {sql.MESSAGE_COLUMNS_SQL} FROM {sql.STREAMED_MESSAGES_SQL} WHERE {sql.LAG_EXPR} BETWEEN -60 AND 86400
"""


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and alert routing concurrently, and count each sink's records by route."""
    run_dir = new_run_folder(spark, "stream_fanout")
    return Fanout(
        spark, topic=table_path(data_dir, "iot_topic"), output=run_dir
    ).catch_up()


STREAM_FANOUT_SQL = f"""
    SELECT route, count(msg_offset) AS records,
        count(msg_offset) FILTER (route <> 'corrupt') AS in_lake,
        count(msg_offset) FILTER (route = 'corrupt') AS in_quarantine,
        count(msg_offset) FILTER (route = 'alert') AS in_alert_topic
    FROM (VALUES ('alert'), ('non_alert'), ('corrupt')) AS routes(route)
    LEFT JOIN ({TELEMETRY_DECODE_SQL}) USING (route) GROUP BY route
"""


def telemetry_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lake as JSON Lines and return each line with its decoded fields."""
    lake_path = table_path(data_dir, "telemetry_lake")
    output_dir = new_run_folder(spark, "json_export")
    exported_df = batch.export_json(spark, lake=lake_path, folder=output_dir).toDF(
        "payload"
    )
    return (
        decode_messages(exported_df)
        .withColumnRenamed("payload", "line")
        .drop("reject_reason")
    )


# Number formatting in the exported lines is unspecified, so this covers only the decoded values.
EXPORTED_MESSAGES_SQL = f"SELECT {sql.MESSAGE_COLUMNS_SQL} FROM telemetry_lake"


def flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lake in the legacy format of eight semicolon-separated fields."""
    lake_path = table_path(data_dir, "telemetry_lake")
    output_dir = new_run_folder(spark, "flat_export")
    return batch.export_flat(spark, lake=lake_path, folder=output_dir)


_FLAT_TEXTS = ", ".join(
    f"coalesce({sql.fixed_point_sql(name, 1 if name == 'battery' else 6)}, 'None')"
    for name in FLAT_FIELDS
)
FLAT_EXPORT_SQL = (
    f"SELECT msg_offset, concat_ws(';', {_FLAT_TEXTS}) AS line FROM telemetry_lake"
)


def flat_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse legacy flat records into typed columns by position, and flag malformed records."""
    return decode_flat_records(read_table(spark, data_dir, "flat_records"))


FLAT_IMPORT_SQL = f"SELECT * FROM {sql.FLAT_RECORDS_SQL}"


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake into daily partitions, removing duplicates from resends and restarts."""
    lake_path = table_path(data_dir, "telemetry_lake")
    output_dir = new_run_folder(spark, "lake_compaction")
    return batch.compact_lake(spark, lake=lake_path, compacted=output_dir)


LAKE_COMPACTION_SQL = f"""
    SELECT min(msg_offset) AS msg_offset, {sql.MESSAGE_COLUMNS_SQL}, count(*) AS copies, {sql.DAY_EXPR} AS day
    FROM telemetry_lake GROUP BY {sql.MESSAGE_COLUMNS_SQL}
"""


def drone_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each drone's latest state from the lake and upsert updates from the stream."""
    lake_path = table_path(data_dir, "telemetry_lake")
    topic_path = table_path(data_dir, "iot_topic")
    output_dir = new_run_folder(spark, "drone_status_upsert")
    return StatusUpsert(
        spark, lake=lake_path, topic=topic_path, table=output_dir
    ).catch_up()


_BOTH_SOURCES = f"""(
    SELECT {sql.MESSAGE_COLUMNS_SQL}, 'lake' AS source, msg_offset FROM telemetry_lake
    UNION ALL SELECT {sql.MESSAGE_COLUMNS_SQL}, 'stream', msg_offset FROM {sql.STREAMED_MESSAGES_SQL}
)"""
DRONE_STATUS_UPSERT_SQL = f"""
    SELECT *, battery = 0 AS failed FROM {_BOTH_SOURCES} WHERE {sql.HAS_VALID_TIME}
    QUALIFY row_number() OVER (
        PARTITION BY drone_id ORDER BY time DESC, source = 'stream' DESC, msg_offset DESC
    ) = 1
"""


def daily_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily totals per drone from the lake and merge in incremental loads from the stream."""
    lake_path = table_path(data_dir, "telemetry_lake")
    topic_path = table_path(data_dir, "iot_topic")
    output_dir = new_run_folder(spark, "daily_totals_refresh")
    return DailyTotalsUpsert(
        spark, lake=lake_path, topic=topic_path, table=output_dir
    ).catch_up()


DAILY_TOTALS_REFRESH_SQL = f"""
    SELECT {sql.DAY_EXPR} AS day, drone_id, count(*) AS messages, count(violation_code) AS violations,
        count(*) FILTER (violation_code = 4) AS alerts, count(*) FILTER (battery = 0) AS failures,
        count(*) FILTER (source = 'stream') AS from_loads
    FROM {_BOTH_SOURCES} WHERE {sql.HAS_VALID_TIME} GROUP BY ALL
"""


def ingest_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, rejected, resent and late records per arrival day."""
    return quality.ingest_quality_daily(read_table(spark, data_dir, "iot_topic"))


INGEST_QUALITY_DAILY_SQL = f"""
    SELECT arrived_at::DATE AS day, count(*) AS records, count(*) FILTER (ok) AS valid,
        count(*) FILTER (reject_reason = 'malformed') AS malformed,
        count(*) FILTER (reject_reason = 'wrong_type') AS wrong_type,
        count(*) FILTER (reject_reason = 'missing_field') AS missing_field,
        100e0 * count(reject_reason) / count(*) AS reject_pct,
        count(*) FILTER (ok AND turn > 1) AS resent,
        count(*) FILTER (ok AND {sql.LAG_EXPR} > 600) AS late
    FROM (
        SELECT *, reject_reason IS NULL AS ok,
            row_number() OVER (PARTITION BY reject_reason, {sql.MESSAGE_COLUMNS_SQL} ORDER BY msg_offset) AS turn
        FROM {sql.decoded("iot_topic")}
    )
    GROUP BY day
"""


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types in drone payloads to detect schema drift."""
    return quality.profile_json_fields(read_table(spark, data_dir, "iot_topic"))


MESSAGE_FIELD_CENSUS_SQL = f"""
    WITH members AS (
        SELECT msg_offset, arrived_at::DATE AS day, generate_subscripts(names, 1) AS place,
            unnest(names) AS field, unnest(texts)::VARCHAR AS text
        FROM {sql.json_members_sql("iot_topic")}
    ), counted AS (
        SELECT * FROM members QUALIFY place = max(place) OVER (PARTITION BY msg_offset, field)
    )
    SELECT field,
        CASE text[1] WHEN '"' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null'
            ELSE 'number' END AS json_type,
        count(*) AS records, field IN {MESSAGE_FIELDS} AS known,
        min(day) AS first_day, max(day) AS last_day
    FROM counted GROUP BY field, json_type
"""


def sensor_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drones whose messages pass validation but contain out-of-range sensor values."""
    return quality.sensor_range_audit(read_table(spark, data_dir, "telemetry_lake"))


SENSOR_RANGE_AUDIT_SQL = f"""
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY drone_id) AS total FROM telemetry_lake),
    findings AS (
        SELECT drone_id, msg_offset, total, unnest([
            CASE WHEN abs(drone_latitude) > 90 THEN 'latitude' END,
            CASE WHEN abs(drone_longitude) > 180 THEN 'longitude' END,
            CASE WHEN drone_latitude = 0 AND drone_longitude = 0 THEN 'no_fix' END,
            CASE WHEN NOT {sql.HAS_VALID_TIME} THEN 'clock' END,
            CASE WHEN battery < 0 OR battery > 100 THEN 'battery' END,
            CASE WHEN temperature < -60 OR temperature > 90 THEN 'temperature' END
        ]) AS problem
        FROM sized
    )
    SELECT drone_id, problem, count(*) AS affected, 100e0 * count(*) / max(total) AS pct,
        min(msg_offset) AS first_offset
    FROM findings WHERE problem IS NOT NULL GROUP BY drone_id, problem
"""
