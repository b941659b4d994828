"""Query plans for the five fleet report metrics and their breakdowns."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens import batch
from fleetlens.operators import fleet
from fleetlens.plans import sql_parts as sql
from fleetlens.sources.dataset import read_table, table_path


def fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five fleet report metrics from the telemetry lake as a single table."""
    return batch.report_lake(spark, lake=table_path(data_dir, "telemetry_lake"))


FLEET_REPORT_SQL = sql.fleet_report_sql("telemetry_lake")


def flat_fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five fleet report metrics from the legacy flat records."""
    return batch.report_flat_store(spark, store=table_path(data_dir, "flat_records"))


FLAT_FLEET_REPORT_SQL = sql.fleet_report_sql(
    f"{sql.FLAT_RECORDS_SQL} WHERE well_formed"
)


def message_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stored message with its hemisphere, temperature band and event type flags."""
    return fleet.label_messages(read_table(spark, data_dir, "telemetry_lake"))


MESSAGE_LABELS_SQL = f"""
    SELECT *, {sql.HEMISPHERE_EXPR} AS hemisphere, {sql.TEMPERATURE_BAND_EXPR} AS band,
        violation_code IS NOT NULL AS is_violation, coalesce(violation_code = 4, false) AS is_alert,
        battery = 0 AS is_failure, image IS NOT NULL AS names_photo
    FROM telemetry_lake
"""


def violation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of each violation code, and flag the most frequent."""
    return fleet.compute_violation_share(read_table(spark, data_dir, "telemetry_lake"))


VIOLATION_SHARE_SQL = """
    SELECT violation_code, count(*) AS violations, 100e0 * count(*) / sum(count(*)) OVER () AS pct,
        row_number() OVER (ORDER BY count(*) DESC, violation_code) = 1 AS is_top
    FROM telemetry_lake WHERE violation_code IS NOT NULL GROUP BY violation_code
"""


def top_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent violation code."""
    counts = fleet.count_violations_by_code(
        read_table(spark, data_dir, "telemetry_lake")
    )
    return fleet.get_top_label(counts, "violation_code", "violations")


TOP_VIOLATION_SQL = (
    f"SELECT violation_code, violations FROM ({VIOLATION_SHARE_SQL}) WHERE is_top"
)


def violations_by_hemisphere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare violation counts between the northern and southern hemispheres."""
    return fleet.count_violations_by_hemisphere(
        read_table(spark, data_dir, "telemetry_lake")
    )


VIOLATIONS_BY_HEMISPHERE_SQL = f"""
    SELECT label AS hemisphere, n AS violations, pct, winner AS is_top
    FROM ({FLEET_REPORT_SQL}) WHERE question = 2
"""


def top_hemisphere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hemisphere with more violations."""
    return fleet.get_top_label(
        violations_by_hemisphere(spark, data_dir), "hemisphere", "violations"
    )


TOP_HEMISPHERE_SQL = f"""
    SELECT hemisphere, violations FROM ({VIOLATIONS_BY_HEMISPHERE_SQL}) WHERE is_top
"""


def failures_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare failure counts between the cold and hot temperature bands."""
    return fleet.failures_by_temperature(read_table(spark, data_dir, "telemetry_lake"))


FAILURES_BY_TEMPERATURE_SQL = f"""
    SELECT label AS band, n AS failures, winner AS is_top
    FROM ({FLEET_REPORT_SQL}) WHERE question = 3
"""


def top_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature band (cold or hot) with more failures."""
    return fleet.get_top_label(
        failures_by_temperature(spark, data_dir), "band", "failures"
    )


TOP_TEMPERATURE_BAND_SQL = f"""
    SELECT band, failures FROM ({FAILURES_BY_TEMPERATURE_SQL}) WHERE is_top
"""


def low_battery_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of messages that report an empty battery."""
    return fleet.low_battery_share(read_table(spark, data_dir, "telemetry_lake"))


LOW_BATTERY_SHARE_SQL = """
    SELECT count(*) FILTER (battery = 0) AS low_battery, count(*) AS messages,
        100e0 * low_battery / nullif(messages, 0) AS pct
    FROM telemetry_lake
"""


def failures_per_drone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty-battery messages per drone."""
    return fleet.failures_per_drone(read_table(spark, data_dir, "telemetry_lake"))


FAILURES_PER_DRONE_SQL = """
    SELECT drone_id, count(*) FILTER (battery = 0) AS failures FROM telemetry_lake GROUP BY drone_id
"""


def fleet_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet counts by week, hemisphere and temperature band, with all subtotals."""
    return fleet.build_fleet_cube(read_table(spark, data_dir, "telemetry_lake"))


FLEET_CUBE_SQL = f"""
    SELECT coalesce(monday, 'ALL') AS week, coalesce(side, 'ALL') AS hemisphere,
        coalesce(weather, 'ALL') AS band, count(*) AS messages, count(DISTINCT drone_id) AS drones,
        count(violation_code) AS violations, count(*) FILTER (violation_code = 4) AS alerts,
        count(*) FILTER (battery = 0) AS failures, 100e0 * failures / messages AS failure_pct
    FROM (
        SELECT *, coalesce(date_trunc('week', {sql.DAY_EXPR})::DATE::VARCHAR, 'undated') AS monday,
            {sql.HEMISPHERE_EXPR} AS side, {sql.TEMPERATURE_BAND_EXPR} AS weather
        FROM telemetry_lake
    )
    GROUP BY CUBE (monday, side, weather) HAVING count(*) > 0
"""


def drone_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each drone's activity and rank drones by failure rate, for maintenance planning."""
    return fleet.build_drone_scorecard(read_table(spark, data_dir, "telemetry_lake"))


DRONE_SCORECARD_SQL = f"""
    WITH cards AS (
        SELECT drone_id, count(*) AS messages, count(violation_code) AS violations,
            count(*) FILTER (violation_code = 4) AS alerts,
            count(*) FILTER (battery = 0) AS failures,
            count(DISTINCT image) AS photos, count(DISTINCT {sql.DAY_EXPR}) AS active_days
        FROM telemetry_lake GROUP BY drone_id
    ), tops AS (
        SELECT drone_id, violation_code AS top_code
        FROM telemetry_lake WHERE violation_code IS NOT NULL GROUP BY drone_id, violation_code
        QUALIFY row_number() OVER (PARTITION BY drone_id ORDER BY count(*) DESC, violation_code) = 1
    )
    SELECT *, 100e0 * failures / messages AS failure_pct,
        rank() OVER (ORDER BY failures / messages DESC) AS failure_rank
    FROM cards LEFT JOIN tops USING (drone_id)
"""
