"""Query plans for drone time series: tracks, flights, status, battery, radio and proximity."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens import batch
from fleetlens.operators import battery, flights, nearest, radio, tracks
from fleetlens.plans import sql_parts as sql
from fleetlens.sources.dataset import read_table, table_path
from fleetlens.sources.scratch import new_run_folder

_TRACK = "WINDOW track AS (PARTITION BY drone_id ORDER BY time)"

_IN_FLIGHTS = f"""(
    SELECT *, count(*) FILTER (pause > 900) OVER track AS flight
    FROM (SELECT *, time - lag(time) OVER track AS pause FROM {sql.READINGS_SQL} {_TRACK}) {_TRACK}
)"""

_STEPS = f"""(
    SELECT drone_id, temperature, (battery - later) * 60 / seconds AS drain
    FROM (
        SELECT *, lead(battery) OVER track AS later, lead(time) OVER track - time AS seconds
        FROM {sql.READINGS_SQL} {_TRACK}
    )
    WHERE seconds BETWEEN 30 AND 120 AND 0 < later AND later <= battery AND battery <= 100
)"""


def _runs_sql(state_expr: str) -> str:
    return f"""(
        SELECT *, count(*) FILTER (changes) OVER track AS run FROM (
            SELECT *, ({state_expr}) IS DISTINCT FROM lag({state_expr}) OVER track AS changes,
                lag(battery) OVER track AS last_battery, lead(time) OVER track AS next_time
            FROM {sql.READINGS_SQL} {_TRACK}
        ) {_TRACK}
    )"""


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausibly fast position changes, caused by bad GPS fixes or drones sharing an ID."""
    return tracks.position_jumps(read_table(spark, data_dir, "telemetry_lake"))


POSITION_JUMPS_SQL = f"""
    WITH placed AS (SELECT * FROM {sql.READINGS_SQL} WHERE {sql.HAS_VALID_POSITION})
    SELECT b.msg_offset, a.msg_offset AS previous_offset, b.drone_id,
        {sql.metres("a", "b")} AS distance_m, distance_m / (b.time - a.time) AS speed
    FROM placed b ASOF JOIN placed a ON a.drone_id = b.drone_id AND b.time > a.time
    WHERE speed > 50
"""


def flight_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each drone's messages into flights, with distance, battery use and violations."""
    return flights.flight_sessions(read_table(spark, data_dir, "telemetry_lake"))


FLIGHT_SESSIONS_SQL = f"""
    WITH flown AS MATERIALIZED {_IN_FLIGHTS}, placed AS (SELECT * FROM flown WHERE {sql.HAS_VALID_POSITION}),
    legs AS (
        SELECT b.msg_offset, {sql.metres("a", "b")} AS leg FROM placed b ASOF JOIN placed a
            ON a.drone_id = b.drone_id AND a.flight = b.flight AND b.time > a.time
    )
    SELECT drone_id, min(time) AS start_time, max(time) AS end_time,
        arg_min(battery, time) AS start_battery, arg_max(battery, time) AS end_battery,
        count(*) AS readings, count(violation_code) AS violations,
        count(*) FILTER (battery = 0) AS failures, coalesce(sum(leg), 0) AS distance_m
    FROM flown LEFT JOIN legs USING (msg_offset) GROUP BY drone_id, flight
"""


def flight_endurance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate battery survival (Kaplan-Meier) by flight duration for each temperature band."""
    return flights.estimate_flight_endurance(
        read_table(spark, data_dir, "telemetry_lake")
    )


FLIGHT_ENDURANCE_SQL = f"""
    WITH flights AS (
        SELECT arg_min({sql.TEMPERATURE_BAND_EXPR}, time) AS band, min(time) FILTER (battery = 0) AS failed_at,
            floor((coalesce(failed_at, max(time)) - min(time)) / 60)::BIGINT AS minute
        FROM {_IN_FLIGHTS} GROUP BY drone_id, flight HAVING arg_min(battery, time) <> 0
    ), ends AS (
        SELECT band, minute,
            (sum(count(*)) OVER (PARTITION BY band ORDER BY minute DESC))::BIGINT AS at_risk,
            count(failed_at) AS failed, count(*) - count(failed_at) AS landed
        FROM flights GROUP BY band, minute
    )
    SELECT *, product(1 - failed / at_risk) OVER (PARTITION BY band ORDER BY minute) AS survival
    FROM ends
"""


def patrol_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute patrol visit counts and the gaps between visits for each grid cell."""
    return flights.compute_patrol_gaps(read_table(spark, data_dir, "telemetry_lake"))


PATROL_COVERAGE_GAPS_SQL = f"""
    WITH used AS (
        SELECT DISTINCT msg_offset, time, violation_code, {sql.CELL_COLUMNS_SQL} FROM telemetry_lake
        WHERE {sql.HAS_VALID_TIME} AND {sql.HAS_VALID_POSITION}
    )
    SELECT cell_y, cell_x, count(*) FILTER (pause > 900) + 1 AS visits,
        count(violation_code) AS violations, median(pause) FILTER (pause > 900) AS median_gap_s,
        max(pause) FILTER (pause > 900) AS longest_gap_s,
        (SELECT max(time) FROM used) - max(time) AS idle_s
    FROM (
        SELECT *, time - lag(time) OVER (PARTITION BY cell_y, cell_x ORDER BY time) AS pause
        FROM used
    )
    GROUP BY cell_y, cell_x
"""


def peak_airborne_drones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent flights per day, for dock and ingestion capacity planning."""
    return flights.compute_peak_concurrent_flights(
        read_table(spark, data_dir, "telemetry_lake")
    )


PEAK_AIRBORNE_DRONES_SQL = f"""
    WITH flights AS (
        SELECT min(time) AS up, max(time) AS down FROM {_IN_FLIGHTS} GROUP BY drone_id, flight
    ), daily AS (
        SELECT *, unnest(range(floor(up / 86400)::INT, floor(down / 86400)::INT + 1)) AS number
        FROM flights
    ), instants AS (
        SELECT number, instant, count(*) AS flights,
            count(*) FILTER (instant BETWEEN up AND down) AS airborne
        FROM (SELECT DISTINCT number, greatest(up, number * 86400) AS instant FROM daily)
        JOIN daily USING (number) GROUP BY ALL
    )
    SELECT DATE '1970-01-01' + number::INT AS day, flights, airborne AS peak, instant AS peak_time
    FROM instants
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY airborne DESC, instant) = 1
"""


def drone_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each drone's status history as an SCD Type 2 table."""
    lake = table_path(data_dir, "telemetry_lake")
    table = new_run_folder(spark, "status_history")
    return batch.build_status_history(spark, lake=lake, table=table)


DRONE_STATUS_HISTORY_SQL = f"""
    SELECT drone_id, run AS version, stat_message, min(time) AS valid_from,
        lead(min(time)) OVER (PARTITION BY drone_id ORDER BY run) AS valid_to, count(*) AS readings
    FROM {_runs_sql("stat_message")} GROUP BY drone_id, run, stat_message
"""


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive empty-battery messages into failure episodes."""
    return battery.failure_episodes(read_table(spark, data_dir, "telemetry_lake"))


FAILURE_EPISODES_SQL = f"""
    SELECT drone_id, min(time) AS start_time, max(time) AS end_time, count(*) AS readings,
        first({sql.TEMPERATURE_BAND_EXPR} ORDER BY time) AS band,
        first(last_battery ORDER BY time) AS battery_before,
        last(next_time ORDER BY time) AS recovered_time
    FROM {_runs_sql("battery = 0")} WHERE battery = 0 GROUP BY drone_id, run
"""


def battery_drain_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate battery drain rates by temperature band (cold, mild and hot)."""
    return battery.aggregate_drain_by_temperature(
        read_table(spark, data_dir, "telemetry_lake")
    )


BATTERY_DRAIN_BY_TEMPERATURE_SQL = f"""
    SELECT {sql.TEMPERATURE_BAND_EXPR} AS band, count(*) AS steps, count(DISTINCT drone_id) AS drones,
        avg(drain) AS mean_drain, median(drain) AS median_drain
    FROM {_STEPS} GROUP BY band
"""


def battery_drain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of drain rate on temperature per drone, to find worn batteries."""
    return battery.fit_drain_regressions(read_table(spark, data_dir, "telemetry_lake"))


BATTERY_DRAIN_MODEL_SQL = f"""
    WITH kept AS (SELECT * FROM {_STEPS} WHERE temperature BETWEEN -60 AND 90), fits AS (
        SELECT drone_id, count(*) AS steps, regr_slope(drain, temperature) AS slope,
            regr_intercept(drain, temperature - 15) AS drain_at_15
        FROM kept GROUP BY drone_id HAVING steps >= 30 AND count(DISTINCT temperature) > 1
    )
    SELECT fits.*, sqrt(avg(pow(drain - drain_at_15 - slope * (temperature - 15), 2))) AS rmse
    FROM fits JOIN kept USING (drone_id) GROUP BY ALL
"""


def radio_loss_by_drone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drone's percentage of logged messages never received, to find faulty radios."""
    logs = read_table(spark, data_dir, "drone_logs")
    return radio.compute_radio_loss(logs, read_table(spark, data_dir, "telemetry_lake"))


RADIO_LOSS_BY_DRONE_SQL = f"""
    WITH sent AS MATERIALIZED (
        SELECT DISTINCT {sql.MESSAGE_COLUMNS_SQL} FROM {sql.valid_messages_sql(sql.lines("drone_logs"))}
    ), missed AS (SELECT * FROM sent EXCEPT SELECT {sql.MESSAGE_COLUMNS_SQL} FROM telemetry_lake)
    SELECT drone_id, logged, coalesce(n, 0) AS lost, 100e0 * lost / logged AS lost_pct
    FROM (SELECT drone_id, count(*) AS logged FROM sent GROUP BY drone_id)
    LEFT JOIN (SELECT drone_id, count(*) AS n FROM missed GROUP BY drone_id) USING (drone_id)
"""


def radio_dead_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the districts with mid-flight radio dropouts, for relay placement."""
    return radio.find_dead_zones(read_table(spark, data_dir, "telemetry_lake"))


RADIO_DEAD_ZONES_SQL = f"""
    WITH readings AS {sql.READINGS_SQL}, moves AS (
        SELECT drone_id, readings AS here, lead(readings) OVER track AS there
        FROM readings WHERE {sql.HAS_VALID_POSITION} {_TRACK}
    ), shared_ids AS (
        SELECT drone_id, true AS shared FROM moves WHERE there.time - here.time <= 900
        GROUP BY drone_id HAVING count(*) < 4 * count(*) FILTER (
            {sql.metres("here", "there")} > 50 * (there.time - here.time)
        )
    ), steps AS (
        SELECT *, lead(time) OVER airframe - time AS pause
        FROM readings LEFT JOIN shared_ids USING (drone_id)
        WINDOW airframe AS (PARTITION BY drone_id, CASE WHEN shared AND {sql.HAS_VALID_POSITION}
            THEN [floor(drone_latitude)::INT, floor(drone_longitude)::INT] END ORDER BY time)
    ), districts AS (
        SELECT floor(drone_latitude * 100)::BIGINT AS cell_y,
            floor(drone_longitude * 100)::BIGINT AS cell_x, count(*) AS steps,
            count(shared) AS shared_steps, count(*) FILTER (pause > 150) AS dropouts,
            max(pause) AS longest_pause
        FROM steps WHERE pause <= 900 AND {sql.HAS_VALID_POSITION} GROUP BY cell_y, cell_x HAVING dropouts > 0
    )
    SELECT *, rank() OVER (ORDER BY assured_pct DESC) AS rank FROM (
        SELECT *, 100e0 * dropouts / steps AS dropout_pct,
            100 * (dropouts + 1.9208e0 - 1.96 * sqrt(dropouts * (1 - dropouts / steps) + 0.9604))
                / (steps + 3.8416e0) AS assured_pct
        FROM districts
    )
"""


def nearest_drone_to_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each alert, find the nearest other operational drone that could have confirmed it."""
    return nearest.find_nearest_drone_to_alert(
        read_table(spark, data_dir, "telemetry_lake")
    )


NEAREST_DRONE_TO_ALERT_SQL = f"""
    WITH used AS (SELECT DISTINCT * FROM telemetry_lake WHERE {sql.HAS_VALID_TIME} AND {sql.HAS_VALID_POSITION}),
    alerts AS (SELECT * FROM used WHERE violation_code = 4), latest AS (
        SELECT a.msg_offset, h.drone_id AS helper_id, h.msg_offset AS helper_offset, h.battery,
            {sql.metres("a", "h")} AS distance_m
        FROM alerts a JOIN used h ON h.time BETWEEN a.time - 120 AND a.time
        WHERE h.drone_id <> a.drone_id
        QUALIFY row_number() OVER (
            PARTITION BY a.msg_offset, h.drone_id ORDER BY h.time DESC, h.msg_offset
        ) = 1
    ), helpers AS (
        SELECT * FROM latest WHERE battery > 0 AND distance_m <= 2000
        QUALIFY row_number() OVER (PARTITION BY msg_offset ORDER BY distance_m, helper_id) = 1
    )
    SELECT msg_offset, drone_id, helper_id, helper_offset, distance_m
    FROM alerts LEFT JOIN helpers USING (msg_offset)
"""
