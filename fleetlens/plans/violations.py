"""Violation analytics: trends, hotspots, tickets and cases."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens import batch
from fleetlens.operators import cases, violations, zones
from fleetlens.plans import sql_parts as sql
from fleetlens.sources.dataset import read_table, table_path
from fleetlens.sources.scratch import new_run_folder

_BLOCKS = f"""(
    SELECT {sql.CELL_COLUMNS_SQL}, count(*) AS violations
    FROM telemetry_lake WHERE violation_code IS NOT NULL AND {sql.HAS_VALID_POSITION} GROUP BY ALL
)"""


def violation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily violations per code and compare rolling 7-day totals week over week."""
    return violations.violation_trend(read_table(spark, data_dir, "telemetry_lake"))


VIOLATION_TREND_SQL = f"""
    WITH days AS (
        SELECT violation_code, {sql.DAY_EXPR} AS day, count(*) AS violations
        FROM telemetry_lake WHERE violation_code IS NOT NULL AND {sql.HAS_VALID_TIME} GROUP BY ALL
    )
    SELECT violation_code, d.day, d.violations,
        100e0 * d.violations / sum(d.violations) OVER (PARTITION BY d.day) AS day_pct,
        sum(e.violations) FILTER (d.day - e.day < 7)::BIGINT AS last_7,
        sum(e.violations)::BIGINT - last_7 AS previous_7,
        100e0 * (last_7 - previous_7) / nullif(previous_7, 0) AS change_pct
    FROM days d JOIN days e USING (violation_code) WHERE d.day - e.day BETWEEN 0 AND 13
    GROUP BY violation_code, d.day, d.violations
"""


def patrol_yield_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the violation rate by local weekday and hour, for planning patrol shifts."""
    return violations.compute_patrol_yield(
        read_table(spark, data_dir, "telemetry_lake")
    )


PATROL_YIELD_BY_HOUR_SQL = f"""
    SELECT (isodow(sun_time) - 1)::INT AS weekday, hour(sun_time)::INT AS hour,
        count(*) AS messages, count(violation_code) AS violations,
        count(*) FILTER (violation_code = 4) AS alerts, count(*) FILTER (battery = 0) AS failures,
        100e0 * violations / messages AS violation_pct
    FROM (
        SELECT *, make_timestamp(floor(time + drone_longitude * 240)::BIGINT * 1000000) AS sun_time
        FROM telemetry_lake WHERE {sql.HAS_VALID_TIME} AND {sql.HAS_VALID_POSITION}
    )
    GROUP BY 1, 2
"""


def violation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 grid cells (street blocks) by violation count."""
    return violations.find_violation_hotspots(
        read_table(spark, data_dir, "telemetry_lake")
    )


VIOLATION_HOTSPOTS_SQL = f"""
    WITH placed AS (
        SELECT *, count(violation_code) OVER (PARTITION BY cell_y, cell_x, violation_code) AS alike
        FROM (SELECT *, {sql.CELL_COLUMNS_SQL} FROM telemetry_lake WHERE {sql.HAS_VALID_POSITION})
    )
    SELECT cell_y, cell_x,
        row_number() OVER (ORDER BY count(violation_code) DESC, cell_y, cell_x)::INT AS place,
        count(*) AS messages, count(violation_code) AS violations,
        count(DISTINCT drone_id) FILTER (violation_code IS NOT NULL) AS drones,
        first(violation_code ORDER BY alike DESC, violation_code) AS top_code
    FROM placed GROUP BY cell_y, cell_x HAVING violations > 0 QUALIFY place <= 100
"""


def violation_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per drone and code across the lake, flat store and history topic."""
    table_names = ("telemetry_lake", "flat_records", "history_topic")
    return violations.count_violations_by_source(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


VIOLATION_LEDGER_SQL = f"""
    SELECT drone_id, violation_code, count(*) FILTER (store = 'lake') AS in_lake,
        count(*) FILTER (store = 'flat') AS in_flat,
        count(*) FILTER (store = 'history') AS in_history, count(*) AS total
    FROM (
        SELECT drone_id, violation_code, 'lake' AS store FROM telemetry_lake
        UNION ALL SELECT drone_id, violation_code, 'flat' FROM {sql.FLAT_RECORDS_SQL} WHERE well_formed
        UNION ALL SELECT drone_id, violation_code, 'history'
        FROM {sql.decode_history_sql("history_topic")} WHERE well_formed
    )
    WHERE violation_code IS NOT NULL GROUP BY drone_id, violation_code
"""


def violation_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ticket table with one row per distinct violation, joined to its photo evidence."""
    lake_path = table_path(data_dir, "telemetry_lake")
    photos_path = table_path(data_dir, "photo_files")
    output_dir = new_run_folder(spark, "violation_tickets")
    return batch.build_tickets(
        spark, lake=lake_path, photos=photos_path, table=output_dir
    ).drop("photo")


VIOLATION_TICKETS_SQL = f"""
    SELECT ticket_id, drone_id, time, drone_latitude, drone_longitude, violation_code, image,
        CASE WHEN image IS NULL THEN 'none' WHEN content IS NULL THEN 'missing'
            WHEN octet_length(content) = 0 THEN 'empty' ELSE 'photo' END AS evidence,
        CASE WHEN evidence = 'photo' THEN md5(content) END AS photo_md5
    FROM (
        SELECT min(msg_offset) AS ticket_id, {sql.MESSAGE_COLUMNS_SQL}
        FROM telemetry_lake WHERE violation_code IS NOT NULL GROUP BY ALL
    )
    LEFT JOIN photo_files ON file_name = {sql.PHOTO_NAME_EXPR}
"""


def violation_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of up to 50 violations per code for manual review."""
    return violations.sample_violations_for_review(
        read_table(spark, data_dir, "telemetry_lake")
    )


VIOLATION_REVIEW_SAMPLE_SQL = """
    SELECT msg_offset, violation_code, drone_id, time, image,
        count(*) OVER code AS population, population / least(population, 50) AS weight
    FROM (SELECT DISTINCT * FROM telemetry_lake WHERE violation_code IS NOT NULL)
    WINDOW code AS (PARTITION BY violation_code)
    QUALIFY row_number() OVER (code ORDER BY md5('1:' || msg_offset), msg_offset) <= 50
"""


def violation_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster repeated sightings of the same violation into a case, so it is handled only once."""
    return cases.violation_cases(read_table(spark, data_dir, "telemetry_lake"))


VIOLATION_CASES_SQL = f"""
    WITH RECURSIVE nodes AS MATERIALIZED (
        SELECT DISTINCT msg_offset AS node, * FROM telemetry_lake
        WHERE violation_code IS NOT NULL AND {sql.HAS_VALID_TIME} AND {sql.HAS_VALID_POSITION}
    ), links AS MATERIALIZED (
        SELECT one.node AS a, other.node AS b FROM nodes one JOIN nodes other USING (violation_code)
        WHERE abs(one.time - other.time) <= 1800 AND {sql.metres("one", "other")} <= 30
    ), {sql.CONNECTED_COMPONENTS_CTE}
    SELECT msg_offset, component AS case_id, count(*) OVER (PARTITION BY component) AS sightings,
        count(DISTINCT drone_id) OVER (PARTITION BY component) AS drones
    FROM nodes JOIN components USING (node)
"""


def violation_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with high violation counts into enforcement zones."""
    return zones.cluster_violation_zones(read_table(spark, data_dir, "telemetry_lake"))


VIOLATION_ZONES_SQL = f"""
    WITH RECURSIVE nodes AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY cell_y, cell_x) AS node
        FROM {_BLOCKS} WHERE violations >= 3
    ), links AS MATERIALIZED (
        SELECT one.node AS a, other.node AS b FROM nodes one JOIN nodes other
            ON other.cell_y BETWEEN one.cell_y - 1 AND one.cell_y + 1
            AND other.cell_x BETWEEN one.cell_x - 1 AND one.cell_x + 1
    ), {sql.CONNECTED_COMPONENTS_CTE}
    SELECT cell_y, cell_x, violations, arg_min(cell_y, node) OVER area AS zone_y,
        arg_min(cell_x, node) OVER area AS zone_x, count(*) OVER area AS zone_cells,
        (sum(violations) OVER area)::BIGINT AS zone_violations
    FROM nodes JOIN components USING (node) WINDOW area AS (PARTITION BY component)
"""


def dock_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to 20 charging dock sites, each covering the most remaining violations."""
    return zones.select_dock_sites(read_table(spark, data_dir, "telemetry_lake"))


DOCK_PLACEMENT_SQL = f"""
    WITH RECURSIVE blocks AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY cell_y, cell_x) AS id FROM {_BLOCKS}
    ), covers AS MATERIALIZED (
        SELECT site.cell_y, site.cell_x, b.id, b.violations FROM blocks site JOIN blocks b
            ON b.cell_y BETWEEN site.cell_y - 5 AND site.cell_y + 5
            AND b.cell_x BETWEEN site.cell_x - 5 AND site.cell_x + 5
    ), docks(dock, cell_y, cell_x, gained, covered, done) AS (
        SELECT 0, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT, []::BIGINT[]
        UNION ALL (
            SELECT dock + 1, c.cell_y, c.cell_x, sum(violations)::BIGINT AS gain,
                covered + gain, any_value(done) || list(id)
            FROM docks JOIN covers c ON dock < 20 AND NOT list_contains(done, id)
            GROUP BY dock, covered, c.cell_y, c.cell_x
            ORDER BY gain DESC, c.cell_y, c.cell_x LIMIT 1
        )
    )
    SELECT * EXCLUDE (done) FROM docks WHERE dock > 0
"""
