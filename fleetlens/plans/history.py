"""Query plans for historical tickets: archiving, decoding, audits and address analysis."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import history
from fleetlens.operators.decoding import decode_history
from fleetlens.plans import sql_parts as sql
from fleetlens.sources.dataset import read_table, table_path
from fleetlens.sources.scratch import new_run_folder
from fleetlens.streaming.history import HistoryArchive


def history_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the history topic into a new CSV archive and return the archive's contents."""
    topic = table_path(data_dir, "history_topic")
    archive = new_run_folder(spark, "history_archive")
    return HistoryArchive(spark, topic=topic, archive=archive).catch_up()


HISTORY_ARCHIVE_SQL = """
    SELECT nullif(msg_key, '') AS msg_key, nullif(payload, '') AS payload FROM history_topic
"""


def history_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse history lines into typed columns and flag malformed records."""
    records = read_table(spark, data_dir, "history_topic").select(
        "msg_offset", "payload"
    )
    return decode_history(records).drop("payload")


HISTORY_DECODE_SQL = f"""
    SELECT * EXCLUDE (arrived_at, msg_key, payload) FROM {sql.decode_history_sql("history_topic")}
"""


def history_top_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten addresses with the most violations of each code."""
    return history.get_top_addresses(read_table(spark, data_dir, "history_topic"))


HISTORY_TOP_ADDRESSES_SQL = f"""
    SELECT violation_code, address,
        row_number() OVER (PARTITION BY violation_code ORDER BY count(*) DESC, address)::INT
            AS place,
        count(*) AS violations, count(DISTINCT drone_id) AS drones
    FROM {sql.ADDRESS_RECORDS_SQL} WHERE violation_code IS NOT NULL
    GROUP BY violation_code, address QUALIFY place <= 10
"""


def history_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit history files before loading: count lines by validity and detect duplicate files."""
    return history.audit_history_files(read_table(spark, data_dir, "history_files"))


HISTORY_LOAD_AUDIT_SQL = f"""
    WITH data AS (SELECT * FROM {sql.decode_history_sql(sql.lines("history_files"))} WHERE line_number > 1),
    files AS (
        SELECT file_name, count(payload) AS data_lines, count(*) FILTER (well_formed) AS good,
            count(*) FILTER (trim(payload, ' ') = '') AS blank,
            list(payload ORDER BY line_number) AS body
        FROM history_files LEFT JOIN data USING (file_name) GROUP BY file_name
    )
    SELECT file_name, data_lines, good AS well_formed, blank, data_lines - good - blank AS damaged,
        CASE WHEN data_lines > 0
            THEN nullif(min(file_name) OVER (PARTITION BY body), file_name) END AS copy_of
    FROM files
"""


def address_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the misspellings of each address under its most common spelling."""
    return history.group_address_variants(read_table(spark, data_dir, "history_topic"))


ADDRESS_VARIANT_GROUPS_SQL = f"""
    WITH RECURSIVE nodes AS MATERIALIZED (
        SELECT address AS node, count(*) AS records,
            regexp_replace(address, '[^0-9]', '', 'g') AS digits
        FROM {sql.ADDRESS_RECORDS_SQL} GROUP BY address
    ), edits AS MATERIALIZED (
        SELECT long.node AS a, short.node AS b FROM nodes long JOIN nodes short USING (digits)
        WHERE length(a) - length(b) IN (0, 1) AND list_bool_or([
            left(a, i) = left(b, i) AND a[i + 2:] = b[i + 2 - length(a) + length(b):]
            FOR i IN range(length(a))
        ])
    ), links AS (SELECT a, b FROM edits UNION SELECT b, a FROM edits),
    {sql.CONNECTED_COMPONENTS_CTE}
    SELECT node AS address, records,
        first(node) OVER (PARTITION BY component ORDER BY records DESC, node) AS canonical,
        count(*) OVER (PARTITION BY component) AS variants,
        sum(records) OVER (PARTITION BY component)::BIGINT AS group_records
    FROM nodes JOIN components USING (node)
"""
