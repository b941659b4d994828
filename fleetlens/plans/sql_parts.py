"""SQL fragments shared by the DuckDB queries."""

from fleetlens.schemas import (
    FLAT_FIELDS,
    MESSAGE_FIELDS,
    OPTIONAL_FIELDS,
    REQUIRED_FIELDS,
)

MESSAGE_COLUMNS_SQL = ", ".join(MESSAGE_FIELDS)
HAS_VALID_TIME = "(time >= 1e9 AND time < 4e9)"
HAS_VALID_POSITION = """(abs(drone_latitude) <= 90 AND abs(drone_longitude) <= 180
    AND NOT (drone_latitude = 0 AND drone_longitude = 0))"""
DAY_EXPR = (
    f"CASE WHEN {HAS_VALID_TIME} THEN DATE '1970-01-01' + floor(time / 86400)::INT END"
)
LAG_EXPR = "(epoch_us(arrived_at) / 1e6 - time)"
CELL_COLUMNS_SQL = """floor(drone_latitude * 1000)::BIGINT AS cell_y,
    floor(drone_longitude * 1000)::BIGINT AS cell_x"""
TEMPERATURE_BAND_EXPR = "CASE WHEN temperature < 10 THEN 'Cold' WHEN temperature > 20 THEN 'Hot' ELSE 'Mild' END"
HEMISPHERE_EXPR = """CASE WHEN drone_latitude > 0 THEN 'Hemisphere_nord'
    WHEN drone_latitude < 0 THEN 'Hemisphere_sud' ELSE 'Equator' END"""
PHOTO_KEY_EXPR = (
    "CASE WHEN image = floor(image) THEN TRY_CAST(image AS HUGEINT)::VARCHAR END"
)
PHOTO_NAME_EXPR = f"({PHOTO_KEY_EXPR} || '.jpg')"
IS_STORABLE = (
    "payload IS NOT NULL AND regexp_full_match(msg_key, '[A-Za-z0-9._-]{1,200}')"
)

READINGS_SQL = f"""(
    SELECT * FROM telemetry_lake WHERE {HAS_VALID_TIME}
    QUALIFY row_number() OVER (PARTITION BY drone_id, time ORDER BY msg_offset) = 1
)"""

_JSON_STRING_PATTERN = r'"(?:[^"\\]|\\.)*"'
_MAX_JSON_DEPTH = 8
_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"


def metres(start: str, end: str) -> str:
    """Return SQL for the great-circle distance in metres between two row or struct positions."""
    return f"""2 * 6371000 * atan2(sqrt(
        pow(sin(radians({end}.drone_latitude - {start}.drone_latitude) / 2), 2)
        + cos(radians({start}.drone_latitude)) * cos(radians({end}.drone_latitude))
        * pow(sin(radians({end}.drone_longitude - {start}.drone_longitude) / 2), 2)), sqrt(
        pow(sin(radians({end}.drone_latitude + {start}.drone_latitude) / 2), 2)
        + cos(radians({start}.drone_latitude)) * cos(radians({end}.drone_latitude))
        * pow(cos(radians({end}.drone_longitude - {start}.drone_longitude) / 2), 2)))"""


def json_members_sql(source: str) -> str:
    """Return SQL adding the keys (`names`) and values (`texts`) of any leading JSON object in `payload`."""
    object_pattern = rf'\{{(?:{_JSON_STRING_PATTERN}|[^"{{}}])*\}}'
    for _ in range(_MAX_JSON_DEPTH):
        object_pattern = rf'\{{(?:{_JSON_STRING_PATTERN}|[^"{{}}]|{object_pattern})*\}}'
    return rf"""(
        SELECT * EXCLUDE (head, object), json_keys(object) AS names,
            json_extract(object, '$.*')::JSON[] AS texts
        FROM (
            SELECT *, CASE WHEN json_valid(head) AND NOT regexp_matches(
                regexp_replace(head, '{_JSON_STRING_PATTERN}', '0', 'g'), '(?i)nan|inf|,\s*[\]}}]'
            ) THEN head END AS object
            FROM (SELECT *, regexp_extract(payload, '^[ \t\r\n]*{object_pattern}') AS head FROM {source})
        )
    )"""


def decoded(source: str) -> str:
    """Return SQL adding the nine message fields parsed from `payload` and a `reject_reason`."""
    raw_columns = ", ".join(
        f"nullif(texts[-list_position(list_reverse(names), '{name}')]::VARCHAR, 'null') AS {name}"
        for name in MESSAGE_FIELDS
    )
    numeric_columns = ", ".join(
        f"TRY_CAST({name} AS DOUBLE) AS {name}" for name in MESSAGE_FIELDS
    )
    has_wrong_type = " OR ".join(
        f"NOT regexp_matches({name}, '^[-0-9]')" for name in MESSAGE_FIELDS
    )
    has_missing_field = " OR ".join(f"{name} IS NULL" for name in REQUIRED_FIELDS)
    return f"""(
        SELECT * EXCLUDE (names, texts) REPLACE ({numeric_columns}),
            CASE WHEN names IS NULL THEN 'malformed' WHEN {has_wrong_type} THEN 'wrong_type'
                WHEN {has_missing_field} THEN 'missing_field' END AS reject_reason
        FROM (SELECT *, {raw_columns} FROM {json_members_sql(source)})
    )"""


def valid_messages_sql(source: str) -> str:
    """Return SQL selecting the valid messages in `source`, with their nine parsed fields."""
    return f"(SELECT * EXCLUDE (reject_reason) FROM {decoded(source)} WHERE reject_reason IS NULL)"


def lines(files_table: str) -> str:
    """Return SQL exploding text files into one (`file_name`, `line_number`, `payload`) row per line."""
    return rf"""(
        SELECT file_name, generate_subscripts(parts, 1) AS line_number, unnest(parts) AS payload
        FROM (
            SELECT file_name, regexp_split_to_array(
                regexp_replace(content, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n'
            ) AS parts
            FROM {files_table} WHERE content <> ''
        )
    )"""


def _is_number_sql(index: int) -> str:
    return f"regexp_full_match(parts[{index}], '{_NUMBER_PATTERN}')"


def _parse_number_sql(index: int) -> str:
    return (
        f"CASE WHEN {_is_number_sql(index)} THEN TRY_CAST(parts[{index}] AS DOUBLE) END"
    )


def _split_fields_sql(source: str, column: str) -> str:
    return f"(SELECT *, [trim(part, ' ') FOR part IN split({column}, ';')] AS parts FROM {source})"


def decode_history_sql(source: str) -> str:
    """Return SQL adding the four history fields parsed from `payload` and a `well_formed` flag."""
    return f"""(
        SELECT * EXCLUDE (parts), {_parse_number_sql(1)} AS drone_id, {_parse_number_sql(2)} AS stat_message,
            nullif(parts[3], '') AS address, {_parse_number_sql(4)} AS violation_code,
            coalesce(len(parts) = 4 AND {_is_number_sql(1)} AND {_is_number_sql(2)}
                AND (parts[4] = '' OR {_is_number_sql(4)}), false) AS well_formed
        FROM {_split_fields_sql(source, "payload")}
    )"""


def _decode_flat_sql() -> str:
    indexed_fields = list(enumerate(FLAT_FIELDS, start=1))
    numeric_columns = ", ".join(
        f"{_parse_number_sql(index)} AS {name}" for index, name in indexed_fields
    )
    is_well_formed = " AND ".join(
        f"({_is_number_sql(index)} OR {name in OPTIONAL_FIELDS} AND parts[{index}] = 'None')"
        for index, name in indexed_fields
    )
    return f"""(
        SELECT line_id, {numeric_columns}, coalesce({is_well_formed}, false) AS well_formed
        FROM {_split_fields_sql("flat_records", "line")}
    )"""


STREAMED_MESSAGES_SQL = valid_messages_sql("iot_topic")
FLAT_RECORDS_SQL = _decode_flat_sql()
ADDRESS_RECORDS_SQL = f"""(
    SELECT * REPLACE (lower(regexp_replace(address, ' +', ' ', 'g')) AS address)
    FROM {decode_history_sql("history_topic")} WHERE well_formed AND address IS NOT NULL
)"""


def fixed_point_sql(expr: str, decimals: int = 6) -> str:
    """Return SQL formatting a double as a fixed-point string.

    The value is rounded from its shortest decimal representation, with ties away from zero.
    """
    return f"""(CASE WHEN signbit({expr}) THEN '-' ELSE '' END
        || CASE WHEN isinf({expr}) THEN 'Infinity'
            ELSE TRY_CAST(abs({expr})::VARCHAR AS DECIMAL(38, {decimals}))::VARCHAR END)"""


def fleet_report_sql(messages: str) -> str:
    """Return SQL computing the five fleet report metrics over `messages`."""
    return f"""
        WITH m AS MATERIALIZED (SELECT * FROM {messages}),
        v AS (SELECT * FROM m WHERE violation_code IS NOT NULL),
        counts(question, label, n, code) AS (
            SELECT 1, {fixed_point_sql("violation_code + 0")} AS name, count(*), min(violation_code)
            FROM v GROUP BY name
            UNION ALL SELECT 2, 'Hemisphere_nord', count(*), 0 FROM v WHERE drone_latitude > 0
            UNION ALL SELECT 2, 'Hemisphere_sud', count(*), 0 FROM v WHERE drone_latitude < 0
            UNION ALL SELECT 3, 'Cold', count(*), 0 FROM m WHERE battery = 0 AND temperature < 10
            UNION ALL SELECT 3, 'Hot', count(*), 0 FROM m WHERE battery = 0 AND temperature > 20
            UNION ALL SELECT 4, 'low_battery', count(*), 0 FROM m WHERE battery = 0
            UNION ALL SELECT 5, 'id:' || {fixed_point_sql("drone_id + 0")} AS name,
                count(*) FILTER (battery = 0), 0
            FROM m GROUP BY name
        )
        SELECT question, label, n,
            100e0 * n / nullif(CASE WHEN question <= 2 THEN (SELECT count(*) FROM v)
                WHEN question = 4 THEN (SELECT count(*) FROM m) END, 0) AS pct,
            question <= 3 AND n > 0
                AND row_number() OVER (PARTITION BY question ORDER BY n DESC, code, label) = 1
                AS winner
        FROM counts
    """


# Label each node with the smallest reachable node. Requires `nodes(node)` and symmetric `links(a, b)`.
CONNECTED_COMPONENTS_CTE = """
    reach(node, other) AS (
        SELECT node, node FROM nodes
        UNION SELECT links.b, reach.other FROM reach JOIN links ON links.a = reach.node
    ),
    components AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
"""
