"""Shared SQL fragments for the DuckDB reference queries that the plans are tested against.

The queries favor clarity over scalability. They expect each snapshot table to be registered as a
view with the same name. The query constants here are CTEs for use in a ``WITH`` clause.
"""

DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
ZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def json_documents(table: str) -> str:
    """Build a subquery adding the decoded value as ``text``, and as ``doc`` if a JSON object."""
    return f"""(
        SELECT *, CASE WHEN json_type(try_cast(text AS JSON)) = 'OBJECT' THEN text::JSON END AS doc
        FROM (SELECT *, try(decode(msg_value)) AS text FROM {table})
    )"""


def integer_field(name: str, sql_type: str) -> str:
    """Build SQL to extract a field of ``doc`` if it is an integer that fits ``sql_type``."""
    return (
        f"CASE WHEN json_type(doc, '$.{name}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast(doc ->> '$.{name}' AS {sql_type}) END"
    )


def number_field(name: str) -> str:
    """Build SQL to extract a field of ``doc`` if it is a number."""
    return (
        f"CASE WHEN json_type(doc, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN try_cast(doc ->> '$.{name}' AS DOUBLE) END"
    )


def text_field(name: str) -> str:
    """Build SQL to extract a field of ``doc`` if it is a string."""
    return (
        f"CASE WHEN json_type(doc, '$.{name}') = 'VARCHAR' THEN doc ->> '$.{name}' END"
    )


def parse_timestamp(expr: str, pattern: str) -> str:
    """Build SQL to parse a string into a UTC timestamp if it fully matches ``pattern``."""
    local_time = f"try_cast(regexp_replace({expr}, '{ZONE_PATTERN}$', '') AS TIMESTAMP)"
    utc_offset = rf"try_cast(ltrim(regexp_extract({expr}, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL)"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') "
        f"THEN {local_time} - coalesce({utc_offset}, INTERVAL 0 SECOND) END"
    )


def iso_field(name: str) -> str:
    """Build SQL to parse a field of ``doc`` if it is an ISO 8601 timestamp with a time zone."""
    return parse_timestamp(
        text_field(name), rf"{DATE_PATTERN}T{TIME_PATTERN}(\.\d+)?{ZONE_PATTERN}"
    )


def parse_bound(column: str) -> str:
    """Build SQL to parse a rule bound as a finite number."""
    return (
        rf"CASE WHEN regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') "
        f"AND isfinite(try_cast({column} AS DOUBLE)) THEN try_cast({column} AS DOUBLE) END"
    )


def rule_ranges(table: str) -> str:
    """Build a subquery that unpivots a rule table into one range per rule and metric."""
    metric_queries = [f"""SELECT id AS rule_id, code, message, '{metric}' AS metric,
            {metric}_min AS low_cell, {metric}_max AS high_cell,
            {parse_bound(f"{metric}_min")} AS low, {parse_bound(f"{metric}_max")} AS high
        FROM {table}""" for metric in ("temperature", "humidity")]
    return f"({' UNION ALL '.join(metric_queries)})"


def assign_windows(table: str, time_column: str, slide_seconds: int = 30) -> str:
    """Build a subquery that assigns each row to its two sliding windows, each two slides long."""
    slide = f"INTERVAL {slide_seconds} SECOND"
    return f"""(
        SELECT *, time_bucket({slide}, {time_column}) - back * {slide} AS window_start,
            window_start + 2 * {slide} AS window_end
        FROM (SELECT *, unnest([0, 1]) AS back FROM {table} WHERE {time_column} IS NOT NULL)
    )"""


AVERAGES = "avg(temperature) AS t_avg, avg(humidity) AS h_avg"
ALERT_COLUMNS = "window_start, window_end, t_avg, h_avg, code, message"
MATCH_CONDITION = """(metric = 'temperature' AND low < t_avg AND t_avg < high
    OR metric = 'humidity' AND low < h_avg AND h_avg < high)"""
TEMPERATURE_BREACH = "coalesce(temperature > 40, false)"
HUMIDITY_BREACH = "coalesce(humidity < 20 OR humidity > 80, false)"

RANGES = f"ranges AS {rule_ranges('alert_rules')}"

READINGS = rf"""decoded AS (
    SELECT *,
        {integer_field("sensor_id", "BIGINT")} AS sensor_id,
        {text_field("timestamp")} AS time_text,
        {parse_timestamp("time_text", f"{DATE_PATTERN} {TIME_PATTERN}")} AS event_time,
        {parse_timestamp("trim(time_text, ' ')", rf"{DATE_PATTERN}([ T]{TIME_PATTERN}(\.\d+)?{ZONE_PATTERN}?)?")} AS lenient_time,
        {integer_field("temperature", "INTEGER")} AS temperature,
        {integer_field("humidity", "INTEGER")} AS humidity,
        CASE WHEN msg_time::DATE = max(msg_time::DATE) OVER () THEN 2 ELSE 1 END AS delivery
    FROM {json_documents("sensor_messages")}
), readings AS (SELECT * FROM decoded WHERE event_time IS NOT NULL)"""

TOPIC_AVERAGES = f"""{READINGS}, averages AS (
    SELECT window_start, window_end, {AVERAGES}, count(*) AS readings
    FROM {assign_windows("readings", "event_time")} GROUP BY ALL
)"""

LOG_AVERAGES = f"""averages AS (
    SELECT window_start, window_end, {AVERAGES}
    FROM {assign_windows("sensor_readings", "reading_time")} GROUP BY ALL
)"""

LOGGED_READINGS = """logged AS (
    SELECT * FROM sensor_readings WHERE sensor_id IS NOT NULL AND reading_time IS NOT NULL
)"""

WINDOW_ALERTS = f"""published AS (
    SELECT *, {iso_field("window.start")} AS window_start, {iso_field("window.end")} AS window_end,
        {number_field("t_avg")} AS t_avg, {number_field("h_avg")} AS h_avg,
        {text_field("code")} AS code, {text_field("message")} AS message,
        {iso_field("timestamp")} AS processed_at
    FROM {json_documents("window_alert_messages")}
), usable AS (
    SELECT * FROM published
    WHERE code IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL
)"""

READING_ALERTS = f"""sent AS (
    SELECT *, {integer_field("building_id", "BIGINT")} AS building_id,
        {text_field("alert")} AS alert
    FROM {json_documents("reading_alert_messages")} WHERE doc IS NOT NULL
), alerts AS (SELECT * FROM sent WHERE building_id IS NOT NULL)"""

_CELL_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

EVENTS = f"""split AS (
    SELECT file_name, [
        CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN [parts.id, parts.stamp, parts.name]
    ] AS cells
    FROM (
        SELECT file_name,
            regexp_extract(line_text, '^{_CELL_PATTERN},{_CELL_PATTERN},{_CELL_PATTERN}$', ['id', 'stamp', 'name']) AS parts
        FROM event_lines WHERE line_no <> 1
    )
), events AS (
    SELECT file_name,
        CASE WHEN regexp_full_match(cells[1], '[+-]?[0-9]+')
            THEN try_cast(cells[1] AS INTEGER) END AS id,
        {parse_timestamp("cells[2]", f"{DATE_PATTERN} {TIME_PATTERN}")} AS event_time,
        nullif(cells[3], '') AS event_value
    FROM split WHERE event_time IS NOT NULL
)"""


def reading_alerts_from(table: str) -> str:
    """Build a subquery with one row for each single-reading alert that a table's rows trigger."""
    return f"""(
        SELECT *, 'temperature' AS metric, temperature AS measured,
            'Temperature too high: ' || temperature || ' C' AS alert
        FROM {table} WHERE {TEMPERATURE_BREACH}
        UNION ALL
        SELECT *, 'humidity', humidity, 'Humidity out of range: ' || humidity || '%'
        FROM {table} WHERE {HUMIDITY_BREACH}
    )"""
