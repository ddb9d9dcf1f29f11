"""DuckDB reference queries for the plans in ``batch_jobs``."""

from climalert.plans.common_sql import (
    ALERT_COLUMNS,
    TEMPERATURE_BREACH,
    HUMIDITY_BREACH,
    LOG_AVERAGES,
    LOGGED_READINGS,
    MATCH_CONDITION,
    RANGES,
    READINGS,
    parse_bound,
    reading_alerts_from,
)

# The plan also returns the messages' random keys.
PUBLISHED_READINGS = """
WITH fields AS (
    SELECT sensor_id, strftime(reading_time, '%Y-%m-%d %H:%M:%S') AS time_text, temperature,
        humidity
    FROM sensor_readings
)
SELECT json_object(
    'sensor_id', sensor_id, 'timestamp', time_text, 'temperature', temperature, 'humidity', humidity
)::VARCHAR AS msg_value, *
FROM fields
"""

TYPED_RULES = f"""
SELECT CASE WHEN regexp_full_match(id, ' *[+-]?[0-9]+ *') THEN try_cast(id AS INTEGER) END AS id,
    {parse_bound("humidity_min")} AS humidity_min, {parse_bound("humidity_max")} AS humidity_max,
    {parse_bound("temperature_min")} AS temperature_min, {parse_bound("temperature_max")} AS temperature_max,
    nullif(code, '') AS code, nullif(message, '') AS message
FROM alert_rules
"""

QUARANTINED_RECORDS = f"""
WITH {READINGS}
SELECT msg_partition, msg_offset,
    CASE
        WHEN msg_value IS NULL THEN 'null_value'
        WHEN text IS NULL THEN 'bad_utf8'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN coalesce(json_type(doc, '$.timestamp'), 'NULL') = 'NULL' THEN 'no_timestamp'
        ELSE 'bad_timestamp'
    END AS reason,
    msg_value
FROM decoded WHERE event_time IS NULL
"""

WINDOW_ALERT_HISTORY = f"""
WITH {LOG_AVERAGES}, {RANGES}
SELECT window_start::DATE AS alert_date, {ALERT_COLUMNS}, metric, rule_id
FROM averages JOIN ranges ON {MATCH_CONDITION}
"""

READING_ALERT_HISTORY = f"""
SELECT metric || '_alerts' AS topic, sensor_id AS building_id, reading_time, alert
FROM {reading_alerts_from("sensor_readings")}
"""

ROLLUPS = f"""
WITH {LOGGED_READINGS}
SELECT grain, sensor_id, date_trunc(grain, reading_time) AS period_start, count(*) AS readings,
    min(temperature) AS t_min, avg(temperature) AS t_avg, max(temperature) AS t_max,
    min(humidity) AS h_min, avg(humidity) AS h_avg, max(humidity) AS h_max,
    count(*) FILTER ({TEMPERATURE_BREACH}) AS temperature_alerts,
    count(*) FILTER ({HUMIDITY_BREACH}) AS humidity_alerts
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM logged) GROUP BY ALL
"""

MERGED_HISTORY = f"""
WITH {READINGS}, {LOGGED_READINGS}, history AS (
    SELECT sensor_id, date_trunc('second', reading_time) AS event_time, temperature, humidity
    FROM logged
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, event_time
        ORDER BY temperature DESC NULLS LAST, humidity DESC NULLS LAST
    ) = 1
), sent AS (
    SELECT sensor_id, event_time, temperature, humidity FROM readings WHERE sensor_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, event_time
        ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
    ) = 1
)
SELECT *, 'kept' AS outcome FROM history ANTI JOIN sent USING (sensor_id, event_time)
UNION ALL SELECT *, 'inserted' FROM sent ANTI JOIN history USING (sensor_id, event_time)
UNION ALL SELECT *, 'replaced' FROM sent SEMI JOIN history USING (sensor_id, event_time)
"""

RETAINED_READINGS = f"""
WITH flagged AS (
    SELECT *, {TEMPERATURE_BREACH} OR {HUMIDITY_BREACH} AS alerting FROM sensor_readings
), recent AS (
    SELECT DISTINCT reading_time::DATE AS day FROM flagged WHERE reading_time IS NOT NULL
    ORDER BY day DESC LIMIT 3
), judged AS (
    SELECT sensor_id, reading_time, temperature, humidity,
        CASE
            WHEN reading_time IS NULL THEN 'undated'
            WHEN reading_time::DATE IN (SELECT day FROM recent) THEN 'recent'
            WHEN alerting THEN 'alert'
            WHEN EXISTS (
                SELECT 1 FROM flagged AS other
                WHERE other.alerting AND other.sensor_id = own.sensor_id
                    AND other.reading_time >= own.reading_time - INTERVAL 60 SECOND
                    AND other.reading_time <= own.reading_time + INTERVAL 60 SECOND
            ) THEN 'context'
        END AS kept_as
    FROM flagged AS own
)
SELECT * FROM judged WHERE kept_as IS NOT NULL
"""

PROPOSED_RULES = f"""
WITH {LOG_AVERAGES}, measured AS (
    SELECT 'humidity' AS metric, h_avg AS average FROM averages WHERE h_avg IS NOT NULL
    UNION ALL
    SELECT 'temperature', t_avg FROM averages WHERE t_avg IS NOT NULL
), limits AS (
    SELECT metric, floor(list(average ORDER BY average)[(count(*) + 19) // 20]) AS low,
        ceil(list(average ORDER BY average)[(19 * count(*) + 19) // 20]) AS high
    FROM measured GROUP BY metric
), rules AS (
    SELECT id, metric, word, coalesce(bottom, high) AS above, coalesce(top, low) AS below
    FROM limits JOIN (VALUES
        (1, 'humidity', 'Drier', 0, NULL), (2, 'humidity', 'Wetter', NULL, 100),
        (3, 'temperature', 'Colder', -300, NULL), (4, 'temperature', 'Hotter', NULL, 300)
    ) AS kinds(id, metric, word, bottom, top) USING (metric)
)
SELECT id,
    if(metric = 'humidity', above, -999) AS humidity_min,
    if(metric = 'humidity', below, -999) AS humidity_max,
    if(metric = 'temperature', above, -999) AS temperature_min,
    if(metric = 'temperature', below, -999) AS temperature_max,
    (100 + id)::VARCHAR AS code, word || ' than usual for this site' AS message,
    (
        SELECT count(*) FROM measured
        WHERE measured.metric = rules.metric AND above < average AND average < below
    ) AS windows
FROM rules
"""
