"""DuckDB reference queries for the plans in ``messages``."""

from climalert.plans.common_sql import (
    ALERT_COLUMNS,
    LOGGED_READINGS,
    MATCH_CONDITION,
    RANGES,
    READING_ALERTS,
    READINGS,
    WINDOW_ALERTS,
    json_documents,
)

_NUMBER_PATTERN = r"-?\d+(\.\d+)?"

DECODED_READINGS = f"""
WITH {READINGS}
SELECT msg_partition, msg_offset, try(decode(msg_key)) AS msg_key, sensor_id, event_time,
    temperature, humidity
FROM decoded
"""

PARSED_TIMES = f"""
WITH {READINGS}
SELECT msg_partition, msg_offset, time_text, event_time AS exact_time, lenient_time
FROM decoded WHERE time_text IS NOT NULL
"""

DECODED_WINDOW_ALERTS = f"""
WITH {WINDOW_ALERTS}
SELECT msg_partition, msg_offset, {ALERT_COLUMNS}, processed_at FROM published WHERE doc IS NOT NULL
"""

DECODED_READING_ALERTS = f"""
WITH {READING_ALERTS}
SELECT topic, msg_partition, msg_offset, building_id, alert,
    CASE
        WHEN regexp_full_match(alert, 'Temperature too high: {_NUMBER_PATTERN} C') THEN 'temperature'
        WHEN regexp_full_match(alert, 'Humidity out of range: {_NUMBER_PATTERN}%') THEN 'humidity'
    END AS metric,
    CASE WHEN metric IS NOT NULL THEN regexp_extract(alert, '{_NUMBER_PATTERN}')::DOUBLE END AS measured
FROM sent
"""

ALERT_VERDICTS = f"""
WITH {WINDOW_ALERTS}, {RANGES}
SELECT msg_partition, msg_offset, code,
    CASE
        WHEN code IS NULL THEN 'unreadable'
        WHEN count(metric) = 0 THEN 'unknown_code'
        WHEN bool_or({MATCH_CONDITION}) THEN 'confirmed'
        ELSE 'out_of_range'
    END AS verdict
FROM published LEFT JOIN ranges USING (code) GROUP BY msg_partition, msg_offset, code
"""

PUBLICATION_DELAYS = f"""
WITH {WINDOW_ALERTS}, alerts AS (
    SELECT window_start, window_end, code, count(*) AS copies,
        (epoch_us(min(msg_time)) - epoch_us(window_end)) / 1e6 AS delay
    FROM usable GROUP BY window_start, window_end, code
)
SELECT window_start::DATE AS alert_date, code, count(*) AS alerts, sum(copies)::BIGINT AS messages,
    list_sort(list(delay))[ceil(0.5 * count(*))::BIGINT] AS median_delay,
    list_sort(list(delay))[ceil(0.95 * count(*))::BIGINT] AS p95_delay,
    max(delay) AS max_delay
FROM alerts GROUP BY alert_date, code
"""

OFFSET_AUDIT = """
WITH records AS (
    SELECT 'sensor_messages' AS source_table, * FROM sensor_messages
    UNION ALL SELECT 'window_alert_messages', * FROM window_alert_messages
    UNION ALL SELECT 'reading_alert_messages', * FROM reading_alert_messages
), compared AS (
    SELECT *, msg_offset > lag(msg_offset) OVER offsets + 1 AS hole,
        msg_time < lag(msg_time) OVER offsets AS reversal
    FROM records
    WINDOW offsets AS (PARTITION BY source_table, topic, msg_partition ORDER BY msg_offset)
)
SELECT source_table, topic, msg_partition, count(*) AS records, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, count(*) FILTER (hole) AS holes,
    max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
    count(*) FILTER (reversal) AS time_reversals,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM compared GROUP BY ALL
"""

FIELD_PROFILE = f"""
WITH fields AS (
    SELECT msg_time, field.key AS field_name,
        CASE field.type
            WHEN 'BIGINT' THEN 'integer'
            WHEN 'UBIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN if(regexp_full_match(field.value, '-?[0-9]+'), 'integer', 'decimal')
            WHEN 'VARCHAR' THEN 'string'
            ELSE lower(field.type)
        END AS json_type
    FROM {json_documents("sensor_messages")}, json_each(doc) AS field
)
SELECT field_name, json_type, count(*) AS records, min(msg_time) AS first_seen,
    max(msg_time) AS last_seen,
    field_name IN ('sensor_id', 'temperature', 'humidity') AND json_type = 'integer'
        OR field_name = 'timestamp' AND json_type = 'string' AS expected
FROM fields GROUP BY field_name, json_type
"""

LATENESS_BY_ALLOWANCE = f"""
WITH {READINGS}, lags AS (
    SELECT msg_time::DATE AS msg_date, epoch(max(event_time) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) - epoch(event_time) AS lag
    FROM readings
)
SELECT msg_date, allowance_seconds, count(*) AS readings,
    count(*) FILTER (lag > allowance_seconds) AS late_readings,
    count(*) FILTER (lag > allowance_seconds) / count(*) AS late_share
FROM (SELECT *, unnest([0, 10, 30, 60, 300, 3600]) AS allowance_seconds FROM lags) GROUP BY ALL
"""

LATENESS_CAUSES = f"""
WITH {READINGS}, compared AS (
    SELECT event_time, msg_time,
        max({{
            'time': event_time, 'fast': event_time > msg_time,
            'named': sensor_id IS NOT NULL, 'sensor_id': sensor_id
        }}) OVER (
            PARTITION BY msg_partition ORDER BY msg_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest,
        epoch(newest['time']) - epoch(event_time) AS lag
    FROM readings
)
SELECT newest['sensor_id'] AS sensor_id, count(*) AS readings_made_late,
    max(lag) AS max_lag_seconds, min(event_time) AS first_late_time,
    max(event_time) AS last_late_time
FROM compared
WHERE lag > 10 AND newest['fast'] AND msg_time <= event_time + INTERVAL 10 SECOND
GROUP BY ALL
"""

INTAKE_BACKLOG = """
WITH RECURSIVE triggers AS MATERIALIZED (
    SELECT time_bucket(INTERVAL 30 SECOND, msg_time) AS due, count(*) AS arrivals,
        row_number() OVER (ORDER BY due) AS step,
        coalesce(date_diff('second', lag(due) OVER (ORDER BY due), due) // 30 - 1, 0) AS idle
    FROM sensor_messages GROUP BY due
), queue(step, intake, backlog) AS (
    SELECT 0::BIGINT, unnest([6, 60, 600, 6000, 60000, 600000]), 0::BIGINT
    UNION ALL
    SELECT triggers.step, intake,
        greatest(greatest(backlog - idle * intake, 0) + arrivals - intake, 0)
    FROM queue JOIN triggers ON triggers.step = queue.step + 1
)
SELECT due::DATE AS msg_date, intake AS records_per_trigger, sum(arrivals)::BIGINT AS records,
    max(arrivals) AS peak_arrivals, max(backlog) AS peak_backlog,
    (max(backlog) + intake - 1) // intake * 30 AS peak_wait_seconds
FROM queue JOIN triggers USING (step) GROUP BY msg_date, intake
"""

FEED_QUALITY = f"""
WITH {READINGS}
SELECT sensor_id, count(*) AS messages,
    count(msg_key) - count(DISTINCT (msg_key, msg_value)) FILTER (msg_key IS NOT NULL) AS retries,
    count(*) - count(event_time) AS bad_times,
    count(*) FILTER (temperature IS NULL OR humidity IS NULL) AS bad_measures,
    list_sort(list((epoch_us(msg_time) - epoch_us(event_time)) / 1e6), 'ASC', 'NULLS LAST')[
        (count(event_time) + 1) // 2
    ] AS median_delay
FROM decoded WHERE sensor_id IS NOT NULL GROUP BY sensor_id
"""

HEAVY_SENSORS = f"""
WITH {READINGS}
SELECT sensor_id, count(*) AS messages, (sum(count(*)) OVER ())::BIGINT AS total_messages
FROM decoded WHERE sensor_id IS NOT NULL GROUP BY sensor_id
QUALIFY 200 * messages >= total_messages
"""

DELIVERY_RECONCILIATION = f"""
WITH {READINGS}, {LOGGED_READINGS}, log_slots AS (
    SELECT sensor_id, date_trunc('second', reading_time) AS event_time,
        list_sort(list(DISTINCT concat(temperature, '/', humidity))) AS in_log
    FROM logged GROUP BY ALL
), topic_slots AS (
    SELECT sensor_id, event_time,
        list_sort(list(DISTINCT concat(temperature, '/', humidity))) AS in_topic
    FROM readings WHERE sensor_id IS NOT NULL GROUP BY ALL
)
SELECT sensor_id, event_time::DATE AS reading_date,
    count(*) FILTER (in_topic IS NULL) AS log_only, count(*) FILTER (in_log IS NULL) AS topic_only,
    count(*) FILTER (in_log = in_topic) AS agreeing,
    count(*) FILTER (in_log <> in_topic) AS differing
FROM log_slots FULL JOIN topic_slots USING (sensor_id, event_time) GROUP BY ALL
"""
