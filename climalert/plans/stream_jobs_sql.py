"""DuckDB reference queries for the plans in ``stream_jobs``."""

from climalert.plans.common_sql import (
    ALERT_COLUMNS,
    AVERAGES,
    EVENTS,
    TEMPERATURE_BREACH,
    HUMIDITY_BREACH,
    MATCH_CONDITION,
    RANGES,
    READING_ALERTS,
    READINGS,
    WINDOW_ALERTS,
    json_documents,
    assign_windows,
    reading_alerts_from,
)

ROUTED_READING_ALERTS = f"""
WITH {READINGS}
SELECT msg_partition, msg_offset, metric || '_alerts' AS topic, sensor_id AS building_id, alert,
    json_object('building_id', sensor_id, 'alert', alert)::VARCHAR AS msg_value
FROM {reading_alerts_from("decoded")}
"""

INCIDENT_TRANSITIONS = f"""
WITH {READINGS}, in_order AS (
    SELECT * FROM readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL
    QUALIFY coalesce(event_time > max(event_time) OVER (
        PARTITION BY sensor_id ORDER BY msg_time, msg_partition, msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT sensor_id, event_time, CASE WHEN {TEMPERATURE_BREACH} THEN 'raise' ELSE 'clear' END AS transition,
    temperature
FROM in_order WHERE temperature > 40 OR temperature <= 38
QUALIFY {TEMPERATURE_BREACH} <> lag({TEMPERATURE_BREACH}, 1, false) OVER (PARTITION BY sensor_id ORDER BY event_time)
"""

COOLDOWN_NOTIFICATIONS = f"""
WITH RECURSIVE {READING_ALERTS}, notified AS (
    SELECT topic, building_id, min(msg_time) AS notified_at FROM alerts GROUP BY ALL
    UNION ALL
    SELECT topic, building_id, min(msg_time) FROM notified JOIN alerts USING (topic, building_id)
    WHERE msg_time >= notified_at + INTERVAL 300 SECOND GROUP BY ALL
)
SELECT topic, building_id, notified_at, count(*) - 1 AS suppressed
FROM notified JOIN alerts USING (topic, building_id)
WHERE msg_time >= notified_at AND msg_time < notified_at + INTERVAL 300 SECOND GROUP BY ALL
"""

HEAT_WITH_HUMIDITY = f"""
WITH {READING_ALERTS}
SELECT heat.msg_partition, heat.msg_offset, building_id, heat.msg_time,
    count(*) AS humidity_alerts, min(damp.msg_time) AS first_humidity_time
FROM alerts AS heat JOIN alerts AS damp USING (building_id)
WHERE heat.topic = 'temperature_alerts' AND damp.topic = 'humidity_alerts'
    AND abs(epoch_us(damp.msg_time) - epoch_us(heat.msg_time)) <= 30000000
GROUP BY ALL
"""

ALERT_TEXTS = f"""
SELECT msg_partition, msg_offset, text AS alert_text,
    CASE WHEN msg_value IS NULL THEN 'null_value' WHEN text IS NULL THEN 'bad_utf8' END AS problem
FROM {json_documents("window_alert_messages")}
"""

LATEST_ALERT_VERSIONS = f"""
WITH {WINDOW_ALERTS}
SELECT {ALERT_COLUMNS}, count(*) OVER versions AS copies, min(msg_time) OVER versions AS first_sent,
    msg_time AS last_sent
FROM usable WINDOW versions AS (PARTITION BY window_start, window_end, code)
QUALIFY row_number() OVER (
    versions ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
) = 1
"""

NORMALISED_MESSAGES = f"""
WITH {READINGS}
SELECT msg_partition, msg_offset, msg_key, json_object(
    'sensor_id', sensor_id, 'timestamp', strftime(lenient_time, '%Y-%m-%d %H:%M:%S'),
    'temperature', temperature, 'humidity', humidity
)::VARCHAR AS msg_value
FROM decoded WHERE lenient_time IS NOT NULL
"""

ARCHIVE_TOTALS = f"""
WITH {READINGS}
SELECT event_time::DATE AS event_date, msg_partition, count(*) AS readings,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    sum(temperature)::BIGINT AS temperature_sum, sum(humidity)::BIGINT AS humidity_sum
FROM readings GROUP BY ALL
"""

DEDUPLICATED_READINGS = f"""
WITH {READINGS}
SELECT msg_key, sensor_id, event_time, temperature, humidity FROM readings
QUALIFY msg_key IS NULL OR row_number() OVER (PARTITION BY msg_key, msg_value) = 1
"""

WINDOW_AVERAGES_WITH_DELIVERIES = f"""
WITH {READINGS}
SELECT window_start, window_end, {AVERAGES}, count(*) AS readings,
    min(delivery) AS first_delivery, max(delivery) AS last_delivery
FROM {assign_windows("readings", "event_time")} GROUP BY ALL
"""

# Sorted delays per hour, used to validate the plan's approximate quantiles.
SORTED_DELAYS_BY_HOUR = f"""
WITH {READINGS}
SELECT date_trunc('hour', msg_time) AS hour_start,
    list_sort(list((epoch_us(msg_time) - epoch_us(event_time)) / 1e6)) AS delays
FROM readings GROUP BY ALL
"""

LATEST_READINGS = f"""
WITH {READINGS}
SELECT sensor_id, event_time, temperature, humidity, {TEMPERATURE_BREACH} OR {HUMIDITY_BREACH} AS alerting
FROM readings WHERE sensor_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sensor_id
    ORDER BY event_time DESC, msg_time DESC, msg_partition DESC, msg_offset DESC
) = 1
"""

SENSOR_WINDOW_ALERTS = f"""
WITH {READINGS}, {RANGES}, averages AS (
    SELECT sensor_id, window_start, {AVERAGES}
    FROM {assign_windows("readings", "event_time")} WHERE sensor_id IS NOT NULL GROUP BY ALL
)
SELECT DISTINCT sensor_id, window_start, code, metric, t_avg, h_avg
FROM averages JOIN ranges ON {MATCH_CONDITION} WHERE code IS NOT NULL
"""

REPORTING_RUNS = f"""
WITH {READINGS}, gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS gap
    FROM readings WHERE sensor_id IS NOT NULL
), numbered AS (
    SELECT *, count(CASE WHEN gap > INTERVAL 60 SECOND THEN 1 END) OVER (
        PARTITION BY sensor_id ORDER BY event_time
    ) AS run
    FROM gaps
)
SELECT sensor_id, min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS readings,
    {AVERAGES}
FROM numbered GROUP BY sensor_id, run
"""

FINISHED_RUNS = f"""
SELECT * FROM ({REPORTING_RUNS})
QUALIFY run_end + INTERVAL 60 SECOND <= max(run_end) OVER () - INTERVAL 10 SECOND
"""

SILENT_SENSORS = f"""
WITH {READINGS}, heard AS (
    SELECT sensor_id, max(msg_time) AS last_heard, count(*) AS messages,
        epoch_us((SELECT max(msg_time) FROM decoded)) - epoch_us(max(msg_time)) AS silence
    FROM decoded WHERE sensor_id IS NOT NULL GROUP BY sensor_id
)
SELECT sensor_id, last_heard, silence // 1000000 AS silent_seconds, messages
FROM heard WHERE silence > 86400000000
"""

VALID_EVENTS = f"WITH {EVENTS} SELECT * FROM events"

EVENT_WINDOW_COUNTS = f"""
WITH {EVENTS}
SELECT window_start, window_end, event_value, count(*) AS events
FROM {assign_windows("events", "event_time")} GROUP BY ALL
"""

PRINTED_ALERTS = f"""
WITH records AS (
    SELECT 'window_alert_messages' AS source_table, * FROM {json_documents("window_alert_messages")}
    UNION ALL
    SELECT 'reading_alert_messages', * FROM {json_documents("reading_alert_messages")}
), runs AS (
    SELECT *, max(msg_time::DATE) OVER (PARTITION BY source_table) AS newest,
        CASE WHEN msg_time::DATE = newest THEN 2 ELSE 1 END AS run_no
    FROM records
)
SELECT run_no, source_table, topic, msg_partition, msg_offset,
    row_number() OVER (
        PARTITION BY run_no, source_table, topic, msg_partition ORDER BY msg_offset
    ) AS print_no,
    text AS alert_text
FROM runs WHERE text IS NOT NULL
"""
