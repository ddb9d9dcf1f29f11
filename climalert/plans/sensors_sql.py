"""DuckDB reference queries for the plans in ``sensors``."""

from climalert.plans.common_sql import (
    AVERAGES,
    EVENTS,
    TEMPERATURE_BREACH,
    HUMIDITY_BREACH,
    LOGGED_READINGS,
    READING_ALERTS,
)

_COMPLETE_READINGS = f"""{LOGGED_READINGS}, complete AS (
    SELECT * FROM logged WHERE temperature IS NOT NULL AND humidity IS NOT NULL
)"""

_SENSOR_MINUTES = f"""{LOGGED_READINGS}, points AS (
    SELECT sensor_id, date_trunc('minute', reading_time) AS minute_start,
        avg(temperature) AS point, max(temperature) AS t_max
    FROM logged WHERE temperature IS NOT NULL GROUP BY ALL
)"""

LIMIT_SWEEP = """
WITH candidates AS (
    SELECT 'temperature_above' AS limit_kind, unnest(range(25, 46))::INTEGER AS threshold
    UNION ALL SELECT 'humidity_below', unnest(range(15, 86))::INTEGER
    UNION ALL SELECT 'humidity_above', unnest(range(15, 86))::INTEGER
), measures AS (
    SELECT limit_kind, sensor_id, measured, count(*) AS copies
    FROM (
        UNPIVOT (
            SELECT sensor_id, temperature AS temperature_above, humidity AS humidity_below,
                humidity AS humidity_above
            FROM sensor_readings
        ) ON temperature_above, humidity_below, humidity_above INTO NAME limit_kind VALUE measured
    ) GROUP BY ALL
), compared AS (
    SELECT *,
        if(limit_kind = 'humidity_below', measured < threshold, measured > threshold) AS beyond
    FROM candidates LEFT JOIN measures USING (limit_kind)
)
SELECT limit_kind, threshold, coalesce(sum(copies) FILTER (beyond), 0)::BIGINT AS alerts,
    count(DISTINCT sensor_id) FILTER (beyond) AS sensors, alerts / sum(copies) AS alert_share
FROM compared GROUP BY limit_kind, threshold
"""

TOP_ALERTING = f"""
WITH {LOGGED_READINGS}, daily AS (
    SELECT reading_time::DATE AS reading_date, sensor_id,
        count(*) FILTER ({TEMPERATURE_BREACH}) + count(*) FILTER ({HUMIDITY_BREACH}) AS alerts, count(*) AS readings
    FROM logged GROUP BY ALL
)
SELECT reading_date,
    (row_number() OVER (PARTITION BY reading_date ORDER BY alerts DESC, sensor_id))::INT AS place,
    sensor_id, alerts, readings, alerts / sum(alerts) OVER (PARTITION BY reading_date) AS day_share
FROM daily WHERE alerts > 0 QUALIFY place <= 10
"""

SECONDS_IN_BREACH = f"""
WITH {LOGGED_READINGS}, points AS (
    SELECT sensor_id, date_trunc('second', reading_time) AS began, bool_or({TEMPERATURE_BREACH}) AS hot,
        bool_or({HUMIDITY_BREACH}) AS humidity_out
    FROM logged GROUP BY ALL
), spans AS (
    SELECT *, least(
        lead(began) OVER (PARTITION BY sensor_id ORDER BY began), began + INTERVAL 60 SECOND
    ) AS ended
    FROM points
)
SELECT sensor_id, tick::DATE AS reading_date, count(*) AS covered_seconds,
    count(*) FILTER (hot) AS hot_seconds, count(*) FILTER (humidity_out) AS humidity_out_seconds
FROM (SELECT *, unnest(range(began, ended, INTERVAL 1 SECOND)) AS tick FROM spans) GROUP BY ALL
"""

STUCK_STRETCHES = f"""
WITH {_COMPLETE_READINGS}, compared AS (
    SELECT *, coalesce(
        temperature = lag(temperature) OVER timeline AND humidity = lag(humidity) OVER timeline
            AND reading_time <= lag(reading_time) OVER timeline + INTERVAL 60 SECOND,
        false
    ) AS continues
    FROM (SELECT DISTINCT * FROM complete)
    WINDOW timeline AS (PARTITION BY sensor_id ORDER BY reading_time, temperature, humidity)
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (
        PARTITION BY sensor_id ORDER BY reading_time, temperature, humidity
    ) AS stretch
    FROM compared
)
SELECT sensor_id, min(reading_time) AS stuck_from, max(reading_time) AS stuck_until,
    count(*) AS readings, temperature, humidity
FROM numbered GROUP BY sensor_id, stretch, temperature, humidity HAVING count(*) >= 10
"""

SHARED_IDS = f"""
WITH {_COMPLETE_READINGS}, moments AS (
    SELECT sensor_id, count(DISTINCT (temperature, humidity)) AS pairs
    FROM complete GROUP BY sensor_id, date_trunc('second', reading_time)
)
SELECT sensor_id, count(*) AS seconds, count(*) FILTER (pairs > 1) AS conflicting_seconds,
    max(pairs) AS most_values, count(*) FILTER (pairs > 1) / count(*) AS conflict_share
FROM moments GROUP BY sensor_id HAVING max(pairs) > 1
"""

JUMPS = f"""
WITH {LOGGED_READINGS}, moments AS (
    SELECT sensor_id, metric, reading_time, max(x) AS measured
    FROM (UNPIVOT logged ON temperature, humidity INTO NAME metric VALUE x) GROUP BY ALL
)
SELECT *, lag(reading_time) OVER timeline AS previous_time,
    lag(measured) OVER timeline AS previous_measured
FROM moments WINDOW timeline AS (PARTITION BY sensor_id, metric ORDER BY reading_time)
QUALIFY reading_time <= previous_time + INTERVAL 60 SECOND
    AND abs(measured::BIGINT - previous_measured) > if(metric = 'temperature', 5, 15)
"""

GRID_VALUES = f"""
WITH {LOGGED_READINGS}, reach AS (
    SELECT *, time_bucket(INTERVAL 30 SECOND, reading_time)
        + unnest(range(11)) * INTERVAL 30 SECOND AS grid_time
    FROM logged
)
SELECT sensor_id, grid_time,
    any_value(temperature ORDER BY reading_time DESC, temperature DESC) AS temperature,
    any_value(humidity ORDER BY reading_time DESC, humidity DESC) AS humidity,
    max(reading_time) AS last_reading_time
FROM reach WHERE reading_time BETWEEN grid_time - INTERVAL 5 MINUTE AND grid_time GROUP BY ALL
"""

TRAILING_AVERAGES = f"""
WITH {LOGGED_READINGS}, spans AS (
    SELECT DISTINCT sensor_id, reading_time, count(*) OVER span AS readings,
        avg(temperature) OVER span AS t_avg, avg(humidity) OVER span AS h_avg
    FROM logged WINDOW span AS (
        PARTITION BY sensor_id ORDER BY epoch_us(reading_time)
        RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
    )
)
SELECT *, coalesce(t_avg > 40 OR h_avg < 20 OR h_avg > 80, false) AS alerting FROM spans
"""

ALERT_CONTEXT = f"""
WITH {READING_ALERTS}, {LOGGED_READINGS}, moments AS (
    SELECT * FROM logged QUALIFY row_number() OVER (
        PARTITION BY sensor_id, reading_time
        ORDER BY temperature DESC NULLS LAST, humidity DESC NULLS LAST
    ) = 1
)
SELECT topic, msg_partition, msg_offset, building_id, msg_time, reading_time, temperature, humidity
FROM alerts ASOF LEFT JOIN moments ON building_id = sensor_id AND msg_time >= reading_time
"""

# The plan approximates the two distinct counts.
EXACT_ACTIVE_SENSORS = f"""
WITH {LOGGED_READINGS}
SELECT grain, date_trunc(grain, reading_time) AS period_start, count(*) AS readings,
    count(DISTINCT sensor_id) AS sensors,
    count(DISTINCT sensor_id) FILTER ({TEMPERATURE_BREACH} OR {HUMIDITY_BREACH}) AS alerting_sensors
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM logged) GROUP BY ALL
"""

# Sorted values per sensor, used to validate the plan's approximate quantiles.
SORTED_MEASURES = """
SELECT sensor_id, metric, list_sort(list(x)) AS measures
FROM (UNPIVOT sensor_readings ON temperature, humidity INTO NAME metric VALUE x)
WHERE sensor_id IS NOT NULL GROUP BY ALL
"""

CO_ALERTING_GROUPS = f"""
WITH RECURSIVE {LOGGED_READINGS}, onsets AS (
    SELECT DISTINCT sensor_id, date_trunc('minute', reading_time) AS minute_start
    FROM (SELECT DISTINCT sensor_id, reading_time FROM logged WHERE {TEMPERATURE_BREACH})
    QUALIFY coalesce(
        reading_time > lag(reading_time) OVER (PARTITION BY sensor_id ORDER BY reading_time)
            + INTERVAL 60 SECOND,
        true
    )
), links AS (
    SELECT one.sensor_id AS member, other.sensor_id AS partner
    FROM onsets AS one JOIN onsets AS other USING (minute_start) GROUP BY ALL HAVING count(*) >= 3
), reached AS (
    SELECT sensor_id, sensor_id AS member FROM onsets
    UNION SELECT sensor_id, partner FROM reached JOIN links USING (member)
)
SELECT *
FROM (SELECT sensor_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL)
JOIN (SELECT sensor_id, count(*) AS onset_minutes FROM onsets GROUP BY ALL) USING (sensor_id)
"""

SENSOR_OFFSETS = f"""
WITH RECURSIVE {_SENSOR_MINUTES}, shared AS (
    SELECT * FROM points QUALIFY count(*) OVER (PARTITION BY minute_start) >= 2
), offsets AS (
    SELECT sensor_id, count(*) AS minutes, 0::DOUBLE AS bias, 0 AS step FROM shared GROUP BY ALL
    UNION ALL
    SELECT sensor_id, minutes, avg(point - level), step + 1
    FROM (
        SELECT *, avg(point - bias) OVER (PARTITION BY minute_start) AS level
        FROM shared JOIN offsets USING (sensor_id) WHERE step < 10
    ) GROUP BY ALL
)
SELECT sensor_id, minutes, if(abs(bias) < 1e-9, 0, bias) AS t_offset FROM offsets WHERE step = 10
"""

SENSOR_DRIFT = f"""
WITH {_SENSOR_MINUTES}, deviations AS (
    SELECT *, point - median(point) OVER peers AS deviation
    FROM points WINDOW peers AS (PARTITION BY minute_start) QUALIFY count(*) OVER peers >= 3
), lines AS (
    SELECT sensor_id, count(*) AS minutes, regr_slope(deviation, elapsed) AS slope,
        regr_intercept(deviation, elapsed) AS intercept
    FROM (
        SELECT *, epoch(minute_start - min(minute_start) OVER (PARTITION BY sensor_id)) / 86400
            AS elapsed
        FROM deviations
    ) GROUP BY ALL HAVING count(*) >= 10
)
SELECT sensor_id, minutes, if(abs(slope) < 1e-9, 0, slope) AS drift_per_day,
    if(abs(intercept) < 1e-9, 0, intercept) AS start_bias
FROM lines
"""

ANOMALY_SCORES = f"""
WITH {_COMPLETE_READINGS}, dated AS (
    SELECT *, reading_time::DATE = max(reading_time::DATE) OVER () AS newest FROM complete
), models AS (
    SELECT sensor_id, count(*) AS n, {AVERAGES}, nullif(stddev_pop(temperature), 0) AS t_spread,
        nullif(stddev_pop(humidity), 0) AS h_spread, corr(temperature, humidity) AS r
    FROM dated WHERE NOT newest GROUP BY ALL
), standardised AS (
    SELECT *, (temperature - t_avg) / t_spread AS t, (humidity - h_avg) / h_spread AS h
    FROM dated LEFT JOIN models USING (sensor_id) WHERE newest
)
SELECT sensor_id, reading_time, temperature, humidity, coalesce(n, 0) AS trained_on,
    CASE WHEN n >= 30 AND r * r <= 0.999 THEN (t * t - 2 * r * t * h + h * h) / (1 - r * r) END
        AS score,
    coalesce(score > 13.8, false) AS anomalous
FROM standardised
"""

# The three queries below each omit the column produced by their plan's fitted model.
SENSOR_PROFILES = f"""
SELECT sensor_id, {AVERAGES} FROM sensor_readings
WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL GROUP BY ALL
"""

MINUTES_TO_FORECAST = """
WITH minutes AS (
    SELECT date_trunc('minute', reading_time) AS minute_start, avg(temperature) AS t_avg
    FROM sensor_readings WHERE reading_time IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL
)
SELECT this.*, later.t_avg AS actual
FROM minutes AS this
LEFT JOIN minutes AS later ON later.minute_start = this.minute_start + INTERVAL 5 MINUTE
WHERE this.minute_start::DATE = (SELECT max(minute_start)::DATE FROM minutes)
"""

HEAT_CASES = f"""
WITH {_SENSOR_MINUTES}
SELECT this.sensor_id, this.minute_start, this.t_max, later.t_max > 40 AS alerted
FROM points AS this
LEFT JOIN points AS later ON later.sensor_id = this.sensor_id
    AND later.minute_start = this.minute_start + INTERVAL 1 MINUTE
WHERE this.t_max <= 40 AND this.minute_start::DATE = (SELECT max(minute_start)::DATE FROM points)
"""

CLIMATE_AROUND_EVENTS = f"""
WITH {EVENTS}, named AS (
    SELECT DISTINCT id::BIGINT AS sensor_id, event_time, event_value
    FROM events WHERE id IS NOT NULL AND event_value IS NOT NULL
)
SELECT named.sensor_id, event_time, event_value,
    count(*) FILTER (reading_time < event_time) AS readings_before,
    count(*) FILTER (reading_time >= event_time) AS readings_after,
    avg(temperature) FILTER (reading_time < event_time) AS t_before,
    avg(temperature) FILTER (reading_time >= event_time) AS t_after,
    avg(humidity) FILTER (reading_time < event_time) AS h_before,
    avg(humidity) FILTER (reading_time >= event_time) AS h_after
FROM named LEFT JOIN sensor_readings ON sensor_readings.sensor_id = named.sensor_id
    AND reading_time >= event_time - INTERVAL 5 MINUTE
    AND reading_time < event_time + INTERVAL 5 MINUTE
GROUP BY ALL
"""
