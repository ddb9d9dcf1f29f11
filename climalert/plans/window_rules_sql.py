"""What the plans in ``window_rules`` return, as DuckDB SQL."""

from climalert.plans.common_sql import (
    ALERT_COLUMNS,
    AVERAGES,
    LOG_AVERAGES,
    LOGGED_READINGS,
    MATCH_CONDITION,
    RANGES,
    READINGS,
    TOPIC_AVERAGES,
    parse_bound,
    assign_windows,
    reading_alerts_from,
    rule_ranges,
)

WINDOW_AVERAGES = f"WITH {TOPIC_AVERAGES} SELECT * FROM averages"

WINDOW_ALERTS = f"""
WITH {TOPIC_AVERAGES}, {RANGES}
SELECT {ALERT_COLUMNS}, metric, rule_id FROM averages JOIN ranges ON {MATCH_CONDITION}
"""

RULE_VERDICTS = f"""
WITH {TOPIC_AVERAGES}
SELECT window_start, t_avg, h_avg, id AS rule_id, code,
    coalesce({parse_bound("temperature_min")} < t_avg AND t_avg < {parse_bound("temperature_max")}, false)
        AS temperature_match,
    coalesce({parse_bound("humidity_min")} < h_avg AND h_avg < {parse_bound("humidity_max")}, false)
        AS humidity_match
FROM averages, alert_rules
"""

RANGE_STATUSES = f"""
WITH ranges AS (
    SELECT 'current' AS rule_file, * FROM {rule_ranges("alert_rules")}
    UNION ALL SELECT 'draft', * FROM {rule_ranges("draft_rules")}
)
SELECT rule_file, rule_id, code, metric, low, high,
    CASE
        WHEN coalesce(trim(low_cell, ' '), '') = '' OR coalesce(trim(high_cell, ' '), '') = ''
            THEN 'missing'
        WHEN low IS NULL OR high IS NULL THEN 'bad_number'
        WHEN low = -999 AND high = -999 THEN 'off'
        WHEN low >= high THEN 'empty'
        ELSE 'live'
    END AS status,
    count(rule_id) OVER (PARTITION BY rule_file, metric, rule_id) > 1 AS id_repeated
FROM ranges
"""

# The plan also returns the message value, which holds the clock's time.
KEYED_ALERTS = f"""
WITH {LOG_AVERAGES}, {RANGES}
SELECT sha256(epoch(window_start)::BIGINT || '|' || code || '|' || metric) AS msg_key,
    window_start, metric, code, min(message) AS message, t_avg, h_avg
FROM averages JOIN ranges ON {MATCH_CONDITION} WHERE code IS NOT NULL GROUP BY ALL
"""

HOURLY_ALERTS = f"""
WITH {RANGES}, averages AS (
    SELECT window_start, window_end, {AVERAGES}, count(*) AS readings
    FROM {assign_windows("sensor_readings", "reading_time", slide_seconds=1800)} GROUP BY ALL
)
SELECT {ALERT_COLUMNS}, metric, readings FROM averages JOIN ranges ON {MATCH_CONDITION}
"""

EPISODES = f"""
WITH {LOG_AVERAGES}, {RANGES}, fired AS (
    SELECT DISTINCT code, averages.* FROM averages JOIN ranges ON {MATCH_CONDITION} WHERE code IS NOT NULL
), numbered AS (
    SELECT *, epoch(window_start)
        - 30 * row_number() OVER (PARTITION BY code ORDER BY window_start) AS episode
    FROM fired
)
SELECT code, min(window_start) AS episode_start, max(window_end) AS episode_end,
    count(*) AS windows, min(t_avg) AS t_low, max(t_avg) AS t_high,
    min(h_avg) AS h_low, max(h_avg) AS h_high
FROM numbered GROUP BY code, episode
"""

RULE_CHANGE_EFFECTS = f"""
WITH {LOG_AVERAGES}, ranges AS (
    SELECT false AS drafted, * FROM {rule_ranges("alert_rules")}
    UNION ALL SELECT true, * FROM {rule_ranges("draft_rules")}
), fired AS (
    SELECT code, window_start, bool_or(NOT drafted) AS before, bool_or(drafted) AS after
    FROM averages JOIN ranges ON {MATCH_CONDITION} GROUP BY ALL
)
SELECT code, count(*) FILTER (before) AS current_windows, count(*) FILTER (after) AS draft_windows,
    count(*) FILTER (after AND NOT before) AS gained, count(*) FILTER (before AND NOT after) AS lost
FROM (SELECT DISTINCT code FROM ranges WHERE code IS NOT NULL) LEFT JOIN fired USING (code)
GROUP BY code
"""

RULE_USAGE = f"""
WITH {LOG_AVERAGES}, different AS (
    SELECT *, row_number() OVER (ORDER BY counted) AS number
    FROM (SELECT *, count(*) AS copies FROM alert_rules GROUP BY ALL) AS counted
), fired AS (
    WITH alert_rules AS (SELECT * REPLACE (number AS id) FROM different), {RANGES}
    SELECT window_start, rule_id AS number,
        count(*) OVER (PARTITION BY window_start, code) = 1 AS sole
    FROM (SELECT DISTINCT window_start, rule_id, code FROM averages JOIN ranges ON {MATCH_CONDITION})
)
SELECT id AS rule_id, humidity_min, humidity_max, temperature_min, temperature_max, code, message,
    copies, count(window_start) AS windows, count(*) FILTER (sole AND copies = 1) AS sole_windows,
    min(window_start) AS first_window, max(window_start) AS last_window
FROM different LEFT JOIN fired USING (number)
GROUP BY ALL
"""

OUTAGES = f"""
WITH {LOG_AVERAGES}, times AS (
    SELECT metric, reading_time
    FROM (UNPIVOT sensor_readings ON temperature, humidity INTO NAME metric VALUE measured)
    WHERE reading_time IS NOT NULL
    UNION ALL
    SELECT unnest(['temperature', 'humidity']), NULL
), gaps AS (
    SELECT metric, lag(reading_time) OVER in_time AS last_before, reading_time AS first_after
    FROM times
    WINDOW in_time AS (PARTITION BY metric ORDER BY reading_time NULLS LAST)
), blind AS (
    SELECT *,
        coalesce(time_bucket(INTERVAL 30 SECOND, last_before) + INTERVAL 30 SECOND, oldest) AS low,
        coalesce(time_bucket(INTERVAL 30 SECOND, first_after) - INTERVAL 60 SECOND, latest) AS high
    FROM gaps, (SELECT min(window_start) AS oldest, max(window_start) AS latest FROM averages)
    WHERE low <= high
)
SELECT metric, last_before, first_after, date_diff('second', low, high) // 30 + 1 AS blind_windows,
    (SELECT count(*) FROM averages WHERE window_start BETWEEN low AND high) AS windows_with_readings
FROM blind
"""

CONTRIBUTORS = f"""
WITH {LOG_AVERAGES}, {RANGES}, {LOGGED_READINGS}, fired AS (
    SELECT DISTINCT window_start, code, metric
    FROM averages JOIN ranges ON {MATCH_CONDITION} WHERE code IS NOT NULL
), own AS (
    UNPIVOT (
        SELECT window_start, sensor_id, avg(temperature) AS temperature, avg(humidity) AS humidity
        FROM {assign_windows("logged", "reading_time")} GROUP BY ALL
    ) ON temperature, humidity INTO NAME metric VALUE average
), verdicts AS (
    SELECT fired.*, sensor_id, average, EXISTS (
        FROM ranges
        WHERE ranges.code = fired.code AND ranges.metric = fired.metric
            AND low < average AND average < high
    ) AS agrees
    FROM fired LEFT JOIN own USING (window_start, metric)
)
SELECT window_start, code, metric, count(sensor_id) AS sensors,
    count(*) FILTER (agrees) AS matching_sensors,
    first(sensor_id ORDER BY average, sensor_id) AS lowest_sensor,
    first(sensor_id ORDER BY average DESC, sensor_id) AS highest_sensor
FROM verdicts GROUP BY ALL
"""

MASKED_BREACHES = f"""
WITH {LOG_AVERAGES}, {RANGES}, fired AS (
    SELECT DISTINCT window_start, metric FROM averages JOIN ranges ON {MATCH_CONDITION}
), raised AS (
    SELECT *, time_bucket(INTERVAL 30 SECOND, reading_time) AS later_window
    FROM {reading_alerts_from("sensor_readings")} WHERE reading_time IS NOT NULL
)
SELECT sensor_id, reading_time, metric, measured FROM raised
ANTI JOIN fired AS later ON later.metric = raised.metric AND later.window_start = later_window
ANTI JOIN fired AS earlier
    ON earlier.metric = raised.metric AND earlier.window_start = later_window - INTERVAL 30 SECOND
"""

LATE_CORRECTIONS = f"""
WITH {READINGS}, {RANGES}, placed AS (
    SELECT *, msg_time <= window_end + INTERVAL 10 SECOND AS on_time
    FROM {assign_windows("readings", "event_time")}
), whole AS (
    SELECT window_start, {AVERAGES}, count(*) FILTER (NOT on_time) AS late_readings
    FROM placed GROUP BY ALL
), early AS (SELECT window_start, {AVERAGES} FROM placed WHERE on_time GROUP BY ALL),
fires AS (SELECT window_start, code FROM whole JOIN ranges ON {MATCH_CONDITION} WHERE code IS NOT NULL),
fired AS (SELECT window_start, code FROM early JOIN ranges ON {MATCH_CONDITION} WHERE code IS NOT NULL)
SELECT * FROM (
    SELECT *, 'raise' AS action FROM (FROM fires EXCEPT FROM fired)
    UNION ALL SELECT *, 'retract' FROM (FROM fired EXCEPT FROM fires)
) JOIN whole USING (window_start)
"""

BALANCED_AVERAGES = f"""
WITH {LOGGED_READINGS}, placed AS {assign_windows("logged", "reading_time")}, plain AS (
    SELECT window_start, count(DISTINCT sensor_id) AS sensors, {AVERAGES} FROM placed GROUP BY ALL
), balanced AS (
    SELECT window_start, avg(t_avg) AS t_balanced, avg(h_avg) AS h_balanced
    FROM (SELECT window_start, sensor_id, {AVERAGES} FROM placed GROUP BY ALL) GROUP BY ALL
)
SELECT * FROM plain JOIN balanced USING (window_start)
"""

CLIPPED_AVERAGES = f"""
WITH RECURSIVE kept AS (
    SELECT window_start, metric, x::HUGEINT AS x, 0 AS pass
    FROM (
        UNPIVOT {assign_windows("sensor_readings", "reading_time")}
        ON temperature, humidity INTO NAME metric VALUE x
    )
    UNION ALL
    SELECT window_start, metric, x, pass + 1
    FROM (
        SELECT *, count(*) OVER peers AS n, sum(x) OVER peers AS s, sum(x * x) OVER peers AS q
        FROM kept WHERE pass < 5 WINDOW peers AS (PARTITION BY window_start, metric)
    )
    WHERE (n * x - s) * (n * x - s) <= 9 * (n * q - s * s)
), passes AS (
    SELECT window_start, metric, pass, count(*) AS n, avg(x) AS mean FROM kept GROUP BY ALL
)
SELECT window_start, metric, max(n) AS readings, arg_min(mean, pass) AS raw_avg, min(n) AS kept,
    arg_max(mean, pass) AS clipped_avg, (count(DISTINCT n) - 1)::INTEGER AS rounds
FROM passes GROUP BY ALL
"""
