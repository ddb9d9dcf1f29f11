"""DuckDB reference queries for the plans in ``window_jobs``."""

from climalert.plans.common_sql import (
    ALERT_COLUMNS,
    AVERAGES,
    TEMPERATURE_BREACH,
    HUMIDITY_BREACH,
    LOG_AVERAGES,
    MATCH_CONDITION,
    RANGES,
    READINGS,
    TOPIC_AVERAGES,
    assign_windows,
    rule_ranges,
)

_WATERMARK = "(SELECT max(event_time) - INTERVAL 10 SECOND FROM readings)"


def _accepted_readings_cte(readings: str) -> str:
    return f"""placed AS (
        SELECT *, coalesce(window_end <= (
            SELECT max(event_time) - INTERVAL 10 SECOND FROM {readings} WHERE delivery = 1
        ), false) AS closed_first
        FROM {assign_windows(readings, "event_time")}
    ), accepted AS (SELECT * FROM placed WHERE delivery = 1 OR NOT closed_first)"""


def _closed_windows_cte(readings: str) -> str:
    return f"""{_accepted_readings_cte(readings)}, closed AS (
        SELECT if(closed_first, 1, 2) AS run_no, window_start, window_end, {AVERAGES}
        FROM accepted
        WHERE window_end <= (SELECT max(event_time) - INTERVAL 10 SECOND FROM {readings})
        GROUP BY ALL
    )"""


# The main and console jobs also return random keys, and values containing wall-clock timestamps.
ALERTS_ON_LENIENT_TIMES = f"""
WITH {READINGS}, {RANGES}, averages AS (
    SELECT window_start, window_end, {AVERAGES}
    FROM {assign_windows("decoded", "lenient_time")} GROUP BY ALL
)
SELECT {ALERT_COLUMNS} FROM averages JOIN ranges ON {MATCH_CONDITION}
"""

ALERTS_ON_EXACT_TIMES = f"""
WITH {TOPIC_AVERAGES}, {RANGES}
SELECT {ALERT_COLUMNS} FROM averages JOIN ranges ON {MATCH_CONDITION}
"""

ALL_ALERTS_BY_RUN = f"""
WITH {READINGS}, {RANGES}, averages AS (
    SELECT run_no, window_start, window_end, {AVERAGES}
    FROM {assign_windows("decoded", "lenient_time")}
    JOIN (VALUES (1), (2)) AS runs(run_no) ON delivery <= run_no
    GROUP BY ALL
)
SELECT run_no, {ALERT_COLUMNS} FROM averages JOIN ranges ON {MATCH_CONDITION}
"""

CLOSED_WINDOW_ALERTS = f"""
WITH {TOPIC_AVERAGES}, {RANGES}
SELECT {ALERT_COLUMNS} FROM averages JOIN ranges ON {MATCH_CONDITION} WHERE window_end <= {_WATERMARK}
"""

CLOSED_WINDOW_ALERTS_BY_RUN = f"""
WITH {READINGS}, {_closed_windows_cte("readings")}, {RANGES}
SELECT run_no, {ALERT_COLUMNS} FROM closed JOIN ranges ON {MATCH_CONDITION}
"""

CLOSED_ALERTS_WITHOUT_CLOCK_SKEW = f"""
WITH {READINGS}, {RANGES}, believed AS (
    SELECT * FROM readings WHERE event_time <= msg_time + INTERVAL 10 SECOND
), {_closed_windows_cte("believed")}
SELECT run_no, {ALERT_COLUMNS} FROM closed JOIN ranges ON {MATCH_CONDITION}
"""

CLOSED_WINDOW_ALERTS_ACROSS_RULE_CHANGE = f"""
WITH {READINGS}, {_closed_windows_cte("readings")}
SELECT run_no, {ALERT_COLUMNS} FROM closed JOIN {rule_ranges("alert_rules")} ON {MATCH_CONDITION} WHERE run_no = 1
UNION ALL
SELECT run_no, {ALERT_COLUMNS} FROM closed JOIN {rule_ranges("draft_rules")} ON {MATCH_CONDITION} WHERE run_no = 2
"""

TOUCHED_WINDOW_ALERTS = f"""
WITH {READINGS}, {_accepted_readings_cte("readings")}, {RANGES}, averages AS (
    SELECT step, window_start, window_end, {AVERAGES}
    FROM accepted JOIN (VALUES (1), (2)) AS steps(step) ON delivery <= step
    GROUP BY ALL HAVING max(delivery) = step
)
SELECT step AS delivery, {ALERT_COLUMNS} FROM averages JOIN ranges ON {MATCH_CONDITION}
"""

HOURLY_DIGEST = f"""
WITH {TOPIC_AVERAGES}, {RANGES}, fired AS (
    SELECT date_trunc('hour', window_end - INTERVAL 1 MICROSECOND) AS hour_start, code, window_start
    FROM averages JOIN ranges ON {MATCH_CONDITION} WHERE code IS NOT NULL
)
SELECT hour_start, code, count(DISTINCT window_start) AS windows,
    min(window_start) AS first_window, max(window_start) AS last_window
FROM fired WHERE hour_start + INTERVAL 1 HOUR <= {_WATERMARK} GROUP BY ALL
"""

DESTINATION_COUNTS = f"""
WITH {TOPIC_AVERAGES}, {RANGES}
SELECT 'window_alerts' AS destination, count(*) AS messages FROM averages JOIN ranges ON {MATCH_CONDITION}
UNION ALL SELECT 'temperature_alerts', count(*) FROM decoded WHERE {TEMPERATURE_BREACH}
UNION ALL SELECT 'humidity_alerts', count(*) FROM decoded WHERE {HUMIDITY_BREACH}
UNION ALL SELECT 'quarantine', count(*) FROM decoded WHERE event_time IS NULL
"""

LOGGED_WINDOW_ALERTS = f"""
WITH {LOG_AVERAGES}, {RANGES}
SELECT {ALERT_COLUMNS} FROM averages JOIN ranges ON {MATCH_CONDITION}
"""
