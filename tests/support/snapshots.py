"""Snapshot builders for tests. All data, including the corrupt values, is synthetic.

The edge-case snapshot concentrates a few sensors in a few time ranges, using coarse-grained
timestamps and values. This produces many ties, values exactly at thresholds and gaps of exactly the
allowed length, including across midnight and across time bucket boundaries.
"""

import json
import random
from datetime import timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from climalert.sources.snapshot import TABLE_SCHEMAS, table_path
from tests.support.building import create_arrow_table, at, encode_reading, make_record

_MIDNIGHT = -2 * 3600
_TIME_RANGE_STARTS = (_MIDNIGHT - 86400 - 600, _MIDNIGHT - 900, -300)
_SENSORS = (1, 1, 1, 1, 2, 3, 4, 5, 6, -7, 2**62)
_TEMPERATURES = (None, 25, 30, 30, 35, 38, 39, 40, 40, 41, 41, 46)
_HUMIDITIES = (None, 15, 19, 20, 35, 40, 40, 60, 60, 80, 81)

_MALFORMED_VALUES = (
    None,
    b"",
    b" ",
    b"null",
    b"17",
    b'"text"',
    b"[]",
    b"{}",
    b"not json",
    b'{"sensor_id": 1',
    b'{"sensor_id": 1, "building_id": 1, "code": "hot"} trailing',
    b'{"sensor_id": 1}{"sensor_id": 2}',
    b"{'sensor_id': 1}",
    b'[{"sensor_id": 1, "building_id": 1, "temperature": 50}]',
    b'{"sensor_id": 1, "building_id": 1, "temperature": 50, "unit": "\xb0C"}',
)

_EDGE_CASE_FIELDS = (
    {"sensor_id": None},
    {"sensor_id": "s-1"},
    {"sensor_id": 2**63},
    {"temperature": 41.0},
    {"temperature": "41"},
    {"temperature": 2**31},
    {"humidity": False},
    {"humidity": [90]},
    {"Humidity": 5, "place": {"temperature": 99}},
    {"timestamp": None},
    {"timestamp": 1741485600},
    {"timestamp": ""},
    {"timestamp": "2025-02-30 00:00:00"},
    {"timestamp": "2025-03-08 24:00:00"},
    {"timestamp": "2025-03-09"},
    {"timestamp": "2025-3-9 2:00:00"},
    {"timestamp": " 2025-03-09 02:00:05 "},
    {"timestamp": "2025-03-09 02:00:05\n"},
    {"timestamp": "2025-03-09T02:00:29.9999999"},
    {"timestamp": "2025-03-09T02:00:10Z"},
    {"timestamp": "2025-03-08 20:30:10-05:30"},
    {"timestamp": "2000-01-01 00:00:07"},
)

_RULES = [
    ("1", "0", "40", "-999", "-999", "dry", "Dry air"),
    ("2", "60", "100", "-999", "-999", "007", 'Damp, "very"\nand a second line '),
    ("3", "-999", "-999", "-300", "35", "cold", "Kühl – 寒い"),
    ("3", "-999", "-999", "-300", "35", "cold", "Kühl – 寒い"),
    (" +4 ", "-999", "-999", " 38 ", "1e12", "hot", None),
    ("5", "-999", "-999", "39.5", "41.", "hot", "# C:\\hot"),
    ("x", "35", "60", "30", "40", "both", "Either measure"),
    (None, "40", "50", None, None, None, "No code"),
    ("99999999999", "n/a", "50", "36,5", "NaN", "bad", "Never fires"),
    ("8", "70", "30", " ", "1e999", "bad", "Never fires"),
]

_DRAFT_RULES = [
    ("1", "0", "35", "-999", "-999", "dry", "Dry air"),
    ("4", "-999", "-999", "36", "39", "hot", "Warm"),
    ("9", ".5", "+55", "-999", "-999.0", "new", "New rule"),
    (None, None, None, None, None, None, None),
]

_EVENT_LINES = (
    "1,{time},door",
    "1,{time},door",
    "+2,{time},Door",
    " 3,{time}, door ",
    '"4","{time}","a, ""b"""',
    '5,{time},""',
    "99999999999,{time},",
    "#6,{time},换气\\",
    '7,{time},stray"quote',
    '8,{time},"open',
    '9,{time},"closed"early',
    "10,{time}",
    "11,{time},door,extra",
    "12, {time},door",
    "id,event_time,value",
    "",
    "  ",
)


def write_snapshot(snapshot_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a snapshot with the given tables, creating empty tables for any not provided."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            table_path(snapshot_dir, name),
        )
    return str(snapshot_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of an edge-case snapshot, keyed by table name."""
    rng = random.Random(seed)
    return {
        "sensor_readings": _log(rng),
        "sensor_messages": _generate_topic_records(rng, _generate_sensor_values(rng)),
        "window_alert_messages": _generate_topic_records(
            rng, _generate_window_alert_values(rng)
        ),
        "reading_alert_messages": _generate_topic_records(
            rng, _generate_reading_alert_values(rng)
        ),
        "event_lines": _generate_event_lines(rng),
        "alert_rules": _RULES,
        "draft_rules": _DRAFT_RULES,
    }


def _generate_time_offset(rng: random.Random) -> int:
    return rng.choice(_TIME_RANGE_STARTS) + 10 * rng.randrange(150)


def _generate_jitter(rng: random.Random) -> float:
    return rng.choice((0, 0, 0, 0, 0.000001, -0.000001, 0.5))


def _generate_measurements(rng: random.Random) -> tuple:
    return rng.choice(_TEMPERATURES), rng.choice(_HUMIDITIES)


def _log(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.choice((*_SENSORS, None)),
            at(_generate_time_offset(rng) + _generate_jitter(rng)),
            *_generate_measurements(rng),
        )
        for _ in range(2500)
    ]
    for sensor, step in ((20, 60), (21, 61), (22, 2)):
        temperatures = [34 if rng.random() < 0.05 else 33 for _ in range(120)]
        rows += [
            (sensor, at(_MIDNIGHT + step * (n - 60)), t, 44)
            for n, t in enumerate(temperatures)
        ]
    rows += [(23, at(900), 30, 50)] * 9 + [(23, at(900), 40, 50)]
    rows += [(24, at(1200), 30, 50)] * 60 + [
        (24, at(1200), 30, 10**n) for n in range(2, 9)
    ]
    rows += [(25, at(1500), 2**31 - 1, -(2**31)), (25, at(1501), -(2**31), 2**31 - 1)]
    rows += [
        (1, None, 50, 10),
        (None, None, None, None),
        (26, at(-(10**10) - 0.5), 45, None),
    ]
    rows += rng.sample(rows, 200)
    rng.shuffle(rows)
    return rows


def _generate_sensor_values(rng: random.Random) -> list[tuple]:
    values = []
    for _ in range(1500):
        event_time = _generate_time_offset(rng)
        value = encode_reading(
            event_time, *_generate_measurements(rng), sensor=rng.choice(_SENSORS)
        )
        if rng.random() < 0.1:
            value = json.dumps(
                json.loads(value) | rng.choice(_EDGE_CASE_FIELDS)
            ).encode()
        delay = rng.choice((0, 0, 10, 10, 20, 40, 70, 1000, -20))
        values.append(
            (value, event_time + delay + _generate_jitter(rng), "sensor_feed")
        )
    latest_sent_at = max(sent_at for _, sent_at, _ in values)
    for sensor, idle_seconds in ((30, 86400), (31, 86400.000001), (32, 90000.7)):
        values.append(
            (
                encode_reading(_TIME_RANGE_STARTS[0], sensor=sensor),
                latest_sent_at - idle_seconds,
                "other_topic",
            )
        )
    clock_reset_reading = json.loads(encode_reading(0, 46, 15)) | {
        "timestamp": "1969-12-31 19:00:05"
    }
    values.append(
        (json.dumps(clock_reset_reading).encode(), _TIME_RANGE_STARTS[0], "sensor_feed")
    )
    return values


def _generate_window_alert_values(rng: random.Random) -> list[tuple]:
    def format_timestamp(seconds: float) -> str:
        zone = timezone(timedelta(minutes=rng.choice((0, 0, 120, -330))))
        timestamp = at(seconds).replace(tzinfo=timezone.utc).astimezone(zone)
        return timestamp.isoformat(timespec="milliseconds").replace("+00:00", "Z")

    invalid_fields = (
        {"window": None},
        {"window": "soon"},
        {"window": [1]},
        {"window": {"start": format_timestamp(0), "end": "2025-03-09T02:01:00"}},
        {"t_avg": "41.5"},
        {"h_avg": None},
        {"code": 7},
        {"message": {"text": "nested"}},
        {"timestamp": "pending"},
    )
    values = []
    for _ in range(600):
        start = rng.choice((_MIDNIGHT, 0)) + 30 * rng.randrange(-12, 12)
        alert = {
            "window": {
                "start": format_timestamp(start),
                "end": format_timestamp(start + 60),
            },
            "t_avg": rng.choice((30, 35.0, 38.25, 41.5, 1e-7)),
            "h_avg": rng.choice((20.5, 40, 60.0, 75.125)),
            "code": rng.choice(("hot", "Hot", "007", "7", "both", "bad", "")),
            "message": rng.choice(("Plain", 'With "quotes"', "Kühl", "")),
            "timestamp": format_timestamp(start + 61.25),
        }
        alert |= rng.choice(invalid_fields) if rng.random() < 0.15 else {}
        payload = json.dumps(
            alert, separators=(",", ":"), ensure_ascii=rng.random() < 0.5
        )
        values.append(
            (
                payload.encode(),
                start + 10 * rng.randrange(12) + _generate_jitter(rng),
                "alerts",
            )
        )
    return values


def _generate_reading_alert_values(rng: random.Random) -> list[tuple]:
    alert_texts = (
        "Temperature too high: 41 C",
        "Temperature too high: -0.5 C",
        "Temperature too high: 41 C\n",
        "temperature too high: 41 C",
        "Humidity out of range: 081%",
        "Humidity out of range: 1e2%",
        None,
        41,
    )
    topics = ("temperature_alerts",) * 5 + ("humidity_alerts",) * 5 + ("other_topic",)
    values = []
    for _ in range(1200):
        alert = {
            "building_id": rng.choice((*_SENSORS, None, "1")),
            "alert": rng.choice(alert_texts),
        }
        sent_at = _generate_time_offset(rng) + _generate_jitter(rng)
        values.append((json.dumps(alert).encode(), sent_at, rng.choice(topics)))
    return values


def _generate_topic_records(rng: random.Random, values: list[tuple]) -> list[tuple]:
    values = values + [
        (value, _generate_time_offset(rng), values[0][2]) for value in _MALFORMED_VALUES
    ]
    keys = [
        rng.choice((None, b"", b"\xff", *[b"key-%d" % n] * 9))
        for n in range(len(values))
    ]
    messages = [(key, *value) for key, value in zip(keys, values)]
    messages += [
        (key, value, sent_at - 5, topic)
        for key, value, sent_at, topic in rng.sample(messages, 80)
    ]
    messages.sort(key=lambda message: message[2] + rng.randrange(30))
    offsets = {0: 0, 1: 2**16 - 200, 5: 2**40}
    rows = []
    for key, value, sent_at, topic in messages:
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice((1,) * 30 + (2, 100_000))
        rows.append(
            make_record(value, offsets[partition], sent_at, key, topic, partition)
        )
    rng.shuffle(rows)
    return rows


def _generate_event_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for file_name in ("plain.csv", "007", "a b+c%41=ü.csv", "_hidden.csv", ""):
        for line_number in range(1, 80):
            line = rng.choice(_EVENT_LINES).format(time=at(10 * rng.randrange(12)))
            rows.append(
                (
                    file_name,
                    line_number if line_number < 70 else line_number * 100_000,
                    line,
                )
            )
    rng.shuffle(rows)
    return rows
