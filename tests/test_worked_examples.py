"""Test reports on small inputs against hand-calculated results."""

import json
from datetime import datetime

import pytest

from climalert.plans import messages, sensors, stream_jobs, window_jobs, window_rules
from tests.support.building import START, at, encode_reading, make_record
from tests.support.comparing import collect_sorted_rows
from tests.support.snapshots import write_snapshot

HOT_RULE = ("1", None, None, "40", "300", "hot", "Hot rooms")
TODAY = START.date()


@pytest.fixture
def report(spark, tmp_path):
    def run_report(
        plan, *columns: str, log=(), rules=(HOT_RULE,), **tables
    ) -> list[tuple]:
        reading_rows = [
            (sensor, at(second), *measures) for sensor, second, *measures in log
        ]
        tables |= {"sensor_readings": reading_rows, "alert_rules": rules}
        return collect_sorted_rows(
            plan(spark, write_snapshot(tmp_path, tables)), *columns
        )

    return run_report


def test_detects_initial_and_ongoing_outages(report):
    log = [(1, 0, None, 50), (1, 120, 30, None), (1, 300, 30, None)]
    assert report(window_rules.measure_outages, log=log) == [
        ("humidity", at(0), None, 10, 4),
        ("temperature", None, at(120), 4, 2),
        ("temperature", at(120), at(300), 4, 0),
    ]


def test_rule_usage_handles_duplicate_rule_and_unused_rule_with_null_id(report):
    matching_rule, unused_rule = [
        (None, low, high, None, None, "wet", None) for low, high in ("19", "89")
    ]
    columns = ("rule_id", "humidity_min", "copies", "windows", "sole_windows")
    rules = [HOT_RULE, HOT_RULE, matching_rule, unused_rule]
    usage = report(window_rules.rule_usage, *columns, log=[(1, 0, 45, 5)], rules=rules)
    assert usage == [(None, "1", 1, 2, 2), (None, "8", 1, 0, 0), ("1", None, 2, 2, 0)]


def test_out_of_order_record_is_not_attributed_to_accurate_clock(report):
    timings = [(1, 100, 100), (2, 0, 0), (3, 500, 110), (4, 120, 120)]
    records = [
        make_record(encode_reading(event_time, sensor=n), n, sent)
        for n, event_time, sent in timings
    ]
    causes = report(messages.late_reading_causes, sensor_messages=records)
    assert causes == [(3, 1, 380.0, at(120), at(120))]


def test_pre_epoch_reading_is_not_late(report):
    pre_epoch_offset = int((datetime(1969, 12, 31, 19, 0, 5) - START).total_seconds())
    records = [
        make_record(encode_reading(pre_epoch_offset, 45), 0),
        make_record(encode_reading(0), 1),
    ]
    window_starts = report(
        window_jobs.window_alert_append_job, "window_start", sensor_messages=records
    )
    assert window_starts == [(at(pre_epoch_offset - 35),), (at(pre_epoch_offset - 5),)]


def test_event_ingestion_preserves_long_file_name(report):
    name = "показники_датчиків_головної_будівлі/" * 3 + ".csv"
    lines = [(name, 1, "id,event_time,value"), (name, 2, f"7,{at(0)},door")]
    assert report(stream_jobs.ingest_event_files, event_lines=lines) == [
        (name, 7, at(0), "door")
    ]


def test_empty_window_ends_alert_episode(report):
    log = [(1, 0, 42, None), (1, 60, 44, 50), (1, 150, 41, None)]
    assert report(window_rules.alert_episodes, log=log) == [
        ("hot", at(-30), at(120), 4, 42.0, 44.0, 50.0, 50.0),
        ("hot", at(120), at(210), 2, 41.0, 41.0, None, None),
    ]


def test_contributor_ties_are_broken_by_lowest_sensor_id(report):
    log = [
        (3, 0, 50, 50),
        (2, 1, 50, 50),
        (4, 2, 35, 50),
        (None, 3, 45, 50),
        (5, 4, None, 50),
    ]
    expected = [(at(start), "hot", "temperature", 3, 2, 4, 2) for start in (-30, 0)]
    assert report(window_rules.alert_contributors, log=log) == expected


def test_late_reading_corrects_only_the_closed_window(report):
    records = [
        make_record(encode_reading(5, 45), 0, sent=5),
        make_record(encode_reading(6, 25), 1, sent=70),
    ]
    corrections = report(window_rules.late_alert_corrections, sensor_messages=records)
    assert corrections == [(at(-30), "hot", "retract", 35.0, 50.0, 1)]


def test_breach_duration_per_point_is_capped_at_one_minute(report):
    log = [(1, 0, 41, 50), (1, 0.5, 30, 50), (1, 20, 40, 19), (1, 500, None, None)]
    assert report(sensors.time_in_breach, log=log) == [(1, TODAY, 140, 20, 60)]


def test_resampling_forward_fills_up_to_five_minutes(report):
    resampled = report(
        sensors.resample_readings, log=[(1, 0, 30, 50), (1, 31, None, 60)]
    )
    assert resampled == [
        *[(1, at(second), 30, 50, at(0)) for second in (0, 30)],
        *[(1, at(second), 30, 60, at(31)) for second in range(60, 301, 30)],
        (1, at(330), None, 60, at(31)),
    ]


def test_jump_requires_change_above_threshold_within_one_minute(report):
    log = [(1, 0, 30, 50), (1, 10, 35, None), (1, 60, 29, 65), (1, 121, 50, 10)]
    assert report(sensors.reading_jumps, log=log) == [
        (1, "temperature", at(60), 29, at(10), 35)
    ]


def test_alert_joins_latest_reading_as_of_alert_time(report):
    alerts = [make_record(json.dumps({"building_id": n}), n, sent=10) for n in (1, 2)]
    log = [
        (1, -90_000, 41, 50),
        (1, -90_000, 42, None),
        (1, 11, 50, 50),
        (2, 11, 50, 50),
    ]
    columns = ("building_id", "reading_time", "temperature", "humidity")
    actual = report(
        sensors.reading_alert_context, *columns, log=log, reading_alert_messages=alerts
    )
    assert actual == [(1, at(-90_000), 42, None), (2, None, None, None)]


def test_reconciliation_counts_each_delivery_status(report):
    log = [(1, 0, 35, 50), (1, 1.5, 35, 50), (1, 2, 35, 50), (1, 2, 36, 50)]
    records = [
        make_record(encode_reading(second), n)
        for n, second in enumerate((1, 1, 2, 3, 4))
    ]
    counts = report(messages.reconcile_delivery, log=log, sensor_messages=records)
    assert counts == [(1, TODAY, 1, 2, 1, 1)]


def test_backlog_drains_during_idle_triggers(report):
    records = [make_record(b"", n, sent=0 if n < 20 else 60) for n in range(35)]
    columns = (
        "records_per_trigger",
        "peak_arrivals",
        "peak_backlog",
        "peak_wait_seconds",
    )
    backlog = report(messages.intake_limit_backlog, *columns, sensor_messages=records)
    assert backlog[:2] == [(6, 20, 17, 90), (60, 20, 0, 0)]


def test_duplicate_rows_do_not_flag_sensor_id_as_shared(report):
    log = [
        (1, 0, 30, 50),
        (1, 0, 30, 50),
        (2, 0, 30, 50),
        (2, 0.5, 31, 50),
        (2, 1, 32, 50),
    ]
    columns = ("sensor_id", "seconds", "conflict_share", "most_values")
    assert report(sensors.shared_sensor_ids, *columns, log=log) == [(2, 2, 0.5, 2)]
