"""With a watermark horizon set, jobs evict old state but accept late data within the horizon."""

from dataclasses import replace
from pathlib import Path

import pytest

from climalert.settings import Windows
from climalert.streaming import event_files, feed, sensors
from tests.support.building import at, encode_reading, make_record
from tests.support.comparing import collect_sorted_rows

HOUR = 3600


@pytest.fixture(autouse=True)
def one_hour_horizon(site):
    stream_settings = replace(site.settings.stream, horizon_seconds=HOUR)
    site.settings = replace(site.settings, stream=stream_settings)


def run_with_two_late_readings(site, job):
    """Run the job, then rerun it with one reading 30 minutes late and another two hours late."""
    site.deliver(
        encode_reading(10, 41), encode_reading(5410, 41), encode_reading(2 * HOUR)
    )
    site.run(job)
    site.deliver(encode_reading(20, 45), encode_reading(5420, 45))
    return site.run(job)


def test_window_averages(site):
    report = run_with_two_late_readings(site, feed.keep_window_averages)
    averages = dict(
        collect_sorted_rows(site.stored(feed.WINDOW_AVERAGES), "window_start", "t_avg")
    )
    assert (averages[at(0)], averages[at(5400)]) == (41.0, 43.0)
    assert (len(averages), report.state_rows, report.late_rows) == (6, 4, 2)


def test_sensor_window_alerts(site):
    run_with_two_late_readings(site, sensors.match_sensor_windows)
    alerts = collect_sorted_rows(
        site.run(sensors.sensor_alerts), "window_start", "t_avg"
    )
    assert alerts == [
        (at(-30), 41.0),
        (at(0), 41.0),
        (at(5370), 43.0),
        (at(5400), 43.0),
    ]


def test_event_counts(site):
    site.settings = replace(site.settings, windows=Windows(60, 60, max_lead_seconds=10))
    for file_name, event_seconds in (
        ("a.csv", (0, 5400, 2 * HOUR)),
        ("b.csv", (0, 5400)),
    ):
        lines = [
            "id,event_time,value",
            *(f"1,{at(seconds)},door" for seconds in event_seconds),
        ]
        (Path(site.settings.event_folder) / file_name).write_text("\n".join(lines))
        site.run(event_files.count_events)
    counts = collect_sorted_rows(
        site.stored(event_files.EVENT_COUNTS), "window_start", "events"
    )
    assert counts == [(at(0), 1), (at(5400), 2), (at(2 * HOUR), 1)]


def test_retries_are_deduplicated_only_within_horizon(site):
    def make_keyed_record(sensor_id: int, sent_seconds: int) -> tuple:
        return make_record(
            encode_reading(0, sensor=sensor_id), key=b"key", sent=sent_seconds
        )

    for batch in (
        [make_keyed_record(1, 0), make_keyed_record(1, 5)],
        [make_keyed_record(1, 1800), make_keyed_record(2, 2 * HOUR)],
    ):
        site.deliver(*batch)
        site.run(feed.drop_retries)
    assert collect_sorted_rows(site.stored(feed.UNIQUE_READINGS), "sensor_id") == [
        (1,),
        (2,),
    ]
    site.deliver(make_keyed_record(1, 2 * HOUR), make_keyed_record(2, 2 * HOUR))
    site.run(feed.drop_retries)
    assert collect_sorted_rows(site.stored(feed.UNIQUE_READINGS), "sensor_id") == [
        (1,),
        (1,),
        (2,),
    ]


def test_reporting_run_is_stored_once_after_it_closes(site):
    site.deliver(
        encode_reading(0, 30), encode_reading(120, 32), encode_reading(1800, sensor=2)
    )
    site.run(sensors.store_finished_runs)
    assert site.stored(sensors.FINISHED_RUNS).isEmpty()
    site.deliver(encode_reading(60, 34, None), encode_reading(HOUR + 600, sensor=2))
    site.run(sensors.store_finished_runs)
    site.forget_last_commit(sensors.FINISHED_RUNS.name)
    site.run(sensors.store_finished_runs)
    finished_runs_df = site.stored(sensors.FINISHED_RUNS).drop("writer", "batch")
    assert collect_sorted_rows(finished_runs_df) == [(1, at(0), at(120), 3, 32.0, 50.0)]
