"""Test that a trigger does not read or rewrite data stored for other sensors and hours."""

import json

import pyarrow.parquet as pq
import pytest

from climalert.streaming import reading_alerts, sensors, service
from tests.support.building import encode_reading, make_record


def hot_reading(sensor: int, second: int) -> list[tuple]:
    return [make_record(encode_reading(second, 45, sensor=sensor), sent=second)]


def both_alerts(sensor: int, second: int) -> list[tuple]:
    payload = json.dumps({"building_id": sensor})
    return [
        make_record(payload, sent=second, topic=f"{measure}_alerts")
        for measure in ("temperature", "humidity")
    ]


@pytest.mark.parametrize(
    "job, records",
    [
        (reading_alerts.pair_heat_with_humidity, both_alerts),
        (service.serve_all_alerts, hot_reading),
        (sensors.summarise_runs, hot_reading),
        (sensors.keep_latest_readings, hot_reading),
        (sensors.track_contacts, hot_reading),
    ],
)
def test_small_batch_does_not_read_or_rewrite_unrelated_files(site, job, records):
    site.deliver(*records(1, 0), *records(2, 20_000))
    site.run(job)
    existing_files = [
        path for path in site.folder.rglob("*.parquet") if path.parent.name != "inbox"
    ]
    # Deliberately corrupt these files so that any attempt to read one fails the job.
    for path in existing_files:
        path.write_bytes(b"not Parquet at all")
    site.deliver(*records(3, 9000))
    assert site.run(job).records > 0
    assert existing_files and all(
        path.read_bytes() == b"not Parquet at all" for path in existing_files
    )


@pytest.mark.parametrize(
    "job, records, key",
    [
        (reading_alerts.track_incidents, hot_reading, "sensor_id"),
        (reading_alerts.throttle_alerts, both_alerts, "building_id"),
    ],
)
def test_trigger_writes_state_only_for_affected_keys(site, job, records, key):
    site.deliver(*records(1, 0), *records(2, 20_000))
    site.run(job)
    existing_files = set(site.folder.rglob("carried/**/*.parquet"))
    site.deliver(*records(3, 9000))
    site.run(job)
    new_files = set(site.folder.rglob("carried/**/*.parquet")) - existing_files
    assert existing_files and all(path.exists() for path in existing_files)
    assert {
        value for path in new_files for value in pq.read_table(path)[key].to_pylist()
    } == {3}
