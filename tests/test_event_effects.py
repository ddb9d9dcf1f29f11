"""Tests for temperature and humidity aggregates before and after events."""

import random
from statistics import mean

import pytest

from climalert.analytics.event_effects import summarize_climate_around_events
from climalert.scaling import sequences
from tests.support.building import at, create_df, create_reading_log_df
from tests.support.comparing import sort_rows, collect_sorted_rows
from tests.support.plans import measure_shuffle_rows

EVENT_SCHEMA = "sensor_id bigint, event_time timestamp_ntz, event_value string"

# An event at this second falls on the boundary between two time buckets.
BOUNDARY_SECONDS = 2 * 3600


def test_windows_are_half_open_and_cross_bucket_boundaries(spark):
    door_event = (1, at(BOUNDARY_SECONDS), "door")
    fan_event = (1, at(BOUNDARY_SECONDS), "fan")
    unmatched_event = (2, at(BOUNDARY_SECONDS), "door")
    events_df = create_df(
        spark,
        [
            door_event,
            door_event,
            fan_event,
            unmatched_event,
            (None, at(BOUNDARY_SECONDS), "door"),
            (1, at(BOUNDARY_SECONDS), None),
        ],
        "sensor_id bigint, event_time timestamp_ntz, event_value string",
    )
    readings_df = create_reading_log_df(
        spark,
        [
            (1, BOUNDARY_SECONDS - 300.5, 99, 99),
            (1, BOUNDARY_SECONDS - 300, 20, None),
            (1, BOUNDARY_SECONDS - 0.5, 30, None),
            (1, BOUNDARY_SECONDS, 40, 50),
            (1, BOUNDARY_SECONDS, 40, 50),
            (1, BOUNDARY_SECONDS + 299.5, None, 80),
            (1, BOUNDARY_SECONDS + 300, 99, 99),
            (1, None, 99, 99),
        ],
    )
    assert collect_sorted_rows(
        summarize_climate_around_events(events_df, readings_df)
    ) == [
        (*door_event, 2, 3, 25.0, 40.0, None, 60.0),
        (*fan_event, 2, 3, 25.0, 40.0, None, 60.0),
        (*unmatched_event, 0, 0, None, None, None, None),
    ]


def test_readings_are_shuffled_once(spark):
    events_df = create_df(
        spark, [(sensor_id, at(1000), "door") for sensor_id in range(10)], EVENT_SCHEMA
    )
    readings_df = create_reading_log_df(
        spark, [(n % 10, 500 + n // 10, 35, 50) for n in range(10_000)]
    )
    assert (
        0
        < sum(
            measure_shuffle_rows(
                summarize_climate_around_events(events_df, readings_df)
            )
        )
        < 11_000
    )


def test_skewed_bucket_is_preaggregated_before_reaching_a_single_task(
    spark, monkeypatch
):
    monkeypatch.setattr(sequences, "ROWS_PER_TASK", 2_000)
    events_df = create_df(spark, [(1, at(1000), "door")], EVENT_SCHEMA)
    skewed_rows = [(1, 1000 + n / 10_000, 35, 50) for n in range(20_000)]
    readings_df = create_reading_log_df(
        spark,
        [*skewed_rows, *[(sensor_id, 1000, 35, 50) for sensor_id in range(2, 500)]],
    )
    repartition_rows, bucket_shuffle_rows, *_ = measure_shuffle_rows(
        summarize_climate_around_events(events_df, readings_df)
    )
    assert repartition_rows >= len(skewed_rows)
    assert 400 < bucket_shuffle_rows < 2_000


@pytest.mark.parametrize("rows_per_task", [10**6, 500], ids=["even", "crowded"])
@pytest.mark.parametrize(
    "edge",
    [BOUNDARY_SECONDS, BOUNDARY_SECONDS - 30_000 * 86_400],
    ids=["recent", "before-1970"],
)
def test_matches_python_reference_with_nulls_and_duplicates(
    spark, monkeypatch, rows_per_task, edge
):
    monkeypatch.setattr(sequences, "ROWS_PER_TASK", rows_per_task)
    rng = random.Random(7)
    times = [None] * 50 + [
        edge + quarter_seconds / 4 for quarter_seconds in range(-2800, 2800, 5)
    ]
    column_choices = (
        [1] * 20 + [2, None],
        times,
        [None, 20, 2**31 - 1],
        [None, -5, 50],
    )
    readings = [tuple(map(rng.choice, column_choices)) for _ in range(400)] * 2
    events = [
        (sensor_id, edge + offset)
        for sensor_id in (1, 2, 3)
        for offset in (-300, -1, 0, 17, 300, 999)
    ]

    def aggregate_window(sensor_id, start):
        timestamped_rows = [
            row for row in readings if row[0] == sensor_id and row[1] is not None
        ]
        window_rows = [row for row in timestamped_rows if start <= row[1] < start + 300]
        measures = (
            [row[n] for row in window_rows if row[n] is not None] for n in (2, 3)
        )
        return len(window_rows), *(
            mean(values) if values else None for values in measures
        )

    expected = []
    for sensor_id, event_time in events:
        before_after = zip(
            aggregate_window(sensor_id, event_time - 300),
            aggregate_window(sensor_id, event_time),
        )
        expected.append(
            (
                sensor_id,
                at(event_time),
                "fan",
                *(value for pair in before_after for value in pair),
            )
        )
    events = create_df(
        spark,
        [(sensor_id, at(event_time), "fan") for sensor_id, event_time in events * 2],
        EVENT_SCHEMA,
    )
    assert collect_sorted_rows(
        summarize_climate_around_events(events, create_reading_log_df(spark, readings))
    ) == sort_rows(expected)


def test_handles_empty_events_or_readings(spark):
    door_event = (1, at(0), "door")
    result_df = summarize_climate_around_events(
        create_df(spark, [door_event], EVENT_SCHEMA), create_reading_log_df(spark, [])
    )
    assert collect_sorted_rows(result_df) == [
        (*door_event, 0, 0, None, None, None, None)
    ]
    assert summarize_climate_around_events(
        create_df(spark, [], EVENT_SCHEMA),
        create_reading_log_df(spark, [(1, 0, 35, 50)]),
    ).isEmpty()
