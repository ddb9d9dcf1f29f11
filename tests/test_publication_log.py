"""Check the publication log against a pure-Python simulation of the triggers."""

import json
import os
import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import batched

import pytest
from pyspark.sql.functions import col

from climalert.analytics.publications import with_trigger_numbers
from climalert.operators.readings import decode
from climalert.plans.window_jobs import window_alert_publication_log
from climalert.schemas import RECORD_SCHEMA
from climalert.streaming.publication_log import log_publications, read_publications
from tests.support.building import at, create_df, encode_reading, make_record
from tests.support.comparing import collect_sorted_rows
from tests.support.snapshots import write_snapshot

HOT_RULE = ("1", None, None, "40", "300", "hot", "Hot rooms")
INTAKE_LIMIT = 600
NUM_TRIGGERS = 7
COLUMNS = (
    "trigger_no",
    "window_start",
    "t_avg",
    "send_no",
    "interim",
    "dropped_readings",
)


@pytest.fixture(scope="module")
def sent() -> list[tuple]:
    """Return ``(second, temperature)`` pairs in send order, one short of filling the last trigger."""
    rng = random.Random(8)
    return [
        (
            offset // 3 - rng.choice([0] * 20 + [15, 300, 500]),
            rng.choice([None, 36, 41, 45]),
        )
        for offset in range(NUM_TRIGGERS * INTAKE_LIMIT - 1)
    ]


@pytest.fixture(scope="module")
def records(sent) -> list[tuple]:
    """Assign records round-robin to three partitions, with a large offset gap near the end."""
    # The last value is a deliberately malformed payload.
    values = [
        *(encode_reading(second, temperature) for second, temperature in sent),
        b"junk",
    ]
    return [
        make_record(
            value, index + 10**12 * (index > len(sent) - 5), partition=index % 3
        )
        for index, value in enumerate(values)
    ]


@pytest.fixture(scope="module")
def log(spark, records, tmp_path_factory):
    tables = {"sensor_messages": records, "alert_rules": [HOT_RULE]}
    data_dir = write_snapshot(tmp_path_factory.mktemp("limited"), tables)
    return window_alert_publication_log(spark, data_dir)


def build_expected_log(sent: list[tuple], output_mode: str) -> list[tuple]:
    accepted = defaultdict(list)
    dropped = Counter()
    send_counts = Counter()
    messages = []
    for batch_id in range(NUM_TRIGGERS):
        # A trigger's max event time only closes windows at the end of the next trigger.
        prior_times = [
            second for second, _ in sent[: INTAKE_LIMIT * max(batch_id - 1, 0)]
        ]
        watermark = (
            max(prior_times) - 10
            if prior_times and output_mode == "update"
            else float("-inf")
        )
        updated_windows = set()
        for second, temperature in sent[
            INTAKE_LIMIT * batch_id : INTAKE_LIMIT * (batch_id + 1)
        ]:
            for start in (second // 30 * 30 - 30, second // 30 * 30):
                if start + 60 <= watermark:
                    dropped[start] += 1
                else:
                    updated_windows.add(start)
                    accepted[start].append(temperature)
        for start in updated_windows if output_mode == "update" else accepted:
            values = [value for value in accepted[start] if value is not None]
            if sum(values) > 40 * len(values):
                send_counts[start] += 1
                average, num_readings = sum(values) / len(values), len(accepted[start])
                messages.append(
                    (batch_id + 1, start, average, num_readings, send_counts[start])
                )
    return sorted(
        (
            trigger,
            at(start),
            average,
            send_no,
            num_readings < len(accepted[start]),
            dropped[start],
        )
        for trigger, start, average, num_readings, send_no in messages
    )


@pytest.mark.parametrize("mode", ["complete", "update"])
def test_log_matches_reference_with_rate_limited_triggers(log, sent, mode):
    rows = collect_sorted_rows(log.where(col("output_mode") == mode), *COLUMNS)
    assert rows == build_expected_log(sent, mode)
    *_, send_numbers, interim_flags, dropped_counts = zip(*rows)
    assert (
        max(send_numbers) > 1
        and any(interim_flags)
        and any(dropped_counts) == (mode == "update")
    )


def test_streaming_log_matches_simulated_log(site, records, log):
    inbox = site.folder / "inbox"
    for batch_id, batch in enumerate(batched(records, INTAKE_LIMIT)):
        existing_files = set(inbox.iterdir())
        site.deliver_unchanged(batch)
        os.utime(*set(inbox.iterdir()) - existing_files, times=(10**9 + batch_id,) * 2)
    stream_settings = replace(site.settings.stream, files_per_trigger=1)
    site.settings = replace(site.settings, stream=stream_settings)
    site.run(log_publications)
    live_df = site.run(read_publications).where(col("code") == "hot")
    assert live_df.dtypes == log.dtypes
    assert collect_sorted_rows(live_df, "output_mode", *COLUMNS) == collect_sorted_rows(
        log, "output_mode", *COLUMNS
    )


def test_trigger_limit_is_split_proportionally_across_skewed_partitions(spark):
    partition_sizes = {0: 61, 1: 30, 2: 1, 3: 11}
    records = [
        make_record(encode_reading(rank, partition), rank**5, partition=partition)
        for partition, size in partition_sizes.items()
        for rank in range(size)
    ]
    numbered_df = with_trigger_numbers(
        decode(create_df(spark, records, RECORD_SCHEMA)), 10
    )
    rows = collect_sorted_rows(numbered_df, "temperature", "event_time", "trigger_no")
    assert Counter(trigger for *_, trigger in rows) == dict.fromkeys(
        range(1, 11), 10
    ) | {11: 3}
    assert rows == sorted(rows, key=lambda row: (row[0], row[2]))
    first_trigger_counts = Counter(
        partition for partition, _, trigger in rows if trigger == 1
    )
    assert first_trigger_counts == {0: 6, 1: 3, 3: 1}


def test_each_message_has_unique_key_and_matching_payload(log):
    rows = collect_sorted_rows(log, "msg_key", "msg_value", "t_avg")
    assert len({key for key, _, _ in rows}) == len(rows)
    assert all(json.loads(value)["t_avg"] == average for _, value, average in rows)
