"""Tests for starting and stopping streaming queries."""

import os
import signal
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from climalert.settings import Stream
from climalert.streaming.inputs import sensor_records
from climalert.streaming.runner import StreamOutput, run, run_streams, trigger
from tests.support.building import encode_reading


def test_trigger_options_match_stream_settings():
    assert trigger(Stream(), default_seconds=30) == {"processingTime": "30 seconds"}
    assert trigger(Stream(trigger_seconds=0), 30) == {"processingTime": "0 seconds"}
    assert trigger(Stream(drain=True, trigger_seconds=5), 30) == {"availableNow": True}


@pytest.fixture
def interrupt():
    """Yield a function that signals this process to raise KeyboardInterrupt, like Ctrl+C."""
    previous_handler = signal.signal(signal.SIGUSR1, signal.default_int_handler)
    yield lambda: os.kill(os.getpid(), signal.SIGUSR1)
    signal.signal(signal.SIGUSR1, previous_handler)


def test_live_stream_processes_new_records_until_interrupted(
    spark, site, interrupt, caplog
):
    batch_sizes = []

    def write_batch(df, batch):
        batch_sizes.append(df.count())
        if batch.number == 0:
            site.deliver(encode_reading(1), encode_reading(2))
        else:
            interrupt()

    site.deliver(encode_reading(0))
    live_settings = replace(site.settings, stream=Stream(trigger_seconds=1))
    run(live_settings, StreamOutput("live", site.run(sensor_records), write_batch))
    assert batch_sizes == [1, 2]
    assert not spark.streams.active
    assert "live: interrupted" in caplog.text


def test_interrupt_lets_in_flight_batch_commit(site, interrupt):
    batch_sizes = []

    def write_batch(df, batch):
        interrupt()
        time.sleep(1)
        batch_sizes.append(df.count())

    site.deliver(encode_reading(0))
    output = StreamOutput("slow", site.run(sensor_records), write_batch)
    assert run(replace(site.settings, stream=Stream()), output).records == 1
    assert (
        run(site.settings, replace(output, write=lambda df, batch: None)).batches == 0
    )
    assert batch_sizes == [1]


def test_interrupted_drain_raises_keyboard_interrupt(spark, site, interrupt):
    site.deliver(encode_reading(0))
    output = StreamOutput(
        "drain", site.run(sensor_records), lambda df, batch: interrupt()
    )
    with pytest.raises(KeyboardInterrupt):
        run(site.settings, output)
    assert not spark.streams.active


def test_stream_failure_is_reported_and_stops_other_streams(spark, site, caplog):
    def fail_batch(df, batch):
        raise OSError("made to fail")

    site.deliver(encode_reading(0))
    healthy = StreamOutput("healthy", site.run(sensor_records), lambda df, batch: None)
    failing = StreamOutput("failing", site.run(sensor_records), fail_batch)
    with pytest.raises(StreamingQueryException, match="made to fail"):
        run_streams(replace(site.settings, stream=Stream()), healthy, failing)
    assert not spark.streams.active
    assert "failed, stopping" in caplog.text


def test_run_leaves_session_config_unchanged(spark, site):
    site.deliver(encode_reading(0))
    original_conf = spark.conf.getAll
    output = StreamOutput(
        "quiet", site.run(sensor_records), lambda df, batch: None, large_state=True
    )
    run(site.settings, output)
    assert spark.conf.getAll == original_conf
