"""Tests for window alert jobs: output modes, late readings, restarts and rule changes."""

import logging
import uuid
from dataclasses import replace
from pathlib import Path

import pytest

from climalert.operators.window_alerts import decode
from climalert.settings import Endpoint, Topics, Windows
from climalert.sources import console
from climalert.streaming import service
from climalert.streaming import window_alerts as jobs
from climalert.streaming.alert_topic import read_alerts
from climalert.streaming.inputs import rules_in_force
from tests.support.building import RULES_CSV, at, create_df, encode_reading, make_record
from tests.support.comparing import collect_sorted_rows


def alerts(site, *columns, after=None):
    """Return published alerts as sorted rows, only those sent since run ``after`` if given."""
    published_df = decode(site.published(site.settings.topics.window_alerts))
    return collect_sorted_rows(
        published_df.where(published_df.batch > (after.last_batch if after else -1)),
        *columns,
    )


def test_publish_all_windows_includes_late_readings_and_republishes_all_alerts(site):
    site.deliver(
        encode_reading(10, 41), encode_reading(610, humidity=10), b"made-up junk", None
    )
    first_run = site.run(jobs.publish_all_windows)
    site.deliver(encode_reading(20, 45))
    second_run = site.run(jobs.publish_all_windows)
    assert (first_run.records, second_run.records, second_run.late_rows) == (4, 1, 0)
    assert alerts(site, "window_start", "t_avg", "code", after=first_run) == [
        (at(-30), 43.0, "hot"),
        (at(0), 43.0, "hot"),
        (at(570), 35.0, "dry"),
        (at(600), 35.0, "dry"),
    ]
    assert len({uuid.UUID(key.decode()) for (key,) in alerts(site, "msg_key")}) == 8


def test_closed_windows_are_published_once_for_both_measures_and_evicted(site, caplog):
    site.deliver(
        encode_reading(10, 41), encode_reading(610, humidity=10), encode_reading(1200)
    )
    first_run = site.run(jobs.publish_closed_windows)
    site.deliver(encode_reading(20, 45), encode_reading(1800))
    with caplog.at_level(logging.WARNING):
        second_run = site.run(jobs.publish_closed_windows)
    assert alerts(site, "window_start", "t_avg", "code") == [
        (at(-30), 41.0, "hot"),
        (at(0), 41.0, "hot"),
        (at(570), 35.0, "dry"),
        (at(600), 35.0, "dry"),
    ]
    assert (first_run.late_rows, second_run.late_rows, second_run.state_rows) == (
        0,
        2,
        2,
    )
    assert second_run.watermark == at(1790)
    assert "dropped 2 late" in caplog.text


def test_window_closes_exactly_when_watermark_reaches_window_end(site):
    site.deliver(encode_reading(10, 41), encode_reading(39, None))
    site.run(jobs.publish_closed_windows)
    assert alerts(site, "window_end") == []
    site.deliver(encode_reading(29, 43), encode_reading(40, None))
    site.run(jobs.publish_closed_windows)
    assert alerts(site, "window_end", "t_avg") == [(at(30), 42.0)]


@pytest.mark.parametrize(
    ("max_lead", "average", "ignored"), [(None, 41.0, 0), (10, 43.0, 1)]
)
def test_clock_skew_closes_windows_early_unless_max_lead_is_set(
    site, max_lead, average, ignored
):
    site.settings = replace(site.settings, windows=Windows(max_lead_seconds=max_lead))
    site.deliver(
        make_record(encode_reading(10, 41), sent=0),
        make_record(encode_reading(9000, sensor=2), sent=11),
    )
    report = site.run(jobs.publish_closed_windows)
    site.deliver(
        make_record(encode_reading(20, 45), sent=20),
        make_record(encode_reading(600), sent=600),
    )
    site.run(jobs.publish_closed_windows)
    assert alerts(site, "window_start", "t_avg") == [
        (at(-30), average),
        (at(0), average),
    ]
    assert report.counters["fast_clock_readings"] == ignored


@pytest.mark.parametrize(
    "job",
    [jobs.publish_all_windows, jobs.publish_closed_windows, service.serve_all_alerts],
)
def test_window_state_is_retained_while_rule_file_is_empty(site, job):
    Path(site.settings.rule_file).write_text(RULES_CSV.splitlines()[0])
    site.deliver(encode_reading(10, 41))
    site.run(job)
    assert alerts(site, "code") == []
    Path(site.settings.rule_file).write_text(RULES_CSV)
    site.deliver(encode_reading(20, 45), encode_reading(600))
    site.run(job)
    assert alerts(site, "window_start", "t_avg") == [(at(-30), 43.0), (at(0), 43.0)]


def test_only_updated_open_windows_are_republished(site):
    site.deliver(encode_reading(10, 41), encode_reading(610, 41))
    first_run = site.run(jobs.publish_touched_windows)
    site.deliver(encode_reading(20, 45), encode_reading(640, 45))
    site.run(jobs.publish_touched_windows)
    assert len(alerts(site, "code")) == 6
    assert alerts(site, "window_start", "t_avg", after=first_run) == [
        (at(600), 43.0),
        (at(630), 45.0),
    ]


@pytest.mark.parametrize(
    ("job", "stream"),
    [
        (jobs.publish_all_windows, "window_alerts"),
        (jobs.publish_closed_windows, "closed_window_alerts"),
        (jobs.publish_touched_windows, "touched_window_alerts"),
    ],
)
def test_publishing_is_idempotent_on_restart_and_batch_replay(site, job, stream):
    site.deliver(encode_reading(10, 41), encode_reading(600))
    site.run(job)
    published = alerts(site, "msg_key", "msg_value")
    assert len(published) == 2
    assert site.run(job).batches == 0
    site.forget_last_commit(stream)
    assert site.run(job).batches == 1
    assert alerts(site, "msg_key", "msg_value") == published


def test_rule_file_changes_apply_after_restart(site):
    site.deliver(encode_reading(10, 41), encode_reading(610, 43))
    site.run(jobs.publish_closed_windows)
    Path(site.settings.rule_file).write_text(RULES_CSV.replace("hot", "scorching"))
    site.deliver(encode_reading(1200))
    site.run(jobs.publish_closed_windows)
    assert (
        alerts(site, "t_avg", "code") == [(41.0, "hot")] * 2 + [(43.0, "scorching")] * 2
    )


def test_rule_file_changes_do_not_affect_loaded_rules(site):
    rules = site.run(rules_in_force)
    Path(site.settings.rule_file).write_text("half saved")
    averages_df = create_df(
        site.spark, [(20.0, 20.0), (50.0, 80.0)], "t_avg double, h_avg double"
    )
    assert collect_sorted_rows(rules.alerts(averages_df), "code") == [
        ("cold",),
        ("dry",),
        ("hot",),
        ("wet",),
    ]


def test_windows_topics_and_files_per_trigger_are_configurable(site):
    site.settings = replace(
        site.settings,
        windows=Windows(length_seconds=600, slide_seconds=600),
        topics=Topics(window_alerts="elsewhere"),
        stream=replace(site.settings.stream, files_per_trigger=1),
    )
    site.deliver(encode_reading(10, 41))
    site.deliver(encode_reading(590, 41))
    assert site.run(jobs.publish_all_windows).batches == 2
    published = set(alerts(site, "topic", "window_start", "window_end"))
    assert published == {("elsewhere", at(0), at(600))}


def test_console_job_prints_untruncated_output_without_topic_or_checkpoint(
    site, capsys
):
    site.settings = replace(site.settings, sink=Endpoint("kafka"), checkpoint_root=None)
    site.deliver(
        encode_reading(10, 41), encode_reading(10, 20).replace(b"09 02", b"09T02")
    )
    for _ in range(2):
        assert site.run(jobs.watch_on_console).records == 2
        output = capsys.readouterr().out
        assert "Batch 0: 2 messages" in output
        assert (
            output.count('"t_avg":41.0,"h_avg":50.0,"code":"hot","message":"Hot rooms"')
            == 2
        )


def test_hourly_digest_is_written_once_per_completed_hour(site):
    site.deliver(encode_reading(10, 41), encode_reading(3590, 41))
    site.run(jobs.digest_hours)
    assert site.stored(jobs.HOURLY_DIGEST).isEmpty()
    site.deliver(encode_reading(3610, None))
    site.run(jobs.digest_hours)
    site.forget_last_commit(jobs.HOURLY_DIGEST.name)
    site.run(jobs.digest_hours)
    digest_df = site.stored(jobs.HOURLY_DIGEST).drop("writer", "batch")
    assert collect_sorted_rows(digest_df) == [(at(0), "hot", 3, at(-30), at(3540))]


def test_service_updates_and_retracts_window_alerts(site):
    def get_active_alerts():
        compacted_df = service.compact_messages(site.published("window_alerts"))
        return collect_sorted_rows(
            decode(compacted_df), "window_start", "code", "h_avg"
        )

    site.deliver(encode_reading(10, 41, 10), encode_reading(610, 20))
    site.run(service.serve_all_alerts)
    assert len(get_active_alerts()) == 6
    site.deliver(encode_reading(20, 31, 30))
    site.run(service.serve_all_alerts)
    assert get_active_alerts() == [
        (at(-30), "dry", 20.0),
        (at(0), "dry", 20.0),
        (at(570), "cold", 50.0),
        (at(600), "cold", 50.0),
    ]


def test_service_restart_produces_no_duplicates(site):
    def count_output_rows():
        topics = ("window_alerts", "temperature_alerts", "humidity_alerts")
        output_dfs = [*map(site.published, topics), site.stored(service.QUARANTINE)]
        return [df.count() for df in output_dfs]

    site.deliver(encode_reading(10, 41, 10), b'{"temperature": 50}', None)
    site.run(service.serve_all_alerts)
    assert count_output_rows() == [4, 2, 1, 2]
    site.run(service.serve_all_alerts)
    site.forget_last_commit(service.STREAM_NAME)
    site.run(service.serve_all_alerts)
    assert count_output_rows() == [4, 2, 1, 2]


def test_read_alerts_prints_each_alert_once(site, capsys, monkeypatch):
    monkeypatch.setattr(console, "MESSAGES_PER_PIECE", 30)
    site.settings = replace(site.settings, sink=Endpoint("console"))
    texts = [f"alert number {number}" for number in range(100)]
    site.deliver(*texts)
    site.run(read_alerts)
    site.run(read_alerts)
    lines = capsys.readouterr().out.splitlines()
    assert sorted(line.split("\t")[1] for line in lines if "\t" in line) == sorted(
        texts
    )


def test_pipeline_result_contains_only_latest_published_batch(site):
    site.write_log([(sensor, 10, 40 + sensor, 50) for sensor in (1, 2, 3, 4)])
    site.run(service.run_chain)
    site.write_log([(5, 10, 60, 50)])
    reports = site.run(service.run_chain)
    latest_df = decode(site.run(service.last_texts, reports=reports))
    assert site.published("alert_texts").count() == 4
    assert collect_sorted_rows(latest_df, "window_start", "t_avg") == [
        (at(-30), 46.0),
        (at(0), 46.0),
    ]
