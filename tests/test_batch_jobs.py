"""Test that the batch jobs can be rerun safely."""

from dataclasses import replace
from pathlib import Path

import pytest

from climalert.batch import backfill, history, intake
from climalert.settings import Limits
from tests.support.building import at, encode_reading, make_record
from tests.support.comparing import collect_sorted_rows

MIDNIGHT = -2 * 3600
YESTERDAY = at(MIDNIGHT - 1).date()
TODAY = at(MIDNIGHT).date()


def list_table_files(harness, table, pattern: str) -> set[Path]:
    files = set(Path(table.at(harness.settings).path).glob(f"{pattern}/*.parquet"))
    assert files
    return files


def test_window_alert_backfill_overwrites_only_requested_partition(site):
    site.write_log([(1, MIDNIGHT - 600, 41, 50), (1, MIDNIGHT + 10, 41, 50)])
    site.run(backfill.backfill_window_alerts)
    files_before = list_table_files(site, backfill.WINDOW_ALERTS, f"alert_date={TODAY}")
    site.write_log([(1, MIDNIGHT + 10, 45, 50)])
    site.run(backfill.backfill_window_alerts, dates=[YESTERDAY])
    assert collect_sorted_rows(
        site.stored(backfill.WINDOW_ALERTS), "alert_date", "window_start", "t_avg"
    ) == [
        (YESTERDAY, at(MIDNIGHT - 30), 45.0),
        (TODAY, at(MIDNIGHT), 41.0),
    ]
    assert (
        list_table_files(site, backfill.WINDOW_ALERTS, f"alert_date={TODAY}")
        == files_before
    )


def test_backfill_clears_partition_with_no_remaining_alerts(site):
    site.write_log([(1, 0, 41, 50)])
    site.run(backfill.backfill_window_alerts)
    site.write_log([(1, 0, 35, 50)])
    site.run(backfill.backfill_window_alerts, dates=[TODAY])
    assert site.stored(backfill.WINDOW_ALERTS).isEmpty()


def test_reading_alert_backfill_is_idempotent_and_applies_new_limits(site):
    site.write_log([(1, 0, 41, 10), (1, 0, 41, 10)])
    for _ in range(2):
        site.run(backfill.backfill_reading_alerts)
        assert site.stored(backfill.READING_ALERTS).count() == 4
    site.settings = replace(site.settings, limits=Limits(max_temperature=50))
    site.run(backfill.backfill_reading_alerts)
    assert (
        collect_sorted_rows(site.stored(backfill.READING_ALERTS), "topic")
        == [("humidity_alerts",)] * 2
    )


def test_rollup_backfill_overwrites_only_requested_partition(site):
    site.write_log([(1, MIDNIGHT - 1, 30, 50), (1, MIDNIGHT, 31, 50)])
    site.run(backfill.backfill_rollups)
    site.write_log([(1, MIDNIGHT - 1, 20, 50), (1, MIDNIGHT, 21, 50)])
    site.run(backfill.backfill_rollups, dates=[TODAY])
    actual = collect_sorted_rows(site.stored(backfill.ROLLUPS), "period_date", "t_max")
    assert actual == [(YESTERDAY, 30)] * 3 + [(TODAY, 21)] * 3


def test_merge_is_idempotent_and_preserves_other_partitions(site):
    site.write_log([(1, MIDNIGHT - 1, 30, 50), (1, 0.2, 31, 50), (1, 0.7, 32, 50)])
    site.deliver(
        make_record(encode_reading(0, None), sent=9),
        make_record(encode_reading(0, 39), sent=8),
        encode_reading(5, 36),
    )
    site.run(history.merge_log)
    files_before = list_table_files(site, history.HISTORY, f"event_date={YESTERDAY}")
    expected = [
        (1, at(MIDNIGHT - 1), 30, 50, "kept"),
        (1, at(0), None, 50, "replaced"),
        (1, at(5), 36, 50, "inserted"),
    ]
    for _ in range(2):
        site.run(history.merge_topic)
        assert collect_sorted_rows(site.run(history.read_history)) == expected
    assert (
        list_table_files(site, history.HISTORY, f"event_date={YESTERDAY}")
        == files_before
    )
    site.run(history.merge_log)
    assert collect_sorted_rows(site.run(history.read_history)) == expected


def test_split_topic_quarantines_raw_records_and_is_idempotent(site):
    # The invalid bytes are synthetic test data.
    site.deliver(encode_reading(0), make_record(b"\xff\xfe", key=b"k"))
    for _ in range(2):
        assert site.run(intake.split_topic) == intake.SplitReport(good=1, quarantined=1)
    quarantined_df = site.stored(intake.QUARANTINED_RECORDS)
    actual = collect_sorted_rows(
        quarantined_df, "msg_key", "msg_value", "msg_offset", "reason"
    )
    assert actual == [(b"k", b"\xff\xfe", 1, "bad_utf8")]


def test_split_topic_raises_on_lost_records(site, monkeypatch):
    monkeypatch.setattr(
        intake.readings, "split_malformed", lambda df: (df.limit(0),) * 2
    )
    site.deliver(encode_reading(0))
    with pytest.raises(intake.LostRecordsError):
        site.run(intake.split_topic)


def test_preview_prints_and_returns_rules(site, capsys):
    assert site.run(intake.preview_rules).count() == 4
    assert "Damp air" in capsys.readouterr().out
