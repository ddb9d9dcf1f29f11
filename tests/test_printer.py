"""Tests for printing messages from the alert topics."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from climalert import schemas
from climalert.settings import Endpoint
from climalert.streaming import printer
from tests.support.building import create_arrow_table, make_record
from tests.support.comparing import collect_sorted_rows


@pytest.fixture
def send(site):
    root = site.folder / "alert_topics"
    site.settings = replace(site.settings, source=Endpoint("folder", str(root)))

    def write_topic_file(topic: str, values_by_offset: dict) -> None:
        records = [
            make_record(value, offset, topic=topic)
            for offset, value in values_by_offset.items()
        ]
        topic_dir = root / f"name={topic}"
        topic_dir.mkdir(parents=True, exist_ok=True)
        path = topic_dir / f"{min(values_by_offset)}.parquet"
        pq.write_table(create_arrow_table(records, schemas.RECORD_SCHEMA), path)

    return write_topic_file


def test_console_prints_each_alert_once_in_order_across_restarts(
    site, send, capsys, monkeypatch
):
    monkeypatch.setattr(printer, "MESSAGES_PER_PIECE", 7)
    send("window_alerts", {n: f" alert {n} " for n in reversed(range(30))})
    site.run(printer.print_alerts)
    expected = [f"window_alerts[0]@{n}\t alert {n} " for n in range(30)]
    assert capsys.readouterr().out.splitlines() == expected

    # The invalid UTF-8 bytes are synthetic test data.
    send("humidity_alerts", {5: b"\xff", 6: None, 7: "", 8: "zwei\nZeilen ü"})
    site.run(printer.print_alerts)
    expected = "humidity_alerts[0]@7\t\nhumidity_alerts[0]@8\tzwei\nZeilen ü\n"
    assert capsys.readouterr().out == expected
    quarantined = collect_sorted_rows(
        site.stored(printer.PRINTER_QUARANTINE), "msg_offset", "reason"
    )
    assert quarantined == [(5, "bad_utf8"), (6, "null_value")]

    assert site.run(printer.print_alerts).records == 0
    assert capsys.readouterr().out == ""


def test_transcript_numbering_spans_batches_and_replay_is_idempotent(site, send):
    site.settings = replace(
        site.settings,
        print_to_transcript=True,
        stream=replace(site.settings.stream, files_per_trigger=1),
    )
    send("window_alerts", {9: "b", 3: "a"})
    site.run(printer.print_alerts)
    site.forget_last_commit("alert_printer")
    send("window_alerts", {2**40: "d", 70_000: "c"})
    site.run(printer.print_alerts)
    printed = collect_sorted_rows(
        site.run(printer.read_transcript), "run_no", "print_no", "alert_text"
    )
    assert printed == [(2, 1, "a"), (2, 2, "b"), (2, 3, "c"), (2, 4, "d")]
    for path in (site.folder / "transcript").rglob("*.parquet"):
        offsets = pq.ParquetFile(path).read()["msg_offset"].to_pylist()
        assert offsets == sorted(offsets)
