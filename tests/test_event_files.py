"""Tests for jobs that read directories of CSV event files. The malformed lines are synthetic."""

import os
from dataclasses import replace
from pathlib import Path

from climalert.schemas import EVENT_LINE_SCHEMA
from climalert.sources.event_files import write_event_files
from climalert.streaming import event_files as jobs
from tests.support.building import at, create_df
from tests.support.comparing import collect_sorted_rows


def write_event_file(site, file_name: str, *lines: str, ending: str = "\n") -> None:
    text = ending.join(["id,event_time,value", *lines, ""])
    (Path(site.settings.event_folder) / file_name).write_bytes(text.encode())


def test_valid_lines_are_parsed_and_malformed_lines_quarantined(site):
    valid_lines = [f'1,{at(0)},"a, ""b"""', f"x,{at(1)},"]
    write_event_file(
        site,
        "gate 1+2%.csv",
        *valid_lines,
        "",
        f'2,{at(2)},"open',
        "3,soon,door",
        ending="\r\n",
    )
    site.run(jobs.ingest_events)
    assert collect_sorted_rows(
        site.stored(jobs.EVENTS), "file_name", "event_time", "id", "event_value"
    ) == [
        ("gate 1+2%.csv", at(0), 1, 'a, "b"'),
        ("gate 1+2%.csv", at(1), None, None),
    ]
    assert collect_sorted_rows(
        site.stored(jobs.EVENTS_QUARANTINE), "file_name", "line_text", "reason"
    ) == [
        ("gate 1+2%.csv", f'2,{at(2)},"open', "bad_cells"),
        ("gate 1+2%.csv", "3,soon,door", "bad_time"),
    ]


def test_rerun_ingests_only_new_files(site):
    write_event_file(site, "a.csv", f"1,{at(0)},door")
    site.run(jobs.ingest_events)
    assert site.run(jobs.ingest_events).batches == 0
    site.forget_last_commit(jobs.EVENTS.name)
    write_event_file(site, "b.csv", f"1,{at(0)},door")
    site.run(jobs.ingest_events)
    assert collect_sorted_rows(site.stored(jobs.EVENTS), "file_name") == [
        ("a.csv",),
        ("b.csv",),
    ]


def test_restored_file_is_ingested_regardless_of_modification_time(site):
    write_event_file(site, "new.csv", f"1,{at(0)},door")
    site.run(jobs.ingest_events)
    write_event_file(site, "old.csv", f"1,{at(0)},door")
    os.utime(Path(site.settings.event_folder) / "old.csv", (10**9, 10**9))
    site.run(jobs.ingest_events)
    assert collect_sorted_rows(site.stored(jobs.EVENTS), "file_name") == [
        ("new.csv",),
        ("old.csv",),
    ]


def test_counts_update_incrementally_without_double_counting_files(site):
    stream_settings = replace(site.settings.stream, files_per_trigger=1)
    site.settings = replace(site.settings, stream=stream_settings)
    write_event_file(site, "a.csv", f"1,{at(0)},door", f"1,{at(0)},")
    write_event_file(site, "b.csv", f"2,{at(30)},door")
    assert site.run(jobs.count_events).batches == 2
    write_event_file(site, "late.csv", f"3,{at(29)},door")
    assert site.run(jobs.count_events).batches == 1
    assert collect_sorted_rows(
        site.stored(jobs.EVENT_COUNTS), "event_value", "window_start", "events"
    ) == [
        (None, at(-30), 1),
        (None, at(0), 1),
        ("door", at(-30), 2),
        ("door", at(0), 3),
        ("door", at(30), 1),
    ]


def test_large_file_is_restored_in_chunks_with_headers(spark, tmp_path):
    lines = [
        ("big.csv", line_number, f"line {line_number}")
        for line_number in range(7, 0, -1)
    ]
    write_event_files(
        create_df(spark, lines, EVENT_LINE_SCHEMA),
        str(tmp_path / "files"),
        piece_size=4,
    )
    assert [
        path.read_text().splitlines()
        for path in sorted(tmp_path.rglob("piece=*/part-*"))
    ] == [
        ["id,event_time,value", "line 2", "line 3"],
        ["id,event_time,value", "line 4", "line 5", "line 6", "line 7"],
    ]
