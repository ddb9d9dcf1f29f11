"""Test that archives round-trip regardless of input splits. Pages and corrupt files are synthetic."""

import gzip
from pathlib import Path

import pytest

from climalert.llm.warc.pages import build_page_records, restore_pages
from climalert.llm.warc.reader import (
    CorruptArchiveError,
    find_candidate_records,
    read_archives,
)
from climalert.llm.warc.writer import write_archives
from climalert.scaling import lookups
from tests.llm.support import generate_text, create_df_with_conflicting_columns
from tests.support.building import create_df
from tests.support.comparing import sort_rows, collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def resource(block: bytes) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nNote: one\r\n two\r\ncontent-length: %d\r\n\r\n"
    return header % len(block) + block + b"\r\n\r\n"


@pytest.mark.parametrize(
    "gzip_level, broadcast_rows", [(None, 10), (3, -1)], ids=["plain", "gzip"]
)
def test_edge_case_pages_round_trip(
    spark, tmp_path, monkeypatch, gzip_level, broadcast_rows
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", broadcast_rows)
    at_dedup_threshold = "é" * 50
    below_dedup_threshold = "x" * 99
    url = "http://example.org/"
    nested_records = resource(b"inner").decode() * 30
    html_bodies = [
        None,
        "",
        below_dedup_threshold,
        below_dedup_threshold,
        at_dedup_threshold,
        at_dedup_threshold,
        at_dedup_threshold,
        nested_records,
        generate_text(0, 60_000),
    ]
    pages = [(page_id, url, html) for page_id, html in enumerate(html_bodies)]
    pages += [pages[4], pages[5], (None, url, at_dedup_threshold), (20, None, "a")]
    pages += [(21, "a b\r\nWARC-Type: x" + "y" * 70_000, "b")]
    archive_dir = str(tmp_path / "with space")
    manifest_df = write_archives(
        build_page_records(
            create_df_with_conflicting_columns(spark, pages, PAGE_SCHEMA)
        ),
        archive_dir,
        gzip_level,
    )
    assert sum(row.records for row in manifest_df.collect()) == len(pages)
    for file in Path(archive_dir).iterdir():
        assert (gzip.decompress if gzip_level else bytes)(file.read_bytes()).startswith(
            b"WARC/1.1"
        )

    restored_df = restore_pages(read_archives(spark, archive_dir, split_bytes=60_000))
    expected = [
        (
            page_id,
            (url or "about:blank").replace(" ", "%20").replace("\r\n", "%0D%0A"),
            (html or "").encode(),
            *(
                ("revisit", 4)
                if html == at_dedup_threshold and page_id != 4
                else ("response", None)
            ),
        )
        for page_id, url, html in pages
    ]
    actual = collect_sorted_rows(
        restored_df, "page_id", "url", "content", "record_type", "refers_to"
    )
    assert actual == sort_rows(expected)


def test_records_nested_in_payloads_are_candidates_but_not_returned(spark, tmp_path):
    nested_record = resource(b"not a record")
    # The second block is truncated so that its nested record is directly followed by a real record.
    blocks = [
        nested_record * 9,
        nested_record[:-4],
        b"",
        gzip.compress(nested_record) * 9,
        b"WARC/1.1\r\n" * 40,
        b"last",
    ]
    records = list(map(resource, blocks))
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(gzip.compress(record, 0) for record in records)
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "empty.warc").touch()
    actual = read_archives(spark, str(tmp_path), split_bytes=101).collect()
    assert sorted(row.payload for row in actual) == sorted(3 * blocks)
    assert {row.fields["note"] for row in actual} == {"one two"}

    for path in (tmp_path / "a.warc", tmp_path / "b.warc.gz"):
        files_df = create_df(
            spark, [(f"file:{path}", path.stat().st_size)], "file string, length bigint"
        )
        assert (
            find_candidate_records(files_df, split_bytes=101, tasks=2).count()
            >= len(blocks) + 9
        )


def test_corrupt_archive_raises_unless_salvage_is_enabled(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        resource(b"whole") + resource(b"cut short")[:-9]
    )
    with pytest.raises(CorruptArchiveError, match=f"offset {len(resource(b'whole'))}"):
        read_archives(spark, str(tmp_path))
    assert collect_sorted_rows(
        read_archives(spark, str(tmp_path), salvage=True), "payload"
    ) == [(b"whole",)]


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(
        build_page_records(create_df_with_conflicting_columns(spark, [], PAGE_SCHEMA)),
        str(tmp_path),
    ).isEmpty()
    assert restore_pages(read_archives(spark, str(tmp_path))).collect() == []
