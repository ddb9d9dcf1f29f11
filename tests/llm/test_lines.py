"""Tests for line deduplication and its sorted runs against an in-memory reference."""

import random
from collections import defaultdict
from pathlib import Path

import pytest

from climalert.llm.dedup.line_runs import SORTED_SCAN_CONF
from climalert.llm.dedup.lines import LineDedup
from climalert.session import session_options
from tests.llm.support import EDGE_CASE_TEXTS, create_df_with_conflicting_columns
from tests.support.building import create_df
from tests.support.comparing import sort_rows, collect_sorted_rows

COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")
FOOTER = "A footer that all pages share"


def deduplicate_lines_reference(
    rows: list[tuple], seen_rows: list[tuple]
) -> list[tuple]:
    def normalise(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in seen_rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)

    def should_keep(line: str, doc_id: int) -> bool:
        ids = doc_ids_by_line[normalise(line)]
        return len(normalise(line)) < 20 or len(ids) < 3 or doc_id == max(ids - {None})

    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(line, doc_id)]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(results)


def make_random_documents(count: int) -> list[tuple]:
    rng = random.Random(count)
    lines = [f"Line number {i} of the stock" for i in range(2 * count)]
    lines += [FOOTER, f"\t{FOOTER.upper()} \r", ""] * 4
    lines += ["é" * 19, "é" * 20, "É" * 20, "x" * 19 + " "] * 4
    ids = rng.sample(range(-20, 500), count)
    return [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 8)))) for doc_id in ids
    ]


@pytest.mark.parametrize("batches", [1, 4])
def test_clean_corpus_matches_reference_on_edge_cases(spark, batches):
    below_threshold_line = "Only two different ids hold this line"
    long_text = "\n".join([FOOTER, "short"] * 20_000 + ["Line number 7 of the stock"])
    rows = make_random_documents(80) + list(enumerate(EDGE_CASE_TEXTS, 600))
    rows += [
        rows[0],
        (700, below_threshold_line),
        (700, below_threshold_line),
        (700, f"{below_threshold_line}\n{FOOTER}"),
        (701, below_threshold_line),
    ]
    rows += [(None, FOOTER), (702, long_text), (703, f"{FOOTER}\n{FOOTER}")]
    cleaned_df = LineDedup().clean_corpus(
        create_df_with_conflicting_columns(spark, rows), batches
    )
    actual = collect_sorted_rows(cleaned_df, *COLUMNS, "hash")
    assert actual == [
        (*row, "extra") for row in deduplicate_lines_reference(rows, rows)
    ]


def test_clean_corpus_handles_empty_input(spark):
    assert (
        LineDedup()
        .clean_corpus(create_df_with_conflicting_columns(spark, []), batches=3)
        .collect()
        == []
    )


def test_add_batch_handles_restarts_replays_and_partial_writes(spark, tmp_path):
    rows = make_random_documents(60)
    dedup = LineDedup()
    (tmp_path / "level1-batches0to9-buckets3-0abc").mkdir()
    for batch_id in (0, 1, 1, 2):
        runs = dedup.open_runs(spark, str(tmp_path), fan_in=2, buckets=3 + batch_id)
        batch = rows[20 * batch_id : 20 * batch_id + 20]
        seen_rows = rows[: 20 * batch_id + 20]
        cleaned_df = dedup.add_batch(
            runs, batch_id, create_df_with_conflicting_columns(spark, batch)
        )
        assert collect_sorted_rows(cleaned_df, *COLUMNS) == deduplicate_lines_reference(
            batch, seen_rows
        )
    assert [run[1:] for run in runs.runs()] == [(1, 0, 1, 3), (0, 2, 2, 3)]
    reprocessed_df = dedup.clean(runs, create_df_with_conflicting_columns(spark, rows))
    assert collect_sorted_rows(reprocessed_df, *COLUMNS) == deduplicate_lines_reference(
        rows, rows
    )
    compacted_df = spark.read.parquet(runs.runs()[0].folder)
    assert compacted_df.count() == compacted_df.select("hash").distinct().count()
    assert len(compacted_df.inputFiles()) == 3 and not spark.catalog.listTables()

    # Compaction deletes the input run written by the same job, but keeps the earlier job's run.
    batch_ranges = {
        Path(folder).name.split("-")[1] for folder in tmp_path.glob("level0*")
    }
    assert batch_ranges == {"batches0to0", "batches2to2"}


def test_batch_join_does_not_shuffle_or_sort_existing_runs(spark, tmp_path, capsys):
    schema = "hash binary, documents bigint, keeper bigint"
    runs = LineDedup().open_runs(spark, str(tmp_path), buckets=4)
    runs.add(0, create_df(spark, [(b"a", 3, 9), (b"b", 3, 9), (b"c", 2, 9)], schema))
    batch = [(b"a", 1, 5), (b"b", 1, 10), (b"c", 1, 5), (b"d", 1, 5)]
    updates_df = runs.news(create_df(spark, batch, schema))
    with session_options(spark, SORTED_SCAN_CONF):
        updates_df.explain()
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin" in plan and plan.count("Exchange") == plan.count("Sort [") == 1
    )
    assert collect_sorted_rows(updates_df, "hash") == [(b"b",), (b"c",), (b"d",)]
