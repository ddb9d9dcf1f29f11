"""Test the corpus reports on sample data against reference SQL and held-out labels."""

import zlib

import pytest

from climalert.llm import queries, queries_sql
from climalert.llm.corpus import read_corpus
from tests.llm.support import run_corpus_sql
from tests.support.comparing import assert_tables_equal, collect_sorted_rows

SQL_BY_QUERY = {
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.near_duplicate_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.dropped_lines: queries_sql.DROPPED_LINES,
    queries.license_findings: queries_sql.LICENSE_PHRASES,
}


@pytest.mark.parametrize("report", SQL_BY_QUERY)
def test_report_matches_reference_sql(spark, sample_data, report):
    data_dir = str(sample_data / "sf0.01")
    expected = run_corpus_sql(SQL_BY_QUERY[report], data_dir)
    assert_tables_equal(
        report(spark, data_dir).toArrow().select(expected.column_names), expected
    )


@pytest.mark.parametrize(
    "report, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_predictions_meet_min_recall_on_held_out_labels(
    spark, sample_data, report, label
):
    data_dir = str(sample_data / "sf0.1")
    scored_df = report(spark, data_dir).join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    rows = collect_sorted_rows(scored_df, "doc_id", "held_out", label, "predicted")
    num_folds, held_out_fold = {"toxic": (3, 1), "quality": (4, 2)}[label]
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % num_folds == held_out_fold)
        for doc_id, is_held_out, *_ in rows
    )
    for class_label, min_recall in ((0, 0.97), (1, 0.85)):
        is_correct = [
            predicted == class_label
            for _, is_held_out, true_label, predicted in rows
            if is_held_out and true_label == class_label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)
