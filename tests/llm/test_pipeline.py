"""Test the pipeline on a synthetic corpus with known cases, and each stage on edge-case rows."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from climalert.llm import corpus
from climalert.sources.snapshot import table_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_df_with_conflicting_columns,
    make_near_duplicate,
)
from tests.llm.test_classifiers import insulting, junk
from tests.support.building import create_arrow_table
from tests.support.comparing import collect_sorted_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOOTER = "Bako mitu rensol, dave lonis garpe fuché."
CLEAN = range(100)
TOXIC = range(100, 160)
JUNK = range(160, 220)
STAGES = dict(corpus_pipeline.STAGES)


def to_document_rows(rows) -> list[tuple]:
    return [
        (doc_id, text, None, "made up", len(text or "") or None)
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    text_by_id = {seed: generate_text(seed, 80 + seed) for seed in CLEAN}
    text_by_id |= {seed: f"{text_by_id[seed]}\n{FOOTER}" for seed in (1, 2, 3)}
    text_by_id |= {
        seed: f"{insulting(seed)}\n{FOOTER if seed == 100 else ''}" for seed in TOXIC
    }
    text_by_id |= {seed: junk(seed) for seed in JUNK}
    return text_by_id | {
        300: text_by_id[10],
        301: make_near_duplicate(text_by_id[90], 0, 1),
    }


@pytest.fixture(scope="module")
def data_dir(texts, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC)) for doc_id in texts
    ]
    tables = {
        "documents": create_arrow_table(
            to_document_rows(texts.items()), DOCUMENT_SCHEMA
        ),
        "labels": create_arrow_table(labels, "doc_id bigint, quality int, toxic int"),
    }
    for name, table in tables.items():
        pq.write_table(table, table_path(corpus_dir, name))
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(
        corpus.resolve_tokenizer_path(corpus.BYTE_TOKENIZER)
    )
    pieces = collect_sorted_rows(corpus_pipeline.run(spark, data_dir), "doc_id", "ids")
    actual = {
        doc_id: tokenizer.decode(memoryview(ids).cast("I").tolist()[:-1])
        for doc_id, ids in pieces
    }
    # The toxic document with the footer is dropped before line deduplication, so document 3 keeps it.
    expected = {doc_id: texts[doc_id] for doc_id in CLEAN}
    assert actual == expected | {
        doc_id: texts[doc_id].removesuffix(f"\n{FOOTER}") for doc_id in (1, 2)
    }


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, data_dir, texts, name
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 500),
        (600, generate_text(0, 50_000)),
        (None, texts[6]),
    ]
    rows += [(doc_id, texts[doc_id]) for doc_id in (1, 2, 3, 5, 5)]
    documents_df = create_df_with_conflicting_columns(
        spark, to_document_rows(rows), DOCUMENT_SCHEMA
    )
    result_df = STAGES[name](spark, documents_df, data_dir)
    actual = result_df.collect()
    doc_ids = [row.doc_id for row in actual]
    assert (
        doc_ids.count(5) == (1 if name == "near_duplicates" else 2)
        and doc_ids.count(None) == 1
    )
    if name != "quality":
        assert set(doc_ids) == {doc_id for doc_id, _ in rows}
    if name != "packing":
        assert result_df.dtypes == documents_df.dtypes
        assert {row[5:] for row in actual} == {
            ("extra",) * (len(documents_df.columns) - 5)
        }
        assert all(row.n_chars == len(row.text) for row in actual if row.text)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, data_dir, name):
    assert (
        STAGES[name](
            spark,
            create_df_with_conflicting_columns(spark, [], DOCUMENT_SCHEMA),
            data_dir,
        ).collect()
        == []
    )
