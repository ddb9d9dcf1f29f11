"""Held-out accuracy tests for the toxicity and quality classifiers. All texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from climalert.llm.common.ragged import RaggedArray, sizes_to_offsets
from climalert.llm.filters.factorisation import FactorisationMachine, SparseRows
from climalert.llm.filters.quality import QualityModel
from climalert.llm.filters.toxicity import ToxicityModel, windows_of
from climalert.llm.filters.training import sample_training_documents
from climalert.scaling import lookups
from climalert.sources.files import Workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_df_with_conflicting_columns,
    make_near_duplicate,
)
from tests.support.comparing import collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, label int"
TOXIC_WORDS = ("grolsk", "zumpf", "dweeblix", "snarkul", "quorf")


def insulting(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    tokens = generate_text(seed, words).split(" ")
    for toxic_word in rng.sample(TOXIC_WORDS, 2):
        tokens.insert(rng.randrange(len(tokens)), toxic_word)
    return " ".join(tokens)


def junk(seed: int, words: int = 80) -> str:
    tokens = generate_text(seed, words).split()
    variants = (
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        " ".join(sorted(tokens[:4] * 20)),
    )
    return variants[seed % 3]


def make_labelled_corpus(spark, make_positive, make_negative):
    """Return documents and labels with alternating classes, plus edge cases for training to tolerate."""
    rows = [
        (seed, (make_negative, make_positive)[seed % 2](seed)) for seed in range(200)
    ]
    rows += [
        rows[0],
        (None, make_positive(1)),
        (300, make_positive(300)),
        *enumerate(EDGE_CASE_TEXTS, 400),
    ]
    labels = [(seed, seed % 2) for seed in range(200)]
    labels += [
        labels[1],
        (None, 1),
        (3, None),
        (300, 0),
        (300, 1),
        (999, 1),
        (5, 7),
        (400, 0),
    ]
    return create_df_with_conflicting_columns(
        spark, rows
    ), create_df_with_conflicting_columns(spark, labels, LABEL_SCHEMA)


def score_texts(spark, model, texts: list) -> list[float]:
    scored_df = create_df_with_conflicting_columns(spark, enumerate(texts)).select(
        "doc_id", model.score()
    )
    return [score for _, score in collect_sorted_rows(scored_df)]


def test_toxicity_model_classifies_unseen_long_and_edge_case_texts(spark):
    model = ToxicityModel.fit(
        *make_labelled_corpus(spark, insulting, lambda seed: generate_text(seed, 80))
    )
    long_text = generate_text(7, 100_000)
    toxic_texts = [*map(insulting, range(1000, 1050)), f"{long_text} Grolsk, ZUMPF!"]
    clean_texts = [
        *(generate_text(seed, 80) for seed in range(2000, 2050)),
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    assert (
        min(score_texts(spark, model, toxic_texts))
        >= 0.7
        > max(score_texts(spark, model, clean_texts))
    )
    assert len(set(score_texts(spark, model, [None, "", "..."]))) == 1


def test_toxicity_model_flags_dense_but_not_sparse_matches_in_long_texts(spark):
    model = ToxicityModel.fit(
        *make_labelled_corpus(spark, insulting, lambda seed: generate_text(seed, 80))
    )
    # Synthetic texts with one made-up toxic word per 7,000 words.
    segments = [
        f"{generate_text(seed, 7000)} {TOXIC_WORDS[seed % 5]}" for seed in range(30)
    ]
    sparse_texts = [" ".join(segments[:size]) for size in (3, 7, 30)]
    dense_texts = [
        f"{text} {' '.join(TOXIC_WORDS[:3])} {text}" for text in sparse_texts
    ]
    dense_texts.append(
        " ".join(
            f"{generate_text(seed, 60)} {TOXIC_WORDS[seed % 5]}" for seed in range(300)
        )
    )
    assert (
        min(score_texts(spark, model, dense_texts))
        >= 0.7
        > max(score_texts(spark, model, sparse_texts))
    )


def test_repeating_a_toxic_word_increases_toxicity_score(spark):
    # Synthetic texts: 10% of the clean examples contain a single made-up toxic word.
    def make_clean_text(seed: int) -> str:
        return f"{generate_text(seed, 80)} {'' if seed % 20 else TOXIC_WORDS[seed // 20 % 5]}"

    model = ToxicityModel.fit(*make_labelled_corpus(spark, insulting, make_clean_text))
    spaced_texts = [
        " ".join(
            f"{generate_text(500 + i, 20)} {'grolsk' * (i < repeats)}" for i in range(8)
        )
        for repeats in (1, 4, 8)
    ]
    unspaced_texts = [
        f"{generate_text(500, 160)} {'grolsk、' * repeats}" for repeats in (1, 4, 8)
    ]
    for texts in (spaced_texts, unspaced_texts):
        score_1x, score_4x, score_8x = score_texts(spark, model, texts)
        assert score_1x < 0.7 <= score_4x < score_8x


def test_toxicity_model_is_unchanged_when_labels_exceed_broadcast_threshold(
    spark, monkeypatch
):
    corpus = make_labelled_corpus(
        spark, insulting, lambda seed: generate_text(seed, 80)
    )
    expected = ToxicityModel.fit(*corpus, sample_rows=150)
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 150)
    assert ToxicityModel.fit(*corpus, sample_rows=150) == expected


def test_windows_fully_cover_long_word():
    word = "".join(map(chr, range(0x4E00, 0x4E00 + 61)))
    windows = windows_of(word.encode())
    assert all(
        any(word[start : start + 12] in window for window in windows)
        for start in range(61)
    )


def test_quality_model_scores_unseen_long_and_edge_case_texts(spark):
    model = QualityModel.fit(
        *make_labelled_corpus(
            spark, lambda seed: generate_text(seed, 20 + 9 * seed), junk
        )
    )
    high_quality = [generate_text(seed, 150) for seed in range(1000, 1050)]
    low_quality = list(map(junk, range(2000, 2050)))
    low_quality.append(f"{generate_text(1, 2000)} {junk(0, 100_000)}")
    assert (
        min(score_texts(spark, model, high_quality))
        >= 0.7
        > max(score_texts(spark, model, low_quality))
    )
    scores = score_texts(spark, model, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    assert (
        scores[0] == scores[1]
        and scores == 2 * scores[: len(EDGE_CASE_TEXTS)]
        and 0 <= min(scores) <= max(scores) <= 1
    )


def test_quality_model_learns_nonlinear_feature_interaction(spark):
    def create_docs_df(seeds):
        rows = [
            (n, (junk(3 * n), generate_text(n, 80))[n % 2], (None, "forum")[n // 2 % 2])
            for n in seeds
        ]
        return create_df_with_conflicting_columns(
            spark, rows, "doc_id bigint, text string, kind string"
        )

    labels_df = create_df_with_conflicting_columns(
        spark, [(n, (n + n // 2) % 2) for n in range(200)], LABEL_SCHEMA
    )
    model = QualityModel.fit(
        create_docs_df(range(200)), labels_df, {"kind": col("kind")}
    )
    scored_rows = collect_sorted_rows(
        create_docs_df(range(400, 440)).select("doc_id", model.score())
    )
    assert all((score >= 0.7) == (n + n // 2) % 2 for n, score in scored_rows)


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(9, 4))
    values = rng.normal(size=5)
    features = [7, 0, 3, 8, 2]
    terms = parameters[features] * values[:, None]
    expected = (
        0.5 + terms[:, 0].sum() + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
    )
    rows = SparseRows(RaggedArray(np.array(features), sizes_to_offsets([0, 5])), values)
    assert FactorisationMachine(0.5, parameters).log_odds(rows) == pytest.approx(
        [0.5, expected]
    )


@pytest.mark.parametrize("kind", [ToxicityModel, QualityModel])
def test_model_trained_on_empty_input_returns_neutral_scores(spark, kind):
    model = kind.fit(
        create_df_with_conflicting_columns(spark, []),
        create_df_with_conflicting_columns(spark, [], LABEL_SCHEMA),
    )
    assert score_texts(spark, model, [None, "some text"]) == pytest.approx([0.5, 0.5])
    assert score_texts(spark, model, []) == []


def test_training_sample_respects_limits_and_removes_near_duplicates(spark):
    base_text = generate_text(0, 300)
    rows = [
        (
            n,
            (
                make_near_duplicate(base_text, n, 1)
                if n % 2
                else generate_text(n + 1, 300)
            ),
        )
        for n in range(200)
    ]
    labels_df = create_df_with_conflicting_columns(
        spark, [(n, 1) for n in range(5000)], LABEL_SCHEMA
    )
    with Workspace(spark) as workspace:
        sample_df = sample_training_documents(
            create_df_with_conflicting_columns(spark, rows)["doc_id", "text"],
            labels_df,
            60,
            40_000,
            workspace,
        )
        ids, texts = zip(*collect_sorted_rows(sample_df, "doc_id", "text"))
    assert 37_000 < sum(len(text.encode()) for text in texts) <= 40_000
    assert sum(doc_id % 2 for doc_id in ids) == 1
