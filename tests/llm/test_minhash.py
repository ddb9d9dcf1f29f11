"""Tests for MinHash fingerprints and near-duplicate detection with LSH banding."""

import pyarrow as pa
import pytest

from climalert.llm.common.words import shingle_sets
from climalert.llm.dedup import minhash
from climalert.llm.dedup.minhash import MinHash
from climalert.scaling import lookups
from climalert.sources.files import Workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_components_brute_force,
    make_near_duplicate_corpus,
    generate_text,
    get_shingles,
    create_df_with_conflicting_columns,
    make_near_duplicate,
)
from tests.support.building import create_df
from tests.support.comparing import sort_rows, collect_sorted_rows
from tests.support.plans import measure_shuffle_bytes

MINHASH = MinHash()


def test_estimates_jaccard_similarity_of_full_texts(spark):
    text = generate_text(1, 400)
    long_text = generate_text(2, 100_000)
    pairs = [(text, make_near_duplicate(text, n, n)) for n in (0, 3, 10, 30, 80, 400)]
    pairs.append((long_text, long_text[:300_000] + generate_text(3, 50_000)))
    pairs_df = create_df_with_conflicting_columns(
        spark, pairs, "one string, other string"
    )
    fingerprints_df = pairs_df.withColumn(
        "prints", MINHASH.fingerprints("one", "other")
    )
    similarity = MINHASH.likeness(fingerprints_df.prints[0], fingerprints_df.prints[1])
    for left, right, estimate in fingerprints_df.select(
        "one", "other", similarity
    ).collect():
        left = get_shingles(left)
        right = get_shingles(right)
        assert estimate == pytest.approx(
            len(left & right) / len(left | right), abs=0.13
        )


def test_fingerprint_depends_only_on_shingles(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "two\twords"]
    fingerprints_df = create_df_with_conflicting_columns(
        spark, enumerate(texts)
    ).select("text", MINHASH.fingerprint("text"))
    actual = {
        (frozenset(get_shingles(text)), bytes(fingerprint))
        for text, fingerprint in fingerprints_df.collect()
    }
    assert (
        len(actual)
        == len(dict(actual))
        == len({fingerprint for _, fingerprint in actual})
    )
    assert {len(fingerprint) for _, fingerprint in actual} == {4 * MINHASH.slots}


def test_large_batch_is_fingerprinted_without_full_copy(spark, monkeypatch):
    texts = pa.array([f"{generate_text(seed, 50)} " * 100 for seed in range(800)])
    batch, allocated_bytes = [texts, texts[::-1]], []

    def shingle_sets_spy(chunk, width):
        allocated_bytes.append(pa.total_allocated_bytes())
        return shingle_sets(chunk, width)

    monkeypatch.setattr(minhash, "shingle_sets", shingle_sets_spy)
    monkeypatch.setattr(
        minhash, "task_function", lambda func, _: lambda *_: func(*batch)
    )
    baseline_bytes = pa.total_allocated_bytes()
    actual = MINHASH.fingerprints("one", "other").to_pylist()
    assert max(allocated_bytes) - baseline_bytes < texts.nbytes / 2
    expected = [
        MINHASH.sign(shingle_sets(pa.array([text]), MINHASH.words)) for text in texts
    ]
    expected = pa.concat_arrays(expected).to_pylist()
    assert actual == [list(pair) for pair in zip(expected, reversed(expected))]


@pytest.mark.parametrize(
    "broadcast_rows", [lookups.BROADCAST_ROWS, -1], ids=["small", "large"]
)
def test_verified_lsh_candidates_yield_exact_components(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", broadcast_rows)
    rows = make_near_duplicate_corpus()
    components_df = MINHASH.components(
        create_df_with_conflicting_columns(spark, rows), block_rows=64
    )
    assert collect_sorted_rows(components_df) == sort_rows(
        find_components_brute_force(rows)
    )


@pytest.mark.parametrize(
    "word_gap, share", [(" ", 1), ("", 0.25)], ids=["prose", "long-words"]
)
def test_near_duplicates_are_shuffled_once_in_smaller_representation(
    spark, monkeypatch, word_gap, share
):
    rows = [
        (n, f"{generate_text(n // 2, 8000).replace(' ', word_gap)} ending{n}")
        for n in range(60)
    ]
    original_store = Workspace.store
    shuffle_bytes = []

    def store_spy(workspace, df):
        shuffle_bytes.extend(measure_shuffle_bytes(df))
        return original_store(workspace, df)

    monkeypatch.setattr(Workspace, "store", store_spy)
    components_df = MINHASH.components(
        create_df(spark, rows, "doc_id bigint, text string")
    )
    assert collect_sorted_rows(components_df, "doc_id", "component_id") == [
        (n, n - n % 2) for n in range(60)
    ]
    assert 0 < sum(shuffle_bytes) / sum(len(text) for _, text in rows) < share


@pytest.mark.parametrize("repeats", [1, 3])
def test_matches_near_duplicates_across_short_and_long_word_texts(spark, repeats):
    long_word_texts = [f"{generate_text(seed, 100)} {'x' * 5000}" for seed in range(8)]
    texts = [
        *EDGE_CASE_TEXTS,
        *long_word_texts,
        *(generate_text(seed, 100) for seed in range(4, 12)),
    ]
    rows = [
        *enumerate(texts),
        (None, f"{long_word_texts[0]} more"),
        (3, f"{generate_text(11, 100)} more"),
    ] * repeats
    components_df = MINHASH.components(
        create_df_with_conflicting_columns(spark, rows), block_rows=4
    )
    assert collect_sorted_rows(components_df) == sort_rows(
        find_components_brute_force(rows)
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df_with_conflicting_columns(spark, [])
    assert empty_df.select(MINHASH.fingerprint("text")).collect() == []
    assert MINHASH.deduplicate(empty_df).collect() == []
