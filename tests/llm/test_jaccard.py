"""Tests for the n-gram Jaccard join against a brute-force reference."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from climalert.llm.common.ragged import RaggedArray, sizes_to_offsets
from climalert.llm.dedup.jaccard import JaccardJoin
from climalert.llm.dedup.overlaps import as_fraction, count_overlaps
from tests.llm.support import (
    find_components_brute_force,
    find_similar_pairs,
    make_near_duplicate_corpus,
    create_df_with_conflicting_columns,
)
from tests.support.comparing import sort_rows, collect_sorted_rows

SETS_STRATEGY = st.lists(st.sets(st.integers(0, 60)), min_size=1, max_size=40)


def make_overlapping_texts(seed: int) -> list[tuple]:
    """Generate distinct texts from a small vocabulary, so many pairs lie near any threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(24)]
    texts = {
        " ".join(sorted(rng.sample(vocabulary, rng.randint(1, 12)))) for _ in range(300)
    }
    return list(enumerate(sorted(texts)))


@given(SETS_STRATEGY, SETS_STRATEGY)
def test_count_overlaps_matches_intersection_sizes(left, right):
    def to_ragged_array(sets):
        values = np.array(
            [value for value_set in sets for value in value_set], np.int64
        )
        return RaggedArray(values, sizes_to_offsets(list(map(len, sets))))

    expected = [[len(left_set & right_set) for right_set in right] for left_set in left]
    assert (
        count_overlaps(to_ragged_array(left), to_ragged_array(right)).tolist()
        == expected
    )


def test_components_handle_duplicates_chains_ties_and_edge_cases(spark):
    rows = make_near_duplicate_corpus()
    components_df = JaccardJoin(block_bytes=100_000, block_rows=8).components(
        create_df_with_conflicting_columns(spark, rows)
    )
    assert components_df.columns == ["doc_id", "n_shingles", "component_id"]
    assert collect_sorted_rows(components_df) == sort_rows(
        find_components_brute_force(rows)
    )


def test_components_include_links_missed_by_pivots(spark):
    rows = make_overlapping_texts(seed=1)
    components_df = JaccardJoin(words=1, threshold=0.6, block_rows=2).components(
        create_df_with_conflicting_columns(spark, rows)
    )
    assert collect_sorted_rows(components_df) == sort_rows(
        find_components_brute_force(rows, percent=60, width=1)
    )


def test_links_returns_all_similar_pairs_of_distinct_texts(spark):
    rows = make_overlapping_texts(seed=2)
    duplicates = [(1000 + doc_id, text) for doc_id, text in rows]
    links_df = JaccardJoin(words=1, threshold=0.5, block_rows=4).links(
        create_df_with_conflicting_columns(spark, rows + duplicates)
    )
    expected = find_similar_pairs([text for _, text in rows], percent=50, width=1)
    assert (
        collect_sorted_rows(links_df, "doc_id", "other_id", "intersection", "union")
        == expected
    )
    assert any(2 * intersection == union for *_, intersection, union in expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["empty", "wordless"])
def test_components_handle_input_without_shingles(spark, rows):
    components_df = JaccardJoin().components(
        create_df_with_conflicting_columns(spark, rows)
    )
    assert collect_sorted_rows(components_df) == [
        (doc_id, 0, doc_id) for doc_id, _ in rows
    ]


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        as_fraction(0)
