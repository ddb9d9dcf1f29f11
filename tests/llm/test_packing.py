"""Test token IDs against the reference tokenizer, and bin completion against exhaustive search."""

import random
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from climalert.llm.common.tasks import BatchCache
from climalert.llm.corpus import BYTE_TOKENIZER, resolve_tokenizer_path
from climalert.llm.tokens.bin_completion import best_fit_decreasing, lower_bound, pack
from climalert.llm.tokens.encoding import TextEncoder
from climalert.llm.tokens.packing import assemble_sequences, pack_documents, pack_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_df_with_conflicting_columns,
)
from tests.support.comparing import collect_sorted_rows

FRAGMENTS = [*" \n\t.,'aZé1²中  \u0085▁", "  ", " the", "'s", "<|endoftext|>"]


def find_min_bin_count(items: list[int], capacity: int) -> int:
    @cache
    def search(item_index: int, loads: tuple[int, ...]) -> int:
        if item_index == len(items):
            return len(loads)
        options = [(*loads, items[item_index])] + [
            (*loads[:bin_index], load + items[item_index], *loads[bin_index + 1 :])
            for bin_index, load in enumerate(loads)
            if load + items[item_index] <= capacity
        ]
        return min(search(item_index + 1, tuple(sorted(option))) for option in options)

    return search(0, ())


@cache
def encoders(name: str, parse_special: bool) -> tuple[TextEncoder, Tokenizer]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = not parse_special
    return (
        TextEncoder(Path(resolve_tokenizer_path(name)).read_bytes(), parse_special),
        tokenizer,
    )


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, improved_count = random.Random(0), 0
    for _ in range(300):
        items = [
            rng.randint(rng.choice((1, 4)), rng.choice((10, 20))) for _ in range(9)
        ]
        bins = pack(items, 20, steps=10**6)
        assert sorted(item for bin_items in bins for item in bin_items) == sorted(items)
        assert max(map(sum, bins)) <= 20
        assert lower_bound(items, 20) <= len(bins) == find_min_bin_count(items, 20)
        improved_count += len(bins) < len(best_fit_decreasing(items, 20))
    assert improved_count > 0


def test_zero_search_steps_falls_back_to_best_fit():
    items = [5, 4, 3, 3, 3, 2]
    assert pack(items, 10, steps=0) == best_fit_decreasing(items, 10)
    assert (len(pack(items, 10, steps=0)), len(pack(items, 10, steps=100))) == (3, 2)
    assert pack([], 10, steps=100) == []


def test_keeps_partial_solution_when_step_limit_is_reached():
    items = [4, 3, 3] * 200
    packings = [pack(items, 10, steps) for steps in (0, 100, 300, 10**6)]
    for bins in packings:
        assert sorted(item for bin_items in bins for item in bin_items) == sorted(items)
        assert max(map(sum, bins)) <= 10
    best_fit_count, early_count, later_count, final_count = map(len, packings)
    assert best_fit_count > early_count > later_count > final_count == 200


@pytest.mark.parametrize(
    "name, parse_special",
    [(BYTE_TOKENIZER, False), (BYTE_TOKENIZER, True), ("word_bpe_49k.json", False)],
)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(name, parse_special, texts):
    encoder, tokenizer = encoders(name, parse_special)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [row.tolist() for row in encoder.encode(pa.array(texts))] == expected


def test_full_cache_evicts_newest_keys():
    computed_keys = []
    batch_cache = BatchCache(
        lambda keys: computed_keys.extend(keys) or list(map(len, keys)), capacity=4
    )
    keys = [b"a", b"bb", b"ccc", b"dddd"]
    assert batch_cache(keys) == batch_cache(keys) == [1, 2, 3, 4]
    assert computed_keys == [*keys, b"dddd"]


def test_packs_each_token_of_edge_case_rows_exactly_once(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40_000),
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *[generate_text(1, 9)] * 20,
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    _, tokenizer = encoders(BYTE_TOKENIZER, False)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -64))):
            start = max(0, end - 64)
            expected[
                doc_id, piece_index, start, np.array(ids[start:end], "<u4").tobytes()
            ] += 1

    pieces_df = pack_documents(
        create_df_with_conflicting_columns(spark, rows),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        2,
        capacity=64,
    )
    actual = pieces_df.collect()
    assert (
        Counter((row.doc_id, row.piece, row.start, bytes(row.ids)) for row in actual)
        == expected
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(pieces_df), "sequence_id", "ids")
    )
    assert max(map(len, sequences.values())) == 4 * 64
    assert sum(map(len, sequences.values())) == 4 * sum(row.length for row in actual)
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in actual
    )


def test_packing_with_multiple_pools_is_near_lower_bound(spark):
    rng = random.Random(1)
    sizes = [rng.randint(1, 70) for _ in range(3000)]
    rows = [(doc_id, bytes(4 * size)) for doc_id, size in enumerate(sizes)]
    rows += [(-1, None), (-2, b"")]
    pieces_df = pack_tokens(
        create_df_with_conflicting_columns(spark, rows, "doc_id bigint, ids binary"),
        100,
        pool_pieces=700,
    )
    end_offsets = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        pieces_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert end_offsets.total() == sum(sizes) and max(end_offsets.values()) == 100
    assert len(end_offsets) <= 1.01 * lower_bound(sizes, 100)


def test_empty_input_produces_no_pieces(spark):
    assert (
        pack_documents(
            create_df_with_conflicting_columns(spark, []),
            resolve_tokenizer_path(BYTE_TOKENIZER),
            2,
        ).collect()
        == []
    )
