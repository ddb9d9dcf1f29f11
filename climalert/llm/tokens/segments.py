"""Split texts into words that a tokenizer encodes independently.

Each distinct word is then encoded only once, which is several times faster than tokenizing whole
texts and produces the same ids.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import Self

import numpy as np
import pyarrow as pa

from climalert.llm.common.ragged import RaggedArray
from climalert.llm.common.words import as_list

# Tokenizer call overhead is about the cost of one word, so plain words are encoded in chunks.
WORDS_PER_CALL = 50
WORD_CACHE_SIZE = 600_000

EncodeFn = Callable[[list[str]], list[bytes]]

_SPACE_BYTE = 0x20

# The last UTF-8 byte of the metaspace marker, and the lead bytes of all non-ASCII whitespace.
_MARKER_END = 0x81
_WIDE_SPACE_STARTS = (0xC2, 0xE1, 0xE2, 0xE3)


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces in UTF-8 text that are known to have no adjacent whitespace."""
    spaces = np.flatnonzero(data[1:-1] == _SPACE_BYTE) + 1
    before, after = data[spaces - 1], data[spaces + 1]
    follows_word = (before > _SPACE_BYTE) & (before != _MARKER_END)
    return spaces[
        follows_word & (after > _SPACE_BYTE) & ~np.isin(after, _WIDE_SPACE_STARTS)
    ]


def encode_segments_by_type(
    segments: list[bytes], encode_words: EncodeFn, encode_others: EncodeFn
) -> list[bytes]:
    """Route space-prefixed alphanumeric words to ``encode_words``, others to ``encode_others``."""
    texts = [segment.decode(errors="replace") for segment in segments]
    word_mask = [text[0] == " " and text[1:].isalnum() for text in texts]
    other_texts = [text for text, is_word in zip(texts, word_mask) if not is_word]
    encoded = iter(encode_others(other_texts)), iter(
        encode_words(list(compress(texts, word_mask)))
    )
    return [next(encoded[is_word]) for is_word in word_mask]


@dataclass(frozen=True)
class Segments:
    """Dictionary-encoded segments: each row holds indices into a list of distinct segments."""

    distinct: list[bytes]
    ids: RaggedArray

    @classmethod
    def cut(cls, rows: RaggedArray, split_offsets: np.ndarray | None) -> Self:
        """Split the flattened values at each non-empty row's start and at ``split_offsets``."""
        is_boundary = np.zeros(len(rows.values) + 1, bool)
        is_boundary[rows.offsets] = True
        if split_offsets is not None:
            is_boundary[split_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = RaggedArray(rows.values, boundaries).to_bytes().dictionary_encode()
        ids = RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(boundaries, rows.offsets)
        )
        return cls(as_list(encoded.dictionary), ids)

    def replaced(self, replacements: Sequence[bytes], dtype) -> RaggedArray:
        """Rebuild rows, replacing ``distinct[i]`` with the values packed in ``replacements[i]``."""
        expanded = RaggedArray.of_bytes(
            pa.array(replacements, pa.binary()).take(self.ids.values), dtype
        )
        return RaggedArray(expanded.values, expanded.offsets[self.ids.offsets])
