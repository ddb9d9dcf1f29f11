"""Word tokenization and shingle hashing for batches of texts."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from climalert.llm.common.ragged import RaggedArray, sizes_to_offsets, concat_ranges

# Byte translation tables, applied before splitting text on ASCII whitespace.
PRESERVE_CASE = bytes(range(256))
LOWER_CASE = PRESERVE_CASE.lower()
ALPHANUMERIC = bytes(
    (
        byte
        if byte > 0x7F or chr(byte) in string.ascii_lowercase + string.digits
        else ord(" ")
    )
    for byte in LOWER_CASE
)

# 2**64 divided by the golden ratio.
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, dictionary-encoded as indices into a vocabulary of distinct words."""

    vocabulary: list[bytes]
    ids: RaggedArray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> Self:
        """Translate the bytes of non-null texts and split on whitespace (space, 0x09 to 0x0D)."""
        raw = RaggedArray.of_bytes(texts)
        translated = np.frombuffer(
            raw.values.tobytes().translate(translation_table), np.uint8
        )
        word_lists = pc.ascii_split_whitespace(
            raw.holding(translated).to_bytes().view(pa.string())
        )
        words = word_lists.flatten().view(pa.binary())
        encoded = words.dictionary_encode()
        ids = RaggedArray(encoded.indices.to_numpy(), word_lists.offsets.to_numpy())
        return cls(
            as_list(encoded.dictionary),
            ids.where(pc.binary_length(words).to_numpy() > 0),
        )

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash for each word in each text."""
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary), np.uint64
        )
        return self.ids.holding(vocab_hashes[self.ids.values])


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def hash_shingles(word_hashes: RaggedArray, shingle_size: int) -> RaggedArray:
    """Hash each word shingle to 64 bits. A non-empty text below ``shingle_size`` is one shingle."""
    sizes = word_hashes.sizes
    # Zero-pad each text so that a short text's only shingle does not overlap the next text.
    offsets = sizes_to_offsets(sizes + shingle_size - 1)
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(offsets[:-1], sizes)] = word_hashes.values
    shingle_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_size):
        shingle_hashes += padded[shift : shift + len(shingle_hashes)]
        shingle_hashes *= _ODD_MULTIPLIER
    shingle_counts = np.maximum(sizes - shingle_size + 1, np.minimum(sizes, 1))
    return RaggedArray(shingle_hashes.view(np.int64), offsets).heads(shingle_counts)


def shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's sorted, distinct word shingle hashes, after ASCII lowercasing."""
    return hash_shingles(
        Words.split(texts, LOWER_CASE).hashes(), shingle_size
    ).distinct()
