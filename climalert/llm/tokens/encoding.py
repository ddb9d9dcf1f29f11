"""Encode text as token ids using a ``tokenizers`` JSON file."""

import os
from array import array
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from climalert.llm.common.ragged import RaggedArray, sizes_to_offsets
from climalert.llm.common.tasks import BatchCache, map_texts, worker_instance
from climalert.llm.common.words import as_list
from climalert.llm.tokens.segments import (
    WORD_CACHE_SIZE,
    WORDS_PER_CALL,
    Segments,
    encode_segments_by_type,
    find_word_boundaries,
)
from climalert.sources.files import read_bytes

ID_TYPE = np.dtype("<u4")

_TEXTS_PER_BATCH = 512


def token_ids(
    text: Column | str, tokenizer_path: str, parse_special: bool = False
) -> Column:
    """Tokenize a text column into packed little-endian uint32 ids; null or empty text has no ids.

    No special tokens are added, and the tokenizer file's truncation and padding are disabled.
    Special token strings in the input are treated as plain text unless ``parse_special`` is set.
    """
    tokenizer_json = read_bytes(SparkSession.active(), tokenizer_path)

    def encode(texts: pa.Array) -> pa.Array:
        return (
            worker_instance(TextEncoder, tokenizer_json, parse_special)
            .encode(texts)
            .to_bytes()
        )

    return map_texts(encode, text, "binary")


def configure_tokenizer_threads() -> int:
    """Default the ``tokenizers`` thread count to ``spark.task.cpus`` and return the setting."""
    task_context = TaskContext.get()
    return int(
        os.environ.setdefault(
            "RAYON_NUM_THREADS", str(task_context.cpus() if task_context else 1)
        )
    )


def encode_batch(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    """Encode each text as packed token ids, using the ``tokenizers`` thread pool."""
    return [
        packed(encoding.ids)
        for batch in batched(texts, _TEXTS_PER_BATCH)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]


def packed(ids: list[int]) -> bytes:
    """Serialize token ids as unsigned 32-bit integers."""
    return array("I", ids).tobytes()


class TextEncoder:
    """Caching encoder: per distinct word for byte-level BPE, per whole text otherwise."""

    def __init__(self, tokenizer_json: bytes, parse_special: bool) -> None:
        configure_tokenizer_threads()
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = not parse_special
        self._by_word = _is_plain_byte_level(self._tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._memo = BatchCache(self._encode_new, WORD_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Texts must be non-null."""
        raw = RaggedArray.of_bytes(texts)
        segments = Segments.cut(
            raw, _find_byte_level_splits(raw.values) if self._by_word else None
        )
        return segments.replaced(self._memo(segments.distinct), ID_TYPE)

    def _encode_new(self, segments: list[bytes]) -> list[bytes]:
        encode_each = partial(encode_batch, self._tokenizer)
        return encode_segments_by_type(
            segments, self._encode_words if self._by_word else encode_each, encode_each
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words in concatenated chunks, then split the ids per word by byte offset."""
        chunks = ["".join(batch) for batch in batched(words, WORDS_PER_CALL)]
        ids = np.frombuffer(b"".join(encode_batch(self._tokenizer, chunks)), ID_TYPE)
        byte_offsets = RaggedArray.of_bytes(pa.array(words, pa.string())).offsets
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        return as_list(RaggedArray(ids, token_offsets).to_bytes())


def _find_byte_level_splits(data: np.ndarray) -> np.ndarray:
    """Find splits between words, around single newlines and before a word's comma or period."""
    interior = data[1:-1]
    punctuation = np.flatnonzero((interior == ord(",")) | (interior == ord("."))) + 1
    newlines = np.flatnonzero(interior == ord("\n")) + 1
    line_ends = newlines[
        (data[newlines - 1] == ord(".")) | _is_letter(data[newlines - 1])
    ]
    splits = (
        punctuation[_is_letter(data[punctuation - 1])],
        line_ends,
        line_ends[_is_letter(data[line_ends + 1])] + 1,
    )
    return np.concatenate([find_word_boundaries(data), *splits])


def _is_letter(data: np.ndarray) -> np.ndarray:
    lowercase = data | 0x20
    return (lowercase >= ord("a")) & (lowercase <= ord("z"))


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is a lossless byte-level BPE with standard word splitting."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    if not (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and isinstance(model, models.BPE)
    ):
        return False
    incompatible_features = chain(
        (
            tokenizer.normalizer is not None,
            pre_tokenizer.add_prefix_space,
            not pre_tokenizer.use_regex,
        ),
        (model.dropout, model.continuing_subword_prefix, model.end_of_word_suffix),
        (tokenizer.token_to_id(byte) is None for byte in pre_tokenizer.alphabet()),
        (
            token.lstrip
            or token.rstrip
            or token.single_word
            or _may_span_split(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        ),
    )
    return not any(incompatible_features)


def _may_span_split(token_text: str) -> bool:
    return token_text.isalnum() or any(character in token_text for character in " \n,.")
