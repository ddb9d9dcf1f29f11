"""SentencePiece encoding and decoding of Spark columns, using the ``tokenizers`` library."""

from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from climalert.llm.common.ragged import RaggedArray, slice_by_weight
from climalert.llm.common.tasks import (
    SLICE_BYTES,
    BatchCache,
    map_texts,
    task_function,
    worker_instance,
)
from climalert.llm.common.words import as_list
from climalert.llm.tokens.encoding import (
    encode_batch,
    packed,
    configure_tokenizer_threads,
)
from climalert.llm.tokens.segments import (
    WORD_CACHE_SIZE,
    WORDS_PER_CALL,
    Segments,
    encode_segments_by_type,
    find_word_boundaries,
)
from climalert.llm.tokens.sentencepiece_model import METASPACE, Kind, SentencePieceModel
from climalert.sources.files import read_bytes


class SentencePiece:
    """Column functions for one model file, which is read once and sent to the executors.

    Null or empty text encodes to an empty array, and a null or empty array decodes to an empty
    string. Text is never truncated, and encoding never emits control pieces such as ``</s>``.
    Decoding skips control pieces, null ids and out-of-vocabulary ids. The functions return column
    expressions, so other columns, duplicate rows and empty DataFrames are unaffected.
    """

    def __init__(self, spark: SparkSession, model_path: str) -> None:
        self._content = read_bytes(spark, model_path)
        self.model = SentencePieceModel.parse(self._content)

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as an ``array<int>`` of token ids."""
        model_proto = self._content

        def encode(texts: pa.Array) -> pa.Array:
            ids, _ = worker_instance(Codec, model_proto, False).encode(texts)
            return ids.to_lists()

        return map_texts(encode, text, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of token id arrays to text, replacing invalid UTF-8 with U+FFFD."""
        model_proto = self._content

        def decode(id_lists: pa.Array) -> pa.Array:
            codec = worker_instance(Codec, model_proto, False)
            slices = slice_by_weight(
                id_lists.value_lengths().to_numpy(), SLICE_BYTES // 4
            )
            return pa.concat_arrays(
                [codec.decode(_fill_null_ids(id_lists[rows])) for rows in slices]
            )

        decoded = task_function(decode, "string")(
            coalesce(ids, array()).cast("array<int>")
        )
        return make_valid_utf8(decoded)

    def encode_verified(self, text: Column | str) -> Column:
        """Encode a text column as a struct of ``ids``, their ``decoded`` text, and ``parity``.

        ``parity`` is true if the ``sentencepiece`` library produces the same ids for every word.
        """
        model_proto = self._content

        def encode(texts: pa.Array) -> pa.Array:
            codec = worker_instance(Codec, model_proto, True)
            ids, parity = codec.encode(texts)
            columns = [ids.to_lists(), codec.decode(ids), pa.array(parity)]
            return pa.StructArray.from_arrays(columns, ["ids", "decoded", "parity"])

        return map_texts(
            encode, text, "struct<ids: array<int>, decoded: string, parity: boolean>"
        )


class Codec:
    """Executor-side batch codec that encodes each distinct word once if the model allows it."""

    def __init__(self, model_proto: bytes, verify: bool) -> None:
        self._threads = configure_tokenizer_threads()
        model = SentencePieceModel.parse(model_proto)
        self._tokenizer = model.to_tokenizer()
        self._original = (
            SentencePieceProcessor(model_proto=model_proto) if verify else None
        )
        self._by_word = model.keeps_words_apart
        self._is_control = np.array(
            [piece.kind is Kind.CONTROL for piece in model.pieces]
        )
        self._begins_word = np.array(
            [piece.text.startswith(METASPACE) for piece in model.pieces]
        )
        # A character map may normalize a letter to a space, adding false word boundaries to chunks.
        can_chunk = self._by_word and not model.character_map
        encode_words = self._encode_in_runs if can_chunk else self._encode_singly
        self._encoded = BatchCache(
            lambda segments: encode_segments_by_type(
                segments, encode_words, self._encode_singly
            ),
            WORD_CACHE_SIZE,
        )
        self._spellings = pa.array(
            [*self._spell(model, []), *self._spell(model, ["x"])]
        )

    def encode(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return each non-null text's ids and parity flag (false if a word failed verification)."""
        # Prepend a space to each text so that every segment is a space followed by its content.
        prefixed = RaggedArray.of_bytes(
            pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b" ")
        )
        segments = Segments.cut(
            prefixed, find_word_boundaries(prefixed.values) if self._by_word else None
        )
        results = self._encoded(segments.distinct)
        is_mismatch = np.array([type(ids) is _MismatchedIds for ids in results], bool)
        parity = ~segments.ids.holding(is_mismatch[segments.ids.values]).reduce(
            np.logical_or
        )
        return segments.replaced(results, np.int32), parity

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token ids to text."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self._is_control))
        ids = ids.where(in_vocab & ~self._is_control.take(ids.values, mode="clip"))
        lookup_indices = ids.values + len(self._is_control)
        lookup_indices[ids.offsets[:-1][ids.sizes > 0]] -= len(self._is_control)
        pieces = RaggedArray.of_bytes(self._spellings.take(lookup_indices))
        return (
            RaggedArray(pieces.values, pieces.offsets[ids.offsets])
            .to_bytes()
            .view(pa.string())
        )

    def _spell(self, model: SentencePieceModel, prefix: list[str]) -> list[bytes]:
        """Decode each piece as it appears after ``prefix``: empty (start of text) or one letter."""
        decoder = self._tokenizer.decoder
        id_to_token = self._tokenizer.id_to_token
        return [
            (
                bytes.fromhex(piece.text[3:5])
                if piece.kind is Kind.BYTE
                else decoder.decode([*prefix, id_to_token(token_id)])[
                    len(prefix) :
                ].encode()
            )
            for token_id, piece in enumerate(model.pieces)
        ]

    def _encode_singly(self, segments: list[str]) -> list[bytes]:
        texts = [segment[1:] for segment in segments]
        results = encode_batch(self._tokenizer, texts)
        if self._original is None or not texts:
            return results
        reference_ids = map(
            packed, self._original.encode(texts, num_threads=self._threads)
        )
        return [
            ids if ids == expected else _MismatchedIds(ids)
            for ids, expected in zip(results, reference_ids)
        ]

    def _encode_in_runs(self, words: list[str]) -> list[bytes]:
        """Encode words in concatenated chunks, then split the ids at word-initial pieces."""
        encoded_chunks = self._encode_singly(
            ["".join(batch) for batch in batched(words, WORDS_PER_CALL)]
        )
        ids = np.frombuffer(b"".join(encoded_chunks), np.int32)
        word_starts = np.flatnonzero(self._begins_word[ids])
        if len(word_starts) != len(words) or _MismatchedIds in map(
            type, encoded_chunks
        ):
            return self._encode_singly(words)
        return as_list(RaggedArray(ids, np.append(word_starts, len(ids))).to_bytes())


class _MismatchedIds(bytes):
    """Marker type for packed ids that differ from the ``sentencepiece`` library's output."""


def _fill_null_ids(id_lists: pa.ListArray) -> RaggedArray:
    offsets = id_lists.offsets.to_numpy()
    return RaggedArray(
        id_lists.flatten().fill_null(-1).to_numpy(), offsets - offsets[0]
    )
