"""Test the reconstructed tokenizer against the ``sentencepiece`` library on full texts."""

import random
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from climalert.llm.corpus import PIECE_TOKENIZER, resolve_tokenizer_path
from climalert.llm.tokens.sentencepiece_codec import Codec, SentencePiece
from climalert.llm.tokens.sentencepiece_model import Algorithm, Kind, SentencePieceModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_df_with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\tabcé1中😀▁Ａﬁ ",
    "  ",
    " " * 17,
    " ab",
    "<s>",
    "<unk>",
    "<0x41>",
    "[sep]",
]


def encode_field(field_number: int, value: int | float | bytes) -> bytes:
    def encode_varint(number: int) -> bytes:
        high_bits, low_bits = divmod(number, 128)
        return (
            bytes([low_bits | 128]) + encode_varint(high_bits)
            if high_bits
            else bytes([low_bits])
        )

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def build_synthetic_model(
    algorithm: Algorithm, byte_fallback: bool, normalizer_spec: bytes
) -> bytes:
    """Build a serialized model with a small handwritten vocabulary and random scores."""
    rng = random.Random(0)
    words = [*"▁abc<>0x41Afi", "▁a", "ab", "bc", "▁ab", "abc", "ca", "fi"]
    pieces = [
        ("<unk>", 0.0, Kind.UNKNOWN),
        ("<s>", 0.0, Kind.CONTROL),
        ("</s>", 0.0, Kind.CONTROL),
    ]
    pieces += [("[sep]", 0.0, Kind.USER_DEFINED)]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, Kind.BYTE) for byte in range(256) if byte_fallback
    ]
    pieces += [(word, -rng.uniform(2, 9), Kind.NORMAL) for word in words]
    entries = (
        encode_field(1, text.encode()) + encode_field(2, score) + encode_field(3, kind)
        for text, score, kind in pieces
    )
    trainer_spec = encode_field(3, algorithm) + encode_field(35, byte_fallback)
    return (
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )


MODELS = {
    "published": lambda: Path(resolve_tokenizer_path(PIECE_TOKENIZER)).read_bytes(),
    "unigram_with_bytes": lambda: build_synthetic_model(
        Algorithm.UNIGRAM, True, encode_field(4, False)
    ),
    "unigram_nfkc": lambda: build_synthetic_model(
        Algorithm.UNIGRAM,
        False,
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
        + b"".join(encode_field(field_number, True) for field_number in (3, 4, 5)),
    ),
    "bpe_without_prefix": lambda: build_synthetic_model(
        Algorithm.BPE, True, encode_field(3, 0) + encode_field(4, 0)
    ),
}


@cache
def codecs(name: str) -> tuple[Codec, SentencePieceProcessor]:
    model_bytes = MODELS[name]()
    return Codec(model_bytes, verify=True), SentencePieceProcessor(
        model_proto=model_bytes
    )


@pytest.mark.parametrize("name", MODELS)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_ids_and_decoded_texts_match_reference_library(name, texts):
    codec, reference = codecs(name)
    ids, parity = codec.encode(pa.array(texts))
    expected = [reference.encode(text) for text in texts]
    assert [row.tolist() for row in ids] == expected
    assert parity.all()
    assert codec.decode(ids).to_pylist() == [reference.decode(row) for row in expected]


def test_reports_mismatch_with_reference_library(monkeypatch):
    mismatched_tokenizer = SentencePieceModel.parse(
        MODELS["bpe_without_prefix"]()
    ).to_tokenizer()
    monkeypatch.setattr(
        SentencePieceModel, "to_tokenizer", lambda model: mismatched_tokenizer
    )
    _, parity = Codec(MODELS["unigram_with_bytes"](), verify=True).encode(
        pa.array(["", "ab c"])
    )
    assert parity.tolist() == [True, False]


@pytest.mark.parametrize("content", [b"", b"\x0a\x7fcut", b"\x0f"])
def test_rejects_invalid_model_file(content):
    with pytest.raises(ValueError):
        SentencePieceModel.parse(content)


def test_encodes_and_decodes_columns_with_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 50_000)]
    codec = SentencePiece(spark, resolve_tokenizer_path(PIECE_TOKENIZER))
    reference = codecs("published")[1]
    result_df = create_df_with_conflicting_columns(spark, enumerate(texts)).select(
        "text", codec.encode_verified("text"), codec.decode(codec.encode("text")), "ids"
    )
    actual = result_df.collect()
    assert len(actual) == len(texts)
    for text, verified, decoded, extra in actual:
        assert (
            verified.ids == reference.encode(text or "")
            and verified.parity
            and extra == "extra"
        )
        assert decoded == verified.decoded == (text or "").replace("▁", " ")


def test_decode_skips_invalid_ids_and_handles_empty_input(spark):
    codec = SentencePiece(spark, resolve_tokenizer_path(PIECE_TOKENIZER))
    reference = codecs("published")[1]
    rows = [(None,), ([],), ([1, None, -5, *reference.encode("a b"), 10**6, 2],)]
    decoded_df = (
        spark.createDataFrame(rows, "ids array<int>")
        .coalesce(1)
        .select(codec.decode("ids"))
    )
    assert [text for (text,) in decoded_df.collect()] == ["", "", "a b"]
    assert (
        create_df_with_conflicting_columns(spark, [])
        .select(codec.decode(codec.encode(col("text"))))
        .collect()
        == []
    )
