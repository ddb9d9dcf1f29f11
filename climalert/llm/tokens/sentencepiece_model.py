"""Parse a SentencePiece model file and convert it to a ``tokenizers`` tokenizer."""

import re
import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple, Self

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

METASPACE = "▁"

# Whole-token lookup of user-defined symbols would also match literal byte piece names like <0x41>.
_BYTE_NAME_START = r"\A<(?=0x[0-9A-F]{2}>\z)"


class Algorithm(IntEnum):
    """Model types defined by the SentencePiece protobuf schema."""

    UNIGRAM = 1
    BPE = 2
    WORD = 3
    CHARACTER = 4


class Kind(IntEnum):
    """Piece types defined by the SentencePiece protobuf schema."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: Kind


@dataclass(frozen=True)
class SentencePieceModel:
    """The vocabulary and model settings that control encoding and decoding."""

    pieces: list[Piece]
    algorithm: Algorithm
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    collapse_spaces: bool

    @classmethod
    def parse(cls, model_proto: bytes) -> Self:
        """Parse a serialized ``ModelProto``. Field numbers come from its public schema."""
        model = _Message(model_proto)
        trainer_spec = _Message(model.last(2, b""))
        normalizer_spec = _Message(model.last(3, b""))
        pieces = [
            Piece(
                piece.last(1, b"").decode(),
                piece.last(2, 0.0),
                Kind(piece.last(3, Kind.NORMAL)),
            )
            for piece in map(_Message, model.fields[1])
        ]
        algorithm = Algorithm(trainer_spec.last(3, Algorithm.UNIGRAM))
        marker_as_suffix = trainer_spec.last(24, False)
        escapes_spaces = normalizer_spec.last(5, True)
        if not pieces or algorithm not in (Algorithm.UNIGRAM, Algorithm.BPE):
            raise ValueError("not a unigram or BPE SentencePiece model")
        if marker_as_suffix or not escapes_spaces:
            raise ValueError(
                "only models that put the metaspace marker before words are supported"
            )
        return cls(
            pieces,
            algorithm,
            byte_fallback=bool(trainer_spec.last(35, False)),
            unknown_surface=trainer_spec.last(44, " ⁇ ".encode()).decode(),
            character_map=normalizer_spec.last(2, b""),
            dummy_prefix=bool(normalizer_spec.last(3, True)),
            collapse_spaces=bool(normalizer_spec.last(4, True)),
        )

    @property
    def keeps_words_apart(self) -> bool:
        """Whether space-separated words can be encoded independently without changing their ids."""
        spans_words = any(
            METASPACE in piece.text.lstrip(METASPACE) for piece in self.pieces
        )
        may_add_spaces = self.character_map and not self.collapse_spaces
        return self.dummy_prefix and not spans_words and not may_add_spaces

    def to_tokenizer(self) -> Tokenizer:
        """Build a tokenizer that encodes and decodes identically to this model."""
        tokenizer = Tokenizer(
            self._bpe() if self.algorithm is Algorithm.BPE else self._unigram()
        )
        tokenizer.normalizer = self._normaliser()
        if symbols := [
            piece.text for piece in self.pieces if piece.kind is Kind.USER_DEFINED
        ]:
            symbol_pattern = "|".join(
                map(re.escape, sorted(symbols, key=len, reverse=True))
            )
            split_patterns = (Regex(symbol_pattern), Regex(_BYTE_NAME_START))
            tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
                [
                    pre_tokenizers.Split(pattern, "isolated")
                    for pattern in split_patterns
                ]
            )
        tokenizer.decoder = self._decoder()
        return tokenizer

    @property
    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(Kind.UNKNOWN)

    def _normaliser(self) -> normalizers.Normalizer:
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.collapse_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(normalizers.Replace(Regex(r"\A "), ""))
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(METASPACE))
        steps.append(normalizers.Replace(" ", METASPACE))
        if self.collapse_spaces:
            steps.append(normalizers.Replace(Regex(rf"{METASPACE}+\z"), ""))
        return normalizers.Sequence(steps)

    def _unigram(self) -> models.Unigram:
        # Penalize byte pieces so that a literal name like <0x41> is tokenized as ordinary text.
        penalty_score = 10 * min(piece.score for piece in self.pieces) - 1000
        vocabulary = [
            (
                _piece_name(piece),
                penalty_score if piece.kind is Kind.BYTE else piece.score,
            )
            for piece in self.pieces
        ]
        return models.Unigram(vocabulary, self._unknown_id, self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build a BPE model, deriving merges from the vocabulary because the file stores none.

        Two pieces merge if their concatenation is also a piece, highest score first. Ties prefer
        the longer left piece, so that the leftmost pair continues merging.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind is Kind.NORMAL
        }
        ranked_merges = sorted(
            (-score, -split_index, text[:split_index], text[split_index:])
            for text, score in scores.items()
            for split_index in range(1, len(text))
            if text[:split_index] in scores and text[split_index:] in scores
        )
        return models.BPE(
            {
                _piece_name(piece): token_id
                for token_id, piece in enumerate(self.pieces)
            },
            [(left, right) for _, _, left, right in ranked_merges],
            unk_token=_piece_name(self.pieces[self._unknown_id]),
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            ignore_merges=any(piece.kind is Kind.USER_DEFINED for piece in self.pieces),
        )

    def _decoder(self) -> decoders.Decoder:
        unknown_text = self.unknown_surface.replace(" ", METASPACE)
        steps = [
            decoders.Replace(_piece_name(self.pieces[self._unknown_id]), unknown_text),
            decoders.Replace(Regex(r"\A .*"), ""),
            decoders.Replace(METASPACE, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        if self.dummy_prefix:
            steps.append(decoders.Strip(" ", left=1))
        return decoders.Sequence(steps)


def _piece_name(piece: Piece) -> str:
    """Return the vocabulary key for a piece.

    Pieces that must not match input are prefixed with a space, which normalized text never has.
    """
    is_reserved = piece.kind in (Kind.UNKNOWN, Kind.CONTROL, Kind.UNUSED)
    return f" {piece.text}" if is_reserved else piece.text


class _Message:
    """Minimal protobuf message parser for varint, floating-point and bytes fields."""

    _VARINT, _DOUBLE, _BYTES, _FLOAT = 0, 1, 2, 5

    def __init__(self, content: bytes) -> None:
        self._content, self._at = content, 0
        self.fields: defaultdict[int, list] = defaultdict(list)
        while self._at < len(content):
            field_number, wire_type = divmod(self._varint(), 8)
            self.fields[field_number].append(self._value(wire_type))

    def last(self, field_number: int, default):
        return self.fields[field_number][-1] if self.fields[field_number] else default

    def _value(self, wire_type: int) -> int | float | bytes:
        match wire_type:
            case self._VARINT:
                return self._varint()
            case self._BYTES:
                return self._take(self._varint())
            case self._FLOAT:
                return struct.unpack("<f", self._take(4))[0]
            case self._DOUBLE:
                return struct.unpack("<d", self._take(8))[0]
        raise ValueError("the model file is no protocol buffer")

    def _varint(self) -> int:
        value = shift = 0
        while (byte := self._take(1)[0]) & 0x80:
            value |= (byte & 0x7F) << shift
            shift += 7
        return value | byte << shift

    def _take(self, size: int) -> bytes:
        self._at += size
        if self._at > len(self._content):
            raise ValueError("the model file is cut short")
        return self._content[self._at - size : self._at]
