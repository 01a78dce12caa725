"""Parse the vocabulary pieces and normaliser settings from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from typing import NamedTuple

from sentencepiece import SentencePieceNormalizer

from tillflow.llm.vocabularies import read_vocabulary

# Field numbers from the public sentencepiece_model.proto.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    """Piece types, matching the enum values in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary piece, with whitespace markers replaced by plain spaces."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """Model data needed for encoding and decoding. A piece's id is its index in `pieces`."""

    pieces: list[Piece]
    is_bpe: bool
    rewrites: dict[str, str]
    dummy_prefix: bool
    trim_spaces: bool
    unknown_surface: bytes

    @property
    def user_defined(self) -> dict[str, int]:
        """Mapping from text to id for user-defined pieces, such as markup."""
        return {
            p.text: i
            for i, p in enumerate(self.pieces)
            if p.kind == PieceType.USER_DEFINED
        }

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Load a unigram or BPE model. Raise ValueError if its encoding can't be matched exactly."""
        fields = list(_iter_proto_fields(read_vocabulary(path)))
        sections = dict(fields)
        trainer, normaliser = (
            dict(_iter_proto_fields(sections.get(n, b"")))
            for n in (_TRAINER, _NORMALISER)
        )
        raw_pieces = [
            dict(_iter_proto_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        pieces = list(map(_parse_piece, raw_pieces))
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        if trainer.get(_SPACE_AS_SUFFIX) or not normaliser.get(_ESCAPE_SPACES, True):
            raise ValueError(
                "only models that mark the space before a word are supported"
            )
        if any(
            piece.get(_KIND) == PieceType.UNUSED or b" " in piece[_TEXT]
            for piece in raw_pieces
        ):
            raise ValueError(
                "unused pieces and pieces with unmarked spaces are not supported"
            )
        char_map = normaliser.get(_CHARACTER_MAP)
        return cls(
            pieces,
            is_bpe=model_type == _BPE,
            rewrites=(
                dict(SentencePieceNormalizer(model_file=path).Decompile())
                if char_map
                else {}
            ),
            dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
            trim_spaces=bool(normaliser.get(_TRIM_SPACES, True)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode().replace("▁", " "), score, PieceType(fields.get(_KIND, 1))
    )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or read_varint()
            )
