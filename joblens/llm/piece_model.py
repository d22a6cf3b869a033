"""Parse the vocabulary and settings from a SentencePiece BPE model file."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

# Piece types, the BPE model type, and field numbers from the model's protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_BPE_MODEL_TYPE = 2
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _UNKNOWN_SURFACE = 3, 44
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_TRIMS_SPACES = 4


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model. ``pieces``, ``scores`` and ``kinds`` are indexed by token id."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    unknown_surface: bytes
    adds_space: bool
    trims_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        model = _fields(content)
        entries = [_fields(entry) for entry in model[_PIECES]]
        trainer, normalizer, denormalizer = (
            _fields(b"".join(model[field_number]))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        kinds = [_last_or_default(entry[_KIND], NORMAL) for entry in entries]
        if _last_or_default(trainer[_MODEL_TYPE], None) != _BPE_MODEL_TYPE:
            raise ValueError(
                "This SentencePiece model is not of the merging (BPE) type"
            )
        if UNUSED in kinds or any(denormalizer[_CHARACTER_MAP]):
            raise ValueError(
                "SentencePiece models with disabled pieces or a denormalizer are not supported"
            )
        return cls(
            pieces=[entry[_TEXT][-1].decode() for entry in entries],
            scores=[
                struct.unpack("<f", _last_or_default(entry[_SCORE], bytes(4)))[0]
                for entry in entries
            ],
            kinds=kinds,
            unknown_surface=_last_or_default(trainer[_UNKNOWN_SURFACE], " ⁇ ".encode()),
            adds_space=bool(_last_or_default(normalizer[_ADDS_SPACE], True)),
            trims_spaces=bool(_last_or_default(normalizer[_TRIMS_SPACES], True)),
        )

    def ids_of(self, *kinds: int) -> dict[str, int]:
        return {
            piece: token_id
            for token_id, piece in enumerate(self.pieces)
            if self.kinds[token_id] in kinds
        }

    def surfaces(self) -> list[bytes]:
        """Return the bytes that each token id decodes to."""
        overrides = {CONTROL: b"", UNKNOWN: self.unknown_surface}
        return [
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else overrides.get(kind, piece.replace(SPACE_MARKER, " ").encode())
            )
            for piece, kind in zip(self.pieces, self.kinds)
        ]


def _last_or_default(values: list, default):
    return values[-1] if values else default


def _fields(message: bytes) -> defaultdict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints and bytes for other wire types."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] > 127:
        value = value | (message[offset] & 127) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
