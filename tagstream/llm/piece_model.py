"""Parser for SentencePiece model files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SPACE_MARK = "▁"

# Enum values and field numbers of SentencePiece's public protocol buffer schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_DUMMY_PREFIX_FIELD = 3
_WIRE_TYPE_WIDTHS = {1: 8, 5: 4}


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = message[position]
        value |= (byte & 0x7F) << shift
        position, shift = position + 1, shift + 7
        if byte < 0x80:
            return value, position


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protocol buffer message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type in _WIRE_TYPE_WIDTHS:
            size = _WIRE_TYPE_WIDTHS[wire_type]
        else:
            size, position = _read_varint(message, position)
        if wire_type == 0:
            yield field_number, size
        else:
            yield field_number, message[position : position + size]
            position += size


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with each piece's score and type, indexed by token id."""

    serialized: bytes
    pieces: list[str]
    scores: np.ndarray
    kinds: np.ndarray
    is_bpe: bool
    adds_leading_space: bool
    unknown_surface: bytes

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a unigram or BPE model, rejecting features that would be encoded incorrectly."""
        fields = list(_iter_fields(serialized))
        entries = [
            dict(_iter_fields(value)) for number, value in fields if number == _PIECES
        ]
        trainer_spec, normaliser_spec = (
            dict(
                _iter_fields(
                    b"".join(value for number, value in fields if number == section)
                )
            )
            for section in (_TRAINER, _NORMALISER)
        )
        kinds = np.array([entry.get(_KIND, NORMAL) for entry in entries])
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or trainer_spec.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "only unigram and BPE models with leading space marks are supported"
            )
        if np.isin(kinds, (USER_DEFINED, UNUSED)).any():
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        return cls(
            serialized,
            pieces=[entry[_TEXT].decode() for entry in entries],
            scores=np.array(
                [struct.unpack("<f", e.get(_SCORE, bytes(4)))[0] for e in entries]
            ),
            kinds=kinds,
            is_bpe=model_type == _BPE,
            adds_leading_space=bool(normaliser_spec.get(_DUMMY_PREFIX_FIELD, True)),
            unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        )

    def ids_of(self, kind: int) -> np.ndarray:
        """Return the ids of all pieces of the given type."""
        return np.flatnonzero(self.kinds == kind)

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes (surface form) of each piece."""

        def decode_piece(piece: str, kind: int) -> bytes:
            if kind == NORMAL:
                return piece.replace(SPACE_MARK, " ").encode()
            if kind == BYTE:
                return bytes([int(piece[1:-1], 16)])
            return self.unknown_surface if kind == UNKNOWN else b""

        return list(map(decode_piece, self.pieces, self.kinds.tolist()))

    def byte_ids(self) -> np.ndarray:
        """Return the ids of the 256 byte values, or an empty array without byte fallback."""
        return np.array(
            sorted(self.ids_of(BYTE), key=self.pieces.__getitem__), np.int32
        )
