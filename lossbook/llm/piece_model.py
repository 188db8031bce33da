"""Parser for SentencePiece model files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# The meta symbol that SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Piece types and model types, matching the enum values in the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Piece types that represent literal text.
TEXT_PIECE_TYPES = (NORMAL, USER_DEFINED)


@dataclass(frozen=True)
class Piece:
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, indexed by piece ID, and its text normalization settings."""

    content: bytes
    pieces: tuple[Piece, ...]
    algorithm: int
    adds_leading_space: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model from a local file."""
        content = Path(path).read_bytes()
        messages = [
            (field_number, dict(_iter_protobuf_fields(payload)))
            for field_number, payload in _iter_protobuf_fields(content)
        ]
        pieces = tuple(
            Piece(
                fields[1].decode(),
                *struct.unpack("<f", fields.get(2, bytes(4))),
                fields.get(3, 1)
            )
            for field_number, fields in messages
            if field_number == 1
        )
        trainer_spec, normalizer_spec = (
            dict(messages).get(field_number, {}) for field_number in (2, 3)
        )
        return cls(
            content,
            pieces,
            trainer_spec.get(3, UNIGRAM),
            bool(normalizer_spec.get(3, True)),
        )

    def ids(self, *piece_types: int) -> dict[str, int]:
        """Return a mapping from piece text to ID for the given piece types."""
        return {
            piece.text: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind in piece_types
        }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield a protobuf message's (field number, value) pairs: varints as ints, others as bytes."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size
