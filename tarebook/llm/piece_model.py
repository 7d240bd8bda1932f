"""Parse the vocabulary from a SentencePiece protobuf model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# Piece types and protobuf field numbers defined by the SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECES = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_TEXT = 44
_END_PIECE = 47
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2

_VARINT, _SIZED = 0, 2
_FIXED_SIZES = {1: 8, 5: 4}


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary. `pieces`, `scores` and `kinds` are indexed by token id."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    end_id: int
    dummy_prefix: bool
    unknown_text: str

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a lossless BPE model (byte fallback, no normalisation), rejecting other models."""
        sections = dict(_iter_fields(content))
        trainer, normaliser, denormaliser = (
            dict(_iter_fields(sections.get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        entries = [
            dict(_iter_fields(entry))
            for field_number, entry in _iter_fields(content)
            if field_number == _PIECES
        ]
        pieces = [entry[_TEXT].decode() for entry in entries]
        kinds = [entry.get(_KIND, NORMAL) for entry in entries]
        requirements = {
            "be of the merge (BPE) type": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
            "fall back to bytes": trainer.get(_BYTE_FALLBACK),
            "leave characters unchanged": not normaliser.get(_CHARACTER_MAP)
            and not denormaliser.get(_CHARACTER_MAP),
            "keep every space, as a prefix": normaliser.get(_ESCAPE_SPACES, True)
            and not normaliser.get(_SQUEEZE_SPACES, True)
            and not trainer.get(_SPACE_AS_SUFFIX),
            "have no user-defined or unused pieces": {*kinds}
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"The SentencePiece model must {' and '.join(unmet)}")
        return cls(
            pieces,
            [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries],
            kinds,
            pieces.index(trainer.get(_END_PIECE, b"</s>").decode()),
            bool(normaliser.get(_DUMMY_PREFIX, True)),
            trainer.get(_UNKNOWN_TEXT, " ⁇ ".encode()).decode(),
        )


def disable_dummy_prefix(content: bytes) -> bytes:
    """Disable the model's leading space by appending a protobuf field that overrides earlier ones."""
    setting = bytes([_DUMMY_PREFIX << 3 | _VARINT, False])
    return content + bytes([_NORMALISER << 3 | _SIZED, len(setting)]) + setting


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == _SIZED
                else (_FIXED_SIZES[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
