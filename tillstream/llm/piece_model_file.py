"""Parse a SentencePiece model file for segmentation settings that the library does not expose."""

from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO

# Protobuf field numbers in the ModelProto, SentencePiece and TrainerSpec messages, respectively.
_PIECE, _TRAINER = 1, 2
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE = 3

# Enum values for model types and piece types.
_UNIGRAM, _BPE = 1, 2
_USER_DEFINED, _UNUSED = 4, 5

# Varint and length-delimited wire types, and byte widths of the fixed-width wire types.
_VARINT, _DELIMITED = 0, 2
_FIXED_WIDTHS = {1: 8, 5: 4}


@dataclass(frozen=True)
class SegmentationRules:
    """Whether a model uses BPE ``merges``, and the user-defined ``symbols`` it never splits."""

    merges: bool
    symbols: tuple[str, ...]

    @classmethod
    def of(cls, serialized: bytes) -> "SegmentationRules":
        """Parse a valid model. Raise ``ValueError`` if the library's ids cannot be reproduced."""
        fields = list(_read_fields(serialized))
        pieces = [
            dict(_read_fields(value))
            for field_num, value in fields
            if field_num == _PIECE
        ]
        model_type = dict(_read_fields(dict(fields).get(_TRAINER, b""))).get(
            _MODEL_TYPE, _UNIGRAM
        )

        def get_pieces_by_type(piece_type: int) -> tuple[str, ...]:
            return tuple(
                p[_PIECE_TEXT].decode()
                for p in pieces
                if p.get(_PIECE_TYPE) == piece_type
            )

        if model_type not in (_UNIGRAM, _BPE):
            raise ValueError("word and character models are not supported")
        if model_type == _BPE and get_pieces_by_type(_UNUSED):
            raise ValueError(
                "BPE models with a restricted vocabulary are not supported"
            )
        return cls(model_type == _BPE, get_pieces_by_type(_USER_DEFINED))


def _read_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_num, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == _VARINT:
            yield field_num, _read_varint(stream)
        else:
            width = (
                _read_varint(stream)
                if wire_type == _DELIMITED
                else _FIXED_WIDTHS[wire_type]
            )
            yield field_num, stream.read(width)


def _read_varint(stream: BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 0x80 else byte & 0x7F | _read_varint(stream) << 7
