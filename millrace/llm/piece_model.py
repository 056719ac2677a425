"""Load a SentencePiece BPE model file into flat lookup tables for the encoder."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

SPACE_MARKER = "▁"

# Field numbers and enum values from SentencePiece's protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


@dataclass(frozen=True)
class SortedLookupTable:
    """An integer-to-integer map with vectorized binary search lookups."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, mapping: dict[int, int]) -> SortedLookupTable:
        """Build a table from a dictionary. A maximum-value sentinel keeps searches in bounds."""
        keys = sorted(mapping)
        values = [mapping[key] for key in keys]
        return cls(np.array([*keys, np.iinfo(np.int64).max]), np.array([*values, 0]))

    def get(self, keys: np.ndarray, default: int) -> np.ndarray:
        """Return the value for each key, or `default` if the key is missing."""
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


def pack_pair_key(left, right):
    """Pack two ids, two code points, or a rank and an id into one integer that sorts by `left`."""
    return left << 32 | right


@dataclass(frozen=True)
class SentencePieceModel:
    """A BPE vocabulary. Pieces are stored with plain spaces instead of space markers."""

    # Code point to token id, and byte value to token id for out-of-vocabulary characters.
    characters: SortedLookupTable
    byte_ids: np.ndarray
    # Packed (left id, right id) to the packed (rank, id) of the merged piece.
    merges: SortedLookupTable
    # Packed keys of all code point pairs that are adjacent in at least one piece.
    neighbours: SortedLookupTable
    # Indexed by token id: the decoded bytes, and whether the piece starts with a space marker.
    surfaces: pa.BinaryArray
    opens_word: np.ndarray
    adds_prefix: bool


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while data[offset] & 0x80:
        value = value | (data[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | data[offset] << shift, offset + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _validate_model_options(
    trainer: dict, normalizer: dict, piece_types: set[int], texts: list[str]
) -> None:
    requirements = {
        "be a BPE model": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
        "fall back to bytes": trainer.get(_BYTE_FALLBACK),
        "leave characters as they are": not normalizer.get(_CHARACTER_MAP),
        "keep repeated spaces": not normalizer.get(_SQUEEZE_SPACES, True),
        "mark spaces": normalizer.get(_ESCAPE_SPACES, True),
        "have no user-defined or unused pieces": piece_types
        <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
        "have spaces only at the start of pieces": not trainer.get(_SPACE_AS_SUFFIX)
        and not any(" " in text.lstrip(" ") for text in texts),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the SentencePiece model must {', '.join(unmet)}")


def default_model_path() -> str:
    """Return the path to the 32,000-piece model in `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_sentencepiece_model(path: str) -> SentencePieceModel:
    """Load a `.model` file on the driver; its lookup tables are serialized with the tasks.

    Raises `ValueError` if the model's options would make the encoder differ from SentencePiece.
    """
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    trainer, normalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(n, b"")))
        for n in (_TRAINER, _NORMALIZER)
    )
    pieces = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECE
    ]
    texts = [piece[_TEXT].decode().replace(SPACE_MARKER, " ") for piece in pieces]
    piece_types = [piece.get(_KIND, _NORMAL) for piece in pieces]
    _validate_model_options(trainer, normalizer, set(piece_types), texts)

    scores = [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
    ranks = np.unique(np.negative(scores), return_inverse=True)[1].tolist()
    vocab = {text: i for i, text in enumerate(texts) if piece_types[i] == _NORMAL}
    byte_ids = {
        int(text[1:-1], 16): i
        for i, text in enumerate(texts)
        if piece_types[i] == _BYTE
    }
    merges = {
        pack_pair_key(vocab[text[:split]], vocab[text[split:]]): pack_pair_key(
            ranks[i], i
        )
        for text, i in vocab.items()
        for split in range(1, len(text))
        if text[:split] in vocab and text[split:] in vocab
    }

    def decode_piece(text: str, piece_type: int) -> bytes:
        if piece_type == _BYTE:
            return bytes([int(text[1:-1], 16)])
        if piece_type == _UNKNOWN:
            return trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        return b"" if piece_type == _CONTROL else text.encode()

    return SentencePieceModel(
        characters=SortedLookupTable.of(
            {ord(text): i for text, i in vocab.items() if len(text) == 1}
        ),
        byte_ids=np.array([byte_ids[value] for value in range(256)]),
        merges=SortedLookupTable.of(merges),
        neighbours=SortedLookupTable.of(
            {
                pack_pair_key(ord(a), ord(b)): 1
                for text in vocab
                for a, b in zip(text, text[1:])
            }
        ),
        surfaces=pa.array(list(map(decode_piece, texts, piece_types)), pa.binary()),
        opens_word=np.array([text.startswith(" ") for text in texts]),
        adds_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
    )
