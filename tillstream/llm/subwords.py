"""Readers for pretrained tokenizer files."""

import base64
import json
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from tillstream.llm.arrays import sizes_to_offsets

# Field numbers and piece types in the SentencePiece model protobuf.
_PIECES, _TRAINER = 1, 2
_TEXT, _SCORE, _KIND = 1, 2, 3
_BYTE_FALLBACK_FIELD = 35
_NORMAL_PIECE_TYPE = 1


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class BpeVocabulary:
    """A byte-level BPE vocabulary, loaded from a file with one Base64 token and rank per line."""

    def __init__(self, path: str | Path):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._lengths = np.zeros(max(self._ranks.values()) + 1, np.int64)
        self._lengths[list(self._ranks.values())] = list(map(len, self._ranks))

    def __len__(self) -> int:
        return len(self._lengths)

    def split(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word with a leading space. Return the token IDs and the count per word."""
        text = " ".join(["", *words.to_numpy(zero_copy_only=False)])
        ids = self._encoding.encode_to_numpy(text, disallowed_special=()).astype(
            np.int32
        )
        word_starts = sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)
        return ids, np.diff(
            np.searchsorted(sizes_to_offsets(self._lengths[ids]), word_starts)
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        # BPE merging is quadratic in word length, so split very long words into chunks.
        pattern = " ?[^ ]{1,128}"
        return tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


@dataclass(frozen=True)
class UnigramVocabulary:
    """A unigram vocabulary. With `byte_fallback`, an unknown character is one token per byte."""

    scores: dict[str, float]
    byte_fallback: bool = False


def read_unigram_vocabulary(path: str | Path) -> UnigramVocabulary:
    """Load the normal pieces from a SentencePiece `.model` or a Unigram tokenizer `.json` file."""
    content = Path(path).read_bytes()
    if Path(path).suffix == ".json":
        config = json.loads(content)
        if config["model"].get("type") != "Unigram":
            raise ValueError(f"{path} has no unigram vocabulary")
        special_tokens = {token["content"] for token in config["added_tokens"]}
        scores = {
            piece: score
            for piece, score in config["model"]["vocab"]
            if piece not in special_tokens
        }
        return UnigramVocabulary(scores, config["model"].get("byte_fallback", False))
    fields = list(_iter_protobuf_fields(content))
    pieces = (
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    )
    scores = {
        piece[_TEXT].decode(): struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0]
        for piece in pieces
        if piece.get(_KIND, _NORMAL_PIECE_TYPE) == _NORMAL_PIECE_TYPE
    }
    trainer_spec = dict(_iter_protobuf_fields(dict(fields).get(_TRAINER, b"")))
    return UnigramVocabulary(scores, bool(trainer_spec.get(_BYTE_FALLBACK_FIELD)))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield `(field_number, value)` for each field of a serialized protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            fixed_size = {1: 8, 5: 4}.get(wire_type)
            size, offset = (
                (fixed_size, offset) if fixed_size else _read_varint(message, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = message[offset]
        value = value | (byte & 127) << shift
        shift = shift + 7
        offset = offset + 1
        if byte < 128:
            return value, offset
