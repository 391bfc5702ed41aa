"""Byte-level BPE encoding and decoding through a sentencepiece model.

The model is serialized straight from a rank file: every piece has its bytes
mapped to printable characters, its negative rank as score, and the text is
not normalized.  Merging by the highest score is then merging by the lowest
rank.  Texts are split by the vocabulary's pattern first, and each match is
encoded by itself; special tokens are ordinary text.  Decoding maps the ids
back to bytes.

Null texts encode like empty ones, to no ids; null or empty ids decode to no
bytes.  An added column replaces one of the same name; other columns stay.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from ratewise.llm.lattice import read_ranks
from ratewise.llm.words import by_bytes

#: The vocabulary's split pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Split matches remembered by a task; the memory is emptied when full.
REMEMBERED = 200_000
#: One printable character for every byte, none of them white space.
LETTERS = [chr(0x100 + byte) for byte in range(256)]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, a whole number, or a 32-bit float."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + np.float32(value).tobytes()
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def serialize(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose ids are the ranks, with an unused unknown piece at the end."""
    pieces = sorted(ranks, key=ranks.get)
    rows = [_field(1, "".join(LETTERS[b] for b in piece).encode()) + _field(2, -float(rank)) for rank, piece in enumerate(pieces)]
    rows.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(40, len(pieces)) + _field(41, 2**64 - 1) + _field(42, 2**64 - 1) + _field(43, 2**64 - 1)
    plain = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, row) for row in rows) + _field(2, trainer) + _field(3, plain)


class Encoder(dict):
    """The ids of each split match, computed when first asked for."""

    def __init__(self, model: bytes, ranks: dict[bytes, int]):
        super().__init__()
        self.model, self.ranks = sentencepiece.SentencePieceProcessor(model_proto=model), ranks
        self.split = regex.compile(SPLIT).findall
        self.letters = dict(enumerate(LETTERS))

    def __missing__(self, match: str) -> list[int]:
        if len(self) >= REMEMBERED:
            self.clear()
        data = match.encode()
        # A match that is a piece is that piece, even if merging would not reach it.
        whole = self.ranks.get(data)
        ids = self.model.encode(data.decode("latin-1").translate(self.letters)) if whole is None else [whole]
        self[match] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        return np.fromiter(chain.from_iterable(map(self.__getitem__, self.split(text or ""))), dtype=np.int32)


def _lists(values: list[np.ndarray]) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum([len(v) for v in values])])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(values) if values else np.zeros(0, np.int32)))


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the token ids of every text."""
    ranks = read_ranks(ranks_path)
    shared = docs.sparkSession.sparkContext.broadcast((serialize(ranks), ranks))  # the vocabulary, whatever the data
    docs = docs.drop(ids_col)
    place = docs.columns.index(text_col)

    def encoded(batches):
        encoder = Encoder(*shared.value)
        for batch in by_bytes(batches, place, 4 << 20):
            ids = _lists([encoder.encode(text) for text in batch.column(place).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, ids_col])

    return docs.mapInArrow(encoded, StructType([*docs.schema.fields, StructField(ids_col, ArrayType(IntegerType()))]))


def decode(docs: DataFrame, ranks_path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that the ids of every row stand for."""
    ranks = read_ranks(ranks_path)
    shared = docs.sparkSession.sparkContext.broadcast(sorted(ranks, key=ranks.get))
    docs = docs.drop(bytes_col)
    place = docs.columns.index(ids_col)

    def decoded(batches):
        piece = shared.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(piece, ids.values.to_numpy().tolist())) if ids.is_valid else b"" for ids in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, bytes_col])

    return docs.mapInArrow(decoded, StructType([*docs.schema.fields, StructField(bytes_col, BinaryType())]))
