"""Byte-level BPE through a sentencepiece model that is written straight from the vocabulary.

The rank file lists byte strings in the order they were merged.  Each becomes a piece whose bytes
are mapped to letters and whose score is its negative rank, so the library merges the lowest rank
first, as byte-level BPE asks.  Texts are normalised not at all and split by the vocabulary's own
pattern; every match is encoded by itself.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from locuspick.llm.shipping import ship_file, ship_package
from locuspick.llm.textblocks import map_texts

# Split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Byte b is written as this letter plus b: all are letters and none is white space.
_FIRST_LETTER = 0x100
_LETTERS = {b: _FIRST_LETTER + b for b in range(256)}

# Known pre-tokens of a task are forgotten beyond this number.
_CACHE_ENTRIES = 150_000


def read_ranks(path: str) -> list[bytes]:
    """Byte strings of a rank file in the order of their ranks."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranked[rank] for rank in range(len(ranked))]


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes(out) + bytes([value])


def _message(field: int, content: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(content)) + content


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def to_letters(data: bytes) -> str:
    return data.decode("latin-1").translate(_LETTERS)


def build_model(tokens: list[bytes]) -> bytes:
    """Serialised sentencepiece model: the unknown piece, then one piece for each rank."""
    piece = lambda text, score, kind: _message(1, _message(1, text.encode()) + b"\x15" + struct.pack("<f", score)
                                               + _number(3, kind))
    pieces = [piece("<unk>", 0.0, 2), *[piece(to_letters(t), -float(rank), 1) for rank, t in enumerate(tokens)]]
    trainer = _number(3, 2) + _number(4, len(pieces)) + _number(40, 0) + _number(41, (1 << 64) - 1) \
        + _number(42, (1 << 64) - 1) + _number(43, (1 << 64) - 1)
    normaliser = _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _message(2, trainer) + _message(3, normaliser)


class Codec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self._forget()

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        """Made when first needed: tasks that only decode do without it."""
        return sentencepiece.SentencePieceProcessor(model_proto=build_model(self.tokens))

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.known = [np.zeros(0, dtype=np.int32)]
        self.lengths = np.zeros(0, dtype=np.int64)

    def _learn(self, words: list[str]) -> None:
        encoded = self.processor.encode([to_letters(w.encode()) for w in words], num_threads=1)
        for word in words:
            self.place[word] = len(self.place)
        self.known.append(np.fromiter((i for ids in encoded for i in ids), dtype=np.int32) - 1)
        self.lengths = np.concatenate([self.lengths, [len(ids) for ids in encoded]]).astype(np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin and end."""
        if len(self.place) > _CACHE_ENTRIES:
            self._forget()
        parts = [self.split(t) for t in texts]
        new = list(dict.fromkeys(w for part in parts for w in part if w not in self.place))
        if new:
            self._learn(new)
            self.known = [np.concatenate(self.known)]
        counts = [len(p) for p in parts]
        place = np.fromiter((self.place[w] for part in parts for w in part), dtype=np.int64, count=sum(counts))
        lengths = self.lengths[place]
        begins = np.cumsum(self.lengths) - self.lengths
        ids = self.known[0][_spans(begins[place], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ids, ends[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids in a row, and where each id's bytes begin and end."""
        sizes = self.sizes[ids]
        return self.data[_spans(self.starts[ids], sizes)], np.concatenate([[0], np.cumsum(sizes)])


def _spans(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of several spans, one after the other."""
    shift = begins - (np.cumsum(lengths) - lengths)
    return np.repeat(shift, lengths) + np.arange(int(lengths.sum()))


@lru_cache(maxsize=2)
def _codec(path: str) -> Codec:
    return Codec(read_ranks(path))


def encode_texts(docs: DataFrame, ranks: str, keep: list[str], text: str = "text") -> DataFrame:
    """``row`` and ``ids``, the token ids of the whole text by the rank file ``ranks``.

    Null and empty texts have no ids.  No special tokens are added or recognised.
    """
    name = ship_file(docs.sparkSession, ranks)

    def compute(texts: pa.Array) -> list[pa.Array]:
        ids, ends = _codec(SparkFiles.get(name)).encode(pc.fill_null(texts, "").to_pylist())
        return [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids, type=pa.int32()))]

    return map_texts(docs, text, keep, [("ids", T.ArrayType(T.IntegerType()))], compute)


def decode_ids(encoded: DataFrame, ranks: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the ids of each row stand for."""
    name = ship_file(encoded.sparkSession, ranks)
    ship_package(encoded.sparkSession)
    place = encoded.columns.index(ids)
    schema = T.StructType([*encoded.schema.fields, T.StructField(decoded, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(SparkFiles.get(name))
        for batch in batches:
            for low, high in _list_blocks(batch.column(place)):
                part = batch.slice(low, high - low)
                column = part.column(place)
                lengths = np.asarray(pc.fill_null(column.value_lengths(), 0)).astype(np.int64)
                data, ends = codec.decode(np.asarray(column.flatten()))
                edges = ends[np.concatenate([[0], np.cumsum(lengths)])].astype(np.int32)
                found = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(edges), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns, found], names=[*part.schema.names, decoded])

    return encoded.mapInArrow(run, schema)


def _list_blocks(lists: pa.Array, limit: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Row ranges with at most ``limit`` ids."""
    ends = np.cumsum(np.asarray(pc.fill_null(lists.value_lengths(), 0)).astype(np.int64))
    low = 0
    while low < len(ends):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield low, high
        low = high
