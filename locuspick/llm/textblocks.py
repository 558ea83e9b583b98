"""Words, lines and their hashes for a block of texts at once, on the UTF-8 bytes.

A block is a slice of an Arrow string column.  Everything here is vectorised over the bytes of the
block, so no Python loop runs per word.  Hashes depend on the content alone: equal words give
equal hashes in every task and every run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locuspick.llm.shipping import ship_package

# Text bytes handled at once.  The work arrays take about 40 bytes for each byte of text.
BLOCK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Bytes that belong to words: all but ASCII white space, and letters with digits and all non-ASCII.
NON_SPACE = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LETTERS = _byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

_powers = np.ones((2, 1), dtype=np.uint64)


def _power_tables(n: int) -> np.ndarray:
    """Row 0: powers of the multiplier, row 1: of its inverse modulo 2^64."""
    global _powers
    if _powers.shape[1] < n:
        size = max(n, BLOCK_BYTES + 1)
        table = np.empty((2, size), dtype=np.uint64)
        table[0], table[1] = _MULTIPLIER, _INVERSE
        table[:, 0] = 1
        if n > 4 * BLOCK_BYTES:
            return np.multiply.accumulate(table, axis=1)
        _powers = np.multiply.accumulate(table, axis=1)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that near inputs give unrelated outputs."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class TextBlock:
    """Byte view of some texts; a null text counts as empty."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts, "")
        width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        _, offsets, data = texts.buffers()
        edges = np.frombuffer(offsets, dtype=width)[texts.offset:texts.offset + len(texts) + 1] \
            if len(texts) else np.zeros(1, dtype=width)
        first, last = int(edges[0]), int(edges[-1])
        self.bytes = np.frombuffer(data, dtype=np.uint8)[first:last] if data is not None and last > first \
            else np.zeros(0, dtype=np.uint8)
        if lower:
            self.bytes = _LOWER[self.bytes]
        self.edges = edges.astype(np.int64) - first
        self.rows = len(texts)
        self._prefix: np.ndarray | None = None

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte count over each text."""
        total = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.edges[1:]] - total[self.edges[:-1]]

    def runs(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of the given bytes within a text: start, end, and index of the text."""
        inside = member[self.bytes]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        cuts = self.edges[(self.edges > 0) & (self.edges < len(inside))]
        opens[cuts] = inside[cuts]
        closes[cuts - 1] = inside[cuts - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        return starts, ends, self.row_of(starts)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.edges, positions, side="right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit content hash of each span of bytes."""
        powers = _power_tables(len(self.bytes) + 1)
        if self._prefix is None:
            self._prefix = np.zeros(len(self.bytes) + 1, dtype=np.uint64)
            weighted = self.bytes.astype(np.uint64)
            weighted += np.uint64(1)
            weighted *= powers[0, :len(weighted)]
            np.cumsum(weighted, out=self._prefix[1:])
        return mix((self._prefix[ends] - self._prefix[starts]) * powers[1, starts])


def window_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``size`` consecutive words of one text, and its first word's index."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    combined = words[:count].copy()
    for k in range(1, size):
        combined *= np.uint64(_MULTIPLIER)
        combined += words[k:count + k]
    first = np.flatnonzero(rows[:count] == rows[size - 1:])
    return mix(combined[first]), first


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` text bytes; a longer text is a block of its own."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
    ends = np.cumsum(sizes)
    low = 0
    while low < len(sizes):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield low, high
        low = high


def map_texts(docs: DataFrame, text: str, keep: Sequence[str], fields: Sequence[tuple[str, T.DataType]],
              compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """Add computed columns to each row: the result has ``row`` (a struct of the kept columns) and ``fields``.

    Keeping the input's columns inside a struct means that a column of the input can never clash
    with a computed one.  ``compute`` gets a block of texts and returns an array for each field.
    """
    ship_package(docs.sparkSession)
    kept = F.struct(*[F.col(f"`{c}`") for c in keep]) if keep else F.struct(F.lit(0).alias("none"))
    # A text that is kept anyway travels once, inside the row.
    place = keep.index(text) if text in keep and docs.schema[text].dataType == T.StringType() else None
    apart = [F.col(f"`{text}`").cast("string").alias("text")] if place is None else []
    source = docs.select(kept.alias("row"), *apart)
    schema = T.StructType([source.schema["row"], *[T.StructField(n, t) for n, t in fields]])
    names = ["row", *[n for n, _ in fields]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1) if place is None else batch.column(0).field(place)
            for low, high in blocks(texts):
                rows = batch.column(0).slice(low, high - low)
                yield pa.RecordBatch.from_arrays([rows, *compute(texts.slice(low, high - low))], names=names)
        # Workers live on between tasks; what they hold then is taken from the others.
        pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, schema)
