"""Approximate nearest neighbours along several shifted Hilbert curves.

Vectors are projected to a few dimensions, and a Hilbert curve through these puts them in an order
in which near vectors tend to be close.  One curve cuts some neighbours apart, so there are several,
each with a projection and a shift of its own.  A curve is cut into cells of equal numbers of rows.
A query is compared, by its exact inner product, with all vectors in a window of cells around its
own place on every curve, and the best of all windows are merged.

The rows on which the curves are fitted are compared with every query first.  Their best scores are
a bound: what a cell holds below it cannot be among the nearest and is not passed on.

How wide the window must be depends on the data.  It is measured: for some queries the true
neighbours are found among all rows, and the window is the narrowest that holds enough of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuspick.llm.shipping import ship_package
from locuspick.session import materialize

CURVES = 4
DIMENSIONS, BITS = 6, 10

# Rows of a cell, and of a part of a cell where many vectors share a place.
CELL_ROWS = 4096
# Queries that are compared with such a part at once.
QUERY_ROWS = 16_384

# Rows from which projections and cells are fitted, and queries by which the window is measured.
FIT_ROWS = 20_000
TRIAL_QUERIES = 100
# Share of the true neighbours of the trial queries that the windows must hold.
TARGET_RECALL = 0.97

_USABLE = ("{id} IS NOT NULL AND size({v}) > 0 AND forall({v}, x -> x IS NOT NULL AND NOT isnan(x) AND "
           "abs(x) < double('infinity')) AND exists({v}, x -> x != 0)")


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that take part: no null, zero or non-finite vectors, no null keys.

    If vectors differ in length, those of the most frequent length take part.
    """
    rows = table.where(_USABLE.format(id=f"`{key}`", v=f"`{vector}`")).select(
        F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.where(F.size("vector") == (widths["width"] if widths else 0))


def hilbert_keys(places: np.ndarray) -> np.ndarray:
    """Position on the Hilbert curve of each row of integer coordinates below 2^BITS.

    Follows Skilling, "Programming the Hilbert curve" (2004), for all rows at once.
    """
    x = places.astype(np.int64).T.copy()
    bit = 1 << (BITS - 1)
    while bit > 1:
        low = bit - 1
        for i in range(len(x)):
            high = (x[i] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for k in range(BITS - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << k), (1 << k) - 1, 0)
    x ^= turn
    keys = np.zeros(x.shape[1], dtype=np.int64)
    for k in range(BITS - 1, -1, -1):
        for i in range(len(x)):
            keys = keys << 1 | (x[i] >> k & 1)
    return keys


@dataclass
class Curves:
    """Projections, shifts and cell borders, with the window in cells to either side."""

    longest: float
    projections: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    shifts: np.ndarray
    borders: list[np.ndarray]
    sample: np.ndarray
    sample_ids: np.ndarray
    window: int = 0

    def _lifted(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """One more coordinate turns the largest inner product into the smallest distance."""
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        if queries:
            return np.hstack([vectors / norms, np.zeros_like(norms)])
        return np.hstack([vectors / self.longest, np.sqrt(np.maximum(0, 1 - (norms / self.longest) ** 2))])

    def keys(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """A curve position for each vector (row) and curve (column)."""
        lifted = self._lifted(vectors, queries)
        out = np.empty((len(vectors), CURVES), dtype=np.int64)
        for c in range(CURVES):
            place = 1 / (1 + np.exp(-1.702 * (lifted @ self.projections[c] - self.centre[c]) / self.spread[c]))
            out[:, c] = hilbert_keys((place + self.shifts[c]) / 2 * ((1 << BITS) - 1))
        return out

    def cells(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        keys = self.keys(vectors, queries)
        return np.stack([np.searchsorted(self.borders[c], keys[:, c], side="right") for c in range(CURVES)], axis=1)


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
            bounds: np.ndarray | None = None):
    """Query id, vector id and inner product of each query's ``k`` best, never the query's own row.

    With ``bounds``, only scores of at least the query's bound count.

    Products are summed in one fixed order, so equal vectors score the same wherever they lie.
    """
    found = []
    for start in range(0, len(queries), 256):
        part, own = queries[start:start + 256], query_ids[start:start + 256]
        products = part @ vectors.T
        products[own[:, None] == ids[None, :]] = -np.inf
        if products.shape[1] > k:
            # Rounding in the fast product must not decide between equals.
            least = np.partition(products, -k, axis=1)[:, -k]
            margin = 1e-9 * (1 + np.abs(least))
            row, at = np.nonzero(products >= (least - np.where(np.isfinite(least), margin, 0))[:, None])
        else:
            row, at = np.nonzero(products > -np.inf)
        use = products[row, at] > -np.inf
        row, at = row[use], at[use]
        score = (part[row] * vectors[at]).sum(axis=1)
        order = np.lexsort((ids[at], -score, row))
        row, at, score = row[order], at[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        use = place < k
        if bounds is not None:
            use &= score >= bounds[start:start + 256][row]
        found.append((own[row[use]], ids[at[use]], score[use]))
    return [np.concatenate(x) if found else np.zeros(0) for x in (zip(*found) if found else ((), (), ()))]


def fit(vectors: DataFrame, k: int) -> Curves | None:
    """Fit the curves on up to about ``FIT_ROWS`` rows and measure the window; None without vectors."""
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows, longest = vectors.agg(F.count("*"), F.max(F.sqrt(squares))).first()
    if not rows:
        return None
    chosen = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    drawn = vectors.where(chosen < int(1e6 * min(1.0, FIT_ROWS / rows)) + 1).toArrow()
    drawn = drawn if len(drawn) else vectors.limit(1).toArrow()
    sample = _matrix(drawn.column("vector"))
    random = np.random.default_rng(20040423)
    width = sample.shape[1] + 1
    projections = np.stack([np.linalg.qr(random.normal(size=(width, min(DIMENSIONS, width))))[0] for _ in range(CURVES)])
    curves = Curves(longest, projections, np.zeros((CURVES, 1)), np.ones((CURVES, 1)), random.random((CURVES, projections.shape[2])), [],
                    sample, np.asarray(drawn.column("id")))
    flat = np.stack([curves._lifted(sample, False) @ p for p in projections])
    curves.centre, curves.spread = flat.mean(axis=1), np.maximum(flat.std(axis=1), 1e-9)
    cells = min(max(1, round(rows / CELL_ROWS)), max(1, len(sample) // 20))
    keys = curves.keys(sample)
    curves.borders = [np.quantile(keys[:, c], np.arange(1, cells) / cells, method="nearest") for c in range(CURVES)]
    if cells > 1:
        curves.window = _measured_window(vectors, curves, k, TRIAL_QUERIES / rows)
    return curves


def _measured_window(vectors: DataFrame, curves: Curves, k: int, share: float) -> int:
    """Cells to either side that hold ``TARGET_RECALL`` of the true neighbours of the trial queries."""
    chosen = F.pmod(F.xxhash64(F.lit("trial"), F.col("id")), F.lit(1_000_000_000))
    trial = vectors.where(chosen < int(1e9 * min(1.0, share)) + 1).toArrow()
    if not len(trial):
        return len(curves.borders[0]) + 1
    queries, query_ids = _matrix(trial.column(1)), np.asarray(trial.column(0))
    own = curves.cells(queries, queries=True)
    order = np.argsort(query_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, matrix = np.asarray(batch.column(0)), _matrix(batch.column(1))
            query, found, score = nearest(queries, query_ids, matrix, ids, k)
            place = np.searchsorted(ids[np.argsort(ids)], found)
            cells = curves.cells(matrix)[np.argsort(ids)[place]]
            start = own[order[np.searchsorted(query_ids[order], query)]]
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(found), pa.array(score), pa.array(np.abs(cells - start).min(axis=1))],
                                             names=["query_id", "id", "score", "away"])

    best = _best(vectors.mapInArrow(run, "query_id long, id long, score double, away long"), k)
    away = np.sort(np.asarray(best.select("away").toArrow().column(0)))
    return int(away[min(len(away) - 1, int(np.ceil(TARGET_RECALL * len(away))))]) if len(away) else 0


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query; ties go to the smaller id, and a row found twice counts once."""
    place = F.expr("dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, id)")
    return found.withColumn("rank", place).where(F.col("rank") <= k).dropDuplicates(["query_id", "rank"])


def _blocks(table: DataFrame, most: int, name: str) -> DataFrame:
    """Number of blocks that the rows of each cell are dealt into."""
    return table.groupBy("curve", "cell").agg(F.ceil(F.count("*") / most).cast("int").alias(name))


def deal(rows: DataFrame, asked: DataFrame, blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``part`` and ``slice``: each vector of a cell meets each of its queries in one group.

    Vectors lie in one of the cell's ``parts`` and queries in one of its ``slices``, so neither side
    of a group grows with the tables.
    """
    place = lambda count: F.pmod(F.xxhash64("id"), count).cast("int")
    every = lambda count: F.explode(F.expr(f"sequence(0, {count} - 1)"))
    rows, asked = (table.join(F.broadcast(blocks), ["curve", "cell"]) for table in (rows, asked))
    return (rows.withColumn("part", place("parts")).withColumn("slice", every("slices")),
            asked.withColumn("slice", place("slices")).withColumn("part", every("parts")))


def search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of the nearest vectors of each query.

    Both tables hold ``id`` and ``vector`` as ``usable_vectors`` gives them.  Scores are inner
    products in double precision.  A query with fewer candidates gets them all.
    """
    ship_package(vectors.sparkSession)
    form = "query_id long, rank int, id long, score double"
    curves = fit(vectors, k)
    if curves is None:
        return vectors.sparkSession.createDataFrame([], form)
    shared = vectors.sparkSession.sparkContext.broadcast(curves)
    cells = len(curves.borders[0]) + 1

    def placed(asked: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places = shared.value.cells(_matrix(batch.column(1)), asked) if len(batch) else np.zeros((0, CURVES), np.int64)
                edges = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * CURVES)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(edges, pa.array(places.ravel()))],
                                                 names=["id", "vector", "cells"])
        return run

    def from_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = nearest(_matrix(batch.column(1)), np.asarray(batch.column(0)), shared.value.sample, shared.value.sample_ids, k)
            yield pa.RecordBatch.from_arrays([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.float64())],
                                             names=["query_id", "id", "score"])

    near = materialize(queries.mapInArrow(from_sample, "query_id long, id long, score double"))
    bounds = near.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("bound"))
    columns = "id long, vector array<double>, cells array<long>"
    rows = vectors.mapInArrow(placed(False), columns).select("id", "vector", F.posexplode("cells").alias("curve", "cell"))
    window = F.sequence(F.greatest(F.lit(0), F.col("own") - curves.window), F.least(F.lit(cells - 1), F.col("own") + curves.window))
    asked = queries.mapInArrow(placed(True), columns).select("id", "vector", F.posexplode("cells").alias("curve", "own"))
    reached = asked.select("curve", F.explode(window).alias("cell"))
    blocks = _blocks(rows, CELL_ROWS, "parts").join(_blocks(reached, QUERY_ROWS, "slices"), ["curve", "cell"])
    asked = (asked.join(bounds, "id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("-inf"))))
             .select("id", "vector", "bound", "curve", F.explode(window).alias("cell")))
    rows, asked = deal(rows, asked, blocks)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        else:
            found = nearest(_matrix(right.column("vector")), np.asarray(right.column("id")),
                            _matrix(left.column("vector")), np.asarray(left.column("id")), k, np.asarray(right.column("bound")))
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], pa.float64())})

    place = ["curve", "cell", "part", "slice"]
    found = (rows.select("id", "vector", *place).groupBy(*place)
             .cogroup(asked.select("id", "vector", "bound", *place).groupBy(*place))
             .applyInArrow(compare, "query_id long, id long, score double"))
    return _best(found.unionByName(near), k).select("query_id", "rank", "id", "score")
