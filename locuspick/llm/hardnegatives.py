"""Hard negatives for contrastive training, found exactly with an inverted multi-index.

A positive of an anchor is a near vector of its own label; a hard negative is one of another label
that scores nearly as high.  "Nearly" is a window of scores below each positive's own.

The index cuts vectors into two halves and gives each half a small codebook.  A pair of centres, one
from each half, is a cell.  How high a row of a cell can score follows from both centres and from how
far rows lie from them, so the bound of a cell is a sum of two half bounds.  An anchor visits cells in
falling order of that sum, drawn from a heap, and stops as soon as no cell left can hold a row for one
of its windows.  So the result is that of comparing all rows, whatever the codebooks are like.

Vectors become whole numbers first.  Their products are then exact, and ties are ties everywhere, for
scores below 2^53.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locuspick.llm.shipping import ship_package
from locuspick.session import materialize

POSITIVES, NEGATIVES = 5, 10
# Scores of negatives, in percent of the positive's.
WINDOW = (30, 90)

# Rows of a cell on average, while the codebooks are below their largest size.
CELL_ROWS = 1024
MAX_CENTRES = 256
# Numbers in the sample on which codebooks and first bounds are fitted, and rounds of fitting.
FIT_VALUES = 1 << 20
FIT_ROUNDS = 10

# Rows and anchors that are compared at once.
PART_ROWS, SLICE_ANCHORS = 4096, 4096

_NEGATIVE_COLUMNS = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def whole_vectors(table: DataFrame, key: str, vector: str, label: str, scale: int = 256) -> DataFrame:
    """``id``, ``label`` and ``vector`` of the rows that take part, each component x as floor(scale * x).

    Rows without a key, a label or a vector, and those with a null or non-finite component, take no
    part.  If vectors differ in length, those of the most frequent length do.  Of rows that repeat a
    key, the first by label and vector counts.
    """
    usable = f"`{key}` IS NOT NULL AND `{label}` IS NOT NULL AND size(`{vector}`) > 0 AND forall(`{vector}`, " \
             "x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    whole = F.transform(F.col(f"`{vector}`").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    rows = (table.where(usable).groupBy(F.col(f"`{key}`").cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(f"`{label}`").alias("label"), whole.alias("vector"))).alias("row"))
            .select("id", "row.label", "row.vector"))
    widths = table.where(usable).groupBy(F.size(f"`{vector}`").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.where(F.size("vector") == (widths["width"] if widths else 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def codebook(points: np.ndarray, size: int) -> np.ndarray:
    """Centres of ``size`` groups of near points (k-means)."""
    centres = points[np.random.default_rng(2012).choice(len(points), size, replace=False)]
    for _ in range(FIT_ROUNDS):
        own = _nearest(points, centres)
        count = np.bincount(own, minlength=size)
        total = np.zeros_like(centres)
        np.add.at(total, own, points)
        centres = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def cells_by_bound(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """All pairs of one item from each side, in falling order of the sum of their values."""
    a, b = np.argsort(-left), np.argsort(-right)
    heap = [(-left[a[0]] - right[b[0]], 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j]), -bound
        if j + 1 < len(b):
            heapq.heappush(heap, (-left[a[i]] - right[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-left[a[i + 1]] - right[b[0]], i + 1, 0))


@dataclass
class Vectors:
    """Rows as arrays."""

    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch) -> Vectors:
        return cls(np.asarray(table.column("id")), np.asarray(table.column("label")), _matrix(table.column("vector")))


@dataclass
class Index:
    """Codebooks of both halves, the largest distance of a row from each centre, and the sample they come from."""

    centres: list[np.ndarray]
    reach: list[np.ndarray]
    sample: Vectors

    def halves(self, matrix: np.ndarray) -> list[np.ndarray]:
        return np.split(matrix, [matrix.shape[1] // 2], axis=1)

    def visited(self, vector: np.ndarray, least: float) -> list[int]:
        """Cells that may hold a row that scores ``least`` or more with this vector."""
        sides = [part @ centres.T + np.linalg.norm(part) * reach
                 for (part,), centres, reach in zip(self.halves(vector[None]), self.centres, self.reach)]
        found = []
        for i, j, bound in cells_by_bound(*sides):
            # Scores are whole numbers, so a half is room enough for rounding.
            if bound < least - 0.5:
                break
            found.append(i * len(self.centres[1]) + j)
        return found


def best_in_windows(anchors: Vectors, low: np.ndarray, high: np.ndarray, rows: Vectors, same_label: bool, most: int):
    """Anchor's place, window, row id and score of the ``most`` best rows in each window of each anchor.

    Windows hold the scores from ``low`` to ``high`` (an array each, anchors by windows).  An anchor
    never meets its own row.  Ties go to the smaller id.
    """
    found = []
    for start in range(0, len(anchors.ids), 256):
        part = slice(start, start + 256)
        scores = anchors.matrix[part] @ rows.matrix.T
        meets = (anchors.labels[part, None] == rows.labels) == same_label
        scores[~meets | (anchors.ids[part, None] == rows.ids)] = np.nan
        for window in range(low.shape[1]):
            inside = np.where((scores >= low[part, window, None]) & (scores <= high[part, window, None]), scores, -np.inf)
            least = np.partition(inside, -most, axis=1)[:, -most, None] if inside.shape[1] > most else -np.inf
            row, at = np.nonzero((inside >= least) & (inside > -np.inf))
            order = np.lexsort((rows.ids[at], -inside[row, at], row))
            row, at = row[order], at[order]
            use = np.arange(len(row)) - np.searchsorted(row, row) < most
            row, at = row[use], at[use]
            found.append((row + start, np.full(len(row), window), rows.ids[at], inside[row, at]))
    return [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3 + [np.zeros(0)]


def _fit(rows: DataFrame) -> tuple[Index, DataFrame] | None:
    """The index, and the rows with their ``cell``; None without rows."""
    count = rows.count()
    if not count:
        return None
    share = FIT_VALUES / len(rows.first()["vector"]) / count
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000_000)) < int(1e9 * min(1.0, share)) + 1).toArrow()
    sample = Vectors.of(drawn if len(drawn) else rows.limit(1).toArrow())
    size = int(np.clip(np.sqrt(count / CELL_ROWS), 1, min(MAX_CENTRES, len(sample.ids))))
    index = Index([], [], sample)
    index.centres = [codebook(half, size) for half in index.halves(sample.matrix)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, away = np.zeros(len(batch), np.int64), []
            for half, centres in zip(index.halves(_matrix(batch.column("vector"))), index.centres) if len(batch) else ():
                own = _nearest(half, centres)
                cell = cell * len(centres) + own
                away.append(np.linalg.norm(half - centres[own], axis=1))
            away = away or [np.zeros(0)] * 2
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), *map(pa.array, away)],
                                             names=[*batch.schema.names, "cell", "away0", "away1"])

    form = f"id long, label {rows.schema['label'].dataType.simpleString()}, vector array<double>, cell long, away0 double, away1 double"
    placed = materialize(rows.mapInArrow(place, form))
    for side, centre in enumerate((F.expr(f"cell div {size}"), F.col("cell") % size)):
        reach = np.zeros(size)
        for r in placed.groupBy(centre.alias("centre")).agg(F.max(f"away{side}").alias("away")).collect():
            reach[r["centre"]] = r["away"]
        index.reach.append(reach)
    return index, placed.select("id", "label", "vector", "cell")


def _search(index, placed: DataFrame, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """``anchor_id``, ``window`` (from 0), ``rank`` (from 1), ``id`` and ``score`` of the best rows in each window.

    ``anchors`` holds ``id``, ``label``, ``vector`` and the windows' ends, ``low`` and ``high``.
    """
    form = anchors.select("id", "label", "vector", "low", "high").schema
    visited = T.StructType([*form, T.StructField("cells", T.ArrayType(T.LongType()))])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            asked, low, high = Vectors.of(batch), _matrix(batch.column("low")), _matrix(batch.column("high"))
            # The last of enough sampled rows is a bound: what scores below it cannot be among the best.
            row, window, _, score = best_in_windows(asked, low, high, index.value.sample, same_label, most)
            full = np.zeros(low.shape, np.int64)
            np.add.at(full, (row, window), 1)
            least = np.full(low.shape, np.inf)
            np.minimum.at(least, (row, window), score)
            low = np.where(full == most, least, low)
            ends = np.where(low <= high, low, np.inf).min(axis=1)
            cells = [index.value.visited(v, end) if end < np.inf else [] for v, end in zip(asked.matrix, ends)]
            edges = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * low.shape[1])
            columns = [batch.column(name) for name in ("id", "label", "vector")]
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(edges, pa.array(low.ravel())), batch.column("high"),
                                              pa.array(cells, pa.list_(pa.int64()))], names=[*form.names, "cells"])

    asked = materialize(anchors.select(*form.names).mapInArrow(visit, visited))
    asked = asked.withColumn("cell", F.explode("cells")).drop("cells")
    blocks = lambda table, size, name: table.groupBy("cell").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    # At most MAX_CENTRES squared rows.
    dealt = F.broadcast(blocks(placed, PART_ROWS, "parts").join(blocks(asked, SLICE_ANCHORS, "slices"), "cell"))
    own, every = lambda n: F.pmod(F.xxhash64("id"), n).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    # Each row of a cell meets each of its anchors in one group, and neither side of a group grows with the tables.
    rows = placed.join(dealt, "cell").withColumn("part", own(F.col("parts"))).withColumn("slice", every("slices"))
    asked = asked.join(dealt, "cell").withColumn("slice", own(F.col("slices"))).withColumn("part", every("parts"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3 + [np.zeros(0)]
        if len(left) and len(right):
            found = best_in_windows(Vectors.of(right), _matrix(right.column("low")), _matrix(right.column("high")), Vectors.of(left), same_label, most)
            found[0] = np.asarray(right.column("id"))[found[0]]
        return pa.table({name: pa.array(x) for name, x in zip(("anchor_id", "window", "id", "score"), found)})

    group = ["cell", "part", "slice"]
    found = (rows.select("id", "label", "vector", *group).groupBy(*group).cogroup(asked.select(*form.names, *group).groupBy(*group))
             .applyInArrow(compare, "anchor_id long, window long, id long, score double"))
    rank = F.expr("row_number() OVER (PARTITION BY anchor_id, window ORDER BY score DESC, id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= most).withColumn("score", F.col("score").cast("long"))


def mine(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
         window: tuple[int, int] = WINDOW) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Both tables hold ``id``, ``label`` and ``vector`` as ``whole_vectors`` gives them; ``anchors`` are some
    of the rows.  An anchor's positives are its best rows of the same label.  Each has the best rows of
    other labels whose scores lie in the ``window``, in percent of its own.  Positives without such a row,
    among them all with a negative score, are left out.
    """
    spark = rows.sparkSession
    ship_package(spark)
    fitted = _fit(rows)
    if fitted is None:
        return spark.createDataFrame([], _NEGATIVE_COLUMNS)
    index, placed = spark.sparkContext.broadcast(fitted[0]), fitted[1]
    all_scores = anchors.withColumn("low", F.array(F.lit(float("-inf")))).withColumn("high", F.array(F.lit(float("inf"))))
    chosen = materialize(_search(index, placed, all_scores, True, positives))
    # The windows of the positives in order; a missing one is empty.
    ends = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("found"))
    end = lambda share, rounded, missing: F.array(*[F.coalesce(rounded(F.get("found", F.lit(i))["score"] * share / 100).cast("double"),
                                                               F.lit(float(missing))) for i in range(positives)])
    windows = (anchors.join(ends, "id").withColumn("low", end(window[0], F.ceil, "inf")).withColumn("high", end(window[1], F.floor, "-inf")))
    hard = _search(index, placed, windows, False, negatives)
    chosen = chosen.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(chosen, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
