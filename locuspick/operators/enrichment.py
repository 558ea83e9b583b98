"""Whether a gene has more links to known disease genes than its number of links explains.

A gene with ``degree`` neighbours is compared with the same number of genes
drawn at random, without replacement, from the whole network.  The chance of
drawing at least as many seeds is its p-value; q-values account for the number
of genes tested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locuspick.session import materialize

# P-values are ranked in blocks of nearly equal logarithm; smaller ones share the last block.
BLOCKS_PER_E_FOLD = 20
SMALLEST_P = 1e-300


def _terms(first: Column, last: Column, ratio) -> Column:
    """Sum of the products of ``ratio`` over growing parts of ``first``..``last``; 0 for an empty range."""
    places = F.when(first <= last, F.sequence(F.lit(0).cast("long"), last - first)).otherwise(
        F.array().cast("array<bigint>"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"))

    def extend(so_far: Column, place: Column) -> Column:
        term = so_far["term"] * ratio(place.cast("double"))
        return F.struct(term.alias("term"), (so_far["total"] + term).alias("total"))

    return F.aggregate(places, start, extend, lambda end: end["total"])


def tail_probability(drawn: Column, hits: Column, seeds: int, genes: int) -> Column:
    """Chance that ``drawn`` of ``genes`` genes, ``seeds`` of them seeds, include at least ``hits`` seeds.

    All outcomes are weighed relative to ``hits`` itself, each from its
    neighbour, so no factorials are needed.  A sum beyond the range of doubles
    means a result of 1 on the upper side and of 0 on the lower.
    """
    lowest = F.greatest(F.lit(0).cast("long"), drawn + seeds - genes)
    highest = F.least(drawn, F.lit(seeds).cast("long"))
    d, x = drawn.cast("double"), hits.cast("double")

    def up(place: Column) -> Column:
        i = x + place
        return (seeds - i) * (d - i) / ((i + 1) * (genes - seeds - d + i + 1))

    def down(place: Column) -> Column:
        i = x - place
        return i * (genes - seeds - d + i) / ((seeds - i + 1) * (d - i + 1))

    upper = 1 + _terms(hits, highest - 1, up)
    lower = _terms(lowest + 1, hits, down)
    return F.when((hits <= lowest) | (upper == float("inf")), 1.0).otherwise(upper / (upper + lower))


def q_values(tests: DataFrame) -> DataFrame:
    """``(p_value, q_value)`` for each distinct ``p_value`` of ``tests``.

    The q-value is the smallest ``t * rows / (rows with p_value <= t)`` over all
    p-values t not below the row's own.  Ranks are counted within blocks and
    added up over the blocks, whose number does not grow with the data.
    """
    block = F.floor(F.log(F.greatest("p_value", F.lit(SMALLEST_P))) * BLOCKS_PER_E_FOLD)
    values = tests.groupBy("p_value").agg(F.count("*").alias("n")).withColumn("block", block)
    sizes = values.groupBy("block").agg(F.sum("n").alias("size")).select(
        "block", (F.sum("size").over(Window.orderBy("block")) - F.col("size")).alias("before"),
        F.sum("size").over(Window.partitionBy()).alias("rows"))
    rank = F.col("before") + F.sum("n").over(Window.partitionBy("block").orderBy("p_value"))
    bounds = values.join(sizes, "block").select(
        "block", "p_value", (F.col("p_value") * (F.col("rows") / rank)).alias("bound"))
    later_blocks = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    later = bounds.groupBy("block").agg(F.min("bound").alias("least")).select(
        "block", F.min("least").over(later_blocks).alias("later"))
    own = F.min("bound").over(Window.partitionBy("block").orderBy(F.desc("p_value")))
    return bounds.join(later, "block").select("p_value", F.least(own, "later").alias("q_value"))


def against_chance(rows: DataFrame, drawn: str, hits: str, seeds: int, genes: int) -> DataFrame:
    """``rows`` with ``expected``, ``p_value`` and ``q_value`` of ``hits`` seeds among ``drawn`` genes.

    Rows with equal counts share one calculation.
    """
    cases = rows.select(drawn, hits).distinct().select(
        "*", (F.col(drawn) * F.lit(float(seeds)) / F.lit(float(max(genes, 1)))).alias("expected"),
        tail_probability(F.col(drawn), F.col(hits), seeds, genes).alias("p_value"))
    tested = materialize(rows.join(cases, [drawn, hits]))
    return tested.join(q_values(tested), "p_value").select(*rows.columns, "expected", "p_value", "q_value")


def annotation_words(proteins: DataFrame) -> DataFrame:
    """``(word, proteins, selected_proteins, expected, p_value, q_value)`` for each word of the annotations.

    ``proteins`` holds each protein once, with ``annotation`` and ``selected``.  Words are runs of letters
    of any script, lower-cased, and count once for each protein; proteins without one play no part.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("annotation", F.lit(r"(\p{L}+)"), F.lit(1)), F.lower))
    described = materialize(proteins.select("selected", words.alias("words")).where(F.size("words") > 0))
    total, selected = described.agg(F.count("*"), F.count_if("selected")).first()
    counts = described.select("selected", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("proteins"), F.count_if("selected").alias("selected_proteins"))
    return against_chance(counts, "proteins", "selected_proteins", selected, total)
