"""Loci whose genome regions overlap, joined into one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locuspick.operators.graph import component_labels

# ``chrom:start-end``, nothing before or after it.
REGION = r"^([^:]+):([0-9]+)-([0-9]+)\z"

# Start positions in one ordered block; a block is one window partition.
POSITION_BLOCK = 1 << 20


def locus_regions(locus_genes: DataFrame) -> DataFrame:
    """``(loci, chrom, start, end)``: distinct regions named by rows of each non-NULL locus.

    A ``LocusName`` of another form, or one that ends before it starts, names none.
    """
    part = lambda i: F.regexp_extract("LocusName", REGION, i)
    return (locus_genes.where(F.col("loci").isNotNull() & F.col("LocusName").rlike(REGION))
            .select("loci", part(1).alias("chrom"), part(2).try_cast("decimal(38,0)").alias("start"),
                    part(3).try_cast("decimal(38,0)").alias("end"))
            .where(F.col("start") <= F.col("end")).distinct())


def overlapping_loci(regions: DataFrame, block: int = POSITION_BLOCK) -> DataFrame:
    """``(a, b)``: enough pairs of loci with a shared position to reach every locus of each chain.

    In order of their starts, a region meets any earlier one exactly when it meets the one that reaches
    furthest, so one pair for each region does.  Regions with one start are folded first, and the
    furthest reach is carried from block to block, so no task orders a whole chromosome.
    """
    furthest = F.max(F.struct("end", "loci"))
    starts = regions.groupBy("chrom", "start").agg(furthest.alias("top"))
    same = regions.join(starts, ["chrom", "start"]).select(F.col("loci").alias("a"), F.col("top.loci").alias("b"))
    placed = starts.withColumn("block", F.floor(F.col("start") / F.lit(block)))
    until_here = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("chrom", "block").agg(F.max("top").alias("reach"))
    before = blocks.select("chrom", "block", F.max("reach").over(
        until_here(Window.partitionBy("chrom").orderBy("block"))).alias("before"))
    inside = F.max("top").over(until_here(Window.partitionBy("chrom", "block").orderBy("start")))
    reached = placed.withColumn("inside", inside).join(before, ["chrom", "block"]).select(
        "start", "top", F.greatest("inside", "before").alias("earlier"))
    return same.unionByName(reached.where(F.col("earlier.end") >= F.col("start")).select(
        F.col("top.loci").alias("a"), F.col("earlier.loci").alias("b")))


def merged_loci(locus_genes: DataFrame) -> DataFrame:
    """``(loci, merged_locus, loci_merged)`` for each locus that overlaps another; ``merged_locus`` is the smallest of them."""
    labels = component_labels(overlapping_loci(locus_regions(locus_genes)))
    sizes = labels.groupBy("component").agg(F.count("*").alias("loci_merged"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("loci"), F.col("component").alias("merged_locus"), "loci_merged")
