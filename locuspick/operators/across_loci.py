"""Links of each candidate to the candidates of other loci, against what its number of links explains.

Known disease genes play no part, so this also serves traits that have few of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuspick.functions.columns import trim_ws
from locuspick.operators.candidates import pairs_within_loci
from locuspick.operators.network import gene_degree
from locuspick.session import materialize

# Genes whose loci are counted by kind of locus; each doubles the number of kinds at most.
COMMON_GENES = 12


def _chance(genes: int, size: str) -> str:
    """SQL for the chance that ``degree`` of ``genes`` genes, drawn at random, include one of ``size`` given ones."""
    # The given genes escape one after the other; the product is 0 once too few places are left.
    return (f"1 - aggregate(if({size} > 0, sequence(1L, {size}), array()), 1D, "
            f"(p, i) -> p * greatest({genes}D - degree - i + 1, 0D) / ({genes}D - i + 1))")


def loci_reached(members: DataFrame, pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """``(Gene, linked)``: number of loci that hold a neighbour of the gene, for each gene with one.

    A few genes may lie in many loci and have many neighbours, which all reach the same loci.  So loci are
    counted by which of these common genes they hold, and only loci reached in another way are listed.
    """
    met = members.groupBy("Gene").agg(F.count("*").alias("places")).join(degrees, "Gene")
    most = met.orderBy(F.desc(F.col("places") * F.col("degree")), "Gene").limit(COMMON_GENES)
    common = materialize(most.agg(F.collect_list("Gene").alias("genes")).select(F.posexplode("genes").alias("place", "neighbour"))
                         .select("neighbour", F.expr("shiftleft(1, place)").alias("bit")))
    holding = materialize(members.withColumnRenamed("Gene", "neighbour").join(F.broadcast(common), "neighbour")
                          .groupBy("loci").agg(F.bit_or("bit").alias("held")))
    beside = materialize(pairs.join(F.broadcast(common), "neighbour").groupBy("Gene").agg(F.bit_or("bit").alias("near")))
    shared = F.coalesce(F.col("near").bitwiseAND(F.col("held")), F.lit(0))
    kinds = holding.groupBy("held").agg(F.count("*").alias("n"))
    through_common = (beside.select("near").distinct().join(F.broadcast(kinds), shared != 0)
                      .groupBy("near").agg(F.sum("n").alias("through_common")))
    listed = (pairs.join(F.broadcast(common), "neighbour", "left_anti").join(members.select("Gene"), "Gene", "left_semi")
              .join(members.withColumnRenamed("Gene", "neighbour"), "neighbour").select("Gene", "loci").distinct()
              .join(beside, "Gene", "left").join(holding, "loci", "left").where(shared == 0)
              .groupBy("Gene").agg(F.count("*").alias("listed")))
    return beside.join(through_common, "near").join(listed, "Gene", "full").select(
        "Gene", (F.coalesce("through_common", F.lit(0)) + F.coalesce("listed", F.lit(0))).alias("linked"))


def links_across_loci(locus_genes: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(loci, Gene, degree, linked_loci, expected_loci)`` for each distinct candidate of a non-NULL locus.

    The loci that a gene reaches are counted once for the gene; its own locus is taken off afterwards.
    Loci of equal size share one chance, and so do genes of equal degree.
    """
    members = materialize(locus_genes.where(F.col("loci").isNotNull()).select("loci", trim_ws("Gene").alias("Gene")).distinct())
    degrees = materialize(gene_degree(pairs))
    genes = degrees.count()
    # Candidates outside the network can never be drawn.
    sizes = members.join(degrees, "Gene", "left_semi").groupBy("loci").agg(F.count("*").alias("size"))
    by_size = sizes.groupBy("size").agg(F.count("*").alias("n")).agg(F.collect_list(F.struct("size", "n")).alias("sizes"))
    linked = loci_reached(members, pairs, degrees)
    own = pairs_within_loci(pairs, members).select("loci", "Gene").distinct().withColumn("own", F.lit(1))

    rows = (members.join(degrees, "Gene", "left").join(sizes, "loci", "left").join(linked, "Gene", "left")
            .join(own, ["loci", "Gene"], "left").fillna(0, ["degree", "size", "linked", "own"]))
    every = (degrees.join(members, "Gene", "left_semi").select("degree").distinct().withColumn("one", F.lit(1))
             .join(F.broadcast(by_size.withColumn("one", F.lit(1))), "one")
             .select("degree", F.expr(f"aggregate(sizes, 0D, (sum, s) -> sum + s.n * ({_chance(genes, 's.size')}))").alias("every")))
    return rows.join(every, "degree", "left").select(
        "loci", "Gene", "degree", (F.col("linked") - F.col("own")).alias("linked_loci"),
        F.when(F.col("degree") == 0, 0.0).otherwise(
            F.greatest(F.lit(0.0), F.col("every") - F.expr(_chance(genes, "size")))).alias("expected_loci"))
