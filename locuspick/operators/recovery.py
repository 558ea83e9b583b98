"""Test the selection on known disease genes: hide a locus's own labels and select again.

For every locus, its known genes stop being seeds while that locus is judged.
All loci are judged in one pass: instead of building a network count for each,
the links that a locus's hidden genes account for are taken off the full counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuspick.operators import selection as sel
from locuspick.operators.candidates import LOCUS_KEY, loci_from_key, pairs_within_loci, with_locus_key
from locuspick.session import materialize


def sets_of_seeds(pairs: DataFrame, hidden: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(neighbour, seeds, rarest)``: all seeds next to a gene, where one locus may hold them all.

    ``hidden`` holds the known genes of each locus.  ``rarest`` is the seed found in fewest loci.  Genes next
    to more seeds than any locus of one of these has are left out first, so no set outgrows a locus.
    """
    sizes = hidden.groupBy(*LOCUS_KEY).agg(F.count("*").alias("size"))
    room = hidden.join(sizes, LOCUS_KEY).groupBy("Gene").agg(F.count("*").alias("places"), F.max("size").alias("room"))
    known = seeds.select("Gene").distinct().join(room, "Gene", "left").fillna(0, ["places", "room"])
    touching = materialize(pairs.join(known, "Gene"))
    few = touching.groupBy("neighbour").agg(F.count("*").alias("n"), F.min("room").alias("room")).where("n <= room")
    return touching.join(few.select("neighbour"), "neighbour", "left_semi").groupBy("neighbour").agg(
        F.array_sort(F.collect_list("Gene")).alias("seeds"), F.min(F.struct("places", "Gene"))["Gene"].alias("rarest"))


def hide_own_seeds(annotated: DataFrame, pairs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Candidate rows of loci with a known gene, with counts that ignore the locus's own known genes.

    ``annotated`` holds candidates with counts over all ``seeds``.  Added column: ``known``.
    """
    marked = seeds.select("Gene").distinct().withColumn("known", F.lit(True))
    rows = materialize(with_locus_key(annotated).join(marked, "Gene", "left").fillna(False, ["known"]))
    genes = materialize(rows.select(*LOCUS_KEY, "Gene", "known").distinct())
    hidden = genes.where("known").drop("known")
    judged = hidden.select(*LOCUS_KEY).distinct()
    members = genes.drop("known").join(judged, LOCUS_KEY, "left_semi")
    # Links of each candidate to the hidden genes of its locus.
    to_known = pairs.join(marked.select(F.col("Gene").alias("neighbour")), "neighbour", "left_semi")
    to_hidden = pairs_within_loci(to_known, members).groupBy(*LOCUS_KEY, "Gene").agg(F.count("*").alias("links"))
    # A neighbour is next to a seed only through the hidden genes if the locus holds all its seeds.
    # Neighbours with the same seeds are counted together, then looked up in the loci of the gene.
    alike = (pairs.join(members.select("Gene"), "Gene", "left_semi").join(sets_of_seeds(pairs, hidden, seeds), "neighbour")
             .groupBy("Gene", F.col("rarest").alias("neighbour"), "seeds").agg(F.count("*").alias("alike")))
    lost = (pairs_within_loci(alike, members).withColumn("seed", F.explode("seeds"))
            .join(hidden.withColumnRenamed("Gene", "seed"), [*LOCUS_KEY, "seed"], "left_semi")
            .groupBy(*LOCUS_KEY, "Gene", "seeds").agg(F.count("*").alias("held"), F.first("alike").alias("alike"))
            .where(F.col("held") == F.size("seeds")).groupBy(*LOCUS_KEY, "Gene").agg(F.sum("alike").alias("lost")))
    direct = F.col("direct_PPI_count") - F.coalesce("links", F.lit(0))
    secondary = F.col("secondary_PPI_count") - F.coalesce("lost", F.lit(0))
    return (rows.join(judged, LOCUS_KEY, "left_semi")
            .join(to_hidden, [*LOCUS_KEY, "Gene"], "left")
            .join(lost, [*LOCUS_KEY, "Gene"], "left")
            .withColumns({"direct_PPI_count": direct, "secondary_PPI_count": secondary})
            .drop("links", "lost", *LOCUS_KEY))


def recovery_by_locus(hidden: DataFrame) -> DataFrame:
    """Select from the rows of :func:`hide_own_seeds`; one row per locus with what was found again."""
    flagged = sel.flag_candidates(materialize(hidden))
    genes = flagged.groupBy(*LOCUS_KEY, "Gene").agg(
        F.bool_or("known").alias("known"), F.bool_or("selected").alias("selected"),
        F.max(F.when(F.col("selected"), F.col("tier"))).alias("tier"))
    count = lambda condition: F.count(F.when(condition, F.col("Gene")))
    return genes.groupBy(*LOCUS_KEY).agg(
        F.count("Gene").alias("candidate_genes"), count(F.col("known")).alias("known_genes"),
        count(F.col("selected")).alias("selected_genes"),
        count(F.col("selected") & F.col("known")).alias("known_selected"), F.max("tier").alias("tier"),
    ).select(loci_from_key(), "candidate_genes", "known_genes", "selected_genes", "known_selected", "tier")
