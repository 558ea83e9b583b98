"""Data-quality audits and descriptive summaries of the inputs and the network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuspick.functions.columns import is_human, trim_ws
from locuspick.operators.candidates import pairs_within_loci
from locuspick.sources.schemas import LINK_SCORE_COLUMNS, LOCUS_GENE_COLUMNS

# Registers of a partner-count sketch, as a power of two.
PARTNER_REGISTERS = 14


def alias_ambiguity(aliases: DataFrame) -> DataFrame:
    """Human alias forms (trimmed, upper-cased) naming two or more proteins, and the one chosen."""
    forms = (aliases.where(is_human("string_id"))
             .select(F.upper(trim_ws("alias")).alias("alias"), "string_id").distinct())
    return (forms.groupBy("alias")
            .agg(F.count("*").alias("proteins"), F.min("string_id").alias("chosen"))
            .where(F.col("proteins") >= 2))


def one_way_links(links: DataFrame) -> DataFrame:
    """Distinct directed pairs (not self-pairs) whose reverse never occurs."""
    low, high = F.least("protein1", "protein2"), F.greatest("protein1", "protein2")
    upward = F.col("protein1") < F.col("protein2")
    pairs = (links.where(F.col("protein1") != F.col("protein2"))
             .groupBy(low.alias("low"), high.alias("high"))
             .agg(F.bool_or(upward).alias("up"), F.bool_or(~upward).alias("down")))
    return pairs.where(F.col("up") != F.col("down")).select(
        F.when(F.col("up"), F.col("low")).otherwise(F.col("high")).alias("protein1"),
        F.when(F.col("up"), F.col("high")).otherwise(F.col("low")).alias("protein2"))


def repeated_links(links: DataFrame) -> DataFrame:
    """Directed pairs on several rows, with the number of distinct full rows among them."""
    full = links.groupBy(*links.columns).agg(F.count("*").alias("_copies"))
    return (full.groupBy("protein1", "protein2")
            .agg(F.sum("_copies").cast("long").alias("n_rows"), F.count("*").alias("variants"))
            .where(F.col("n_rows") >= 2))


def repeated_candidate_rows(locus_genes: DataFrame) -> DataFrame:
    """Stored candidate rows delivered more than once (NULL equals NULL, NaN equals NaN)."""
    return (locus_genes.groupBy(*LOCUS_GENE_COLUMNS).agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


def genes_in_several_loci(locus_genes: DataFrame) -> DataFrame:
    """Trimmed symbols found in two or more distinct non-NULL loci."""
    placed = (locus_genes.where(F.col("loci").isNotNull())
              .select(trim_ws("Gene").alias("Gene"), "loci").distinct())
    return (placed.groupBy("Gene").agg(F.count("*").alias("loci_count"))
            .where(F.col("loci_count") >= 2))


def protein_partners(links: DataFrame) -> DataFrame:
    """``(string_id, other)``: distinct partners of each protein over human-to-human rows, either position."""
    human = links.where(is_human("protein1") & is_human("protein2")).select("protein1", "protein2")
    return _both_ends(human).where(F.col("string_id") != F.col("other")).distinct()


def _both_ends(links: DataFrame) -> DataFrame:
    """``(string_id, other)``: every link row from either end, in one pass over the table."""
    ends = F.explode(F.array(F.struct(F.col("protein1").alias("string_id"), F.col("protein2").alias("other")),
                             F.struct(F.col("protein2").alias("string_id"), F.col("protein1").alias("other"))))
    return links.select(ends.alias("end")).select("end.*")


def hub_proteins(links: DataFrame, info: DataFrame, top: int = 20) -> DataFrame:
    """Proteins with the ``top`` largest partner counts, plus all tied with the last of them.

    The cut-off is found with a distributed top-k (each partition keeps its
    own best ``top``), then applied as a filter; no global sort of all proteins.
    """
    counts = protein_partners(links).groupBy("string_id").agg(F.count("*").alias("partners"))
    cutoff = counts.orderBy(F.desc("partners")).limit(top).agg(F.min("partners").alias("_cutoff"))
    hubs = (counts.withColumn("_one", F.lit(1))
            .join(F.broadcast(cutoff.withColumn("_one", F.lit(1))), "_one")
            .where(F.col("partners") >= F.col("_cutoff")).select("string_id", "partners"))
    return hubs.join(info.select("string_id", "preferred_name"), "string_id", "left")


def approx_partner_counts(links: DataFrame) -> DataFrame:
    """Estimated partner count of every human protein, from one mergeable sketch per protein.

    Each task folds its rows into sketches, so pairs are never shuffled or
    de-duplicated.  Small counts come out exact or nearly so; 2^14 registers
    keep large ones well within 5%.  A protein seen only with itself has 0.
    """
    human = links.where(is_human("protein1") & is_human("protein2")).select("protein1", "protein2")
    other = F.when(F.col("other") != F.col("string_id"), F.col("other"))
    return (_both_ends(human).groupBy("string_id").agg(F.hll_sketch_agg(other, PARTNER_REGISTERS).alias("sketch"))
            .select("string_id", F.hll_sketch_estimate("sketch").cast("double").alias("partners_approx")))


def channel_evidence_summary(links: DataFrame) -> DataFrame:
    """Per score column of human links: non-zero rows, NULL rows and mean of non-zero values.

    One pass computes all 42 aggregates; ``stack`` then turns them into rows.
    """
    human = links.where(is_human("protein1") & is_human("protein2"))
    aggs = []
    for c in LINK_SCORE_COLUMNS:
        aggs += [F.count_if(F.col(c).isNotNull() & (F.col(c) != 0)).cast("long").alias(f"{c}__nz"),
                 F.count_if(F.col(c).isNull()).cast("long").alias(f"{c}__null"),
                 F.avg(F.when(F.col(c) != 0, F.col(c))).alias(f"{c}__mean")]
    wide = human.agg(*aggs)
    parts = ", ".join(f"'{c}', `{c}__nz`, `{c}__null`, `{c}__mean`" for c in LINK_SCORE_COLUMNS)
    return wide.selectExpr(
        f"stack({len(LINK_SCORE_COLUMNS)}, {parts}) AS (channel, nonzero_rows, null_rows, mean_nonzero)")


def locus_network_density(locus_genes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per non-NULL locus with two or more distinct genes: genes, and linked unordered gene pairs.

    Only network edges are walked; pairs of genes within a locus are never
    enumerated, nor all links of a gene for each of its loci.
    """
    members = (locus_genes.where(F.col("loci").isNotNull())
               .select("loci", trim_ws("Gene").alias("Gene")).distinct())
    sizes = members.groupBy("loci").agg(F.count("*").alias("genes")).where(F.col("genes") >= 2)
    linked = (pairs_within_loci(pairs.where(F.col("Gene") < F.col("neighbour")), members)
              .groupBy("loci").agg(F.count("*").alias("linked_pairs")))
    return (sizes.join(linked, "loci", "left")
            .select("loci", "genes", F.coalesce("linked_pairs", F.lit(0)).cast("long").alias("linked_pairs")))


def locus_candidate_subnetwork(locus_genes: DataFrame, edges: DataFrame) -> DataFrame:
    """Interacting candidate pairs of each non-NULL locus, with each channel's strongest score.

    Labelled edges are folded to unordered gene pairs first (both directions and
    repeated rows meet in one partial aggregate), then both ends are joined to
    the locus members; pairs of genes within a locus are never enumerated.
    """
    members = (locus_genes.where(F.col("loci").isNotNull())
               .select("loci", trim_ws("Gene").alias("Gene")).distinct())
    pairs = (edges.where(F.col("Gene1") != F.col("Gene2"))
             .select(F.least("Gene1", "Gene2").alias("Gene"), F.greatest("Gene1", "Gene2").alias("neighbour"),
                     "coexpression", "experiments", "database")
             .groupBy("Gene", "neighbour")
             .agg(F.max("coexpression").alias("coexpression"), F.max("experiments").alias("experiments"),
                  F.max("database").alias("database")))
    return pairs_within_loci(pairs, members).withColumnsRenamed({"Gene": "gene_a", "neighbour": "gene_b"})
