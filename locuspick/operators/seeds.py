"""Known disease genes (seeds) and each candidate's links to them.

``direct``    = |N(g) ∩ K|, the seeds among g's neighbours.
``secondary`` = |N(g) ∩ N(K)|, g's neighbours that touch any seed.

Both are counted on the long ``(Gene, neighbour)`` pairs with semi joins and
partially aggregated counts, so a hub gene never becomes one large group and no
pair of neighbours is ever enumerated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuspick.functions.columns import trim_ws


def seed_rows(locus_genes: DataFrame) -> DataFrame:
    """Trimmed symbol of every row labelled exactly 1 (repeats kept; use in semi joins)."""
    return locus_genes.where(F.col("Training_Score") == 1).select(trim_ws("Gene").alias("Gene"))


def seed_genes(locus_genes: DataFrame) -> DataFrame:
    """Distinct trimmed symbols of rows labelled exactly 1."""
    return seed_rows(locus_genes).distinct()


def candidate_genes(locus_genes: DataFrame) -> DataFrame:
    return locus_genes.select(trim_ws("Gene").alias("Gene")).distinct()


def seed_neighbourhood(pairs: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(Gene, seeds_linked)`` for every gene of N(K)."""
    return (pairs.join(seeds, "Gene", "left_semi")
            .groupBy(F.col("neighbour").alias("Gene"))
            .agg(F.count("*").alias("seeds_linked")))


def gene_counts(pairs: DataFrame, seeds: DataFrame, genes: DataFrame | None = None) -> DataFrame:
    """``(Gene, direct_PPI_count, secondary_PPI_count)`` for every gene with a neighbour.

    With ``genes``, only their counts are complete: links of other genes are left out of the secondary counts.

    A gene is in N(K) exactly when it has a seed among its neighbours, that is
    when its direct count is positive, so N(K) is read off the direct counts.
    Seed membership is a semi join, so repeated seed rows never multiply a count.
    """
    seed_keys = seeds.select(F.col("Gene").alias("neighbour"))
    direct = (pairs.join(seed_keys, "neighbour", "left_semi")
              .groupBy("Gene").agg(F.count("*").alias("direct_PPI_count")))
    near_seed = direct.select(F.col("Gene").alias("neighbour"))
    own = pairs if genes is None else pairs.join(genes, "Gene", "left_semi")
    secondary = (own.join(near_seed, "neighbour", "left_semi")
                 .groupBy("Gene").agg(F.count("*").alias("secondary_PPI_count")))
    return (direct.join(secondary, "Gene", "full")
            .select("Gene",
                    F.coalesce("direct_PPI_count", F.lit(0)).cast("long").alias("direct_PPI_count"),
                    F.coalesce("secondary_PPI_count", F.lit(0)).cast("long").alias("secondary_PPI_count")))


def gene_counts_by_level(pairs: DataFrame, seeds: DataFrame, levels: tuple[int, ...]) -> DataFrame:
    """``(min_evidence, Gene, direct_PPI_count, secondary_PPI_count)`` in the network of each level.

    ``pairs`` holds each pair once, with the highest ``level`` it reaches.  A seed neighbour counts at all
    levels up to that.  A neighbour's own link to a seed must reach the level too, so the
    weaker of the two links decides.
    """
    up_to = lambda level: F.array(*[F.count_if(level >= v) for v in levels])
    seed_keys = seeds.select(F.col("Gene").alias("neighbour"))
    direct = (pairs.join(seed_keys, "neighbour", "left_semi")
              .groupBy("Gene").agg(up_to(F.col("level")).alias("direct"), F.max("level").alias("seed_level")))
    near_seed = direct.select(F.col("Gene").alias("neighbour"), "seed_level")
    secondary = (pairs.join(near_seed, "neighbour")
                 .groupBy("Gene").agg(up_to(F.least("level", "seed_level")).alias("secondary")))
    count = lambda name, i: F.coalesce(F.get(name, F.lit(i)), F.lit(0)).cast("long").alias(f"{name}_PPI_count")
    each = F.array(*[F.struct(F.lit(v).alias("min_evidence"), count("direct", i), count("secondary", i))
                     for i, v in enumerate(levels)])
    return direct.join(secondary, "Gene", "full").select("Gene", F.explode(each).alias("at")).select(
        "at.min_evidence", "Gene", "at.direct_PPI_count", "at.secondary_PPI_count")


def counts_without_own_label(pairs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Counts as in :func:`gene_counts`, but blind to whether the gene itself is a seed.

    A seed puts all its neighbours next to a seed, itself.  As a feature its
    secondary count would give away its label, so a seed's neighbour counts
    only if it touches another seed as well.
    """
    linked = seed_neighbourhood(pairs, seeds)
    near = linked.select(F.col("Gene").alias("neighbour"), "seeds_linked")
    marked = seeds.select("Gene").distinct().withColumn("is_seed", F.lit(1))
    secondary = (pairs.join(near, "neighbour").groupBy("Gene")
                 .agg(F.count("*").alias("any"), F.count_if(F.col("seeds_linked") > 1).alias("others"))
                 .join(marked, "Gene", "left")
                 .select("Gene", F.when(F.col("is_seed") == 1, F.col("others")).otherwise(F.col("any")).alias("n")))
    return (linked.join(secondary, "Gene", "full")
            .select("Gene", F.coalesce("seeds_linked", F.lit(0)).cast("long").alias("direct_PPI_count"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("secondary_PPI_count")))


def network_counts(pairs: DataFrame, seeds: DataFrame, genes: DataFrame) -> DataFrame:
    """``(Gene, direct_PPI_count, secondary_PPI_count)`` for every gene of ``genes``; 0 without links."""
    return (genes.join(gene_counts(pairs, seeds), "Gene", "left")
            .select("Gene",
                    F.coalesce("direct_PPI_count", F.lit(0).cast("long")).alias("direct_PPI_count"),
                    F.coalesce("secondary_PPI_count", F.lit(0).cast("long")).alias("secondary_PPI_count")))


def seed_subgraph_edges(pairs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Unordered seed pairs that are neighbours, ``gene_a < gene_b`` in byte order."""
    other = seeds.select(F.col("Gene").alias("neighbour"))
    return (pairs.where(F.col("Gene") < F.col("neighbour"))
            .join(seeds, "Gene", "left_semi")
            .join(other, "neighbour", "left_semi")
            .select(F.col("Gene").alias("gene_a"), F.col("neighbour").alias("gene_b")))


def seed_pattern(locus_genes: DataFrame) -> DataFrame:
    """One row: every seed row's trimmed symbol, sorted by byte order, joined by ``|`` (not escaped)."""
    seeds = locus_genes.where(F.col("Training_Score") == 1).select(trim_ws("Gene").alias("Gene"))
    return seeds.agg(F.coalesce(F.array_join(F.array_sort(F.collect_list("Gene")), "|"),
                                F.lit("")).alias("pattern"))
