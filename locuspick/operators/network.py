"""Gene symbols -> protein identifiers -> an undirected gene interaction network.

The link table is the largest input.  Filters on species and evidence are plain
column predicates, so Catalyst pushes them into the Parquet scan; the joins to
the gene mapping are left to adaptive execution, which broadcasts the mapping
when its measured size is small and otherwise uses a sort-merge join that
splits the partitions of hub proteins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuspick.functions.columns import (
    EVIDENCE_CHANNELS, best_channel, has_evidence, is_human, meets_min_evidence, trim_ws,
)


def listed_genes(gene_list: DataFrame, column: str = "Gene") -> DataFrame:
    """Distinct cleaned symbols of a gene list: trimmed, case kept; NULL, empty and ``NA`` dropped."""
    g = trim_ws(column)
    return (gene_list.select(g.alias("Gene"))
            .where(F.col("Gene").isNotNull() & (F.col("Gene") != "") & (F.col("Gene") != "NA"))
            .distinct())


def human_aliases(aliases: DataFrame) -> DataFrame:
    """Alias rows of human proteins, unchanged."""
    return aliases.where(is_human("string_id"))


def alias_dictionary(aliases: DataFrame) -> DataFrame:
    """``(alias_key, STRING_id)``: one identifier per case-folded alias, the smallest in byte order."""
    return (human_aliases(aliases)
            .select(F.upper(trim_ws("alias")).alias("alias_key"), "string_id")
            .groupBy("alias_key")
            .agg(F.min("string_id").alias("STRING_id")))


def map_genes(genes: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(Gene, STRING_id)`` for each gene whose upper-cased symbol is a human alias.

    Case variants of one symbol stay separate genes with the same identifier.
    """
    dictionary = alias_dictionary(aliases)
    return (genes.join(dictionary, F.upper(genes["Gene"]) == dictionary["alias_key"])
            .select("Gene", "STRING_id"))


def unmapped_genes(genes: DataFrame, aliases: DataFrame) -> DataFrame:
    dictionary = alias_dictionary(aliases)
    return (genes.join(dictionary, F.upper(genes["Gene"]) == dictionary["alias_key"], "left_anti")
            .select("Gene"))


def evidence_links(links: DataFrame) -> DataFrame:
    """Rows of any species with coexpression, experiments or database evidence, narrowed to five columns."""
    return (links.where(has_evidence())
            .select("protein1", "protein2", "coexpression", "experiments", "database"))


def network_links(links: DataFrame, min_evidence: int | None = None,
                  channels: tuple[str, ...] = EVIDENCE_CHANNELS) -> DataFrame:
    """Human-to-human evidence links that build the network, optionally above a best-channel level.

    ``channels`` chooses the evidence columns that count (by default
    coexpression, experiments and curated databases); they are kept in the output.
    """
    channels = tuple(channels)
    return (links.where(is_human("protein1") & is_human("protein2")
                        & has_evidence(channels) & meets_min_evidence(min_evidence, channels))
            .select("protein1", "protein2", *channels))


def label_edges(links: DataFrame, mapping: DataFrame, min_evidence: int | None = None,
                channels: tuple[str, ...] = EVIDENCE_CHANNELS) -> DataFrame:
    """Kept links with both ends named by listed genes; one row per link row and gene pair."""
    m1 = mapping.select(F.col("STRING_id").alias("STRING_id1"), F.col("Gene").alias("Gene1"))
    m2 = mapping.select(F.col("STRING_id").alias("STRING_id2"), F.col("Gene").alias("Gene2"))
    kept = network_links(links, min_evidence, channels).withColumnsRenamed(
        {"protein1": "STRING_id1", "protein2": "STRING_id2"})
    return (kept.join(m1, "STRING_id1").join(m2, "STRING_id2")
            .select("STRING_id1", "Gene1", "STRING_id2", "Gene2", *channels))


def both_directions(ends: DataFrame) -> DataFrame:
    """``(Gene, neighbour)`` in both directions from ``(g1, g2)`` rows, from one pass over them."""
    flipped = F.explode(F.array(F.struct(F.col("g1").alias("Gene"), F.col("g2").alias("neighbour")),
                                F.struct(F.col("g2").alias("Gene"), F.col("g1").alias("neighbour"))))
    return ends.select(flipped.alias("_p")).select("_p.Gene", "_p.neighbour")


def interactor_pairs(links: DataFrame, mapping: DataFrame, min_evidence: int | None = None,
                     channels: tuple[str, ...] = EVIDENCE_CHANNELS) -> DataFrame:
    """The network in long form, ``(Gene, neighbour)``, symmetric and without repeats.

    Each kept link row joins the genes of its two proteins; both directions are
    emitted from one scan and repeats removed with a partially pre-aggregated
    ``distinct`` keyed by the pair, so a hub's rows spread over all tasks.
    """
    m1 = mapping.select(F.col("STRING_id").alias("protein1"), F.col("Gene").alias("g1"))
    m2 = mapping.select(F.col("STRING_id").alias("protein2"), F.col("Gene").alias("g2"))
    ends = (network_links(links, min_evidence, channels).select("protein1", "protein2")
            .join(m1, "protein1").join(m2, "protein2"))
    return both_directions(ends).distinct()


def interactor_lists(pairs: DataFrame) -> DataFrame:
    """``(Gene, interactors)``: each gene's neighbours sorted by byte order.

    The array of one gene is bounded by the number of distinct genes, never by
    the number of link rows, because ``pairs`` is already distinct.
    """
    return (pairs.groupBy("Gene")
            .agg(F.array_sort(F.collect_list("neighbour")).alias("interactors")))


def gene_degree(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("Gene").agg(F.count("*").alias("degree"))


def levelled_pairs(links: DataFrame, mapping: DataFrame, levels: tuple[int, ...]) -> DataFrame:
    """The network once for all evidence levels: ``(Gene, neighbour, level, rows)``, symmetric.

    ``level`` is the highest of ``levels`` that one of the pair's links reaches, so the pair belongs to
    the networks of all levels up to it; level 0 means no threshold.  ``rows`` counts, for each of
    the levels, the link rows that reach it with ``Gene`` as their first end.
    """
    levels = sorted(levels)
    m1 = mapping.select(F.col("STRING_id").alias("protein1"), F.col("Gene").alias("g1"))
    m2 = mapping.select(F.col("STRING_id").alias("protein2"), F.col("Gene").alias("g2"))
    # A missing channel leaves the best one unknown, which reaches no threshold.
    reached = F.coalesce(F.array_max(F.filter(F.array(*map(F.lit, levels)), lambda v: v <= best_channel())), F.lit(0))
    ends = (network_links(links).select("protein1", "protein2", reached.alias("reached"))
            .join(m1, "protein1").join(m2, "protein2"))
    way = lambda a, b, own: F.struct(F.col(a).alias("Gene"), F.col(b).alias("neighbour"), F.lit(own).alias("own"))
    both = ends.select("reached", F.explode(F.array(way("g1", "g2", True), way("g2", "g1", False))).alias("way"))
    rows = F.array(*[F.count_if(F.col("way.own") & (F.col("reached") >= v)) for v in levels])
    return both.groupBy("way.Gene", "way.neighbour").agg(F.max("reached").alias("level"), rows.alias("rows"))
