"""Jobs of the text profile, which reproduces the original text-based lists and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuspick.operators import candidates as cand
from locuspick.operators import summaries as summ
from locuspick.operators import text_profile as tp
from locuspick.plans.selection import annotate
from locuspick.plans.network import network_pairs
from locuspick.session import materialize
from locuspick.sources.tables import Inputs


def _text_lists(inp: Inputs) -> DataFrame:
    mapping = tp.text_mapping(inp.gene_list, inp.protein_aliases)
    return tp.text_interactor_lists(tp.text_edges(inp.protein_links, mapping))


def _text_counts(inp: Inputs) -> DataFrame:
    # The counts read the lists three times; they are written once.
    return tp.text_counts(inp.locus_genes, materialize(_text_lists(inp)))


def build_interactor_lists_as_written(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbour lists as the original text output holds them (items of its final split)."""
    return _text_lists(Inputs(spark, base_dir))


def direct_seed_counts_as_written(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct counts as pattern matches of seed symbols in the neighbour text."""
    return _text_counts(Inputs(spark, base_dir)).select("Gene", "direct_PPI_count")


def secondary_seed_counts_as_written(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secondary counts with missing-matches-missing and per-row multiplication."""
    return _text_counts(Inputs(spark, base_dir)).select("Gene", "secondary_PPI_count")


def locus_gene_report_as_written(spark: SparkSession, base_dir: str) -> DataFrame:
    """The selection report with the text-profile network counts."""
    inp = Inputs(spark, base_dir)
    annotated = cand.annotate_candidates(cand.clean_candidates(inp.locus_genes), _text_counts(inp))
    return summ.selection_report(materialize(annotated))


def as_written_count_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate genes whose counts differ between the whole-symbol and the text profile."""
    inp = Inputs(spark, base_dir)
    exact = annotate(inp.locus_genes, network_pairs(inp, materialized=True)).select(
        "Gene", F.col("direct_PPI_count").alias("direct_exact"),
        F.col("secondary_PPI_count").alias("secondary_exact")).distinct()
    text = _text_counts(inp).select(
        "Gene", F.col("direct_PPI_count").alias("direct_as_written"),
        F.col("secondary_PPI_count").alias("secondary_as_written"))
    both = exact.join(text, "Gene")
    return both.where((F.col("direct_exact") != F.col("direct_as_written"))
                      | (F.col("secondary_exact") != F.col("secondary_as_written"))) \
        .select("Gene", "direct_exact", "direct_as_written", "secondary_exact", "secondary_as_written")


def annotated_candidates_as_written(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean candidate rows with the text-profile network counts attached."""
    inp = Inputs(spark, base_dir)
    return cand.annotate_candidates(cand.clean_candidates(inp.locus_genes), _text_counts(inp))
