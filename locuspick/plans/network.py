"""Jobs that build the gene interaction network from the gene list, aliases and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuspick.functions.columns import best_channel
from locuspick.operators import network as net
from locuspick.plans.sqlparts import network_ctes
from locuspick.session import materialize, new_run_dir
from locuspick.sources import sinks
from locuspick.sources.tables import Inputs

MIN_CONFIDENCE = 150  # lowest confidence level of the link scores


def _mapping(inp: Inputs) -> DataFrame:
    return net.map_genes(net.listed_genes(inp.gene_list), inp.protein_aliases)


def network_pairs(inp: Inputs, min_evidence: int | None = None, materialized: bool = False) -> DataFrame:
    """The gene network of the inputs; ``materialized`` writes it once for jobs that read it repeatedly."""
    pairs = net.interactor_pairs(inp.protein_links, _mapping(inp), min_evidence)
    return materialize(pairs) if materialized else pairs


def human_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alias dictionary rows of the human species only."""
    return net.human_aliases(Inputs(spark, base_dir).protein_aliases)


HUMAN_ALIASES_SQL = ("SELECT string_id, alias, source FROM protein_aliases "
                     "WHERE starts_with(string_id, '9606.')")


def gene_identifier_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Protein identifier of each cleaned gene-list symbol; symbols without one drop."""
    return _mapping(Inputs(spark, base_dir))


GENE_IDENTIFIER_MAP_SQL = f"WITH {network_ctes()} SELECT Gene, STRING_id FROM mapping"


def unmapped_genes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed symbols that no human alias names."""
    inp = Inputs(spark, base_dir)
    return net.unmapped_genes(net.listed_genes(inp.gene_list), inp.protein_aliases)


UNMAPPED_GENES_SQL = (f"WITH {network_ctes()} SELECT Gene FROM genes "
                      "WHERE Gene NOT IN (SELECT Gene FROM mapping)")


def evidence_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links of any species with evidence in the three used channels, five columns."""
    return net.evidence_links(Inputs(spark, base_dir).protein_links)


EVIDENCE_LINKS_SQL = """
SELECT protein1, protein2, coexpression, experiments, database FROM protein_links
WHERE coalesce(coexpression <> 0, false) OR coalesce(experiments <> 0, false)
   OR coalesce(database <> 0, false)"""


def link_best_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best of coexpression, experiments and database per link row; NULL if any is NULL."""
    links = Inputs(spark, base_dir).protein_links
    return links.select("protein1", "protein2", best_channel().alias("best"))


LINK_BEST_CHANNEL_SQL = """
SELECT protein1, protein2,
       CASE WHEN coexpression IS NULL OR experiments IS NULL OR database IS NULL THEN NULL
            ELSE greatest(coexpression, experiments, database) END AS best
FROM protein_links"""


def labelled_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept links whose two ends are listed genes: the edge table behind the lists."""
    inp = Inputs(spark, base_dir)
    return net.label_edges(inp.protein_links, _mapping(inp))


LABELLED_EDGES_SQL = (f"WITH {network_ctes()} SELECT STRING_id1, Gene1, STRING_id2, Gene2, "
                      "coexpression, experiments, database FROM edges")


def labelled_edges_min150(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled edges whose best channel reaches the lowest confidence level."""
    inp = Inputs(spark, base_dir)
    return net.label_edges(inp.protein_links, _mapping(inp), MIN_CONFIDENCE)


LABELLED_EDGES_MIN150_SQL = (f"WITH {network_ctes(MIN_CONFIDENCE)} SELECT STRING_id1, Gene1, STRING_id2, "
                             "Gene2, coexpression, experiments, database FROM edges")


def interactor_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The network as ``(Gene, neighbour)`` rows, symmetric."""
    return network_pairs(Inputs(spark, base_dir))


INTERACTOR_PAIRS_SQL = f"WITH {network_ctes()} SELECT Gene, neighbour FROM pairs"


def gene_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct neighbours of each networked gene."""
    return net.gene_degree(network_pairs(Inputs(spark, base_dir)))


GENE_DEGREE_SQL = (f"WITH {network_ctes()} SELECT Gene, CAST(count(*) AS BIGINT) AS degree "
                   "FROM pairs GROUP BY Gene")


def interactor_lists_to(spark: SparkSession, base_dir: str, out_path: str,
                        min_evidence: int | None = None) -> DataFrame:
    """Build the neighbour lists once, write them as tab-separated text, and return them."""
    lists = materialize(net.interactor_lists(network_pairs(Inputs(spark, base_dir), min_evidence)))
    sinks.write_interactor_lists(lists, out_path)
    return lists


def build_interactor_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """One sorted neighbour list per gene with at least one neighbour, also written as text."""
    return interactor_lists_to(spark, base_dir, f"{new_run_dir(spark, 'interactor_lists')}/lists.tsv")


BUILD_INTERACTOR_LISTS_SQL = (f"WITH {network_ctes()} SELECT Gene, list(neighbour ORDER BY neighbour) "
                              "AS interactors FROM pairs GROUP BY Gene")


def build_interactor_lists_min150(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbour lists from links whose best channel reaches 150."""
    return net.interactor_lists(network_pairs(Inputs(spark, base_dir), MIN_CONFIDENCE))


BUILD_INTERACTOR_LISTS_MIN150_SQL = (f"WITH {network_ctes(MIN_CONFIDENCE)} SELECT Gene, "
                                     "list(neighbour ORDER BY neighbour) AS interactors "
                                     "FROM pairs GROUP BY Gene")


def link_table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns and column names of the raw link table, as read."""
    links = Inputs(spark, base_dir).protein_links
    names = F.array(*[F.lit(c) for c in links.columns])
    return links.agg(F.count("*").alias("n_rows")).select(
        "n_rows", F.lit(len(links.columns)).alias("n_columns"), names.alias("column_names"))


LINK_TABLE_SHAPE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(16 AS INTEGER) AS n_columns,
       ['protein1', 'protein2', 'neighborhood', 'neighborhood_transferred', 'fusion',
        'cooccurence', 'homology', 'coexpression', 'coexpression_transferred', 'experiments',
        'experiments_transferred', 'database', 'database_transferred', 'textmining',
        'textmining_transferred', 'combined_score'] AS column_names
FROM protein_links"""
