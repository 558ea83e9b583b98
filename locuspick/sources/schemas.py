"""Declared schemas of the input tables; tables are never read with inference."""

from __future__ import annotations

from pyspark.sql import types as T

# Evidence channel columns of the link table, in file order.
LINK_SCORE_COLUMNS = (
    "neighborhood", "neighborhood_transferred", "fusion", "cooccurence", "homology",
    "coexpression", "coexpression_transferred", "experiments", "experiments_transferred",
    "database", "database_transferred", "textmining", "textmining_transferred",
    "combined_score",
)

PROTEIN_LINKS = T.StructType(
    [T.StructField("protein1", T.StringType()), T.StructField("protein2", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in LINK_SCORE_COLUMNS]
)

PROTEIN_ALIASES = T.StructType([
    T.StructField("string_id", T.StringType()),
    T.StructField("alias", T.StringType()),
    T.StructField("source", T.StringType()),
])

PROTEIN_INFO = T.StructType([
    T.StructField("string_id", T.StringType()),
    T.StructField("preferred_name", T.StringType()),
    T.StructField("protein_size", T.IntegerType()),
    T.StructField("annotation", T.StringType()),
])

GENE_LIST = T.StructType([T.StructField("Gene", T.StringType())])

# The scored candidate table: one row per candidate gene in a locus.
LOCUS_GENES = T.StructType([
    T.StructField("loci", T.LongType()),
    T.StructField("Gene", T.StringType()),
    T.StructField("Training_Score", T.DoubleType()),
    T.StructField("RF_Score", T.DoubleType()),
    T.StructField("LocusName", T.StringType()),
    T.StructField("rsID_LEAD_SNP", T.StringType()),
    T.StructField("CP_LEADSNP", T.StringType()),
    T.StructField("CPs", T.StringType()),
    T.StructField("Source", T.StringType()),
    T.StructField("Type", T.StringType()),
    T.StructField("minTRAIT", T.StringType()),
    T.StructField("GTEx_signif_sexbias", T.StringType()),
    T.StructField("min_pvalue", T.DoubleType()),
    T.StructField("GPrior_Score", T.DoubleType()),
    T.StructField("ToppGene_Score", T.DoubleType()),
    T.StructField("Mantis_probability", T.DoubleType()),
])

LOCUS_GENE_COLUMNS = tuple(f.name for f in LOCUS_GENES.fields)

SCORE_REVISIONS = T.StructType([
    T.StructField("revision_id", T.LongType()),
    T.StructField("loci", T.LongType()),
    T.StructField("Gene", T.StringType()),
    T.StructField("RF_Score", T.DoubleType()),
    T.StructField("Training_Score", T.DoubleType()),
    T.StructField("model_run", T.StringType()),
    T.StructField("revised_at", T.TimestampType()),
])

# Tables of identifiers and names, whose cells hold no line breaks.  Their text files are split between tasks.
ONE_LINE_ROWS = frozenset({"protein_links", "protein_aliases"})

TABLE_SCHEMAS = {
    "protein_links": PROTEIN_LINKS,
    "protein_aliases": PROTEIN_ALIASES,
    "protein_info": PROTEIN_INFO,
    "gene_list": GENE_LIST,
    "locus_genes": LOCUS_GENES,
    "score_revisions": SCORE_REVISIONS,
}
