"""Validated loads of the raw link and candidate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locuspick.plans.sqlparts import trim
from locuspick.session import new_run_dir
from locuspick.sources import validate as vd
from locuspick.sources.tables import Inputs


def validate_links_to(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Read the link table with its declared schema and write the valid rows and the quarantine."""
    vd.write_checked(vd.check_links(Inputs(spark, base_dir).protein_links), out_dir)


def load_links_validated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid human link rows, all 16 columns, after quarantining the rest with a reason."""
    out = new_run_dir(spark, "links_validated")
    validate_links_to(spark, base_dir, out)
    return vd.read_valid(spark, out, vd.LINK_COLUMNS)


LOAD_LINKS_VALIDATED_SQL = "SELECT * FROM protein_links WHERE " + " AND ".join(
    ["starts_with(protein1, '9606.')", "starts_with(protein2, '9606.')",
     "NOT regexp_matches(protein1, '\\s')", "NOT regexp_matches(protein2, '\\s')"]
    + [f"coalesce({c} BETWEEN 0 AND 1000, false)" for c in vd.LINK_COLUMNS[2:]])


def validate_locus_genes_to(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    vd.write_checked(vd.check_locus_genes(Inputs(spark, base_dir).locus_genes), out_dir)


def load_locus_genes_validated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable candidate rows (locus and symbol present), cleaned, after quarantining the rest."""
    out = new_run_dir(spark, "locus_genes_validated")
    validate_locus_genes_to(spark, base_dir, out)
    return vd.read_valid(spark, out, vd.CANDIDATE_COLUMNS)


LOAD_LOCUS_GENES_VALIDATED_SQL = f"""
SELECT * REPLACE ({trim('Gene')} AS Gene,
                  CASE WHEN isnan(RF_Score) THEN NULL ELSE RF_Score END AS RF_Score)
FROM locus_genes
WHERE loci IS NOT NULL
  AND coalesce({trim('Gene')}, '') <> ''"""
