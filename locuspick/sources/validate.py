"""Validated loads: every input row ends in exactly one of a valid table or a quarantine.

One scan computes a rejection reason per row; one write splits the rows by a
``status`` partition (``valid`` / ``quarantine``), so the two outputs never
overlap and together hold every input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locuspick.functions.columns import is_human, nan_to_null, trim_ws
from locuspick.sources.schemas import LINK_SCORE_COLUMNS, LOCUS_GENE_COLUMNS, LOCUS_GENES, PROTEIN_LINKS

# Inclusive range of a valid link score.
SCORE_MIN, SCORE_MAX = 0, 1000

STATUS_VALID = "valid"
STATUS_QUARANTINE = "quarantine"


def first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The text of the first failing check, NULL when all pass."""
    reason = F.lit(None).cast("string")
    for failed, text in reversed(checks):
        reason = F.when(F.coalesce(failed, F.lit(True)), F.lit(text)).otherwise(reason)
    return reason


def check_links(links: DataFrame) -> DataFrame:
    """Link rows with ``reason`` (NULL for valid human rows with in-range scores)."""
    checks = [
        (F.col("protein1").isNull() | F.col("protein2").isNull(), "missing identifier"),
        (~(is_human("protein1") & is_human("protein2")), "not a human pair"),
        (F.col("protein1").rlike(r"\s") | F.col("protein2").rlike(r"\s"), "white space in identifier"),
    ]
    for c in LINK_SCORE_COLUMNS:
        checks.append((F.col(c).isNull(), f"{c} missing"))
        checks.append((~F.col(c).between(SCORE_MIN, SCORE_MAX), f"{c} out of range"))
    return links.withColumn("reason", first_reason(checks))


def check_locus_genes(locus_genes: DataFrame) -> DataFrame:
    """Candidate rows cleaned (trimmed symbol, NaN score as NULL) with ``reason`` for unusable ones."""
    cleaned = locus_genes.withColumns({"Gene": trim_ws("Gene"), "RF_Score": nan_to_null("RF_Score")})
    checks = [
        (F.col("loci").isNull(), "missing locus"),
        (F.col("Gene").isNull() | (F.col("Gene") == ""), "missing gene"),
    ]
    return cleaned.withColumn("reason", first_reason(checks))


def write_checked(checked: DataFrame, out_dir: str) -> None:
    """Write rows split by status to a new folder."""
    status = F.when(F.col("reason").isNull(), F.lit(STATUS_VALID)).otherwise(F.lit(STATUS_QUARANTINE))
    checked.withColumn("status", status).write.partitionBy("status").parquet(out_dir)


def _read_checked(spark: SparkSession, out_dir: str, columns, status: str) -> DataFrame:
    """Rows of one status.  The schema is given, so a folder without any rows can be read too."""
    declared = {f.name: f for f in [*PROTEIN_LINKS, *LOCUS_GENES]}
    more = [T.StructField(name, T.StringType()) for name in ("reason", "status")]
    return spark.read.schema(T.StructType([*[declared[c] for c in columns], *more])).parquet(out_dir).where(F.col("status") == status)


def read_valid(spark: SparkSession, out_dir: str, columns) -> DataFrame:
    return _read_checked(spark, out_dir, columns, STATUS_VALID).select(*columns)


def read_quarantine(spark: SparkSession, out_dir: str, columns) -> DataFrame:
    return _read_checked(spark, out_dir, columns, STATUS_QUARANTINE).select(*columns, "reason")


LINK_COLUMNS = tuple(f.name for f in PROTEIN_LINKS.fields)
CANDIDATE_COLUMNS = LOCUS_GENE_COLUMNS
