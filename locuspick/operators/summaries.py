"""Report, score histogram and per-locus summaries of candidates and selections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuspick.operators.candidates import LOCUS_KEY, loci_from_key, locus_iqr, with_locus_key
from locuspick.operators.selection import flag_candidates

# Output columns of the selection report, in order, with their display names.
REPORT_COLUMNS = [
    ("loci", "Loci"), ("Gene", "Gene"), ("RF_Score", "RF Score"),
    ("Training_Score", "Training_Score"), ("LocusGenes", "LocusGene(s)"),
    ("AvgScore_Per_Locus", "AvgScore_Per_Locus"), ("SD_Per_Locus", "SD_Per_Locus"),
    ("Upper_SD_Threshold", "Upper_SD_Threshold"), ("direct_PPI_count", "direct_PPI_count"),
    ("secondary_PPI_count", "secondary_PPI_count"),
    ("Avg_TopGene_Diff_Per_Locus", "Avg_TopGene_Diff_Per_Locus"),
    ("Variance_Per_Locus", "Variance_Per_Locus"), ("IQR_Per_Locus", "IQR_Per_Locus"),
    ("LocusName", "LocusName"), ("rsID_LEAD_SNP", "rsID_LEAD_SNP"), ("Source", "Source"),
    ("Type", "Type"), ("CP_LEADSNP", "CP_LEADSNP"), ("CPs", "CPs"), ("minTRAIT", "minTRAIT"),
    ("min_pvalue", "min_pvalue"), ("GPrior_Score", "GPrior_Score"),
    ("ToppGene_Score", "ToppGene_Score"), ("Mantis_probability", "Mantis_probability"),
    ("GTEx_signif_sexbias", "GTEx_signif_sexbias"),
]

# Report columns that take an aggregate of their own over each locus.
PER_LOCUS = ("LocusGenes", "IQR_Per_Locus")

# Default binning of the score histogram: 30 bins closed on the right.
HISTOGRAM_BINS = 30
HISTOGRAM_EQUAL_WIDTH = 0.1
HISTOGRAM_EDGE_FUZZ = 1e-8


def locus_members(candidates: DataFrame) -> DataFrame:
    """``LocusGenes`` per locus key: every candidate row's symbol, sorted by byte order, joined by ``", "``."""
    return (with_locus_key(candidates).groupBy(*LOCUS_KEY)
            .agg(F.array_join(F.array_sort(F.collect_list("Gene")), ", ").alias("LocusGenes")))


def report_rows(annotated: DataFrame) -> DataFrame:
    """The selected rows of the report, repeated ones removed, without members and IQR of their loci."""
    columns = [src for src, _ in REPORT_COLUMNS if src not in PER_LOCUS]
    return flag_candidates(annotated).where("selected").select(*LOCUS_KEY, *columns).distinct()


def selection_report(annotated: DataFrame) -> DataFrame:
    """The 25-column report of selected rows, repeated rows removed, ordered by locus then gene.

    Member list and IQR are one value per locus, so they are aggregated per locus and
    joined to the selected rows only, never repeated over all candidate rows.
    """
    report = (report_rows(annotated).join(locus_members(annotated), LOCUS_KEY).join(locus_iqr(annotated), LOCUS_KEY, "left")
              .select(*[F.col(src).alias(dst) for src, dst in REPORT_COLUMNS]))
    return report.orderBy(F.asc_nulls_last("Loci"), F.asc("Gene"))


def score_histogram(scores: DataFrame, column: str) -> DataFrame:
    """Thirty right-closed bins spanning the scores, empty bins included.

    ``width = (max − min) / 29`` (0.1 when all scores are equal) and
    ``origin = width/2 + floor((min − width/2) / width)·width``; a score falls in
    bin ``max(ceil((x − origin)/width − 1e-8) − 1, 0)``.  Scores are counted per
    distinct value first, so only one small row per value meets the one-row
    range aggregate.
    """
    x = F.col(column)
    values = scores.where(x.isNotNull()).groupBy(x.alias("x")).agg(F.count("*").alias("n"))
    span = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = F.when(F.col("hi") > F.col("lo"), (F.col("hi") - F.col("lo")) / (HISTOGRAM_BINS - 1)) \
        .otherwise(F.lit(HISTOGRAM_EQUAL_WIDTH))
    span = span.where(F.col("lo").isNotNull()).withColumn("width", width).withColumn(
        "origin", F.col("width") / 2
        + F.floor((F.col("lo") - F.col("width") / 2) / F.col("width")) * F.col("width"))
    # The range is a single aggregate row; the broadcast join on a constant key
    # attaches it to every distinct score without a shuffle.
    binned = (values.withColumn("_one", F.lit(1))
              .join(F.broadcast(span.withColumn("_one", F.lit(1))), "_one")
              .select(F.greatest(F.ceil((F.col("x") - F.col("origin")) / F.col("width")
                                        - F.lit(HISTOGRAM_EDGE_FUZZ)) - 1, F.lit(0))
                      .cast("int").alias("bin"), "n"))
    counts = binned.groupBy("bin").agg(F.sum("n").alias("count"))
    bins = span.select(F.explode(F.sequence(F.lit(0), F.lit(HISTOGRAM_BINS - 1))).alias("bin"),
                       "origin", "width")
    return (bins.join(counts, "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"),
                    (F.col("origin") + F.col("bin") * F.col("width")).alias("lower"),
                    (F.col("origin") + F.col("bin") * F.col("width") + F.col("width")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def locus_size_distribution(candidates: DataFrame) -> DataFrame:
    sizes = with_locus_key(candidates).groupBy(*LOCUS_KEY).agg(F.count("*").alias("n_rows"))
    return sizes.groupBy("n_rows").agg(F.count("*").alias("loci"))


def distinct_loci_count(locus_genes: DataFrame) -> DataFrame:
    """Distinct loci values, a NULL locus counting as one more value."""
    return (with_locus_key(locus_genes).select(*LOCUS_KEY).distinct()
            .agg(F.count("*").alias("loci")))
