"""The three-tier gene selection per locus.

Mean and SD are computed once per locus over its non-missing scores.  The first
rule that applies decides the locus's tier and its eligible rows:

1. the locus has one row (kept even without a score), or some scores are
   strictly above mean + SD: those rows;
2. exactly one score is strictly above the mean: that row;
3. otherwise rows scoring at or above the mean.

Among eligible rows the highest direct count wins, then the highest secondary
count; every remaining tie is kept.  The score never breaks a tie.

Comparisons with the mean and the threshold are exact: with scores scaled to
integers ``v`` and, over a locus's ``n`` scores, ``S = Σv`` and ``T = Σv²``,
let ``d = n·v − S``.  Then ``score > mean ⇔ d > 0`` and
``score > mean + SD ⇔ d > 0 ∧ n·a > d²`` with ``a = d² − (n·T − S²)``.  All of
these fit 38 digits for loci of up to about 10^10 rows, except ``n·a``, which
exceeds ``d²`` whenever it overflows.  Doubles are compared only where the sums
themselves do not fit, which takes scores far outside any model's range.

The whole rule is two per-locus aggregates joined back to the rows; every
output (tiers, ties, funnel, stage outcome) derives from one flagged frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuspick.operators.candidates import (
    LOCUS_KEY, locus_statistics, scaled_score, with_locus_key,
)

SELECTION_COLUMNS = ["loci", "Gene", "RF_Score", "Training_Score",
                     "direct_PPI_count", "secondary_PPI_count", "tier"]


def _exact_flags() -> dict[str, F.Column]:
    n = F.col("_n").cast("decimal(38,0)")
    v = scaled_score()
    d = F.try_subtract(F.try_multiply(n, v), F.col("_S"))
    d2 = F.try_multiply(d, d)
    spread = F.try_subtract(F.try_multiply(n, F.col("_T")), F.try_multiply(F.col("_S"), F.col("_S")))
    a = F.try_subtract(d2, spread)
    outlies = (a > 0) & F.coalesce(F.try_multiply(n, a) > d2, F.lit(True))
    x = F.col("RF_Score")
    gt_mean = F.coalesce(d > 0, x > F.col("AvgScore_Per_Locus"))
    ge_mean = F.coalesce(d >= 0, x >= F.col("AvgScore_Per_Locus"))
    gt_upper = F.coalesce((d > 0) & (F.col("_n") > 1) & outlies, x > F.col("Upper_SD_Threshold"))
    return {
        "above_mean": F.coalesce(gt_mean, F.lit(False)),
        "at_or_above_mean": F.coalesce(ge_mean, F.lit(False)),
        "above_upper": F.coalesce(gt_upper, F.lit(False)),
    }


def flag_candidates(annotated: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Every candidate row with its locus statistics, tier, eligibility and selection flag.

    Added columns: the statistics of :func:`locus_statistics`, ``n_rows``,
    ``above_mean``, ``at_or_above_mean``, ``above_upper``, ``tier`` (of the
    locus, NULL when it selects nothing), ``eligible``, ``top_direct``
    (eligible with the highest direct count) and ``selected``.  ``by`` names
    extra key columns that split the input into independent selections.
    """
    key = [*by, *LOCUS_KEY]
    stats = locus_statistics(annotated, by=by)
    rows = with_locus_key(annotated).join(stats, key).withColumns(_exact_flags())
    pair = F.struct(F.col("direct_PPI_count").alias("d"), F.col("secondary_PPI_count").alias("s"))
    per_locus = rows.groupBy(*key).agg(
        F.count_if("above_upper").alias("_n_above_upper"),
        F.count_if("above_mean").alias("_n_above_mean"),
        F.max(F.when(F.col("above_upper"), pair)).alias("_best_upper"),
        F.max(F.when(F.col("at_or_above_mean"), pair)).alias("_best_mean"),
    )
    tier = (F.when(F.col("n_rows") == 1, 1)
            .when(F.col("_n_above_upper") > 0, 1)
            .when(F.col("_n_above_mean") == 1, 2)
            .when(F.col("n_scores") > 0, 3))
    flagged = rows.join(per_locus, key).withColumn("tier", tier.cast("int"))
    eligible = (F.when(F.col("tier") == 1, (F.col("n_rows") == 1) | F.col("above_upper"))
                .when(F.col("tier") == 2, F.col("above_mean"))
                .when(F.col("tier") == 3, F.col("at_or_above_mean"))
                .otherwise(False))
    best = F.when(F.col("tier") == 1, F.col("_best_upper")).otherwise(F.col("_best_mean"))
    flagged = flagged.withColumn("eligible", eligible)
    selected = F.col("eligible") & (
        (F.col("tier") == 2) | (F.col("n_rows") == 1)
        | ((F.col("direct_PPI_count") == best["d"]) & (F.col("secondary_PPI_count") == best["s"])))
    top_direct = F.col("eligible") & (F.col("direct_PPI_count") == best["d"])
    return flagged.withColumns({"selected": selected, "top_direct": F.coalesce(top_direct, F.col("eligible"))})


def selected_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where("selected")


def select_genes(annotated: DataFrame) -> DataFrame:
    """One row per selected candidate row: the selection columns and ``tier``."""
    return selected_rows(flag_candidates(annotated)).select(*SELECTION_COLUMNS)


def tier_rows(selection: DataFrame, tier: int) -> DataFrame:
    return selection.where(F.col("tier") == tier).drop("tier")


def tied_loci(selection: DataFrame) -> DataFrame:
    """Selected rows of loci that keep more than one row after every tie-break."""
    keyed = with_locus_key(selection)
    multi = keyed.groupBy(*LOCUS_KEY).count().where(F.col("count") > 1).drop("count")
    return keyed.join(multi, LOCUS_KEY, "left_semi").select(*SELECTION_COLUMNS)


def direct_stage_outcome(flagged: DataFrame) -> DataFrame:
    """Tier 3 rows left after the direct-count tie-break; ``settled`` when alone in their locus."""
    stage = flagged.where((F.col("tier") == 3) & F.col("top_direct"))
    sizes = stage.groupBy(*LOCUS_KEY).agg(F.count("*").alias("_left"))
    return (stage.join(sizes, LOCUS_KEY)
            .select("loci", "Gene", "direct_PPI_count", (F.col("_left") == 1).alias("settled")))


def selection_funnel(flagged: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Six counts of how loci were settled; counted before any removal of repeated rows."""
    per_locus = flagged.groupBy(*by, *LOCUS_KEY).agg(
        F.max("tier").alias("tier"),
        F.count_if("selected").alias("selected"),
        F.count_if(F.col("top_direct") & (F.col("tier") == 3)).alias("top_direct"),
    )
    return per_locus.groupBy(*by).agg(
        F.count_if(F.col("selected") > 1).cast("long").alias("tied_loci"),
        F.coalesce(F.sum(F.when(F.col("tier") == 1, F.col("selected"))), F.lit(0)).cast("long").alias("tier1_genes"),
        F.coalesce(F.sum(F.when(F.col("tier") == 2, F.col("selected"))), F.lit(0)).cast("long").alias("tier2_genes"),
        F.count_if((F.col("tier") == 3) & (F.col("selected") > 0)).cast("long").alias("tier3_loci"),
        F.count_if((F.col("tier") == 3) & (F.col("selected") > 0) & (F.col("top_direct") > 1)).cast("long")
        .alias("to_secondary_loci"),
        F.count_if((F.col("tier") == 3) & (F.col("selected") > 0) & (F.col("top_direct") <= 1)).cast("long")
        .alias("by_direct_loci"),
    )
