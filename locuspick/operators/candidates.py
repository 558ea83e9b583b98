"""Candidate rows and the per-locus statistics that drive the selection.

Statistics are per-locus aggregates (partially aggregated before the shuffle)
joined back to the rows, never windows: a locus holding a large share of all
rows then costs one aggregate row, not one task holding all of its rows.

Loci may be NULL; NULL is one locus of its own.  Grouping and joins use the
two-column key ``(_locus_missing, _locus_value)`` so the join back is a plain
equi-join on columns the aggregate is already partitioned by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuspick.functions.columns import nan_to_null, trim_ws
from locuspick.sources.schemas import LOCUS_GENE_COLUMNS

LOCUS_KEY = ["_locus_missing", "_locus_value"]

# Scores are compared exactly after scaling to integers at nine decimals.
SCORE_SCALE = 10 ** 9

# Quartiles, how far to either side of them the bracketing ranks lie, and the accuracy of the sketch
# that finds these (its error is a tenth of the margin).
QUARTILES = (0.25, 0.75)
QUARTILE_MARGIN, SKETCH_ACCURACY = 0.001, 10_000
QUARTILE_PARTS = 16


def with_locus_key(df: DataFrame) -> DataFrame:
    return df.withColumns({"_locus_missing": F.col("loci").isNull(),
                           "_locus_value": F.coalesce(F.col("loci"), F.lit(0).cast("long"))})


def loci_from_key() -> F.Column:
    return F.when(~F.col("_locus_missing"), F.col("_locus_value")).alias("loci")


def pairs_within_loci(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Each row of ``pairs`` once for every locus that holds both ``Gene`` and ``neighbour``.

    ``members`` holds the genes of each locus once, beside the columns that name the locus.  A pair is
    looked up from its gene of fewer loci, so a gene found in many loci does not multiply its links by them.
    """
    key = [c for c in members.columns if c != "Gene"]
    places = members.groupBy("Gene").agg(F.count("*").alias("_places"))
    placed = pairs.join(places, "Gene").join(places.withColumnsRenamed({"Gene": "neighbour", "_places": "_others"}), "neighbour")
    fewer = F.col("_places") <= F.col("_others")
    ends = placed.select(*pairs.columns, F.when(fewer, F.col("Gene")).otherwise(F.col("neighbour")).alias("_rarer"),
                         F.when(fewer, F.col("neighbour")).otherwise(F.col("Gene")).alias("_other"))
    return (ends.join(members.withColumnRenamed("Gene", "_rarer"), "_rarer")
            .join(members.withColumnRenamed("Gene", "_other"), [*key, "_other"], "left_semi")
            .select(*key, *pairs.columns))


def clean_candidates(locus_genes: DataFrame) -> DataFrame:
    """Trimmed symbols, NaN scores as NULL, rows equal in all 16 columns kept once."""
    return (locus_genes.select(*LOCUS_GENE_COLUMNS)
            .withColumns({"Gene": trim_ws("Gene"), "RF_Score": nan_to_null("RF_Score")})
            .distinct())


def annotate_candidates(candidates: DataFrame, counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Attach both network counts (0 for genes outside the network), matching on ``by`` too."""
    return (candidates.join(counts, [*by, "Gene"], "left")
            .select(*by, *LOCUS_GENE_COLUMNS,
                    F.coalesce("direct_PPI_count", F.lit(0).cast("long")).alias("direct_PPI_count"),
                    F.coalesce("secondary_PPI_count", F.lit(0).cast("long")).alias("secondary_PPI_count")))


def scaled_score(c: str = "RF_Score") -> F.Column:
    """Score times 10^9, rounded, as an exact integer; NULL when missing or out of range."""
    return F.round(F.col(c) * F.lit(float(SCORE_SCALE))).try_cast("decimal(38,0)")


def locus_statistics(candidates: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per locus key: row and score counts, mean, spread and gap to top.

    Mean, variance and SD skip missing scores; the mean gap to the top is
    NULL when any score of the locus is missing or the locus has one row.
    ``by`` names extra key columns that split the input into independent runs.
    """
    x = F.col("RF_Score")
    v = scaled_score()
    aggs = [
        F.count("*").alias("n_rows"),
        F.count(x).alias("n_scores"),
        F.avg(x).alias("AvgScore_Per_Locus"),
        F.var_samp(x).alias("Variance_Per_Locus"),
        F.stddev_samp(x).alias("SD_Per_Locus"),
        F.max(x).alias("_max_score"),
        F.sum(x).alias("_sum_score"),
        F.count(v).alias("_n"),
        F.try_sum(v).alias("_S"),
        # NULL as soon as one square overflows, so a partial sum is never used.
        F.when(F.count_if(v.isNotNull() & F.try_multiply(v, v).isNull()) == 0,
               F.try_sum(F.try_multiply(v, v))).alias("_T"),
        F.max(v).alias("_vmax"),
    ]
    stats = with_locus_key(candidates).groupBy(*by, *LOCUS_KEY).agg(*aggs)
    # Mean and spread from the exact integer sums: one rounding per step, the
    # same in every engine and independent of summation order.  The double
    # aggregates above remain the fallback when the integers overflow.
    n = F.col("_n").cast("decimal(38,0)")
    spread = F.try_subtract(F.try_multiply(n, F.col("_T")), F.try_multiply(F.col("_S"), F.col("_S")))
    exact_mean = F.col("_S").cast("double") / F.col("_n") / F.lit(float(SCORE_SCALE))
    exact_var = (spread.cast("double") / (F.col("_n") * (F.col("_n") - 1)).cast("double")
                 / F.lit(float(SCORE_SCALE) ** 2))
    exact_ok = F.col("_S").isNotNull() & (F.col("_n") == F.col("n_scores"))
    stats = stats.withColumns({
        "AvgScore_Per_Locus": F.when(exact_ok, exact_mean).otherwise(F.col("AvgScore_Per_Locus")),
        "Variance_Per_Locus": F.when(exact_ok & (F.col("_n") > 1) & spread.isNotNull(), exact_var)
        .otherwise(F.col("Variance_Per_Locus")),
    })
    stats = stats.withColumn("SD_Per_Locus", F.when(F.col("Variance_Per_Locus").isNotNull(),
                                                    F.sqrt("Variance_Per_Locus")))
    no_missing = F.col("n_scores") == F.col("n_rows")
    gap_sum = F.try_subtract(F.try_multiply(F.col("n_rows").cast("decimal(38,0)"), F.col("_vmax")),
                             F.col("_S")).cast("double") / F.lit(float(SCORE_SCALE))
    double_gap_sum = F.col("n_rows") * F.col("_max_score") - F.col("_sum_score")
    return stats.withColumns({
        "Upper_SD_Threshold": F.col("AvgScore_Per_Locus") + F.col("SD_Per_Locus"),
        "Avg_TopGene_Diff_Per_Locus": F.when(
            no_missing & (F.col("n_rows") > 1),
            F.coalesce(gap_sum, double_gap_sum) / (F.col("n_rows") - 1)),
    })


def quartile_brackets(scores: DataFrame) -> DataFrame:
    """Two scores around each quartile, for every part of the loci that have too many scores to be taken whole.

    ``scores`` holds the locus key and a score ``x``.  Small loci get no row, so the result stays far
    smaller than the table, however many loci there are.
    """
    ends = [q + side * QUARTILE_MARGIN for q in QUARTILES for side in (-1, 1)]
    # A bracket holds both scores around a quartile only if it spans some ranks.
    return (scores.groupBy(*LOCUS_KEY).agg(F.count("*").alias("total"), F.percentile_approx("x", ends, SKETCH_ACCURACY).alias("ends"))
            .where(F.col("total") * QUARTILE_MARGIN >= 2)
            .select(*LOCUS_KEY, "ends", F.explode(F.sequence(F.lit(0), F.lit(QUARTILE_PARTS - 1))).alias("part")))


def locus_iqr(candidates: DataFrame) -> DataFrame:
    """``IQR_Per_Locus`` per locus key with a score: exact quartiles, interpolated between two scores.

    In a large locus a mergeable sketch brackets each quartile between two scores a little apart.  Scores
    below a bracket are only counted, as distinct values with their counts, in ``QUARTILE_PARTS`` parts of
    the locus; those inside are few and meet in order.  So no task holds a large locus.
    """
    rows = with_locus_key(candidates).where(F.col("RF_Score").isNotNull()).select(*LOCUS_KEY, F.col("RF_Score").alias("x"))
    part = F.pmod(F.xxhash64("x"), F.lit(QUARTILE_PARTS)).cast("int")
    values = rows.groupBy(*LOCUS_KEY, "x").agg(F.count("*").alias("n")).withColumn("part", part)
    small = F.col("ends").isNull()
    below = lambda i: ~small & (F.col("x") < F.col("ends")[2 * i])
    inside = lambda i: small | F.col("x").between(F.col("ends")[2 * i], F.col("ends")[2 * i + 1])
    met = values.join(quartile_brackets(rows), [*LOCUS_KEY, "part"], "left").groupBy(*LOCUS_KEY, "part").agg(
        F.sum("n").alias("total"),
        *[F.coalesce(F.sum(F.when(below(i), F.col("n"))), F.lit(0)).alias(f"below{i}") for i in (0, 1)],
        *[F.collect_list(F.when(inside(i), F.struct("x", "n"))).alias(f"inside{i}") for i in (0, 1)])
    whole = met.groupBy(*LOCUS_KEY).agg(
        F.sum("total").alias("total"), *[F.sum(f"below{i}").alias(f"below{i}") for i in (0, 1)],
        *[F.array_sort(F.flatten(F.collect_list(f"inside{i}"))).alias(f"inside{i}") for i in (0, 1)])

    def quartile(i: int) -> F.Column:
        place = (F.col("total") - 1) * F.lit(QUARTILES[i])
        # The score at a rank is the first whose running count exceeds it.
        at = lambda rank: F.expr(f"""aggregate(inside{i}, struct(below{i} AS seen, CAST(NULL AS double) AS x),
            (s, v) -> struct(s.seen + v.n AS seen, if(s.x IS NULL AND s.seen + v.n > {rank}, v.x, s.x) AS x), s -> s.x)""")
        whole_place = f"(total - 1) * {QUARTILES[i]}D"
        lower, upper = at(f"floor({whole_place})"), at(f"ceil({whole_place})")
        return lower + (place - F.floor(place)) * (upper - lower)

    return whole.select(*LOCUS_KEY, (quartile(1) - quartile(0)).alias("IQR_Per_Locus"))


def score_gaps(candidates: DataFrame) -> DataFrame:
    """``diff`` = locus top score minus the row's score; NULL for loci with a missing score."""
    top = (with_locus_key(candidates).groupBy(*LOCUS_KEY)
           .agg(F.max("RF_Score").alias("_top"),
                (F.count("RF_Score") == F.count("*")).alias("_complete")))
    return (with_locus_key(candidates).join(top, LOCUS_KEY)
            .select("loci", "Gene", "RF_Score",
                    F.when(F.col("_complete"), F.col("_top") - F.col("RF_Score")).alias("diff")))
