"""Jobs from scored candidates and the network to the per-locus selection and its summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuspick.operators import candidates as cand
from locuspick.operators import network as net_ops
from locuspick.operators import seeds as sd
from locuspick.operators import selection as sel
from locuspick.operators import summaries as summ
from locuspick.plans.network import BUILD_INTERACTOR_LISTS_SQL, network_pairs
from locuspick.plans.sqlparts import (
    CANDIDATE_COLUMNS, SELECTION_OUTPUT, candidate_ctes, cands_cte, locus_stats_cte, network_ctes,
    selection_sql, trim,
)
from locuspick.session import materialize, output_dir
from locuspick.sources import sinks
from locuspick.sources.delimited import TextInputs
from locuspick.sources.tables import Inputs


def annotate(locus_genes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Clean candidate rows with both network counts; seeds come from ``locus_genes`` itself."""
    candidates = cand.clean_candidates(locus_genes)
    return cand.annotate_candidates(candidates, sd.gene_counts(pairs, sd.seed_rows(locus_genes)))


def selection_input(inp: Inputs, locus_genes: DataFrame | None = None,
                    min_evidence: int | None = None, pairs: DataFrame | None = None) -> DataFrame:
    """Annotated candidate rows, written once; ``pairs`` reuses an already built network."""
    lg = inp.locus_genes if locus_genes is None else locus_genes
    if pairs is None:
        pairs = network_pairs(inp, min_evidence, materialized=True)
    # The selection reads its candidates several times with different column
    # needs; materialising them keeps the network counts from being recomputed.
    return materialize(annotate(lg, pairs))


def flagged_candidates(inp: Inputs, **given) -> DataFrame:
    """Candidate rows flagged by the selection rule; takes what :func:`selection_input` takes."""
    return sel.flag_candidates(selection_input(inp, **given))


# --- seeds and network counts ----------------------------------------------------

def seed_genes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known disease genes: candidates labelled exactly 1."""
    return sd.seed_genes(Inputs(spark, base_dir).locus_genes)


SEED_GENES_SQL = f"SELECT DISTINCT {trim('Gene')} AS Gene FROM locus_genes WHERE Training_Score = 1"


def direct_seed_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeds among each candidate gene's neighbours."""
    inp = Inputs(spark, base_dir)
    lg = inp.locus_genes
    return sd.network_counts(network_pairs(inp, materialized=True), sd.seed_genes(lg), sd.candidate_genes(lg)) \
        .select("Gene", "direct_PPI_count")


DIRECT_SEED_COUNTS_SQL = (f"WITH {network_ctes()},{candidate_ctes()} "
                          f"SELECT DISTINCT {trim('l.Gene')} AS Gene, "
                          "CAST(coalesce(d.n, 0) AS BIGINT) AS direct_PPI_count "
                          f"FROM locus_genes l LEFT JOIN direct d ON {trim('l.Gene')} = d.Gene")


def seed_neighbourhood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every gene linked to a seed, with how many seeds it touches."""
    inp = Inputs(spark, base_dir)
    return sd.seed_neighbourhood(network_pairs(inp), sd.seed_genes(inp.locus_genes))


SEED_NEIGHBOURHOOD_SQL = (f"WITH {network_ctes()},{candidate_ctes()} "
                          "SELECT p.neighbour AS Gene, CAST(count(*) AS BIGINT) AS seeds_linked "
                          "FROM pairs p JOIN seeds s ON p.Gene = s.Gene GROUP BY p.neighbour")


def secondary_seed_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbours of each candidate gene that also touch a seed."""
    inp = Inputs(spark, base_dir)
    lg = inp.locus_genes
    return sd.network_counts(network_pairs(inp, materialized=True), sd.seed_genes(lg), sd.candidate_genes(lg)) \
        .select("Gene", "secondary_PPI_count")


SECONDARY_SEED_COUNTS_SQL = (f"WITH {network_ctes()},{candidate_ctes()} "
                             f"SELECT DISTINCT {trim('l.Gene')} AS Gene, "
                             "CAST(coalesce(s.n, 0) AS BIGINT) AS secondary_PPI_count "
                             f"FROM locus_genes l LEFT JOIN secondary s ON {trim('l.Gene')} = s.Gene")


def annotated_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean, de-duplicated candidate rows with both network counts."""
    inp = Inputs(spark, base_dir)
    return annotate(inp.locus_genes, network_pairs(inp, materialized=True))


ANNOTATED_CANDIDATES_SQL = (f"WITH {network_ctes()},{candidate_ctes()} "
                            f"SELECT {CANDIDATE_COLUMNS}, direct_PPI_count, secondary_PPI_count FROM annotated")


def seed_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unescaped alternation of all seed symbols that the text profile matches."""
    return sd.seed_pattern(Inputs(spark, base_dir).locus_genes)


SEED_PATTERN_SQL = (f"SELECT coalesce(string_agg({trim('Gene')}, '|' ORDER BY {trim('Gene')}), '') "
                    "AS pattern FROM locus_genes WHERE Training_Score = 1")


def seed_subgraph_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interactions among the seeds themselves, one row per unordered pair."""
    inp = Inputs(spark, base_dir)
    return sd.seed_subgraph_edges(network_pairs(inp), sd.seed_genes(inp.locus_genes))


SEED_SUBGRAPH_EDGES_SQL = (f"WITH {network_ctes()},{candidate_ctes()} "
                           "SELECT p.Gene AS gene_a, p.neighbour AS gene_b FROM pairs p "
                           "WHERE p.Gene < p.neighbour AND p.Gene IN (SELECT Gene FROM seeds) "
                           "AND p.neighbour IN (SELECT Gene FROM seeds)")


# --- locus statistics --------------------------------------------------------------

def locus_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-locus mean, spread, gap to the top score, upper threshold and member list."""
    candidates = cand.clean_candidates(Inputs(spark, base_dir).locus_genes)
    stats = (cand.locus_statistics(candidates).join(summ.locus_members(candidates), cand.LOCUS_KEY)
             .join(cand.locus_iqr(candidates), cand.LOCUS_KEY, "left"))
    return stats.select(
        cand.loci_from_key(), "n_rows", "AvgScore_Per_Locus", "Avg_TopGene_Diff_Per_Locus",
        "Variance_Per_Locus", "IQR_Per_Locus", "SD_Per_Locus", "Upper_SD_Threshold", "LocusGenes")


LOCUS_STATISTICS_SQL = f"""
WITH {cands_cte()},{locus_stats_cte()}
SELECT loci, n_rows, AvgScore_Per_Locus, Avg_TopGene_Diff_Per_Locus, Variance_Per_Locus, IQR_Per_Locus,
       SD_Per_Locus, Upper_SD_Threshold, LocusGenes
FROM lstats"""


def locus_score_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each candidate's distance below its locus's best score."""
    return cand.score_gaps(cand.clean_candidates(Inputs(spark, base_dir).locus_genes))


LOCUS_SCORE_GAPS_SQL = f"""
WITH {cands_cte()}
SELECT loci, Gene, RF_Score,
       CASE WHEN count(RF_Score) OVER w = count(*) OVER w THEN max(RF_Score) OVER w - RF_Score END AS diff
FROM cands WINDOW w AS (PARTITION BY loci)"""


def locus_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sorted member list of every locus."""
    members = summ.locus_members(cand.clean_candidates(Inputs(spark, base_dir).locus_genes))
    return members.select(cand.loci_from_key(), "LocusGenes")


LOCUS_MEMBERS_SQL = f"""
WITH {cands_cte()}
SELECT loci, string_agg(Gene, ', ' ORDER BY Gene) AS LocusGenes FROM cands GROUP BY loci"""


def locus_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many loci have each number of candidate rows."""
    return summ.locus_size_distribution(cand.clean_candidates(Inputs(spark, base_dir).locus_genes))


LOCUS_SIZE_DISTRIBUTION_SQL = f"""
WITH {cands_cte()}
SELECT n_rows, CAST(count(*) AS BIGINT) AS loci
FROM (SELECT loci, CAST(count(*) AS BIGINT) AS n_rows FROM cands GROUP BY loci) GROUP BY n_rows"""


def distinct_loci_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct loci, NULL counting as one."""
    return summ.distinct_loci_count(Inputs(spark, base_dir).locus_genes)


DISTINCT_LOCI_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS loci FROM (SELECT DISTINCT loci FROM locus_genes)"


# --- selection -------------------------------------------------------------------

def select_genes_per_locus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best candidate gene or genes of every locus, with the tier that chose them."""
    return sel.selected_rows(flagged_candidates(Inputs(spark, base_dir))).select(*sel.SELECTION_COLUMNS)


SELECT_GENES_PER_LOCUS_SQL = selection_sql(SELECTION_OUTPUT)


def select_genes_from_text(spark: SparkSession, text_dir: str, lists_path: str) -> DataFrame:
    """The selection from delivered text files, by way of a stored file of neighbour lists.

    ``text_dir`` holds the tables as :class:`TextInputs` reads them; the score is the fourth column of
    the candidate file.  The neighbour lists are written to ``lists_path`` and the selection reads
    the network from there, so later selections can start from that file.
    """
    inp = TextInputs(spark, text_dir)
    sinks.write_interactor_lists(net_ops.interactor_lists(network_pairs(inp)), lists_path, quoted=True)
    return select_genes_from_lists(spark, text_dir, lists_path)


def select_genes_from_lists(spark: SparkSession, text_dir: str, lists_path: str) -> DataFrame:
    """The selection from the candidate file of ``text_dir`` and stored neighbour lists."""
    pairs = materialize(sinks.read_interactor_pairs(spark, lists_path))
    flagged = flagged_candidates(TextInputs(spark, text_dir), pairs=pairs)
    return sel.selected_rows(flagged).select(*sel.SELECTION_COLUMNS)


def report_from_text(spark: SparkSession, text_dir: str) -> DataFrame:
    """The 25-column selection report from delivered text files."""
    return summ.selection_report(selection_input(TextInputs(spark, text_dir)))


def upper_sd_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier 1 alone: one-row loci and scores above mean + SD, tie-broken by the counts."""
    return sel.tier_rows(select_genes_per_locus(spark, base_dir), 1)


def sole_above_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier 2 alone: the only gene above the mean of a locus not settled by tier 1."""
    return sel.tier_rows(select_genes_per_locus(spark, base_dir), 2)


def network_tiebreak_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier 3 alone: genes at or above the mean chosen by direct, then secondary links."""
    return sel.tier_rows(select_genes_per_locus(spark, base_dir), 3)


def _tier_sql(tier: int) -> str:
    return selection_sql("SELECT loci, Gene, RF_Score, Training_Score, direct_PPI_count, "
                         f"secondary_PPI_count FROM selection WHERE tier = {tier}")


UPPER_SD_OUTLIERS_SQL = _tier_sql(1)
SOLE_ABOVE_MEAN_SQL = _tier_sql(2)
NETWORK_TIEBREAK_SELECTION_SQL = _tier_sql(3)


def tied_loci(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected rows of loci that still hold several rows after every tie-break."""
    return sel.tied_loci(select_genes_per_locus(spark, base_dir))


TIED_LOCI_SQL = selection_sql(
    "SELECT loci, Gene, RF_Score, Training_Score, direct_PPI_count, secondary_PPI_count, "
    "CAST(tier AS INTEGER) AS tier FROM selection QUALIFY count(*) OVER (PARTITION BY loci) > 1")


def direct_stage_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier 3 rows left after the direct-count tie-break, settled or going on."""
    return sel.direct_stage_outcome(flagged_candidates(Inputs(spark, base_dir)))


DIRECT_STAGE_OUTCOME_SQL = selection_sql(
    "SELECT loci, Gene, direct_PPI_count, count(*) OVER (PARTITION BY loci) = 1 AS settled "
    "FROM mean_rows WHERE loci IN (SELECT loci FROM tier3) OR (loci IS NULL AND EXISTS "
    "(SELECT 1 FROM tier3 WHERE loci IS NULL))")


def selection_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six counts of how loci were settled by the tiers and the two tie-breaks."""
    return sel.selection_funnel(flagged_candidates(Inputs(spark, base_dir)))


SELECTION_FUNNEL_SQL = selection_sql("""
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT loci FROM selection GROUP BY loci HAVING count(*) > 1)) AS tied_loci,
  (SELECT CAST(count(*) AS BIGINT) FROM tier1) AS tier1_genes,
  (SELECT CAST(count(*) AS BIGINT) FROM tier2) AS tier2_genes,
  (SELECT CAST(count(DISTINCT coalesce(CAST(loci AS VARCHAR), 'null')) AS BIGINT) FROM tier3) AS tier3_loci,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT loci FROM mean_rows GROUP BY loci HAVING count(*) > 1)
     WHERE loci IS NULL OR loci IN (SELECT loci FROM tier3)) AS to_secondary_loci,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT loci FROM mean_rows GROUP BY loci HAVING count(*) = 1)
     WHERE loci IS NULL OR loci IN (SELECT loci FROM tier3)) AS by_direct_loci""")


def locus_gene_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 25-column selection report, ordered by locus then gene."""
    return summ.selection_report(selection_input(Inputs(spark, base_dir)))


LOCUS_GENE_REPORT_SQL = selection_sql(f""",{locus_stats_cte("annotated")}
SELECT DISTINCT s.loci AS Loci, s.Gene, s.RF_Score AS "RF Score", s.Training_Score,
       t.LocusGenes AS "LocusGene(s)", t.AvgScore_Per_Locus, t.SD_Per_Locus, t.Upper_SD_Threshold,
       s.direct_PPI_count, s.secondary_PPI_count, t.Avg_TopGene_Diff_Per_Locus, t.Variance_Per_Locus,
       t.IQR_Per_Locus, s.LocusName, s.rsID_LEAD_SNP, s.Source, s.Type, s.CP_LEADSNP, s.CPs, s.minTRAIT,
       s.min_pvalue, s.GPrior_Score, s.ToppGene_Score, s.Mantis_probability, s.GTEx_signif_sexbias
FROM selection s JOIN lstats t ON s.loci IS NOT DISTINCT FROM t.loci""")


def selected_score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirty-bin histogram of the report's scores, empty bins included."""
    return summ.score_histogram(summ.report_rows(selection_input(Inputs(spark, base_dir))), "RF_Score")


SELECTED_SCORE_HISTOGRAM_SQL = selection_sql("""
, sc AS (SELECT DISTINCT loci, Gene, RF_Score, Training_Score, LocusName, rsID_LEAD_SNP, CP_LEADSNP, CPs,
                Source, Type, minTRAIT, GTEx_signif_sexbias, min_pvalue, GPrior_Score, ToppGene_Score,
                Mantis_probability, direct_PPI_count, secondary_PPI_count
         FROM selection WHERE RF_Score IS NOT NULL),
rng AS (SELECT CASE WHEN max(RF_Score) > min(RF_Score) THEN (max(RF_Score) - min(RF_Score)) / 29 ELSE 0.1 END AS w,
               min(RF_Score) AS lo FROM sc),
geo AS (SELECT w, w / 2 + floor((lo - w / 2) / w) * w AS origin FROM rng),
binned AS (SELECT greatest(CAST(ceil((RF_Score - origin) / w - 1e-8) AS BIGINT) - 1, 0) AS bin FROM sc, geo)
SELECT CAST(b.bin AS INTEGER) AS bin, origin + b.bin * w AS lower, origin + b.bin * w + w AS upper,
       CAST(count(binned.bin) AS BIGINT) AS count
FROM range(30) AS b(bin) CROSS JOIN geo LEFT JOIN binned ON binned.bin = b.bin
GROUP BY b.bin, origin, w""")


def publish_selection(inp: Inputs, out_dir: str, min_evidence: int | None = None) -> str:
    """Input tables to files in one call: neighbour lists as text and the selection report as CSV.

    ``inp`` holds Parquet tables (:class:`Inputs`) or delivered text files (:class:`TextInputs`).  The network
    is built once and serves both outputs.  They appear together as a new version below ``out_dir``,
    whose path is returned.
    """
    pairs = network_pairs(inp, min_evidence, materialized=True)

    def write(version: str) -> None:
        sinks.write_interactor_lists(net_ops.interactor_lists(pairs), f"{version}/interactor_lists")
        sinks.write_report_csv(summ.selection_report(selection_input(inp, pairs=pairs)), f"{version}/locus_gene_report")

    return sinks.publish(inp.spark, out_dir, write)


def published_row_counts(spark: SparkSession, version: str) -> DataFrame:
    """``(output, n_rows)``: the rows that each published file holds, read back from it."""
    lists = spark.read.option("sep", "\t").option("header", True).option("quote", "").csv(f"{version}/interactor_lists")
    report = sinks.read_report_csv(spark, f"{version}/locus_gene_report")
    count = lambda table, name: table.agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("output"), "n_rows")
    return count(lists, "interactor_lists").unionByName(count(report, "locus_gene_report"))


def selection_outputs_written(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish neighbour lists and report as files, and count the rows of each."""
    return published_row_counts(spark, publish_selection(Inputs(spark, base_dir), output_dir(spark, "selection_outputs")))


SELECTION_OUTPUTS_WRITTEN_SQL = f"""
SELECT 'interactor_lists' AS output, CAST(count(*) AS BIGINT) AS n_rows FROM ({BUILD_INTERACTOR_LISTS_SQL})
UNION ALL
SELECT 'locus_gene_report', CAST(count(*) AS BIGINT) FROM ({LOCUS_GENE_REPORT_SQL})"""
