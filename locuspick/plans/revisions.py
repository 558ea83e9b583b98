"""Jobs over score revisions: latest scores, upsert into the candidates, and reselection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuspick.operators import revisions as rv
from locuspick.operators import selection as sel
from locuspick.plans.network import network_pairs
from locuspick.plans.selection import flagged_candidates
from locuspick.plans.sqlparts import SELECTION_OUTPUT, selection_sql, trim
from locuspick.session import new_run_dir
from locuspick.sources import sinks
from locuspick.sources.schemas import LOCUS_GENE_COLUMNS
from locuspick.sources.tables import Inputs


def latest_score_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current score and label of every revised (locus, gene)."""
    return rv.latest_revisions(Inputs(spark, base_dir).score_revisions)


LATEST_CTE = f"""latest AS (
  SELECT loci, {trim('Gene')} AS Gene, RF_Score, Training_Score, model_run, revised_at, revision_id
  FROM score_revisions
  QUALIFY row_number() OVER (PARTITION BY loci, {trim('Gene')}
                             ORDER BY revised_at DESC, revision_id DESC) = 1)"""

LATEST_SCORE_REVISIONS_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"

_OTHER = [c for c in LOCUS_GENE_COLUMNS if c not in ("loci", "Gene", "Training_Score", "RF_Score")]

APPLIED_CTE = f"""lgt AS (SELECT * REPLACE ({trim('Gene')} AS Gene) FROM locus_genes),
applied AS (
  SELECT l.loci, l.Gene,
         CASE WHEN r.Gene IS NOT NULL THEN r.Training_Score ELSE l.Training_Score END AS Training_Score,
         CASE WHEN r.Gene IS NOT NULL THEN r.RF_Score ELSE l.RF_Score END AS RF_Score,
         {', '.join('l.' + c for c in _OTHER)}
  FROM lgt l LEFT JOIN latest r ON l.loci = r.loci AND l.Gene = r.Gene
  UNION ALL
  SELECT r.loci, r.Gene, r.Training_Score, r.RF_Score, {', '.join('NULL AS ' + c for c in _OTHER)}
  FROM latest r WHERE NOT EXISTS (SELECT 1 FROM lgt WHERE lgt.loci = r.loci AND lgt.Gene = r.Gene))"""


def applied_candidates(inp: Inputs) -> DataFrame:
    return rv.apply_revisions(inp.locus_genes, rv.latest_revisions(inp.score_revisions))


def merge_revisions(spark: SparkSession, table_path: str, revisions: DataFrame, work_dir: str) -> None:
    """Upsert the latest revisions into a stored, bucketed candidate table.

    Only the buckets holding a revised locus are read and rewritten; applying
    the same revisions again leaves the table as it is.
    """
    latest = rv.latest_revisions(revisions).withColumn(sinks.BUCKET_COLUMN, sinks.locus_bucket()).persist()
    touched = [r[0] for r in latest.select(sinks.BUCKET_COLUMN).distinct().collect()]
    if not touched:
        latest.unpersist()
        return
    stored = sinks.read_candidates(spark, table_path).where(F.col(sinks.BUCKET_COLUMN).isin(touched))
    merged = rv.apply_revisions(stored, latest.drop(sinks.BUCKET_COLUMN)) \
        .withColumn(sinks.BUCKET_COLUMN, sinks.locus_bucket())
    sinks.rewrite_buckets(spark, table_path, f"{work_dir}/staging", merged)
    latest.unpersist()


def apply_score_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate table after upserting the latest revisions into a stored copy of it."""
    inp = Inputs(spark, base_dir)
    run = new_run_dir(spark, "apply_score_revisions")
    table = f"{run}/candidates"
    sinks.store_candidates(inp.locus_genes, table)
    merge_revisions(spark, table, inp.score_revisions, run)
    return sinks.read_candidates(spark, table).select(*LOCUS_GENE_COLUMNS)


APPLY_SCORE_REVISIONS_SQL = f"WITH {LATEST_CTE}, {APPLIED_CTE} SELECT * FROM applied"


def reselect_after_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-locus selection rerun on the candidates with revised scores."""
    inp = Inputs(spark, base_dir)
    flagged = flagged_candidates(inp, locus_genes=applied_candidates(inp))
    return sel.selected_rows(flagged).select(*sel.SELECTION_COLUMNS)


RESELECT_AFTER_REVISIONS_SQL = selection_sql(SELECTION_OUTPUT, source="applied",
                                             prefix_ctes=f"{LATEST_CTE}, {APPLIED_CTE}")


def selection_changes_after_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """(locus, gene) pairs that enter or leave the selection with the revised scores."""
    inp = Inputs(spark, base_dir)
    pairs = network_pairs(inp, materialized=True)
    before = sel.selected_rows(flagged_candidates(inp, pairs=pairs))
    after = sel.selected_rows(flagged_candidates(inp, locus_genes=applied_candidates(inp), pairs=pairs))
    return rv.selection_changes(before, after)


SELECTION_CHANGES_AFTER_REVISIONS_SQL = f"""
WITH b AS (SELECT DISTINCT loci, Gene, tier FROM ({selection_sql(SELECTION_OUTPUT)})),
a AS (SELECT DISTINCT loci, Gene, tier FROM ({RESELECT_AFTER_REVISIONS_SQL}))
SELECT coalesce(b.loci, a.loci) AS loci, coalesce(b.Gene, a.Gene) AS Gene,
       CASE WHEN b.Gene IS NULL THEN 'added' ELSE 'removed' END AS change,
       b.tier AS tier_before, a.tier AS tier_after
FROM b FULL OUTER JOIN a ON a.loci IS NOT DISTINCT FROM b.loci AND a.Gene = b.Gene
WHERE a.Gene IS NULL OR b.Gene IS NULL"""


def late_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revisions that arrived after a newer one had been seen, and how late."""
    return rv.late_revisions(Inputs(spark, base_dir).score_revisions)


LATE_REVISIONS_SQL = """
WITH u AS (SELECT DISTINCT * FROM score_revisions),
m AS (SELECT *, max(revised_at) OVER (ORDER BY revision_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS max_seen_at FROM u)
SELECT revision_id, loci, Gene, revised_at, max_seen_at,
       CAST(epoch_us(max_seen_at) - epoch_us(revised_at) AS BIGINT) AS lateness_us
FROM m WHERE revised_at < max_seen_at"""


def redelivered_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revisions delivered more than once, with their number of copies."""
    return rv.redelivered_revisions(Inputs(spark, base_dir).score_revisions)


REDELIVERED_REVISIONS_SQL = ("SELECT revision_id, CAST(count(*) AS BIGINT) AS copies FROM score_revisions "
                             "GROUP BY revision_id HAVING count(*) > 1")


HOURLY_REVISION_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, revised_at) AS window_start, model_run,
       CAST(count(DISTINCT revision_id) AS BIGINT) AS revisions,
       CAST(count(DISTINCT (loci, {trim('Gene')})) AS BIGINT) AS genes
FROM score_revisions GROUP BY 1, 2"""
