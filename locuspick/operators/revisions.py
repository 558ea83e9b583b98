"""Later model scores for candidates: latest per candidate, upsert, and arrival audits.

Revisions may arrive late and may be redelivered (same ``revision_id``, equal
values).  The latest revision of a ``(loci, Gene)`` is the one with the latest
``revised_at``, ties to the larger ``revision_id``; taking the maximum of a
struct makes that an ordinary, partially aggregated ``groupBy`` that ignores
arrival order and copies alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locuspick.functions.columns import trim_ws
from locuspick.operators.candidates import LOCUS_KEY, with_locus_key
from locuspick.sources.schemas import LOCUS_GENE_COLUMNS, LOCUS_GENES

LATEST_COLUMNS = ["loci", "Gene", "RF_Score", "Training_Score", "model_run", "revised_at", "revision_id"]

# Arrival numbers per block in the late-arrival scan; a block is one window partition.
ARRIVAL_BLOCK = 1 << 20


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """One row per ``(loci, trimmed Gene)``: its latest revision, NULL scores included."""
    best = F.max(F.struct("revised_at", "revision_id", "RF_Score", "Training_Score", "model_run"))
    return (revisions.withColumn("Gene", trim_ws("Gene"))
            .groupBy("loci", "Gene").agg(best.alias("b"))
            .select("loci", "Gene", "b.RF_Score", "b.Training_Score", "b.model_run", "b.revised_at",
                    "b.revision_id"))


def apply_revisions(locus_genes: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert: revised rows take the revision's two scores; new (loci, Gene) pairs are added.

    All candidate rows stay, repeats included, with trimmed symbols.  Rows with
    a NULL locus never match a revision.
    """
    rows = locus_genes.select(*LOCUS_GENE_COLUMNS).withColumn("Gene", trim_ws("Gene"))
    updates = latest.select("loci", "Gene", F.col("RF_Score").alias("_rf"),
                            F.col("Training_Score").alias("_ts"), F.lit(True).alias("_hit"))
    updated = rows.join(updates, ["loci", "Gene"], "left").withColumns({
        "RF_Score": F.when(F.col("_hit"), F.col("_rf")).otherwise(F.col("RF_Score")),
        "Training_Score": F.when(F.col("_hit"), F.col("_ts")).otherwise(F.col("Training_Score")),
    }).select(*LOCUS_GENE_COLUMNS)
    new_pairs = updates.join(rows.select("loci", "Gene"), ["loci", "Gene"], "left_anti")
    given = {"loci": F.col("loci"), "Gene": F.col("Gene"),
             "RF_Score": F.col("_rf"), "Training_Score": F.col("_ts")}
    added = new_pairs.select(*[given.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name)
                               for f in LOCUS_GENES.fields])
    return updated.unionByName(added)


def selection_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(loci, Gene) pairs selected on exactly one side, with each side's tier."""
    def side(df, tier_name):
        return (with_locus_key(df).select(*LOCUS_KEY, "Gene", F.col("tier").alias(tier_name)).distinct())

    joined = side(before, "tier_before").join(side(after, "tier_after"), [*LOCUS_KEY, "Gene"], "full")
    change = F.when(F.col("tier_before").isNull(), F.lit("added")).otherwise(F.lit("removed"))
    return (joined.where(F.col("tier_before").isNull() | F.col("tier_after").isNull())
            .select(F.when(~F.col("_locus_missing"), F.col("_locus_value")).alias("loci"), "Gene",
                    change.alias("change"), "tier_before", "tier_after"))


def redelivered_revisions(revisions: DataFrame) -> DataFrame:
    return (revisions.groupBy("revision_id").agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


def late_revisions(revisions: DataFrame, block: int = ARRIVAL_BLOCK) -> DataFrame:
    """Revisions whose ``revised_at`` is earlier than one already seen in arrival order.

    The running maximum over arrival order is computed in two levels so no
    task holds the whole stream: a running maximum inside blocks of
    ``block`` arrival numbers (one window partition each), plus the maximum of
    all earlier blocks from the small table of per-block maxima (one row per
    block).
    """
    unique = revisions.dropDuplicates(["revision_id"]).withColumn(
        "_block", F.floor(F.col("revision_id") / F.lit(block)).cast("long"))
    per_block = unique.groupBy("_block").agg(F.max("revised_at").alias("_block_max"))
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_block.select("_block", F.max("_block_max").over(earlier_blocks).alias("_prior_max"))
    earlier_rows = Window.partitionBy("_block").orderBy("revision_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = (unique.withColumn("_in_block_max", F.max("revised_at").over(earlier_rows))
            .join(prior, "_block")
            .withColumn("max_seen_at", F.greatest("_in_block_max", "_prior_max")))
    return (seen.where(F.col("revised_at") < F.col("max_seen_at"))
            .select("revision_id", "loci", "Gene", "revised_at", "max_seen_at",
                    (F.unix_micros("max_seen_at") - F.unix_micros("revised_at")).alias("lateness_us")))
