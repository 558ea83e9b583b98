"""Incremental per-locus selection over the score-revision stream.

State lives in tables under one folder:

* ``pairs``        the static gene network, built once;
* ``candidates``   the candidate table with every revision so far applied,
                   bucketed by locus;
* ``latest``       the latest revision per (loci, Gene);
* ``changes``      for each micro-batch, the genes that became seeds or ceased to be;
* ``selection``    the selected rows, keyed by locus.

Each micro-batch recomputes only the affected loci: those it revises, and
those holding a gene within two network steps of a gene whose seed label it
changed (a seed changes the direct counts of its neighbours and the secondary
counts of their neighbours).  The changed genes are saved before the candidates
are rewritten, so a replayed micro-batch finds them although the candidates
already show the new labels.  Every other step is an idempotent upsert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from locuspick.functions.columns import trim_ws
from locuspick.operators import candidates as cand
from locuspick.operators import network as net
from locuspick.operators import seeds as sd
from locuspick.operators import selection as sel
from locuspick.operators.revisions import LATEST_COLUMNS, apply_revisions, latest_revisions
from locuspick.session import materialize
from locuspick.sources import sinks
from locuspick.sources.tables import read_table
from locuspick.streaming.keyed_table import KeyedTable
from locuspick.streaming.sources import read_stream


SELECTION_SCHEMA = ("loci long, Gene string, RF_Score double, Training_Score double, direct_PPI_count long, "
                    "secondary_PPI_count long, tier int")


# What the selection needs to know of a candidate.
ANNOTATED_COLUMNS = [c for c in sel.SELECTION_COLUMNS if c != "tier"]


class ReselectionTables:
    def __init__(self, root: str):
        self.root = root
        self.pairs = f"{root}/pairs"
        self.candidates = f"{root}/candidates"
        self.latest = KeyedTable(f"{root}/latest", ["loci", "Gene"])
        self.selection = KeyedTable(f"{root}/selection", ["loci"], schema=SELECTION_SCHEMA)

    def setup(self, spark: SparkSession, base_dir: str) -> None:
        """Create the state from the static inputs; existing state is kept (restart)."""
        if not sinks.is_complete(spark, self.pairs):
            mapping = net.map_genes(net.listed_genes(read_table(spark, base_dir, "gene_list")),
                                    read_table(spark, base_dir, "protein_aliases"))
            net.interactor_pairs(read_table(spark, base_dir, "protein_links"), mapping) \
                .write.mode("overwrite").parquet(self.pairs)
        locus_genes = read_table(spark, base_dir, "locus_genes")
        if not sinks.is_complete(spark, self.candidates):
            sinks.store_candidates(locus_genes, self.candidates, resumed=True)
        if not self.selection.exists(spark):
            self.selection.create(self.select(spark, sinks.read_candidates(spark, self.candidates)))

    def select(self, spark: SparkSession, rows: DataFrame, all_rows: DataFrame | None = None) -> DataFrame:
        """Selection over ``rows`` with seeds taken from ``all_rows`` (default: ``rows``)."""
        pairs = spark.read.parquet(self.pairs)
        # Counts are needed for the genes of ``rows`` only.
        genes = None if all_rows is None else sd.candidate_genes(rows)
        counts = sd.gene_counts(pairs, sd.seed_rows(rows if all_rows is None else all_rows), genes)
        # The selection reads its candidates several times; stored, they are annotated once.
        annotated = materialize(cand.annotate_candidates(cand.clean_candidates(rows), counts).select(*ANNOTATED_COLUMNS))
        return sel.selected_rows(sel.flag_candidates(annotated)).select(*sel.SELECTION_COLUMNS)

    def changed_seeds(self, spark: SparkSession, latest: DataFrame, batch_id: int) -> DataFrame:
        """Genes whose seed label this batch changes, saved under its number."""
        path = f"{self.root}/changes/batch-{batch_id}"
        if not sinks.is_complete(spark, path):
            stored = sinks.read_candidates(spark, self.candidates).withColumn("Gene", trim_ws("Gene")) \
                .join(latest.select("Gene").distinct(), "Gene", "left_semi")
            before, after = sd.seed_genes(stored), sd.seed_genes(apply_revisions(stored, latest))
            # A gene that is a seed on one side only.
            changed = before.unionByName(after).groupBy("Gene").count().where(F.col("count") == 1).select("Gene")
            changed.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    def rewrite_candidates(self, spark: SparkSession, latest: DataFrame, staging: str) -> None:
        if sinks.is_complete(spark, staging):
            sinks.swap_in(spark, self.candidates, staging)
            return
        touched = [r[0] for r in latest.select(sinks.locus_bucket()).distinct().collect()]
        if touched:
            stored = sinks.read_candidates(spark, self.candidates).where(F.col(sinks.BUCKET_COLUMN).isin(touched))
            merged = apply_revisions(stored, latest).withColumn(sinks.BUCKET_COLUMN, sinks.locus_bucket())
            sinks.rewrite_buckets(spark, self.candidates, staging, merged)

    def affected_loci(self, spark: SparkSession, rows: DataFrame, changed: DataFrame, revised: DataFrame) -> DataFrame:
        """Locus keys of the revised rows and of genes within two steps of a changed seed."""
        pairs = spark.read.parquet(self.pairs)
        neighbours = lambda genes: pairs.join(genes, "Gene", "left_semi").select(F.col("neighbour").alias("Gene"))
        one_step = changed.unionByName(neighbours(changed)).distinct()
        genes = changed.unionByName(neighbours(one_step)).distinct()
        near = cand.with_locus_key(rows.withColumn("Gene", trim_ws("Gene"))).join(genes, "Gene", "left_semi")
        return near.select(*cand.LOCUS_KEY).unionByName(cand.with_locus_key(revised).select(*cand.LOCUS_KEY)).distinct()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staging = f"{self.root}/staging/batch-{batch_id}"
        latest = latest_revisions(batch).persist()
        if self.latest.exists(spark):
            known = self.latest.read(spark).join(latest.select("loci", "Gene"), ["loci", "Gene"], "left_semi")
            current = latest_revisions(known.select(*LATEST_COLUMNS).unionByName(latest)).persist()
        else:
            current = latest

        changed = self.changed_seeds(spark, current, batch_id)
        self.rewrite_candidates(spark, current, f"{staging}/candidates")
        self.latest.upsert(spark, current, f"{staging}/latest")

        rows = sinks.read_candidates(spark, self.candidates).drop(sinks.BUCKET_COLUMN)
        loci = self.affected_loci(spark, rows, changed, latest).persist()
        affected = cand.with_locus_key(rows).join(loci, cand.LOCUS_KEY, "left_semi").drop(*cand.LOCUS_KEY)
        self.selection.upsert(spark, self.select(spark, affected, rows), f"{staging}/selection",
                              delete_keys=loci.select(cand.loci_from_key()))
        for held in (loci, current, latest):
            held.unpersist()


def start_reselection(spark: SparkSession, base_dir: str, root: str, checkpoint: str,
                      files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    tables = ReselectionTables(root)
    tables.setup(spark, base_dir)
    writer = (read_stream(spark, base_dir, "score_revisions", files_per_batch)
              .writeStream.foreachBatch(tables.process).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_selection(spark: SparkSession, root: str) -> DataFrame:
    return ReselectionTables(root).selection.read(spark).select(*sel.SELECTION_COLUMNS)
