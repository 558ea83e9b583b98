"""Streaming jobs: each starts a query with a checkpoint folder and an idempotent sink.

``available_now=True`` processes everything present and stops (a scheduled
incremental run); ``False`` keeps the query running on new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from locuspick.functions.columns import trim_ws
from locuspick.operators import network as net
from locuspick.operators.revisions import latest_revisions
from locuspick.sources import validate as vd
from locuspick.sources.schemas import SCORE_REVISIONS
from locuspick.sources.tables import read_table
from locuspick.streaming.keyed_table import KeyedTable
from locuspick.streaming.sources import read_stream

HOUR = "1 hour"


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _upsert_each_batch(table: KeyedTable, staging_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.sparkSession, batch, f"{staging_root}/batch-{batch_id}")
    return write


# --- latest score per candidate ------------------------------------------------------

def latest_scores_table(out_dir: str) -> KeyedTable:
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCORE_REVISIONS)
    return KeyedTable(f"{out_dir}/latest", ["loci", "Gene"], schema=schema)


def start_latest_scores(spark: SparkSession, base_dir: str, out_dir: str, checkpoint: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the latest revision of every (loci, Gene) in a keyed table.

    The running maximum of ``(revised_at, revision_id)`` per key lives in the
    stream's state, so late rows win whenever they are newest and copies
    change nothing; each micro-batch upserts only the keys it changed.
    """
    revisions = read_stream(spark, base_dir, "score_revisions", files_per_batch)
    latest = latest_revisions(revisions)
    table = latest_scores_table(out_dir)
    writer = (latest.writeStream.outputMode("update")
              .foreachBatch(_upsert_each_batch(table, f"{out_dir}/staging")))
    return _start(writer, checkpoint, available_now)


# --- validated links ----------------------------------------------------------------

def start_links_validated(spark: SparkSession, base_dir: str, out_dir: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Split arriving link rows into valid rows and a quarantine with a reason.

    The file sink commits each micro-batch exactly once through its own log.
    """
    links = read_stream(spark, base_dir, "protein_links", files_per_batch)
    status = F.when(F.col("reason").isNull(), F.lit(vd.STATUS_VALID)).otherwise(F.lit(vd.STATUS_QUARANTINE))
    checked = vd.check_links(links).withColumn("status", status)
    writer = checked.writeStream.format("parquet").partitionBy("status").option("path", out_dir)
    return _start(writer, checkpoint, available_now)


# --- neighbour lists ---------------------------------------------------------------

def current_interactor_lists(spark: SparkSession, out_dir: str) -> DataFrame:
    """One sorted neighbour list per gene from the pairs that have arrived."""
    return net.interactor_lists(spark.read.schema("Gene string, neighbour string").parquet(f"{out_dir}/pairs"))


def start_interactor_lists(spark: SparkSession, base_dir: str, out_dir: str, checkpoint: str,
                           files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the pairs behind the neighbour lists current as link files arrive.

    Gene list and aliases are static; the mapping is joined to the stream.
    Each pair seen is a key of the stream's state, so a new link of a hub adds
    one small row and leaves the hub's other neighbours alone.  The file sink
    commits the new pairs of a micro-batch exactly once through its own log.
    """
    mapping = net.map_genes(net.listed_genes(read_table(spark, base_dir, "gene_list")),
                            read_table(spark, base_dir, "protein_aliases"))
    links = read_stream(spark, base_dir, "protein_links", files_per_batch)
    m1 = mapping.select(F.col("STRING_id").alias("protein1"), F.col("Gene").alias("g1"))
    m2 = mapping.select(F.col("STRING_id").alias("protein2"), F.col("Gene").alias("g2"))
    ends = (net.network_links(links).select("protein1", "protein2")
            .join(m1, "protein1").join(m2, "protein2"))
    pairs = net.both_directions(ends.select("g1", "g2")).dropDuplicates(["Gene", "neighbour"])
    writer = pairs.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/pairs")
    return _start(writer, checkpoint, available_now)


# --- hourly revision counts ------------------------------------------------------------

def hourly_tables(out_dir: str) -> tuple[KeyedTable, KeyedTable]:
    keys = ["window_start", "model_run"]
    table = lambda name: KeyedTable(f"{out_dir}/{name}", keys, schema=f"window_start timestamp, model_run string, {name} long")
    return table("revisions"), table("genes")


def start_hourly_revision_counts(spark: SparkSession, base_dir: str, out_dir: str, checkpoint: str,
                                 files_per_batch: int | None = None,
                                 available_now: bool = True) -> list[StreamingQuery]:
    """Hourly windows of ``revised_at`` per model run: distinct revisions and distinct genes.

    Two queries over the same source, each a de-duplication followed by a
    count in update mode.  No watermark: a row counts in its own window however
    late it arrives, so the de-duplication state keeps every key it has seen.
    """
    revisions = read_stream(spark, base_dir, "score_revisions", files_per_batch) \
        .withColumn("window_start", F.window("revised_at", HOUR)["start"]) \
        .withColumn("Gene", trim_ws("Gene"))
    by_revision = (revisions.dropDuplicates(["revision_id"])
                   .groupBy("window_start", "model_run").agg(F.count("*").alias("revisions")))
    by_gene = (revisions.dropDuplicates(["window_start", "model_run", "loci", "Gene"])
               .groupBy("window_start", "model_run").agg(F.count("*").alias("genes")))
    rev_table, gene_table = hourly_tables(out_dir)
    queries = []
    for frame, table, name in ((by_revision, rev_table, "revisions"), (by_gene, gene_table, "genes")):
        writer = (frame.writeStream.outputMode("update")
                  .foreachBatch(_upsert_each_batch(table, f"{out_dir}/staging-{name}")))
        queries.append(_start(writer, f"{checkpoint}/{name}", available_now))
    return queries


def hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    rev_table, gene_table = hourly_tables(out_dir)
    return (rev_table.read(spark).join(gene_table.read(spark), ["window_start", "model_run"], "full")
            .select("window_start", "model_run",
                    F.coalesce("revisions", F.lit(0)).cast("long").alias("revisions"),
                    F.coalesce("genes", F.lit(0)).cast("long").alias("genes")))
