"""Streaming jobs run to the end of their input, returning the table they maintain.

Set ``spark.locuspick.stream.dir`` to keep that table and the progress, so that a later run only
processes what has arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locuspick.session import stream_dir
from locuspick.sources import validate as vd
from locuspick.streaming import jobs, reselection


def streaming_latest_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest score per (locus, gene), maintained over the revision stream."""
    run = stream_dir(spark, "streaming_latest_scores")
    jobs.start_latest_scores(spark, base_dir, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return jobs.latest_scores_table(f"{run}/out").read(spark).select(
        "loci", "Gene", "RF_Score", "Training_Score", "model_run", "revised_at", "revision_id")


def streaming_links_validated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid link rows passed on from the link stream; the rest quarantined with a reason."""
    run = stream_dir(spark, "streaming_links_validated")
    jobs.start_links_validated(spark, base_dir, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return vd.read_valid(spark, f"{run}/out", vd.LINK_COLUMNS)


def streaming_interactor_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbour lists maintained over the link stream."""
    run = stream_dir(spark, "streaming_interactor_lists")
    jobs.start_interactor_lists(spark, base_dir, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return jobs.current_interactor_lists(spark, f"{run}/out")


def streaming_hourly_revision_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly distinct revisions and genes per model run over the revision stream."""
    run = stream_dir(spark, "streaming_hourly_revision_counts")
    for query in jobs.start_hourly_revision_counts(spark, base_dir, f"{run}/out", f"{run}/checkpoint"):
        query.awaitTermination()
    return jobs.hourly_counts(spark, f"{run}/out")


def streaming_reselection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-locus selection kept current over the revision stream, recomputing changed loci only."""
    run = stream_dir(spark, "streaming_reselection")
    reselection.start_reselection(spark, base_dir, f"{run}/state", f"{run}/checkpoint").awaitTermination()
    return reselection.current_selection(spark, f"{run}/state")
