"""Spark session defaults and the shared working folder for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting for joins on hot keys, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove checkpoint files once the DataFrames that wrote them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Names the folder in which streaming jobs keep their tables and progress between runs.
STREAM_DIR = "spark.locuspick.stream.dir"
# Names the folder below which written outputs are published.
OUTPUT_DIR = "spark.locuspick.output.dir"


def build_session(master: str | None = None, app_name: str = "locuspick",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    On a cluster leave ``master`` unset and let ``spark-submit`` decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables that every executor can reach.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session may
    run without one; it then gets a fresh folder of its own under the system
    temporary directory.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or _current_checkpoint_dir(spark)
    if configured:
        if not _current_checkpoint_dir(spark):
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="locuspick-work-")
    sc.setCheckpointDir(local)
    return local


def _current_checkpoint_dir(spark: SparkSession) -> str | None:
    option = spark.sparkContext._jsc.sc().getCheckpointDir()
    return option.get() if option.isDefined() else None


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused sub-folder of the shared work folder for one run."""
    return f"{shared_work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stream_dir(spark: SparkSession, name: str) -> str:
    """Where a streaming job keeps its table and its progress.

    With the setting ``spark.locuspick.stream.dir`` that is a fixed sub-folder, in which the next run
    goes on where the last one stopped; without it, a fresh folder for each run.
    """
    configured = spark.conf.get(STREAM_DIR, None)
    return f"{configured.rstrip('/')}/{name}" if configured else new_run_dir(spark, name)


def output_dir(spark: SparkSession, name: str) -> str:
    """Where a job publishes its outputs: below ``spark.locuspick.output.dir``, or in a fresh folder without it."""
    configured = spark.conf.get(OUTPUT_DIR, None)
    return f"{configured.rstrip('/')}/{name}" if configured else new_run_dir(spark, name)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change a session setting for the queries that run inside the block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Used for intermediate tables that a job reads several times (the gene
    network above all), so their inputs are scanned once and a lost executor
    re-reads the checkpoint instead of recomputing the history.
    """
    shared_work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
