"""Streaming readers of the input tables, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locuspick.sources.schemas import TABLE_SCHEMAS


def read_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of one table (``<base_dir>/<name>.parquet`` or files named like it).

    The glob keeps the folder itself as the base path, so new files of the
    table dropped next to it are picked up as they arrive.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("basePath", base_dir.rstrip("/"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}*.parq[u]et")
