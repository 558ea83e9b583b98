"""Send what Python tasks need to the executors: this package, and small model files."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _sent(spark: SparkSession) -> set[str]:
    return {os.path.basename(name) for name in spark.sparkContext.listFiles}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, once per session.

    A package installed on every node, or given by ``--py-files``, is sent again but does no harm.
    """
    name = f"{os.path.basename(_PACKAGE)}-code.zip"
    if name in _sent(spark):
        return
    path = os.path.join(tempfile.mkdtemp(prefix="package-"), name)
    with zipfile.ZipFile(path, "w") as archive:
        for folder, _, files in os.walk(_PACKAGE):
            for file in files:
                if file.endswith(".py"):
                    source = os.path.join(folder, file)
                    archive.write(source, os.path.relpath(source, os.path.dirname(_PACKAGE)))
    spark.sparkContext.addPyFile(path)


def ship_file(spark: SparkSession, path: str) -> str:
    """Send a file once and return the name under which ``SparkFiles.get`` finds it."""
    name = os.path.basename(path)
    if name not in _sent(spark):
        spark.sparkContext.addFile(path)
    return name
