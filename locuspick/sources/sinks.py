"""File sinks: neighbour lists as text, the report as CSV, published versions of both, and a
bucketed candidate table that takes upserts by rewriting only the buckets they touch.

Writers never replace a folder they are given; they fail if it exists.  What is delivered again is
published as a further version.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locuspick.sources.delimited import quoted_cell, split_cells
from locuspick.sources.schemas import LOCUS_GENES

LIST_SEPARATOR = ", "

# Marks a version whose outputs are all written.
PUBLISHED = "_PUBLISHED"

# Number of hash buckets of a stored candidate table.
CANDIDATE_BUCKETS = 64
BUCKET_COLUMN = "locus_bucket"


def write_interactor_lists(lists: DataFrame, path: str, quoted: bool = False) -> None:
    """Tab-separated ``Gene``/``interactors`` with header; items joined by ``", "``, never quoted.

    With ``quoted``, symbols that hold a comma or a quote are quoted, so that
    :func:`read_interactor_pairs` reads every item back whole.
    """
    items = F.transform("interactors", lambda item: quoted_cell(item, LIST_SEPARATOR)) if quoted else F.col("interactors")
    (lists.select("Gene", F.array_join(items, LIST_SEPARATOR).alias("interactors"))
     .write.option("sep", "\t").option("header", True).option("quote", '"' if quoted else "").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_interactor_pairs(spark: SparkSession, path: str) -> DataFrame:
    """The gene network as ``(Gene, neighbour)`` rows from neighbour lists stored with ``quoted``."""
    lists = (spark.read.schema("Gene string, interactors string").option("sep", "\t").option("header", True)
             .option("escape", '"').option("multiLine", True).csv(path))
    return lists.select("Gene", F.explode(split_cells(F.col("interactors"), LIST_SEPARATOR)).alias("neighbour"))


def write_report_csv(report: DataFrame, path: str) -> None:
    """Comma-separated report with header; missing values as ``NA``, cells with commas quoted."""
    report.write.option("header", True).option("nullValue", "NA").option("escape", '"').csv(path)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """A written report, all columns as text."""
    return spark.read.option("header", True).option("nullValue", "NA").option("escape", '"').option("multiLine", True).csv(path)


def publish(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new version below ``folder``, and return its path.

    Readers go by :func:`newest_version`, which sees a version only when all of it is written.  So a
    rerun replaces every output at once, and an interrupted one none.
    """
    version = f"{folder.rstrip('/')}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    write(version)
    fs, path = _hadoop(spark, f"{version}/{PUBLISHED}")
    fs.create(path).close()
    return version


def newest_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the last complete version below ``folder``."""
    fs, path = _hadoop(spark, folder)
    names = sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []
    complete = [n for n in names if fs.exists(_hadoop(spark, f"{folder}/{n}/{PUBLISHED}")[1])]
    return f"{folder.rstrip('/')}/{complete[-1]}" if complete else None


def locus_bucket() -> F.Column:
    return F.pmod(F.xxhash64("loci"), F.lit(CANDIDATE_BUCKETS)).cast("int")


def store_candidates(candidates: DataFrame, path: str, resumed: bool = False) -> None:
    """Store a candidate table partitioned by locus bucket; ``resumed`` repeats a write that was cut off."""
    candidates.withColumn(BUCKET_COLUMN, locus_bucket()).repartition(BUCKET_COLUMN) \
        .write.mode("overwrite" if resumed else "error").partitionBy(BUCKET_COLUMN).parquet(path)


def read_candidates(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(T.StructType([*LOCUS_GENES, T.StructField(BUCKET_COLUMN, T.IntegerType())])).parquet(path)


def _hadoop(spark: SparkSession, path: str):
    """File system and path object of a path, wherever the session can reach it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _delete(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _hadoop(spark, path)
    fs.delete(hadoop_path, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to this folder has ended well; an interrupted one leaves no marker."""
    fs, marker = _hadoop(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def swap_in(spark: SparkSession, path: str, staging: str) -> None:
    """Replace the buckets present in a complete staging folder; harmless to repeat."""
    (spark.read.parquet(staging).repartition(BUCKET_COLUMN).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET_COLUMN).parquet(path))


def rewrite_buckets(spark: SparkSession, path: str, staging: str, new_rows: DataFrame) -> None:
    """Replace the buckets present in ``new_rows`` (which must carry the bucket column).

    The new contents are staged first, because a table cannot be overwritten
    by a job that reads it; then a dynamic partition overwrite swaps in only
    those buckets.  If the swap is interrupted, the complete copy stays in
    ``staging``: a caller that names the folder after its unit of work finds it
    there and only has to repeat :func:`swap_in`.
    """
    new_rows.repartition(BUCKET_COLUMN).write.mode("overwrite").partitionBy(BUCKET_COLUMN).parquet(staging)
    swap_in(spark, path, staging)
    _delete(spark, staging)
