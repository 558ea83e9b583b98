"""A Parquet table updated by key: the sink of the streaming jobs.

Rows are hash-partitioned into buckets of the key.  An upsert reads only the
buckets its rows fall in, replaces rows of the same key, and swaps those
buckets in with a dynamic partition overwrite.  Upserting the same rows twice
leaves the table as it was, which makes a replayed micro-batch harmless.

The new buckets are staged under a name given by the caller, one for each
micro-batch.  If a run dies while they are swapped in, the replayed batch finds
them complete and only repeats the swap, so it never reads a damaged table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuspick.sources.sinks import BUCKET_COLUMN, is_complete, rewrite_buckets, swap_in

DEFAULT_BUCKETS = 64


class KeyedTable:
    """With a ``schema`` (DDL), the table can be read before its first row has arrived."""

    def __init__(self, path: str, keys: list[str], buckets: int = DEFAULT_BUCKETS, schema: str | None = None):
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.buckets = buckets

    def bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def exists(self, spark: SparkSession) -> bool:
        return is_complete(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.schema is None:
            return spark.read.parquet(self.path).drop(BUCKET_COLUMN)
        if not self.exists(spark):
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(f"{self.schema}, {BUCKET_COLUMN} int").parquet(self.path).drop(BUCKET_COLUMN)

    def create(self, rows: DataFrame) -> None:
        rows.withColumn(BUCKET_COLUMN, self.bucket()).repartition(BUCKET_COLUMN) \
            .write.mode("overwrite").partitionBy(BUCKET_COLUMN).parquet(self.path)

    def upsert(self, spark: SparkSession, rows: DataFrame, staging: str,
               delete_keys: DataFrame | None = None) -> None:
        """Replace rows whose key is in ``rows`` (or in ``delete_keys``) by ``rows``.

        Keys compare NULL-safely.  Only buckets touched by the keys are rewritten.
        ``staging`` names the folder of this unit of work, the same when it is replayed.
        """
        if self.exists(spark) and is_complete(spark, staging):
            swap_in(spark, self.path, staging)
            return
        # Persisted so a micro-batch is computed once, however often the upsert reads it.
        rows = rows.withColumn(BUCKET_COLUMN, self.bucket()).persist()
        keys = rows.select(*self.keys, BUCKET_COLUMN)
        if delete_keys is not None:
            keys = keys.unionByName(delete_keys.select(*self.keys).withColumn(BUCKET_COLUMN, self.bucket()))
        keys = keys.distinct().persist()
        touched = [r[0] for r in keys.select(BUCKET_COLUMN).distinct().collect()]
        if not touched:
            keys.unpersist()
            rows.unpersist()
            return
        if not self.exists(spark):
            self.create(rows.drop(BUCKET_COLUMN))
            keys.unpersist()
            rows.unpersist()
            return
        current = spark.read.parquet(self.path).where(F.col(BUCKET_COLUMN).isin(touched))
        cond = None
        for k in self.keys:
            c = current[k].eqNullSafe(keys[k])
            cond = c if cond is None else cond & c
        kept = current.join(keys, cond, "left_anti")
        rewrite_buckets(spark, self.path, staging, kept.unionByName(rows))
        keys.unpersist()
        rows.unpersist()
