"""Upserts that are interrupted and replayed end like undisturbed ones."""

import os

import pytest

from locuspick.sources import sinks
from locuspick.streaming import keyed_table
from locuspick.streaming.keyed_table import KeyedTable


def _rows(spark, values):
    return spark.createDataFrame(values, "k long, v string")


def _content(table, spark):
    return sorted(map(tuple, table.read(spark).select("k", "v").collect()))


def test_interrupted_first_write_is_repeated(spark, scratch):
    table = KeyedTable(f"{scratch}/table", ["k"], buckets=4)
    os.makedirs(f"{scratch}/table/_temporary/0")
    table.upsert(spark, _rows(spark, [(1, "a"), (2, "b")]), f"{scratch}/staging/batch-0")
    assert _content(table, spark) == [(1, "a"), (2, "b")]


def test_interrupted_swap_is_repeated(spark, scratch, monkeypatch):
    table = KeyedTable(f"{scratch}/table", ["k"], buckets=1)
    table.upsert(spark, _rows(spark, [(k, "old") for k in range(20)]), f"{scratch}/staging/batch-0")

    def dies(spark, path, staging):
        # The old bucket is gone and the new one not yet in place.
        bucket = f"{path}/{sinks.BUCKET_COLUMN}=0"
        os.rename(bucket, f"{scratch}/lost")
        raise RuntimeError("executor lost")

    update = _rows(spark, [(3, "new"), (99, "new")])
    with monkeypatch.context() as patch:
        patch.setattr(sinks, "swap_in", dies)
        with pytest.raises(RuntimeError):
            table.upsert(spark, update, f"{scratch}/staging/batch-1")
    assert keyed_table.is_complete(spark, f"{scratch}/staging/batch-1")
    table.upsert(spark, update, f"{scratch}/staging/batch-1")
    assert _content(table, spark) == sorted([(k, "new" if k == 3 else "old") for k in range(20)] + [(99, "new")])
