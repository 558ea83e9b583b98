"""Streaming jobs go on where the last run stopped when a folder for their progress is set."""

import os

import pytest

from locuspick.plans import streams
from locuspick.session import STREAM_DIR
from locuspick.sources.schemas import PROTEIN_LINKS
from locuspick.streaming import jobs
from tests.oracle import data_dir
from tests.tables import link_row, write_tables


def _rows(df):
    return sorted(map(repr, df.collect()))


JOBS = [streams.streaming_latest_scores, streams.streaming_links_validated, streams.streaming_interactor_lists,
        streams.streaming_hourly_revision_counts, streams.streaming_reselection]


@pytest.mark.parametrize("job", JOBS)
def test_second_run_neither_loses_nor_repeats(spark, scratch, job):
    base = data_dir("sf0.001")
    spark.conf.set(STREAM_DIR, f"{scratch}/streams")
    try:
        first = _rows(job(spark, base))
        assert os.listdir(f"{scratch}/streams") == [job.__name__]
        assert _rows(job(spark, base)) == first
    finally:
        spark.conf.unset(STREAM_DIR)
    assert _rows(job(spark, base)) == first


@pytest.mark.parametrize("job", JOBS)
def test_empty_streams_give_no_rows(spark, scratch, job):
    assert job(spark, write_tables(spark, scratch)).count() == 0


def test_a_repeated_link_adds_no_pair(spark, scratch):
    aliases = [(f"9606.P{g}", g, "symbol") for g in "ABC"]
    base = write_tables(spark, f"{scratch}/in", gene_list=[("A",), ("B",), ("C",)], protein_aliases=aliases,
                        protein_links=[link_row("9606.PA", "9606.PB", 500), link_row("9606.PB", "9606.PA", 500)])
    pairs = lambda: sorted(map(tuple, spark.read.parquet(f"{scratch}/out/pairs").collect()))
    for more, expected in ([], 2), ([link_row("9606.PA", "9606.PC", 10), link_row("9606.PA", "9606.PB", 900)], 4):
        if more:
            spark.createDataFrame(more, PROTEIN_LINKS).write.parquet(f"{base}/protein_links-2.parquet")
        jobs.start_interactor_lists(spark, base, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
        assert len(pairs()) == len(set(pairs())) == expected
    assert {r.Gene: r.interactors for r in jobs.current_interactor_lists(spark, f"{scratch}/out").collect()} == {
        "A": ["B", "C"], "B": ["A"], "C": ["A"]}
