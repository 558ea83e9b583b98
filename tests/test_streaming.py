"""Streams fed in several files, stopped and restarted, end equal to their batch jobs."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from locuspick.plans import network as netp
from locuspick.plans import revisions as revp
from locuspick.sources import validate as vd
from locuspick.sources.schemas import LOCUS_GENES
from locuspick.sources.tables import read_table
from locuspick.streaming import jobs, reselection
from tests.oracle import data_dir, normalized

SCALE = "odd"
STATIC = ("gene_list", "protein_aliases", "protein_info", "locus_genes")


class _Arrivals:
    """Copies the static inputs and writes one table in numbered files as they "arrive"."""

    def __init__(self, spark, folder, table, column, parts):
        base = data_dir(SCALE)
        for name in STATIC + tuple(t for t in ("protein_links", "score_revisions") if t != table):
            read_table(spark, base, name).write.parquet(f"{folder}/{name}.parquet")
        self.rows = read_table(spark, base, table).withColumn(
            "_part", F.ntile(parts).over(Window.orderBy(column))).persist()
        self.folder, self.table, self.base = folder, table, base

    def release(self, first, last):
        for i in range(first, last + 1):
            (self.rows.where(F.col("_part") == i).drop("_part").coalesce(1)
             .write.parquet(f"{self.folder}/{self.table}-{i:03d}.parquet"))


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_latest_scores_survive_a_restart(spark, scratch):
    arrivals = _Arrivals(spark, scratch, "score_revisions", "revision_id", 4)
    base = arrivals.base
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    arrivals.release(1, 2)
    jobs.start_latest_scores(spark, scratch, out, ckpt, files_per_batch=1).awaitTermination()
    arrivals.release(3, 4)
    jobs.start_latest_scores(spark, scratch, out, ckpt, files_per_batch=1).awaitTermination()
    jobs.start_latest_scores(spark, scratch, out, ckpt, files_per_batch=1).awaitTermination()
    got = jobs.latest_scores_table(out).read(spark).select(*revp.rv.LATEST_COLUMNS)
    assert _rows(got) == _rows(revp.latest_score_revisions(spark, base))


def test_hourly_counts_over_several_batches(spark, scratch):
    arrivals = _Arrivals(spark, scratch, "score_revisions", "revision_id", 3)
    base = arrivals.base
    arrivals.release(1, 3)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for q in jobs.start_hourly_revision_counts(spark, scratch, out, ckpt, files_per_batch=1):
        q.awaitTermination()
    from tests.oracle import duckdb_result
    _, expected = duckdb_result(revp.HOURLY_REVISION_COUNTS_SQL, base)
    assert _rows(jobs.hourly_counts(spark, out)) == normalized(expected)


def test_links_validated_stream_partitions_all_rows(spark, scratch):
    arrivals = _Arrivals(spark, scratch, "protein_links", "protein1", 3)
    base = arrivals.base
    arrivals.release(1, 1)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    jobs.start_links_validated(spark, scratch, out, ckpt, files_per_batch=1).awaitTermination()
    arrivals.release(2, 3)
    jobs.start_links_validated(spark, scratch, out, ckpt, files_per_batch=1).awaitTermination()
    valid = vd.read_valid(spark, out, vd.LINK_COLUMNS)
    quarantine = vd.read_quarantine(spark, out, vd.LINK_COLUMNS)
    total = read_table(spark, base, "protein_links").count()
    assert valid.count() + quarantine.count() == total
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    expected = vd.check_links(read_table(spark, base, "protein_links")).where("reason IS NULL").drop("reason")
    assert _rows(valid) == _rows(expected)


def test_interactor_lists_stream(spark, scratch):
    arrivals = _Arrivals(spark, scratch, "protein_links", "protein1", 3)
    base = arrivals.base
    arrivals.release(1, 3)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    jobs.start_interactor_lists(spark, scratch, out, ckpt, files_per_batch=1).awaitTermination()
    got = jobs.current_interactor_lists(spark, out)
    assert _rows(got) == _rows(netp.build_interactor_lists(spark, base))


@pytest.mark.parametrize("parts", [3])
def test_reselection_stream_equals_batch(spark, scratch, parts):
    arrivals = _Arrivals(spark, scratch, "score_revisions", "revision_id", parts)
    base = arrivals.base
    root, ckpt = f"{scratch}/state", f"{scratch}/ckpt"
    arrivals.release(1, 1)
    reselection.start_reselection(spark, scratch, root, ckpt, files_per_batch=1).awaitTermination()
    arrivals.release(2, parts)
    reselection.start_reselection(spark, scratch, root, ckpt, files_per_batch=1).awaitTermination()
    got = reselection.current_selection(spark, root)
    assert _rows(got) == _rows(revp.reselect_after_revisions(spark, base))


def test_affected_loci_are_annotated_once(spark, scratch):
    links = [("A", "C"), ("B", "T"), ("S", "T")]
    tables = reselection.ReselectionTables(scratch)
    spark.createDataFrame(links + [(b, a) for a, b in links], "Gene string, neighbour string").write.parquet(tables.pairs)
    scored = [(1, "A", 0.5, 0.0), (1, "B", 0.5, 0.0), (2, "S", 0.9, 1.0), (2, "T", 0.1, 0.0)]
    given = spark.createDataFrame(scored, "loci long, Gene string, RF_Score double, Training_Score double")
    rows = given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in LOCUS_GENES])
    got = tables.select(spark, rows.where("loci = 1"), rows)
    # B wins by its neighbour T, which lies in another locus and touches the seed S.
    assert [tuple(r) for r in got.collect()] == [(1, "B", 0.5, 0.0, 0, 1, 3)]
    assert not got.inputFiles(), "the network is read again whenever the selection reads its candidates"


def test_continuous_trigger_reaches_the_same_table(spark, scratch):
    arrivals = _Arrivals(spark, scratch, "score_revisions", "revision_id", 2)
    base = arrivals.base
    arrivals.release(1, 2)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    query = jobs.start_latest_scores(spark, scratch, out, ckpt, files_per_batch=1, available_now=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = jobs.latest_scores_table(out).read(spark).select(*revp.rv.LATEST_COLUMNS)
    assert _rows(got) == _rows(revp.latest_score_revisions(spark, base))
