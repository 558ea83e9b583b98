"""Physical-plan checks: filters reach the scan, only used columns are read, no Python in the hot path."""

import contextlib
import io

from locuspick.plans import network as netp
from locuspick.plans import selection as selp
from tests.oracle import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_link_scan_gets_species_and_evidence_filters(spark):
    text = _formatted(netp.interactor_pairs(spark, data_dir("sf0.001")))
    scan = text[text.index("protein_links.parquet"):]
    pushed = next(line for line in scan.splitlines() if line.startswith("PushedFilters"))
    schema = next(line for line in scan.splitlines() if line.startswith("ReadSchema"))
    assert "StringStartsWith(protein1,9606.)" in pushed
    assert "Not(EqualTo(coexpression,0))" in pushed
    assert schema == "ReadSchema: struct<protein1:string,protein2:string,coexpression:int,experiments:int,database:int>"


def test_selection_runs_without_python(spark):
    plan = _plan(selp.select_genes_per_locus(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_network_reads_the_link_table_once(spark):
    plan = _plan(netp.interactor_pairs(spark, data_dir("sf0.001")))
    assert sum(1 for line in plan.splitlines() if "FileScan parquet" in line and "protein_links" in line) == 1
