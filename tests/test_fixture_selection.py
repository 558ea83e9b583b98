"""Forty-one candidate rows covering every tier and boundary of the selection rule.

Scores and counts are made up for the test; a few rows borrow real gene names.
"""

import pytest

from locuspick.operators import candidates as cand
from locuspick.operators import selection as sel
from locuspick.operators import summaries as summ
from locuspick.sources.schemas import LOCUS_GENE_COLUMNS

# loci -> rows of (Gene, score, direct, secondary); score None means missing.
LOCI = {
    1: [("a1", 0.3, 0, 0)],
    2: [("b1", 0.9, 0, 0), ("b2", 0.2, 9, 9), ("b3", 0.2, 0, 0), ("b4", 0.1, 0, 0)],
    3: [("c1", 0.9, 1, 9), ("c2", 0.85, 3, 0), ("c3", 0.1, 0, 0), ("c4", 0.1, 0, 0), ("c5", 0.1, 0, 0),
        ("c6", 0.1, 0, 0)],
    4: [("d1", 0.6, 0, 0), ("d2", 0.4, 9, 9)],
    5: [("e1", 0.8, 2, 9), ("e2", 0.7, 5, 0), ("e3", 0.1, 9, 9)],
    6: [("f1", 0.1, 1, 1), ("f2", 0.1, 1, 1), ("f3", 0.1, 1, 1)],
    7: [("g1", 0.7, 2, 0), ("g2", 0.7, 1, 0), ("g3", 0.7, 0, 0)],
    8: [("h1", 0.75, 0, 0), ("h2", 0.5, 9, 9), ("h3", 0.25, 0, 0)],
    9: [("i1", 0.75, 1, 0), ("i2", 0.75, 1, 0), ("i3", 0.5, 4, 0), ("i4", 0.25, 0, 0), ("i5", 0.25, 0, 0)],
    10: [("j1", None, 0, 0)],
    11: [("k1", 0.4, 0, 0), ("k2", None, 9, 9)],
    12: [("l1", None, 0, 0), ("l2", None, 0, 0)],
    616: [("MTHFR", 0.8, 2, 40), ("NPPA", 0.82, 2, 30), ("NPPB", 0.78, 2, 20), ("CLCN6", 0.76, 2, 10),
          ("x1", 0.2, 5, 99), ("x2", 0.1, 0, 0)],
}

EXPECTED = {
    (1, "a1", 1), (2, "b1", 1), (3, "c2", 1), (4, "d1", 2), (5, "e2", 3), (6, "f1", 3), (6, "f2", 3),
    (6, "f3", 3), (7, "g1", 3), (8, "h1", 2), (9, "i3", 3), (10, "j1", 1), (11, "k1", 3), (616, "MTHFR", 3),
}

# loci -> (mean, variance, sd, upper, iqr, mean gap), rounded to six places.
STATISTICS = {
    1: (0.3, None, None, None, 0.0, None),
    2: (0.35, 0.136667, 0.369685, 0.719685, 0.2, 0.733333),
    3: (0.358333, 0.160417, 0.40052, 0.758854, 0.5625, 0.65),
    4: (0.5, 0.02, 0.141421, 0.641421, 0.1, 0.2),
    5: (0.533333, 0.143333, 0.378594, 0.911927, 0.35, 0.4),
    6: (0.1, 0.0, 0.0, 0.1, 0.0, 0.0),
    7: (0.7, 0.0, 0.0, 0.7, 0.0, 0.0),
    8: (0.5, 0.0625, 0.25, 0.75, 0.25, 0.375),
    9: (0.5, 0.0625, 0.25, 0.75, 0.5, 0.3125),
    10: (None, None, None, None, None, None),
    11: (0.4, None, None, None, 0.0, None),
    12: (None, None, None, None, None, None),
    616: (0.576667, 0.110627, 0.332606, 0.909273, 0.455, 0.292),
}


@pytest.fixture(scope="module")
def annotated(spark):
    rows = []
    for loci, genes in LOCI.items():
        for gene, score, direct, secondary in genes:
            values = dict.fromkeys(LOCUS_GENE_COLUMNS)
            values.update(loci=loci, Gene=gene, RF_Score=score)
            rows.append(tuple(values[c] for c in LOCUS_GENE_COLUMNS) + (direct, secondary))
    schema = ("loci bigint, Gene string, Training_Score double, RF_Score double, LocusName string, "
              "rsID_LEAD_SNP string, CP_LEADSNP string, CPs string, Source string, Type string, "
              "minTRAIT string, GTEx_signif_sexbias string, min_pvalue double, GPrior_Score double, "
              "ToppGene_Score double, Mantis_probability double, direct_PPI_count bigint, "
              "secondary_PPI_count bigint")
    return spark.createDataFrame(rows, schema)


def _r(x):
    return None if x is None else round(x, 6) + 0.0


def test_selected_rows_and_tiers(annotated):
    got = {(r.loci, r.Gene, r.tier) for r in sel.select_genes(annotated).collect()}
    assert got == EXPECTED


def test_locus_statistics(annotated):
    stats = cand.locus_statistics(annotated).join(cand.locus_iqr(annotated), cand.LOCUS_KEY, "left").select(cand.loci_from_key(), "*").collect()
    got = {r.loci: (_r(r.AvgScore_Per_Locus), _r(r.Variance_Per_Locus), _r(r.SD_Per_Locus),
                    _r(r.Upper_SD_Threshold), _r(r.IQR_Per_Locus), _r(r.Avg_TopGene_Diff_Per_Locus))
           for r in stats}
    assert got == STATISTICS


def test_funnel(annotated):
    row = sel.selection_funnel(sel.flag_candidates(annotated)).first().asDict()
    assert row == {"tied_loci": 1, "tier1_genes": 4, "tier2_genes": 2, "tier3_loci": 6,
                   "to_secondary_loci": 2, "by_direct_loci": 4}


def test_direct_stage_outcome(annotated):
    got = {(r.loci, r.Gene, r.settled) for r in sel.direct_stage_outcome(sel.flag_candidates(annotated)).collect()}
    assert {(loci, settled) for loci, _, settled in got} == {
        (5, True), (6, False), (7, True), (9, True), (11, True), (616, False)}
    assert {g for loci, g, _ in got if loci == 616} == {"MTHFR", "NPPA", "NPPB", "CLCN6"}


def test_histogram(annotated):
    report = summ.selection_report(annotated)
    hist = summ.score_histogram(report, "RF Score").collect()
    assert len(hist) == 30
    assert sum(r["count"] for r in hist) == 13
    assert {r.bin: r["count"] for r in hist if r["count"]} == {
        0: 3, 7: 1, 10: 1, 14: 1, 18: 1, 21: 2, 23: 1, 25: 1, 27: 1, 29: 1}
    first = min(hist, key=lambda r: r.bin)
    assert round(first.upper - first.lower, 9) == round(0.8 / 29, 9)
    assert round(first.lower, 6) == 0.096552


def test_report_columns_and_order(annotated):
    report = summ.selection_report(annotated)
    assert report.columns[:5] == ["Loci", "Gene", "RF Score", "Training_Score", "LocusGene(s)"]
    assert len(report.columns) == 25
    rows = report.collect()
    assert [r.Loci for r in rows] == sorted(r.Loci for r in rows)
    assert rows[-1]["LocusGene(s)"] == "CLCN6, MTHFR, NPPA, NPPB, x1, x2"
