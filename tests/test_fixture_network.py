"""A hand-sized network with known neighbour lists and counts, in both profiles.

Genes ACE, BACE1, LMNA, NPPA, TP53 and SOLO map to P1..P6; ORPHAN and P9 are
unmapped.  ACE and SOLO are seeds; TP53 sits in two loci.  The symbols are
real gene names, but the links, scores and labels are made up for the test.
"""

import pytest

from locuspick.plans import network as netp
from locuspick.plans import selection as selp
from locuspick.plans import text_profile as txp
from tests.tables import candidate_row, link_row, write_tables

GENES = ["ACE", "BACE1", "LMNA", "NPPA", "TP53", "SOLO", "ORPHAN"]
ALIASES = [(f"9606.P{i}", g, "symbol") for i, g in enumerate(GENES[:6], start=1)]
UNDIRECTED = [
    ("P1", "P3", 200, 0, 0), ("P1", "P4", 0, 400, 0), ("P1", "P9", 0, 900, 0),
    ("P2", "P4", 0, 0, 0), ("P2", "P5", 0, 0, 900), ("P3", "P5", 62, 0, 0), ("P4", "P5", 0, 150, 0),
]
LINKS = sorted([link_row(f"9606.{a}", f"9606.{b}", c, e, d) for a, b, c, e, d in UNDIRECTED]
               + [link_row(f"9606.{b}", f"9606.{a}", c, e, d) for a, b, c, e, d in UNDIRECTED])
CANDIDATES = [
    candidate_row(1, "ACE", 1.0, 0.9), candidate_row(1, "NPPA", None, 0.6),
    candidate_row(2, "LMNA", None, 0.5), candidate_row(2, "TP53", None, 0.5),
    candidate_row(3, "BACE1", None, 0.4), candidate_row(3, "TP53", None, 0.5),
    candidate_row(4, "ORPHAN", None, 0.2), candidate_row(4, "SOLO", 1.0, 0.2),
]


@pytest.fixture(scope="module")
def fixture_a(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("fixture_a"))
    return write_tables(spark, folder, gene_list=[(g,) for g in GENES], protein_aliases=ALIASES,
                        protein_links=LINKS, locus_genes=CANDIDATES)


@pytest.fixture(scope="module")
def fixture_a_repeated(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("fixture_a6"))
    return write_tables(spark, folder, gene_list=[(g,) for g in GENES], protein_aliases=ALIASES,
                        protein_links=LINKS,
                        locus_genes=CANDIDATES + [candidate_row(5, "ORPHAN", None, 0.3)])


def _as_dict(df, key, *values):
    return {r[key]: tuple(r[v] for v in values) for r in df.collect()}


def test_exact_lists(spark, fixture_a):
    lists = _as_dict(netp.build_interactor_lists(spark, fixture_a), "Gene", "interactors")
    assert lists == {"ACE": (["LMNA", "NPPA"],), "BACE1": (["TP53"],), "LMNA": (["ACE", "TP53"],),
                     "NPPA": (["ACE", "TP53"],), "TP53": (["BACE1", "LMNA", "NPPA"],)}


def test_labelled_edges_keep_ten_rows_or_eight_at_150(spark, fixture_a):
    assert netp.labelled_edges(spark, fixture_a).count() == 10
    assert netp.labelled_edges_min150(spark, fixture_a).count() == 8


def test_exact_counts(spark, fixture_a):
    direct = _as_dict(selp.direct_seed_counts(spark, fixture_a), "Gene", "direct_PPI_count")
    secondary = _as_dict(selp.secondary_seed_counts(spark, fixture_a), "Gene", "secondary_PPI_count")
    got = {g: (direct[g][0], secondary[g][0]) for g in direct}
    assert got == {"ACE": (0, 2), "BACE1": (0, 0), "LMNA": (1, 0), "NPPA": (1, 0), "TP53": (0, 2),
                   "ORPHAN": (0, 0), "SOLO": (0, 0)}


def test_exact_secondary_count_at_150(spark, fixture_a):
    lists = _as_dict(netp.build_interactor_lists_min150(spark, fixture_a), "Gene", "interactors")
    assert lists["TP53"] == (["BACE1", "NPPA"],)
    assert "LMNA" in lists and lists["LMNA"] == (["ACE"],)


def test_text_profile_lists(spark, fixture_a):
    lists = {r.Gene: ", ".join(r.interactors)
             for r in txp.build_interactor_lists_as_written(spark, fixture_a).collect()}
    assert lists == {"ACE": "LM NPPA,LM NPPA", "BACE1": "TP53,TP53", "LMNA": "ACE, TP53,ACE, TP53",
                     "NPPA": "ACE, TP53,ACE, TP53", "TP53": "BACE1, LM NPPA,BACE1, LM NPPA"}


def test_text_profile_counts(spark, fixture_a):
    direct = _as_dict(txp.direct_seed_counts_as_written(spark, fixture_a), "Gene", "direct_PPI_count")
    secondary = _as_dict(txp.secondary_seed_counts_as_written(spark, fixture_a), "Gene", "secondary_PPI_count")
    got = {g: (direct[g][0], secondary[g][0]) for g in direct}
    assert got == {"ACE": (0, 1), "BACE1": (0, 0), "LMNA": (2, 0), "NPPA": (2, 0), "TP53": (2, 0),
                   "ORPHAN": (0, 1), "SOLO": (0, 1)}


def test_text_profile_multiplies_repeated_rows(spark, fixture_a_repeated):
    secondary = _as_dict(txp.secondary_seed_counts_as_written(spark, fixture_a_repeated), "Gene",
                         "secondary_PPI_count")
    exact = _as_dict(selp.secondary_seed_counts(spark, fixture_a_repeated), "Gene", "secondary_PPI_count")
    assert secondary["ORPHAN"] == (2,)
    assert exact["ORPHAN"] == (0,)


def test_count_differences_list_the_diverging_genes(spark, fixture_a):
    genes = {r.Gene for r in txp.as_written_count_differences(spark, fixture_a).collect()}
    assert genes == {"ACE", "LMNA", "NPPA", "TP53", "ORPHAN", "SOLO"}


def test_channels_choose_the_evidence(spark, fixture_a):
    from locuspick.operators import network as net
    from locuspick.sources.tables import Inputs
    inp = Inputs(spark, fixture_a)
    mapping = net.map_genes(net.listed_genes(inp.gene_list), inp.protein_aliases)
    pairs = net.interactor_pairs(inp.protein_links, mapping, channels=("database",))
    assert {(r.Gene, r.neighbour) for r in pairs.collect()} == {("BACE1", "TP53"), ("TP53", "BACE1")}
    edges = net.label_edges(inp.protein_links, mapping, channels=("coexpression",))
    assert edges.columns[-1] == "coexpression" and edges.count() == 4


def test_symbol_listed_twice_repeats_its_items(spark, scratch):
    write_tables(spark, scratch, gene_list=[(g,) for g in [*GENES, "LMNA"]], protein_aliases=ALIASES,
                 protein_links=LINKS, locus_genes=CANDIDATES)
    mapping = txp.tp.text_mapping(spark.read.parquet(f"{scratch}/gene_list.parquet"),
                                  spark.read.parquet(f"{scratch}/protein_aliases.parquet"))
    edges = txp.tp.text_edges(spark.read.parquet(f"{scratch}/protein_links.parquet"), mapping)
    text = txp.tp._side_text(edges, "Gene1", "Gene2", "text").where("Gene = 'ACE'").first()["text"]
    # "LMNA, LMNA, NPPA" with every "NA," removed.
    assert text == "LM LM NPPA"
