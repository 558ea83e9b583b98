"""Audits and revision jobs on small tables whose results were worked out by hand."""

import datetime as dt

import pytest

from locuspick.plans import audits as au, revisions as rv
from tests.tables import candidate_row, link_row, write_tables


def _at(hour):
    return dt.datetime(2026, 1, 5, hour, tzinfo=dt.timezone.utc)


@pytest.fixture
def revised(spark, scratch):
    second = (2, 7, "A", 0.6, None, "m1", _at(12))
    return write_tables(spark, scratch, score_revisions=[
        (1, 7, " A", 0.5, None, "m1", _at(10)), second, second,
        (3, 7, "A", 0.7, None, "m2", _at(11)),
        (4, 7, "A ", None, None, "m2", _at(12)),
        (5, None, "B", 0.1, 1.0, "m1", _at(9))])


def test_latest_revision_wins_by_time_then_by_number(spark, revised):
    rows = rv.latest_score_revisions(spark, revised).collect()
    assert {(r.loci, r.Gene, r.RF_Score, r.revision_id) for r in rows} == {(7, "A", None, 4), (None, "B", 0.1, 5)}


def test_late_revisions_are_measured_from_the_newest_seen(spark, revised):
    hour = 3_600_000_000
    assert {(r.revision_id, r.lateness_us) for r in rv.late_revisions(spark, revised).collect()} == {(3, hour), (5, 3 * hour)}


def test_only_repeated_deliveries_are_listed(spark, revised):
    assert [tuple(r) for r in rv.redelivered_revisions(spark, revised).collect()] == [(2, 2)]


def test_ambiguous_aliases_ignore_case_space_and_other_species(spark, scratch):
    base = write_tables(spark, scratch, protein_aliases=[
        ("9606.P2", " abc", "synonym"), ("9606.P1", "ABC\t", "symbol"), ("9606.P1", "abc", "synonym"),
        ("10090.P0", "abc", "symbol"), ("9606.P3", "solo", "symbol"), ("10090.P4", "solo", "symbol")])
    assert [tuple(r) for r in au.alias_ambiguity(spark, base).collect()] == [("ABC", 2, "9606.P1")]


def test_hubs_keep_every_protein_tied_with_the_twentieth(spark, scratch):
    # Seven triangles give 21 proteins with two partners each; one pair has one each.
    links = [link_row(f"9606.T{t}{a}", f"9606.T{t}{b}") for t in range(7) for a, b in ("xy", "yz", "zx")]
    links += [links[0], link_row("9606.T0y", "9606.T0x"), link_row("9606.T0x", "9606.T0x"),
              link_row("9606.Q1", "9606.Q2"), link_row("9606.Q1", "10090.Q3"), link_row("9606.Q1", "10090.Q4")]
    base = write_tables(spark, scratch, protein_links=links, protein_info=[("9606.T0x", "TRI", 10, None)])
    rows = {r.string_id: (r.partners, r.preferred_name) for r in au.hub_proteins_top20(spark, base).collect()}
    assert rows == {f"9606.T{t}{a}": (2, "TRI" if (t, a) == (0, "x") else None) for t in range(7) for a in "xyz"}


def test_one_way_links_have_no_reverse(spark, scratch):
    base = write_tables(spark, scratch, protein_links=[
        link_row("9606.A", "9606.B"), link_row("9606.B", "9606.A"), link_row("9606.A", "9606.C"),
        link_row("9606.A", "9606.C"), link_row("9606.D", "9606.D"), link_row("9606.C", "9606.A ")])
    found = {tuple(r) for r in au.one_way_links(spark, base).collect()}
    assert found == {("9606.A", "9606.C"), ("9606.C", "9606.A ")}


def test_annotations_take_the_smallest_human_identifier(spark, scratch):
    base = write_tables(
        spark, scratch,
        locus_genes=[candidate_row(1, "abc", score=0.9), candidate_row(1, "abc", score=0.9, Type="coding"),
                     candidate_row(None, "lone", score=0.2)],
        protein_aliases=[("9606.P2", "ABC", "symbol"), ("9606.P1", " Abc", "synonym"), ("10090.P0", "abc", "symbol")],
        protein_info=[("9606.P1", "ABC1", 120, "Carrier."), ("9606.P2", "ABC2", 90, None)])
    rows = {tuple(r) for r in au.selected_gene_annotations(spark, base).collect()}
    assert rows == {(1, "abc", "9606.P1", "ABC1", 120, "Carrier."), (None, "lone", None, None, None, None)}
