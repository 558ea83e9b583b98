"""Links among selected genes against every possible pick."""

import itertools

import pytest

from locuspick.operators.random_picks import links_against_chance
from locuspick.plans import follow_up as fu
from tests.oracle import data_dir

# Made-up loci: B lies in two of them, F in a locus that selects all, and locus 4 selects nothing.
CANDIDATES = {1: "ABCD", 2: "BEG", 3: "F", 4: "HI", None: "JK"}
SELECTED = {1: "AB", 2: "E", 3: "F", None: "J"}
LINKS = ["AB", "AE", "BF", "CD", "EF", "FJ", "GK", "AH", "BE", "DK", "BB", "XA"]


def _frame(spark, places):
    return spark.createDataFrame([(locus, gene) for locus, genes in places.items() for gene in genes * 2], "loci long, Gene string")


def test_chance_matches_every_possible_pick(spark):
    pairs = spark.createDataFrame([p for a, b in LINKS for p in {(a, b), (b, a)}], "Gene string, neighbour string")
    got = links_against_chance(_frame(spark, CANDIDATES), _frame(spark, SELECTED), pairs).collect()
    count = lambda genes: sum(a != b and a in genes and b in genes for a, b in LINKS)
    picks = [count(set().union(*pick)) for pick in itertools.product(
        *[list(itertools.combinations(CANDIDATES[locus], len(genes))) for locus, genes in SELECTED.items()])]
    links = count(set("ABEFJ"))
    assert len(got) == 1 and (got[0].selected_genes, got[0].links) == (5, links)
    assert got[0].expected_links == pytest.approx(sum(picks) / len(picks))
    assert abs(got[0].p_value - sum(n >= links for n in picks) / len(picks)) <= 0.02


def test_nothing_selected_or_everything(spark):
    pairs = spark.createDataFrame([p for a, b in LINKS for p in {(a, b), (b, a)}], "Gene string, neighbour string")
    candidates = _frame(spark, CANDIDATES)
    none = links_against_chance(candidates, candidates.limit(0), pairs).collect()
    assert [tuple(r) for r in none] == [(0, 0, 0.0, 1.0)]
    every = links_against_chance(candidates, candidates, pairs).first()
    assert every.expected_links == every.links and every.p_value == 1
    assert fu.selected_links_against_chance(spark, data_dir("odd")).count() == 1
