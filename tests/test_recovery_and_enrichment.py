"""Hidden-label recovery and link enrichment against direct calculation from their definitions."""

import collections
import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from locuspick.operators.enrichment import tail_probability
from locuspick.plans import network as netp, selection as selp
from tests.oracle import data_dir


@pytest.fixture(scope="module")
def network(spark):
    base = data_dir("odd")
    adjacency = collections.defaultdict(set)
    for r in netp.interactor_pairs(spark, base).collect():
        adjacency[r.Gene].add(r.neighbour)
    return base, adjacency, {r.Gene for r in selp.seed_genes(spark, base).collect()}


def _chance(drawn, hits, seeds, genes):
    ways = sum(math.comb(seeds, i) * math.comb(genes - seeds, drawn - i) for i in range(hits, min(drawn, seeds) + 1))
    return float(Fraction(ways, math.comb(genes, drawn)))


def test_tail_probability_at_its_edges(spark):
    cases = [(3, 0), (3, 3), (5, 1), (10, 4), (10, 10), (8, 2), (400, 60), (400, 1), (500, 100), (1000, 100)]
    frame = spark.createDataFrame(cases, "drawn long, hits long")
    got = frame.select("*", tail_probability(F.col("drawn"), F.col("hits"), 100, 1000).alias("p")).collect()
    for r in got:
        assert r.p == pytest.approx(_chance(r.drawn, r.hits, 100, 1000), rel=1e-9)
