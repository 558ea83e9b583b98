"""Iterative graph jobs against plain-Python searches; approximate and learned outputs against their promises."""

import collections
import math
from locuspick.operators import graph
from locuspick.operators import seeds as sd
from locuspick.plans import audits as aup, network as netp
from tests.oracle import data_dir, duckdb_result

SCALE = "odd"


def _adjacency(spark, base):
    adj = collections.defaultdict(set)
    for r in netp.interactor_pairs(spark, base).collect():
        adj[r.Gene].add(r.neighbour)
    return adj


def test_approximate_partner_counts_within_five_percent(spark):
    base = data_dir(SCALE)
    exact = dict(duckdb_result(aup.EXACT_PARTNER_COUNTS_SQL, base)[1])
    got = {r.string_id: r.partners_approx for r in aup.approx_partner_counts(spark, base).collect()}
    assert set(exact) == set(got)
    for protein, count in exact.items():
        assert abs(got[protein] - count) <= 0.05 * count


def _network(spark, links):
    both = sorted({(a, b) for a, b in links} | {(b, a) for a, b in links})
    return spark.createDataFrame(both, "Gene string, neighbour string")


def test_long_chain_and_self_link(spark):
    genes = [f"G{i:02d}" for i in range(14)]
    pairs = _network(spark, [*zip(genes, genes[1:]), ("LONER", "LONER")])
    parts = {r.Gene: (r.component, r.size) for r in graph.connected_components(pairs).collect()}
    assert parts == {g: ("G00", 14) for g in genes} | {"LONER": ("LONER", 1)}
    hops = graph.seed_hop_distance(pairs, spark.createDataFrame([("G00",)], "Gene string"))
    assert {r.Gene: r.hops for r in hops.collect()} == {g: i for i, g in enumerate(genes)}


def test_walk_matches_the_linear_system(spark):
    links = [("A", "B"), ("B", "C"), ("C", "A"), ("C", "D"), ("X", "Y")]
    pairs = _network(spark, links)
    got = {r.Gene: (r.is_seed, r.visit_share)
           for r in graph.random_walk_with_restart(pairs, spark.createDataFrame([("A",), ("NONE",)], "Gene string"), 0.3, 1e-3).collect()}
    near = collections.defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    share = dict.fromkeys(near, 0.0)
    for _ in range(300):
        share = {g: 0.3 * (g == "A") + 0.7 * sum(share[h] / len(near[h]) for h in near[g]) for g in near}
    assert set(got) == set(near) and got["X"] == (False, 0.0) and got["A"][0]
    for gene, exact in share.items():
        assert abs(got[gene][1] - exact) <= 1e-3 * exact


def test_own_label_leaves_own_features_unchanged(spark):
    pairs = _network(spark, [("A", "B"), ("B", "C"), ("A", "D"), ("D", "E")])
    count = lambda seeds: {r.Gene: (r.direct_PPI_count, r.secondary_PPI_count) for r in sd.counts_without_own_label(
        pairs, spark.createDataFrame([(s,) for s in seeds], "Gene string")).collect()}
    with_a, without_a = count(["A", "C"]), count(["C"])
    assert with_a["A"] == without_a["A"] == (0, 1)
    assert with_a["C"] == (0, 1)
