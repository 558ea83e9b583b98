"""One network for all evidence levels, on a hand-worked case."""

from locuspick.operators import network as net
from locuspick.operators import seeds as sd
from tests.tables import link_row
from locuspick.sources.schemas import PROTEIN_LINKS

LEVELS = (0, 150, 400, 700, 900)


def test_pairs_and_counts_of_every_level(spark):
    p = {g: f"9606.P{g}" for g in "ABCDE"}
    links = [link_row(p["A"], p["B"], 100), link_row(p["A"], p["B"], 0, 399), link_row(p["B"], p["A"], 0, 0, 700),  # A-B reaches 700
             link_row(p["B"], p["C"], 950), link_row(p["C"], p["D"], 149), link_row(p["D"], p["E"], 400),
             link_row(p["A"], p["E"], None, 990), link_row(p["A"], p["D"])]  # an unknown best channel, and no evidence
    mapping = spark.createDataFrame([(g, i) for g, i in p.items()], "Gene string, STRING_id string")
    pairs = net.levelled_pairs(spark.createDataFrame(links, PROTEIN_LINKS), mapping, LEVELS)
    got = {(r.Gene, r.neighbour): (r.level, r.rows) for r in pairs.collect()}
    assert got["A", "B"] == (700, [2, 1, 0, 0, 0]) and got["B", "A"] == (700, [1, 1, 1, 1, 0])
    assert {k: v[0] for k, v in got.items() if k[0] < k[1]} == {("A", "B"): 700, ("B", "C"): 900, ("C", "D"): 0, ("D", "E"): 400, ("A", "E"): 0}
    assert all(got[b, a][0] == level for (a, b), (level, _) in got.items())

    seeds = spark.createDataFrame([("C",), ("E",), ("E",)], "Gene string")
    counts = {(r.min_evidence, r.Gene): (r.direct_PPI_count, r.secondary_PPI_count) for r in sd.gene_counts_by_level(pairs, seeds, LEVELS).collect()}
    # Without a threshold B, D and A touch seeds; at 150 A-E and C-D are gone; at 700 D-E is gone too.
    assert [counts[v, "A"] for v in LEVELS] == [(1, 1), (0, 1), (0, 1), (0, 1), (0, 0)]
    assert [counts[v, "B"] for v in LEVELS] == [(1, 1), (1, 0), (1, 0), (1, 0), (1, 0)]
    assert [counts[v, "C"] for v in LEVELS] == [(0, 2), (0, 1), (0, 1), (0, 1), (0, 1)]
    assert [counts[v, "D"] for v in LEVELS] == [(2, 0), (1, 0), (1, 0), (0, 0), (0, 0)]
    for level in LEVELS:
        own = pairs.where(f"level >= {level}").select("Gene", "neighbour")
        alone = {r.Gene: (r.direct_PPI_count, r.secondary_PPI_count) for r in sd.gene_counts(own, seeds).collect()}
        assert {g: n for (v, g), n in counts.items() if v == level and any(n)} == {g: n for g, n in alone.items() if any(n)}
