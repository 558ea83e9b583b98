"""Random candidate sets: the Spark selection equals the tier-by-tier model, whatever the row order."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from locuspick.operators import selection as sel
from tests import brute

SCHEMA = ("loci bigint, Gene string, RF_Score double, Training_Score double, "
          "direct_PPI_count bigint, secondary_PPI_count bigint")

score = st.one_of(st.none(), st.sampled_from([0.1, 0.2, 0.25, 0.3, 0.5, 0.7, 0.75, 0.8, 0.9]),
                  st.integers(0, 1200).map(lambda v: v / 1000))
row = st.tuples(st.one_of(st.none(), st.integers(1, 6)), st.sampled_from("ABCDEFGH"), score,
                st.integers(0, 3), st.integers(0, 3))


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(row, min_size=1, max_size=40), partitions=st.integers(1, 5))
def test_selection_matches_model(spark, rows, partitions):
    df = spark.createDataFrame([(l, g, s, None, d, e) for l, g, s, d, e in rows], SCHEMA).repartition(partitions)
    got = sorted(((r.loci, r.Gene, r.RF_Score, r.direct_PPI_count, r.secondary_PPI_count, r.tier)
                  for r in sel.select_genes(df).collect()), key=repr)
    assert got == brute.select(rows)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(row, min_size=1, max_size=40))
def test_every_scored_locus_selects_from_one_tier(spark, rows):
    df = spark.createDataFrame([(l, g, s, None, d, e) for l, g, s, d, e in rows], SCHEMA)
    chosen = sel.select_genes(df).collect()
    tiers = {}
    for r in chosen:
        tiers.setdefault(r.loci, set()).add(r.tier)
    assert all(len(t) == 1 for t in tiers.values())
    scored = {l for l, _, s, _, _ in rows if s is not None}
    assert scored <= set(tiers)
    funnel = sel.selection_funnel(sel.flag_candidates(df)).first()
    assert funnel.tier3_loci == funnel.to_secondary_loci + funnel.by_direct_loci


def test_huge_scores_fall_back_to_doubles(spark):
    # Scores far outside the usual 0-1.2 range: the exact integers overflow 38 digits.
    rows = [(1, "A", 4e14, None, 0, 0), (1, "B", 1e14, None, 0, 0), (1, "C", 1e14, None, 0, 0),
            (1, "D", 1e14, None, 0, 0), (2, "E", 3e14, None, 1, 0), (2, "F", 2.9e14, None, 0, 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.loci, r.Gene, r.tier) for r in sel.select_genes(df).collect()}
    assert got == {(1, "A", 1), (2, "E", 2)}
