"""Quartiles found from a bracket must equal those of all scores in order."""

import numpy as np

from locuspick.operators import candidates as cand


def test_exact_for_loci_of_any_size(spark):
    random = np.random.default_rng(5)
    scores = {None: random.random(9000), 1: np.round(random.random(6000), 2), 2: np.full(40, 0.5), 3: [0.7], 4: [0.1, -0.4], 5: [None, None],
              6: np.concatenate([np.zeros(1500), random.random(500) ** 9])}
    rows = [(locus, None if x is None else float(x)) for locus, xs in scores.items() for x in xs] + [(4, None)]
    got = (cand.locus_iqr(spark.createDataFrame(rows, "loci long, RF_Score double")).select(cand.loci_from_key(), "IQR_Per_Locus").collect())
    expected = {k: np.subtract(*np.quantile(np.array(xs), [0.75, 0.25])) for k, xs in scores.items() if k != 5}
    assert {r.loci for r in got} == set(expected)
    assert all(abs(r.IQR_Per_Locus - expected[r.loci]) < 1e-12 for r in got)


def test_only_large_loci_are_bracketed(spark):
    rows = [(locus, float(x)) for locus in range(300) for x in range(3)] + [(None, float(x)) for x in range(2500)]
    scores = cand.with_locus_key(spark.createDataFrame(rows, "loci long, x double"))
    brackets = cand.quartile_brackets(scores).select(cand.loci_from_key(), "part").collect()
    assert sorted((r.loci, r.part) for r in brackets) == [(None, part) for part in range(cand.QUARTILE_PARTS)]
