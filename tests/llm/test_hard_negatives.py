"""Hard negatives against comparing every pair, on small made-up vectors."""

import numpy as np
import pytest

from locuspick.llm import hardnegatives as hn


def _by_brute_force(rows, anchors):
    out = set()
    score = lambda a, b: sum(int(x) * int(y) for x, y in zip(a, b))
    for key in anchors:
        label, vector = rows[key]
        scored = sorted((-score(vector, v), i, other) for i, (other, v) in rows.items() if i != key)
        for least, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(-s, i) for s, i, other in scored if other != label and 30 * -least <= 100 * -s <= 90 * -least][:10]
            out |= {(key, positive, rank, i, -least, s) for rank, (s, i) in enumerate(inside, 1)}
    return out


@pytest.mark.parametrize("grouped", [True, False])
def test_equals_comparing_all_rows(spark, monkeypatch, grouped):
    for name, value in (("CELL_ROWS", 10), ("PART_ROWS", 40), ("SLICE_ANCHORS", 7), ("FIT_VALUES", 800)):
        monkeypatch.setattr(hn, name, value)
    random = np.random.default_rng(3)
    vectors = random.normal(size=(600, 8)) / 3
    if grouped:
        vectors = vectors[random.integers(0, 12, 600)] + vectors / 9
    vectors[40:200] = vectors[40]  # many equal rows, whose ties the ids break
    labels = random.integers(0, 4, 600)
    labels[7] = 9  # the only row of its label has no positives
    table = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1), (901, [float("nan")] * 8, 1), (902, [1.0, None] * 4, 1), (903, [1.0] * 8, None), (904, [1.0] * 3, 1), (None, [1.0] * 8, 1),
           (905, [0.0] * 8, 1), table[50], table[60]]
    rows = hn.whole_vectors(spark.createDataFrame(table + odd, "vec_id long, embedding array<double>, label int"), "vec_id", "embedding", "label")
    expected = {i: (k, np.floor(256 * np.array(v))) for i, v, k in table} | {905: (1, np.zeros(8))}
    assert rows.count() == len(expected)
    got = hn.mine(rows, rows.where("id % 20 = 0 OR id IN (7, 905)")).collect()
    assert len(got) > 500
    assert {tuple(r) for r in got} == _by_brute_force(expected, [i for i in expected if i % 20 == 0 or i in (7, 905)]) and len(set(got)) == len(got)
    assert hn.mine(rows.limit(0), rows.limit(0)).count() == 0


def test_cells_come_by_falling_bounds_and_stop_early():
    random = np.random.default_rng(4)
    left, right = random.normal(size=9), random.normal(size=5)
    cells = list(hn.cells_by_bound(left, right))
    bounds = [bound for _, _, bound in cells]
    assert bounds == sorted(bounds, reverse=True) and len({(i, j) for i, j, _ in cells}) == 45
    points = np.repeat(np.eye(8) * 500, 20, axis=0)
    index = hn.Index([], [], None)
    index.centres = [hn.codebook(half, 5) for half in index.halves(points)]
    index.reach = [np.zeros(5), np.zeros(5)]
    assert 0 < len(index.visited(points[0], 100_000)) < 25
