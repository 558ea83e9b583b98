"""Counts of the text profile against matching whole texts in plain Python."""

import random
import re

import pytest

from locuspick.operators import text_profile as tp


@pytest.mark.parametrize("odd", [[], ["A.C"], [""], ["A, B", "C+"]])
def test_direct_counts_equal_matching_whole_texts(spark, odd):
    # Made-up symbols of three letters, so that they hold and follow one another often.
    chosen = random.Random(len(odd))
    symbols = ["".join(chosen.choice("ABC") for _ in range(chosen.randint(1, 5))) for _ in range(60)]
    lists = {g: list(dict.fromkeys(chosen.choice(symbols) + chosen.choice(["", "", " B", ",A"]) for _ in range(9))) for g in set(symbols[:40])}
    seeds = symbols[20:29] + odd
    rows = [(g, 0.0) for g in symbols] + [(g, 1.0) for g in seeds]
    got = tp.text_counts(spark.createDataFrame(rows, "Gene string, Training_Score double"),
                         spark.createDataFrame(list(lists.items()), "Gene string, interactors array<string>")).collect()
    pattern = re.compile("|".join(sorted(seeds)))
    seed_items = {i for s in seeds for i in lists.get(s, [None])}
    assert len(got) == len({g for g, _ in rows})
    for r in got:
        items = lists.get(r.Gene)
        text = ", ".join(items or [])
        # An empty symbol comes first in the pattern and matches at every place.
        found = len(text) + 1 if "" in odd else len(pattern.findall(text))
        assert r.direct_PPI_count == (found if items else 0), r.Gene
        copies = sum(g == r.Gene for g, _ in rows)
        assert r.secondary_PPI_count == copies * sum(i in seed_items for i in items or [None]), r.Gene


def test_repeats_are_not_written_out(spark):
    rows = [("p1", 1, "A", "B", 10 ** 10), ("p2", 2, "A", "DNA", 2), ("p3", 3, "A", "C", 5), ("p4", 4, "A", "E", 1), ("p5", 5, "F", "A", 1)]
    edges = spark.createDataFrame(rows, "protein1 string, ord long, Gene1 string, Gene2 string, reps long")
    got = {r.Gene: r.interactors for r in tp.text_interactor_lists(edges).collect()}
    assert got["A"] == ["F,B", "B", "D D C", "C", "E"]
    assert got["B"] == ["A", "A,NA"]
