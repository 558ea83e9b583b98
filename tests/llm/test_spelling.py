"""Spelling variants against comparing every pair of words, on small made-up vocabularies."""

import random

import pytest

from locuspick.llm import spelling


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _expected(counts):
    near = {w: sorted((-n, v) for v, n in counts.items() if v and _near(w, v)) for w in counts if w}
    form = {w: found[0][1] for w, found in near.items() if found and -found[0][0] >= 10 * counts[w]}
    out = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(near.get(w, ())), counts.get(form.get(w))))
    return out


@pytest.mark.parametrize("turns", [1, 3])
def test_equals_comparing_all_words(spark, monkeypatch, turns):
    chosen = random.Random(turns)
    words = {"".join(chosen.choice("abé") for _ in range(chosen.randint(1, 8))) for _ in range(500)} | {"straße", "strase", "a" * 3000, "a" * 2999}
    counts = {w: int(10 ** chosen.uniform(0.3, 5)) for w in sorted(words)} | {"": 7}
    monkeypatch.setattr(spelling, "FILTER_WORDS", len(counts) // turns + 1)
    monkeypatch.setattr(spelling, "BATCH_EDITS", 100)
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(got) == len(counts) and {tuple(r) for r in got} == _expected(counts)
    assert any(r.form and r.root != r.form for r in got)


def test_words_of_odd_texts(spark):
    texts = ["Überall überall ÜBERALL", None, "", "well-known Überall1 überalle", "überall\nüberall " * 2000, "x" * 9 + " " + "X" * 9, "kürzer kürzer"]
    docs = spark.createDataFrame([(t, 1, "w") for t in texts], "text string, n int, word string")
    # Only A-Z has its case folded, so "Ü" stays apart from "ü".
    got = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert got == {"überall": 4001, "Überall": 3, "xxxxxxxxx": 2}
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0
