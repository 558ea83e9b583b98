"""Each pipeline stage on small made-up documents: nulls, empty and long texts, copies and clashing columns."""

import random

import pytest

import corpus_pipeline

# Extra columns named like those that the operators add themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, row string, node int, key int, "
          "digest string, size int, copy int, id long, bands int, component string, place int, failed int")
EXTRA = ("r", 1, 2, "d", 3, 4, 5, 6, "c", 7, 8)


def _prose(seed, n):
    chosen = random.Random(seed)
    return " ".join(f"word{chosen.randrange(5000)}" for _ in range(n))


GOOD = _prose(1, 90)
# The key is made up for the test.
SECRET = _prose(2, 80) + ' token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" ' + _prose(3, 20)
DOCUMENTS = [(1, GOOD, "en", "a"), (2, GOOD, "en", "b"), (3, GOOD.replace("word1 ", "other "), None, None), (4, SECRET, "en", "a"),
             (5, _prose(4, 30_000), "de", "b"), (6, None, None, None), (7, "", "en", "a"), (8, "too short", "en", "a"),
             (9, "same words again " * 40, "en", "c"), (10, _prose(5, 60) + "\n" + _prose(6, 60), None, "c")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*d, len(d[1]) if d[1] is not None else None, *EXTRA) for d in DOCUMENTS]
    rows.append((12, _prose(7, 70), *[None] * (len(EXTRA) + 3)))
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_stages_in_order(spark, docs, scratch):
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, scratch)
        out.write.parquet(f"{scratch}/{len(kept)}")
        result = spark.read.parquet(f"{scratch}/{len(kept)}")
        if name != "tokens":
            assert result.columns == docs.columns, name
        docs, kept[name] = result, result.collect()
    ids = {name: sorted({r.doc_id for r in rows}) for name, rows in kept.items()}
    assert ids["quality rules"] == [1, 2, 3, 4, 5, 10, 12]
    assert ids["near duplicates"] == ids["secrets"] == [1, 4, 5, 10, 12]
    assert set(ids["source mix"]) <= set(ids["secrets"]) and ids["tokens"] == ids["source mix"]
    clean = {r.doc_id: r for r in kept["secrets"]}
    assert "9f86d081" not in clean[4].text and "[secret]" in clean[4].text and clean[4].n_chars == len(clean[4].text)
    assert clean[5].text == DOCUMENTS[4][1] and clean[1].text == GOOD
    assert all(r.n_tokens == len(r.ids) > 0 for r in kept["tokens"])


def test_every_stage_takes_odd_and_empty_tables(spark, docs, scratch):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), scratch).count() == 0, name
        rows = stage(spark, docs.unionByName(docs), scratch).collect()
        assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.collect()}, name


def test_stages_pass_few_documents_at_once(spark, scratch, monkeypatch):
    name = corpus_pipeline.BATCH_SETTING
    before, seen = spark.conf.get(name), []

    def stage(spark, docs, sf_dir):
        seen.append(spark.conf.get(name))
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", stage), ("second", stage)])
    spark.range(3).selectExpr("id AS doc_id", "'some text' AS text").write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 3
    assert seen == [str(corpus_pipeline.BATCH_DOCUMENTS)] * 2 and spark.conf.get(name) == before
