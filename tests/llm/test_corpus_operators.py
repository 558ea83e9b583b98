"""Operators across documents, against brute force on small made-up rows, odd ones included."""

import base64
import collections
import gzip
import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from locuspick.llm import maxent, mixture, neardup, neighbours, warc
from tests.oracle import data_dir


def _prose(seed, n=120):
    chosen = random.Random(seed)
    return [f"w{chosen.randrange(3000)}" for _ in range(n)]


def _edited(words, places):
    return " ".join("changed" if i in places else w for i, w in enumerate(words))


def test_near_duplicates_and_their_first_document(spark):
    base, other = _prose(1), _prose(2)
    rows = [(7, " ".join(base)), (3, _edited(base, {60})), (9, _edited(base, {0, 119})), (4, " ".join(other)), (5, " ".join(other)),
            (6, _edited(other, set(range(0, 120, 6)))), (8, None), (10, None), (11, ""), (12, "two words"), (13, "two words"), (13, "two words"),
            (None, "alone and without a key"), (14, " ".join(base * 40))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")
    kept = neardup.keep_first_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([3, 4, 6, 8, 10, 11, 12, None, 14], key=str)
    assert neardup.keep_first_of_each_class(docs.limit(0)).count() == 0


def test_large_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_MEMBERS", 8)
    base = _prose(3, 200)
    docs = spark.createDataFrame([(i, _edited(base, {i})) for i in range(60)], "doc_id long, text string")
    assert {r.class_id for r in neardup.near_duplicate_classes(docs).collect()} == {0}


def test_classes_hold_every_link_of_a_bucket(spark):
    # Made-up copies of one text, each with edits of its own, so that similarities lie around the bound.
    random_, base = random.Random(4), _prose(6, 300)
    texts = [_edited(base, set(random_.sample(range(300), random_.choice([4, 5])))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    frequent = neardup.frequent_shingles(docs, "text")
    rows, keys, times, _ = neardup.shingles(pa.array(texts))
    weights = neardup.tf_idf(keys, times, frequent)
    sets = [(keys[rows == i], weights[rows == i]) for i in range(len(texts))]
    expected = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if expected[a] != expected[b] and max(neardup.similarities(*sets[a], *sets[b])) >= neardup.MIN_SIMILARITY:
                low, high = sorted((expected[a], expected[b]))
                expected = [low if c == high else c for c in expected]
    assert 1 < len(set(expected)) < len(texts)
    assert {r.class_id for r in neardup.near_duplicate_classes(docs).collect()} == set(expected)


@pytest.mark.parametrize("share, slices", [(0.001, 40), (0.4, 4), (0.4, 1)])
def test_frequent_shingles_are_counted_in_every_document(spark, monkeypatch, share, slices):
    monkeypatch.setattr(neardup, "FREQUENT_SHARE", share)
    # Made-up texts of their own words and some of ten common phrases, each more often towards one end of the table.
    random_ = random.Random(8)
    phrases = [" ".join(f"p{i}w{j}" for j in range(5)) for i in range(10)]
    texts = [" ".join(_prose(100 + d, 20) + [p for i, p in enumerate(phrases) if random_.random() < (d if i % 2 else 40 - d) / 40])
             for d in range(40)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize([(t,) for t in texts], slices), "text string")
    counts = collections.Counter(neardup.shingles(pa.array(texts))[1].tolist())
    least = max(2, share * 40)
    keys, weights = neardup.frequent_shingles(docs, "text")
    assert keys.tolist() == sorted(k for k, n in counts.items() if n >= least) and len(keys)
    expected = [max(neardup.LEAST_WEIGHT, math.log(least / share / min(counts[k], least / share)) / math.log(1 / share)) for k in keys.tolist()]
    assert weights.tolist() == pytest.approx(expected)


def test_all_shingles_are_sent_in_a_fixed_number_of_rows():
    texts = pa.array([" ".join(_prose(d, 60) + _prose(999, 9)) for d in range(30)] + [None, ""])
    every = collections.Counter(neardup.shingles(texts)[1].tolist())
    sent, = neardup._dealt_shingles(iter([pa.RecordBatch.from_arrays([texts.slice(0, 7)], names=["text"]),
                                          pa.RecordBatch.from_arrays([texts.slice(7)], names=["text"])]))
    found = {}
    for row in sent.to_pylist():
        names, times = (np.frombuffer(row[c], np.uint32).tolist() for c in ("names", "times"))
        found.update({(row["bucket"] << 32) + name: n for name, n in zip(names, times, strict=True)})
    assert found == every and max(every.values()) == 30
    assert len(sent) == neardup.KEY_BUCKETS


def test_sampling_estimates_weighted_similarity():
    random_ = np.random.default_rng(5)
    keys = np.sort(random_.integers(0, 1 << 44, 900, dtype=np.uint64))
    weights = random_.choice([0.3, 1.0, 2.0], 900)
    a, b = np.arange(900) < 700, np.arange(900) >= 150
    sampler = neardup.WeightedSampler()
    one, two = (sampler.sample(np.zeros(use.sum(), np.int64), keys[use], weights[use], 1)[0] for use in (a, b))
    exact = weights[a & b].sum() / weights.sum()
    assert abs((one == two).mean() - exact) < 4 * math.sqrt(exact * (1 - exact) / neardup.SAMPLES)


@pytest.mark.parametrize("seats", [0, 1, 7, 100])
def test_seats_go_to_the_highest_quotients(seats):
    votes = np.array([530, 240, 240, 0, 91, 7])
    won = np.zeros(len(votes), dtype=int)
    for _ in range(seats):
        won[np.argmax(votes / (2 * won + 1))] += 1
    assert mixture.sainte_lague(votes, seats).tolist() == won.tolist()


def test_mix_meets_targets_and_caps(spark):
    rows = [(i, " ".join(["w"] * (i % 90)), [None, "a", "b", "b", "b", "c"][i % 6], 1) for i in range(600)] + [(7, "x y", "a", 1), (None, None, "d", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mixture.mix_sources(mixture.sized_rows(docs, docs.columns), "source", "doc_id")
    got = mixed.collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r["size"] for r in got)
    taken, target = collections.Counter(), {}
    for r in got:
        taken[r.row.source] += r.taken
        target[r.row.source] = r.target
    assert all(abs(taken[s] - t) <= 16 for s, t in target.items())
    text = mixture.taken_rows(mixed)
    assert text.columns == docs.columns and sum(len((r.text or "").split()) for r in text.collect()) == sum(taken.values())
    assert mixture.mix_sources(mixture.sized_rows(docs.limit(0), docs.columns), "source", "doc_id").count() == 0


def test_archives_read_back_from_any_split(spark):
    big = "é" * 700
    pages = [(1, "http://a/", big), (5, None, big), (3, "u", "\x1f\u008b\x08" * 900), (4, "u\nv", None), (6, "u", "small"), (7, "u", "small"), (None, "u", big)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    for split in (37, 1 << 20):
        got = {r.page_id: r for r in warc.round_trip(table, split).collect()}
        assert len(got) == len(pages)
        for key, _, html in pages:
            data = (html or "").encode()
            refers = 5 if html == big and key != 5 else None
            r = got[key]
            assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(data), hashlib.sha1(data).hexdigest(), refers)
            assert r.record_type == ("revisit" if refers else "response") and (refers or bytes(r.payload) == data)
    assert warc.round_trip(table.limit(0)).count() == 0


def test_archives_of_other_writers(spark, scratch):
    # A made-up archive as crawlers write them.  One payload is stored as it is and holds the start of a gzip member.
    http, tricky = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n", b"\x1f\x8b\x08\x00" * 5 + gzip.compress(b"WARC/1.0 no record")
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(b"whole").digest()).decode()
    records = [("warcinfo", "application/warc-fields", b"software: x\r\n", None), ("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\n\r\n", None),
               ("response", "application/http; msgtype=response", http + tricky, None), ("response", "application/http", http + b"whole", sha1),
               ("response", "application/http", http + b"cut off", sha1), ("revisit", "application/http", http, sha1), ("metadata", "text/plain", b"", "md5:abc")]
    with open(f"{scratch}/crawl.warc.gz", "wb") as out:
        for kind, content, block, digest in records:
            head = f"WARC/1.0\r\nwarc-type:{kind}\r\nContent-Type: {content}\r\nContent-Length: {len(block)}\r\n" + (f"WARC-Payload-Digest: {digest}\r\n" if digest else "")
            out.write(gzip.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n", compresslevel=0))
        size = out.tell()
    files = spark.createDataFrame([(f"file://{scratch}/crawl.warc.gz", size)], "path string, bytes long")
    for split in (50, 1 << 20):
        got = [(r.record_type, r.payload and bytes(r.payload), r.intact) for r in warc.read_archives(files, split).orderBy("offset").collect()]
        assert got == [("warcinfo", b"software: x\r\n", None), ("request", b"", None), ("response", tricky, None), ("response", b"whole", True),
                       ("response", b"cut off", False), ("revisit", None, None), ("metadata", b"", None)]


def test_model_beats_single_words_on_held_out_texts(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").selectExpr("doc_id", "text", "doc_id % 5 = 0 AS held", "1 AS score")
    model, words = maxent.train(docs.where("NOT held"))
    rows = maxent.score(docs.where("held"), model, words, ["doc_id"]).collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    none, counts = maxent.train(docs.limit(0))
    assert all(r.n_known == 0 for r in maxent.score(docs.limit(3), none, counts, ["doc_id"]).collect())


def test_choices_reach_every_word_and_add_up_to_one():
    random_ = np.random.default_rng(3)
    # One class with many words, one with a few, one with a single word, and words without a class.
    classes = random_.permutation(np.repeat([0, 1, 2, maxent.RARE, maxent.END], [5000, 9, 1, 20, 1]))
    counts = random_.integers(1, 1000, len(classes))
    paths = maxent.word_paths(classes, counts)
    model = maxent.Model(None, counts, None, classes, None, None, *paths, np.zeros((maxent.WORD_BUCKETS, maxent.WIDTH), np.float32))
    for learned in (False, True):
        if learned:
            model.word_weights = random_.normal(size=model.word_weights.shape).astype(np.float32)
        for name in (0, 1, 2):
            # Each word of the class is the third word of a text of its own, after the same two words.
            words = np.flatnonzero(classes == name)
            places = np.stack([np.full(len(words), 4), np.full(len(words), 8), words], axis=1).ravel()
            chances = np.exp(maxent.log_within_class(model, places, np.repeat(np.arange(len(words)), 3))[2::3])
            assert abs(chances.sum() - 1) < 1e-3
            if not learned:
                assert np.allclose(chances, counts[words] / counts[words].sum(), rtol=1e-3)


def test_words_of_one_class_are_told_apart_by_the_words_before(spark):
    chosen = random.Random(4)
    # Made-up language: each of 400 first words is always followed by its own second word.
    texts = [" ".join(f"a{i} b{i}" for i in (chosen.randrange(400) for _ in range(100))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model, words = maxent.train(docs.where("doc_id % 5 > 0"))
    held = maxent.score(docs.where("doc_id % 5 = 0"), model, words, ["doc_id"]).agg({"score": "sum", "n_tokens": "sum"}).first()
    # Classes alone can at best halve the doubt about each second word.
    assert held["sum(score)"] / held["sum(n_tokens)"] > -0.5 * np.log10(400) - 0.5 * np.log10(400 / maxent.WORD_CLASSES)


def test_neighbours_recall_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 100)
    # Far fewer fitted rows than vectors, so that most neighbours can only come from the curves.
    monkeypatch.setattr(neighbours, "FIT_ROWS", 150)
    fitted, fit = [], neighbours.fit
    monkeypatch.setattr(neighbours, "fit", lambda *given: fitted.append(fit(*given)) or fitted[-1])
    random_ = np.random.default_rng(1)
    centres = random_.normal(size=(12, 16))
    vectors = (centres[random_.integers(0, 12, 1500)] + 0.3 * random_.normal(size=(1500, 16))).astype(np.float32)
    vectors[50:90] = vectors[50]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, []), (None, [1.0] * 16), (5004, [1.0, None] * 8)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    usable = neighbours.usable_vectors(table, "vec_id", "embedding")
    assert usable.count() == 1500
    got = collections.defaultdict(dict)
    for r in neighbours.search(usable, usable.where("id % 10 = 0"), 20).collect():
        got[r.query_id][r.rank] = r.id
    exact = vectors.astype(np.float64)
    hits, by_curves, sample = 0, [], set(fitted[0].sample_ids.tolist())
    assert 0 < len(sample) < 300
    for query, found in got.items():
        scores = (exact * exact[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:20]
        assert sorted(found) == list(range(1, 21)) and query not in found.values()
        hits += len(set(order) & set(found.values()))
        by_curves += [i in found.values() for i in order if i not in sample]
    assert len(got) == 150 and hits >= 0.9 * 20 * 150 and np.mean(by_curves) >= 0.9
    assert neighbours.search(usable.limit(0), usable.limit(0), 20).count() == 0


def test_vectors_and_queries_meet_once_in_bounded_groups(spark):
    rows, asked = (spark.range(n).selectExpr("id", "0 AS curve", "id % 2 AS cell") for n in (400, 1000))
    blocks = neighbours._blocks(rows, 50, "parts").join(neighbours._blocks(asked, 100, "slices"), ["curve", "cell"])
    groups = [collections.defaultdict(list), collections.defaultdict(list)]
    for found, table in zip(groups, neighbours.deal(rows, asked, blocks)):
        for r in table.collect():
            found[r.cell, r.part, r.slice].append(r.id)
    assert max(map(len, groups[0].values())) < 100 and max(map(len, groups[1].values())) < 200
    met = collections.Counter((a, b) for place, ids in groups[0].items() for a in ids for b in groups[1][place])
    assert set(met.values()) == {1} and len(met) == 2 * 200 * 500
