"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

A document is its shingles of five words, weighted by how often they occur in it and by how rare
they are in the corpus.  Each of its samples (improved consistent weighted sampling: Ioffe, ICDM
2010) agrees between two documents with the probability of their weighted Jaccard similarity.
Documents that agree in all samples of a band meet in a bucket.  There a spanning forest of the most
similar members is drawn, whose links are then checked on the shingles themselves.  Where a link fails,
its tree may hold others between the same documents; so every pair of a tree that is still in different
classes is checked too.  Classes are the connected components of the links that hold.

Equal texts are one node from the start, so copies are never compared.  Large buckets are cut into
blocks and every pair of blocks meets, so no task holds a whole bucket and no link is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locuspick.llm.shipping import ship_package
from locuspick.llm.textblocks import NON_SPACE, TextBlock, blocks, map_texts, mix, window_hashes
from locuspick.operators.graph import component_labels
from locuspick.session import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

# 16 bands of 4 samples: two documents of similarity 0.8 meet with probability 0.9998.
BANDS, BAND_SAMPLES = 16, 4
SAMPLES = BANDS * BAND_SAMPLES

# Share of all documents from which on a shingle counts as frequent and weighs less than 1.  At
# most (shingles of a mean document / this share) shingles can be frequent.
FREQUENT_SHARE = 0.001
LEAST_WEIGHT = 0.3
# Shingles that a task counts at once.
COUNTED_SHINGLES = 1 << 20

# Members of a bucket that are compared at once.
BLOCK_MEMBERS = 2048
# Shingles of a tree's members that are compared at once.
BLOCK_SHINGLES = 1 << 20
# Share of equal samples below which a link is not worth checking.
MIN_AGREEMENT = 0.5

_KEY_BITS = 44
_KEY_MASK = np.uint64((1 << _KEY_BITS) - 1)
# Buckets in which shingles are counted; the 32 bits below name a shingle within its bucket.
KEY_BUCKETS = 1 << (_KEY_BITS - 32)
_DRAWS = 1 << 16


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Distinct shingles of each text in order of row and key: row, key, occurrences; number of rows.

    A text of one to four words is one shingle of all its words.
    """
    block = TextBlock(texts, lower=True)
    starts, ends, rows = block.runs(NON_SPACE)
    words, count = block.hashes(starts, ends), np.bincount(rows, minlength=block.rows)
    parts = [window_hashes(words, rows, SHINGLE_WORDS)]
    owners = [rows[parts[0][1]]]
    for size in range(1, SHINGLE_WORDS):
        short = count[rows] == size
        found, first = window_hashes(words[short], rows[short], size)
        parts.append((found, first))
        owners.append(rows[short][first])
    keys = np.concatenate([p[0] for p in parts]) >> np.uint64(64 - _KEY_BITS)
    keys |= np.concatenate(owners).astype(np.uint64) << np.uint64(_KEY_BITS)
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    times = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return (keys >> np.uint64(_KEY_BITS)).astype(np.int64), keys & _KEY_MASK, times, block.rows


def _dealt_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All shingles of the texts, each with the number of texts it stands in, in a bucket by the upper bits of its key."""
    edges = np.arange(KEY_BUCKETS + 1, dtype=np.uint64) << np.uint64(32)

    def dealt() -> pa.RecordBatch:
        keys, times = np.unique(np.concatenate(held), return_counts=True)
        places = pa.py_buffer((np.searchsorted(keys, edges) * 4).astype(np.int32))
        lists = [pa.Array.from_buffers(pa.binary(), KEY_BUCKETS, [None, places, pa.py_buffer(v.astype(np.uint32))]) for v in (keys, times)]
        return pa.RecordBatch.from_arrays([pa.array(np.arange(KEY_BUCKETS)), *lists], names=["bucket", "names", "times"])

    held, size = [], 0
    for batch in batches:
        for low, high in blocks(batch.column(0)):
            held.append(shingles(batch.column(0).slice(low, high - low))[1])
            size += len(held[-1])
            if size >= COUNTED_SHINGLES:
                yield dealt()
                held, size = [], 0
    if size:
        yield dealt()


def frequent_shingles(docs: DataFrame, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the shingles in at least ``FREQUENT_SHARE`` of all documents, in order, and their weights.

    Every shingle of every document is counted, the rare ones too.  Tasks send their counts packed, one row for
    each bucket of keys, and the counts of a bucket are added up together.
    """
    spark = docs.sparkSession
    ship_package(spark)
    least = max(2.0, FREQUENT_SHARE * docs.count())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _runs(batches):
            for run in runs:
                names, times = (np.frombuffer(b"".join(run.column(c).to_pylist()), dtype=np.uint32) for c in ("names", "times"))
                names, place = np.unique(names, return_inverse=True)
                total = np.bincount(place, weights=times, minlength=len(names)).astype(np.int64)
                often = total >= least
                keys = names[often].astype(np.int64) + (run.column("bucket")[0].as_py() << 32)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(total[often])], names=["key", "n"])

    # A few tasks for each core: many small ones would send many rows of few shingles.
    texts = docs.select(F.col(text).cast("string")).coalesce(4 * spark.sparkContext.defaultParallelism)
    dealt = texts.mapInArrow(_dealt_shingles, "bucket long, names binary, times binary")
    found = dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(add_up, "key long, n long").toArrow()
    keys, times = np.asarray(found.column(0)).view(np.uint64), np.asarray(found.column(1))
    order = np.argsort(keys)
    most = least / FREQUENT_SHARE
    weights = np.log(most / np.minimum(times[order], most)) / np.log(1 / FREQUENT_SHARE)
    return keys[order], np.clip(weights, LEAST_WEIGHT, 1.0)


def tf_idf(keys: np.ndarray, times: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    weights = times.astype(np.float64)
    if len(frequent[0]):
        place = np.minimum(np.searchsorted(frequent[0], keys), len(frequent[0]) - 1)
        found = frequent[0][place] == keys
        weights[found] *= frequent[1][place[found]]
    return weights


class WeightedSampler:
    """Samples that two weighted sets share with the probability of their weighted Jaccard similarity.

    The random draws of a shingle come from a table that its hash points into, so every task draws
    the same.  Most shingles weigh 1; for them the whole rule is one look-up.
    """

    def __init__(self) -> None:
        random = np.random.default_rng(20100101)
        self.factors = random.integers(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.rate = random.gamma(2.0, 1.0, _DRAWS)
        self.log_mass = np.log(random.gamma(2.0, 1.0, _DRAWS))
        self.shift = random.random(_DRAWS)
        self.plain = self._order(self.log_mass + self.rate * self.shift - self.rate)

    @staticmethod
    def _order(values: np.ndarray) -> np.ndarray:
        """Floats as integers of the same order, in the upper half of 64 bits."""
        bits = values.astype(np.float32).view(np.uint32)
        bits = np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31))
        return bits.astype(np.uint64) << np.uint64(32)

    def sample(self, rows: np.ndarray, keys: np.ndarray, weights: np.ndarray, n_rows: int) -> np.ndarray:
        """One 32-bit name per sample and row; rows without shingles get zeros."""
        out = np.zeros((n_rows, SAMPLES), dtype=np.uint32)
        if not len(rows):
            return out
        first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        names = keys & np.uint64(0xFFFFFFFF)
        other = np.flatnonzero(weights != 1.0)
        log_weight = np.log(weights[other])
        for k in range(SAMPLES):
            draw = (keys * self.factors[k]) >> np.uint64(48)
            value = self.plain[draw] | names
            if len(other):
                own = draw[other]
                step = np.floor(log_weight / self.rate[own] + self.shift[own])
                order = self.log_mass[own] - self.rate[own] * (step - self.shift[own]) - self.rate[own]
                name = (names[other] + step.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF)
                value[other] = self._order(order) | name
            out[rows[first], k] = np.minimum.reduceat(value, first).astype(np.uint32)
        return out


def _band_keys(samples: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(samples), BANDS), dtype=np.uint64)
    for k in range(BAND_SAMPLES):
        keys = mix(keys + samples[:, k::BAND_SAMPLES].astype(np.uint64) + np.uint64(k))
    return keys


def signatures(docs: DataFrame, keep: list[str], text: str, frequent) -> DataFrame:
    """``row``, ``samples`` (binary) and ``bands``, one bucket key per band; no bands without words."""
    sampler = WeightedSampler()

    def compute(texts: pa.Array) -> list[pa.Array]:
        rows, keys, times, n_rows = shingles(texts)
        samples = sampler.sample(rows, keys, tf_idf(keys, times, frequent.value), n_rows)
        bands = _band_keys(samples).view(np.int64)
        full = np.bincount(rows, minlength=n_rows) > 0
        edges = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
        width = SAMPLES * 4
        return [pa.Array.from_buffers(pa.binary(), n_rows, [None, pa.py_buffer(np.arange(n_rows + 1, dtype=np.int32) * width),
                                                            pa.py_buffer(samples)]),
                pa.ListArray.from_arrays(pa.array(edges), pa.array(bands[full].ravel()))]

    return map_texts(docs, text, keep, [("samples", T.BinaryType()), ("bands", T.ArrayType(T.LongType()))], compute)


def spanning_links(samples: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Links of a spanning forest that joins members by their highest agreement first (Prim), and each one's tree."""
    n = len(samples)
    best, source = np.full(n, -1, dtype=np.int64), np.zeros(n, dtype=np.int64)
    least, at, tree = int(MIN_AGREEMENT * SAMPLES), 0, 0
    left = np.ones(n, dtype=bool)
    for _ in range(n - 1):
        left[at] = False
        agreed = (samples == samples[at]).sum(axis=1)
        closer = left & (agreed > best)
        best[closer], source[closer] = agreed[closer], at
        at = int(np.where(left, best, -2).argmax())
        if best[at] >= least:
            yield int(source[at]), at, tree
        else:
            tree = at


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Table]]:
    """The runs of rows of equal ``bucket``, several at a time; the rows come sorted by it."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        keys = np.asarray(table.column("bucket"))
        cuts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
        yield [table.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:])]
        rest = table.slice(cuts[-1]).combine_chunks()
    if rest is not None and len(rest):
        yield [rest]


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for runs in _runs(batches):
        rows = []
        for run in runs:
            nodes, bucket = run.column("node").to_pylist(), run.column("bucket")[0].as_py()
            samples = np.frombuffer(b"".join(run.column("samples").to_pylist()), dtype=np.uint32).reshape(len(nodes), SAMPLES)
            rows += [(*sorted((nodes[a], nodes[b])), bucket, tree) for a, b, tree in spanning_links(samples)]
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int32()))],
                                         names=["a", "b", "bucket", "tree"])


def _met_in_blocks(members: DataFrame, *group: str) -> DataFrame:
    """Deal the ``node`` of each group into ``parts`` blocks; every two blocks meet in a ``bucket``."""
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    # A member of block i joins the meetings (i, j) and (j, i) with every other block j.
    meetings = F.expr("CASE WHEN parts = 1 THEN array(struct(0 AS i, 0 AS j)) ELSE transform(filter(sequence(0, parts - 1), "
                      "j -> j != own), j -> struct(least(own, j) AS i, greatest(own, j) AS j)) END")
    met = members.withColumn("own", own).withColumn("meeting", F.explode(meetings))
    return met.select("node", F.xxhash64(*group, "meeting.i", "meeting.j").alias("bucket"))


def candidate_links(nodes: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` worth checking among ``node``, ``samples``, ``bands``, with their ``bucket`` and ``tree``."""
    members = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    shared = members.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int")
    met = _met_in_blocks(members.join(shared, ["band", "key"]).withColumn("parts", parts), "band", "key")
    met = met.join(nodes.select("node", "samples"), "node").select("bucket", "node", "samples")
    ordered = met.repartition("bucket").sortWithinPartitions("bucket")
    return ordered.mapInArrow(_bucket_links, "a string, b string, bucket long, tree int")


def _sets(texts_by_node: DataFrame, frequent) -> DataFrame:
    """``node`` with its shingles in order (32 bits each) and their weights."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        rows, keys, times, n_rows = shingles(texts)
        weights = tf_idf(keys, times, frequent.value).astype(np.float32)
        # Names ascend within each row, for merging.  Two shingles may shorten to one name; the first stays.
        names = keys >> np.uint64(_KEY_BITS - 31)
        new = np.ones(len(names), dtype=bool)
        new[1:] = (names[1:] != names[:-1]) | (rows[1:] != rows[:-1])
        rows, names, weights = rows[new], names[new], weights[new]
        edges = pa.array(np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n_rows))]).astype(np.int32))
        return [pa.ListArray.from_arrays(edges, pa.array(names.astype(np.int32))), pa.ListArray.from_arrays(edges, pa.array(weights))]

    fields = [("names", T.ArrayType(T.IntegerType())), ("weights", T.ArrayType(T.FloatType()))]
    return map_texts(texts_by_node, "text", ["node"], fields, compute).select("row.node", "names", "weights")


def similarities(names_a, weights_a, names_b, weights_b) -> tuple[float, float]:
    """Weighted Jaccard similarity, and the plain one in which every shingle weighs the same."""
    _, at_a, at_b = np.intersect1d(names_a, names_b, assume_unique=True, return_indices=True)
    both = float(np.minimum(weights_a[at_a], weights_b[at_b]).sum())
    total = float(weights_a.sum() + weights_b.sum()) - both
    plain = len(names_a) + len(names_b) - len(at_a)
    return (both / total if total else 0.0), (len(at_a) / plain if plain else 0.0)


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        views = []
        for place in range(2, 6):
            column = batch.column(place)
            views.append((np.asarray(column.values), np.asarray(column.offsets)))
        kept, found = [], []
        for row in range(len(batch)):
            one = [values[edges[row]:edges[row + 1]] for values, edges in views]
            similarity = max(similarities(*one))
            if similarity >= MIN_SIMILARITY:
                kept.append(row)
                found.append(similarity)
        part = batch.take(pa.array(kept, pa.int64()))
        yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(found, pa.float64())],
                                         names=["a", "b", "similarity"])


def verified_links(links: DataFrame, sets: DataFrame) -> DataFrame:
    """Links whose shingles are similar enough, weighted or plain.

    The plain similarity counts too because a large group of near copies makes its own shingles
    frequent, which lowers the weighted one for just these documents.
    """
    ship_package(links.sparkSession)
    side = lambda end: sets.select(F.col("node").alias(end), F.col("names").alias(f"names_{end}"), F.col("weights").alias(f"weights_{end}"))
    pairs = links.join(side("a"), "a").join(side("b"), "b")
    return pairs.select("a", "b", "names_a", "weights_a", "names_b", "weights_b").mapInArrow(
        _checked, "a string, b string, similarity double")


def joining_pairs(names: np.ndarray, weights: np.ndarray, edges: np.ndarray, classes: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of members that are similar enough and join two classes; set i lies between edges i and i + 1.

    Every pair is compared unless its classes are joined already or its sizes differ too much.
    """
    _, ids = np.unique(names, return_inverse=True)
    own = np.zeros(len(ids), np.float32)
    classes, sizes = classes.copy(), np.diff(edges)
    masses = np.add.reduceat(weights, edges[:-1], dtype=np.float64)
    pairs = []
    for one in range(len(sizes) - 1):
        others = one + 1 + np.flatnonzero(classes[one + 1:] != classes[one])
        # No similarity exceeds the smaller size over the larger one.
        bounds = [np.minimum(m[others], m[one]) / np.maximum(m[others], m[one]) for m in (sizes, masses)]
        others = others[np.maximum(*bounds) >= MIN_SIMILARITY - 1e-6]
        if not len(others):
            continue
        mine, count = slice(edges[one], edges[one + 1]), sizes[others]
        first = np.cumsum(count) - count
        place = np.repeat(edges[others] - first, count) + np.arange(int(count.sum()))
        own[ids[mine]] = weights[mine]
        shared = np.minimum(own[ids[place]], weights[place])
        own[ids[mine]] = 0
        both, equal = np.add.reduceat(shared, first, dtype=np.float64), np.add.reduceat(shared > 0, first, dtype=np.int64)
        similarity = np.maximum(both / (masses[one] + masses[others] - both), equal / (sizes[one] + count - equal))
        for other in others[similarity >= MIN_SIMILARITY]:
            if classes[other] != classes[one]:
                pairs.append((one, int(other)))
                classes[classes == classes[other]] = classes[one]
    return pairs


def _joined_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for runs in _runs(batches):
        low, high = [], []
        for run in runs:
            run = run.combine_chunks()
            names, weights = run.column("names").chunk(0), run.column("weights").chunk(0)
            edges = np.asarray(names.offsets).astype(np.int64)
            inside = slice(edges[0], edges[-1])
            component = run.column("component").to_pylist()
            pairs = joining_pairs(np.asarray(names.values)[inside], np.asarray(weights.flatten()), edges - edges[0],
                                  np.unique(component, return_inverse=True)[1])
            low += [component[a] for a, _ in pairs]
            high += [component[b] for _, b in pairs]
        yield pa.RecordBatch.from_arrays([pa.array(low, pa.string()), pa.array(high, pa.string())], names=["a", "b"])


def links_between_classes(links: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of components that a further link joins, from the trees whose links did not all hold."""
    members = (links.select("bucket", "tree", F.explode(F.array("a", "b")).alias("node")).distinct()
               .join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
               .join(sets.select("node", F.size("names").alias("size")), "node"))
    # The only pair of a tree of two has been checked.
    split = (members.groupBy("bucket", "tree").agg(F.count("*").alias("n"), F.sum("size").alias("size"), F.min("component").alias("low"),
                                                   F.max("component").alias("high")).where("n > 2 AND low != high")
             .select("bucket", "tree", F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int").alias("parts")))
    met = _met_in_blocks(members.join(split, ["bucket", "tree"]), "bucket", "tree")
    full = met.join(sets, "node").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ordered = full.select("bucket", "component", "names", "weights").repartition("bucket").sortWithinPartitions("bucket")
    return ordered.mapInArrow(_joined_classes, "a string, b string").distinct()


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``node`` (a digest of the text), ``component`` and ``class_id``, the smallest key of its near duplicates.

    One row per distinct text; a null text is no node.  Texts without words are duplicates only of
    equal texts.  Null keys are passed over unless a class has no other.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text")) \
        .where("text IS NOT NULL").withColumn("node", F.md5("text"))
    frequent = spark.sparkContext.broadcast(frequent_shingles(texts, "text"))
    firsts = texts.groupBy("node").agg(F.min("key").alias("key"))
    signed = signatures(texts, ["node"], "text", frequent).select("row.node", "samples", "bands")
    nodes = materialize(signed.dropDuplicates(["node"]))
    links = materialize(candidate_links(nodes))
    distinct_texts = texts.select("node", "text").dropDuplicates(["node"])
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = materialize(_sets(distinct_texts.join(ends, "node", "left_semi"), frequent))
    parts = materialize(component_labels(verified_links(links.select("a", "b").distinct(), sets).select("a", "b")))
    wider = materialize(component_labels(links_between_classes(links, parts, sets))
                        .select(F.col("node").alias("part"), F.col("component").alias("whole")))
    # A document without a link so far is a part of its own.
    known = firsts.join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    labelled = materialize(known.join(wider, "part", "left").select("node", "key", F.coalesce("whole", "part").alias("component")))
    classes = labelled.groupBy("component").agg(F.min("key").alias("class_id"))
    return labelled.join(classes, "component").select("node", "component", "class_id")


def keep_first_of_each_class(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each class of near duplicates: that with the smallest key.  Rows without a text all stay.

    Of rows that repeat both key and text, one stays.
    """
    digest = F.md5(F.col(f"`{text}`").cast("string"))
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{key}`").alias("key"), digest.alias("node"))
    classes = near_duplicate_classes(docs, key, text)
    # A class may lack keys; then its first text stays.
    pairs = rows.select("key", "node").where("node IS NOT NULL").distinct()
    chosen = (pairs.join(classes, "node").groupBy("component")
              .agg(F.min(F.struct(F.col("key").isNull().alias("last"), "key", "node")).alias("first"))
              .select("first.key", "first.node"))
    same = (rows["node"] == chosen["node"]) & rows["key"].eqNullSafe(chosen["key"])
    first_copy = F.expr("row_number() OVER (PARTITION BY node, key ORDER BY key)")
    kept = rows.join(chosen, same, "left_semi").withColumn("copy", first_copy).where("copy = 1")
    return kept.select("row.*").unionByName(docs.where(F.col(f"`{text}`").isNull()))
