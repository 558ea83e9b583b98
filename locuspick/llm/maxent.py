"""Language-model scores from a hashed maximum-entropy model with a class-factored softmax.

The probability of a word is that of its class, given the words before it, times that of the word
within its class, given the same words.  Classes group frequent words that follow the same words; all
other words form a class of their own, and so does the end of a text.

Both the class and the word within it are predicted from hashed n-gram and skip features.  A class of
thousands of words is no single softmax: its most frequent words are chosen between at once, the others
by way of a few further choices, each among ``WIDTH``.  Before any learning these choices give each word
its share of the class.  Weights are learned in rounds: each task runs gradient steps over its share
of the texts, and the driver averages the tasks' weights, feature by feature.

Word counts cover the whole training corpus and stay distributed.  Only the most frequent words, a
fixed number, are sent to every task; the rest are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locuspick.llm.shipping import ship_package
from locuspick.llm.textblocks import NON_SPACE, TextBlock, blocks, map_texts, mix
from locuspick.session import materialize

# Frequent words that every task knows, and the classes they fall into.
HEAD_WORDS = 1 << 16
WORD_CLASSES = 24
RARE, END = WORD_CLASSES, WORD_CLASSES + 1
CLASSES = WORD_CLASSES + 2

BUCKETS = 1 << 15
FEATURES = 4
STEP_TOKENS = 4096
LEARNING_RATE = 0.3

# Choices that lead to a word within its class: outcomes of each, how many of the first one's are words,
# and the most that a word can need, which covers all frequent words in one class.
WIDTH, TOP_WORDS, STEPS = 16, 12, 5
FORKS = WIDTH - TOP_WORDS
WORD_BUCKETS = 1 << 16
WORD_FEATURES = 2

# Width of the profile by which words are grouped, and the preceding words that enter it.
PROFILE_WIDTH, PROFILE_WORDS = 32, 4096

# The end of a text, as a word.
_END_KEY = np.uint64(0x656E64)
# Numbers in each slice of a table when tasks add theirs up.  A slice of all tasks, even of tens of
# thousands, must fit into one.
_SLICE = 1 << 10


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes of the lower-case words of each text and one end each, with their rows."""
    block = TextBlock(texts, lower=True)
    starts, ends, rows = block.runs(NON_SPACE)
    last = np.cumsum(np.bincount(rows, minlength=block.rows))
    keys = np.insert(block.hashes(starts, ends), last, _END_KEY)
    return keys, np.insert(rows, last, np.arange(block.rows)), block.rows


def count_words(texts: DataFrame) -> DataFrame:
    """``key`` and ``n`` of every distinct token of the one text column."""
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

        held, size = [], 0
        for batch in batches:
            for low, high in blocks(batch.column(0)):
                held.append(tokens(batch.column(0).slice(low, high - low))[0])
                size += len(held[-1])
                if size > 4_000_000:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _added(texts: DataFrame, size: int, compute: Callable[[Iterator[pa.Array]], np.ndarray]) -> np.ndarray:
    """Sum over all tasks of the table of ``size`` numbers that each makes of its texts.

    The tables travel in slices and are added up by Spark, so the driver gets one table however many
    tasks there are.  Tasks are as many as a few for each core, whatever the size of the corpus.
    """
    spark = texts.sparkSession
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (b.column(0).slice(low, high - low) for b in batches for low, high in blocks(b.column(0)))
        table = compute(parts).astype(np.float32)
        for start in range(0, size, _SLICE):
            piece = table[start:start + _SLICE]
            if piece.any():
                yield pa.RecordBatch.from_arrays([pa.array([start]), pa.array([piece.tobytes()], pa.binary())], names=["start", "numbers"])

    def add(pieces: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p, np.float32).astype(np.float64) for p in pieces["numbers"])
        return pd.DataFrame({"start": pieces["start"].iloc[:1], "numbers": [total.astype(np.float32).tobytes()]})

    form = "start long, numbers binary"
    workers = 4 * spark.sparkContext.defaultParallelism
    sums = texts.coalesce(workers).mapInArrow(run, form).groupBy("start").applyInPandas(add, form)
    out = np.zeros(size, dtype=np.float32)
    for row in sums.toLocalIterator():
        piece = np.frombuffer(row["numbers"], np.float32)
        out[row["start"]:row["start"] + len(piece)] = piece
    return out


@dataclass
class Model:
    """What every task needs: the frequent words with counts and classes, and the feature weights."""

    keys: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    classes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    nodes: np.ndarray
    slots: np.ndarray
    shares: np.ndarray
    word_weights: np.ndarray
    total: int = 0
    distinct: int = 0
    rare_mass: float = 1.0

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Place of each word in the table, or its length if it is not there."""
        if not len(self.keys):
            return np.zeros(len(keys), dtype=np.int64)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, place, len(self.keys))


def _before(values: np.ndarray, rows: np.ndarray, steps: int, start: int) -> np.ndarray:
    """The value some steps earlier in the same text, or ``start`` before its beginning."""
    out = np.full(len(values), start, dtype=np.int64)
    same = rows[steps:] == rows[:-steps] if len(rows) > steps else np.zeros(0, bool)
    out[steps:][same] = values[:-steps][same]
    return out


def features(places: np.ndarray, classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Buckets of the features of each token: the word before, the two before, a skip, and three classes."""
    one, two = (_before(places, rows, k, -1) for k in (1, 2))
    c1, c2, c3 = (_before(classes, rows, k, CLASSES) for k in (1, 2, 3))
    found = np.empty((FEATURES, len(places)), dtype=np.int64)
    for k, value in enumerate((one, one * (HEAD_WORDS + 2) + two, two, (c1 * 64 + c2) * 64 + c3)):
        found[k] = mix((value * FEATURES + k).view(np.uint64)) % np.uint64(BUCKETS)
    return found


def probabilities(bias: np.ndarray, weights: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The softmax of ``bias`` and the weights of the buckets ``found``: one row for each choice."""
    logits = bias + weights.take(found[0], axis=0)
    for buckets in found[1:]:
        logits += weights.take(buckets, axis=0)
    # The larger of both halves first: numpy is slow at the largest of few columns.
    half = logits.shape[1] // 2
    logits -= np.maximum(logits[:, :half], logits[:, -half:]).max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def word_paths(classes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The choices that lead to each word within its class: ``nodes`` and ``slots``, up to ``STEPS`` each, and log shares.

    ``nodes`` is -1 where no choice is left.  A last row without choices stands for words not in the table.
    """
    nodes = np.full((len(classes) + 1, STEPS), -1, dtype=np.int64)
    slots = np.zeros((len(classes) + 1, STEPS), dtype=np.int64)
    used = 0
    for name in range(WORD_CLASSES):
        words = np.flatnonzero(classes == name)
        if len(words) < 2:
            continue
        words = words[np.argsort(-counts[words], kind="stable")]
        place = np.arange(len(words)) - TOP_WORDS
        nodes[words, 0], slots[words, 0] = used, np.where(place < 0, place + TOP_WORDS, TOP_WORDS + place % FORKS)
        used += 1
        left, place = words[place >= 0], place[place >= 0] // FORKS
        steps = 1
        while len(left) and WIDTH ** steps <= place[-1]:
            steps += 1
        for step in range(1, steps + 1 if len(left) else 0):
            _, branch = np.unique(nodes[left, step - 1] * WIDTH + slots[left, step - 1], return_inverse=True)
            nodes[left, step], slots[left, step] = used + branch, place // WIDTH ** (steps - step) % WIDTH
            used += branch.max() + 1
    mass = np.zeros((max(used, 1), WIDTH))
    word, step = np.nonzero(nodes >= 0)
    np.add.at(mass, (nodes[word, step], slots[word, step]), counts[word])
    shares = np.where(mass > 0, np.log(np.maximum(mass, 1e-9) / np.maximum(mass.sum(axis=1, keepdims=True), 1e-9)), -1e4)
    return nodes, slots, shares.astype(np.float32)


def word_choices(model: Model, places: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each choice on the way to a word within its class: the token, node, slot and feature buckets (one and two words before)."""
    nodes = model.nodes.take(places, axis=0)
    token, step = np.nonzero(nodes >= 0)
    node, slot = nodes[token, step], model.slots[places[token], step]
    found = np.empty((WORD_FEATURES, len(token)), dtype=np.int64)
    for k in range(WORD_FEATURES):
        value = _before(places, rows, k + 1, -1)[token] * WORD_FEATURES + k
        found[k] = mix((value * (1 << 24) + node).view(np.uint64)) % np.uint64(WORD_BUCKETS)
    return token, node, slot, found


def log_within_class(model: Model, places: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Natural log of the probability of each frequent word within its class, given the words before it; 0 for others."""
    token, node, slot, found = word_choices(model, places, rows)
    chances = np.empty(len(token))
    for start in range(0, len(token), STEP_TOKENS):
        part = slice(start, start + STEP_TOKENS)
        shares = probabilities(model.shares.take(node[part], axis=0), model.word_weights, found[:, part])
        chances[part] = shares[np.arange(len(shares)), slot[part]]
    return np.bincount(token, np.log(np.maximum(chances, 1e-30)), len(places))


def _coded(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    keys, rows, n_rows = tokens(texts)
    places = model.places(keys)
    return keys, places, np.append(model.classes, RARE)[places], rows, n_rows


def _run_sums(table: np.ndarray, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the named rows of a table over runs that begin at ``first``.  Most runs are one row, which is just copied."""
    sizes = np.diff(np.append(first, len(rows)))
    sums, long = table.take(rows[first], axis=0), sizes > 1
    if long.any():
        begins = np.cumsum(sizes[long]) - sizes[long]
        sums[long] = np.add.reduceat(table.take(rows[np.repeat(long, sizes)], axis=0), begins, axis=0)
    return sums


class _Learner:
    """Weights of one softmax while a task moves them, and how often each bucket was met."""

    def __init__(self, weights: np.ndarray):
        self.given, self.weights = weights, weights.copy()
        self.updates, self.squares = np.zeros(len(weights), np.float32), np.full(len(weights), 1.0, np.float32)

    def step(self, found: np.ndarray, slope: np.ndarray) -> None:
        """One gradient step; ``slope`` has a row for each choice and ``found`` the buckets of its features."""
        flat = found.ravel()
        # Buckets fit into 16 bits, which sort several times faster.
        order = np.argsort(flat.astype(np.uint16), kind="stable")
        first = np.flatnonzero(np.concatenate([[True], flat[order[1:]] != flat[order[:-1]]]))
        sums, bucket = _run_sums(slope, order % len(slope), first), flat[order[first]]
        self.squares[bucket] += np.einsum("ij,ij->i", sums, sums) / slope.shape[1]
        self.weights[bucket] -= LEARNING_RATE * sums / np.sqrt(self.squares[bucket])[:, None]
        self.updates[bucket] += np.diff(np.append(first, len(flat)))

    def moved(self) -> np.ndarray:
        """Updates of each bucket, then its change times them."""
        return np.concatenate([self.updates, ((self.weights - self.given) * self.updates[:, None]).ravel()])


def _averaged(weights: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """``weights`` after the changes that :meth:`_Learner.moved` gave, summed over all tasks."""
    updates = np.maximum(moved[:len(weights)], 1)
    return weights + moved[len(weights):].reshape(weights.shape) / updates[:, None]


def _learned(model: Model, parts: Iterator[pa.Array]) -> np.ndarray:
    """Gradient steps over some texts: what both softmaxes learned, and the bias of the classes."""
    classes_, words = _Learner(model.weights), _Learner(model.word_weights)
    bias, steps = model.bias.copy(), 0
    for texts in parts:
        _, places, classes, rows, _ = _coded(model, texts)
        found = features(places, classes, rows)
        for start in range(0, len(places), STEP_TOKENS):
            part, goal = found[:, start:start + STEP_TOKENS], classes[start:start + STEP_TOKENS]
            slope = probabilities(bias, classes_.weights, part)
            slope[np.arange(len(goal)), goal] -= 1
            classes_.step(part, slope)
            bias -= LEARNING_RATE * slope.mean(axis=0)
            steps += 1
        _, node, slot, found = word_choices(model, places, rows)
        for start in range(0, len(node), STEP_TOKENS):
            part, goal = found[:, start:start + STEP_TOKENS], slot[start:start + STEP_TOKENS]
            slope = probabilities(model.shares.take(node[start:start + STEP_TOKENS], axis=0), words.weights, part)
            slope[np.arange(len(goal)), goal] -= 1
            words.step(part, slope)
    return np.concatenate([classes_.moved(), words.moved(), (bias - model.bias) * steps, [steps]])


def _group_words(profiles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Classes of words by the words before them: k-means on the square roots of the shares."""
    points = np.sqrt((profiles + profiles.sum(axis=0) / max(profiles.sum(), 1)) / (profiles.sum(axis=1, keepdims=True) + 1))
    centres = points[np.argsort(-counts, kind="stable")[:WORD_CLASSES]]
    for _ in range(15):
        nearest = (points @ centres.T - (centres * centres).sum(axis=1) / 2).argmax(axis=1)
        weight = np.bincount(nearest, np.sqrt(counts), len(centres))
        moved = np.stack([np.bincount(nearest, points[:, k] * np.sqrt(counts), len(centres)) for k in range(points.shape[1])], axis=1)
        centres = np.where(weight[:, None] > 0, moved / np.maximum(weight, 1e-9)[:, None], centres)
    return nearest


def _profiles(model: Model, parts: Iterator[pa.Array]) -> np.ndarray:
    """How often each frequent word follows each group of the most frequent ones, up to three words back."""
    size = len(model.keys)
    table = np.zeros(size * PROFILE_WIDTH, dtype=np.int64)
    ranks = np.append(model.ranks, PROFILE_WORDS)
    for texts in parts:
        _, places, _, rows, _ = _coded(model, texts)
        for steps in (1, 2, 3):
            before = ranks[_before(places, rows, steps, size)]
            use = (before < PROFILE_WORDS) & (places < size)
            np.add.at(table, places[use] * PROFILE_WIDTH + before[use] % PROFILE_WIDTH, 1)
    return table


def train(docs: DataFrame, text: str = "text") -> tuple[Model, DataFrame]:
    """The model, and the counts of all words, from every whole text of ``docs`` (null: empty).

    A first round learns from every eighth text and gives the others a common start; the second
    learns from all others.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text).cast("string").alias("text"))
    words = materialize(count_words(texts))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = words.orderBy(F.desc("n"), "key").limit(HEAD_WORDS).toArrow()
    keys, counts = np.asarray(top.column("key")).view(np.uint64), np.asarray(top.column("n"))
    order = np.argsort(keys)
    model = Model(keys[order], counts[order], order, np.full(len(keys), RARE),
                  np.zeros((BUCKETS, CLASSES), np.float32), np.zeros(CLASSES, np.float32),
                  *word_paths(np.full(len(keys), RARE), counts), np.zeros((WORD_BUCKETS, WIDTH), np.float32), total, distinct,
                  float(total - counts.sum() + distinct - len(keys) + 1))
    if not len(keys):
        return model, words
    shared = spark.sparkContext.broadcast(model)
    profiles = _added(texts, len(keys) * PROFILE_WIDTH, lambda parts: _profiles(shared.value, parts))
    model.classes = np.where(model.keys == _END_KEY, END, _group_words(profiles.reshape(-1, PROFILE_WIDTH), model.counts))
    model.nodes, model.slots, model.shares = word_paths(model.classes, model.counts)
    early = F.pmod(F.xxhash64("text"), F.lit(8)) == 0
    for share in (early, ~early):
        shared = spark.sparkContext.broadcast(model)
        class_size, word_size = BUCKETS * (1 + CLASSES), WORD_BUCKETS * (1 + WIDTH)
        moved = _added(texts.withColumn("text", F.coalesce("text", F.lit(""))).where(share), class_size + word_size + CLASSES + 1,
                       lambda parts, shared=shared: _learned(shared.value, parts))
        model.weights = _averaged(model.weights, moved[:class_size])
        model.word_weights = _averaged(model.word_weights, moved[class_size:class_size + word_size])
        model.bias = model.bias + moved[-CLASSES - 1:-1] / max(moved[-1], 1)
    return model, words


def score(docs: DataFrame, model: Model, words: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``row``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``: log10 probabilities of the whole text.

    ``base_score`` is that of single words with one added to every count.  A null or empty text is
    an end alone.  Repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        model = shared.value
        keys, places, classes, rows, n_rows = _coded(model, texts)
        found = features(places, classes, rows)
        chances = np.empty(len(places))
        for start in range(0, len(places), STEP_TOKENS):
            part = classes[start:start + STEP_TOKENS]
            chances[start:start + STEP_TOKENS] = probabilities(model.bias, model.weights, found[:, start:start + STEP_TOKENS])[np.arange(len(part)), part]
        known = places < len(model.keys)
        counts = np.append(model.counts, 0)[places]
        within = np.where(known, log_within_class(model, places, rows) / np.log(10), -np.log10(model.rare_mass))
        by_row = lambda values: np.bincount(rows, values, n_rows)
        # Words beyond the table are left for the join: each with its number of occurrences.
        rare = np.flatnonzero(~known)
        edges = np.concatenate([[0], np.cumsum(np.bincount(rows[rare], minlength=n_rows))]).astype(np.int32)
        return [pa.array(np.bincount(rows, minlength=n_rows)), pa.array(by_row(known).astype(np.int64)),
                pa.array(by_row(np.log10(counts + 1.0))), pa.array(by_row(np.log10(np.maximum(chances, 1e-30)) + within)),
                pa.ListArray.from_arrays(pa.array(edges), pa.array(keys[rare].view(np.int64)))]

    fields = [("n_tokens", T.LongType()), ("n_head", T.LongType()), ("head_log", T.DoubleType()),
              ("model_log", T.DoubleType()), ("rare", T.ArrayType(T.LongType()))]
    scored = materialize(map_texts(docs, text, keep, fields, compute).withColumn("id", F.monotonically_increasing_id()))
    looked_up = (scored.select("id", F.explode("rare").alias("key")).join(words, "key")
                 .groupBy("id").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log")))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(looked_up, "id", "left").select(
        "row", "n_tokens", (F.col("n_head") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (F.col("head_log") + rare_log - F.col("n_tokens") * F.log10(F.lit(float(model.total + model.distinct + 1)))).alias("base_score"),
        (F.col("model_log") + rare_log).alias("score"))
