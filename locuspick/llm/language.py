"""Language identification by known words first, then by ever shorter character n-grams.

A word that training texts hold is scored by its frequency in each language.  Any other word is
scored by its longest n-grams that are known: first those of five characters, then four, down to
single ones.

All counts take part.  The most frequent entries, a fixed number, are sent to every task; what a task
does not find there is looked up by a join, once for each distinct word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locuspick.llm.shipping import ship_package
from locuspick.llm.textblocks import LETTERS, TextBlock, blocks, map_texts, mix
from locuspick.session import materialize

# Longest n-gram; also the number of n-gram tables.
MAX_GRAM = 5

# Bound on the scores (entries times languages) in the word table and in each n-gram table that every
# task gets: 8 MB, and at most 16 MB of keys.  It decides only how an entry is looked up, not whether it counts.
SENT_SCORES = 1 << 21

# Partial counts that a task holds before it passes them on.
_HELD_COUNTS = 1_000_000

UNDETERMINED = "und"

# Scores are whole multiples of one part in this many, so that their sums do not depend on the order.
_SCORE_PARTS = 1 << 16


def _words(texts: pa.Array) -> tuple[TextBlock, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct lower-case words of a block: start, end, hash; and each word's place among them, and row."""
    block = TextBlock(pc.utf8_lower(texts))
    starts, ends, rows = block.runs(LETTERS)
    keys, first, place = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
    return block, starts[first], ends[first], keys, np.stack([place, rows])


def _grams(block: TextBlock, starts: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every n-gram of the given words, and the index of its word."""
    chars = np.flatnonzero((block.bytes & 0xC0) != 0x80)
    low, high = np.searchsorted(chars, starts), np.searchsorted(chars, ends)
    count = np.maximum(high - low - size + 1, 0)
    word = np.repeat(np.arange(len(starts)), count)
    place = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
    bounds = np.append(chars, len(block.bytes))
    return mix(block.hashes(chars[place], bounds[place + size]) + np.uint64(size)), word


def _summed(parts: list[np.ndarray]) -> np.ndarray:
    """Add up the counts (last row) of columns that agree in size, key and language."""
    table = np.concatenate(parts, axis=1)
    table = table[:, np.lexsort(table[:3])]
    new = np.concatenate([[True], (table[:3, 1:] != table[:3, :-1]).any(axis=0)]) if table.shape[1] else np.zeros(0, bool)
    first = np.flatnonzero(new)
    counts = np.add.reduceat(table[3], first) if len(first) else table[3]
    return np.vstack([table[:3, first], counts[None, :]])


def count_features(docs: DataFrame, text: str, lang: str, languages: list[str]) -> DataFrame:
    """``size`` (0 for words), ``key``, ``lang`` (a place in ``languages``) and ``n`` over all texts."""
    ship_package(docs.sparkSession)
    places = pa.array(languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        names = ["size", "key", "lang", "n"]
        for batch in batches:
            codes = np.asarray(pc.index_in(batch.column(1), places)).astype(np.int64)
            for low, high in blocks(batch.column(0)):
                block, starts, ends, keys, (place, rows) = _words(batch.column(0).slice(low, high - low))
                speech = codes[low:high]
                # Occurrences of each distinct word in each language.
                counts = np.bincount(place * len(languages) + speech[rows], minlength=len(keys) * len(languages))
                counts = counts.reshape(len(keys), len(languages))
                word, spoken = np.nonzero(counts)
                held.append(np.stack([np.zeros(len(word), np.int64), keys[word].view(np.int64), spoken, counts[word, spoken]]))
                for n in range(1, MAX_GRAM + 1):
                    grams, owner = _grams(block, starts, ends, n)
                    known, where = np.unique(grams, return_inverse=True)
                    sums = np.stack([np.bincount(where, counts[owner, k], len(known)) for k in range(len(languages))], axis=1)
                    gram, spoken = np.nonzero(sums)
                    held.append(np.stack([np.full(len(gram), n), known[gram].view(np.int64), spoken,
                                          sums[gram, spoken].astype(np.int64)]))
                size += sum(h.shape[1] for h in held[-MAX_GRAM - 1:])
                if size > 2 * _HELD_COUNTS:
                    held = [_summed(held)]
                    size = held[0].shape[1]
                    if size > _HELD_COUNTS:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in held[0]], names=names)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _summed(held)], names=names)

    partial = docs.select(F.col(text).cast("string"), F.col(lang)).mapInArrow(run, "size long, key long, lang long, n long")
    return partial.groupBy("size", "key", "lang").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """Log frequencies by language of the most frequent entries; table 0 holds words, table n the n-grams of n characters."""

    languages: list[str]
    prior: np.ndarray
    keys: list[np.ndarray]
    scores: list[np.ndarray]

    def known(self, table: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is in a table, and the scores of those that are."""
        own = self.keys[table]
        if not len(own):
            return np.zeros(len(keys), bool), np.zeros((0, len(self.languages)))
        place = np.minimum(np.searchsorted(own, keys), len(own) - 1)
        found = own[place] == keys
        return found, self.scores[table][place[found]]


def _frequency_step() -> Column:
    """Logarithm of an entry's total count in small steps, so that few values occur however large the corpus."""
    return F.floor(F.log2("total") * 64)


def _least_steps(by_key: DataFrame, entries: int) -> list[int]:
    """For each table the lowest frequency step with which at most ``entries`` entries are sent.

    Entries are counted by step, so none has to be sorted or moved to find the bound.
    """
    steps = by_key.groupBy("size", _frequency_step().alias("step")).count().collect()
    least, held = {}, Counter()
    for size, step, count in sorted(steps, key=lambda r: (r["size"], -r["step"])):
        held[size] += count
        if held[size] <= entries:
            least[size] = step
        else:
            least.setdefault(size, step + 1)
    return [least.get(size, 0) for size in range(MAX_GRAM + 1)]


def _by_table(values: list[float]) -> Column:
    """The value for the table that a row belongs to."""
    return F.element_at(F.array(*map(F.lit, values)), F.col("size").cast("int") + 1)


def _rounded(score: Column) -> Column:
    return F.round(score * _SCORE_PARTS) / _SCORE_PARTS


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[LanguageModel, DataFrame]:
    """Learn from every word of all rows with a language; rows without one are left out.

    Returns the model that every task gets, whose size does not grow with the corpus, and the table of
    all other entries: ``size``, ``key`` and a score ``s0``, ``s1``, ... for each language.
    """
    known = docs.where(F.col(lang).isNotNull())
    shares = sorted((r[lang], r["count"]) for r in known.groupBy(lang).count().collect())
    languages, places = [name for name, _ in shares], range(len(shares))
    prior = np.log(np.array([n for _, n in shares], dtype=np.float64) / max(1, sum(n for _, n in shares)))
    counts = [F.coalesce(F.sum(F.when(F.col("lang") == k, F.col("n"))), F.lit(0)).alias(f"n{k}") for k in places]
    by_key = materialize(count_features(known, text, lang, languages).groupBy("size", "key").agg(F.sum("n").alias("total"), *counts))

    totals = {r["size"]: r for r in by_key.groupBy("size").agg(
        F.count("*").alias("entries"), *[F.sum(f"n{k}").alias(f"n{k}") for k in places]).collect()}
    smoothed = [[float(totals[t][f"n{k}"]) + 0.1 * (totals[t]["entries"] + 1) if t in totals else 1.0 for t in range(MAX_GRAM + 1)]
                for k in places]
    least = _least_steps(by_key, SENT_SCORES // max(len(languages), 1))
    scored = by_key.select("size", "key", (_frequency_step() >= _by_table(least)).alias("sent"), *[
        _rounded(F.log((F.col(f"n{k}") + 0.1) / _by_table(smoothed[k]))).alias(f"s{k}") for k in places])
    keys, scores = [], []
    for table in range(MAX_GRAM + 1):
        top = scored.where((F.col("size") == table) & F.col("sent")).drop("size", "sent").toArrow()
        own = np.asarray(top.column(0)).view(np.uint64)
        order = np.argsort(own)
        keys.append(own[order])
        # Single precision holds these multiples exactly.
        scores.append(np.stack([np.asarray(c, np.float32) for c in top.columns[1:]], axis=1)[order] if languages else np.zeros((len(own), 0)))
    return LanguageModel(languages, prior, keys, scores), scored.where("NOT sent").drop("sent")


def _gram_scores(unseen: DataFrame, model: LanguageModel, others: DataFrame) -> DataFrame:
    """``key`` and scores of unseen words by their longest known n-grams; words without any are left out."""
    shared, places = unseen.sparkSession.sparkContext.broadcast(model), range(len(model.languages))
    names = ["key", "size", "n", *[f"s{k}" for k in places], "open"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for low, high in blocks(batch.column(1)):
                block = TextBlock(batch.column(1).slice(low, high - low))
                keys = np.asarray(batch.column(0).slice(low, high - low))
                left = np.arange(block.rows)
                for size in range(MAX_GRAM, 0, -1):
                    grams, owner = _grams(block, block.edges[left], block.edges[left + 1], size)
                    found, values = model.known(size, grams)
                    hits = np.bincount(owner[found], minlength=len(left))
                    sums = [pa.array(np.bincount(owner[found], values[:, k], len(left)), pa.float64()) for k in places]
                    edges = np.concatenate([[0], np.cumsum(np.bincount(owner[~found], minlength=len(left)))]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys[left]), pa.array(np.full(len(left), size)), pa.array(hits), *sums,
                        pa.ListArray.from_arrays(pa.array(edges), pa.array(grams[~found].view(np.int64)))], names=names)
                    # Shorter n-grams count only where no longer one is known.
                    left = left[hits == 0]

    sums = ", ".join(f"s{k} double" for k in places)
    sent = materialize(unseen.select("key", "word").mapInArrow(run, f"key long, size long, n long, {sums}, open array<long>"))
    joined = (sent.select(F.col("key").alias("word_key"), "size", F.explode("open").alias("key")).join(others, ["size", "key"])
              .select(F.col("word_key").alias("key"), "size", F.lit(1).alias("n"), *[f"s{k}" for k in places]))
    by_size = (sent.where("n > 0").drop("open").unionByName(joined).groupBy("key", "size")
               .agg(F.sum("n").alias("n"), *[F.sum(f"s{k}").alias(f"s{k}") for k in places]))
    means = F.struct("size", *[_rounded(F.col(f"s{k}") / F.col("n")).alias(f"s{k}") for k in places])
    return by_size.groupBy("key").agg(F.max(means).alias("longest")).select("key", *[f"longest.s{k}" for k in places])


def _open_word_scores(words: DataFrame, model: LanguageModel, others: DataFrame) -> DataFrame:
    """``key`` and scores of distinct words that the sent table lacks."""
    looked_up = materialize(words.join(others.where("size = 0").drop("size"), "key", "left"))
    return looked_up.where("s0 IS NOT NULL").drop("word").unionByName(_gram_scores(looked_up.where("s0 IS NULL"), model, others))


def predict(docs: DataFrame, model: LanguageModel, others: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``row``, ``lang_pred`` and ``score``, the share of evidence per word for that language.

    A null text, or one without a letter, is ``und`` with score 0.  A text none of whose words or
    characters are known gets the most frequent language.  Ties go to the first language by name.
    """
    shared, places = docs.sparkSession.sparkContext.broadcast(model), range(len(model.languages))
    open_word = T.StructType([T.StructField("key", T.LongType()), T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])

    def compute(texts: pa.Array) -> list[pa.Array]:
        model = shared.value
        block, starts, ends, keys, (place, rows) = _words(texts)
        found, values = model.known(0, keys)
        scores = np.zeros((len(keys), len(model.languages)))
        scores[found] = values
        sums = np.stack([np.bincount(rows, scores[place, k], block.rows) for k in places], axis=1) if places else np.zeros((block.rows, 0))
        # Runs of non-ASCII bytes count as words, but may hold no letter.
        words = np.bincount(rows, minlength=block.rows)
        plain = np.isin(np.arange(256), list(range(0x61, 0x7B)))
        lettered = block.per_row(plain[block.bytes]) > 0
        for row in np.flatnonzero(~lettered & (words > 0)):
            lettered[row] = any(map(str.isalpha, texts[int(row)].as_py()))
        # Each other word of a text once, with its number of occurrences.
        other = ~found[place]
        pairs, n = np.unique(rows[other] * max(len(keys), 1) + place[other], return_counts=True)
        row, word = np.divmod(pairs, max(len(keys), 1))
        spelled = pa.array([block.bytes[starts[w]:ends[w]].tobytes() for w in word], pa.binary()).cast(pa.string())
        edges = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=block.rows))]).astype(np.int32)
        open_words = pa.StructArray.from_arrays([pa.array(keys[word].view(np.int64)), spelled, pa.array(n)], names=["key", "word", "n"])
        widths = np.arange(block.rows + 1, dtype=np.int32) * len(places)
        return [pa.array(words), pa.array(lettered), pa.ListArray.from_arrays(pa.array(widths), pa.array(sums.ravel(), pa.float64())),
                pa.ListArray.from_arrays(pa.array(edges), open_words)]

    fields = [("words", T.LongType()), ("lettered", T.BooleanType()), ("sums", T.ArrayType(T.DoubleType())), ("open", T.ArrayType(open_word))]
    if not places:
        return map_texts(docs, text, keep, fields, compute).select(
            "row", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    texts = materialize(map_texts(docs, text, keep, fields, compute).withColumn("id", F.monotonically_increasing_id()))
    asked = texts.select("id", F.inline("open"))
    scored = _open_word_scores(asked.select("key", "word").distinct(), model, others)
    added = asked.drop("word").join(scored, "key").groupBy("id").agg(*[F.sum(F.col("n") * F.col(f"s{k}")).alias(f"s{k}") for k in places])

    means = F.array(*[(F.col("sums")[k] + F.coalesce(f"s{k}", F.lit(0.0)) + float(model.prior[k])) / F.greatest("words", F.lit(1))
                      for k in places])
    best = F.array_max("means")
    name = F.element_at(F.array(*map(F.lit, model.languages)), F.array_position("means", best).cast("int"))
    share = 1 / F.aggregate("means", F.lit(0.0), lambda total, mean: total + F.exp(mean - best))
    return texts.join(added, "id", "left").select("row", "lettered", means.alias("means")).select(
        "row", F.when(F.col("lettered"), name).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("lettered"), share).otherwise(0.0).alias("score"))
