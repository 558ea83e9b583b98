"""Group spelling variants: every word with the far more frequent word that lies one edit away.

Two words are near if one becomes the other by inserting, deleting or replacing one letter.  For each
word all such edits are generated inside its task and looked up in Bloom filters of the vocabulary,
one filter for each word length.  A filter is cut into blocks of 64 bits, so a look-up reads one
number.  Only edits that a filter knows are shuffled, to an exact join with the vocabulary that
removes the filters' mistakes.

An insertion is the other word's deletion, and of two words that differ in one letter only the one
with the smaller letter there generates the other, so each pair is found once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuspick.llm.shipping import ship_package
from locuspick.llm.textblocks import mix
from locuspick.session import materialize

# Latin letters, accented ones included.
LETTERS = "A-Za-zÀ-ÿ"
MIN_CHARS, MIN_OCCURRENCES = 7, 2
# A word is a variant of a near word that occurs at least so many times as often.
DOMINANCE = 10

# A block of 64 bits for every so many words, and bits set for each of them: about 1 unknown edit in 1000 passes.
BLOCK_WORDS, BITS = 2, 5
# Words that one set of filters may hold, which bounds it to 32 MB.  Larger vocabularies take several sets in turn.
FILTER_WORDS = 1 << 23
# Edits that are looked up at once.
BATCH_EDITS = 1 << 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_FACTOR, -1, 1 << 64))


def word_counts(docs: DataFrame, text: str = "text", min_chars: int = MIN_CHARS, min_occurrences: int = MIN_OCCURRENCES) -> DataFrame:
    """``word`` and ``n``: runs of letters in all texts, A-Z in lower case, that are long and frequent enough."""
    runs = F.regexp_extract_all(F.col(f"`{text}`").cast("string"), F.lit(f"[{LETTERS}]{{{min_chars},}}"), F.lit(0))
    # Counted before their case is folded, so that each spelling is folded once.
    return (docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
            .groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_occurrences))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the words of each length, and their code points in rows."""
    lengths = np.asarray(pc.utf8_length(words))
    for length in np.unique(lengths[lengths > 0]):
        places = np.flatnonzero(lengths == length)
        texts = np.array(words.take(pa.array(places)).to_pylist(), dtype=f"<U{length}")
        yield places, texts.view(np.uint32).reshape(len(places), length).astype(np.uint64)


def _powers(length: int) -> np.ndarray:
    factors = np.full(length, _FACTOR, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def _bits(keys: np.ndarray) -> np.ndarray:
    """The bits of a key in its block."""
    bits = np.zeros_like(keys)
    for k in range(BITS):
        bits |= np.uint64(1) << ((keys >> np.uint64(6 * k)) & np.uint64(63))
    return bits


def _block(keys: np.ndarray, count: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)


def _texts(codes: np.ndarray) -> np.ndarray:
    """Rows of code points as texts."""
    return np.ascontiguousarray(codes.astype(np.uint32)).view(f"<U{codes.shape[1]}").ravel()


def _filters(words: DataFrame, blocks: dict[int, int], turn: int, turns: int) -> dict[int, np.ndarray]:
    """A filter for each word length, of the words whose turn it is."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes in _by_length(batch.column(0)):
                length = codes.shape[1]
                keys = mix((codes * _powers(length)).sum(axis=1))
                keys = keys[keys % np.uint64(turns) == turn]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), length, np.int32)), pa.array(_block(keys, blocks[length]).view(np.int64)),
                                                  pa.array(_bits(keys).view(np.int64))], names=["length", "block", "bits"])

    found = words.select("word").mapInArrow(run, "length int, block long, bits long").groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (np.asarray(column) for column in found.columns)
    out = {}
    for one, count in blocks.items():
        out[one] = np.zeros(count, dtype=np.uint64)
        out[one][block[length == one]] = bits[length == one].view(np.uint64)
    return out


def known_edits(codes: np.ndarray, letters: np.ndarray, filters: dict[int, np.ndarray], turn: int = 0, turns: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``codes`` (words of one length) and their edits that the filters know, as texts."""
    length = codes.shape[1]

    def known(keys: np.ndarray, own: np.ndarray | None) -> np.ndarray:
        if own is None:
            return np.zeros(keys.shape, dtype=bool)
        keys = mix(keys)
        bits = _bits(keys)
        return ((own[_block(keys, len(own))] & bits) == bits) & (keys % np.uint64(turns) == turn)

    powers = _powers(length)
    terms = codes * powers
    total = terms.sum(axis=1)
    # Without letter i, those behind it move one place forward.
    before = np.cumsum(terms, axis=1) - terms
    behind = total[:, None] - before - terms
    # Of equal letters in a row, only the last is deleted.
    last = np.ones(codes.shape, dtype=bool)
    last[:, :-1] = codes[:, :-1] != codes[:, 1:]
    row, place = np.nonzero(known(before + behind * _INVERSE, filters.get(length - 1)) & last)
    rest = np.arange(length - 1)
    yield row, _texts(np.take_along_axis(codes[row], rest + (rest >= place[:, None]), axis=1)) if length > 1 else np.zeros(0, str)
    for place in range(length):
        keys = total[:, None] + (letters - codes[:, place, None]) * powers[place]
        row, letter = np.nonzero(known(keys, filters.get(length)) & (letters > codes[:, place, None]))
        edited = codes[row]
        edited[:, place] = letters[letter]
        yield row, _texts(edited)


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of near words in both directions: ``word``, ``n``, ``near`` and ``near_n``."""
    spark = words.sparkSession
    ship_package(spark)
    counts = {r["length"]: r["count"] for r in words.groupBy(F.char_length("word").alias("length")).count().collect()}
    turns = max(1, math.ceil(sum(counts.values()) / FILTER_WORDS))
    blocks = {length: math.ceil(count / turns / BLOCK_WORDS) for length, count in counts.items()}
    used = words.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    letters = np.array(sorted(ord(r["letter"]) for r in used if r["letter"]), dtype=np.uint64)

    def edits_known_to(filters, turn: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for places, codes in _by_length(batch.column(0)):
                    step = max(1, BATCH_EDITS // max(len(letters), codes.shape[1]))
                    for start in range(0, len(codes), step):
                        for row, edits in known_edits(codes[start:start + step], letters, filters.value, turn, turns):
                            source = batch.take(pa.array(places[start + row]))
                            yield pa.RecordBatch.from_arrays([*source.columns, pa.array(edits.tolist(), pa.string())], names=["word", "n", "near"])
        return run

    edits = None
    for turn in range(turns):
        filters = spark.sparkContext.broadcast(_filters(words, blocks, turn, turns))
        found = words.select("word", "n").mapInArrow(edits_known_to(filters, turn), "word string, n long, near string")
        edits = found if edits is None else edits.unionByName(found)
    pairs = edits.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    there, back = F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.explode(F.array(there, back)).alias("pair")).select("pair.*")


def _followed(links: DataFrame, longest: int) -> DataFrame:
    """``word`` and ``root``: the end of each word's chain of forms, of up to ``longest`` links."""
    roots = links.select("word", F.col("form").alias("root"))
    # Each round doubles the length that is followed.
    for _ in range(math.ceil(math.log2(max(longest, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots


def spelling_variants(counts: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each row of ``word`` and ``n``.

    The form is the near word that occurs most (ties: the first by code points), if it occurs at least
    ``dominance`` times as often.  The root is where following the forms ends, the word itself without one.
    Words must not repeat; a null or empty word is near to none.
    """
    words = materialize(counts.select("word", F.col("n").cast("long").alias("n")))
    first = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near")))
    near = near_words(words.where("word <> ''")).groupBy("word").agg(F.count("*").alias("n_near"), first.alias("first"))
    often = -F.col("first.less") >= dominance * F.col("n")
    formed = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, F.col("first.near")).alias("form"), F.when(often, -F.col("first.less")).alias("form_n")))
    # Counts grow by ``dominance`` with each link, which bounds the length of a chain.
    least, most = words.agg(F.min("n"), F.max("n")).first()
    longest = math.floor(math.log(max(most or 1, 1) / max(least or 1, 1)) / math.log(dominance)) + 1
    roots = _followed(formed.where("form IS NOT NULL").select("word", "form"), longest)
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
