"""Mix sources to target weights by Sainte-Laguë apportionment of equal blocks of words.

Targets say how many words each source gives to the mix.  They are turned into whole blocks, first
over the sources and then over each source's shards, always by the highest quotients
``votes / (2 * seats + 1)``.  A shard lays its documents on a line in a seeded order and the mix
takes its quota of blocks from the front, going round again when the quota exceeds the line.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locuspick.llm.textblocks import NON_SPACE, TextBlock, map_texts

# No source gives more than this many times its own words.
MAX_PASSES = 3

# One word before each white space, with what stands in front of it.
_WORD_ENDS = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def sainte_lague(votes: np.ndarray, seats: int) -> np.ndarray:
    """Seats by highest quotients; equal quotients go to the earlier entry.

    The common divisor is found by bisection, which gives the same seats as handing them out one
    by one but takes no longer for a billion seats.
    """
    votes = np.asarray(votes, dtype=np.float64)
    won = np.zeros(len(votes), dtype=np.int64)
    if seats <= 0 or not votes.sum() > 0:
        return won
    allotted = lambda divisor: np.floor(votes / divisor + 0.5).astype(np.int64)
    low, high = votes.sum() / (seats + len(votes) + 1), 2 * votes.max() + 1
    for _ in range(200):
        middle = (low + high) / 2
        if allotted(middle).sum() > seats:
            low = middle
        else:
            high = middle
    won = allotted(high)
    while (left := seats - int(won.sum())) > 0:
        order = np.lexsort((np.arange(len(votes)), -votes / (2 * won + 1)))
        won[order[:min(left, np.count_nonzero(votes))]] += 1
    return won


def capped_targets(sizes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Share all words by weight; what exceeds a source's cap is shared again among the others."""
    caps = MAX_PASSES * sizes.astype(np.float64)
    targets = np.zeros(len(sizes))
    free = caps > 0
    left = float(sizes.sum())
    while free.any():
        share = left * weights / weights[free].sum()
        over = free & (share > caps)
        if not over.any():
            targets[free] = share[free]
            break
        targets[over] = caps[over]
        left -= caps[over].sum()
        free &= ~over
    return targets


def _count_words(texts: pa.Array) -> list[pa.Array]:
    block = TextBlock(texts)
    return [pa.array(np.bincount(block.runs(NON_SPACE)[2], minlength=block.rows).astype(np.int64))]


def sized_rows(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``row`` and ``size``, the number of words of the whole text (null text: 0)."""
    return map_texts(docs, text, keep, [("size", T.LongType())], _count_words)


def _source_quotas(weights: tuple[float, ...], block_words: int):
    def allocate(sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values("source_key", kind="stable").reset_index(drop=True)
        sizes = sources["source_size"].to_numpy(np.int64)
        targets = capped_targets(sizes, np.resize(np.asarray(weights, dtype=np.float64), len(sizes)))
        quotas = sainte_lague(targets, int(round(sizes.sum() / block_words)))
        return sources.assign(target=targets, quota=quotas)[["source_key", "source_size", "target", "quota"]]
    return allocate


def _shard_quotas(block_words: int):
    def allocate(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("shard").reset_index(drop=True)
        quotas = sainte_lague(shards["shard_size"].to_numpy(), int(shards["quota"].iloc[0]))
        words = np.minimum(quotas * block_words, MAX_PASSES * shards["shard_size"])
        return shards.assign(shard_words=words.astype(np.int64)).drop(columns=["quota"])
    return allocate


def mix_sources(sized: DataFrame, source: str, order: str, weights: tuple[float, ...] = (1, 2, 3),
                block_words: int = 8, shards: int = 2000, seed: int = 0) -> DataFrame:
    """Add to ``row`` and ``size``: ``source_size``, ``target`` and ``taken``, the words the mix takes.

    ``source`` and ``order`` name fields of ``row``: the source, and an identifier that fixes the
    seeded order.  Sources are taken by code point with null last, and ``weights`` repeat over them.

    Large sources are split so that no shard holds much more than one part in ``shards`` of all
    words; at most that many sources are split, so the table that says so is small enough to send to
    every task.  Repeated rows are separate documents; rows without words take nothing.  A run over
    the same rows gives the same result.
    """
    # '=' sorts before '~', so null comes last.
    key = F.coalesce(F.concat(F.lit("="), F.col(f"row.`{source}`")), F.lit("~"))
    rows = sized.withColumns({"source_key": key, "place": F.xxhash64(F.lit(seed), F.col(f"row.`{order}`"))})
    sources = rows.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    shard_limit = max(total // shards, 1)
    split = (sources.where(F.col("source_size") > shard_limit)
             .select("source_key", F.ceil(F.col("source_size") / shard_limit).alias("parts")))
    rows = (rows.join(F.broadcast(split), "source_key", "left")
            .withColumn("shard", F.pmod("place", F.coalesce("parts", F.lit(1))).cast("long")).drop("parts"))

    quotas = sources.groupBy(F.lit("all")).applyInPandas(
        _source_quotas(weights, block_words), "source_key string, source_size long, target double, quota long")
    cells = rows.groupBy("source_key", "shard").agg(F.sum("size").alias("shard_size")).join(quotas, "source_key")
    cells = cells.groupBy("source_key").applyInPandas(
        _shard_quotas(block_words), "source_key string, shard long, shard_size long, source_size long, "
                                    "target double, shard_words long")

    line = "PARTITION BY source_key, shard ORDER BY place, row.`{0}`, size ROWS UNBOUNDED PRECEDING".format(order)
    return (rows.join(cells, ["source_key", "shard"])
            .withColumn("start", F.expr(f"sum(size) OVER ({line}) - size"))
            .withColumn("passes", F.expr("CASE WHEN shard_size > 0 THEN shard_words DIV shard_size ELSE 0 END"))
            .withColumn("taken", F.expr("passes * size + greatest(0, least(size, "
                                        "shard_words - passes * shard_size - start))"))
            .select("row", "size", "source_size", "target", "taken"))


def taken_rows(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The mix itself: each document as often as it is taken, the last copy cut where its words end."""
    fields = [f.name for f in mixed.schema["row"].dataType.fields]
    copies = mixed.where("taken > 0").select(
        "row", "size", F.explode(F.expr("sequence(1, CAST(ceil(taken / size) AS INT))")).alias("copy"), "taken")
    words = F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size"))
    whole = F.col(f"row.`{text}`")
    cut = F.when(words == F.col("size"), whole).otherwise(
        F.array_join(F.slice(F.split(whole, _WORD_ENDS), F.lit(1), words.cast("int")), ""))
    return copies.select(*[(cut if f == text else F.col(f"row.`{f}`")).alias(f) for f in fields])
