"""Links among selected genes, compared with genes picked at random from the same loci.

A random pick takes from every locus as many distinct genes as are selected there.  The mean number of
links follows from the chance that both ends of a pair are picked.  How often a pick has as many links
as the selection is counted over ``BLOCKS`` times 64 picks, drawn once for each locus and kept as
bits, so that a pair of genes costs one comparison for 64 picks.  All bits of a gene travel in one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuspick.operators.candidates import LOCUS_KEY, pairs_within_loci, with_locus_key
from locuspick.session import materialize

# 6,400 picks: the chance is at most 0.02 off in all but about one of 700 cases, and mostly far less.
BLOCKS = 100
# Random numbers that a task holds at once.
MOST_NUMBERS = 4_000_000


def random_picks(loci: DataFrame) -> DataFrame:
    """``(Gene, bits)``: in which picks each wanted gene is, 64 to a number, from ``(seed, genes, take)`` for each locus.

    ``genes`` holds structs of ``Gene`` and ``wanted``.  Picks depend on the seed and the order of the
    genes alone, so reruns agree.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def picked() -> pa.RecordBatch:
            edges = pa.array(np.arange(len(names) + 1, dtype=np.int32) * BLOCKS)
            bits = pa.ListArray.from_arrays(edges, pa.array(np.concatenate(held).ravel()))
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), bits], names=["Gene", "bits"])

        names, held = [], []
        for batch in batches:
            for seed, genes, take in zip(*(batch.column(c).to_pylist() for c in ("seed", "genes", "take"))):
                numbers, size = np.random.default_rng(seed), len(genes)
                wanted = [i for i, gene in enumerate(genes) if gene["wanted"]]
                most, parts = max(1, MOST_NUMBERS // (64 * size)), []
                for start in range(0, BLOCKS, most):
                    drawn = numbers.random((size, min(most, BLOCKS - start) * 64))
                    chosen = drawn[wanted] <= np.partition(drawn, take - 1, axis=0)[take - 1]
                    parts.append(np.packbits(chosen, axis=1, bitorder="little").view("<i8"))
                names += [genes[i]["Gene"] for i in wanted]
                held.append(np.concatenate(parts, axis=1))
                if len(names) * BLOCKS > MOST_NUMBERS // 4:
                    yield picked()
                    names, held = [], []
        if names:
            yield picked()

    drawn = loci.select("seed", "genes", "take").mapInArrow(run, "Gene string, bits array<bigint>")
    # A gene of several loci is in a pick if any of them picks it.
    return drawn.groupBy("Gene").agg(F.array(*[F.bit_or(F.col("bits")[i]) for i in range(BLOCKS)]).alias("bits"))


def links_against_chance(candidates: DataFrame, selected: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row: ``selected_genes``, ``links``, ``expected_links`` and ``p_value``.

    ``candidates`` and ``selected`` hold ``(loci, Gene)``, repeats counting once and NULL loci being one
    locus.  The genes of one locus meet in one task; there are no more of them than distinct genes.
    """
    places = lambda table: with_locus_key(table).select(*LOCUS_KEY, "Gene").distinct()
    members, chosen = places(candidates), places(selected)
    sizes = members.groupBy(*LOCUS_KEY).agg(F.count("*").alias("size")).join(
        chosen.groupBy(*LOCUS_KEY).agg(F.count("*").alias("take")), LOCUS_KEY)
    # Loci that select nothing never add a gene.
    members = materialize(members.join(sizes, LOCUS_KEY))
    left_out = 1 - F.col("take") / F.col("size")
    genes = materialize(members.groupBy("Gene").agg(F.product(left_out).alias("missed")).join(
        chosen.select("Gene").distinct().withColumn("selected", F.lit(True)), "Gene", "left").fillna(False, ["selected"]))
    other = lambda table: table.withColumnsRenamed({c: f"other_{c}" for c in ("missed", "selected", "bits")} | {"Gene": "neighbour"})
    linked = materialize(pairs.where(F.col("Gene") < F.col("neighbour")).join(genes, "Gene").join(other(genes), "neighbour"))

    # Two genes of one locus are left out together a little less often than if it chose them apart.
    together = F.when(F.col("take") < F.col("size"),
                      (F.col("size") - F.col("take") - 1) * F.col("size") / ((F.col("size") - 1) * (F.col("size") - F.col("take")))).otherwise(1.0)
    shared = (pairs_within_loci(linked.select("Gene", "neighbour"), members)
              .groupBy("Gene", "neighbour").agg(F.product(together).alias("together")))
    both = 1 - F.col("missed") - F.col("other_missed") + F.col("missed") * F.col("other_missed") * F.coalesce("together", F.lit(1.0))
    certain = (F.col("missed") == 0) & (F.col("other_missed") == 0)
    found = linked.join(shared, ["Gene", "neighbour"], "left").agg(
        F.count_if(F.col("selected") & F.col("other_selected")).alias("links"),
        F.coalesce(F.sum(both), F.lit(0.0)).alias("expected_links"), F.count_if(certain).alias("certain"))

    seed = F.pmod(F.xxhash64(*LOCUS_KEY), F.lit(1 << 62)).alias("seed")
    uncertain = linked.where(~certain).select("Gene", "neighbour")
    # Only the genes of these links are followed through the picks.
    wanted = uncertain.select(F.explode(F.array("Gene", "neighbour")).alias("Gene")).distinct().withColumn("wanted", F.lit(True))
    loci = (members.join(wanted, "Gene", "left").fillna(False, ["wanted"]).groupBy(*LOCUS_KEY, "take")
            .agg(F.array_sort(F.collect_list(F.struct("Gene", "wanted"))).alias("genes"), F.bool_or("wanted").alias("any"))
            .where("any").select(seed, "genes", "take"))
    bits = materialize(random_picks(loci))
    each = [F.sum(F.shiftright(F.col("bits").bitwiseAND(F.col("other_bits")), i).bitwiseAND(F.lit(1))) for i in range(64)]
    drawn = (uncertain.join(bits, "Gene").join(other(bits), "neighbour")
             .select(F.posexplode(F.arrays_zip("bits", "other_bits")).alias("block", "both")).select("block", "both.*")
             .groupBy("block").agg(F.array(*each).alias("links")))
    blocks = members.sparkSession.range(BLOCKS).withColumnRenamed("id", "block")
    none = F.array_repeat(F.lit(0).cast("long"), 64)
    picks = blocks.join(drawn, "block", "left").select(F.explode(F.coalesce("links", none)).alias("drawn"))
    selected_genes = chosen.select("Gene").distinct().agg(F.count("*").alias("selected_genes"))
    # Both are single rows.
    known = F.broadcast(found.join(F.broadcast(selected_genes), F.lit(True)))
    return picks.join(known, F.lit(True)).groupBy("selected_genes", "links", "expected_links").agg(
        F.avg((F.col("drawn") + F.col("certain") >= F.col("links")).cast("double")).alias("p_value"))
