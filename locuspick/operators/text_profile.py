"""The text profile: neighbour lists and network counts computed the way the original
scripts compute them, for auditing results produced by those scripts.

The original builds neighbour lists as text and counts on that text, which
departs from the whole-symbol definition in several ways, all reproduced here:

* symbols are upper-cased by the identifier mapping, one mapping row per
  gene-list row, so repeated symbols repeat edges;
* link rows are paired with every identical row (a natural join on both
  identifiers and the three channels, missing matching missing), so ``k``
  identical rows give ``k²`` edge rows;
* out-lists and in-lists are joined in file order with ``", "``; every
  ``"NA,"`` is then deleted, which also cuts symbols ending in ``NA``;
* the in-list and out-list are joined with ``","`` but split on ``", "``, so
  their boundary items fuse; a missing side is the text ``NA``;
* the direct count is the number of non-overlapping matches of the unescaped
  alternation of all seed symbols in the list text (so ``ACE`` also matches
  ``BACE1``);
* the secondary count matches list items against the items of seed lists
  (a missing list matches a missing list) and is multiplied by the number of
  rows the gene has in the candidate table.

Each gene's list text is built in one task from its ordered items; the
whole-symbol profile (the default elsewhere in the package) never needs that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuspick.functions.columns import trim_ws
from locuspick.operators.network import alias_dictionary, has_evidence

# Text removed from every joined list by the original scripts.
LIST_MARKER = "NA,"
ITEM_SEPARATOR = ", "
SIDE_SEPARATOR = ","
MISSING_TEXT = "NA"

# Symbols that mean something else as a pattern, or that hold a character of the separators.
ODD_SYMBOL = r"[.\\\[\](){}*+?^$|, ]"


def text_mapping(gene_list: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(Gene, STRING_id)`` per mapped gene-list row: trimmed, upper-cased, repeats kept."""
    genes = (gene_list.select(F.upper(trim_ws("Gene")).alias("Gene"))
             .where(F.col("Gene").isNotNull() & (F.col("Gene") != "") & (F.col("Gene") != MISSING_TEXT)))
    dictionary = alias_dictionary(aliases)
    return genes.join(dictionary, genes["Gene"] == dictionary["alias_key"]).select("Gene", "STRING_id")


def text_edges(links: DataFrame, mapping: DataFrame) -> DataFrame:
    """Labelled edge rows with their repeat count ``reps`` and file position ``ord``.

    Link rows are labelled first (the mapping join keeps only rows whose two
    proteins are listed genes), then identical rows are collapsed with their
    count ``k`` and first position.  The natural self-join of the original
    repeats them ``k²`` times, and each symbol once per listing, so
    ``reps = k²·r1·r2`` with ``r1`` and ``r2`` the listings of the two symbols.
    None of these rows is materialised, and only labelled rows are shuffled.
    """
    channels = ["coexpression", "experiments", "database"]
    listed = mapping.groupBy("Gene", "STRING_id").agg(F.count("*").alias("listings"))
    m1 = listed.select(F.col("STRING_id").alias("protein1"), F.col("Gene").alias("Gene1"), F.col("listings").alias("r1"))
    m2 = listed.select(F.col("STRING_id").alias("protein2"), F.col("Gene").alias("Gene2"), F.col("listings").alias("r2"))
    labelled = (links.select("protein1", "protein2", *channels,
                             F.monotonically_increasing_id().alias("ord"))
                .where(has_evidence())
                .join(m1, "protein1").join(m2, "protein2"))
    return (labelled.groupBy("protein1", "protein2", *channels, "Gene1", "Gene2", "r1", "r2")
            .agg(F.count("*").alias("k"), F.min("ord").alias("ord"))
            .select("protein1", "protein2", "ord", "Gene1", "Gene2",
                    (F.col("k") * F.col("k") * F.col("r1") * F.col("r2")).alias("reps")))


def _side_text(edges: DataFrame, key: str, item: str, name: str) -> DataFrame:
    """The joined and stripped list text of each gene, without copies that no later step can tell apart.

    Of a run of equal items the first may fuse with what stands before it and the last with what
    follows; all between give the same item, which the final split keeps once.  So three copies
    stand for any number of them.  Only a symbol that ends like the marker needs all its
    copies, because each fuses with the next into one long item.
    """
    copies = F.when(F.col(item).endswith(MISSING_TEXT), F.col("reps")).otherwise(F.least("reps", F.lit(3)))
    parts = F.struct("protein1", "ord", F.col(item).alias("item"), copies.cast("int").alias("copies"))
    ordered = F.array_sort(F.collect_list(parts))
    items = F.flatten(F.transform(ordered, lambda s: F.array_repeat(s["item"], s["copies"])))
    text = F.replace(F.array_join(items, ITEM_SEPARATOR), F.lit(LIST_MARKER), F.lit(""))
    return (edges.where(F.col(key) != MISSING_TEXT).groupBy(F.col(key).alias("Gene"))
            .agg(text.alias(name)))


def text_interactor_lists(edges: DataFrame) -> DataFrame:
    """``(Gene, interactors)``: the items left after the original's split and de-duplication."""
    out_lists = _side_text(edges, "Gene1", "Gene2", "out_text")
    in_lists = _side_text(edges, "Gene2", "Gene1", "in_text")
    joined = out_lists.join(in_lists, "Gene", "full")
    text = F.concat(F.coalesce("in_text", F.lit(MISSING_TEXT)), F.lit(SIDE_SEPARATOR),
                    F.coalesce("out_text", F.lit(MISSING_TEXT)))
    return joined.select("Gene", F.array_distinct(F.split(text, ITEM_SEPARATOR)).alias("interactors"))


def item_matches(items: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(item, matches)``: non-overlapping occurrences of seed symbols in each distinct text of ``item``.

    Equals the matches of the sorted alternation of all ``seeds`` (``Gene``), as long as these are plain
    symbols: of several that match at one place, the shortest comes first.  Parts of the
    items meet the seeds in a join, so the cost does not grow with items times seeds.  Items
    without a match are left out.
    """
    lengths = sorted(r[0] for r in seeds.select(F.char_length("Gene")).distinct().collect())
    parts = (items.select("item").where("item IS NOT NULL").distinct()
             .select("item", F.explode(F.sequence(F.lit(1), F.char_length("item"))).alias("at"))
             .select("item", "at", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("size"))
             .where(F.expr("at + size - 1 <= char_length(item)")))
    found = (parts.withColumn("Gene", F.expr("substring(item, at, size)")).join(seeds, "Gene", "left_semi")
             .groupBy("item").agg(F.array_sort(F.collect_list(F.struct("at", "size"))).alias("found")))
    # From left to right, a match counts if it starts behind the last one that counted.
    taken = F.expr("""aggregate(found, struct(1 AS next, 0L AS n),
        (seen, one) -> if(one.at >= seen.next, struct(one.at + one.size AS next, seen.n + 1 AS n), seen), seen -> seen.n)""")
    return found.select("item", taken.alias("matches"))


def _whole_text_matches(texts: DataFrame, seeds: DataFrame, odd: DataFrame) -> DataFrame:
    """``(Gene, whole)`` for texts in which one of the ``odd`` symbols matches: matches of all seeds."""
    pattern = lambda rows, name: rows.agg(F.array_join(F.array_sort(F.collect_list("Gene")), "|").alias(name))
    texts = texts.select("Gene", F.array_join("interactors", ITEM_SEPARATOR).alias("text"))
    # Both patterns are single rows.
    touched = texts.crossJoin(F.broadcast(pattern(odd, "odd"))).where(F.rlike("text", F.col("odd"))).select("Gene", "text")
    return touched.crossJoin(F.broadcast(pattern(seeds, "all"))).select("Gene", F.regexp_count("text", "all").alias("whole"))


def text_counts(locus_genes: DataFrame, lists: DataFrame) -> DataFrame:
    """``(Gene, direct_PPI_count, secondary_PPI_count)`` per trimmed candidate symbol, text profile.

    A plain seed symbol can only match inside a list item, so each distinct item is matched once.
    Symbols that read as a pattern, or hold part of a separator, can match across
    items; texts in which one does are matched as a whole.
    """
    rows = locus_genes.select(trim_ws("Gene").alias("Gene"), "Training_Score")
    seeds = rows.where((F.col("Training_Score") == 1) & F.col("Gene").isNotNull()).select("Gene")
    is_odd = (F.col("Gene") == "") | F.col("Gene").rlike(ODD_SYMBOL)
    seed_items = (seeds.distinct().join(lists, "Gene", "left")
                  .select(F.explode_outer("interactors").alias("_seed_value")).distinct()
                  .withColumn("_seed_item", F.lit(True)))
    genes = rows.groupBy("Gene").agg(F.count("*").alias("_rows"))
    items = (genes.join(lists, "Gene", "left")
             .select("Gene", "_rows", F.explode_outer("interactors").alias("item")))
    counts = (items.join(item_matches(items, seeds.where(~is_odd)), "item", "left")
              .join(seed_items, F.col("item").eqNullSafe(F.col("_seed_value")), "left")
              .groupBy("Gene").agg(F.first("_rows").alias("_rows"), F.sum("matches").alias("direct"),
                                   F.count_if(F.col("_seed_item").isNotNull()).alias("_found")))
    odd = seeds.where(is_odd)
    if odd.take(1):
        counts = (counts.join(_whole_text_matches(lists.join(genes, "Gene", "left_semi"), seeds, odd), "Gene", "left")
                  .withColumn("direct", F.coalesce("whole", "direct")))
    return counts.select("Gene", F.coalesce("direct", F.lit(0)).cast("long").alias("direct_PPI_count"),
                         (F.col("_rows") * F.col("_found")).cast("long").alias("secondary_PPI_count"))
