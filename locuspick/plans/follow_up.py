"""Jobs that read further into a finished selection: merged loci, links between loci, and annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuspick.operators import across_loci as acr
from locuspick.operators import enrichment as enr
from locuspick.operators import merged_loci as mrg
from locuspick.operators import network as net
from locuspick.operators import random_picks as rnd
from locuspick.operators import seeds as sd
from locuspick.operators import selection as sel
from locuspick.plans.network import network_pairs
from locuspick.plans.selection import annotate, flagged_candidates, select_genes_per_locus
from locuspick.plans.sqlparts import network_ctes, selection_sql, trim
from locuspick.session import materialize
from locuspick.sources.tables import Inputs


def selection_in_merged_loci(spark: SparkSession, base_dir: str) -> DataFrame:
    """The selection with overlapping loci taken as one, so that a region has one winner."""
    inp = Inputs(spark, base_dir)
    rows = annotate(inp.locus_genes, network_pairs(inp, materialized=True)).join(mrg.merged_loci(inp.locus_genes), "loci", "left")
    # The selection runs on the merged locus; each row keeps its own beside it.
    rows = materialize(rows.withColumns({
        "own": F.col("loci"), "loci": F.coalesce("merged_locus", "loci"),
        "loci_merged": F.coalesce("loci_merged", F.lit(1).cast("long"))}).drop("merged_locus"))
    return sel.selected_rows(sel.flag_candidates(rows)).select(
        F.col("loci").alias("merged_locus"), "loci_merged", F.col("own").alias("loci"), *sel.SELECTION_COLUMNS[1:])


# Every overlapping pair of regions, then the smallest locus that each can reach.
SELECTION_IN_MERGED_LOCI_SQL = selection_sql("""
SELECT loci AS merged_locus, greatest((SELECT count(*) FROM reach r WHERE r.root = selection.loci), 1) AS loci_merged,
       own AS loci, Gene, RF_Score, Training_Score, direct_PPI_count, secondary_PPI_count, CAST(tier AS INTEGER) AS tier
FROM selection""", source="merged", extra="own", prefix_ctes=r"""RECURSIVE regions AS (
  SELECT DISTINCT loci, split_part(LocusName, ':', 1) AS chrom,
         CAST(regexp_extract(LocusName, ':([0-9]+)-', 1) AS HUGEINT) AS first,
         CAST(regexp_extract(LocusName, '-([0-9]+)$', 1) AS HUGEINT) AS last
  FROM locus_genes WHERE loci IS NOT NULL AND regexp_full_match(LocusName, '[^:]+:[0-9]+-[0-9]+')),
touching AS (
  SELECT DISTINCT a.loci AS a, b.loci AS b FROM regions a JOIN regions b
  ON a.chrom = b.chrom AND a.first <= b.last AND b.first <= a.last AND a.first <= a.last AND b.first <= b.last),
reach(loci, root) USING KEY (loci) AS (
  SELECT DISTINCT loci, loci FROM locus_genes WHERE loci IS NOT NULL
  UNION
  SELECT t.b, min(r.root) FROM reach r JOIN touching t ON t.a = r.loci
  WHERE r.root < (SELECT o.root FROM recurring.reach o WHERE o.loci = t.b) GROUP BY t.b),
merged AS (
  SELECT l.* REPLACE (r.root AS loci), l.loci AS own FROM locus_genes l LEFT JOIN reach r ON r.loci = l.loci)""")


def links_across_loci(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many other loci each candidate is linked to, and how many its number of links explains."""
    inp = Inputs(spark, base_dir)
    return acr.links_across_loci(inp.locus_genes, network_pairs(inp, materialized=True))


LINKS_ACROSS_LOCI_SQL = f"""
WITH {network_ctes()},
members AS (SELECT DISTINCT loci, {trim('Gene')} AS Gene FROM locus_genes WHERE loci IS NOT NULL),
degrees AS (SELECT Gene, count(*) AS degree FROM pairs GROUP BY Gene),
total AS (SELECT count(*) AS genes FROM degrees),
sizes AS (SELECT loci, count(*) AS size FROM members SEMI JOIN degrees USING (Gene) GROUP BY loci)
SELECT m.loci, m.Gene, coalesce(d.degree, 0) AS degree,
       (SELECT count(DISTINCT o.loci) FROM pairs p JOIN members o ON o.Gene = p.neighbour
        WHERE p.Gene = m.Gene AND o.loci <> m.loci) AS linked_loci,
       coalesce((SELECT sum(CASE WHEN s.size + d.degree > genes THEN 1 ELSE 1 - exp(
            lgamma(genes - s.size + 1) + lgamma(genes - d.degree + 1) - lgamma(genes - s.size - d.degree + 1) - lgamma(genes + 1)) END)
        FROM sizes s, total WHERE s.loci <> m.loci AND d.degree > 0), 0) AS expected_loci
FROM members m LEFT JOIN degrees d ON d.Gene = m.Gene"""


def selected_annotation_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the descriptions of selected genes' proteins hold more often than those of all candidates."""
    inp = Inputs(spark, base_dir)
    identified = lambda genes: net.map_genes(genes, inp.protein_aliases).select(F.col("STRING_id").alias("string_id")).distinct()
    chosen = identified(select_genes_per_locus(spark, base_dir).select("Gene").distinct()).withColumn("selected", F.lit(True))
    proteins = (inp.protein_info.select("string_id", "annotation").join(identified(sd.candidate_genes(inp.locus_genes)), "string_id", "left_semi")
                .join(chosen, "string_id", "left").fillna(False, ["selected"]))
    return enr.annotation_words(proteins)


SELECTED_ANNOTATION_WORDS_SQL = selection_sql(f""",
candidates AS (
  SELECT d.STRING_id, bool_or(l.Gene IN (SELECT Gene FROM selection)) AS selected
  FROM cands l JOIN dict d ON upper(l.Gene) = d.alias_key GROUP BY d.STRING_id),
described AS (
  SELECT string_id, selected, list_distinct(list_transform(regexp_extract_all(annotation, '\\p{{L}}+'), lambda w: lower(w))) AS words
  FROM protein_info JOIN candidates USING (string_id) WHERE regexp_matches(annotation, '\\p{{L}}')),
totals AS (SELECT count(*) AS M, count(*) FILTER (selected) AS k FROM described),
counts AS (
  SELECT word, count(*) AS proteins, count(*) FILTER (selected) AS hits
  FROM (SELECT selected, unnest(words) AS word FROM described) GROUP BY word),
cases AS (
  SELECT proteins, hits, least(1, sum(exp(
           lgamma(k + 1) - lgamma(i + 1) - lgamma(k - i + 1) + lgamma(M - k + 1) - lgamma(proteins - i + 1)
           - lgamma(M - k - proteins + i + 1) - lgamma(M + 1) + lgamma(proteins + 1) + lgamma(M - proteins + 1)))) AS p
  FROM (SELECT *, unnest(range(greatest(hits, proteins + k - M), least(proteins, k) + 1)) AS i
        FROM (SELECT DISTINCT proteins, hits FROM counts), totals)
  GROUP BY proteins, hits),
tested AS (SELECT word, proteins, hits, round(p, 12) AS p FROM counts JOIN cases USING (proteins, hits)),
bounds AS (SELECT *, p * count(*) OVER () / count(*) OVER (ORDER BY p) AS bound FROM tested)
SELECT word, proteins, hits AS selected_proteins, proteins * k / M AS expected, p AS p_value,
       min(bound) OVER (ORDER BY p DESC) AS q_value
FROM bounds, totals""")


def selected_links_against_chance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the selected genes interact with each other more than random genes of the same loci would."""
    inp = Inputs(spark, base_dir)
    pairs = network_pairs(inp, materialized=True)
    rows = materialize(flagged_candidates(inp, pairs=pairs).select("loci", "Gene", "selected"))
    return rnd.links_against_chance(rows, rows.where("selected"), pairs)
