"""Audit and summary jobs over the inputs, the network and the selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuspick.operators import audits as au
from locuspick.operators import candidates as cand
from locuspick.operators import network as net
from locuspick.operators import seeds as sd
from locuspick.operators import selection as sel
from locuspick.plans.network import network_pairs
from locuspick.plans.selection import select_genes_per_locus
from locuspick.plans.sqlparts import cands_cte, network_ctes, selection_sql, trim
from locuspick.session import materialize
from locuspick.sources.schemas import LINK_SCORE_COLUMNS, LOCUS_GENE_COLUMNS
from locuspick.sources.tables import Inputs

# Evidence levels of the sweep; 0 is the unthresholded network.
SWEEP_LEVELS = (0, 150, 400, 700, 900)


def alias_ambiguity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Human aliases naming several proteins, with the protein the mapping picks."""
    return au.alias_ambiguity(Inputs(spark, base_dir).protein_aliases)


ALIAS_AMBIGUITY_SQL = f"""
SELECT upper({trim('alias')}) AS alias, CAST(count(DISTINCT string_id) AS BIGINT) AS proteins,
       min(string_id) AS chosen
FROM protein_aliases WHERE starts_with(string_id, '9606.')
GROUP BY 1 HAVING count(DISTINCT string_id) >= 2"""


def one_way_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Protein pairs stored in one direction only."""
    return au.one_way_links(Inputs(spark, base_dir).protein_links)


ONE_WAY_LINKS_SQL = """
SELECT DISTINCT protein1, protein2 FROM protein_links a
WHERE protein1 <> protein2
  AND NOT EXISTS (SELECT 1 FROM protein_links b WHERE b.protein1 = a.protein2 AND b.protein2 = a.protein1)"""


def repeated_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directed pairs on more than one row, and how many distinct rows they hold."""
    return au.repeated_links(Inputs(spark, base_dir).protein_links)


REPEATED_LINKS_SQL = f"""
SELECT protein1, protein2, CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM protein_links b
              WHERE b.protein1 = a.protein1 AND b.protein2 = a.protein2)) AS BIGINT) AS variants
FROM protein_links a GROUP BY protein1, protein2 HAVING count(*) >= 2"""


def repeated_candidate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored candidate rows delivered more than once, with their number of copies."""
    return au.repeated_candidate_rows(Inputs(spark, base_dir).locus_genes)


REPEATED_CANDIDATE_ROWS_SQL = (f"SELECT {', '.join(LOCUS_GENE_COLUMNS)}, CAST(count(*) AS BIGINT) AS copies "
                               f"FROM locus_genes GROUP BY ALL HAVING count(*) > 1")


def genes_in_several_loci(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate genes placed in two or more loci."""
    return au.genes_in_several_loci(Inputs(spark, base_dir).locus_genes)


GENES_IN_SEVERAL_LOCI_SQL = f"""
SELECT {trim('Gene')} AS Gene, CAST(count(DISTINCT loci) AS BIGINT) AS loci_count
FROM locus_genes WHERE loci IS NOT NULL GROUP BY 1 HAVING count(DISTINCT loci) >= 2"""


def hub_proteins_top20(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty human proteins with most partners (ties with the twentieth kept)."""
    inp = Inputs(spark, base_dir)
    return au.hub_proteins(inp.protein_links, inp.protein_info, 20)


HUB_PROTEINS_TOP20_SQL = """
WITH human AS (SELECT protein1, protein2 FROM protein_links
               WHERE starts_with(protein1, '9606.') AND starts_with(protein2, '9606.')),
partners AS (SELECT string_id, CAST(count(DISTINCT other) AS BIGINT) AS partners FROM (
    SELECT protein1 AS string_id, protein2 AS other FROM human
    UNION ALL SELECT protein2, protein1 FROM human) WHERE string_id <> other GROUP BY 1),
ranked AS (SELECT *, rank() OVER (ORDER BY partners DESC) AS r FROM partners)
SELECT r.string_id, r.partners, i.preferred_name FROM ranked r
LEFT JOIN protein_info i ON i.string_id = r.string_id
WHERE r.partners >= (SELECT min(partners) FROM (SELECT partners FROM partners ORDER BY partners DESC LIMIT 20))"""


def approx_partner_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct partners of every human protein, from a skew-free two-stage aggregation."""
    return au.approx_partner_counts(Inputs(spark, base_dir).protein_links)


# Exact counts, which the estimates must meet within 5%.
EXACT_PARTNER_COUNTS_SQL = """
WITH human AS (SELECT protein1, protein2 FROM protein_links
               WHERE starts_with(protein1, '9606.') AND starts_with(protein2, '9606.'))
SELECT string_id, count(DISTINCT CASE WHEN other <> string_id THEN other END) AS partners FROM (
    SELECT protein1 AS string_id, protein2 AS other FROM human
    UNION ALL SELECT protein2, protein1 FROM human) GROUP BY 1"""


def channel_evidence_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage and mean strength of each score column over human links."""
    return au.channel_evidence_summary(Inputs(spark, base_dir).protein_links)


CHANNEL_EVIDENCE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS channel, CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> 0) AS BIGINT) "
    f"AS nonzero_rows, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
    f"avg({c}) FILTER (WHERE {c} <> 0) AS mean_nonzero FROM protein_links "
    f"WHERE starts_with(protein1, '9606.') AND starts_with(protein2, '9606.')"
    for c in LINK_SCORE_COLUMNS)


def gene_list_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of the gene list and of the candidate genes the network reaches."""
    inp = Inputs(spark, base_dir)
    genes = net.listed_genes(inp.gene_list)
    mapping = net.map_genes(genes, inp.protein_aliases)
    networked = net.interactor_pairs(inp.protein_links, mapping).select("Gene").distinct()
    candidates = sd.candidate_genes(inp.locus_genes)
    metrics = [
        ("listed_rows", inp.gene_list.where(F.col("Gene").isNotNull())),
        ("genes", genes),
        ("mapped", mapping),
        ("networked", networked),
        ("candidates", candidates),
        ("candidates_networked", candidates.join(networked, "Gene", "left_semi")),
    ]
    long = None
    for name, df in metrics:
        part = df.agg(F.count("*").alias("n")).withColumn("metric", F.lit(name))
        long = part if long is None else long.unionByName(part)
    return long.agg(*[F.max(F.when(F.col("metric") == name, F.col("n"))).cast("long").alias(name)
                      for name, _ in metrics])


GENE_LIST_COVERAGE_SQL = f"""
WITH {network_ctes()},
networked AS (SELECT DISTINCT Gene FROM pairs),
cg AS (SELECT DISTINCT {trim('Gene')} AS Gene FROM locus_genes)
SELECT (SELECT CAST(count(Gene) AS BIGINT) FROM gene_list) AS listed_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM genes) AS genes,
       (SELECT CAST(count(*) AS BIGINT) FROM mapping) AS mapped,
       (SELECT CAST(count(*) AS BIGINT) FROM networked) AS networked,
       (SELECT CAST(count(*) AS BIGINT) FROM cg) AS candidates,
       (SELECT CAST(count(*) AS BIGINT) FROM cg WHERE Gene IN (SELECT Gene FROM networked))
         AS candidates_networked"""


def locus_network_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per multi-gene locus, how many of its gene pairs interact."""
    inp = Inputs(spark, base_dir)
    return au.locus_network_density(inp.locus_genes, network_pairs(inp))


LOCUS_NETWORK_DENSITY_SQL = f"""
WITH {network_ctes()},
m AS (SELECT DISTINCT loci, {trim('Gene')} AS Gene FROM locus_genes WHERE loci IS NOT NULL)
SELECT loci, CAST(count(*) AS BIGINT) AS genes,
       CAST((SELECT count(*) FROM m a JOIN m b ON a.loci = b.loci AND a.Gene < b.Gene
             JOIN pairs p ON p.Gene = a.Gene AND p.neighbour = b.Gene WHERE a.loci = m.loci) AS BIGINT)
         AS linked_pairs
FROM m GROUP BY loci HAVING count(*) >= 2"""


def selected_gene_annotations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Protein identifier and description of every selected (locus, gene)."""
    inp = Inputs(spark, base_dir)
    chosen = cand.with_locus_key(select_genes_per_locus(spark, base_dir)) \
        .select("_locus_missing", "_locus_value", "Gene").distinct()
    dictionary = net.alias_dictionary(inp.protein_aliases)
    info = inp.protein_info.withColumnRenamed("string_id", "STRING_id")
    return (chosen.join(dictionary, F.upper(chosen["Gene"]) == dictionary["alias_key"], "left")
            .join(info, "STRING_id", "left")
            .select(cand.loci_from_key(), "Gene", "STRING_id", "preferred_name", "protein_size", "annotation"))


SELECTED_GENE_ANNOTATIONS_SQL = selection_sql("""
SELECT s.loci, s.Gene, d.STRING_id, i.preferred_name, i.protein_size, i.annotation
FROM (SELECT DISTINCT loci, Gene FROM selection) s
LEFT JOIN dict d ON upper(s.Gene) = d.alias_key
LEFT JOIN protein_info i ON i.string_id = d.STRING_id""")


def _levelled_network(inp: Inputs) -> DataFrame:
    """Each gene pair once with the highest evidence level it reaches, from one scan of the links."""
    mapping = net.map_genes(net.listed_genes(inp.gene_list), inp.protein_aliases)
    return materialize(net.levelled_pairs(inp.protein_links, mapping, SWEEP_LEVELS))


def _flagged_by_level(inp: Inputs, pairs: DataFrame) -> DataFrame:
    """Candidate rows once per evidence level, flagged by the selection run on that level's network."""
    by = ("min_evidence",)
    lg = inp.locus_genes
    counts = sd.gene_counts_by_level(pairs, sd.seed_rows(lg), SWEEP_LEVELS)
    levels = F.explode(F.array(*[F.lit(v) for v in SWEEP_LEVELS])).alias("min_evidence")
    candidates = cand.clean_candidates(lg).select(levels, *LOCUS_GENE_COLUMNS)
    return sel.flag_candidates(materialize(cand.annotate_candidates(candidates, counts, by=by)), by=by)


def evidence_threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Network size and selection outcome at each evidence level, from one scan of the links.

    A gene pair is stored once, with the highest level it reaches; what a level
    holds is counted up from there.  Only the candidate rows are repeated for each level.
    """
    inp = Inputs(spark, base_dir)
    pairs = _levelled_network(inp)
    per_gene = pairs.groupBy("Gene").agg(
        F.max("level").alias("level"), *[F.sum(F.get("rows", F.lit(i))).alias(f"rows{i}") for i in range(len(SWEEP_LEVELS))])
    sizes = per_gene.agg(F.array(*[
        F.struct(F.lit(v).alias("min_evidence"), F.coalesce(F.sum(f"rows{i}"), F.lit(0)).alias("labelled_rows"),
                 F.count_if(F.col("level") >= v).alias("genes_with_neighbours"))
        for i, v in enumerate(SWEEP_LEVELS)]).alias("sizes")).select(F.inline("sizes"))
    by = ("min_evidence",)
    flagged = _flagged_by_level(inp, pairs)
    outcome = sel.selection_funnel(flagged, by=by).select(
        "min_evidence", (F.col("tier1_genes") + F.col("tier2_genes")).alias("_t12"), "tier3_loci")
    selected3 = flagged.where("selected AND tier = 3").groupBy("min_evidence").agg(F.count("*").alias("_t3"))
    return (sizes.join(outcome, "min_evidence", "left").join(selected3, "min_evidence", "left")
            .select("min_evidence", "labelled_rows", "genes_with_neighbours",
                    (F.coalesce("_t12", F.lit(0)) + F.coalesce("_t3", F.lit(0))).cast("long").alias("selected_rows"),
                    F.coalesce("tier3_loci", F.lit(0)).cast("long").alias("tier3_loci")))


EVIDENCE_THRESHOLD_SWEEP_SQL = "\nUNION ALL\n".join(
    "(" + selection_sql(
        f"SELECT CAST({level} AS INTEGER) AS min_evidence, "
        "(SELECT CAST(count(*) AS BIGINT) FROM edges) AS labelled_rows, "
        "(SELECT CAST(count(DISTINCT Gene) AS BIGINT) FROM pairs) AS genes_with_neighbours, "
        "(SELECT CAST(count(*) AS BIGINT) FROM selection) AS selected_rows, "
        "(SELECT CAST(count(DISTINCT coalesce(CAST(loci AS VARCHAR), 'null')) AS BIGINT) FROM tier3) AS tier3_loci",
        min_evidence=level) + ")"
    for level in SWEEP_LEVELS)


def locus_candidate_subnetwork(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interacting candidate gene pairs within each locus, with their strongest channel scores."""
    inp = Inputs(spark, base_dir)
    mapping = net.map_genes(net.listed_genes(inp.gene_list), inp.protein_aliases)
    return au.locus_candidate_subnetwork(inp.locus_genes, net.label_edges(inp.protein_links, mapping))


LOCUS_CANDIDATE_SUBNETWORK_SQL = f"""
WITH {network_ctes()},
m AS (SELECT DISTINCT loci, {trim('Gene')} AS Gene FROM locus_genes WHERE loci IS NOT NULL),
up AS (SELECT least(Gene1, Gene2) AS gene_a, greatest(Gene1, Gene2) AS gene_b,
              max(coexpression) AS coexpression, max(experiments) AS experiments, max(database) AS database
       FROM edges WHERE Gene1 <> Gene2 GROUP BY 1, 2)
SELECT a.loci, up.gene_a, up.gene_b, up.coexpression, up.experiments, up.database
FROM up JOIN m a ON a.Gene = up.gene_a JOIN m b ON b.Gene = up.gene_b AND b.loci = a.loci"""


def selection_stability_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per locus, the genes selected on the full network and the lowest evidence level that changes them.

    ``first_change`` is NULL when every level selects the same genes, so loci
    whose choice hinges on weak links stand out.  All levels come from one
    keyed selection over one scan of the links.
    """
    inp = Inputs(spark, base_dir)
    flagged = _flagged_by_level(inp, _levelled_network(inp))
    chosen = (flagged.groupBy("min_evidence", *cand.LOCUS_KEY)
              .agg(F.array_join(F.array_sort(F.collect_list(F.when(F.col("selected"), F.col("Gene")))), ", ")
                   .alias("genes")))
    base = chosen.where(F.col("min_evidence") == 0).select(*cand.LOCUS_KEY, F.col("genes").alias("selected_genes"))
    changes = (chosen.join(base, cand.LOCUS_KEY)
               .groupBy(*cand.LOCUS_KEY, "selected_genes")
               .agg(F.min(F.when(F.col("genes") != F.col("selected_genes"), F.col("min_evidence")))
                    .cast("int").alias("first_change")))
    return changes.select(cand.loci_from_key(), "selected_genes", "first_change")


def _level_selection_sql(level: int) -> str:
    return (f"SELECT {level} AS lvl, loci, Gene FROM ("
            + selection_sql("SELECT loci, Gene FROM selection", min_evidence=level) + ")")


SELECTION_STABILITY_BY_LEVEL_SQL = f"""
WITH {cands_cte()},
loci_all AS (SELECT DISTINCT loci FROM cands),
chosen AS ({" UNION ALL ".join(_level_selection_sql(v) for v in SWEEP_LEVELS)}),
per_level AS (
  SELECT l.lvl, a.loci,
         coalesce((SELECT string_agg(c.Gene, ', ' ORDER BY c.Gene) FROM chosen c
                   WHERE c.lvl = l.lvl AND c.loci IS NOT DISTINCT FROM a.loci), '') AS genes
  FROM loci_all a CROSS JOIN (SELECT UNNEST([{", ".join(str(v) for v in SWEEP_LEVELS)}]) AS lvl) l)
SELECT b.loci, b.genes AS selected_genes,
       CAST(min(CASE WHEN p.genes <> b.genes THEN p.lvl END) AS INTEGER) AS first_change
FROM per_level b JOIN per_level p ON p.loci IS NOT DISTINCT FROM b.loci
WHERE b.lvl = 0
GROUP BY b.loci, b.genes"""
