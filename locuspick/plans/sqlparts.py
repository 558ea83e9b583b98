"""Shared fragments of the DuckDB reference statements.

They restate the package's rules independently of the Spark code: genes,
mapping, kept links and the neighbour pairs, written the plain way.
"""

# Characters stripped from both ends of symbols and aliases: space, tab, LF, VT, FF, CR.
WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def trim(expr: str) -> str:
    return f"trim({expr}, {WS})"


def network_ctes(min_evidence: int = 0) -> str:
    """CTEs ``genes, dict, mapping, kept, edges, pairs`` (without the leading WITH)."""
    threshold = ""
    if min_evidence:
        threshold = (f"AND coexpression IS NOT NULL AND experiments IS NOT NULL AND database IS NOT NULL "
                     f"AND greatest(coexpression, experiments, database) >= {int(min_evidence)}")
    return f"""
genes AS (
  SELECT DISTINCT {trim('Gene')} AS Gene FROM gene_list
  WHERE {trim('Gene')} IS NOT NULL AND {trim('Gene')} <> '' AND {trim('Gene')} <> 'NA'),
dict AS (
  SELECT upper({trim('alias')}) AS alias_key, min(string_id) AS STRING_id
  FROM protein_aliases WHERE starts_with(string_id, '9606.') GROUP BY 1),
mapping AS (
  SELECT g.Gene, d.STRING_id FROM genes g JOIN dict d ON upper(g.Gene) = d.alias_key),
kept AS (
  SELECT protein1, protein2, coexpression, experiments, database FROM protein_links
  WHERE starts_with(protein1, '9606.') AND starts_with(protein2, '9606.')
    AND (coalesce(coexpression <> 0, false) OR coalesce(experiments <> 0, false)
         OR coalesce(database <> 0, false))
    {threshold}),
edges AS (
  SELECT k.protein1 AS STRING_id1, m1.Gene AS Gene1, k.protein2 AS STRING_id2, m2.Gene AS Gene2,
         k.coexpression, k.experiments, k.database
  FROM kept k JOIN mapping m1 ON k.protein1 = m1.STRING_id JOIN mapping m2 ON k.protein2 = m2.STRING_id),
pairs AS (
  SELECT Gene1 AS Gene, Gene2 AS neighbour FROM edges
  UNION SELECT Gene2 AS Gene, Gene1 AS neighbour FROM edges)"""


CANDIDATE_COLUMNS = ("loci, Gene, Training_Score, RF_Score, LocusName, rsID_LEAD_SNP, CP_LEADSNP, CPs, "
                     "Source, Type, minTRAIT, GTEx_signif_sexbias, min_pvalue, GPrior_Score, "
                     "ToppGene_Score, Mantis_probability")


def cands_cte(source: str = "locus_genes", extra: str = "") -> str:
    """CTE ``cands``: trimmed symbols, NaN scores as NULL, repeated rows once; ``extra`` names a further column."""
    return f"""
cands AS (
  SELECT DISTINCT loci, {trim('Gene')} AS Gene, Training_Score,
         CASE WHEN isnan(RF_Score) THEN NULL ELSE RF_Score END AS RF_Score,
         LocusName, rsID_LEAD_SNP, CP_LEADSNP, CPs, Source, Type, minTRAIT, GTEx_signif_sexbias,
         min_pvalue, GPrior_Score, ToppGene_Score, Mantis_probability{", " + extra if extra else ""}
  FROM {source})"""


def candidate_ctes(source: str = "locus_genes", extra: str = "") -> str:
    """CTEs ``cands, seeds, nk, direct, secondary, annotated`` over a candidate source."""
    return f"""{cands_cte(source, extra)},
seeds AS (SELECT DISTINCT {trim('Gene')} AS Gene FROM {source} WHERE Training_Score = 1),
nk AS (SELECT DISTINCT p.neighbour AS Gene FROM pairs p JOIN seeds s ON p.Gene = s.Gene),
direct AS (SELECT p.Gene, count(*) AS n FROM pairs p JOIN seeds s ON p.neighbour = s.Gene GROUP BY 1),
secondary AS (SELECT p.Gene, count(*) AS n FROM pairs p JOIN nk ON p.neighbour = nk.Gene GROUP BY 1),
annotated AS (
  SELECT c.*, CAST(coalesce(d.n, 0) AS BIGINT) AS direct_PPI_count,
         CAST(coalesce(s.n, 0) AS BIGINT) AS secondary_PPI_count
  FROM cands c LEFT JOIN direct d ON c.Gene = d.Gene LEFT JOIN secondary s ON c.Gene = s.Gene)"""


# Tier-by-tier selection, written the way the rule reads: tier 1, then tier 2 on
# the loci left, then tier 3 on the rest.  Exact comparisons on scores scaled
# to integers at nine decimals.
SELECTION_TIER_CTES = """
st AS (
  SELECT loci, count(*) AS n_rows, count(RF_Score) AS n_scores,
         CAST(count(RF_Score) AS HUGEINT) AS n,
         sum(CAST(round(RF_Score * 1e9) AS HUGEINT)) AS S,
         sum(CAST(round(RF_Score * 1e9) AS HUGEINT) * CAST(round(RF_Score * 1e9) AS HUGEINT)) AS T
  FROM annotated GROUP BY loci),
fl AS (
  SELECT a.*, st.n_rows, st.n_scores, st.n, st.S, st.T,
         st.n * CAST(round(a.RF_Score * 1e9) AS HUGEINT) - st.S AS d
  FROM annotated a JOIN st ON a.loci IS NOT DISTINCT FROM st.loci),
flags AS (
  SELECT *, coalesce(d > 0, false) AS gt, coalesce(d >= 0, false) AS ge,
         coalesce(d > 0 AND n > 1 AND (n - 1) * d * d > n * (n * T - S * S), false) AS up
  FROM fl),
up_rows AS (
  SELECT * FROM flags WHERE n_rows > 1 AND up
  QUALIFY direct_PPI_count = max(direct_PPI_count) OVER (PARTITION BY loci)),
tier1 AS (
  SELECT *, 1 AS tier FROM flags WHERE n_rows = 1
  UNION ALL
  SELECT *, 1 AS tier FROM up_rows
  QUALIFY secondary_PPI_count = max(secondary_PPI_count) OVER (PARTITION BY loci)),
rest1 AS (
  SELECT * FROM flags f WHERE NOT EXISTS (SELECT 1 FROM tier1 t WHERE t.loci IS NOT DISTINCT FROM f.loci)),
tier2 AS (
  SELECT *, 2 AS tier FROM rest1 WHERE gt QUALIFY count(*) OVER (PARTITION BY loci) = 1),
rest2 AS (
  SELECT * FROM rest1 f WHERE NOT EXISTS (SELECT 1 FROM tier2 t WHERE t.loci IS NOT DISTINCT FROM f.loci)),
mean_rows AS (
  SELECT * FROM rest2 WHERE ge
  QUALIFY direct_PPI_count = max(direct_PPI_count) OVER (PARTITION BY loci)),
tier3 AS (
  SELECT *, 3 AS tier FROM mean_rows
  QUALIFY secondary_PPI_count = max(secondary_PPI_count) OVER (PARTITION BY loci)),
selection AS (
  SELECT * FROM tier1 UNION ALL SELECT * FROM tier2 UNION ALL SELECT * FROM tier3)"""


def selection_sql(final_select: str, source: str = "locus_genes", min_evidence: int = 0,
                  prefix_ctes: str = "", extra: str = "") -> str:
    head = f"WITH {prefix_ctes}," if prefix_ctes else "WITH"
    return (f"{head}{network_ctes(min_evidence)},{candidate_ctes(source, extra)},{SELECTION_TIER_CTES}\n"
            f"{final_select}")


SELECTION_OUTPUT = ("SELECT loci, Gene, RF_Score, Training_Score, direct_PPI_count, "
                    "secondary_PPI_count, CAST(tier AS INTEGER) AS tier FROM selection")


def locus_stats_cte(source: str = "cands") -> str:
    """CTE ``lstats``: per-locus statistics over a candidate source, from exact integer sums."""
    return f"""
lsums AS (
  SELECT loci, CAST(count(*) AS BIGINT) AS n_rows, count(RF_Score) AS n,
         sum(CAST(round(RF_Score * 1e9) AS HUGEINT)) AS S,
         sum(CAST(round(RF_Score * 1e9) AS HUGEINT) * CAST(round(RF_Score * 1e9) AS HUGEINT)) AS T,
         CASE WHEN count(*) > 1 AND count(RF_Score) = count(*)
              THEN CAST(count(*) * max(CAST(round(RF_Score * 1e9) AS HUGEINT))
                        - sum(CAST(round(RF_Score * 1e9) AS HUGEINT)) AS DOUBLE) / 1e9 / (count(*) - 1)
              END AS Avg_TopGene_Diff_Per_Locus,
         quantile_cont(RF_Score, 0.75) - quantile_cont(RF_Score, 0.25) AS IQR_Per_Locus,
         string_agg(Gene, ', ' ORDER BY Gene) AS LocusGenes
  FROM {source} GROUP BY loci),
lmoments AS (
  SELECT *, CAST(S AS DOUBLE) / n / 1e9 AS mean,
         CASE WHEN n > 1 THEN CAST(n * T - S * S AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE) / 1e18 END AS var
  FROM lsums),
lstats AS (
  SELECT loci, n_rows, mean AS AvgScore_Per_Locus, Avg_TopGene_Diff_Per_Locus,
         var AS Variance_Per_Locus, IQR_Per_Locus, sqrt(var) AS SD_Per_Locus,
         mean + sqrt(var) AS Upper_SD_Threshold, LocusGenes
  FROM lmoments)"""
