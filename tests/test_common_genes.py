"""A gene in many loci and with many links must not multiply its links by its loci."""

import pytest
from pyspark.sql import functions as F

from locuspick.operators import across_loci, audits, random_picks, recovery
from locuspick.sources.schemas import TABLE_SCHEMAS
from tests.tables import candidate_row

MANY = 150


@pytest.fixture
def tables(spark):
    """A made-up gene AHUB that lies in every locus and is linked to every gene; each other gene has one locus."""
    genes = [f"G{i}" for i in range(MANY)]
    rows = [candidate_row(i, gene, 0.0, 0.5) for i, gene in enumerate(genes)] + [candidate_row(i, "AHUB", 1.0, 0.5) for i in range(MANY)]
    links = [pair for gene in genes for pair in ((gene, "AHUB"), ("AHUB", gene))] + [("G0", "G1"), ("G1", "G0")]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["locus_genes"]), spark.createDataFrame(links, "Gene string, neighbour string")


@pytest.fixture
def stored(monkeypatch):
    """Rows of each table that an operator keeps."""
    counts = []

    def counted(keep):
        def run(df):
            kept = keep(df)
            counts.append(kept.count())
            return kept
        return run

    for module in (across_loci, random_picks, recovery):
        monkeypatch.setattr(module, "materialize", counted(module.materialize))
    return counts


def most_rows(df):
    """Result of ``df``, and the most rows that any step of its plan made."""
    rows, found, steps = df.collect(), [], [df._jdf.queryExecution().executedPlan()]
    while steps:
        step = steps.pop()
        if step.metrics().contains("numOutputRows"):
            found.append(step.metrics().apply("numOutputRows").value())
        kind = step.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            steps.append(step.executedPlan())
        elif kind.endswith("QueryStageExec"):
            steps.append(step.plan())
        steps += [step.children().apply(i) for i in range(step.children().size())]
    return rows, max(found)


def test_linked_pairs_of_each_locus(tables):
    locus_genes, pairs = tables
    rows, most = most_rows(audits.locus_network_density(locus_genes, pairs))
    assert {tuple(r) for r in rows} == {(i, 2, 1) for i in range(MANY)}
    assert most <= 4 * MANY


def test_subnetwork_of_each_locus(tables):
    locus_genes, pairs = tables
    edges = pairs.select(F.col("Gene").alias("Gene1"), F.col("neighbour").alias("Gene2"),
                         *[F.lit(i).alias(c) for i, c in enumerate(("coexpression", "experiments", "database"))])
    rows, most = most_rows(audits.locus_candidate_subnetwork(locus_genes, edges))
    assert {tuple(r) for r in rows} == {(i, "AHUB", f"G{i}", 0, 1, 2) for i in range(MANY)}
    assert most <= 4 * MANY


def test_loci_reached_through_a_common_gene(tables, stored):
    got = {(r.loci, r.Gene): r.linked_loci for r in across_loci.links_across_loci(*tables).collect()}
    assert got == {(i, gene): MANY - 1 for i in range(MANY) for gene in ("AHUB", f"G{i}")}
    assert max(stored) <= 2 * MANY + 2


def test_hiding_a_common_known_gene(tables, stored):
    locus_genes, pairs = tables
    annotated = locus_genes.withColumns({"direct_PPI_count": F.when(F.col("Gene") == "AHUB", 0).otherwise(1).cast("long"),
                                         "secondary_PPI_count": F.when(F.col("Gene") == "AHUB", MANY).when(
                                             F.col("loci") < 2, 1).otherwise(0).cast("long")})
    hidden = recovery.hide_own_seeds(annotated, pairs, locus_genes.where("Training_Score = 1").select("Gene"))
    got = hidden.select("direct_PPI_count", "secondary_PPI_count").distinct().collect()
    assert [tuple(r) for r in got] == [(0, 0)] and hidden.count() == 2 * MANY
    assert max(stored) <= 2 * MANY + 2


def test_picks_keep_one_row_for_each_gene(tables, stored):
    candidates, pairs = tables
    got = random_picks.links_against_chance(candidates, candidates.where("Gene != 'AHUB'"), pairs).first()
    assert (got.selected_genes, got.links) == (MANY, 1)
    assert max(stored) <= 2 * MANY + 2
