"""Overlapping loci against a plain search over all pairs of regions."""

import random

from locuspick.operators import merged_loci as mrg
from locuspick.plans import follow_up as fu
from tests.oracle import assert_same
from tests.tables import candidate_row, write_tables


def _joined(regions):
    """Smallest locus reachable from each, by repeated passes over all pairs."""
    root = {locus: locus for locus, *_ in regions}
    changed = True
    while changed:
        changed = False
        for a, chrom, start, end in regions:
            for b, other, first, last in regions:
                if chrom == other and start <= last and first <= end and root[a] < root[b]:
                    root[b], changed = root[a], True
    return root


def test_chains_of_regions_across_blocks(spark):
    chosen = random.Random(5)
    regions = [(i, f"chr{chosen.randrange(3)}", start, start + chosen.choice([0, 3, 40, 300]))
               for i in range(120) for start in [chosen.randrange(4000)]]
    regions += [(7, "chr1", 1, 4000), (200, "chr2", 50, 50), (201, "chr2", 50, 51)]
    frame = spark.createDataFrame(regions, "loci long, chrom string, start long, end long")
    edges = mrg.overlapping_loci(frame, block=100)
    assert edges.count() <= 2 * len(regions)
    found = {r.node: r.component for r in mrg.component_labels(edges).collect()}
    expected = _joined(regions)
    assert {locus: found.get(locus, locus) for locus in expected} == expected


def test_joined_loci_have_one_winner(spark, scratch):
    # Loci and names made up for the test: 1, 2 and 3 form a chain, 4 only touches it, 5 and 6 name no region.
    rows = [candidate_row(1, "A", score=0.9, LocusName="1:100-200"), candidate_row(2, "B", score=0.2, LocusName="1:200-300"),
            candidate_row(2, "A", score=0.3, LocusName="1:200-300"), candidate_row(3, "C", score=0.1, LocusName="1:290-400"),
            candidate_row(4, "D", score=0.4, LocusName="1:401-500"), candidate_row(5, "E", score=0.5, LocusName="1:250-210"),
            candidate_row(6, "F", score=0.5, LocusName=" 1:250-260 "), candidate_row(None, "G", score=0.5, LocusName="1:100-200")]
    base = write_tables(spark, scratch, locus_genes=rows)
    got = {(r.merged_locus, r.loci_merged, r.loci, r.Gene) for r in fu.selection_in_merged_loci(spark, base).collect()}
    assert got == {(1, 3, 1, "A"), (4, 1, 4, "D"), (5, 1, 5, "E"), (6, 1, 6, "F"), (None, 1, None, "G")}
    assert_same(fu.selection_in_merged_loci(spark, base), fu.SELECTION_IN_MERGED_LOCI_SQL, base)
    empty = write_tables(spark, f"{scratch}/empty")
    for job in (fu.selection_in_merged_loci, fu.links_across_loci, fu.selected_annotation_words):
        assert job(spark, empty).count() == 0
