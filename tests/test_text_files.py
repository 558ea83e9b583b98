"""Delivered text files: every value comes back as written.  All symbols here are made up for the test."""

from locuspick.plans import selection as selp
from locuspick.sources import sinks
from locuspick.sources.delimited import scan_table_text

ODD_SYMBOLS = ["ABC1", "NA", "A,B", 'Q"T', "T\tB", "L\nB", "x, y", " pad ", '"', "é1"]


def test_quoted_cells_keep_their_text(spark, scratch):
    with open(f"{scratch}/genes.txt", "w") as handle:
        handle.write('Gene\nNA\n"NA"\n""\n"a\tb"\n"say ""hi"""\n"two\nlines"\n" pad "\n tail \n')
    values = [r.Gene for r in scan_table_text(spark, f"{scratch}/genes.txt", "gene_list").collect()]
    assert values == [None, "NA", "", "a\tb", 'say "hi"', "two\nlines", " pad ", " tail "]


def test_neighbour_lists_keep_odd_symbols_whole(spark, scratch):
    lists = spark.createDataFrame([(s, sorted(ODD_SYMBOLS)) for s in ODD_SYMBOLS], "Gene string, interactors array<string>")
    sinks.write_interactor_lists(lists, f"{scratch}/lists", quoted=True)
    back = {tuple(r) for r in sinks.read_interactor_pairs(spark, f"{scratch}/lists").collect()}
    assert back == {(a, b) for a in ODD_SYMBOLS for b in ODD_SYMBOLS}


def test_selection_takes_the_fourth_column_whatever_its_name(spark, scratch):
    # Two genes of one locus tie on the score; only BBB interacts with the known gene of the other locus.
    link_scores = "0 0 0 0 0 500 0 0 0 0 0 0 0 500"
    files = {
        "gene_list": "Gene\nAAA\nBBB\nSEED\n",
        "protein_aliases": "string_id\talias\tsource\n9606.P1\tAAA\tx\n9606.P2\tBBB\tx\n9606.P3\tSEED\tx\n",
        "protein_links": "protein1 protein2 " + " ".join(f"c{i}" for i in range(14)) + f"\n9606.P2 9606.P3 {link_scores}\n",
        "locus_genes": "loci\tGene\tTraining_Score\tOther_Model\t" + "\t".join(f"c{i}" for i in range(12)) + "\n"
                       + "".join(f"{locus}\t{gene}\t{label}\t{score}" + "\tNA" * 12 + "\n" for locus, gene, label, score in
                                 [(1, "AAA", "NA", 0.5), (1, "BBB", "NA", 0.5), (2, "SEED", 1, 0.9)]),
    }
    for name, text in files.items():
        with open(f"{scratch}/{name}.txt", "w") as handle:
            handle.write(text)
    result = selp.select_genes_from_text(spark, scratch, f"{scratch}/lists")
    assert {(r.loci, r.Gene, r.RF_Score, r.direct_PPI_count) for r in result.collect()} == {
        (1, "BBB", 0.5, 1), (2, "SEED", 0.9, 0)}
