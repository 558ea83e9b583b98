"""File round trips and the laws the jobs promise."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from locuspick.functions.columns import trim_ws
from locuspick.operators import revisions as rv
from locuspick.plans import loads, network as netp, revisions as revp, selection as selp
from locuspick.sources import sinks
from locuspick.sources import validate as vd
from locuspick.sources.tables import Inputs, read_table
from tests.oracle import data_dir, normalized

SCALE = "odd"


def test_interactor_lists_text_round_trip(spark, scratch):
    base = data_dir(SCALE)
    lists = netp.build_interactor_lists(spark, base)
    sinks.write_interactor_lists(lists, f"{scratch}/lists")
    with pytest.raises(AnalysisException):  # a folder that exists is never replaced
        sinks.write_interactor_lists(lists, f"{scratch}/lists")
    back = spark.read.option("sep", "\t").option("header", True).csv(f"{scratch}/lists")
    assert back.columns == ["Gene", "interactors"]
    expected = {(r.Gene, ", ".join(r.interactors)) for r in lists.collect()}
    assert {(r.Gene, r.interactors) for r in back.collect()} == expected


def test_report_csv_round_trip(spark, scratch):
    report = selp.locus_gene_report(spark, data_dir(SCALE))
    sinks.write_report_csv(report, f"{scratch}/report")
    back = (spark.read.option("header", True).option("nullValue", "NA").option("escape", '"')
            .csv(f"{scratch}/report"))
    assert back.columns == report.columns
    assert back.count() == report.count()
    cps = {r.CPs for r in report.collect()}
    assert {r.CPs for r in back.collect()} == cps
    assert any(c and "," in c for c in cps)


def test_validated_links_partition_the_input(spark, scratch):
    base = data_dir(SCALE)
    loads.validate_links_to(spark, base, f"{scratch}/links")
    valid = vd.read_valid(spark, f"{scratch}/links", vd.LINK_COLUMNS)
    quarantine = vd.read_quarantine(spark, f"{scratch}/links", vd.LINK_COLUMNS)
    assert valid.count() + quarantine.count() == read_table(spark, base, "protein_links").count()
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert "not a human pair" in reasons and None not in reasons
    assert any(r.endswith("out of range") for r in reasons)


def test_validated_candidates_partition_the_input(spark, scratch):
    base = data_dir(SCALE)
    loads.validate_locus_genes_to(spark, base, f"{scratch}/genes")
    valid = vd.read_valid(spark, f"{scratch}/genes", vd.CANDIDATE_COLUMNS)
    quarantine = vd.read_quarantine(spark, f"{scratch}/genes", vd.CANDIDATE_COLUMNS)
    assert valid.count() + quarantine.count() == read_table(spark, base, "locus_genes").count()
    assert quarantine.count() > 0
    assert valid.where(F.col("loci").isNull() | (F.col("Gene") == "")).count() == 0


def test_merging_revisions_twice_changes_nothing(spark, scratch):
    base = data_dir(SCALE)
    table = f"{scratch}/candidates"
    sinks.store_candidates(read_table(spark, base, "locus_genes"), table)
    revisions = read_table(spark, base, "score_revisions")
    revp.merge_revisions(spark, table, revisions, scratch)
    once = normalized([tuple(r) for r in sinks.read_candidates(spark, table).collect()])
    revp.merge_revisions(spark, table, revisions, scratch)
    twice = normalized([tuple(r) for r in sinks.read_candidates(spark, table).collect()])
    assert once == twice
    latest = rv.latest_revisions(revisions)
    trimmed = read_table(spark, base, "locus_genes").withColumn("Gene", trim_ws("Gene"))
    added = latest.join(trimmed, ["loci", "Gene"], "left_anti").count()
    assert len(once) == read_table(spark, base, "locus_genes").count() + added


def test_network_laws(spark):
    base = data_dir(SCALE)
    pairs = netp.interactor_pairs(spark, base)
    reverse = pairs.select(F.col("neighbour").alias("Gene"), F.col("Gene").alias("neighbour"))
    assert pairs.exceptAll(reverse).count() == 0
    degree = {r.Gene: r.degree for r in netp.gene_degree(spark, base).collect()}
    direct = {r.Gene: r.direct_PPI_count for r in selp.direct_seed_counts(spark, base).collect()}
    secondary = {r.Gene: r.secondary_PPI_count for r in selp.secondary_seed_counts(spark, base).collect()}
    for gene, value in direct.items():
        assert value <= degree.get(gene, 0) and secondary[gene] <= degree.get(gene, 0)
    for seed in (r.Gene for r in selp.seed_genes(spark, base).collect()):
        assert secondary.get(seed, 0) == degree.get(seed, 0)
    wide = {r.Gene: set(r.interactors) for r in netp.build_interactor_lists(spark, base).collect()}
    for r in netp.build_interactor_lists_min150(spark, base).collect():
        assert set(r.interactors) <= wide[r.Gene]


def test_no_revisions_reselects_the_same(spark, scratch):
    base = data_dir("sf0.001")
    for name in ("protein_links", "protein_aliases", "protein_info", "gene_list", "locus_genes"):
        read_table(spark, base, name).write.parquet(f"{scratch}/{name}.parquet")
    read_table(spark, base, "score_revisions").limit(0).write.parquet(f"{scratch}/score_revisions.parquet")
    before = normalized([tuple(r) for r in selp.select_genes_per_locus(spark, scratch).collect()])
    after = normalized([tuple(r) for r in revp.reselect_after_revisions(spark, scratch).collect()])
    assert before == after
    assert revp.selection_changes_after_revisions(spark, scratch).count() == 0


def test_link_text_round_trip(spark, scratch):
    from locuspick.sources.delimited import scan_links_text
    links = read_table(spark, data_dir("sf0.001"), "protein_links")
    (links.write.option("sep", " ").option("header", True).option("nullValue", "NA")
     .csv(f"{scratch}/links.txt"))
    back = scan_links_text(spark, f"{scratch}/links.txt")
    assert back.schema == links.schema
    assert normalized([tuple(r) for r in back.collect()]) == normalized([tuple(r) for r in links.collect()])


def test_gene_list_text_keeps_missing_values(spark, scratch):
    from locuspick.sources.delimited import scan_table_text
    # Made-up symbols for the test: padded, lower-case, missing and the text NA.
    path = f"{scratch}/genes.tsv"
    with open(path, "w") as handle:
        handle.write("Gene\nABC1\n  abc1\t\nNA\n\nLOCX9\n")
    genes = scan_table_text(spark, path, "gene_list")
    values = [r.Gene for r in genes.collect()]
    assert values.count(None) >= 1
    from locuspick.operators.network import listed_genes
    assert sorted(r.Gene for r in listed_genes(genes).collect()) == ["ABC1", "LOCX9", "abc1"]


def test_selection_outputs_are_written_whole(spark, scratch):
    base = data_dir("sf0.001")
    out = f"{scratch}/out"
    assert sinks.newest_version(spark, out) is None
    first = selp.publish_selection(Inputs(spark, base), out)
    # A rerun replaces both outputs at once; one that fails replaces none.
    second = selp.publish_selection(Inputs(spark, base), out)
    with pytest.raises(ZeroDivisionError):
        sinks.publish(spark, out, lambda version: (sinks.write_report_csv(spark.range(1), f"{version}/locus_gene_report"), 1 / 0))
    assert sinks.newest_version(spark, out) == second != first
    assert {r.output: r.n_rows for r in selp.published_row_counts(spark, second).collect()} == {
        "interactor_lists": netp.build_interactor_lists(spark, base).count(), "locus_gene_report": selp.locus_gene_report(spark, base).count()}


def test_published_lists_are_plain_text(spark, scratch):
    # Made-up symbols that a quoting writer would change.
    lists = spark.createDataFrame([("A", ["B,C", "D"]), ('Q"T', ["A", 'x "y"'])], "Gene string, interactors array<string>").coalesce(1)
    sinks.write_interactor_lists(lists, f"{scratch}/lists")
    lines = [r.value for r in spark.read.text(f"{scratch}/lists").collect()]
    assert lines == ["Gene\tinteractors", "A\tB,C, D", 'Q"T\tA, x "y"']


def test_large_alias_files_are_split_between_tasks(spark, scratch):
    from locuspick.sources.delimited import scan_table_text
    with open(f"{scratch}/aliases.txt", "w") as handle:
        handle.write("string_id\talias\tsource\n" + "".join(f'9606.P{i}\t"N""{i}"\tNA\n' for i in range(60_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        aliases = scan_table_text(spark, f"{scratch}/aliases.txt", "protein_aliases")
        assert aliases.rdd.getNumPartitions() > 4
        assert aliases.where("alias = concat('N\"', substring(string_id, 7)) AND source IS NULL").count() == aliases.count() == 60_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_raising_the_evidence_level_never_raises_counts(spark):
    from locuspick.operators import seeds as sd
    from locuspick.sources.tables import Inputs
    base = data_dir(SCALE)
    inp = Inputs(spark, base)
    seeds = sd.seed_rows(inp.locus_genes)
    wide = {r.Gene: (r.direct_PPI_count, r.secondary_PPI_count)
            for r in sd.gene_counts(netp.network_pairs(inp), seeds).collect()}
    narrow = {r.Gene: (r.direct_PPI_count, r.secondary_PPI_count)
              for r in sd.gene_counts(netp.network_pairs(inp, 150), seeds).collect()}
    for gene, (direct, secondary) in narrow.items():
        assert direct <= wide[gene][0] and secondary <= wide[gene][1]
    from locuspick.plans import audits as aup
    sweep = sorted(aup.evidence_threshold_sweep(spark, base).collect(), key=lambda r: r.min_evidence)
    for lower, higher in zip(sweep, sweep[1:]):
        assert higher.labelled_rows <= lower.labelled_rows
        assert higher.genes_with_neighbours <= lower.genes_with_neighbours


def test_input_order_and_files_do_not_change_results(spark, scratch):
    base = data_dir(SCALE)
    for name in ("protein_links", "protein_aliases", "protein_info", "gene_list", "locus_genes", "score_revisions"):
        (read_table(spark, base, name).orderBy(F.rand(7)).repartition(5)
         .write.parquet(f"{scratch}/{name}.parquet"))
    for job in (netp.build_interactor_lists, selp.select_genes_per_locus, selp.selection_funnel,
                selp.locus_statistics, revp.reselect_after_revisions):
        assert (normalized([tuple(r) for r in job(spark, scratch).collect()])
                == normalized([tuple(r) for r in job(spark, base).collect()])), job.__name__


def test_late_revisions_across_many_blocks(spark):
    from tests.oracle import duckdb_result
    base = data_dir(SCALE)
    revisions = read_table(spark, base, "score_revisions")
    _, expected = duckdb_result(revp.LATE_REVISIONS_SQL, base)
    for block in (1, 7, 100):
        got = rv.late_revisions(revisions, block=block)
        assert normalized([tuple(r) for r in got.collect()]) == normalized(expected), block


def test_subnetwork_pairs_match_locus_density(spark):
    from locuspick.plans import audits as aup
    base = data_dir(SCALE)
    pairs = aup.locus_candidate_subnetwork(spark, base).groupBy("loci").count().collect()
    density = {r.loci: r.linked_pairs for r in aup.locus_network_density(spark, base).collect()}
    assert pairs
    for r in pairs:
        assert density[r.loci] == r["count"]
    assert sum(density.values()) == sum(r["count"] for r in pairs)
