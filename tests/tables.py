"""Write small hand-built input tables to a folder, in the layout the jobs read."""

from __future__ import annotations

from pyspark.sql import SparkSession

from locuspick.sources.schemas import LINK_SCORE_COLUMNS, LOCUS_GENE_COLUMNS, TABLE_SCHEMAS


def write_tables(spark: SparkSession, folder: str, **tables) -> str:
    """Each keyword is a table name with a list of row tuples; missing tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def link_row(p1, p2, coexpression=0, experiments=0, database=0, **others):
    values = {c: others.get(c, 0) for c in LINK_SCORE_COLUMNS}
    values.update(coexpression=coexpression, experiments=experiments, database=database)
    return (p1, p2, *[values[c] for c in LINK_SCORE_COLUMNS])


def candidate_row(loci, gene, training=None, score=None, **others):
    values = {c: others.get(c) for c in LOCUS_GENE_COLUMNS}
    values.update(loci=loci, Gene=gene, Training_Score=training, RF_Score=score)
    return tuple(values[c] for c in LOCUS_GENE_COLUMNS)
