"""Prepare a text corpus for training: clean, deduplicate, redact, mix and check its tokens.

``STAGES`` run in order.  Each takes the session, the documents its predecessor kept, and the folder
of input tables.  Its result is written as Parquet and read again for the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuspick.llm import bpe, jobs, mixture, neardup, quality, secretscan
from locuspick.session import new_run_dir, setting

# Documents that pass between Spark and Python at once.  Each task holds several copies of them, and texts can be long.
BATCH_SETTING, BATCH_DOCUMENTS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no rule of the current quality policy."""
    return quality.rule_ledger(docs, docs.columns).where(quality.passes("v1")).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each class of near duplicates."""
    return neardup.keep_first_of_each_class(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in the text and the length counted anew."""
    return secretscan.redact(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the numbers that the source weights ask for; the last copy may be cut short."""
    sized = mixture.sized_rows(docs, docs.columns)
    mixed = mixture.taken_rows(mixture.mix_sources(sized, source="source", order="doc_id"))
    return mixed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, for those whose ids decode to the very text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE)
    encoded = bpe.encode_texts(docs, ranks, ["doc_id", "source", "text"])
    decoded = bpe.decode_ids(encoded, ranks)
    return decoded.where(F.col("decoded") == F.coalesce("row.text", F.lit("")).cast("binary")).select(
        "row.doc_id", "row.source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_by_source),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the results of each lie in the shared work folder."""
    docs = jobs.read(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        with setting(spark, BATCH_SETTING, str(BATCH_DOCUMENTS)):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
