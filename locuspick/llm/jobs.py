"""Ready-made jobs over a folder of text tables, one for each operator of this package.

Every job takes the session and the folder that holds ``documents``, ``pages`` or ``embeddings`` as
Parquet, works on all rows and whole texts, and returns one narrow row for each of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locuspick.llm import bpe, language, licenses, linededup, maxent, mixture, neardup, neighbours, quality, secretscan, warc

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, its broken rules, and whether it is kept."""
    ledger = quality.rule_ledger(read(spark, base_dir, "documents"), ["doc_id"])
    return ledger.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes("base")).alias("base_failed"), quality.passes("v1").alias("kept"), "failed")


def token_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its ids and of the bytes they decode to."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = bpe.encode_texts(read(spark, base_dir, "documents"), ranks, ["doc_id"])
    return bpe.decode_ids(encoded, ranks).select(
        "row.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    sized = mixture.sized_rows(read(spark, base_dir, "documents"), ["doc_id", "source"])
    mixed = mixture.mix_sources(sized, source="source", order="doc_id")
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page as it comes back from WARC archives: stored whole, or referring to an equal page."""
    return warc.round_trip(read(spark, base_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near duplicates of each document, named by its smallest doc_id."""
    docs = read(spark, base_dir, "documents")
    classes = neardup.near_duplicate_classes(docs)
    return (docs.select("doc_id", F.md5("text").alias("node")).join(classes, "node", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))


def language_guesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read(spark, base_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model, others = language.train(docs.where("NOT held_out"))
    return language.predict(docs, model, others, ["doc_id", "held_out"]).select("row.doc_id", "row.held_out", "lang_pred", "score")


def license_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document names or quotes a licence, and which."""
    grams = licenses.document_grams(read(spark, base_dir, "documents"), ["doc_id"]).withColumn(
        "key", F.struct("row.doc_id", F.xxhash64("grams").alias("digest")))
    spans = licenses.license_spans(grams, "key")
    phrase = F.col("kind") == "phrase"
    labels = lambda chosen: F.array_join(F.array_sort(F.collect_set(F.when(chosen, F.col("label")))), ",")
    found = spans.groupBy("key").agg(
        F.count(F.when(phrase, 1)).alias("n_base"), F.min(F.when(phrase, F.col("first_word"))).alias("first_word"),
        F.max(F.when(phrase, F.col("first_word"))).alias("last_word"), labels(phrase).alias("base_labels"),
        labels(F.lit(True)).alias("labels"), F.max("cover").alias("score"))
    return grams.select("row.doc_id", "n_words", "key").join(found, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of each document by a model learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read(spark, base_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model, words = maxent.train(docs.where("NOT held_out"))
    return maxent.score(docs, model, words, ["doc_id", "held_out"]).select(
        "row.doc_id", "row.held_out", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    vectors = neighbours.usable_vectors(read(spark, base_dir, "embeddings"), "vec_id", "embedding")
    found = neighbours.search(vectors, vectors.where("id % 20 = 0"), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every string that looks like a secret, masked, with the chance that it is one."""
    found = secretscan.scan(read(spark, base_dir, "documents"))
    return found.select(
        F.col("key").alias("doc_id"), "place", F.concat(F.left("candidate", F.lit(4)), F.lit("...")).alias("masked"),
        F.sha2("candidate", 256).alias("candidate_sha256"), F.length("candidate").alias("n_chars"), "probability", "is_secret")


def texts_without_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of each document, how many were dropped because many documents share them, and a digest of the rest."""
    lines = linededup.drop_shared_lines(read(spark, base_dir, "documents"), ["doc_id"])
    return lines.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


# The same by DuckDB, from the table "documents".
TEXTS_WITHOUT_SHARED_LINES_SQL = """
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
placed AS (
    SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM placed),
shared AS (
    SELECT key, max(doc_id) AS last FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
marked AS (
    SELECT keyed.*, shared.key IS NOT NULL AND doc_id <> last AS dropped FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
