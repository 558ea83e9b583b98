"""Drop lines that many documents share, such as menus, notices and footers.

Lines are compared by their key: the line without white space at its ends, A-Z in lower case.  A key
found in many documents loses its lines everywhere but in the last document that holds it, so one
copy of every text stays in the corpus.  Short keys are left alone: they repeat by chance.

Only digests of lines are shuffled to be counted, and texts meet the positions of their dropped
lines in one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuspick.session import materialize

MIN_CHARS = 40
MIN_DOCUMENTS = 5

_SPACE = " \t\n\v\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def drop_shared_lines(docs: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text",
                      min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``row`` (the kept columns), ``text`` without its dropped lines, ``n_lines`` before that and ``n_dropped``.

    One row for each input row.  A null or empty text is one empty line.  Rows of equal ``key`` are one
    document, and so are all rows without a key, which comes before any other.
    """
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(f"`{key}`").alias("doc"), whole.alias("text"))
    # Rows that repeat a key are told apart by their texts.
    rows = rows.withColumn("version", F.md5("text"))
    # Length comes first, so that short lines are neither folded nor hashed.
    lines = (rows.select("doc", "version", F.posexplode(F.split("text", "\n")).alias("place", "line"))
             .withColumn("line", F.btrim("line", F.lit(_SPACE))).where(F.char_length("line") >= min_chars)
             .select("doc", "version", "place", F.unhex(F.md5(F.translate("line", _UPPER, _LOWER))).alias("digest")))
    lines = materialize(lines)
    shared = (lines.select("digest", "doc").distinct().groupBy("digest")
              .agg(F.count("*").alias("documents"), F.max("doc").alias("last")).where(F.col("documents") >= min_documents))
    dropped = (lines.join(shared, "digest").where(~F.col("doc").eqNullSafe(F.col("last")))
               .groupBy(F.col("doc").alias("in_doc"), F.col("version").alias("in_version")).agg(F.collect_set("place").alias("dropped")))
    met = rows.join(dropped, F.col("doc").eqNullSafe(F.col("in_doc")) & (F.col("version") == F.col("in_version")), "left")
    # Without dropped lines the text stays as it is.
    kept = F.expr("array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), place -> lines[place]), '\n')")
    return (met.withColumn("lines", F.split("text", "\n"))
            .select("row", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"),
                    F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")))
