"""Find licence texts and notices by diagonal voting.

Every pair of neighbouring words of a document is looked up among the pairs of all licence
templates by a Spark join.  A hit votes for a diagonal: the place in the document less the place in
the template.  A copied passage puts many votes on one diagonal; a word added or left out moves the
rest to the next one.  Neighbouring diagonals are merged into spans, and a span counts if it covers
enough of its template.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locuspick.llm.textblocks import ALPHANUMERIC, TextBlock, map_texts, window_hashes

# Words in a gram.  The shortest phrases have two words.
GRAM = 2

# Phrases that name a licence: each place where the words stand in a row counts.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

# Further names that must stand in full.
VARIANTS = (
    ("cc by nc", "cc-by-nc"),
    ("cc by sa", "cc-by-sa"),
    ("cc by nd", "cc-by-nd"),
    ("mozilla public license", "mpl"),
    ("bsd license", "bsd"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
)

# Openings of well-known licences and notices, matched with words added, changed or left out.
NOTICES = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and "
     "associated documentation files", "mit"),
    ("licensed under the apache license version 2 0 the license you may not use this file except in "
     "compliance with the license", "apache"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu "
     "general public license as published by the free software foundation", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided "
     "that the following conditions are met", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is "
     "hereby granted", "isc"),
    ("this work is licensed under a creative commons attribution", "cc-by"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
)

# Diagonals this close together belong to one span.
DIAGONAL_GAP = 3

# Share of a notice's grams that a span must hold.  Phrases and variants must be there in full.
NOTICE_COVER = 0.7


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, hashes of all its grams, and the row of each gram."""
    block = TextBlock(texts, lower=True)
    starts, ends, rows = block.runs(ALPHANUMERIC)
    grams, first = window_hashes(block.hashes(starts, ends), rows, GRAM)
    return np.bincount(rows, minlength=block.rows), grams, rows[first]


def _gram_lists(texts: pa.Array) -> list[pa.Array]:
    words, grams, rows = _grams(texts)
    edges = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(words)))]).astype(np.int32)
    return [pa.array(words.astype(np.int64)), pa.ListArray.from_arrays(pa.array(edges), pa.array(grams.view(np.int64)))]


def template_grams(spark) -> DataFrame:
    """One row per gram of each template: a few hundred, fixed by the lists above."""
    rows = []
    for number, (text, label) in enumerate(PHRASES + VARIANTS + NOTICES):
        _, grams, _ = _grams(pa.array([text]))
        kind = "phrase" if number < len(PHRASES) else "variant" if number < len(PHRASES + VARIANTS) else "notice"
        rows += [(int(g), number, place, len(grams), label, kind) for place, g in enumerate(grams.view(np.int64))]
    return spark.createDataFrame(rows, "gram long, template int, place int, grams int, label string, kind string")


def document_grams(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``row``, ``n_words`` and ``grams``, the hash of every two neighbouring words in order."""
    return map_texts(docs, text, keep, [("n_words", T.LongType()), ("grams", T.ArrayType(T.LongType()))], _gram_lists)


def license_spans(grams: DataFrame, key: str) -> DataFrame:
    """Verified spans: ``key``, ``label``, ``kind``, ``first_word``, ``last_word`` and ``cover``.

    Takes ``key`` and ``grams`` of each document.  Rows that repeat a document with its key give its
    spans once.  Words are counted from 0; ``last_word`` is the last word of the span.
    """
    hits = (grams.select(key, F.posexplode("grams").alias("at", "gram"))
            .join(F.broadcast(template_grams(grams.sparkSession)), "gram")
            .select(key, "template", "grams", "label", "kind", "place", "at", (F.col("at") - F.col("place")).alias("diagonal"))
            .distinct())
    # Each place of a template votes once in a span, however often its words recur there.  Templates
    # have fewer than 64 grams.
    diagonals = hits.groupBy(key, "template", "grams", "label", "kind", "diagonal").agg(
        F.bit_or(F.expr("shiftleft(1L, place)")).alias("places"), F.min("at").alias("low"), F.max("at").alias("high"))
    # A phrase stands on one diagonal; a notice may have moved by a few words.
    line = f"PARTITION BY `{key}`, template ORDER BY diagonal"
    goes_on = F.expr(f"kind = 'notice' AND diagonal - lag(diagonal) OVER ({line}) <= {DIAGONAL_GAP} "
                     f"AND abs(low - lag(high) OVER ({line})) <= grams")
    spans = (diagonals.withColumn("opens", F.when(goes_on, 0).otherwise(1))
             .withColumn("span", F.expr(f"sum(opens) OVER ({line} ROWS UNBOUNDED PRECEDING)"))
             .groupBy(key, "template", "grams", "label", "kind", "span")
             .agg(F.bit_count(F.bit_or("places")).alias("votes"), F.min("low").alias("first_word"), F.max("high").alias("high")))
    cover = F.col("votes") / F.col("grams")
    return (spans.where(F.when(F.col("kind") != "notice", F.col("votes") == F.col("grams")).otherwise(cover >= NOTICE_COVER))
            .select(key, "label", "kind", F.col("first_word").cast("long").alias("first_word"),
                    (F.col("high") + GRAM - 1).cast("long").alias("last_word"), cover.alias("cover")))
