"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document.  The ledger stores the measurements and one bit
for each failed rule, so a policy is only a mask: applying a new version of a policy, or asking
what a rule changes, reads the ledger and never the texts again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from locuspick.llm.textblocks import NON_SPACE, TextBlock, map_texts, mix, window_hashes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words", "n_letters",
            "n_upper")

# Name of each rule and the SQL condition under which a document fails it.  A rule's bit is its
# place in this list, so rules are only ever appended.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    ("many_symbols", "10 * n_symbols > 3 * n_words"),
    ("repeated_lines", "n_lines >= 4 AND 2 * n_dup_lines > n_lines"),
    ("mostly_upper_case", "n_letters >= 50 AND 2 * n_upper > n_letters"),
    ("word_length", "n_words > 0 AND word_chars < 2 * n_words"),
)

# Versions of the policy: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "many_symbols", "repeated_lines", "mostly_upper_case", "word_length"),
}

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), list(range(0x41, 0x5B)))
_ASCII_LETTER = _UPPER | np.isin(np.arange(256), list(range(0x61, 0x7B)))
_NOT_NEWLINE = np.arange(256) != 0x0A


def _repeats(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs more than once."""
    if not len(keys):
        return np.zeros(0, dtype=bool)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:]] |= same
    found[order[:-1]] |= same
    return found


def measure_block(texts: pa.Array) -> list[pa.Array]:
    """The measures of ``MEASURES`` for a block of texts."""
    block = TextBlock(texts)
    data = block.bytes
    starts, ends, rows = block.runs(NON_SPACE)
    count = lambda index: np.bincount(index, minlength=block.rows)

    line_starts, line_ends, line_rows = block.runs(_NOT_NEWLINE)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_rows = line_starts[with_word], line_ends[with_word], line_rows[with_word]
    lines = count(line_rows)
    # Lines equal to an earlier one: all lines of a text less its distinct ones.
    keys = block.hashes(line_starts, line_ends) + mix(line_rows)
    duplicates = lines - count(line_rows[np.unique(keys, return_index=True)[1]])

    windows, first = window_hashes(block.hashes(starts, ends), rows, 3)
    repeated = first[_repeats(windows + mix(rows[first]))]
    covered = np.zeros(len(starts), dtype=bool)
    for k in range(3):
        covered[repeated + k] = True

    found = {
        "n_words": count(rows),
        "word_chars": block.per_row(NON_SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": block.per_row(_SYMBOLS[data]),
        "n_dup_lines": duplicates,
        "n_lines": lines,
        "n_repeat_words": count(rows[covered]),
        "n_letters": block.per_row(_ASCII_LETTER[data]),
        "n_upper": block.per_row(_UPPER[data]),
    }
    return [pa.array(found[name].astype(np.int64)) for name in MEASURES]


def failure_bits() -> Column:
    """One bit for each rule of ``RULES`` that the measures break."""
    bits = F.lit(0).cast("long")
    for place, (_, broken) in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(F.expr(broken), F.lit(1 << place)).otherwise(F.lit(0)).cast("long"))
    return bits


def policy_mask(policy: str) -> int:
    places = {name: place for place, (name, _) in enumerate(RULES)}
    return sum(1 << places[name] for name in POLICIES[policy])


def rule_ledger(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``row`` (the kept columns), the measures, and ``failed`` with a bit for each broken rule.

    A null or empty text has no words and so breaks the rule on few words.  Repeated rows stay
    repeated.  An empty table gives an empty ledger.
    """
    fields = [(name, T.LongType()) for name in MEASURES]
    return map_texts(docs, text, keep, fields, measure_block).withColumn("failed", failure_bits())


def passes(policy: str) -> Column:
    """True for ledger rows that break none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents that break it, and those only this rule rejects.

    The ledger is first counted by failure bits, of which there are few, so each rule is judged
    on those counts.  One row per rule: ``rule``, ``n_failed``, ``n_only``.
    """
    mask = policy_mask(policy)
    places = {name: place for place, (name, _) in enumerate(RULES)}
    counts = (ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits"))
              .agg(F.count("*").alias("n")))
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << places[name]).cast("long").alias("bit"))
                                for name in POLICIES[policy]]))
    return (counts.select("bits", "n", rules.alias("r"))
            .groupBy("r.rule")
            .agg(F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only")))
