"""Small column expressions with the package's cleaning and evidence rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of symbols and aliases.
WHITESPACE = " \t\n\r\f\v"

# Taxonomy prefix of human protein identifiers.
HUMAN_PREFIX = "9606."

# The three evidence channels the network is built from.
EVIDENCE_CHANNELS = ("coexpression", "experiments", "database")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Remove surrounding spaces, tabs and line breaks; inner characters stay."""
    return F.trim(col(c), F.lit(WHITESPACE))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL (Spark sorts NaN above every number, so it must not survive)."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def is_human(c: str | Column) -> Column:
    """Identifier belongs to the human species, compared as written."""
    return F.startswith(col(c), F.lit(HUMAN_PREFIX))


def has_evidence(channels=EVIDENCE_CHANNELS) -> Column:
    """At least one channel is non-null and non-zero (out-of-range values count).

    Written with ``IS NOT NULL AND <> 0`` so the test reaches the Parquet scan
    as a pushed filter.
    """
    cond = None
    for c in channels:
        term = F.col(c).isNotNull() & (F.col(c) != 0)
        cond = term if cond is None else cond | term
    return cond


def best_channel(channels=EVIDENCE_CHANNELS) -> Column:
    """Largest channel value, or NULL when any channel is NULL (greatest skips NULL)."""
    any_null = F.lit(False)
    for c in channels:
        any_null = any_null | F.col(c).isNull()
    return F.when(~any_null, F.greatest(*[F.col(c) for c in channels]))


def meets_min_evidence(min_evidence: int | None, channels=EVIDENCE_CHANNELS) -> Column:
    """No condition for ``None`` or 0; otherwise best channel at least ``min_evidence``."""
    if not min_evidence:
        return F.lit(True)
    return F.coalesce(best_channel(channels) >= F.lit(min_evidence), F.lit(False))
