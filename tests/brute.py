"""A plain-Python model of the selection rule, tier by tier, in exact rational arithmetic."""

from __future__ import annotations

from fractions import Fraction
from collections import defaultdict


def _exact(score):
    return None if score is None else Fraction(round(score * 10 ** 9))


def select(rows):
    """rows: (loci, Gene, score, direct, secondary). Returns {(loci, Gene, score, direct, secondary, tier)} with multiplicity as a sorted list."""
    by_locus = defaultdict(list)
    for row in rows:
        by_locus[row[0]].append(row)
    out = []
    for members in by_locus.values():
        scores = [_exact(r[2]) for r in members if r[2] is not None]
        n = len(scores)
        if len(members) == 1:
            out.append(members[0] + (1,))
            continue
        if n == 0:
            continue
        mean = sum(scores) / n
        var = sum((s - mean) ** 2 for s in scores) / (n - 1) if n > 1 else None

        def above_upper(r):
            s = _exact(r[2])
            if s is None or var is None or s <= mean:
                return False
            return (s - mean) ** 2 > var

        upper = [r for r in members if above_upper(r)]
        above = [r for r in members if r[2] is not None and _exact(r[2]) > mean]
        if upper:
            eligible, tier = upper, 1
        elif len(above) == 1:
            out.append(above[0] + (2,))
            continue
        else:
            eligible, tier = [r for r in members if r[2] is not None and _exact(r[2]) >= mean], 3
        best_direct = max(r[3] for r in eligible)
        eligible = [r for r in eligible if r[3] == best_direct]
        best_secondary = max(r[4] for r in eligible)
        out.extend(r + (tier,) for r in eligible if r[4] == best_secondary)
    return sorted(out, key=repr)
