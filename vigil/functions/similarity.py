"""String similarity used by list-of-values repair and duplicate detection.

score(a, b) = round-half-even(200 * LCS(a, b) / (len(a) + len(b))), where LCS
is the length of the longest common subsequence and lengths count
characters.  It runs as a native Spark expression: one dynamic-programming
row is folded per character of ``a`` with nested ``aggregate`` calls, so no
Python runs per row.  Callers score distinct values, not rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lcs_length(a: Column, b: Column) -> Column:
    """Length of the longest common subsequence of two string columns."""
    la = F.length(a)
    lb = F.length(b)

    def next_row(prev: Column, i: Column) -> Column:
        # prev is the row for the first i-1 characters of a (len(b)+1 cells);
        # cell j becomes prev[j-1] + 1 on a match, else max(prev[j], cur[j-1]).
        def step(cur: Column, j: Column) -> Column:
            cell = F.when(
                F.substring(a, i, F.lit(1)) == F.substring(b, j, F.lit(1)),
                F.element_at(prev, j) + 1,
            ).otherwise(F.greatest(F.element_at(prev, j + 1), F.element_at(cur, -1)))
            return F.concat(cur, F.array(cell))

        return F.aggregate(F.sequence(F.lit(1), lb), F.array(F.lit(0)), step)

    folded = F.aggregate(F.sequence(F.lit(1), la), F.array_repeat(F.lit(0), lb + 1), next_row)
    # sequence(1, 0) counts down, so empty inputs are answered before the fold.
    return F.when((la == 0) | (lb == 0), F.lit(0)).otherwise(F.element_at(folded, -1))


def similarity_score(a: Column, b: Column, empty_pair: int | None = None) -> Column:
    """Similarity 0-100 of two strings as given, rounded half to even.

    ``empty_pair`` is the score of two empty strings, where the ratio is
    undefined.
    """
    la = F.length(a)
    lb = F.length(b)
    total = la + lb
    raw = F.bround(F.lit(200.0) * lcs_length(a, b) / F.when(total == 0, F.lit(1)).otherwise(total), 0)
    return F.when(total == 0, F.lit(empty_pair)).otherwise(raw).cast("int")


def lower_score(a: Column, b: Column) -> Column:
    """Score of the lower-cased strings, as the list-of-values matcher uses it."""
    return similarity_score(F.lower(a), F.lower(b))


def can_reach(len_a: Column, len_b: Column, threshold: Column | int) -> Column:
    """False when two lengths alone rule out a score at or above ``threshold``.

    The best possible score is 200 * min(len) / sum(len); pairs whose rounded
    bound stays below the threshold need no dynamic programming.
    """
    total = len_a + len_b
    bound = F.bround(F.lit(200.0) * F.least(len_a, len_b) / F.when(total == 0, F.lit(1)).otherwise(total), 0)
    return (total == 0) | (bound >= threshold)
