"""Joins with a small side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_small(big: DataFrame, small: DataFrame, on: list, limit_rows: int,
               how: str = "inner") -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it has at most
    ``limit_rows`` rows; otherwise a shuffle join (with AQE skew handling) is used.

    ``on`` mixes column names present on both sides and Column conditions.
    """
    names = [c for c in on if isinstance(c, str)]
    conds = [c for c in on if isinstance(c, Column)]
    right = small
    if small.limit(limit_rows + 1).count() <= limit_rows:
        right = F.broadcast(small)
    if not conds:
        return big.join(right, names, how)
    renamed = right
    for n in names:
        renamed = renamed.withColumnRenamed(n, f"__r_{n}")
    cond = None
    for n in names:
        c = big[n] == renamed[f"__r_{n}"]
        cond = c if cond is None else cond & c
    for c in conds:
        cond = c if cond is None else cond & c
    return big.join(renamed, cond, how).drop(*[f"__r_{n}" for n in names])
