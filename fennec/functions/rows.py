"""Selecting rows by a computed flag without re-evaluating the flag's inputs.

A ``where`` on a computed column is pushed below the projection that computes
it, and its expression is then inlined into the predicate once per use -
for a JSON parse or a CSV split, that means parsing the same text many times.
Passing the rows through a generator (``inline`` over a one-element array that is
emptied when the row is not wanted) is a boundary the optimizer does not push
predicates through, so the parse is computed once per row and reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, keep_null: bool, flag: str, columns: list[str]) -> DataFrame:
    """``columns`` of the rows whose ``flag`` is null (``keep_null``) or not null."""
    packed = F.array(F.struct(*[F.col(c) for c in columns], F.col(flag).alias("__flag")))
    kept = F.filter(packed, (lambda s: s["__flag"].isNull()) if keep_null else (lambda s: s["__flag"].isNotNull()))
    return df.select(F.inline(kept)).select(*columns)
