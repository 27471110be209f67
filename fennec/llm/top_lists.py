"""The best rows of many queries at once, kept by a task and merged across tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOWEST = np.iinfo(np.int64).min


class TopLists:
    """Up to ``size`` (score, id) pairs for each of ``queries`` queries, scores of ``least`` or more.

    Higher scores come first, then smaller ids; of equal scores, rows without an id come last.
    ``needed`` is the score that a row must reach to enter each query's list.
    """

    def __init__(self, queries: int, size: int, least: int = _LOWEST):
        self.size = size
        self.needed = np.full(queries, least, np.int64)
        self.full = np.zeros(queries, bool)
        self.query, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.missing = np.zeros(0, bool)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        """Offer rows: for each its query, its score, its id, and whether it has none."""
        if not len(query):
            return
        columns = [np.concatenate(pair) for pair in (
            (self.query, query), (self.score, score), (self.id, ids), (self.missing, missing))]
        query, score, ids, missing = columns
        order = np.lexsort((ids, missing, ~score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order, place = order[place < self.size], place[place < self.size]
        self.query, self.score, self.id, self.missing = (column[order] for column in columns)
        last = place == self.size - 1
        self.needed[self.query[last]], self.full[self.query[last]] = self.score[last], True

    def add_tile(self, scores: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        """Offer a matrix of scores, one row for each query and one column for each id."""
        needed = self.needed
        if not self.full.all() and scores.shape[1] > self.size:
            needed = np.maximum(needed, np.partition(scores, -self.size, axis=1)[:, -self.size])
        query, column = np.nonzero(scores >= needed[:, None])
        self.add(query, scores[query, column], ids[column], missing[column])

    def found(self) -> pa.Array:
        """The ids of all lists, null for rows without one."""
        return pa.array(self.id, mask=self.missing)


def merged(lists: DataFrame, query: list[str], size: int, id_column: str) -> DataFrame:
    """The overall best of the lists that the tasks kept, with each row's ``rank`` from 1.

    A query has at most ``size`` rows of each task, and each task drops those beyond
    ``size`` of its own once more before the shuffle.
    """
    best = Window.partitionBy(*query).orderBy(F.col("score").desc(), F.col(id_column).asc_nulls_last())
    return lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)


def integers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """An integer column as 64-bit numbers, 0 for nulls, and which of them are null."""
    return (column.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False),
            column.is_null().to_numpy(zero_copy_only=False))
