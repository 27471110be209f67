"""Exact nearest vectors by inner product, with the MaxScore rule.

Each component of a vector is a term, and the values of many vectors in one component are
its postings. A term can add at most its weight in the query times the largest value in
its postings. Terms whose bounds together stay well below a query's score to beat are
non-essential: no vector gets into the list through them alone. The essential postings
are traversed first; only vectors that could still win are looked up in the others, the
highest bound first, and each is dropped as soon as it can't win any more.

Vectors are scaled, rounded down to integers and multiplied exactly. Queries travel to the
tasks in blocks of bounded size, one pass over the vectors each. A task keeps the best rows
of every query of its share of the vectors, and these lists are merged.

Defined results: vectors that are null or empty or hold a null or non-finite component take no
part; vectors of different lengths are not compared; repeated query rows are each answered;
a query is never matched with rows of its own id; rows without an id can be found, after
all others of equal score, but are no queries. Scores beyond 64 bits are returned as the nearest
64-bit number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fennec.llm.top_lists import TopLists, integers, merged
from fennec.session import new_work_dir

#: Bytes of query vectors in a block, which every task holds.
BLOCK_BYTES = 32 << 20
#: Values of a tile of vectors, and scores computed at once.
TILE_VALUES = 1 << 20
#: The part of the score to beat that the bounds of non-essential terms may add up to.
SPARE = 0.25
PROBED = 4


def scaled_vectors(batch: pa.RecordBatch, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, which of them are missing, and the scaled vectors, for each length of vectors in a batch."""
    ids, missing = integers(batch.column("id"))
    vectors = batch.column("vector").cast(pa.large_list(pa.float64()))
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)  # nulls become NaN
    with np.errstate(over="ignore", invalid="ignore"):
        values = np.floor(scale * values)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        own = values[starts[rows][:, None] + np.arange(size)]
        usable = np.isfinite(own).all(axis=1)
        yield ids[rows[usable]], missing[rows[usable]], own[usable]


def _packed(scale: float):
    """Queries as a few large rows: their length, ids and vectors."""
    def run(batches):
        for batch in batches:
            for ids, _, own in scaled_vectors(batch, scale):
                rows = max(1, TILE_VALUES // own.shape[1])
                for low in range(0, len(ids), rows):
                    yield pa.RecordBatch.from_pylist([{
                        "size": own.shape[1], "ids": ids[low:low + rows].tobytes(),
                        "vectors": own[low:low + rows].tobytes()}])
    return run


def _blocks(packed: DataFrame, limit: int) -> Iterator[dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Ids and vectors of queries by length, about ``limit`` bytes at a time."""
    held, size = {}, 0
    for row in packed.toLocalIterator():
        held.setdefault(row["size"], []).append((row["ids"], row["vectors"]))
        size += len(row["vectors"])
        if size >= limit:
            yield _joined(held)
            held, size = {}, 0
    if held:
        yield _joined(held)


def _joined(held: dict) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    return {size: (np.frombuffer(b"".join(ids for ids, _ in rows), np.int64),
                   np.frombuffer(b"".join(vectors for _, vectors in rows)).reshape(-1, size))
            for size, rows in held.items()}


def _number_type(queries: np.ndarray, vectors: np.ndarray) -> type:
    """A type in which every sum of products of these integers is exact."""
    largest = float(np.abs(queries).sum(axis=1).max()) * float(np.abs(vectors).max())
    return np.float32 if largest < 2**23 else np.float64 if largest < 2**52 else object


def _as_integers(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        scores = np.clip(scores, -2**63, 2**63 - 1)
    return scores.astype(np.int64)


def match_tile(lists: TopLists, first: int, queries: np.ndarray, own: np.ndarray, vectors: np.ndarray,
               ids: np.ndarray, missing: np.ndarray) -> None:
    """Offer the vectors of a tile to the lists of some queries, the first of which has number ``first``.

    ``own`` are the ids of the queries.
    """
    kind = _number_type(queries, vectors)
    if kind is object:
        queries, vectors = (np.vectorize(int, otypes=[object])(x) for x in (queries, vectors))
    queries, postings = queries.astype(kind), np.ascontiguousarray(vectors.T.astype(kind))
    needed = lists.needed[first:first + len(queries)].astype(kind)
    full = lists.full[first:first + len(queries)]
    bounds = np.maximum(queries * postings.max(axis=1), queries * postings.min(axis=1))
    order = np.argsort(bounds, axis=1)
    added = np.cumsum(np.maximum(np.take_along_axis(bounds, order, 1), 0), axis=1)
    spare = full[:, None] & (added <= SPARE * needed[:, None])  # for terms in ascending order
    essential = np.ones(queries.shape, bool)
    np.put_along_axis(essential, order, ~spare, 1)

    terms = np.flatnonzero(essential.any(axis=0))
    scores = np.where(essential, queries, 0)[:, terms] @ postings[terms]
    rest = np.where(essential, 0, bounds).sum(axis=1)
    itself = (own[:, None] == ids) & ~missing
    allowed = ~itself
    if not full.all() and len(ids) > lists.size + 1:
        # These scores are complete. At least ``size`` of them must be reached, those of the query's own rows left out.
        counted = np.where(itself, scores.min(), scores)
        reached = np.partition(counted, -lists.size, axis=1)[:, -lists.size]
        needed = np.where(full, needed, reached)
        allowed &= scores >= np.where(full, scores.min(), reached)[:, None]
        full = np.ones(len(full), bool)
    query, row = np.nonzero(allowed & ((scores + rest[:, None] >= needed[:, None]) | ~full[:, None]))
    scores = scores[query, row]
    left = spare.sum(axis=1)
    while len(query) and left.any():  # highest bounds first
        for _ in range(PROBED):
            open_ = np.flatnonzero(left > 0)
            term = np.zeros(len(queries), np.int64)
            term[open_] = order[open_, left[open_] - 1]
            weight = np.zeros(len(queries), kind)
            weight[open_] = queries[open_, term[open_]]
            rest[open_] -= bounds[open_, term[open_]]
            left[open_] -= 1
            scores = scores + weight[query] * postings[term[query], row]
        wins = scores + rest[query] >= needed[query]
        query, row, scores = query[wins], row[wins], scores[wins]
    lists.add(first + query, _as_integers(scores), ids[row], missing[row])


def _search(shipped, k: int, scale: float):
    def run(batches):
        block = shipped.value
        lists = {size: TopLists(len(ids), k) for size, (ids, _) in block.items()}
        held: dict[int, list] = {size: [] for size in block}

        def search(size):
            ids, missing, vectors = (np.concatenate(part) for part in zip(*held[size]))
            held[size] = []
            own, queries = block[size]
            rows = max(1, TILE_VALUES // size)
            for low in range(0, len(ids), rows):
                tile = slice(low, low + rows)
                step = max(1, 4 * TILE_VALUES // len(ids[tile]))
                for first in range(0, len(own), step):
                    match_tile(lists[size], first, queries[first:first + step], own[first:first + step],
                               vectors[tile], ids[tile], missing[tile])

        for batch in batches:
            for ids, missing, own in scaled_vectors(batch, scale):
                size = own.shape[1]
                if size in block and len(ids):
                    held[size].append((ids, missing, own))
                    if sum(x[2].size for x in held[size]) >= TILE_VALUES:
                        search(size)
        for size, found in lists.items():
            if held[size]:
                search(size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found.query), size)), pa.array(found.query),
                 pa.array(block[size][0][found.query]), found.found(), pa.array(found.score)],
                ["size", "place", "query_id", "id", "score"])
    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 1.0, id_column: str = "vec_id",
                    vector_column: str = "embedding", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` rows of highest inner product for every row that is a query.

    Returns query_id, rank (from 1), the found row's id under the name of ``id_column``, and score.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "vector-search")
    columns = [F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")]
    rows = vectors.select(*columns)
    queries = vectors.where(is_query & F.col(id_column).isNotNull()).select(*columns)
    packed = queries.mapInArrow(_packed(scale), "size long, ids binary, vectors binary")
    schema = "size long, place long, query_id long, id long, score long"
    for number, block in enumerate(_blocks(packed, block_bytes)):
        shipped = spark.sparkContext.broadcast(block)
        rows.mapInArrow(_search(shipped, k, scale), schema).write.parquet(f"{folder}/lists/block={number}")
        shipped.unpersist()
    spark.createDataFrame([], schema).write.parquet(f"{folder}/lists/block=-1")
    lists = spark.read.schema(schema + ", block int").parquet(f"{folder}/lists")
    return merged(lists, ["block", "size", "place"], k, "id").select(
        "query_id", "rank", F.col("id").alias(id_column), "score")
