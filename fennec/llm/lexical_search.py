"""Ranked word search: the best documents for each of a set of items, by dense matrix products.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.
A document's score for an item is the sum of weight x impact over the item's terms,
repeats included; both factors are integers, so scores and ties are exact:

- weight: 1000 times the logarithm of how rare the term is among documents, rounded down;
- impact: grows with the term's occurrences in the document towards a million, more slowly
  in documents longer than the average.

Only the terms of the items matter, so documents are first reduced to their counts of
those. Then each task multiplies tiles: the weights of all items for some terms by the
impacts of some documents for these. Products are summed in double precision where the
weights prove that no sum reaches 2**53, so that every one is exact; larger sums are split.

Items come in blocks of bounded size, two passes each: the first reads the texts, the second
the counts. Defined results: null texts have no terms; items without a matching document are
not listed; repeated items are each answered; documents without an id count in all
statistics and come after others of equal score. Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fennec.llm.top_lists import TopLists, integers, merged
from fennec.llm.words import ALPHANUMERIC, list_column, slices, split_words
from fennec.session import new_work_dir

#: Different terms of an item, summed over the items of a block.
BLOCK_TERMS = 1 << 20
BLOCK_ITEMS = 1 << 12
TILE_TERMS = 2048
TILE_DOCUMENTS = 1024
TOP_IMPACT = 10**6
#: How much a document's length matters, in percent.
LENGTH_SHARE = 75


@dataclass
class ItemBlock:
    """Some items: their ids, their ``terms`` as sorted hashes, and the cells of the matrix of counts."""

    ids: pa.Array
    terms: np.ndarray
    item: np.ndarray
    term: np.ndarray
    times: np.ndarray


def _term_counts(texts: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, term) pairs in order, with how often each occurs."""
    order = np.lexsort((terms, texts))
    texts, terms = texts[order], terms[order]
    new = np.flatnonzero((np.diff(texts, prepend=-1) != 0) | np.append(True, terms[1:] != terms[:-1])[:len(terms)])
    return texts[new], terms[new], np.diff(np.append(new, len(terms)))


def _counted_items(batches):
    for batch in slices(batches):
        words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
        item, term, times = _term_counts(words.texts(), words.hashes())
        sizes = np.bincount(item, minlength=len(batch))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), list_column(term.view(np.int64), sizes, pa.int64()),
             list_column(times, sizes, pa.int64())], ["id", "terms", "times"])


def item_blocks(items: DataFrame, id_column: str, limit: int = BLOCK_TERMS) -> Iterator[ItemBlock]:
    """Items with at least one term, about ``limit`` different terms at a time."""
    kind = items.schema[id_column].dataType
    counted = items.select(F.col(id_column).alias("id"), "text").mapInArrow(
        _counted_items, f"id {kind.simpleString()}, terms array<long>, times array<long>").where(F.size("terms") > 0)
    held, size = [], 0
    for row in counted.toLocalIterator():
        held.append(row)
        size += len(row["terms"])
        if size >= limit or len(held) == BLOCK_ITEMS:
            yield _item_block(held, kind)
            held, size = [], 0
    if held:
        yield _item_block(held, kind)


def _item_block(rows: list, kind: DataType) -> ItemBlock:
    hashes = np.concatenate([np.array(r["terms"], np.int64) for r in rows]).view(np.uint64)
    terms, term = np.unique(hashes, return_inverse=True)
    item = np.repeat(np.arange(len(rows)), [len(r["terms"]) for r in rows])
    times = np.concatenate([np.array(r["times"], np.int64) for r in rows])
    order = np.argsort(term, kind="stable")
    return ItemBlock(pa.array([r["id"] for r in rows], to_arrow_type(kind)), terms, item[order], term[order],
                     times[order])


def _counted_documents(shipped):
    """Length and counts of the items' terms, for every document that has a term."""
    def run(batches):
        known = shipped.value
        for batch in slices(batches):
            words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
            hashes = words.hashes()
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[place] == hashes
            text, term, times = _term_counts(words.texts()[hit], place[hit])
            sizes = np.bincount(text, minlength=len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(words.counts()), list_column(term, sizes, pa.int32()),
                 list_column(times, sizes, pa.int64())], ["id", "n", "terms", "times"]).filter(
                     pa.array(words.counts() > 0))
    return run


def _documents_with(terms: int):
    """How many documents hold each term, as far as one task sees."""
    def run(batches):
        held = np.zeros(terms, np.int64)
        for batch in batches:
            held += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=terms)
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(held[seen])], ["term", "held"])
    return run


def exact_product(weights: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """Matrix product of non-negative integers, the second at most ``TOP_IMPACT`` each."""
    if int(weights.sum(axis=1).max()) * TOP_IMPACT < 2**53:
        return (weights.astype(np.float64) @ impacts.astype(np.float64)).astype(np.int64)
    if weights.shape[1] == 1:
        return weights * impacts
    half = weights.shape[1] // 2
    return exact_product(weights[:, :half], impacts[:half]) + exact_product(weights[:, half:], impacts[half:])


def _scores(block: ItemBlock, weights: np.ndarray, text: np.ndarray, term: np.ndarray, impact: np.ndarray,
            documents: int) -> np.ndarray:
    """Scores of a tile of documents for all items, some of the terms that occur in it at a time."""
    total = np.zeros((len(block.ids), documents), np.int64)
    used, column = np.unique(term, return_inverse=True)
    for low in range(0, len(used), TILE_TERMS):
        terms = used[low:low + TILE_TERMS]
        cells = slice(*np.searchsorted(block.term, [terms[0], terms[-1] + 1]))
        place = np.searchsorted(terms, block.term[cells])
        here = terms[place] == block.term[cells]
        tile = np.zeros((len(block.ids), len(terms)), np.int64)
        tile[block.item[cells][here], place[here]] = (block.times * weights[block.term])[cells][here]
        impacts = np.zeros((len(terms), documents), np.int64)
        own = (column >= low) & (column < low + TILE_TERMS)
        impacts[column[own] - low, text[own]] = impact[own]
        total += exact_product(tile, impacts)
    return total


def _rank(shipped, documents: int, length: int, k: int):
    """The best documents of a task for each item."""
    def run(batches):
        block, weights = shipped.value
        lists = TopLists(len(block.ids), k, least=1)
        for batch in batches:
            sizes = batch.column("terms").value_lengths().to_numpy()
            ends = np.cumsum(sizes)
            ids, missing = integers(batch.column("id"))
            terms, times = (batch.column(c).flatten().to_numpy() for c in ("terms", "times"))
            # Python's integers: length times documents may pass 64 bits.
            penalty = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // length
                                for n in batch.column("n").to_pylist()], np.int64)
            for low in range(0, len(sizes), TILE_DOCUMENTS):
                tile = slice(low, low + TILE_DOCUMENTS)
                cells = slice(ends[low] - sizes[low], ends[tile][-1])
                text = np.repeat(np.arange(len(sizes[tile])), sizes[tile])
                n = times[cells].astype(np.int64)
                impact = 1000 * TOP_IMPACT * n // (1000 * n + 8 * penalty[tile][text])
                lists.add_tile(_scores(block, weights, text, terms[cells], impact, len(sizes[tile])),
                               ids[tile], missing[tile])
        yield pa.RecordBatch.from_arrays(
            [pa.array(lists.query), block.ids.take(pa.array(lists.query)), lists.found(), pa.array(lists.score)],
            ["place", "item", "id", "score"])
    return run


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id",
                   item_column: str = "item_id", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` documents of highest score above 0 for every item.

    ``id_column`` holds whole numbers. Returns the item's id, rank (from 1), the document's id, and score.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "lexical-search")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), "text")
    schema = f"place long, item {items.schema[item_column].dataType.simpleString()}, id long, score long"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/lists/block=-1")
    for number, block in enumerate(item_blocks(items, item_column, block_terms)):
        known = spark.sparkContext.broadcast(block.terms)
        texts.mapInArrow(_counted_documents(known), "id long, n long, terms array<int>, times array<long>"
                         ).write.parquet(f"{folder}/counts-{number}")
        counts = spark.read.parquet(f"{folder}/counts-{number}")
        documents, length = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = np.zeros(len(block.terms), np.int64)
        for term, n in (counts.select("terms").mapInArrow(_documents_with(len(held)), "term long, held long")
                        .groupBy("term").agg(F.sum("held")).collect()):
            held[term] = n
        weights = np.array([int(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        shipped = spark.sparkContext.broadcast((block, weights))
        counts.mapInArrow(_rank(shipped, documents, length, k), schema).write.parquet(f"{folder}/lists/block={number}")
        known.unpersist()
        shipped.unpersist()
    lists = spark.read.schema(schema + ", block int").parquet(f"{folder}/lists")
    return merged(lists, ["block", "place"], k, "id").select(
        F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")
