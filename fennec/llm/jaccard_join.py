"""Groups of near-duplicate documents: an exact Jaccard join on word n-grams.

Documents and their n-grams form a sparse 0/1 matrix; its product with its own
transpose counts the n-grams that two documents share. The product is taken in blocks:

1. A first block of columns (the n-grams of each document with the smallest hashes)
   shows how often each of these occurs. A similar pair has to share a least number
   of them, so it also shares one of the rarest few of each document; how many and how
   few follows from the size. Documents without shared n-grams among their rarest
   drop out here, which most do.
2. The others fall into families that are linked by such n-grams. A family's rows are
   sorted by size and cut into blocks, and only pairs of blocks whose sizes allow a
   link are multiplied. Overlaps add up over blocks of columns and decide exactly.

Equal sets are one row of the matrix, whatever the number of copies, and a task returns
a spanning forest of the links that it finds, not all pairs.

No pair is lost in the first step. Let a document leave out its ``d`` largest hashes, and
let a similar pair share ``t`` n-grams at least. In the order of hashes, those of the ``t``
that either document leaves out come last, and they are no more than the larger ``d``. So
the pair still shares ``t - d`` of what both keep. ``d`` follows from ``t`` in such a way
that this least number never falls with the size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fennec.llm.components import connected_components
from fennec.llm.sharding import RUN, numbered
from fennec.llm.words import SMALL_SLICE, free_name, list_column, mix, slices, split_words, window_hashes
from fennec.operators.joins import join_small
from fennec.session import new_work_dir

WORDS = 5
PERCENT = 80
#: Of the n-grams that a similar document has at least, the percentage that the first block may leave out,
#: and how many of them it holds in any case. Short documents are in it whole.
LEFT_OUT, HELD = 80, 64
#: Documents in one block of rows, and n-grams in one block of columns.
ROWS, COLUMNS = 512, 4096
#: Candidates, at 32 bytes each, up to which they are sent to the texts instead of the texts to them.
BROADCAST_ROWS = 1_000_000


def ngram_sets(column: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word n-grams of each text, sorted, and where each text's begin.

    A text of fewer words is one n-gram; a text without words has none.
    """
    own = split_words(column, lower=True)
    hashes, counts = own.hashes(), own.counts()
    grams = window_hashes(hashes, words)
    texts = own.texts()
    inside = texts[:len(grams)] == texts[words - 1:] if len(grams) else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < words))
    whole = np.array([mix(np.bitwise_xor.reduce(mix(hashes[own.first[i]:own.first[i + 1]]
                                                    + np.arange(1, counts[i] + 1, dtype=np.uint64)), keepdims=True))[0]
                      for i in short.tolist()], np.uint64)
    texts = np.concatenate([texts[:len(grams)][inside], short])
    grams = np.concatenate([grams[inside], whole])
    order = np.lexsort((grams, texts))
    texts, grams = texts[order], grams[order]
    new = np.ones(len(grams), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (grams[1:] != grams[:-1])
    return grams[new], np.searchsorted(texts[new], np.arange(len(counts) + 1))


def _set_digests(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams))])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _describe(words: int):
    def run(batches):
        for batch in slices(batches, limit=SMALL_SLICE):
            grams, first = ngram_sets(batch.column("text"), words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(np.diff(first), pa.int64()),
                 pa.array(_set_digests(grams, first))], ["doc_id", "row", "n_shingles", "node"])
    return run


def _first_columns(words: int, percent: int, left_out: int):
    """The n-grams of the first block of columns, with how many of a document's a similar one has at least."""
    def run(batches):
        for batch in slices(batches, limit=SMALL_SLICE):
            grams, first = ngram_sets(batch.column("text"), words)
            nodes, sizes = _set_digests(grams, first), np.diff(first)
            _, chosen = np.unique(nodes, return_index=True)  # copies within a slice count once
            shared = -(-sizes * percent // 100)
            gone = np.minimum(np.maximum(shared - HELD, 0), shared * left_out // 100)
            kept = np.zeros(len(nodes), np.int64)
            kept[chosen] = (sizes - gone)[chosen]
            owner = np.repeat(np.arange(len(nodes)), kept)
            # N-grams are hashes in ascending order, so each text keeps its first ones.
            at = np.arange(len(owner)) + (first[:-1] - np.cumsum(kept) + kept)[owner]
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[at].view(np.int64)), pa.array(nodes[owner]),
                 pa.array((shared - gone)[owner].astype(np.int32))], ["gram", "node", "least"])
    return run


def _families(rows: DataFrame, words: int, percent: int, folder: str, left_out: int = LEFT_OUT) -> DataFrame:
    """Nodes that may be similar to another one, with the family that all such candidates share."""
    columns = rows.select("text").mapInArrow(_first_columns(words, percent, left_out), "gram long, node long, least int")
    shared = (columns.groupBy("gram").agg(F.count("*").alias("n"), F.min("node").alias("a"), F.max("node").alias("b"))
              .where("a <> b").select("gram", "n"))
    known = (columns.join(shared.hint("shuffle_hash"), "gram").groupBy("node")
             .agg(F.first("least").alias("least"), F.sort_array(F.collect_set(F.struct("n", "gram"))).alias("own")))
    rare = F.size("own") - F.col("least") + 1
    prefixes = known.where(rare > 0).select("node", F.explode(F.slice("own", 1, rare)).alias("g"))
    prefixes.select("node", F.col("g.gram").alias("gram")).write.parquet(f"{folder}/candidates")
    links = rows.sparkSession.read.parquet(f"{folder}/candidates")
    # The n-gram's least document stands for all that have it, and the least of these for the document:
    # a family of any size has about one edge for each member.
    hubs = links.groupBy("gram").agg(F.min("node").alias("hub"))
    near = links.join(hubs, "gram").groupBy("node").agg(F.collect_set("hub").alias("hubs"))
    edges = near.select(F.array_min("hubs").alias("b"), F.explode(F.array_union("hubs", F.array("node"))).alias("a"))
    return connected_components(edges.where("a <> b").distinct())


def _link(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("i", "ascending"), ("j", "ascending")]).combine_chunks()
        keys = np.column_stack([table[c].to_numpy() for c in ("family", "i", "j")])
        cuts = np.flatnonzero((np.diff(keys, axis=0, prepend=keys[:1] - 1) != 0).any(1))
        nodes, column = table["node"].to_numpy(), table["grams"].combine_chunks()
        grams, first = column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
        ends = [[], []]
        for low, high in zip(cuts.tolist(), [*cuts[1:].tolist(), len(nodes)]):
            sizes = np.diff(first[low:high + 1])
            own = label_links(grams[first[low]:first[high]], sizes, percent)
            linked = np.flatnonzero(own != np.arange(high - low))
            ends[0].append(nodes[low + linked])
            ends[1].append(nodes[low + own[linked]])
        return pa.table([pa.array(np.concatenate(e), pa.int64()) for e in ends], ["a", "b"])
    return run


def label_links(grams: np.ndarray, sizes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """For sets given one after the other, the first set that each is connected to by links."""
    n = len(sizes)
    rows = np.repeat(np.arange(n), sizes)
    _, columns, seen = np.unique(grams, return_inverse=True, return_counts=True)
    useful = seen[columns] > 1
    rows, columns = rows[useful], np.unique(columns[useful], return_inverse=True)[1]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    overlap = np.zeros((n, n), np.float32)
    width = int(columns[-1]) + 1 if len(columns) else 0
    for start in range(0, width, COLUMNS):
        low, high = np.searchsorted(columns, [start, start + COLUMNS])
        block = np.zeros((n, min(COLUMNS, width - start)), np.float32)
        block[rows[low:high], columns[low:high] - start] = 1
        overlap += block @ block.T
    a, b = np.nonzero(100 * overlap.astype(np.int64) >= percent * (sizes[:, None] + sizes - overlap.astype(np.int64)))
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _in_blocks(members: DataFrame, run: int = RUN) -> DataFrame:
    """``members`` with the block of each in its family: ``ROWS`` members of about one size.

    Members of one size are numbered in runs of about ``run`` rows, so a large family is spread over many tasks.
    """
    runs = max(1, -(-members.count() // run))
    keyed = members.withColumns({"order_id": F.col("node"), "run": F.struct(
        "size", F.pmod(F.xxhash64("node"), F.lit(runs)).alias("part"))})
    return (numbered(keyed, ["family"], "place").withColumn("block", F.floor(F.col("place") / ROWS))
            .select(*members.columns, "block"))


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                          with_key: bool = False, exact: bool = False) -> DataFrame:
    """doc_id, n_shingles (distinct word n-grams) and component_id of every document.

    Two documents are linked when they share at least ``percent`` of a hundred of the
    n-grams that either has; component_id is the least doc_id that links lead to. Words
    are separated by white space, with A-Z in lower case. A document of fewer words than
    ``words`` counts as one n-gram; one without words, or with a null text, is linked
    with nothing. ``with_key`` adds ``row``, a key made of id and text. The groups are
    exact either way; ``exact`` looks for candidates among all n-grams, which finds fewer
    that are not similar and shuffles more.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    rows.mapInArrow(_describe(words), "doc_id long, row long, n_shingles long, node long").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    families = _families(rows, words, percent, folder, 0 if exact else LEFT_OUT)
    ones = sets.groupBy("node").agg(F.min("row").alias("row"), F.first("n_shingles").alias("size"))
    (families.join(ones, "node").select("node", "row", "size", F.col("component").alias("family"))
     .write.parquet(f"{folder}/unnumbered"))
    _in_blocks(spark.read.parquet(f"{folder}/unnumbered")).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    blocks = members.groupBy("family", "block").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    i, j = blocks.alias("i"), blocks.alias("j")
    pairs = i.join(j, (F.col("i.family") == F.col("j.family")) & (F.col("i.block") <= F.col("j.block"))
                   & (F.col("j.low") * percent <= F.col("i.high") * 100)).select(
        F.col("i.family").alias("family"), F.col("i.block").alias("i"), F.col("j.block").alias("j"))
    last = blocks.groupBy("family").agg(F.max("block").alias("last"))
    sides = pairs.join(last, "family").select(
        "family", "i", "j", "last", F.explode(F.array_distinct(F.array("i", "j"))).alias("block"))
    # Families of one block share tasks; each pair of blocks of a larger one has its own.
    tasks = max(1, -(-members.count() // (2 * ROWS)))
    task = F.when(F.col("last") == 0, F.pmod(F.xxhash64("family"), F.lit(tasks))).otherwise(F.xxhash64("family", "i", "j"))

    def grams(batches):
        for batch in slices(batches, limit=SMALL_SLICE):
            values, first = ngram_sets(batch.column("text"), words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("family"), batch.column("block"),
                 list_column(values.view(np.int64), np.diff(first), pa.int64())], ["node", "family", "block", "grams"])
    chosen = join_small(rows, members.select("row", "node", "family", "block"), ["row"], BROADCAST_ROWS)
    links = (chosen.select("text", "node", "family", "block")
             .mapInArrow(grams, "node long, family long, block long, grams array<long>")
             .join(sides, ["family", "block"]).withColumn("task", task)
             .groupBy("task").applyInArrow(_link(percent), "a long, b long"))
    groups = connected_components(links)
    found = sets.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    named = found.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    return found.join(named, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
        .alias("component_id"), *(["row", "group"] if with_key else []))


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Documents without words all stay. Rows that repeat both id and text are one
    document: they stay or go together.
    """
    key = free_name(docs, "row_key")
    groups = near_duplicate_groups(docs, words, percent, with_key=True).where("n_shingles > 0")
    order = Window.partitionBy("group").orderBy(F.col("doc_id").asc_nulls_last(), "row")
    gone = (groups.select("group", "doc_id", "row").distinct().withColumn("place", F.row_number().over(order))
            .where("place > 1").select(F.col("row").alias(key)))
    own = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    return join_small(own, gone, [key], BROADCAST_ROWS, "left_anti").select(*docs.columns)
