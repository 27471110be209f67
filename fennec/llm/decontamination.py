"""Benchmark decontamination: find passages of test items in training documents.

The word n-grams of the test items form a hash set that every task holds. Tasks
slide a window over the words of each document, look up its hash, and compare the
words themselves on a hit, so a collision never counts.

What a task holds is bounded: a benchmark of more than ``BLOCK_BYTES`` is taken in
blocks of that size. Each block after the first reads the texts once more and writes
the hits alone, which are then joined to the documents by the digest of the text.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
case. Null texts and texts without words have no windows.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fennec.llm.words import ALPHANUMERIC, SMALL_SLICE, Words, free_name, mix, slices, split_words
from fennec.llm.words import window_hashes, within_text
from fennec.session import new_work_dir

WINDOW = 10
BLOCK_BYTES = 16 << 20

#: Each hit is a window: its first word, its words, its first byte, the byte behind it, its item.
HITS = T.ArrayType(T.StructType([
    T.StructField("word", T.LongType()), T.StructField("size", T.LongType()),
    T.StructField("start", T.LongType()), T.StructField("stop", T.LongType()),
    T.StructField("item", T.StringType())]))
_HITS_ARROW = pa.list_(pa.struct([("word", pa.int64()), ("size", pa.int64()), ("start", pa.int64()),
                                  ("stop", pa.int64()), ("item", pa.string())]))


class WindowIndex:
    """The windows of some test items: for each length their sorted hashes, first words and items.

    Positions refer to the words of the items, which are kept to compare a hit with. All
    of it takes 25 bytes or less for each word, besides the text.
    """

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.ids = [item for item, _ in items]
        words = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, lower=True)
        own, texts = words.hashes(), words.texts()
        self.data, self.starts, self.ends = words.data, words.starts.astype(np.int32), words.ends.astype(np.int32)
        self.windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        sizes = np.minimum(window, words.counts())
        for size in np.unique(sizes[sizes > 0]).tolist():
            at = np.flatnonzero(within_text(texts, size))
            at = at[sizes[texts[at]] == size]
            hashes, others = window_hashes(own, size)[at], window_hashes(mix(own), size)[at]
            order = np.lexsort((texts[at], others, hashes))
            at, hashes, others = at[order], hashes[order], others[order]
            # A window that an item repeats is listed once for it.
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(hashes) != 0) | (np.diff(others) != 0) | (np.diff(texts[at]) != 0)
            self.windows[size] = hashes[new], at[new].astype(np.int32), texts[at[new]].astype(np.int32)

    def find(self, size: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each hash, the range of this length's windows that have it."""
        return tuple(np.searchsorted(self.windows[size][0], hashes, side) for side in ("left", "right"))


def _joined(words: Words | WindowIndex, first: int, size: int) -> bytes:
    data = words.data
    return b" ".join(data[a:b].tobytes() for a, b in zip(words.starts[first:first + size],
                                                         words.ends[first:first + size]))


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str | None, str]]]:
    """The test items in lists of about ``limit`` bytes of text."""
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), "text")
    for item, text in rows.toLocalIterator():
        if text:
            block.append((item, text))
            size += len(text.encode())
            if size >= limit:
                yield block
                block, size = [], 0
    if block:
        yield block


def find_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, column: str = "hits",
              block_bytes: int | None = None, words_column: str | None = None) -> DataFrame:
    """``docs`` with a column of the test windows found in each text and one of its word count.

    The columns are ``column`` (see ``HITS``) and ``words_column`` (by default ``column`` + "_words"). A test
    item shorter than a window counts as one window of its own length; items
    without words are ignored. Hits of an item without an id have a null item.
    """
    counted = words_column or f"{column}_words"

    def scanned(texts: DataFrame, block: list[tuple[str | None, str]]) -> DataFrame:
        texts = texts.withColumns({counted: F.lit(0).cast("long"), column: F.array().cast(HITS)})
        return texts.mapInArrow(_scan(WindowIndex(block, window), column, counted), texts.schema)

    blocks = _blocks(benchmark, block_bytes or BLOCK_BYTES)
    # An empty benchmark still needs one pass for the word counts.
    out = scanned(docs, next(blocks, []))
    digest, more = free_name(out, "text_digest"), free_name(out, "more_hits")
    folders = []
    for block in blocks:
        folders.append(new_work_dir(docs.sparkSession, "benchmark"))
        # Equal texts have equal hits.
        (scanned(docs.select("text"), block).where(F.size(column) > 0)
         .select(F.sha2("text", 256).alias(digest), F.col(column).alias(more)).dropDuplicates([digest])
         .write.parquet(folders[-1]))
    if not folders:
        return out
    found = (docs.sparkSession.read.parquet(*folders).groupBy(digest)
             .agg(F.flatten(F.collect_list(more)).alias(more)))
    return (out.withColumn(digest, F.sha2("text", 256)).join(found, digest, "left")
            .withColumn(column, F.concat(column, F.coalesce(more, F.array().cast(HITS)))).select(*out.columns))


def _scan(index: WindowIndex, column: str, counted: str):
    def scan(batches):
        filters = {}
        for size, (hashes, _, _) in index.windows.items():
            filters[size] = np.zeros(1 << 20, bool)
            filters[size][hashes >> np.uint64(44)] = True
        for batch in slices(batches, limit=SMALL_SLICE):
            words = split_words(batch.column("text"), ALPHANUMERIC, lower=True)
            own, texts = words.hashes(), words.texts()
            found = defaultdict(list)
            for size, (_, places, items) in index.windows.items():
                windows = window_hashes(own, size)
                at = np.flatnonzero(filters[size][windows >> np.uint64(44)] & within_text(texts, size))
                low, high = index.find(size, windows[at])
                known = low < high
                for k, a, b in zip(at[known].tolist(), low[known].tolist(), high[known].tolist()):
                    passage, begin = _joined(words, k, size), words.offsets[texts[k]]
                    for place, item in zip(places[a:b].tolist(), items[a:b].tolist()):
                        if _joined(index, place, size) == passage:
                            found[int(texts[k])].append({
                                "word": k - int(words.first[texts[k]]), "size": size,
                                "start": int(words.starts[k] - begin),
                                "stop": int(words.ends[k + size - 1] - begin), "item": index.ids[item]})
            hits = pa.array([found.get(i, []) for i in range(len(batch))], _HITS_ARROW)
            names = batch.schema.names
            columns = [hits if name == column else pa.array(words.counts(), pa.int64()) if name == counted
                       else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(columns, names)
    return scan


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: how many of its words lie in test passages, and of which items.

    ``items_sha256`` is the SHA-256 of the ids of the items found, sorted as text
    and joined by commas; a document without hits has the digest of nothing. Passages
    of items without an id count as hits, but such items are not in ``n_items`` or ``items``.
    """
    hits = find_hits(docs.select("doc_id", "text"), benchmark, window).select("doc_id", "hits_words", "hits")
    schema = ("doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, "
              "items array<string>, contaminated boolean")

    def report(batches):
        for batch in batches:
            rows = defaultdict(list)
            for hits_of in batch.column("hits").to_pylist():
                end = covered = 0
                for word, size in sorted((h["word"], h["size"]) for h in hits_of):
                    covered += max(0, word + size - max(end, word))
                    end = max(end, word + size)
                items = sorted({h["item"] for h in hits_of} - {None})
                rows["n_hit"].append(covered)
                rows["n_items"].append(len(items))
                rows["items_sha256"].append(hashlib.sha256(",".join(items).encode()).hexdigest())
                rows["items"].append(items)
                rows["contaminated"].append(covered > 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("hits_words"), pa.array(rows["n_hit"], pa.int64()),
                 pa.array(rows["n_items"], pa.int64()), pa.array(rows["items_sha256"], pa.string()),
                 pa.array(rows["items"], pa.list_(pa.string())), pa.array(rows["contaminated"], pa.bool_())],
                ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "items", "contaminated"])
    return hits.mapInArrow(report, schema)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark."""
    column = free_name(docs, "hits")
    hits = find_hits(docs, benchmark, window, column, words_column=free_name(docs, f"{column}_words"))
    return hits.where(F.size(column) == 0).select(*docs.columns)


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with every passage of the benchmark cut out of the texts, and nothing else changed."""
    column = free_name(docs, "hits")

    def cut(batches):
        for batch in batches:
            texts = []
            for text, hits in zip(batch.column("text").to_pylist(), batch.column(column).to_pylist()):
                if hits:
                    data, kept, end = text.encode(), [], 0
                    for start, stop in sorted((h["start"], h["stop"]) for h in hits):
                        kept.append(data[end:max(start, end)])
                        end = max(end, stop)
                    text = b"".join([*kept, data[end:]]).decode()
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if name == "text" else batch.column(name)
                 for name in docs.columns], docs.columns)
    hits = find_hits(docs, benchmark, window, column, words_column=free_name(docs, f"{column}_words"))
    return hits.mapInArrow(cut, docs.schema)
