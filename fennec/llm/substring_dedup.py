"""Removal of long word sequences that occur more than once in a corpus.

Seed and extend, without comparing all pairs of occurrences:

1. Winnowing picks anchors: of the short word sequences inside a window, the one with
   the least hash. Equal windows pick equal anchors, so a repeated window is always
   found through an anchor that repeats.
2. The windows that pick the same anchor form a span around it. Occurrences of an
   anchor are sorted by their spans. Where the whole span occurs again, all of its
   windows repeat.
3. Where spans of one anchor differ, the match ends inside them. One occurrence on
   each side of such a border is extended window by window, and equal windows mark
   how far the match reaches both ways.

Sorted neighbours are enough for every comparison, so a passage with millions of
copies costs as many rows, never pairs of rows. Words are separated by white space
and taken as they are; null texts have none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fennec.llm.words import Words, list_column, mix, run_hashes, slices, split_words, window_hashes, within_text
from fennec.session import new_work_dir

WINDOW = 35
ANCHOR = 8
_PLACE = np.uint64((1 << 28) - 1)

#: What is known of a span: all of its windows repeat, or they must be compared one by one.
REPEATED, EXTEND = 1, 2


def _anchors(words: Words, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, span hash, first and last window of every span, and the text it is in."""
    hashes, texts = words.hashes(), words.texts()
    short = window_hashes(hashes, anchor)
    reach = window - anchor + 1
    if len(hashes) < window:
        return (*[np.zeros(0, np.uint64)] * 2, *[np.zeros(0, np.int64)] * 3)
    # The least hash of every window, the leftmost of equal ones: places are kept in the low bits.
    least, span = (short & ~_PLACE) | np.arange(len(short), dtype=np.uint64), 1
    while span < reach:
        step = min(span, reach - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    places = (least & _PLACE).astype(np.int64)
    starts = np.flatnonzero(within_text(texts, window))
    places = places[starts]
    border = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(places, prepend=-1) != 0)
                            | (np.diff(texts[starts], prepend=-1) != 0))
    first, last = starts[border], starts[np.append(border[1:], len(starts)) - 1] if len(starts) else starts
    at = places[border]
    content = run_hashes(hashes, first, last + window)
    shape = ((at - first) * window + last - first).astype(np.uint64)
    return short[at], mix(content + shape), first, last, texts[first]


def _seeds(window: int, anchor: int):
    def run(batches):
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            anchors, spans, first, last, texts = _anchors(words, window, anchor)
            # Spans that occur several times here are settled; one of them speaks for all elsewhere.
            _, chosen, where, seen = np.unique(spans, return_index=True, return_inverse=True, return_counts=True)
            state = (seen[where] > 1).astype(np.int32) * REPEATED
            alone = np.ones(len(spans), bool)
            alone[chosen] = False
            rows = batch.column("row").to_numpy()[texts]
            # The others need no comparison: they go anywhere, so that no task gets all copies.
            anchors = np.where(alone, mix(rows.astype(np.uint64) + spans + first.astype(np.uint64)), anchors)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), pa.array((first - words.first[texts]).astype(np.int32)),
                 pa.array((last - first + 1).astype(np.int32)), pa.array(anchors.view(np.int64)),
                 pa.array(spans.view(np.int64)), pa.array(state)],
                ["row", "start", "windows", "anchor", "span", "state"])
    return run


def _with_neighbours(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    """Each batch of a sorted partition with the values before and behind it in ``columns``."""
    last, held = None, None
    for batch in batches:
        if batch.num_rows:
            if held is not None:
                yield held, last, [batch.column(c)[0].as_py() for c in columns]
                last = [held.column(c)[-1].as_py() for c in columns]
            held = batch
    if held is not None:
        yield held, last, None


def _equal_neighbours(values: np.ndarray, before: int | None, behind: int | None) -> tuple[np.ndarray, np.ndarray]:
    """For every value, whether it equals the one in front of it and the one behind it."""
    same = values[1:] == values[:-1]
    return (np.concatenate([[before is not None and values[0] == before], same]),
            np.concatenate([same, [behind is not None and values[-1] == behind]]))


def _compare_spans(batches):
    """Of seeds sorted by anchor and span, those that repeat or that must be extended."""
    for batch, before, behind in _with_neighbours(batches, ["anchor", "span"]):
        anchors, spans = (batch.column(c).to_numpy() for c in ("anchor", "span"))
        anchor_before, anchor_behind = _equal_neighbours(anchors, before and before[0], behind and behind[0])
        span_before, span_behind = _equal_neighbours(spans, before and before[1], behind and behind[1])
        span_before &= anchor_before
        span_behind &= anchor_behind
        state = batch.column("state").to_numpy() | (span_before | span_behind) * REPEATED
        state = state | ((anchor_before & ~span_before) | (anchor_behind & ~span_behind)) * EXTEND
        out = pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("start"), batch.column("windows"), pa.array(state.astype(np.int32))],
            ["row", "start", "windows", "state"])
        yield out.filter(pa.array(state > 0))


def _compare_windows(batches):
    """Of windows sorted by hash, those that occur more than once."""
    for batch, before, behind in _with_neighbours(batches, ["hash"]):
        left, right = _equal_neighbours(batch.column("hash").to_numpy(), before and before[0], behind and behind[0])
        yield batch.select(["row", "start"]).filter(pa.array(left | right))


def _covered(words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word, whether one of the given word ranges holds it."""
    steps = np.bincount(starts, minlength=len(words.starts) + 1) - np.bincount(ends, minlength=len(words.starts) + 1)
    return np.cumsum(steps)[:len(words.starts)] > 0


def _kept_texts(words: Words, removed: np.ndarray) -> list[bytes]:
    """The words of each text that are not removed, joined by one space."""
    kept = np.flatnonzero(~removed)
    texts = words.texts()[kept]
    last = np.diff(texts, append=-1) != 0
    data = np.append(words.data, np.uint8(32))
    data[words.ends[kept]] = np.where(last, data[words.ends[kept]], 32)
    steps = np.zeros(len(data) + 1, np.int8)
    steps[words.starts[kept]] += 1
    steps[words.ends[kept] + ~last] -= 1
    inside = np.cumsum(steps, dtype=np.int8)[:-1] > 0
    ends = np.concatenate([[0], np.cumsum(inside)])[words.offsets]
    joined = data[inside].tobytes()
    return [joined[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]


def _ranges(column: pa.Array, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Marked spans of a batch: text number, first window as a word of the slice, windows, state."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    counts = np.nan_to_num(pc.list_value_length(column).to_numpy(zero_copy_only=False)).astype(np.int64)
    values = column.flatten()
    texts = np.repeat(np.arange(len(column)), counts)
    start, windows, state = (values.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3))
    return texts, start + first[texts], windows, state


_RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def _result(doc_ids: pa.Array, words: Words, removed: np.ndarray, with_text: bool) -> list[pa.Array]:
    kept = _kept_texts(words, removed)
    counts = np.concatenate([[0], np.cumsum(removed)])[words.first]
    return [doc_ids, pa.array(words.counts(), pa.int64()), pa.array(np.diff(counts), pa.int64()),
            pa.array([hashlib.sha256(t).hexdigest() for t in kept], pa.string()),
            pa.array([t.decode() for t in kept] if with_text else [None] * len(kept), pa.string())]


def _settle(window: int, with_text: bool):
    """Results of texts whose spans are all settled; for the others the windows still to compare."""
    def run(batches):
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            texts, first, windows, state = _ranges(batch.column("spans"), words.first)
            full = (state & REPEATED) > 0
            removed = _covered(words, first[full], first[full] + windows[full] + window - 1)
            result = _result(batch.column("doc_id"), words, removed, with_text)
            # One entry for each window of the spans that are to be extended.
            extend = (state & EXTEND) > 0
            counts = windows[extend]
            offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = np.repeat(first[extend], counts) + offset
            owner = np.repeat(texts[extend], counts)
            hashes = window_hashes(words.hashes(), window)[starts] if len(starts) else np.zeros(0, np.uint64)
            order = np.argsort(owner, kind="stable")
            number = np.bincount(owner, minlength=len(batch))
            undecided = np.bincount(texts[extend & ~full], minlength=len(batch)) > 0
            text = batch.column("text").take(pa.array(np.arange(len(batch)), mask=~undecided))
            yield pa.RecordBatch.from_arrays(
                [*result, batch.column("row"), text, batch.column("spans"),
                 list_column((starts - words.first[owner])[order].astype(np.int32), number, pa.int32()),
                 list_column(hashes.view(np.int64)[order], number, pa.int64())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text", "row", "text", "spans", "starts",
                 "hashes"])
    return run


def _finish(window: int, with_text: bool):
    """Results of texts from their repeated spans and their repeated single windows."""
    def run(batches):
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            _, first, windows, state = _ranges(batch.column("spans"), words.first)
            full = (state & REPEATED) > 0
            single = batch.column("repeated")
            counts = np.nan_to_num(pc.list_value_length(single).to_numpy(zero_copy_only=False)).astype(int)
            own = single.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(words.first[:-1], counts)
            removed = _covered(words, np.concatenate([first[full], own]),
                               np.concatenate([first[full] + windows[full] - 1, own]) + window)
            yield pa.RecordBatch.from_arrays(_result(batch.column("doc_id"), words, removed, with_text),
                                             ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])
    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW, with_text: bool = True) -> DataFrame:
    """Remove every word that lies in a run of ``window`` words which occurs anywhere else.

    All occurrences are removed, the first one too, and all are judged on the given
    texts. Returns doc_id, n_words, n_removed, kept_sha256 (of the kept words joined by
    one space) and kept_text, which is null unless ``with_text``.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "repeats")
    # A row is known by its id and text: ids may be null or repeated.
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    seeds = rows.select("row", "text").mapInArrow(
        _seeds(window, min(ANCHOR, window)), "row long, start int, windows int, anchor long, span long, state int")
    spans = (seeds.repartition("anchor").sortWithinPartitions("anchor", "span")
             .mapInArrow(_compare_spans, "row long, start int, windows int, state int")
             .groupBy("row").agg(F.collect_list(F.struct("start", "windows", "state")).alias("spans")))
    marked = "row long, text string, spans array<struct<start: int, windows: int, state: int>>"
    (rows.join(spans.hint("shuffle_hash"), "row", "left").select("doc_id", "row", "text", "spans")
     .mapInArrow(_settle(window, with_text), f"{_RESULT}, {marked}, starts array<int>, hashes array<long>")
     .write.parquet(f"{folder}/settled"))
    settled = spark.read.parquet(f"{folder}/settled")
    repeated = (settled.select("row", F.explode(F.arrays_zip("starts", "hashes")).alias("w"))
                .select("row", F.col("w.starts").alias("start"), F.col("w.hashes").alias("hash"))
                .repartition("hash").sortWithinPartitions("hash")
                .mapInArrow(_compare_windows, "row long, start int")
                .groupBy("row").agg(F.collect_list("start").alias("repeated")))
    finished = (settled.where("text IS NOT NULL").select("doc_id", "row", "text", "spans")
                .join(repeated.hint("shuffle_hash"), "row", "left").mapInArrow(_finish(window, with_text), _RESULT))
    names = [f.split()[0] for f in _RESULT.split(", ")]
    return settled.where("text IS NULL").select(*names).unionByName(finished)
