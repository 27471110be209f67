"""Language-model scores of texts: a Katz backoff model of words and word pairs.

Counts cover every training text. Good-Turing estimates discount the counts up to
``RARE``: what they take away is the chance of what was never seen. A pair's
probability is its discounted share of its first word's occurrences; any other word is
scored without that context, times a backoff weight that makes the probabilities after
each word add up to one exactly.

Pairs cross the network once. A task sends each different pair of half a million tokens
as one entry, packed with others for the same bucket of pairs, and keeps which texts hold
it. A bucket adds up its pairs, writes what the backoff weights need, and answers each
task's texts with the counts of their pairs. A pair or word is therefore never hotter
than the number of such pieces, however many texts hold it.

Word counts, what the buckets found, and the backoff weights are tables in the shared
checkpoint folder. Words that make up at least ``SHARE`` of all training tokens travel to
every task; there can be at most ``1 / SHARE``, whatever the size of the corpus. They are
written as small numbers, others as hashes. The share decides only that, never a score.

Tokens are words separated by white space, with A-Z in lower case, and one end for each
text. Null texts count as empty.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fennec.llm.words import list_column, mix, slices, split_words
from fennec.session import new_work_dir

SHARE = 1e-6
RARE = 5
#: Set in every token's hash, so that as a signed number it is never the place of a frequent word.
HASHED = np.uint64(1 << 63)
END = np.uint64(0x9E3779B97F4A7C15)
#: Tokens that a task gathers before it adds up equal ones.
GATHERED = 4_000_000
#: Tokens of the texts whose pairs are looked up together.
CHUNK = 500_000
#: Tokens whose pairs make up a bucket.
BUCKET = 1_000_000


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, each text's end included, and where each text begins."""
    words = split_words(column, lower=True)
    first = words.first + np.arange(len(words.first))
    out = np.empty(len(words.starts) + len(column), np.uint64)
    end = np.zeros(len(out), bool)
    end[first[1:] - 1] = True
    out[end], out[~end] = END, words.hashes() | HASHED
    return out, first


def _added_up(batches, values_of, counts_of):
    """Distinct values with their counts, added up over a few million values at a time."""
    held, size = [], 0
    for batch in slices(batches):
        held.append(values_of(batch.column("text")))
        size += held[-1].shape[-1]
        if size >= GATHERED:
            yield counts_of(np.concatenate(held, axis=-1))
            held, size = [], 0
    if held:
        yield counts_of(np.concatenate(held, axis=-1))


def _word_counts(hashes: np.ndarray) -> pa.RecordBatch:
    values, n = np.unique(hashes, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n.astype(np.int64))], ["key", "n"])


def discounts(seen: dict[int, int]) -> np.ndarray:
    """Katz's factor for counts 0 to ``RARE`` from how many things were seen so many times.

    Where the counts are too few or too irregular for an estimate between 0 and 1, the
    factor is 1 - 1 / (2 * count).
    """
    out = np.ones(RARE + 1)
    share = (RARE + 1) * seen.get(RARE + 1, 0) / max(1, seen.get(1, 0))
    for r in range(1, RARE + 1):
        turing = (r + 1) * seen.get(r + 1, 0) / (r * max(1, seen.get(r, 0)))
        factor = (turing - share) / (1 - share) if share < 1 else 0
        out[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return out


@dataclass
class WordModel:
    """Word frequencies: ``words`` are the sorted hashes of frequent words, with their ``counts``.

    ``factors`` are the discounts of counts up to ``RARE``, ``unseen`` the probability of any
    word that was never seen, ``texts`` the number of training texts.
    """

    total: int
    distinct: int
    texts: int
    factors: np.ndarray
    unseen: float
    words: np.ndarray
    counts: np.ndarray

    def chance(self, counts: np.ndarray) -> np.ndarray:
        """Probability of a word without context, by its count; 0 stands for any unseen word."""
        small = self.factors[np.minimum(counts, RARE)]
        return np.where(counts > 0, np.where(counts <= RARE, small, 1) * counts / max(1, self.total), self.unseen)

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Log10 of the add-one frequency."""
        return np.log10((counts + 1) / (self.total + self.distinct + 1))


def places(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash among the sorted ``words``, -1 for those that are missing."""
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, at, -1)


def _neighbours(words: np.ndarray, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token the one before it and itself, and where each text begins.

    Frequent words are given by their place, others by their hash, which is negative; a
    text's start is a word of its own.
    """
    hashes, first = tokens(column)
    at = places(words, hashes)
    word = np.where(at >= 0, at, hashes.view(np.int64))
    before = np.append(np.int64(len(words)), word[:-1])
    before[first[:-1]] = len(words)
    return before, word, first


def fit_words(train: DataFrame, folder: str, share: float = SHARE) -> WordModel:
    """The word frequencies of ``train``; all counts go to ``folder``/order=1."""
    (train.select("text").mapInArrow(lambda batches: _added_up(batches, lambda column: tokens(column)[0], _word_counts),
                                     "key long, n long")
     .groupBy("key").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/order=1"))
    table = train.sparkSession.read.schema("key long, n long").parquet(f"{folder}/order=1")
    seen = {r: (k, n) for r, k, n in table.groupBy(F.least("n", F.lit(RARE + 2))).agg(
        F.count("*"), F.sum("n")).collect()}
    total, distinct = sum(n for _, n in seen.values()), sum(k for k, _ in seen.values())
    factors = discounts({r: k for r, (k, _) in seen.items()})
    # What the discounts leave; a corpus without rare words keeps one event for unseen ones.
    left = sum(seen[r][1] * (1 - factors[r]) for r in range(1, RARE + 1) if r in seen)
    frequent = table.where(F.col("n") >= share * total).toArrow()
    words = frequent["key"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    words, counts = words[order], frequent["n"].to_numpy()[order]
    if not len(words):
        words, counts = np.zeros(1, np.uint64), np.zeros(1, np.int64)
    ends = table.where(F.col("key") == int(END.view(np.int64))).first()
    return WordModel(total, distinct, ends["n"] if ends else 0, factors, left / total if left else 1.0, words, counts)


def _packed(values: np.ndarray) -> bytes:
    """Bytes of the same weight side by side, so that small numbers compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _small(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination begins in sorted columns."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


_ASKED = "bucket long, chunk long, kept binary, before binary, word binary, times binary"


def _ask(shipped, buckets: int, chunk_size: int, bucket_size: int):
    """Entries for the buckets, and what a chunk keeps of its texts (a negative bucket of its own)."""
    def run(batches):
        model, part, number = shipped.value, TaskContext.get().partitionId(), 0
        held, size = [], 0
        for batch in slices(batches):
            held.append((batch.drop_columns("text"), *_neighbours(model.words, batch.column("text"))))
            size += len(held[-1][1])
            if size >= chunk_size:
                yield from _asked(model, held, (part << 24) + number, buckets, bucket_size)
                held, size, number = [], 0, number + 1
        if held:
            yield from _asked(model, held, (part << 24) + number, buckets, bucket_size)
    return run


def _asked(model: WordModel, held: list, chunk: int, buckets: int, bucket_size: int):
    rows = pa.Table.from_batches([h[0] for h in held])
    before, word = (np.concatenate([h[i] for h in held]) for i in (1, 2))
    sizes = np.concatenate([np.diff(h[3]) for h in held])
    text = np.repeat(np.arange(len(sizes)), sizes)
    held_out = rows["held_out"].to_numpy()

    # Frequent words are scored here; the others' counts come with those of their pairs.
    known, at = word >= 0, np.maximum(word, 0)
    follows = np.where(known & (model.words[at] != END), np.log10(model.counts[at] + 1), 0)
    sums = [np.bincount(text, values, len(sizes)) for values in (
        known & (model.counts[at] > 0), np.where(known, model.base(model.counts)[at], 0), -follows)]

    # All pairs of a bucket lie together, sorted, so equal ones do too.
    split = 1 + 4 * np.append(model.counts, model.texts) // bucket_size
    spread = mix(word.view(np.uint64)) % split[np.maximum(before, 0)].astype(np.uint64)
    spread[before < 0] = 0
    key = np.where(known, mix(before.view(np.uint64)) + spread * np.uint64(0x9E3779B97F4A7C15), word.view(np.uint64))
    bucket = (mix(key) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((word, before, bucket))
    before, word, bucket, text = before[order], word[order], bucket[order], text[order]
    first = _starts(bucket, before, word)
    times = np.add.reduceat(~held_out[text], first, dtype=np.uint32)
    before, word, bucket = before[first], word[first], bucket[first]
    kind = np.where(word >= 0, 0, np.where(word.view(np.uint64) == END, 2, 1)).astype(np.uint8)
    cuts = np.append(_starts(bucket), len(bucket))
    kept = pickle.dumps((rows.to_batches(), sizes, sums, bucket[cuts[:-1]], cuts, kind,
                         _small(np.diff(np.append(first, len(text)))), _packed(_small(text)), _small(text).dtype))
    none = [None] * 3
    columns = zip((-1 - chunk, chunk, kept, *none), *(
        (bucket[low], chunk, None, _packed(before[low:high]), _packed(word[low:high]), _packed(times[low:high]))
        for low, high in zip(cuts, cuts[1:])))
    kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                     ["bucket", "chunk", "kept", "before", "word", "times"])


_CLASSES = [f"k{r}" for r in range(1, RARE + 2)]
_FOUND = ("kind string, chunk long, bucket long, kept binary, counts binary, singles binary, lost binary, chances binary, "
          "before long, n long, known double, " + ", ".join(f"{k} long" for k in _CLASSES))
_FOUND_NAMES = [column.split()[0] for column in _FOUND.split(", ")]


def _found(kind: str, size: int, columns: dict) -> pa.RecordBatch:
    types = {"long": pa.int64(), "double": pa.float64(), "string": pa.string(), "binary": pa.binary()}
    arrays = []
    for column in _FOUND.split(", "):
        name, type_ = column.split()
        values = columns.get(name, pa.nulls(size, types[type_])) if name != "kind" else pa.array([kind] * size)
        arrays.append(values if isinstance(values, pa.Array) else pa.array(values, types[type_]))
    return pa.RecordBatch.from_arrays(arrays, _FOUND_NAMES)


def _count(shipped):
    """Add up the pairs of a bucket: answers for the chunks, and sums for each first word.

    An answer holds the count of every pair asked for and of every rare word; and for pairs
    that were never seen the first word and the second one's probability without context.
    """
    def run(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            return pa.Table.from_batches([_found("texts", len(table), {
                "chunk": table["chunk"].combine_chunks(), "kept": table["kept"].combine_chunks()})])
        model = shipped.value
        pa.default_memory_pool().release_unused()
        parts = [[_unpacked(x, kind) for x in table[name].to_pylist()]
                 for name, kind in (("before", np.int64), ("word", np.int64), ("times", np.uint32))]
        before, word, times = map(np.concatenate, parts)
        order = np.lexsort((word, before))
        first = _starts(before[order], word[order])
        sums = np.add.reduceat(times[order].astype(np.int64), first)
        n = np.empty(len(order), np.int64)
        n[order] = np.repeat(sums, np.diff(np.append(first, len(order))))

        # A rare word's pairs all lie in this bucket, and so does its count.
        single = np.where(word >= 0, model.counts[np.maximum(word, 0)], 0)
        rare = np.flatnonzero(word < 0)
        _, place = np.unique(word[rare], return_inverse=True)
        single[rare] = np.bincount(place, times[rare], place.max(initial=-1) + 1).astype(np.int64)[place]
        chance = model.chance(single)

        ends = np.cumsum([len(x) for x in parts[0]])
        answers = {name: [] for name in ("counts", "singles", "lost", "chances")}
        for low, high in zip(ends - [len(x) for x in parts[0]], ends):
            own = slice(low, high)
            lost = n[own] == 0
            for name, values in zip(answers, (n[own], single[own][word[own] < 0], before[own][lost],
                                              np.log10(np.maximum(chance[own][lost], 1e-300)))):
                answers[name].append(_packed(values))
        found = [_found("answers", len(ends), {"chunk": table["chunk"].combine_chunks(),
                                               "bucket": table["bucket"].combine_chunks(), **answers})]

        pairs = first[sums > 0]
        counts, pairs = sums[sums > 0], order[pairs]
        if len(pairs):
            start = _starts(before[pairs])
            add = lambda values: np.add.reduceat(values, start)
            found.append(_found("weights", len(start), {
                "before": before[pairs][start], "n": add(counts), "known": add(chance[pairs]),
                **{k: add((counts == r).astype(np.int64)) for r, k in enumerate(_CLASSES, 1)}}))
        return pa.Table.from_batches(found)
    return run


_SCORED = ("doc_id long, held_out boolean, chunk long, place long, n_tokens long, n_known long, base_score double, "
           "score double, lost array<long>")


def _score(shipped):
    """Put the answers for a chunk together: the scores of its texts.

    ``lost`` are the rare first words whose backoff weights are still missing.
    """
    def run(table: pa.Table) -> pa.Table:
        model, factors, free = shipped.value
        answers = {row["bucket"]: row for row in table.select(
            ["kind", "bucket", "counts", "singles", "lost", "chances"]).to_pylist() if row["kind"] == "answers"}
        kept, = (x for x in table["kept"].to_pylist() if x is not None)
        rows, sizes, (known, base, score), buckets, cuts, kind, times, text, text_kind = pickle.loads(kept)
        pa.default_memory_pool().release_unused()
        join = lambda name, type_: np.concatenate([_unpacked(answers[b][name], type_) for b in buckets.tolist()])
        n, single, before, chances = (join(name, type_) for name, type_ in (
            ("counts", np.int64), ("singles", np.int64), ("lost", np.int64), ("chances", np.float64)))
        text, texts = _unpacked(text, text_kind).astype(np.int64), len(sizes)
        add = lambda values: np.bincount(text, np.repeat(values, times), texts)

        pair = np.log10(np.maximum(np.where(n <= RARE, factors[np.minimum(n, RARE)], 1) * n, 1e-300))
        pair[n == 0] = chances + np.where(before >= 0, free[np.maximum(before, 0)], 0)
        rare = np.zeros((3, len(n)))
        rare[:, kind > 0] = single > 0, model.base(single), -np.log10(single + 1)
        rare[2, kind == 2] = 0
        score = score + add(pair + rare[2]) - np.log10(model.texts + 1)
        missing = np.zeros(len(n), np.int64)
        missing[n == 0] = np.minimum(before, 0)
        missing = np.repeat(missing, times)
        lost = np.flatnonzero(missing)
        lost = lost[np.argsort(text[lost], kind="stable")]
        rows = pa.Table.from_batches(rows)
        return pa.table([
            rows["doc_id"], rows["held_out"], pa.array(np.full(texts, table["chunk"][0].as_py())),
            pa.array(np.arange(texts)), pa.array(sizes), pa.array((known + add(rare[0])).astype(np.int64)),
            pa.array(base + add(rare[1])), pa.array(score),
            list_column(missing[lost], np.bincount(text[lost], minlength=texts), pa.int64())],
            [column.split()[0] for column in _SCORED.split(", ")])
    return run


def backoff_weights(sums: DataFrame, factors: np.ndarray) -> DataFrame:
    """For each first word, ``free``: the log10 of its backoff weight times one more than its count.

    One more event after every word stands for what never followed it.
    """
    total = sums.groupBy("before").agg(*[F.sum(c).alias(c) for c in ("n", "known", *_CLASSES)])
    left = sum((F.col(f"k{r}") * F.lit(float(r * (1 - factors[r]))) for r in range(1, RARE + 1)), F.lit(1.0))
    return total.select("before", "n", F.log10(left / F.greatest(1 - F.col("known"), F.lit(1e-300))).alias("free"))


def score_texts(docs: DataFrame, held_out: Column, share: float = SHARE) -> DataFrame:
    """Score all texts with a model of those for which ``held_out`` is false.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability with add-one word frequencies) and score (the model's).
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "language-model")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(held_out, F.lit(True)).alias("held_out"))
    model = fit_words(rows.where(~F.col("held_out")), folder, share)
    shipped = spark.sparkContext.broadcast(model)
    (rows.mapInArrow(_ask(shipped, 1 + model.total // BUCKET, CHUNK, BUCKET), _ASKED).groupBy("bucket")
     .applyInArrow(_count(shipped), _FOUND).write.partitionBy("kind").parquet(f"{folder}/pairs"))
    found = spark.read.schema(_FOUND).parquet(f"{folder}/pairs")

    sums = found.where("kind = 'weights'")
    seen = sums.agg(*[F.sum(k) for k in _CLASSES]).first()
    factors = discounts({r: n or 0 for r, n in enumerate(seen, 1)})
    backoff_weights(sums, factors).write.parquet(f"{folder}/weights")
    weights = spark.read.schema("before long, n long, free double").parquet(f"{folder}/weights")
    frequent = weights.where("before >= 0").toArrow()
    free = np.zeros(len(model.words) + 1)
    free[frequent["before"].to_numpy()] = frequent["free"].to_numpy()

    known = spark.sparkContext.broadcast((model, factors, free))
    (found.where("kind <> 'weights'").select("kind", "chunk", "bucket", "kept", "counts", "singles", "lost", "chances")
     .groupBy("chunk").applyInArrow(_score(known), _SCORED).write.parquet(f"{folder}/scores"))
    scores = spark.read.schema(_SCORED).parquet(f"{folder}/scores")
    lost = (scores.select("chunk", "place", F.explode("lost").alias("before"))
            .join(weights.where("before < 0"), "before").groupBy("chunk", "place").agg(F.sum("free").alias("more")))
    return scores.join(lost, ["chunk", "place"], "left").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score",
        (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"))
