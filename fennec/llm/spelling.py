"""Groups of spelling variants: words that differ by one letter, found by sorted rotations.

A word is marked with a terminator and rotated to every position. In the sorted list of
all rotations, words that differ in one letter lie together:

- a replaced letter: if both words are rotated so that it comes last, what comes before is
  equal, terminator included;
- a letter too many: the longer word rotated in the same way begins with a whole rotation of
  the shorter one.

So every rotation is listed twice, once whole and once without its last letter, and rows of
equal text are neighbours. Such a group has at most one word for each letter of the
alphabet and one more. Each word takes from a group how many neighbours it has there and
the most frequent of them; no pairs are listed.

A letter next to an equal one can be left out at several places with the same result;
only the first counts. Rotations of long words are cut after some letters and
completed by a 128-bit digest, so that a word of n letters takes 2n short rows.
"""

from __future__ import annotations

import re
from collections import Counter
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fennec.llm.words import mix, run_hashes, slices
from fennec.operators.ordering import global_positions
from fennec.session import new_work_dir

LETTERS = "a-zA-ZÀ-ÿ"
#: Distinct words that a task gathers before it passes their counts on.
GATHERED = 500_000
#: Rotations longer than this are cut.
WHOLE = 64
CUT = 32
#: Roles of a row: a rotation in full; without its last letter; the same, but an equal letter precedes.
FULL, SHORT, AGAIN = 0, 1, 2
_ROWS = 50_000


def _counted_words(min_length: int):
    run_of_letters = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def run(batches):
        counts: Counter[str] = Counter()
        for batch in slices(batches):
            for text in batch.column("text"):
                # Lower case for A-Z alone.
                text = (text.as_py() or "").encode().lower().decode()
                counts.update(map(itemgetter(0), run_of_letters.finditer(text)))
                if len(counts) >= GATHERED:
                    yield _word_batch(counts)
                    counts = Counter()
        yield _word_batch(counts)
    return run


def _word_batch(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                      ["word", "n"])


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n`` of all runs of at least ``min_length`` letters with ``min_count`` occurrences or more."""
    return (docs.select("text").mapInArrow(_counted_words(min_length), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def rotations(word: str):
    """Sort keys and roles of all rotations of a word, some thousands at a time."""
    size = len(word) + 1
    ring = (word + "$") * 2
    short = [SHORT if i == 0 or word[i - 1] != word[i] else AGAIN for i in range(size - 1)]
    for first, length, roles in ((0, size, [FULL] * size), (1, size - 1, short)):
        if length <= WHOLE:
            yield [ring[i:i + length] for i in range(first, first + len(roles))], roles
            continue
        codes = np.frombuffer(ring.encode("utf-32-le"), np.uint32).astype(np.uint64)
        values = [mix(codes + np.uint64(salt)) for salt in (1 << 32, 1 << 33)]
        for low in range(0, len(roles), _ROWS):
            starts = np.arange(low, min(low + _ROWS, len(roles))) + first
            digests = [run_hashes(v, starts, starts + length).tolist() for v in values]
            yield [f"{ring[i:i + CUT]}#{length}#{a:016x}{b:016x}" for i, a, b in zip(starts.tolist(), *digests)], \
                roles[low:low + _ROWS]


def _rotated(batches):
    names = ["key", "place", "role"]
    for batch in batches:
        keys, places, roles = [], [], []
        for place, word in zip(batch.column("place").to_pylist(), batch.column("word").to_pylist()):
            for own, kind in rotations(word):
                keys += own
                places += [place] * len(own)
                roles += kind
                if len(keys) >= _ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(places), pa.array(roles)], names)
                    keys, places, roles = [], [], []
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.string()), pa.array(places, pa.int64()), pa.array(roles, pa.int64())], names)


def near_words(words: DataFrame) -> DataFrame:
    """For each word with neighbours, how many there are (``n_near``) and the least ``place`` among them (``best``)."""
    rows = (words.select("place", "word").mapInArrow(_rotated, "key string, place long, role long")
            .repartitionByRange("key").sortWithinPartitions("key", "place"))
    group = Window.partitionBy("key").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place, role = F.col("place"), F.col("role")
    short, longer, full = (F.when(c, place) for c in (role != FULL, role == SHORT, role == FULL))
    scanned = rows.select(
        "place", "role", F.count(short).over(group).alias("n_short"), F.count(longer).over(group).alias("n_longer"),
        F.nth_value(short, 1, True).over(group).alias("first"), F.nth_value(short, 2, True).over(group).alias("second"),
        F.min(longer).over(group).alias("longer"), F.min(full).over(group).alias("full"))
    shorter = F.when(role == SHORT, F.col("full"))
    found = scanned.select(
        "place",
        F.when(role == FULL, F.col("n_longer")).otherwise(
            F.col("n_short") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0)).alias("n_near"),
        F.when(role == FULL, F.col("longer")).otherwise(F.least(
            F.when(place == F.col("first"), F.col("second")).otherwise(F.col("first")), shorter)).alias("best"))
    return found.where(F.col("n_near") > 0).groupBy("place").agg(F.sum("n_near").alias("n_near"),
                                                                 F.min("best").alias("best"))


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``place`` and the last word (``root``) on the way from form to form. Each round doubles the steps taken."""
    spark, step = forms.sparkSession, 0
    while True:
        forms.write.parquet(f"{folder}/roots-{step}")
        forms, step = spark.read.parquet(f"{folder}/roots-{step}"), step + 1
        beyond = forms.select(F.col("place").alias("root"), F.col("root").alias("next"))
        if forms.join(beyond, "root").isEmpty():
            return forms
        forms = forms.join(beyond, "root", "left").select("place", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of at least ``min_length`` letters and ``min_count`` occurrences, with the spelling it varies.

    Words are runs of Latin letters with A-Z in lower case; null texts have none. Two words are
    near if one inserted, deleted or replaced letter turns one into the other. A word's
    ``form`` is its most frequent near word (ties: the first in code-point order) if that is at
    least ``ratio`` times as frequent. Following forms leads to its ``root``, the word itself
    if it has no form. Returns word, form, root, n, n_near and form_n.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "spelling")
    # Places follow the order of forms: the most frequent word first, then by code point.
    global_positions(word_counts(docs, min_length, min_count), [F.col("n").desc(), F.col("word").asc()], "place"
                     ).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    best = words.select(F.col("place").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near_words(words).write.parquet(f"{folder}/near")
    joined = (words.join(spark.read.parquet(f"{folder}/near"), "place", "left").join(best, "best", "left")
              .withColumn("varies", F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False))))
    joined.write.parquet(f"{folder}/joined")
    joined = spark.read.parquet(f"{folder}/joined")
    roots = _roots(joined.where("varies").select("place", F.col("best").alias("root")), folder)
    named = roots.join(words.select(F.col("place").alias("root"), F.col("word").alias("root_word")), "root").select(
        "place", "root_word")
    return joined.join(named, "place", "left").select(
        "word", F.when(F.col("varies"), F.col("form")).alias("form"), F.coalesce("root_word", "word").alias("root"),
        "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("varies"), F.col("form_n")).alias("form_n"))
