"""Exact de-duplication against a minimal perfect hash of the digests seen before.

The history of a corpus is a table of distinct text digests, each with the document
that won it. ``build_index`` hashes these digests without collisions or gaps: they
fall into buckets of bounded size, and in each bucket small groups of digests get a
displacement under which all of them land in free slots. The index is two tables,
displacements and slots; a slot holds the full digest and the winner.

New digests find their slot with two joins and are compared with the digest kept
there, byte for byte. Members repeat a known text: they take its winner and are added to
its slot. The others are new to the history and are grouped among themselves.

Texts are equal when they are identical after every run of white space is replaced
by one space. Null counts as the empty text.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fennec.llm.words import free_name
from fennec.operators.joins import join_small
from fennec.session import new_work_dir

#: Digests per bucket of the index, on average; one task builds one bucket at a time.
BUCKET = 20_000
#: Digests that share a displacement, on average.
GROUP = 2
#: Keys of dropped documents, at 40 bytes each, up to which they are sent to the texts.
BROADCAST_ROWS = 1_000_000
#: Groups of equal texts that are sent to all rows, at most.
LARGE_GROUPS = 100_000
_PRIME = (1 << 31) - 1


def text_digest(text: Column | str) -> Column:
    """SHA-256 of a text with its white space normalised, as binary."""
    text = F.col(text) if isinstance(text, str) else text
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(spaced.cast("binary"), 256))


def _part(digest: Column, at: int) -> Column:
    """Four bytes of a digest as a number below ``_PRIME``."""
    return F.conv(F.hex(F.substring(digest, at, 4)), 16, 10).cast("long") % F.lit(_PRIME)


def build_index(history: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, int]:
    """Index a table of distinct digests: (displacements, slots, number of buckets).

    ``history`` has ``digest`` (binary), ``winner`` and ``copies``. Both tables are
    written below ``folder``.
    """
    buckets = max(1, -(-history.count() // BUCKET))
    rows = history.select((_part(F.col("digest"), 1) % buckets).alias("bucket"), "digest", "winner", "copies")
    schema = "bucket long, part long, shift long, slot long, digest binary, winner long, copies long, size long"
    rows.groupBy("bucket").applyInArrow(_place, schema).write.parquet(f"{folder}/index")
    index = history.sparkSession.read.schema(schema).parquet(f"{folder}/index")
    shifts = index.where("shift IS NOT NULL").select("bucket", "part", "shift", "size")
    slots = index.where("slot IS NOT NULL").select("bucket", "slot", "digest", "winner", "copies")
    return shifts, slots, buckets


def _place(table: pa.Table) -> pa.Table:
    """Give every digest of one bucket a slot of its own; a row for each slot and each displacement.

    Groups of several digests take the first displacement that suits all of them,
    larger groups first. A single digest goes straight to a free slot, written as
    a negative displacement.
    """
    bucket = table.column("bucket")[0].as_py()
    digests = table.column("digest").to_pylist()
    size = len(digests)
    parts = max(1, size // GROUP)
    groups = defaultdict(list)
    for i, digest in enumerate(digests):
        groups[int.from_bytes(digest[4:8]) % _PRIME % parts].append(i)
    keys = [(int.from_bytes(d[8:12]) % _PRIME, int.from_bytes(d[12:16]) % _PRIME) for d in digests]
    taken, slot, shifts = bytearray(size), [0] * size, {}
    free = 0
    for part, members in sorted(groups.items(), key=lambda g: -len(g[1])):
        if len(members) == 1:
            while taken[free]:
                free += 1
            chosen, shifts[part] = [free], -1 - free
        else:
            for shift in range(_PRIME):
                chosen = [(keys[i][0] + shift * keys[i][1]) % _PRIME % size for i in members]
                if len({*chosen}) == len(chosen) and not any(taken[s] for s in chosen):
                    break
            shifts[part] = shift
        for i, s in zip(members, chosen):
            taken[s], slot[i] = 1, s
    n = len(shifts)
    names = ["bucket", "part", "shift", "slot", "digest", "winner", "copies", "size"]
    return pa.concat_tables([
        pa.table([pa.array([bucket] * n, pa.int64()), pa.array([*shifts], pa.int64()),
                  pa.array([*shifts.values()], pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()),
                  pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.array([size] * n, pa.int64())], names),
        pa.table([pa.array([bucket] * size, pa.int64()), pa.nulls(size, pa.int64()), pa.nulls(size, pa.int64()),
                  pa.array(slot, pa.int64()), table.column("digest").cast(pa.binary()), table.column("winner"),
                  table.column("copies"), pa.nulls(size, pa.int64())], names)])


def look_up(digests: DataFrame, index: tuple[DataFrame, DataFrame, int]) -> DataFrame:
    """``digests`` with the ``bucket`` and ``slot`` that hold each, both null for digests the index lacks."""
    shifts, slots, buckets = index
    digest = F.col("digest")
    sizes = shifts.groupBy("bucket").agg(F.first("size").alias("size"))
    found = (digests.withColumn("bucket", _part(digest, 1) % buckets)
             .join(sizes, "bucket", "left")
             .withColumn("part", _part(digest, 5) % F.greatest(F.lit(1), F.floor(F.col("size") / GROUP)))
             .join(shifts.drop("size"), ["bucket", "part"], "left")
             .withColumn("slot", F.when(F.col("shift") < 0, -1 - F.col("shift")).otherwise(
                 (_part(digest, 9) + F.col("shift") * _part(digest, 13)) % F.lit(_PRIME) % F.col("size"))))
    kept = slots.select("bucket", "slot", F.col("digest").alias("kept_digest"))
    same = F.col("kept_digest") == digest
    return found.join(kept, ["bucket", "slot"], "left").select(
        *digests.columns, *[F.when(same, F.col(c)).alias(c) for c in ("bucket", "slot")])


def _distinct(rows: DataFrame) -> DataFrame:
    """Distinct digests with the smallest id and the number of rows of each."""
    return rows.groupBy("digest").agg(F.min("doc_id").alias("winner"), F.count("*").alias("copies"))


def duplicate_groups(docs: DataFrame, history_share: float = 0.5) -> DataFrame:
    """For every document, the document of equal text that stays.

    The documents arrive in the order of their ids: those in the first part of the id
    range form the history, and the rest are looked up in its index. Returns doc_id,
    keep_id (the smallest id among equal texts), group_size, kept, text_sha256. Rows
    without an id are kept only if no equal text has one. Of rows that repeat both id
    and text, one is kept.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "exact-dedup")
    docs.select("doc_id", text_digest("text").alias("digest")).write.parquet(f"{folder}/digests")
    rows = spark.read.schema("doc_id long, digest binary").parquet(f"{folder}/digests")
    low, high = rows.agg(F.min("doc_id"), F.max("doc_id")).first()
    old = F.coalesce(F.col("doc_id") < (low or 0) + ((high or 0) - (low or 0) + 1) * history_share, F.lit(False))
    index = build_index(_distinct(rows.where(old)), folder)
    look_up(_distinct(rows.where(~old)), index).write.parquet(f"{folder}/arrived")
    arrived = spark.read.schema("digest binary, winner long, copies long, bucket long, slot long").parquet(
        f"{folder}/arrived")
    members = arrived.where("slot IS NOT NULL").select("bucket", "slot", F.col("copies").alias("more"))
    size = F.col("copies") + F.coalesce("more", F.lit(0))
    (index[1].join(members, ["bucket", "slot"], "left").select("digest", F.col("winner").alias("keep_id"),
                                                               size.alias("group_size"))
     .unionByName(arrived.where("slot IS NULL").select("digest", F.col("winner").alias("keep_id"),
                                                       F.col("copies").alias("group_size")))
     .write.parquet(f"{folder}/groups"))
    groups = spark.read.schema("digest binary, keep_id long, group_size long").parquet(f"{folder}/groups")

    # The largest groups, of which there can't be many, go to the rows; all others meet them by digest.
    large = F.col("group_size") > max(1, rows.count() // LARGE_GROUPS)
    repeats = Window.partitionBy("digest", "doc_id").orderBy("doc_id")
    numbered = rows.withColumn("repeat", F.row_number().over(repeats))
    hot = F.broadcast(groups.where(large))
    joined = numbered.join(hot, "digest").unionByName(
        numbered.join(hot, "digest", "left_anti").join(groups.where(~large), "digest"))
    return joined.select("doc_id", "keep_id", "group_size",
                         (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts, the one with the smallest id.

    Of rows that repeat both id and text, one stays.
    """
    key, digest, gone_id, gone_digest = (free_name(docs, c) for c in ("id_key", "digest_key", "gone_id", "gone_digest"))
    own = docs.withColumns({key: F.col("doc_id"), digest: text_digest("text")})
    groups = duplicate_groups(docs).select(
        F.col("doc_id").alias(key), F.unhex("text_sha256").alias(digest), F.col("doc_id").eqNullSafe(
            F.col("keep_id")).alias("first"))
    # Few documents go, so it is mostly their keys that travel and not the texts.
    named = [F.col(key).alias(gone_id), F.col(digest).alias(gone_digest)]
    gone = groups.where("NOT first").select(*named)
    match = F.col(key).eqNullSafe(F.col(gone_id)) & (F.col(digest) == F.col(gone_digest))
    left = join_small(own, gone.distinct(), [match], BROADCAST_ROWS, "left_anti")
    repeated = groups.where("first").groupBy(key, digest).count().where("count > 1").select(*named)
    if repeated.isEmpty():
        return left.select(*docs.columns)
    once = join_small(left, repeated, [match], BROADCAST_ROWS, "left_semi").dropDuplicates([key, digest])
    return join_small(left, repeated, [match], BROADCAST_ROWS, "left_anti").unionByName(once).select(*docs.columns)
