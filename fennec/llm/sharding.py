"""Balanced shards: longest-processing-time scheduling of groups that stay together.

Documents of equal text form a group. Groups go to shards from the largest to the
smallest, each to the shard with the least bytes so far, which a heap gives. Groups
of one size are interchangeable, so the schedule is made for the sizes and their
numbers alone. The distinct sizes add up to at most the bytes of the corpus, so
there are at most about the square root of twice that many.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fennec.session import new_work_dir

SHARDS = 8
#: Rows that one task numbers at a time.
RUN = 200_000


def schedule(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Deal groups, given as (size, number of groups), to shards: (size, shard, number of groups).

    Equal groups are dealt in bulk: the heap's choices for ``n`` of them are the ``n``
    lowest loads that the shards pass through, so all full steps below a common
    level are taken at once, and the heap settles the last few.
    """
    heap = [(0, shard) for shard in range(shards)]
    dealt = []
    for size, number in sorted(sizes, reverse=True):
        taken = [0] * shards
        low, high = 0, number + max(load for load, _ in heap) // size + 1
        base = min(load for load, _ in heap)
        while low < high:  # the highest level that needs no more groups than there are
            level = (low + high + 1) // 2
            if sum(max(0, -(-(base + level * size - load) // size)) for load, _ in heap) <= number:
                low = level
            else:
                high = level - 1
        for i, (load, shard) in enumerate(heap):
            taken[shard] = max(0, -(-(base + low * size - load) // size))
            heap[i] = (load + taken[shard] * size, shard)
        heapq.heapify(heap)
        for _ in range(number - sum(taken)):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            taken[shard] += 1
        dealt += [(size, shard, n) for shard, n in enumerate(taken) if n]
    return dealt


def numbered(rows: DataFrame, group: list[str], name: str) -> DataFrame:
    """``rows`` with a gapless number from 0 inside each group, in runs that no task outgrows.

    ``rows`` must have a column ``run``; numbers follow the runs and, inside a run, the ids.
    """
    counts = rows.groupBy(*group, "run").count()
    before = Window.partitionBy(*group).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(*group, "run").orderBy("order_id")
    return (rows.withColumn("inside", F.row_number().over(inside) - 1).join(offsets, [*group, "run"])
            .withColumn(name, F.col("offset") + F.col("inside")).drop("offset", "inside"))


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal documents to ``shards`` shards of nearly equal bytes; equal texts share a shard.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law ("bytes"),
    shard, slot (position in the shard, without gaps) and grown_shard (null: this law
    re-deals everything when the number of shards changes). Null counts as the empty text.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "shards")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs.select("doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"), F.crc32(text).alias("text_crc32"),
                F.unhex(F.sha2(text, 256)).alias("digest")).write.parquet(f"{folder}/sizes")
    rows = spark.read.parquet(f"{folder}/sizes")
    runs = max(1, -(-rows.count() // RUN))

    groups = (rows.groupBy("digest").agg(F.sum("size").alias("group_bytes"))
              .withColumns({"order_id": F.col("digest"), "run": F.pmod(F.xxhash64("digest"), F.lit(runs))}))
    ranked = numbered(groups, ["group_bytes"], "rank")

    def deal(batches):
        sizes = [pair for batch in batches for pair in zip(*(c.to_pylist() for c in batch.columns))]
        dealt, position, last = [], 0, None
        for size, shard, number in schedule(sizes, shards):
            position = position if size == last else 0
            dealt.append((size, shard, position, position + number))
            position, last = position + number, size
        yield pa.RecordBatch.from_arrays(
            [pa.array([d[k] for d in dealt], pa.int64()) for k in range(4)], ["group_bytes", "shard", "low", "high"])

    histogram = groups.groupBy("group_bytes").count().coalesce(1)
    dealt = histogram.mapInArrow(deal, "group_bytes long, shard long, low long, high long")
    placed = (ranked.join(dealt, "group_bytes").where("rank >= low AND rank < high")
              .select("digest", F.col("shard").cast("int")))
    out = (rows.join(placed, "digest")
           .withColumns({"order_id": F.col("doc_id"), "run": F.pmod(F.xxhash64("doc_id"), F.lit(runs))}))
    return numbered(out, ["shard"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"))
