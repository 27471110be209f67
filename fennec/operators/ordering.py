"""Global orderings without a single-partition window.

``running_totals`` gives exact running sums over a total order of a large
DataFrame. Rows are range-partitioned on the order (so each task holds one
contiguous slice), the slice totals - one row per partition, summed up on the
driver - give each slice its starting offset, and a window inside each slice
finishes the sums. Nothing
is ever gathered into one task; only the per-partition totals (bounded by the
partition count) reach the driver. The range-partitioned rows are checkpointed
so that partition membership stays fixed between the two passes.

Training-set helpers built on it: a seeded shuffle, epoch mini-batches, a
deterministic train/eval split and an evaluation cap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def running_totals(df: DataFrame, order: list[Column], sums: dict[str, Column],
                   num_partitions: int | None = None) -> DataFrame:
    """Add, for each name in ``sums``, the running total of its expression over ``order``.

    ``order`` must be a total order (ties broken), e.g. ending in a unique key.
    """
    spark = df.sparkSession
    n = num_partitions or _partitions(spark)
    value_cols = {f"__v_{k}": v for k, v in sums.items()}
    keyed = (df.select("*", *[v.alias(k) for k, v in value_cols.items()])
             .repartitionByRange(n, *order)
             .withColumn("__p", F.spark_partition_id())
             .checkpoint(eager=True))
    # One row per partition reaches the driver (bounded by the partition count).
    totals = sorted(keyed.groupBy("__p").agg(*[F.sum(k).alias(k) for k in value_cols]).collect(),
                    key=lambda r: r["__p"])
    running = {k: 0 for k in value_cols}
    offset_rows = []
    for row in totals:
        offset_rows.append((row["__p"], *[running[k] for k in value_cols]))
        for k in value_cols:
            running[k] += row[k] or 0
    offset_schema = "__p int, " + ", ".join(f"{k}__off {_sql_type(keyed, k)}" for k in value_cols)
    offsets = F.broadcast(spark.createDataFrame(offset_rows, offset_schema))
    w = Window.partitionBy("__p").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = keyed.join(offsets, "__p")
    for name in sums:
        k = f"__v_{name}"
        out = out.withColumn(name, F.col(f"{k}__off") + F.sum(k).over(w))
    return out.drop("__p", *value_cols, *[f"{k}__off" for k in value_cols])


def last_known(df: DataFrame, by: list[str], order: list[str], value: str, num_partitions: int | None = None) -> DataFrame:
    """Fill ``value`` with the latest non-null one at or before each row, among rows equal in ``by``.

    Rows are put into sorted ranges, and each range starts with the last value of those
    before it, so that the rows of one key may spread over many tasks. Columns in ``by``
    must not be null.
    """
    spark = df.sparkSession
    keys = [F.col(c) for c in (*by, *order)]
    placed = (df.repartitionByRange(num_partitions or _partitions(spark), *keys)
              .withColumn("__p", F.spark_partition_id()).checkpoint(eager=True))
    known = F.when(F.col(value).isNotNull(), F.struct(*keys, F.col(value).alias("__value")))
    # One row per partition reaches the driver.
    ends = {r["__p"]: r["known"] for r in placed.groupBy("__p").agg(F.max(known).alias("known")).collect()}
    carried, last = [], None
    for p in sorted(ends):
        if last is not None:
            carried.append((p, *[last[c] for c in by], last["__value"]))
        last = ends[p] or last
    kind = placed.schema
    schema = ", ".join(["__p int", *[f"`__of_{c}` {kind[c].dataType.simpleString()}" for c in by],
                        f"__carried {kind[value].dataType.simpleString()}"])
    before = Window.partitionBy("__p").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = placed.withColumn("__known", F.last(known, ignorenulls=True).over(before)).join(
        F.broadcast(spark.createDataFrame(carried, schema)), "__p", "left")
    own, earlier = F.lit(True), F.lit(True)
    for c in by:
        own, earlier = own & (F.col(f"__known.{c}") == F.col(c)), earlier & (F.col(f"__of_{c}") == F.col(c))
    found = F.when(own, F.col("__known.__value")).when(earlier, F.col("__carried"))
    return filled.select(*[found.alias(c) if c == value else F.col(c) for c in df.columns])


def _sql_type(df: DataFrame, column: str) -> str:
    return "double" if df.schema[column].dataType.typeName() in ("double", "float", "decimal") else "bigint"


def text_hash(*parts: Column) -> Column:
    """A reproducible pseudo-random 60-bit key: the first 15 hex digits of the MD5 of
    the parts' text joined by ':'. Plain SQL engines compute the same value, so
    orders and splits built on it can be stated in SQL."""
    text = F.concat_ws(":", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def seeded_hash(seed: int, *cols: Column) -> Column:
    """``text_hash`` of the seed and the columns."""
    return text_hash(F.lit(str(int(seed))), *cols)


def global_positions(df: DataFrame, key: list[Column], name: str = "position") -> DataFrame:
    """0-based position of each row in the total order ``key`` (ties must be broken).

    Rows are shuffled once, into sorted ranges, and numbered where they lie.
    """
    spark = df.sparkSession
    # The id of a row holds its partition above 33 bits with its place in the partition.
    placed = (df.repartitionByRange(_partitions(spark), *key).sortWithinPartitions(*key)
              .withColumn("__id", F.monotonically_increasing_id())
              .select("*", F.shiftright("__id", 33).alias("__p"), F.col("__id").bitwiseAND((1 << 33) - 1).alias("__i"))
              .checkpoint(eager=True))
    offsets, total = [], 0
    for row in sorted(placed.groupBy("__p").count().collect(), key=lambda r: r["__p"]):
        offsets.append((row["__p"], total))
        total += row["count"]
    starts = F.broadcast(spark.createDataFrame(offsets, "__p bigint, __start bigint"))
    return placed.join(starts, "__p").select(*df.columns, (F.col("__start") + F.col("__i")).alias(name))


def shuffle_positions(rows: DataFrame, seed: int = 42, id_col: str = "line_id") -> DataFrame:
    """Seeded random order: positions 0..n-1 from a hash of (seed, id), ties broken by id.

    Depends only on the seed and the set of ids, not on partitioning or row order.
    """
    keyed = rows.select(F.col(id_col), seeded_hash(seed, F.col(id_col)).alias("__h"))
    return global_positions(keyed, [F.col("__h"), F.col(id_col)]).select(id_col, "position")


def epoch_batches(rows: DataFrame, epochs: int = 3, batch_size: int = 128, seed: int = 42,
                  id_col: str = "line_id") -> DataFrame:
    """Repeat rows for ``epochs`` epochs; cut each epoch's own shuffled order into batches.

    Positions run over (epoch, hash) so epoch e occupies [(e-1)n, en); the batch is
    the position inside the epoch divided by ``batch_size``. Only the last batch of
    an epoch can be partial, and no batch mixes epochs.
    """
    repeated = rows.select(F.col(id_col), F.explode(F.sequence(F.lit(1), F.lit(int(epochs)))).alias("epoch"))
    keyed = repeated.select(id_col, "epoch", seeded_hash(seed, F.col("epoch"), F.col(id_col)).alias("__h"))
    pos = global_positions(keyed, [F.col("epoch"), F.col("__h"), F.col(id_col)])
    n = pos.count() // int(epochs)  # of the placed rows; nothing is decoded again
    return pos.select(
        F.col("epoch").cast("int").alias("epoch"),
        F.floor((F.col("position") - (F.col("epoch") - 1) * F.lit(n)) / F.lit(int(batch_size))).cast("bigint").alias("batch"),
        F.col(id_col))


def assign_split(rows: DataFrame, eval_share: float = 0.2, id_col: str = "line_id",
                 salt: str = "split") -> DataFrame:
    """train or eval as a fixed function of the id alone (hash bucket out of 10,000)."""
    bucket = F.pmod(text_hash(F.lit(salt), F.col(id_col)), F.lit(10_000))
    return rows.select(F.col(id_col), F.when(bucket < F.lit(int(round(eval_share * 10_000))), F.lit("eval"))
                       .otherwise(F.lit("train")).alias("assigned"))


def first_rows(rows: DataFrame, steps: int = 100, batch_size: int = 128, id_col: str = "line_id") -> DataFrame:
    """The ``steps * batch_size`` rows with the smallest ids, each row once.

    Ids are numbered in sorted ranges, so no task sees all candidates however many rows are wanted.
    """
    placed = global_positions(rows.select(id_col), [F.col(id_col)])
    return placed.where(F.col("position") < int(steps) * int(batch_size)).select(id_col)
