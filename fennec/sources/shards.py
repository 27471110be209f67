"""Daily-sharded session datasets: copying a range of shard days between datasets, and checking copies.

A dataset is a Parquet folder partitioned by ``date`` (shard day, ``yyyyMMdd``
text). Copies replace whole shard days through dynamic partition overwrite, so a
rerun, or a rerun after a stop part way, leaves exactly one copy of each day and
never touches days outside the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fennec.operators.visitors import shard_range


def copy_shards(sessions: DataFrame, target: str, lo: str, hi: str) -> None:
    """Copy shard days in [lo, hi] into ``target``, partitioned by shard day.

    No shuffle: when the source is itself partitioned by day, each input split
    holds one day, so each task writes one file per day it reads. The target is
    created when missing; days outside the range stay untouched.
    """
    chosen = shard_range(sessions, lo, hi)
    (chosen.write
     .mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("date")
     .parquet(target))


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a date-partitioned shard dataset back with the declared schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*[F.col(f.name) for f in schema.fields])


def compare_shards(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Stored rows of each shard day in two datasets, and how many the copy lacks or has too many.

    Rows are equal when all columns of ``source`` are, nested ones included; a null record
    differs from a record of nulls. A row stored several times must be there as often in the
    copy. Only a digest of each row is shuffled, and repeats are counted before that.
    """
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    row = F.sha2(F.to_json(F.struct(*source.columns), options), 256).alias("row")
    stored = source.select("date", row, F.lit(1).alias("s"), F.lit(0).alias("c")).unionByName(
        copy.select("date", row, F.lit(0).alias("s"), F.lit(1).alias("c")))
    counts = stored.groupBy("date", "row").agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
    return counts.groupBy("date").agg(
        F.sum("s").alias("source_rows"), F.sum("c").alias("copy_rows"),
        F.sum(F.greatest(F.col("s") - F.col("c"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("c") - F.col("s"), F.lit(0))).alias("extra_rows"))
