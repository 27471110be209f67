"""A keyed entity store on Parquet.

Entities are rows ``kind, entity_key, <properties>`` stored partitioned by kind and
month of their date: the store is bounded by time and keys (not by event volume),
so month partitions keep files from becoming tiny. Every write is an upsert by
``entity_key``: within the (kind, month) partitions a write touches, a key written
again takes the new values, a new key is inserted and every other entity stays as
it was; partitions the write does not touch are never rewritten. Rerunning an hourly job therefore replaces its own entities
instead of duplicating them.

The merged partitions are staged in a folder of their own first - the store is
never read while the same partitions are being overwritten - and then swapped in
by dynamic partition overwrite.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fennec.sources import files

PARTITION_COLUMNS = ("kind", "month")

HOURLY_SPEND_ENTITY = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("entity_key", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("total_spend", T.LongType()),
])


def _month():
    return F.date_format(F.col("date"), "yyyy-MM")


def _with_month(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("month", T.StringType())])


def _read_partitioned(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(_with_month(schema)).parquet(store)


def _has_partitions(spark: SparkSession, store: str) -> bool:
    return any(not name.startswith(("_", ".")) for name in files.list_dirs(spark, store))


def read_entities(spark: SparkSession, store: str,
                  schema: T.StructType = HOURLY_SPEND_ENTITY) -> DataFrame:
    """Read every entity in the store, columns in declared order."""
    if not _has_partitions(spark, store):
        return spark.createDataFrame([], schema)
    return _read_partitioned(spark, store, schema).select(*[F.col(f.name) for f in schema.fields])


def upsert_entities(spark: SparkSession, entities: DataFrame, store: str,
                    schema: T.StructType = HOURLY_SPEND_ENTITY) -> None:
    """Upsert ``entities`` into the store by ``entity_key`` (see the module notes).

    The new entities, computed once, and the merged partitions are staged in a hidden
    folder this call creates inside the store (readers skip names starting with '_'), and removed after the swap.
    """
    staging = f"{store.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    (entities.select(*[F.col(f.name) for f in schema.fields], _month().alias("month"))
     .write.mode("errorifexists").parquet(f"{staging}/new"))
    new = merged = spark.read.schema(_with_month(schema)).parquet(f"{staging}/new")
    if _has_partitions(spark, store):
        # The partitions a write touches are few (kinds x months of one run), so
        # they come back as a list and prune the store scan statically.
        touched = [tuple(r) for r in new.select(*PARTITION_COLUMNS).distinct().collect()]
        if not touched:
            files.remove_own_folder(spark, staging)
            return
        cond = None
        for kind, month in touched:
            c = (F.col("kind") == F.lit(kind)) & (F.col("month") == F.lit(month))
            cond = c if cond is None else cond | c
        old = _read_partitioned(spark, store, schema).where(cond)
        kept = old.join(new.select("entity_key"), "entity_key", "left_anti")
        new.unionByName(kept.select(*new.columns)).write.mode("errorifexists").parquet(f"{staging}/merged")
        merged = spark.read.schema(_with_month(schema)).parquet(f"{staging}/merged")
    (merged.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS)
     .parquet(store))
    files.remove_own_folder(spark, staging)
