"""Exactly-once micro-batch writes.

``foreachBatch`` may replay a micro-batch after a failure, always with the same
batch id and the same input. Writing each batch into its own ``batch_id``
partition with dynamic partition overwrite makes the replay replace what the
failed attempt wrote, so tables never lose or repeat rows across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows idempotently into ``path`` under its batch id."""
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN)
     .parquet(path))
