"""Streaming spend jobs over a message stream (message_id, publish_time, data).

* ``start_ingest``: decode every message once; valid rows are appended to the
  spend table, invalid ones with their reason to the rejects table.
* ``start_dedup_ingest``: the same, keeping each broker message id once however
  late a redelivery arrives (the seen ids live in the query's state store).
* ``start_hourly_totals``: running totals per UTC date, hour and location with no
  lateness cut-off; each micro-batch publishes the groups it changed, and from time
  to time a snapshot of all totals, so that readers need no older updates.
* ``start_echo``: print raw payloads as they arrive, writing nothing.

All jobs keep their progress in a checkpoint folder, so a stopped query resumes
where it left off. Stateless jobs need one pass over each message; the stateful
ones keep state bounded by keys (message ids; date x hour x location).
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fennec.operators import spend as P
from fennec.sources import files
from fennec.streaming.sinks import BATCH_COLUMN, write_batch

#: Micro-batches between two snapshots of the running totals.
SNAPSHOT_EVERY = 100


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_ingest(messages: DataFrame, table: str, rejects_table: str, checkpoint: str,
                 available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Stream messages into the spend table and the rejects table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = P.parse_messages(batch).persist()
        try:
            write_batch(P.spend_table(P.decoded(parsed)), table, batch_id)
            write_batch(P.rejects(parsed), rejects_table, batch_id)
        finally:
            parsed.unpersist()
    return _start(messages, handle, checkpoint, available_now, name)


def start_dedup_ingest(messages: DataFrame, table: str, rejects_table: str, checkpoint: str,
                       available_now: bool = False, name: str | None = None,
                       horizon: str | None = None) -> StreamingQuery:
    """Stream messages into a table keyed by message id, dropping redeliveries.

    Copies sharing a message id are whole redeliveries, so the first one seen is
    kept; resends carry a new id and are kept as separate messages.

    By default every id seen is remembered, however late a copy arrives: the state
    grows with the number of messages (use the RocksDB state store for large
    streams). With ``horizon`` (for example "3 days") ids are remembered only that
    long after their publish time, which bounds the state; a copy arriving later
    than the horizon would be kept again.
    """
    if horizon is None:
        unique = messages.dropDuplicates(["message_id"])
    else:
        unique = (messages.withWatermark("publish_time", horizon)
                  .dropDuplicatesWithinWatermark(["message_id"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = P.parse_messages(batch).persist()
        try:
            write_batch(P.decoded(parsed).select("message_id", "timestamp", "location", "spend"),
                        table, batch_id)
            write_batch(P.rejects(parsed), rejects_table, batch_id)
        finally:
            parsed.unpersist()
    return _start(unique, handle, checkpoint, available_now, name)


def start_hourly_totals(messages: DataFrame, updates_table: str, checkpoint: str,
                        available_now: bool = False, name: str | None = None,
                        snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Keep running spend totals per UTC date, hour and location.

    Update mode: each micro-batch writes only the groups whose totals changed. The
    current totals are the latest update of each key (see ``read_hourly_totals``).
    Every ``snapshot_every`` micro-batches all of them are written to a folder beside
    ``updates_table``; updates up to the latest snapshot are then no longer read.
    """
    spend = P.spend_rows(P.parse_messages(messages))
    totals = (spend.groupBy(F.to_date("timestamp").alias("date"), P.utc_hour().alias("hour"), "location")
              .agg(F.sum("spend").alias("total_spend")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates_table, batch_id)
        if (batch_id + 1) % snapshot_every == 0:
            _write_snapshot(batch.sparkSession, updates_table, batch_id)

    writer = (totals.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _snapshot_folder(updates_table: str) -> str:
    return f"{updates_table.rstrip('/')}_snapshots"


def _latest_updates(spark: SparkSession, updates_table: str) -> DataFrame:
    """The latest update of each key, from the newest snapshot and the updates behind it."""
    schema = "date date, hour bigint, location string, total_spend bigint, batch_id bigint"
    updates = spark.read.schema(schema).parquet(updates_table)
    folder = _snapshot_folder(updates_table)
    snapshots = [int(n) for n in files.list_dirs(spark, folder) if n.isdigit()]
    if snapshots:
        updates = (updates.where(F.col(BATCH_COLUMN) > max(snapshots))
                   .unionByName(spark.read.schema(schema).parquet(f"{folder}/{max(snapshots)}")))
    latest = F.max_by(F.struct("total_spend", BATCH_COLUMN), BATCH_COLUMN).alias("v")
    return updates.groupBy("date", "hour", "location").agg(latest).select("date", "hour", "location", "v.*")


def _write_snapshot(spark: SparkSession, updates_table: str, batch_id: int) -> None:
    """Keep all totals as of a micro-batch; the folder gets its name once it is complete."""
    target = f"{_snapshot_folder(updates_table)}/{batch_id}"
    if not files.exists(spark, target):  # a repeated micro-batch has the same totals
        unfinished = f"{target}-{uuid.uuid4().hex}"
        _latest_updates(spark, updates_table).write.parquet(unfinished)
        files.move(spark, unfinished, target)


def read_hourly_totals(spark: SparkSession, updates_table: str) -> DataFrame:
    """Current totals: for each key, the value from its latest micro-batch update."""
    return _latest_updates(spark, updates_table).drop(BATCH_COLUMN)


def _print_partition(rows) -> None:
    for row in rows:
        print(row["data"], file=sys.stdout, flush=False)
    sys.stdout.flush()


def start_echo(messages: DataFrame, checkpoint: str, available_now: bool = False,
               name: str | None = None, max_rows_per_batch: int | None = None) -> StreamingQuery:
    """Print every raw payload as it arrives, on the executors that read it.

    A check that data flows: nothing is parsed, filtered or written, and no rows
    are gathered on the driver. On a busy stream ``max_rows_per_batch`` prints
    only that many payloads of each micro-batch.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        shown = batch.select("data")
        if max_rows_per_batch is not None:
            shown = shown.limit(int(max_rows_per_batch))
        shown.foreachPartition(_print_partition)
    return _start(messages, handle, checkpoint, available_now, name)
