"""Streaming queries over ``spend_messages`` read as a file stream.

Each query runs its stream until the data present now is consumed
(``availableNow``), then returns the table the stream built. The same jobs run
unbounded when started without ``available_now``; restarts resume from the
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fennec.functions import clock
from fennec.session import new_work_dir, query
from fennec.sources import files
from fennec.sources.tables import read_stream_table, read_table
from fennec.streaming import spend as S
from fennec.streaming.sinks import BATCH_COLUMN

SPEND_TABLE = "timestamp timestamp, location string, spend bigint"
DEDUP_TABLE = "message_id string, timestamp timestamp, location string, spend bigint"


def _read_batches(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    schema = T._parse_datatype_string(ddl)
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(ddl + f", {BATCH_COLUMN} bigint").parquet(path).drop(BATCH_COLUMN)


@query
def spend_stream_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream the messages into the spend table (and rejects); return the spend table."""
    clock.require_utc(spark)
    work = work or new_work_dir(spark, "spend_stream_ingest")
    query = S.start_ingest(read_stream_table(spark, data_dir, "spend_messages"),
                           f"{work}/spend", f"{work}/rejects", f"{work}/checkpoint", available_now=True)
    query.awaitTermination()
    return _read_batches(spark, f"{work}/spend", SPEND_TABLE)


@query
def spend_ingest_deduplicated(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream the messages into a table keeping each message id once; return it."""
    clock.require_utc(spark)
    work = work or new_work_dir(spark, "spend_ingest_deduplicated")
    query = S.start_dedup_ingest(read_stream_table(spark, data_dir, "spend_messages"),
                                 f"{work}/spend", f"{work}/rejects", f"{work}/checkpoint",
                                 available_now=True)
    query.awaitTermination()
    return _read_batches(spark, f"{work}/spend", DEDUP_TABLE)


@query
def spend_stream_hourly_totals(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running hourly totals per location from the stream; return the current totals."""
    clock.require_utc(spark)
    work = work or new_work_dir(spark, "spend_stream_hourly_totals")
    query = S.start_hourly_totals(read_stream_table(spark, data_dir, "spend_messages"),
                                  f"{work}/updates", f"{work}/checkpoint", available_now=True)
    query.awaitTermination()
    if not files.exists(spark, f"{work}/updates"):
        return spark.createDataFrame([], "date date, hour bigint, location string, total_spend bigint")
    return S.read_hourly_totals(spark, f"{work}/updates")


@query
def spend_stream_echo(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Print raw payloads as they arrive; returns the delivered rows the echo consumed.

    The echo itself writes no table: what it shows is in the job output. The rows
    returned are the source rows, exactly as delivered.
    """
    new = work is None
    work = work or new_work_dir(spark, "spend_stream_echo")
    query = S.start_echo(read_stream_table(spark, data_dir, "spend_messages"),
                         f"{work}/checkpoint", available_now=True)
    query.awaitTermination()
    source = read_table(spark, data_dir, "spend_messages")
    if new:  # a resumed echo has shown some of the rows before
        shown, stored = sum(p["numInputRows"] for p in query.recentProgress), source.count()
        if shown < stored:
            raise RuntimeError(f"the echo consumed {shown} of {stored} messages")
    return source


