"""Typed readers for the input tables.

Schemas are given explicitly instead of inferred: a shard day such as ``20240101``
must stay text with its leading digits, and an explicit schema lets Parquet prune
columns, including nested struct fields, without a footer pass to infer types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fennec.session import table_path
from fennec.sources import files

DEVICE = T.StructType([
    T.StructField("deviceCategory", T.StringType()),
    T.StructField("browser", T.StringType()),
    T.StructField("operatingSystem", T.StringType()),
    T.StructField("isMobile", T.BooleanType()),
])
GEO_NETWORK = T.StructType([
    T.StructField("continent", T.StringType()),
    T.StructField("country", T.StringType()),
])
TOTALS = T.StructType([
    T.StructField(name, T.LongType())
    for name in ("visits", "hits", "pageviews", "timeOnSite", "transactions",
                 "totalTransactionRevenue")
])
TRAFFIC_SOURCE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("medium", T.StringType()),
    T.StructField("referralPath", T.StringType()),
])

WEB_SESSIONS = T.StructType([
    T.StructField("fullVisitorId", T.StringType()),
    T.StructField("visitId", T.LongType()),
    T.StructField("visitNumber", T.LongType()),
    T.StructField("visitStartTime", T.TimestampType()),
    T.StructField("date", T.StringType()),
    T.StructField("device", DEVICE),
    T.StructField("geoNetwork", GEO_NETWORK),
    T.StructField("totals", TOTALS),
    T.StructField("trafficSource", TRAFFIC_SOURCE),
    T.StructField("channelGrouping", T.StringType()),
])

SPEND_MESSAGES = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("data", T.StringType()),
])

SCHEDULE_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("dag_id", T.StringType()),
    T.StructField("task_id", T.StringType()),
    T.StructField("scheduled_for", T.TimestampType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("state", T.StringType()),
])

BANK_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

BANK_INSTANCES = T.StructType([
    T.StructField("instance_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "web_sessions": WEB_SESSIONS,
    "spend_messages": SPEND_MESSAGES,
    "schedule_runs": SCHEDULE_RUNS,
    "bank_lines": BANK_LINES,
    "bank_instances": BANK_INSTANCES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table from a data folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_stream_table(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a named table as an unbounded file stream.

    A table stored as a folder is read from that folder. Otherwise the Parquet files
    named like the table are. New files are picked up as they arrive; the stream's
    checkpoint records which files were consumed.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if f"{name}.parquet" in files.list_dirs(spark, data_dir):
        return reader.parquet(table_path(data_dir, name))
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(data_dir)
