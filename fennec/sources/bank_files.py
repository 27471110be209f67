"""A typed table of marketing CSV files, loaded file by file.

A load parses its files once and writes valid and rejected lines side by side, in a folder
of its own. The list of its files is written last and makes the load count. Readers
take each file's rows from the last load that holds the file, so that loading a file
again replaces its rows, also if it has none any more, and a load that stopped half-way
changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.functions import vocab as V
from fennec.operators import bank as B
from fennec.operators.joins import join_small
from fennec.sources.text_files import file_name, read_text_lines

MAX_BROADCAST_FILES = 1_000_000
_TEXT = ("file_name", "split", "reason", "line", *V.TEXT_FEATURES, V.LABEL_COLUMN)
_SCHEMA = ", ".join([*[f"`{c}` string" for c in _TEXT], "line_number int", "age int",
                     *[f"`{c}` double" for c in V.DOUBLE_FEATURES], "load string", "outcome string"])


def load_bank_files(spark: SparkSession, source: str, table: str, skip_header_lines: int = 0) -> None:
    """Load all files below the folder ``source`` into ``table``.

    ``skip_header_lines`` lines at the start of every file are left out, whatever they hold.
    """
    load = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    B.with_outcome(B.parse_lines(read_text_lines(spark, source, source), skip_header_lines)).write.partitionBy(
        "outcome").parquet(f"{table}/lines/load={load}")
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    found.select(file_name(source).alias("file_name")).coalesce(1).write.parquet(f"{table}/files/load={load}")


def _current(spark: SparkSession, table: str, outcome: str) -> DataFrame:
    last = (spark.read.schema("file_name string, load string").parquet(f"{table}/files")
            .groupBy("file_name").agg(F.max("load").alias("load")))
    rows = spark.read.schema(_SCHEMA).parquet(f"{table}/lines").where(F.col("outcome") == outcome)
    return join_small(rows, last, ["file_name", "load"], MAX_BROADCAST_FILES)


def loaded_rows(spark: SparkSession, table: str) -> DataFrame:
    """Valid rows: file_name, split and the 20 typed fields."""
    return _current(spark, table, "valid").select("file_name", "split", *V.CSV_COLUMNS)


def rejected_lines(spark: SparkSession, table: str) -> DataFrame:
    """Rejected lines as they were, with their file, line number and first reason."""
    return _current(spark, table, "rejected").select("file_name", "line_number", "line", "reason")
