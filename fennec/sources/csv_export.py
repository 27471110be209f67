"""Whole-table CSV exports to one fixed folder, replaced as a whole.

An export is written beside its folder first and moved into place when complete, so
any CSV reader of the folder sees one whole export and never a half-written one. The
export that was there before is moved aside, to a sibling folder whose name begins
with an underscore; a retention job may remove those, nothing here deletes data. If a
job stops between these two moves, the complete new export is put in place when the
export is next read here.

A table that only grows can be exported again and again without a copy each time: see
``export_history``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from fennec.functions.clock import instant_literal
from fennec.sources import files

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
SINCE = "exported_since"
HEADER_FILE = "_header.csv"


def _field(df: DataFrame, name: str) -> Column:
    """A value as CSV: null is empty, and text is quoted where a reader could misread it."""
    if isinstance(df.schema[name].dataType, TimestampType):
        return F.coalesce(F.date_format(name, TIMESTAMP_FORMAT), F.lit(""))
    text = F.col(name).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), "").when(text.rlike(r'^$|[,"\r\n\x00]|^\s|\s$'), quoted).otherwise(text)


def _finish_move(spark: SparkSession, location: str) -> None:
    """Put a complete export in place whose job stopped after it had moved the one before aside."""
    parent, name = location.rsplit("/", 1)
    if files.exists(spark, location):
        return
    for kind in ("new", "before"):
        found = [f"{parent}/{n}" for n in files.list_dirs(spark, parent) if n.startswith(f"_{name}-{kind}-")]
        complete = [path for path in found if files.exists(spark, f"{path}/_SUCCESS")]
        if complete:
            files.move(spark, max(complete, key=lambda path: files.fingerprint(spark, path)[2]), location)
            return


def export_csv(df: DataFrame, location: str) -> str:
    """Write ``df`` as CSV files with a header to the folder ``location``; returns its path.

    Nulls are empty unquoted fields, empty strings are ``""``, and values with a comma,
    quote, line break or outer space are quoted with inner quotes doubled. Timestamps
    are written as UTC text ``yyyy-MM-dd HH:mm:ss`` (the session zone must be UTC). A
    table without rows gives an empty file.
    """
    line = _line(df, df.columns)
    # The first row of each partition, and so of each file, follows the header.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    rows = df.select(F.when(first, F.concat(F.lit(",".join(df.columns) + "\n"), line)).otherwise(line).alias("value"))
    return _replace(df.sparkSession, location.rstrip("/"), lambda path: rows.write.mode("errorifexists").text(path))


def _line(df: DataFrame, columns: list[str]) -> Column:
    return F.concat_ws(",", *[_field(df, c) for c in columns])


def _replace(spark: SparkSession, location: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, then put it in the place of ``location``."""
    parent, name = location.rsplit("/", 1)
    run = uuid.uuid4().hex[:12]
    write(f"{parent}/_{name}-new-{run}")
    if files.exists(spark, location):
        files.move(spark, location, f"{parent}/_{name}-before-{run}")
    files.move(spark, f"{parent}/_{name}-new-{run}", location)
    return location


def export_history(df: DataFrame, location: str, since: str) -> str:
    """Write the exports that were made of a growing table at several moments, each row once.

    Column ``since`` is the moment of the first export that holds a row. Rows lie in one
    folder for each such moment, so the export of a moment is ``_header.csv`` followed by the
    files of all folders up to it. ``read_export_as_of`` reads one.
    """
    columns = [c for c in df.columns if c != since]
    rows = df.select(F.unix_micros(since).alias(SINCE), _line(df, columns).alias("value"))

    # A named number of ranges stays as it is: making many small folders takes longer than their few rows suggest.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write(path: str) -> None:
        # Sorted ranges: few files, and a busy moment is written by several tasks.
        (rows.repartitionByRange(tasks, SINCE, F.xxhash64("value")).write.mode("errorifexists").partitionBy(SINCE).text(path))
        files.write_small_file(df.sparkSession, f"{path}/{HEADER_FILE}", ",".join(columns) + "\n")
    return _replace(df.sparkSession, location.rstrip("/"), write)


def read_export_as_of(spark: SparkSession, location: str, schema: StructType, moment: dt.datetime) -> DataFrame:
    """The table as it was exported at ``moment``; folders of later exports are not read."""
    _finish_move(spark, location.rstrip("/"))
    stored = StructType([*schema.fields, StructField(SINCE, LongType())])
    return _read(spark, location, stored, header=False).where(
        F.col(SINCE) <= F.unix_micros(instant_literal(moment))).select(*schema.names)


def read_csv_export(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read the current export back with its header, values unchanged."""
    _finish_move(spark, location.rstrip("/"))
    return _read(spark, location, schema, header=True)


def _read(spark: SparkSession, location: str, schema: StructType, header: bool) -> DataFrame:
    return (spark.read.schema(schema)
            .option("header", header)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            # What an unquoted empty field is read as: a text that no value has.
            .option("nullValue", uuid.uuid4().hex)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .option("mode", "FAILFAST")
            .csv(location))
