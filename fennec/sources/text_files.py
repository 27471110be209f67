"""Raw text files as numbered lines: CSV record files and JSON-lines instance files.

Files are read through Spark's splittable text source, so a large file is spread over
many tasks. The lines are written once with the split they came from and their place
in it. The number of lines in each split, one small row each, then tells where every
split starts in its file; the lines themselves are never sorted or exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fennec.operators.joins import join_small
from fennec.session import new_work_dir


def file_name(root: str | None = None) -> Column:
    """The path of a row's source file: below ``root`` when given (``train/part-0.csv``), else in full."""
    # A plus sign stands for itself in paths, not for a space.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return path if root is None else F.regexp_extract(path, "\\Q" + root.rstrip("/") + "\\E/(.*)$", 1)


def read_text_lines(spark: SparkSession, paths: str | list[str], root: str | None = None,
                    max_broadcast_splits: int = 1_000_000) -> DataFrame:
    """Lines of text files: line_id, file_name, line_number (1-based), line.

    ``line_id`` is unique across all files read. How files are split changes no line number.
    """
    staged = f"{new_work_dir(spark, 'text-lines')}/lines"
    (spark.read.option("recursiveFileLookup", True).text(paths)
     .select(F.monotonically_increasing_id().alias("line_id"), file_name(root).alias("file_name"),
             F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"))
     .write.parquet(staged))
    lines = spark.read.parquet(staged)
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file_name", "split").agg(F.min("line_id").alias("first"), F.count("*").alias("n")).select(
        "file_name", "split", (F.col("first") - F.coalesce(F.sum("n").over(earlier), F.lit(0)) - 1).alias("offset"))
    return join_small(lines, splits, ["file_name", "split"], max_broadcast_splits).select(
        "line_id", "file_name", (F.col("line_id") - F.col("offset")).cast("int").alias("line_number"), "line")


def read_json_instances(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Scoring instances from JSON-lines files: instance_id, received_at (null), body.

    Blank lines are skipped; every other line is one instance for the decoder.
    """
    lines = read_text_lines(spark, paths)
    return (lines.where(F.trim(F.col("line")) != F.lit(""))
            .select(F.col("line_id").alias("instance_id"),
                    F.lit(None).cast("timestamp").alias("received_at"),
                    F.col("line").alias("body")))
