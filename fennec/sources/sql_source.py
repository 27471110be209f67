"""A SQL statement as the input of a pipeline.

The statement is Spark SQL over DataFrames bound by name (``{spend}`` in the text)
and named parameter markers (``:run_hour``), so nothing is registered in the
session catalog and concurrent jobs cannot collide on view names. Catalyst plans
the statement like any DataFrame code.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def query_source(spark: SparkSession, statement: str, args: dict[str, Any] | None = None,
                 **frames: DataFrame) -> DataFrame:
    """Run ``statement`` with DataFrames bound as ``{name}`` and ``:name`` parameters."""
    return spark.sql(statement, args=args or {}, **frames)
