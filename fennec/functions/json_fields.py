"""Strict JSON field checks on Spark's VARIANT type.

``try_parse_json`` turns text into a VARIANT, but stops after the first complete value
and ignores what follows. The text is therefore parsed as the first element of an
array that ends in a random marker, and counts only if the marker comes right behind it.
``schema_of_variant`` names the JSON type of any path.
That keeps type checks exact - ``3``, ``"3"``, ``3.5`` and ``7.0`` are told
apart - while staying inside the JVM, with no Python per row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
NUMBER_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def parse(rows: DataFrame, text: str, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``rows`` and ``_v``: the VARIANT of the JSON in column ``text``.

    ``_v`` is null when the text is not one complete JSON value. Of repeated keys the
    last counts (``spark.sql.variant.allowDuplicateKeys``, set by ``prepare``).
    """
    marker = uuid.uuid4().hex
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(f',"{marker}"]')))
    # Two selections, so that the text is parsed once.
    whole = F.try_variant_get(F.col("_w"), "$[1]", "string") == marker
    return rows.select(*keep, wrapped.alias("_w")).select(
        *keep, F.when(whole, F.variant_get(F.col("_w"), "$[0]", "variant")).alias("_v"))


def json_type(variant: Column, path: str | None = None) -> Column:
    """JSON type name of a value ('OBJECT<...>', 'STRING', 'BIGINT', 'VOID' for null, ...).

    Null when the path is absent.
    """
    value = variant if path is None else F.variant_get(variant, path, "variant")
    return F.schema_of_variant(value)


def is_object(type_name: Column) -> Column:
    return type_name.startswith("OBJECT")


def is_string(type_name: Column) -> Column:
    return type_name == F.lit("STRING")


def is_null_value(type_name: Column) -> Column:
    return type_name == F.lit("VOID")


def is_integer(type_name: Column) -> Column:
    return type_name.isin(*INTEGER_TYPES)


def is_number(type_name: Column) -> Column:
    cond = F.lit(False)
    for prefix in NUMBER_PREFIXES:
        cond = cond | type_name.startswith(prefix)
    return cond


def get(variant: Column, path: str, spark_type: str) -> Column:
    """Value at ``path`` cast to ``spark_type``; null when absent or not castable."""
    return F.try_variant_get(variant, path, spark_type)
