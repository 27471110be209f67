"""Exact CSV field splitting as a column expression.

A line splits at commas; a field wholly in double quotes may hold commas, with
``""`` standing for one quote inside. Nothing is trimmed. The tokenizer is one
regular expression applied by ``regexp_extract_all`` in the JVM: a trailing comma
is added so every field ends with one, which keeps empty fields (``a,,b`` and a
lone ``,``) from being lost as empty matches. A quoted field must be followed by
its comma; otherwise the text up to the next comma is taken as it is. Patterns end at
the end of the text, not before a last line break. The quantifiers never give back what they took, so a field of any length needs no stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*),'
_QUOTED = r'^"[^"]*+(?:""[^"]*+)*+"\z'

INTEGER_REGEX = r"^[+-]?[0-9]+\z"
DECIMAL_REGEX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - F.lit(2))
    return F.when(field.rlike(_QUOTED), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """Array of the line's fields, quotes removed from quoted fields."""
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)
    return F.transform(raw, _unquote)


def is_integer_text(text: Column) -> Column:
    """Optional sign and ASCII digits, fitting a 32-bit int."""
    return text.rlike(INTEGER_REGEX) & text.try_cast("int").isNotNull()


def is_decimal_text(text: Column) -> Column:
    """ASCII digits with optional sign, point and exponent."""
    return text.rlike(DECIMAL_REGEX)
