"""City names as people and devices write them, matched to one spelling."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

CITIES = ("Helsinki", "Vantaa", "Espoo", "Turku", "Tampere", "Jyvaskyla", "Joensuu", "Kuopio", "Kajaani", "Oulu",
          "Rovaniemi")

# All characters that Unicode calls white space.
WHITE_SPACE = ("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def plain_name(text: str) -> str:
    """``text`` without accents, invisible format characters and outer white space, in lower case."""
    kept = (c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) not in ("Mn", "Cf"))
    return "".join(kept).strip(WHITE_SPACE).lower()


def city(location: Column, cities: tuple[str, ...] = CITIES) -> Column:
    """The city of ``cities`` that ``location`` names, whatever its case, accents and outer spaces; else null.

    Spark has no Unicode decomposition, so names go to Python; each distinct one is matched once a batch.
    """
    by_name = {plain_name(c): c for c in cities}

    @F.pandas_udf("string")
    def match(names: pd.Series) -> pd.Series:
        found = {n: by_name.get(plain_name(n)) for n in names.dropna().unique()}
        return pd.Series([found.get(n) for n in names], dtype=object)

    return match(location)
