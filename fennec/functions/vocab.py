"""Declared vocabularies of the bank-marketing features and their encodings.

Order matters: a value's index is its position in the declared list, never a
frequency rank. Anything outside a list (other case, extra spaces, '') is -1
and encodes as an all-zero one-hot block.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field names of a marketing CSV record, in file order; the last one is the label.
CSV_COLUMNS = [
    "age", "job", "marital", "education", "default",
    "housing", "loan", "contact", "month", "day_of_week",
    "campaign", "pdays", "previous", "poutcome", "emp_var_rate",
    "cons_price_idx", "cons_conf_idx", "euribor3m", "nr_employed", "subscribed",
]
LABEL_COLUMN = "subscribed"
FEATURE_COLUMNS = CSV_COLUMNS[:-1]

# Label values; the index is the class.
LABELS = ["no", "yes"]

# Vocabulary of each text feature, in declared order.
VOCABULARIES = {
    "job": ["admin.", "blue-collar", "entrepreneur", "housemaid", "management", "retired",
            "self-employed", "services", "student", "technician", "unemployed", "unknown"],
    "marital": ["divorced", "married", "single", "unknown"],
    "education": ["basic.4y", "basic.6y", "basic.9y", "high.school", "illiterate",
                  "professional.course", "university.degree", "unknown"],
    "default": ["yes", "no"],
    "housing": ["yes", "no"],
    "loan": ["yes", "no"],
    "contact": ["cellular", "telephone"],
    "month": ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"],
    "day_of_week": ["mon", "tue", "wed", "thu", "fri"],
    "poutcome": ["failure", "nonexistent", "success"],
}

# Age bucket boundaries; a bucket includes its lower boundary.
AGE_BOUNDARIES = [18, 30, 40, 50, 60, 70, 80]

TEXT_FEATURES = [c for c in FEATURE_COLUMNS if c in VOCABULARIES]
DOUBLE_FEATURES = ["campaign", "pdays", "previous", "emp_var_rate", "cons_price_idx",
                   "cons_conf_idx", "euribor3m", "nr_employed"]
INDICATOR_FEATURES = ["marital", "default", "housing", "loan", "contact", "day_of_week", "poutcome"]
EMBEDDING_FEATURES = ["job", "education", "month"]


def vocab_index(value: Column, vocabulary: list[str]) -> Column:
    """0-based position of ``value`` in ``vocabulary``; -1 when absent or null."""
    pos = F.array_position(F.array(*[F.lit(v) for v in vocabulary]), value)
    return (F.coalesce(pos, F.lit(0)) - F.lit(1)).cast("int")


def one_hot(index: Column, width: int) -> Column:
    """Array of ``width`` doubles with 1.0 at ``index``; all zeros for -1."""
    return F.array(*[F.when(index == F.lit(k), F.lit(1.0)).otherwise(F.lit(0.0)) for k in range(width)])


def label_index(value: Column) -> Column:
    """0 for exactly 'no', 1 for exactly 'yes', -1 otherwise."""
    return vocab_index(value, LABELS)


def age_bucket(age: Column) -> Column:
    """Number of boundaries at most ``age`` (0 to 7)."""
    total = F.lit(0)
    for b in AGE_BOUNDARIES:
        total = total + F.when(age >= F.lit(b), F.lit(1)).otherwise(F.lit(0))
    return total.cast("int")
