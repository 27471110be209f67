"""Bank-marketing records: decoding CSV lines and JSON instances, and feature encodings.

Every check and encoding is a built-in column expression, so decoding runs in
whole-stage generated code with no Python per row; rejects and valid rows come
from one parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fennec.functions import csv_fields as C
from fennec.functions import json_fields as J
from fennec.functions import vocab as V
from fennec.functions.rows import select_where

LINE_REJECT_REASONS = ("field_count", "bad_age", "bad_number")
INSTANCE_REJECT_REASONS = ("malformed_json", "not_object", "missing_field", "null_field", "wrong_type")


def _split_of(file_name: Column) -> Column:
    return (F.when(file_name.startswith("train/"), F.lit("train"))
            .when(file_name.startswith("eval/"), F.lit("eval")))


def parse_lines(lines: DataFrame, header: int = 0) -> DataFrame:
    """Split and check every non-skipped line; adds ``reason`` (null when valid) and typed fields.

    Skipped: empty lines, and the first ``header`` lines of every file.
    """
    rows = lines.where(F.col("line") != F.lit(""))
    if header:
        rows = rows.where(F.col("line_number") > F.lit(int(header)))
    rows = rows.select("line_id", "file_name", "line_number", "line",
                       C.split_fields(F.col("line")).alias("_f"))
    field = {name: F.col("_f")[i] for i, name in enumerate(V.CSV_COLUMNS)}
    count_ok = F.size("_f") == F.lit(len(V.CSV_COLUMNS))
    age_ok = (field["age"] == F.lit("")) | C.is_integer_text(field["age"])
    numbers_ok = F.lit(True)
    for name in V.DOUBLE_FEATURES:
        numbers_ok = numbers_ok & ((field[name] == F.lit("")) | C.is_decimal_text(field[name]))
    reason = (F.when(~count_ok, F.lit("field_count"))
              .when(~age_ok, F.lit("bad_age"))
              .when(~numbers_ok, F.lit("bad_number")))
    typed = []
    for name in V.CSV_COLUMNS:
        f = field[name]
        if name == "age":
            value = F.when(f == F.lit(""), F.lit(0)).otherwise(f.try_cast("int"))
        elif name in V.DOUBLE_FEATURES:
            value = F.when(f == F.lit(""), F.lit(0.0)).otherwise(f.try_cast("double"))
        else:
            value = f
        typed.append(F.when(count_ok, value).alias(name))
    return rows.select("line_id", "file_name", "line_number", "line", reason.alias("reason"),
                       _split_of(F.col("file_name")).alias("split"), *typed)


def with_outcome(parsed: DataFrame) -> DataFrame:
    """Parsed rows to be written by ``outcome``, valid or rejected; only rejected ones keep their text."""
    text = "line" if "line" in parsed.columns else "body"
    return parsed.withColumns({"outcome": F.when(F.col("reason").isNull(), "valid").otherwise("rejected"),
                               text: F.when(F.col("reason").isNotNull(), F.col(text))})


def decoded_lines(parsed: DataFrame) -> DataFrame:
    """Valid lines: line_id, file_name, split and the 20 typed fields."""
    return select_where(parsed, True, "reason", ["line_id", "file_name", "split", *V.CSV_COLUMNS])


def line_rejects(parsed: DataFrame) -> DataFrame:
    """Invalid lines, unchanged, with the first reason each fails."""
    return select_where(parsed, False, "reason", ["line_id", "file_name", "line_number", "line", "reason"])


def parse_instances(instances: DataFrame) -> DataFrame:
    """Check every JSON scoring instance; adds ``reason`` and the 19 typed features."""
    rows = J.parse(instances, "body", "instance_id", "received_at", "body")
    types = {name: J.json_type(F.col("_v"), f"$.{name}") for name in V.FEATURE_COLUMNS}
    rows = rows.select("instance_id", "received_at", "body", "_v",
                       J.json_type(F.col("_v")).alias("_t"),
                       *[t.alias(f"_t_{n}") for n, t in types.items()])
    t = {n: F.col(f"_t_{n}") for n in V.FEATURE_COLUMNS}
    missing = F.lit(False)
    nulls = F.lit(False)
    wrong = F.lit(False)
    for name in V.FEATURE_COLUMNS:
        missing = missing | t[name].isNull()
        nulls = nulls | J.is_null_value(t[name])
        if name == "age":
            ok = J.is_integer(t[name]) & J.get(F.col("_v"), "$.age", "int").isNotNull()
        elif name in V.DOUBLE_FEATURES:
            ok = J.is_number(t[name])
        else:
            ok = J.is_string(t[name])
        wrong = wrong | ~ok
    reason = (F.when(F.col("_v").isNull(), F.lit("malformed_json"))
              .when(~J.is_object(F.col("_t")), F.lit("not_object"))
              .when(missing, F.lit("missing_field"))
              .when(nulls, F.lit("null_field"))
              .when(wrong, F.lit("wrong_type")))
    values = []
    for name in V.FEATURE_COLUMNS:
        spark_type = "int" if name == "age" else "double" if name in V.DOUBLE_FEATURES else "string"
        values.append(J.get(F.col("_v"), f"$.{name}", spark_type).alias(name))
    return rows.select("instance_id", "received_at", "body", reason.alias("reason"), *values)


def decoded_instances(parsed: DataFrame) -> DataFrame:
    return select_where(parsed, True, "reason", ["instance_id", "received_at", *V.FEATURE_COLUMNS])


def instance_rejects(parsed: DataFrame) -> DataFrame:
    return select_where(parsed, False, "reason", ["instance_id", "received_at", "body", "reason"])


def with_label_index(rows: DataFrame) -> DataFrame:
    return rows.withColumn("label_index", V.label_index(F.col(V.LABEL_COLUMN)))


def usable(rows: DataFrame, split: str) -> DataFrame:
    """Rows of one split whose label is exactly no or yes (index 0 or 1)."""
    return with_label_index(rows).where((F.col("split") == F.lit(split)) & (F.col("label_index") >= 0))


def vocab_indexes(rows: DataFrame) -> DataFrame:
    return rows.select("line_id", *[V.vocab_index(F.col(n), V.VOCABULARIES[n]).alias(f"{n}_index")
                                    for n in V.TEXT_FEATURES])


def indicators(rows: DataFrame) -> DataFrame:
    return rows.select("line_id", *[
        V.one_hot(V.vocab_index(F.col(n), V.VOCABULARIES[n]), len(V.VOCABULARIES[n])).alias(f"{n}_indicator")
        for n in V.INDICATOR_FEATURES])


def age_buckets(rows: DataFrame) -> DataFrame:
    bucket = V.age_bucket(F.col("age"))
    return rows.select("line_id", "age", bucket.alias("age_bucket"),
                       V.one_hot(bucket, len(V.AGE_BOUNDARIES) + 1).alias("age_bucket_indicator"))


def one_hot_features(columns: dict[str, Column] | None = None) -> Column:
    """The 61-wide feature array: numerics as they are, text features one-hot, file order."""
    parts = []
    for name in V.FEATURE_COLUMNS:
        c = F.col(name) if columns is None or name not in columns else columns[name]
        if name in V.VOCABULARIES:
            vocab = V.VOCABULARIES[name]
            parts.append(V.one_hot(V.vocab_index(c, vocab), len(vocab)))
        else:
            parts.append(F.array(c.cast("double")))
    return F.concat(*parts)


FEATURE_WIDTH = len(V.FEATURE_COLUMNS) - len(V.VOCABULARIES) + sum(len(v) for v in V.VOCABULARIES.values())


def feature_vectors(rows: DataFrame) -> DataFrame:
    return rows.select("line_id", one_hot_features().alias("features"),
                       V.label_index(F.col(V.LABEL_COLUMN)).alias("label_index"))


def fit_standardization(train_rows: DataFrame, features: list[str] = V.DOUBLE_FEATURES) -> DataFrame:
    """Mean and sample standard deviation of each feature over the given rows.

    One aggregation pass (partial sums combine map-side); output one row per
    feature: feature, n, mean, stddev (null when n < 2).
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for name in features:
        aggs += [F.avg(name).alias(f"{name}__mean"), F.stddev_samp(name).alias(f"{name}__std")]
    wide = train_rows.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__mean`, `{n}__std`" for n in features)
    return wide.selectExpr("n", f"stack({len(features)}, {stack}) AS (feature, mean, stddev)").select(
        "feature", "n", "mean", "stddev")


def standardize(rows: DataFrame, stats: dict[str, tuple[float | None, float | None]],
                keep: list[str] | None = None) -> DataFrame:
    """Add NAME_z = (value - mean) / stddev per fitted feature; 0.0 when stddev is null or 0."""
    cols = []
    for name, (mean, std) in stats.items():
        if std is None or std == 0 or mean is None:
            z = F.lit(0.0)
        else:
            z = (F.col(name) - F.lit(mean)) / F.lit(std)
        cols.append(z.cast("double").alias(f"{name}_z"))
    return rows.select(*(keep or ["line_id"]), *cols)
