"""Bank-marketing feature queries over ``bank_lines`` and ``bank_instances``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fennec.session import new_work_dir, query
from pyspark.sql import functions as F

from fennec.functions import vocab as V
from fennec.operators import bank as B
from fennec.operators import ordering as O
from fennec.operators.metrics import binary_metrics
from fennec.sources.tables import read_table


def _parsed_lines(spark: SparkSession, data_dir: str, header: int = 0) -> DataFrame:
    return B.parse_lines(read_table(spark, data_dir, "bank_lines"), header)


@query
def decoded_lines(spark: SparkSession, data_dir: str, header: int = 0) -> DataFrame:
    return B.decoded_lines(_parsed_lines(spark, data_dir, header))


def parsed_once(parsed: DataFrame, job: str, target: str | None = None) -> DataFrame:
    """Write parsed rows and read them back, so that several uses parse each text once.

    The table is ``target``, or in the job's own work folder. It is partitioned by
    ``outcome``: rejected rows with their text and first reason, and valid ones.
    """
    spark = parsed.sparkSession
    target = target or f"{new_work_dir(spark, job)}/parsed"
    rows = B.with_outcome(parsed)
    rows.write.mode("errorifexists").partitionBy("outcome").parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


@query
def bank_csv_decode(spark: SparkSession, data_dir: str, header: int = 0,
                    target: str | None = None) -> DataFrame:
    """Valid CSV lines as 20 typed fields, empty fields defaulted.

    All lines are written to the table ``target``, the malformed ones apart (``outcome=rejected``).
    """
    parsed = parsed_once(_parsed_lines(spark, data_dir, header), "bank_csv_decode", target)
    return parsed.where("outcome = 'valid'").select("line_id", "file_name", "split", *V.CSV_COLUMNS)


@query
def bank_line_rejects(spark: SparkSession, data_dir: str, header: int = 0) -> DataFrame:
    """Malformed CSV lines with the first reason each fails."""
    return B.line_rejects(_parsed_lines(spark, data_dir, header))


@query
def bank_line_rejects_by_file(spark: SparkSession, data_dir: str, header: int = 0) -> DataFrame:
    """Rejected lines per file and reason, with the file's line count, to find bad input files."""
    parsed = _parsed_lines(spark, data_dir, header)
    per_file = parsed.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    rejected = B.line_rejects(parsed).groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("n_rejected"))
    return rejected.join(per_file, "file_name").select("file_name", "reason", "n_rejected", "n_lines")


@query
def bank_json_instance_decode(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Valid JSON scoring instances as the 19 typed features.

    All requests are written to the table ``target``, the malformed ones apart (``outcome=rejected``).
    """
    parsed = parsed_once(B.parse_instances(read_table(spark, data_dir, "bank_instances")),
                         "bank_json_instance_decode", target)
    return parsed.where("outcome = 'valid'").select("instance_id", "received_at", *V.FEATURE_COLUMNS)


@query
def bank_instance_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring instances that cannot be decoded, with the first reason each fails."""
    return B.instance_rejects(B.parse_instances(read_table(spark, data_dir, "bank_instances")))


@query
def bank_vocab_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary position of each text feature, -1 outside the vocabulary."""
    return B.vocab_indexes(decoded_lines(spark, data_dir))


@query
def bank_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label as 0 (no), 1 (yes) or -1 (anything else)."""
    rows = decoded_lines(spark, data_dir)
    return rows.select("line_id", "subscribed", V.label_index(F.col("subscribed")).alias("label_index"))


@query
def bank_indicator_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot vectors of the seven indicator features."""
    return B.indicators(decoded_lines(spark, data_dir))


@query
def age_bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age bucket (0-7) and its one-hot vector."""
    return B.age_buckets(decoded_lines(spark, data_dir))


@query
def bank_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 61-wide feature vector and label index of each decoded row."""
    return B.feature_vectors(decoded_lines(spark, data_dir))


@query
def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.usable(decoded_lines(spark, data_dir), "train")


@query
def evaluation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.usable(decoded_lines(spark, data_dir), "eval")


@query
def bank_standardize_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of the eight numeric features on training rows."""
    return B.fit_standardization(training_rows(spark, data_dir))


def fitted_stats(stats: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """The fitted statistics as a small dict (eight features, bounded size)."""
    return {r["feature"]: (r["mean"], r["stddev"]) for r in stats.collect()}


@query
def bank_standardize(spark: SparkSession, data_dir: str, stats_path: str | None = None) -> DataFrame:
    """Every decoded row's numeric features standardized with training-row statistics.

    The fitted statistics are saved as a table in ``stats_path``, so that later rows can
    be standardized alike.
    """
    stats_path = stats_path or f"{new_work_dir(spark, 'bank_standardize')}/stats"
    bank_standardize_stats(spark, data_dir).write.mode("errorifexists").parquet(stats_path)
    return B.standardize(decoded_lines(spark, data_dir), fitted_stats(spark.read.parquet(stats_path)))


@query
def train_eval_split(spark: SparkSession, data_dir: str, eval_share: float = 0.2) -> DataFrame:
    """train or eval for every decoded row, a fixed function of its line_id."""
    return O.assign_split(decoded_lines(spark, data_dir), eval_share)


@query
def bank_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded rows per split and label text, with the label's index."""
    rows = decoded_lines(spark, data_dir)
    return (rows.groupBy("split", "subscribed").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("split", "subscribed", V.label_index(F.col("subscribed")).alias("label_index"), "n_rows"))


@query
def training_shuffle(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A seeded random order of the training rows."""
    return O.shuffle_positions(training_rows(spark, data_dir), seed)


@query
def training_epoch_batches(spark: SparkSession, data_dir: str, epochs: int = 3, batch_size: int = 128,
                           seed: int = 42) -> DataFrame:
    """Training rows repeated per epoch and cut into mini-batches."""
    return O.epoch_batches(training_rows(spark, data_dir), epochs, batch_size, seed)


@query
def eval_row_cap(spark: SparkSession, data_dir: str, steps: int = 100, batch_size: int = 128) -> DataFrame:
    """At most steps x batch_size evaluation rows, smallest line_id first."""
    return O.first_rows(evaluation_rows(spark, data_dir), steps, batch_size)


@query
def classifier_metrics_fixed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the fixed score 1 / (1 + exp(euribor3m)) on evaluation rows."""
    rows = evaluation_rows(spark, data_dir)
    scored = rows.select((F.lit(1.0) / (F.lit(1.0) + F.exp("euribor3m"))).alias("score"),
                         F.col("label_index").alias("label"))
    return binary_metrics(scored)


# Plain-SQL statements of the same results (DuckDB, views named after the tables).

_D = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_DOUBLE_POS = {"campaign": 11, "pdays": 12, "previous": 13, "emp_var_rate": 15, "cons_price_idx": 16,
               "cons_conf_idx": 17, "euribor3m": 18, "nr_employed": 19}


def _field_sql(name: str, pos: int) -> str:
    if name == "age":
        return f"CASE WHEN f[{pos}] = '' THEN 0 ELSE CAST(f[{pos}] AS INTEGER) END AS age"
    if name in _DOUBLE_POS:
        return f"CASE WHEN f[{pos}] = '' THEN 0.0 ELSE CAST(f[{pos}] AS DOUBLE) END AS {name}"
    return f"f[{pos}] AS \"{name}\""


BANK_DECODE_CTE = f"""
WITH parsed AS (
  SELECT line_id, file_name, line_number, line,
    list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
      lambda x: CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM bank_lines WHERE line <> ''
), checked AS (
  SELECT *, CASE
    WHEN len(f) <> 20 THEN 'field_count'
    WHEN NOT (f[1] = '' OR (regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL))
      THEN 'bad_age'
    WHEN NOT ({' AND '.join(f"(f[{p}] = '' OR regexp_full_match(f[{p}], {_D}))" for p in _DOUBLE_POS.values())})
      THEN 'bad_number'
  END AS reason FROM parsed
), decoded AS (
  SELECT line_id, file_name,
    CASE WHEN starts_with(file_name, 'train/') THEN 'train' WHEN starts_with(file_name, 'eval/') THEN 'eval' END
      AS split,
    {(',' + chr(10) + '    ').join(_field_sql(n, i + 1) for i, n in enumerate(V.CSV_COLUMNS))}
  FROM checked WHERE reason IS NULL
), labelled AS (
  SELECT *, CAST(coalesce(list_position(['no', 'yes'], subscribed), 0) - 1 AS INTEGER) AS label_index
  FROM decoded
), train_rows AS (SELECT * FROM labelled WHERE split = 'train' AND label_index >= 0
), eval_rows AS (SELECT * FROM labelled WHERE split = 'eval' AND label_index >= 0)
"""


def _idx_sql(name: str) -> str:
    vocab = ", ".join("'" + v + "'" for v in V.VOCABULARIES[name])
    return f"CAST(coalesce(list_position([{vocab}], \"{name}\"), 0) - 1 AS INTEGER)"


def _one_hot_sql(index_sql: str, width: int) -> str:
    return "[" + ", ".join(f"CASE WHEN {index_sql} = {k} THEN 1.0 ELSE 0.0 END" for k in range(width)) + "]"


BANK_CSV_DECODE_SQL = BANK_DECODE_CTE + "SELECT * FROM decoded"

BANK_LINE_REJECTS_SQL = BANK_DECODE_CTE + (
    "SELECT line_id, file_name, line_number, line, reason FROM checked WHERE reason IS NOT NULL")

BANK_VOCAB_INDEX_SQL = BANK_DECODE_CTE + "SELECT line_id, " + ", ".join(
    f"{_idx_sql(n)} AS {n}_index" for n in V.TEXT_FEATURES) + " FROM decoded"

BANK_LABEL_INDEX_SQL = BANK_DECODE_CTE + "SELECT line_id, subscribed, label_index FROM labelled"

BANK_INDICATOR_ENCODE_SQL = BANK_DECODE_CTE + "SELECT line_id, " + ", ".join(
    f"{_one_hot_sql(_idx_sql(n), len(V.VOCABULARIES[n]))} AS {n}_indicator"
    for n in V.INDICATOR_FEATURES) + " FROM decoded"

_BUCKET = "(" + " + ".join(f"CASE WHEN age >= {b} THEN 1 ELSE 0 END" for b in V.AGE_BOUNDARIES) + ")"

AGE_BUCKETIZE_SQL = BANK_DECODE_CTE + (
    f"SELECT line_id, age, CAST({_BUCKET} AS INTEGER) AS age_bucket, "
    f"{_one_hot_sql(_BUCKET, len(V.AGE_BOUNDARIES) + 1)} AS age_bucket_indicator FROM decoded")


def _features_sql() -> str:
    parts = []
    for n in V.FEATURE_COLUMNS:
        if n in V.VOCABULARIES:
            parts.append(_one_hot_sql(_idx_sql(n), len(V.VOCABULARIES[n])))
        else:
            parts.append(f"[CAST(\"{n}\" AS DOUBLE)]")
    return "flatten([" + ", ".join(parts) + "])"


BANK_FEATURE_VECTORS_SQL = BANK_DECODE_CTE + (
    f"SELECT line_id, {_features_sql()} AS features, label_index FROM labelled")

BANK_STANDARDIZE_STATS_SQL = BANK_DECODE_CTE + " UNION ALL ".join(
    f"SELECT '{n}' AS feature, count(*) AS n, avg({n}) AS mean, stddev_samp({n}) AS stddev FROM train_rows"
    for n in V.DOUBLE_FEATURES)

BANK_STANDARDIZE_SQL = BANK_DECODE_CTE + ", stats AS (SELECT " + ", ".join(
    f"avg({n}) AS {n}_m, stddev_samp({n}) AS {n}_s" for n in V.DOUBLE_FEATURES) + " FROM train_rows) " + (
    "SELECT line_id, " + ", ".join(
        f"CASE WHEN {n}_s IS NULL OR {n}_s = 0 THEN 0.0 ELSE ({n} - {n}_m) / {n}_s END AS {n}_z"
        for n in V.DOUBLE_FEATURES) + " FROM decoded, stats")

BANK_LABEL_COUNTS_SQL = BANK_DECODE_CTE + (
    "SELECT split, subscribed, any_value(label_index) AS label_index, count(*) AS n_rows "
    "FROM labelled GROUP BY split, subscribed")

EVAL_ROW_CAP_SQL = BANK_DECODE_CTE + "SELECT line_id FROM eval_rows ORDER BY line_id LIMIT 12800"

CLASSIFIER_METRICS_FIXED_SCORES_SQL = BANK_DECODE_CTE + """
, e AS (SELECT 1.0 / (1.0 + exp(euribor3m)) AS s, label_index AS y FROM eval_rows)
, ranked AS (
  SELECT s, y, (2 * rank() OVER (ORDER BY s) + count(*) OVER (PARTITION BY s) - 1) / 2.0 AS r FROM e)
, per AS (SELECT s, sum(y) AS pos, sum(1 - y) AS neg FROM e GROUP BY s)
, cum AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp FROM per)
, tot AS (SELECT count(*) AS n, sum(y) AS p FROM e)
SELECT
  (SELECT avg(CASE WHEN (s >= 0.5) = (y = 1) THEN 1.0 ELSE 0.0 END) FROM e) AS accuracy,
  CASE WHEN tot.p > 0 AND tot.n - tot.p > 0 THEN
    ((SELECT sum(r) FROM ranked WHERE y = 1) - tot.p * (tot.p + 1) / 2.0) / (tot.p * (tot.n - tot.p)) END AS auc,
  CASE WHEN tot.p > 0 AND tot.n - tot.p > 0 THEN
    (SELECT sum(pos * tp / (tp + fp)) FROM cum) / tot.p END AS auc_precision_recall,
  tot.n AS n_rows, tot.p AS n_positive
FROM tot
"""


def _instance_cte() -> str:
    types = ",\n    ".join(f"CASE WHEN j THEN json_type(body, '$.{n}') END AS t_{n}" for n in V.FEATURE_COLUMNS)
    missing = " OR ".join(f"t_{n} IS NULL" for n in V.FEATURE_COLUMNS)
    nulls = " OR ".join(f"t_{n} = 'NULL'" for n in V.FEATURE_COLUMNS)
    ok = []
    for n in V.FEATURE_COLUMNS:
        if n == "age":
            ok.append("(t_age IN ('BIGINT', 'UBIGINT') AND TRY_CAST(body ->> '$.age' AS INTEGER) IS NOT NULL)")
        elif n in V.DOUBLE_FEATURES:
            ok.append(f"t_{n} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')")
        else:
            ok.append(f"t_{n} = 'VARCHAR'")
    values = ",\n    ".join(
        "CAST(body ->> '$.age' AS INTEGER) AS age" if n == "age"
        else f"CAST(body ->> '$.{n}' AS DOUBLE) AS {n}" if n in V.DOUBLE_FEATURES
        else f"body ->> '$.{n}' AS \"{n}\"" for n in V.FEATURE_COLUMNS)
    return f"""
WITH raw AS (SELECT instance_id, timezone('UTC', received_at) AS received_at, body, json_valid(body) AS j
  FROM bank_instances
), typed AS (
  SELECT *, CASE WHEN j THEN json_type(body) END AS t,
    {types}
  FROM raw
), checked AS (
  SELECT *, CASE
    WHEN NOT j THEN 'malformed_json'
    WHEN t <> 'OBJECT' THEN 'not_object'
    WHEN {missing} THEN 'missing_field'
    WHEN {nulls} THEN 'null_field'
    WHEN NOT ({' AND '.join(ok)}) THEN 'wrong_type'
  END AS reason FROM typed
), instances AS (
  SELECT instance_id, received_at,
    {values}
  FROM checked WHERE reason IS NULL)
"""


BANK_INSTANCE_CTE = _instance_cte()

BANK_JSON_INSTANCE_DECODE_SQL = BANK_INSTANCE_CTE + "SELECT * FROM instances"

BANK_INSTANCE_REJECTS_SQL = BANK_INSTANCE_CTE + (
    "SELECT instance_id, received_at, body, reason FROM checked WHERE reason IS NOT NULL")

BANK_LINE_REJECTS_BY_FILE_SQL = BANK_DECODE_CTE + """
SELECT c.file_name, c.reason, count(*) AS n_rejected, any_value(t.n_lines) AS n_lines
FROM checked c JOIN (SELECT file_name, count(*) AS n_lines FROM checked GROUP BY file_name) t
  ON c.file_name = t.file_name
WHERE c.reason IS NOT NULL
GROUP BY c.file_name, c.reason"""


def _text_hash_sql(*parts: str) -> str:
    """The SQL form of ``text_hash``: first 15 hex digits of the MD5 of the ':'-joined text."""
    text = " || ':' || ".join(parts)
    return f"CAST(('0x' || substr(md5({text}), 1, 15)) AS BIGINT)"


TRAIN_EVAL_SPLIT_SQL = BANK_DECODE_CTE + (
    f"SELECT line_id, CASE WHEN {_text_hash_sql("'split'", 'CAST(line_id AS VARCHAR)')} % 10000 < 2000 "
    "THEN 'eval' ELSE 'train' END AS assigned FROM decoded")

TRAINING_SHUFFLE_SQL = BANK_DECODE_CTE + (
    "SELECT line_id, row_number() OVER (ORDER BY h, line_id) - 1 AS position FROM ("
    f"SELECT line_id, {_text_hash_sql("'42'", 'CAST(line_id AS VARCHAR)')} AS h FROM train_rows)")

TRAINING_EPOCH_BATCHES_SQL = BANK_DECODE_CTE + (
    "SELECT CAST(epoch AS INTEGER) AS epoch, "
    "CAST((row_number() OVER (PARTITION BY epoch ORDER BY h, line_id) - 1) // 128 AS BIGINT) AS batch, line_id "
    f"FROM (SELECT e.epoch, line_id, {_text_hash_sql("'42'", 'CAST(e.epoch AS VARCHAR)', 'CAST(line_id AS VARCHAR)')} "
    "AS h FROM train_rows, range(1, 4) AS e(epoch))")
