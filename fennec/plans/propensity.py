"""Propensity-model queries: training, evaluation, export, scoring and tuning.

Training reads the decoded training files (split train, label no or yes);
evaluation rows are the decoded evaluation files with a usable label. Within one
application a model trained for the same data folder and settings is saved once
and reloaded by the queries that need it.
"""

from __future__ import annotations

from dataclasses import asdict, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.ml import network as N
from fennec.ml.epochs import learning_curve
from fennec.ml.model import PropensityModel
from fennec.ml.trainer import Settings, train
from fennec.operators.drift import input_drift
from fennec.operators.metrics import binary_metrics, gains_by_tenth
from fennec.plans import bank as bank_plans
from fennec.session import new_work_dir, query, table_path
from fennec.sources import files
from fennec.sources.tables import read_stream_table, read_table
from fennec.streaming.scoring import start_scoring
from fennec.streaming.sinks import BATCH_COLUMN

MODEL_NAME = "propensity"
MODEL_VERSION = "v1"

_TRAINED: dict[tuple, str] = {}


def _settings(**overrides) -> Settings:
    return replace(Settings(), **{k: v for k, v in overrides.items() if v is not None})


@query
def trained_model_path(spark: SparkSession, data_dir: str, settings: Settings, state: str | None = None,
                       rows: DataFrame | None = None, **shared) -> str:
    """Train (once per application, state of the data and settings) and save; return the model path.

    With a ``state`` folder, a training that was stopped there goes on from its last saved round.
    ``rows`` are the training rows of the data folder, if they are already decoded;
    ``shared`` is what ``train`` can take over from another training on them.
    """
    data = files.fingerprint(spark, table_path(data_dir, "bank_lines"))
    key = (spark.sparkContext.applicationId, data_dir, data, tuple(sorted(asdict(settings).items())))
    path = _TRAINED.get(key)
    if state is None and path and files.exists(spark, path):
        return path
    work = new_work_dir(spark, "propensity_train")
    rows = bank_plans.training_rows(spark, data_dir) if rows is None else rows
    model = train(spark, rows, settings, state or f"{work}/state", **shared)
    path = model.save(spark, f"{work}/models", MODEL_NAME, MODEL_VERSION)
    _TRAINED[key] = path
    return path


def _model(spark: SparkSession, data_dir: str, settings: Settings, state: str | None = None) -> PropensityModel:
    return PropensityModel.load(spark, trained_model_path(spark, data_dir, settings, state))


def _evaluate(model: PropensityModel, eval_rows: DataFrame) -> DataFrame:
    scored = model.score(eval_rows, ["label_index"])
    return binary_metrics(scored.select(F.col("probability").alias("score"),
                                        F.col("label_index").alias("label")))


@query
def propensity_train(spark: SparkSession, data_dir: str, first_layer_size: int = 24, num_layers: int = 3,
                     scale_factor: float = 0.7, embedding_size: int = 4, batch_size: int = 128,
                     train_steps: int | None = None, seed: int = 42, num_epochs: float | None = None,
                     state: str | None = None) -> DataFrame:
    """Train on the training files; probability and predicted label of every evaluation row.

    ``state`` names the folder for the training state; a stopped call resumes from it.
    """
    settings = _settings(first_layer_size=first_layer_size, num_layers=num_layers, scale_factor=scale_factor,
                         embedding_size=embedding_size, batch_size=batch_size, train_steps=train_steps,
                         seed=seed, num_epochs=num_epochs)
    model = _model(spark, data_dir, settings, state)
    return model.score(bank_plans.evaluation_rows(spark, data_dir), ["line_id"]).select(
        "line_id", "probability", "predicted_label")


@query
def propensity_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, ROC AUC and precision-recall AUC of the trained model on held-out rows."""
    model = _model(spark, data_dir, Settings())
    return _evaluate(model, bank_plans.evaluation_rows(spark, data_dir)).select(
        "accuracy", "auc", "auc_precision_recall", "n_rows")


@query
def propensity_call_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many subscribers are reached by calling the most promising customers first, tenth by tenth."""
    model = _model(spark, data_dir, Settings())
    return gains_by_tenth(model.score(bank_plans.evaluation_rows(spark, data_dir), ["line_id", "label_index"]))


@query
def propensity_model_export(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Save the model with its encoding, load it back, and score evaluation rows with both."""
    model = _model(spark, data_dir, Settings())
    root = root or new_work_dir(spark, "propensity_model_export")
    path = model.save(spark, root, MODEL_NAME, MODEL_VERSION)
    loaded = PropensityModel.load(spark, path)
    rows = bank_plans.evaluation_rows(spark, data_dir)
    return rows.select("line_id", model.probability().alias("probability_before"),
                       loaded.probability().alias("probability_after"))


@query
def propensity_score_csv(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every decoded CSV line of either split; the label field is ignored."""
    model = PropensityModel.load(spark, model_path or trained_model_path(spark, data_dir, Settings()))
    rows = bank_plans.decoded_lines(spark, data_dir).drop("subscribed")
    return model.score(rows, ["line_id"]).select("line_id", "predicted_class", "probability")


@query
def propensity_score_json(spark: SparkSession, data_dir: str, model_path: str | None = None,
                          parsed: str | None = None) -> DataFrame:
    """Score every valid JSON scoring instance; the table ``parsed`` keeps the invalid ones apart."""
    model = PropensityModel.load(spark, model_path or trained_model_path(spark, data_dir, Settings()))
    rows = bank_plans.bank_json_instance_decode(spark, data_dir, parsed)
    return model.score(rows, ["instance_id"]).select("instance_id", "predicted_class", "probability")


@query
def propensity_score_stream(spark: SparkSession, data_dir: str, model_path: str | None = None,
                            work: str | None = None) -> DataFrame:
    """Score scoring instances as a stream with the saved model; return the scores table."""
    path = model_path or trained_model_path(spark, data_dir, Settings())
    model = PropensityModel.load(spark, path)
    work = work or new_work_dir(spark, "propensity_score_stream")
    query = start_scoring(read_stream_table(spark, data_dir, "bank_instances"), model,
                          f"{work}/scores", f"{work}/rejects", f"{work}/checkpoint", available_now=True)
    query.awaitTermination()
    ddl = "instance_id bigint, received_at timestamp, predicted_class string, probability double"
    if not files.exists(spark, f"{work}/scores"):
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl + f", {BATCH_COLUMN} bigint").parquet(f"{work}/scores").drop(BATCH_COLUMN)


@query
def propensity_train_and_evaluate(spark: SparkSession, data_dir: str, root: str | None = None,
                                  state: str | None = None, parsed: str | None = None, **settings) -> DataFrame:
    """The whole task: train, evaluate every held-out row once and export the final model.

    ``settings`` are the training parameters of ``Settings``. Lines are parsed once into the
    table ``parsed``, which keeps malformed ones apart; a stopped call resumes from the folder
    ``state``.
    """
    rows = bank_plans.bank_csv_decode(spark, data_dir, target=parsed)
    model = PropensityModel.load(spark, trained_model_path(
        spark, data_dir, _settings(**settings), state, bank_plans.B.usable(rows, "train")))
    root = root or new_work_dir(spark, "propensity_train_and_evaluate")
    model.save(spark, root, MODEL_NAME, MODEL_VERSION)
    metrics = _evaluate(model, bank_plans.B.usable(rows, "eval"))
    return metrics.select("accuracy", "auc", "auc_precision_recall",
                          F.lit(model.encoding.n_rows).cast("bigint").alias("n_train_rows"),
                          F.col("n_rows").alias("n_eval_rows"))


# Search ranges, ends included.
TUNING_RANGES = {
    "first_layer_size": (16, 32),
    "num_layers": (1, 4),
    "scale_factor": (0.6, 0.8),
    "embedding_size": (2, 4),
}


def sample_trials(n_trials: int = 4, seed: int = 42) -> list[dict]:
    """Seeded random settings inside the search ranges."""
    rng = np.random.default_rng(seed)
    trials = []
    for _ in range(n_trials):
        trials.append({
            "first_layer_size": int(rng.integers(16, 33)),
            "num_layers": int(rng.integers(1, 5)),
            "scale_factor": round(float(rng.uniform(0.6, 0.8)), 4),
            "embedding_size": int(rng.integers(2, 5)),
        })
    return trials


def _run_trials(spark: SparkSession, data_dir: str, metric: str, seed: int,
                n_trials: int) -> tuple[list[tuple], int, str]:
    """One row for each trial, the place of the best among them, and the path of its model.

    Lines are decoded and encoded once for all trials.
    """
    if metric not in ("accuracy", "auc", "auc_precision_recall"):
        raise ValueError(f"unknown metric {metric!r}")
    lines = bank_plans.bank_csv_decode(spark, data_dir)
    shared = {"encoded_dir": new_work_dir(spark, "propensity_trials")}
    rows, paths = [], []
    for i, trial in enumerate(sample_trials(n_trials, seed), start=1):
        paths.append(trained_model_path(spark, data_dir, _settings(seed=seed, **trial),
                                        rows=bank_plans.B.usable(lines, "train"), **shared))
        model = PropensityModel.load(spark, paths[-1])
        shared["encoding"] = model.encoding
        value = _evaluate(model, bank_plans.B.usable(lines, "eval")).first()[metric]
        rows.append((i, trial["first_layer_size"], trial["num_layers"], float(trial["scale_factor"]),
                     trial["embedding_size"], N.hidden_units(trial["first_layer_size"], trial["num_layers"],
                                                             trial["scale_factor"]),
                     None if value is None else float(value)))
    best = max(range(len(rows)), key=lambda k: (rows[k][6] if rows[k][6] is not None else -1.0, -k))
    return rows, best, paths[best]


@query
def propensity_tuning(spark: SparkSession, data_dir: str, metric: str = "auc", seed: int = 42,
                      n_trials: int = 4) -> DataFrame:
    """Four sequential trials over the search ranges; one row per trial, the best flagged."""
    rows, best, _ = _run_trials(spark, data_dir, metric, seed, n_trials)
    out = [r + (k == best,) for k, r in enumerate(rows)]
    return spark.createDataFrame(out, "trial int, first_layer_size int, num_layers int, scale_factor double, "
                                      "embedding_size int, hidden_units array<int>, metric_value double, "
                                      "is_best boolean")


@query
def propensity_tune_and_deploy(spark: SparkSession, data_dir: str, metric: str = "auc", seed: int = 42,
                               name: str = "bank_marketing", version: str = "v1", root: str | None = None,
                               parsed: str | None = None) -> DataFrame:
    """Tune the classifier, save the best trial's model under ``root``/name/version and score all requests with it.

    The table ``parsed`` keeps invalid requests apart, with reasons.
    """
    rows, best, path = _run_trials(spark, data_dir, metric, seed, n_trials=4)
    deployed = PropensityModel.load(spark, path).save(
        spark, root or new_work_dir(spark, "propensity_tune_and_deploy"), name, version)
    scores = propensity_score_json(spark, data_dir, deployed, parsed)
    return scores.select("instance_id", F.lit(rows[best][0]).alias("trial"), "predicted_class", "probability")


@query
def propensity_learning_curve(spark: SparkSession, data_dir: str, num_epochs: int = 3, train_steps: int | None = None,
                              state: str | None = None, **settings) -> DataFrame:
    """Held-out quality after each epoch of a training that goes on in the folder ``state``."""
    return learning_curve(spark, bank_plans.training_rows(spark, data_dir), bank_plans.evaluation_rows(spark, data_dir),
                          _settings(**settings), state or new_work_dir(spark, "propensity_learning_curve"),
                          num_epochs, train_steps)


@query
def propensity_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the scoring requests have drifted from the training rows, for each feature."""
    requests = bank_plans.B.parse_instances(read_table(spark, data_dir, "bank_instances"))
    return input_drift(bank_plans.training_rows(spark, data_dir), bank_plans.B.decoded_instances(requests))


@query
def bank_embedding_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned job, education and month vectors of every decoded row."""
    model = _model(spark, data_dir, Settings())
    return model.embedding_lookup(bank_plans.decoded_lines(spark, data_dir), ["line_id"])


# The drift as a plain-SQL statement (DuckDB, views named after the tables).

def _feature_rows_sql(table: str) -> str:
    """One row for each feature of each row of ``table``; numbers and text in columns of their own."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS feature, {column} FROM {table}" for name in bank_plans.V.FEATURE_COLUMNS
        for column in [f'NULL::DOUBLE AS number, "{name}" AS text' if name in bank_plans.V.TEXT_FEATURES
                       else f'CAST("{name}" AS DOUBLE) AS number, NULL AS text'])


PROPENSITY_INPUT_DRIFT_SQL = f"""
WITH training AS (SELECT * FROM ({bank_plans.BANK_DECODE_CTE} SELECT * FROM train_rows)),
requests AS ({bank_plans.BANK_JSON_INSTANCE_DECODE_SQL}),
counts AS (
  SELECT feature, number, text, sum(t) AS t, sum(r) AS r FROM (
    SELECT *, 1 AS t, 0 AS r FROM ({_feature_rows_sql("training")})
    UNION ALL SELECT *, 0, 1 FROM ({_feature_rows_sql("requests")})) GROUP BY ALL),
shares AS (
  SELECT *, t / sum(t) OVER (PARTITION BY feature) - r / sum(r) OVER (PARTITION BY feature) AS difference,
         sum(t) OVER (PARTITION BY feature) AS n_training, sum(r) OVER (PARTITION BY feature) AS n_requests
  FROM counts),
sums AS (SELECT *, sum(difference) OVER (PARTITION BY feature ORDER BY number) AS below FROM shares)
SELECT feature, CAST(any_value(n_training) AS BIGINT) AS n_training, CAST(any_value(n_requests) AS BIGINT) AS n_requests,
       CASE WHEN any_value(text) IS NULL THEN max(abs(below)) ELSE sum(abs(difference)) / 2 END AS distance
FROM sums GROUP BY feature
"""
