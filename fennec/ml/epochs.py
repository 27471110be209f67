"""Training epoch by epoch: every epoch visits each training row exactly once.

The encoded rows are written once, in blocks, and cut into slices of as many blocks as a
round takes. In an epoch each slice is read once; the rows of every block are visited in
mini-batches, and the weights are averaged on the executors. After each epoch the state
and the held-out quality are saved as one small file, from which a later call goes on.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.ml import network as N
from fennec.ml.encoding import Encoding, fit_encoding
from fennec.ml.model import PropensityModel
from fennec.ml.trainer import Settings, average, layout_for, round_function, write_blocks
from fennec.operators.metrics import binary_metrics
from fennec.sources import files

#: Rows in a block.
TASK_ROWS = 25_600
CURVE_SCHEMA = "epoch int, n_rows bigint, accuracy double, auc double"


def _prepared(spark: SparkSession, train_rows: DataFrame, eval_rows: DataFrame, settings: Settings, state: str) -> dict:
    """Where the folder keeps the encoded rows, written by the first call, with their layout and encoding."""
    if files.exists(spark, f"{state}/rows.json"):
        return json.loads(files.read_small_file(spark, f"{state}/rows.json"))
    usable = train_rows.where(F.col("label_index").isin(0, 1))
    encoding = fit_encoding(usable)
    if not encoding.n_rows:
        raise ValueError("no training rows with a usable label")
    tasks = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), encoding.n_rows // TASK_ROWS))
    slices = max(1, encoding.n_rows // (tasks * TASK_ROWS))
    folder = f"{state}/rows-{uuid.uuid4().hex[:12]}"
    write_blocks(usable, encoding, settings.seed, tasks, slices, f"{folder}/training")
    eval_rows.write.parquet(f"{folder}/evaluation")
    rows = {"folder": folder, "tasks": tasks, "slices": slices, "encoding": encoding.to_json(),
            "settings": asdict(settings)}
    files.write_small_file(spark, f"{state}/rows.json", json.dumps(rows))
    return rows


def learning_curve(spark: SparkSession, train_rows: DataFrame, eval_rows: DataFrame, settings: Settings, state: str,
                   num_epochs: int = 3, train_steps: int | None = None) -> DataFrame:
    """Train for ``num_epochs`` epochs in the folder ``state``; the held-out quality after each.

    Epochs that the folder already holds are not trained again. ``train_steps`` ends the
    training after so many mini-batches in a task, within an epoch if need be. Returns
    epoch, n_rows (the rows visited in it), accuracy and auc.
    """
    rows = _prepared(spark, train_rows, eval_rows, settings, state)
    if rows["settings"] != asdict(settings):
        raise ValueError(f"{state} holds a training with other settings; use a new folder")
    encoding = Encoding.from_json(rows["encoding"])
    layout = layout_for(encoding, settings)
    done = [json.loads(files.read_small_file(spark, f"{state}/{name}")) for name in files.list_names(spark, state)
            if name.startswith("epoch=") and name.endswith(".json")]
    if done:
        flat, m, v = (np.array(done[-1][k]) for k in ("params", "m", "v"))
    else:
        flat, m, v = N.init_params(layout, settings.seed), np.zeros(layout.size), np.zeros(layout.size)
    steps = done[-1]["steps"] if done else 0
    data = spark.read.parquet(f"{rows['folder']}/training")
    evaluation = spark.read.parquet(f"{rows['folder']}/evaluation")
    while len(done) < num_epochs and (train_steps is None or steps < train_steps):
        visited = 0
        for part in range(rows["slices"]):
            left = None if train_steps is None else train_steps - steps
            if left == 0:
                break
            run = round_function(layout, flat, m, v, steps, settings, len(done) * rows["slices"] + part, True, left)
            result = average(data.where(F.col("slice") == part).drop("slice"), run, rows["tasks"])
            if result is None:
                continue
            flat, m, v = (np.array(result[k]) for k in ("params", "m", "v"))
            steps, visited = steps + result["steps"], visited + result["n"]
        scored = PropensityModel(encoding, settings, flat).score(evaluation, ["label_index"])
        quality = binary_metrics(scored, "probability", "label_index").first()
        done.append({"params": flat.tolist(), "m": m.tolist(), "v": v.tolist(), "steps": steps, "n_rows": visited,
                     "accuracy": quality["accuracy"], "auc": quality["auc"]})
        files.write_small_file(spark, f"{state}/epoch={len(done):06d}.json", json.dumps(done[-1]))
    return spark.createDataFrame([(i, e["n_rows"], e["accuracy"], e["auc"])
                                  for i, e in enumerate(done[:num_epochs], 1)], CURVE_SCHEMA)
