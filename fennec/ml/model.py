"""The trained classifier with its encoding: scoring, saving and loading.

Scoring runs the network in NumPy over Arrow batches (a pandas UDF), with the
weights shipped once per task; one saved model scores decoded CSV lines and
JSON instances alike, since both carry the same 19 features.
"""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.functions import vocab as V
from fennec.ml import network as N
from fennec.ml.encoding import EMBEDDED, Encoding
from fennec.ml.trainer import Settings, layout_for
from fennec.sources import files

MODEL_FILE = "model.json"


class PropensityModel:
    def __init__(self, encoding: Encoding, settings: Settings, params: np.ndarray):
        self.encoding = encoding
        self.settings = settings
        self.params = np.asarray(params, dtype=np.float64)
        self.layout = layout_for(encoding, settings)

    def probability(self) -> Column:
        """Probability of 'yes' for rows holding the 19 feature columns."""
        layout, flat = self.layout, self.params

        @F.pandas_udf("double")
        def predict(dense: pd.Series, idx: pd.Series) -> pd.Series:
            if len(dense) == 0:
                return pd.Series([], dtype="float64")
            d = np.stack(dense.to_numpy()).astype(np.float64)
            i = np.stack(idx.to_numpy()).astype(np.int64)
            return pd.Series(N.predict(layout, flat, d, i))

        return predict(self.encoding.dense(), self.encoding.indices())

    def score(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns plus probability, predicted_label (0/1) and predicted_class (no/yes)."""
        scored = rows.select(*keep, self.probability().alias("probability"))
        return scored.select(*keep, "probability",
                             (F.col("probability") >= 0.5).cast("int").alias("predicted_label"),
                             F.when(F.col("probability") >= 0.5, F.lit("yes")).otherwise(F.lit("no"))
                             .alias("predicted_class"))

    def embedding_vectors(self) -> dict[str, list[list[float]]]:
        p = self.layout.view(self.params)
        return {name: p[f"emb{i}"].tolist() for i, name in enumerate(EMBEDDED)}

    def embedding_lookup(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """The learned vector of job, education and month for each row; zeros outside the vocabulary."""
        cols = []
        k = self.settings.embedding_size
        for name, table in self.embedding_vectors().items():
            idx = V.vocab_index(F.col(name), self.encoding.vocabularies[name])
            vectors = F.array(*[F.array(*[F.lit(float(x)) for x in vec]) for vec in table])
            zeros = F.array(*[F.lit(0.0)] * k)
            cols.append(F.when(idx >= 0, vectors[idx]).otherwise(zeros).alias(f"{name}_embedding"))
        return rows.select(*keep, *cols)

    def to_json(self) -> str:
        return json.dumps({"format": "fennec-propensity-1", "settings": asdict(self.settings),
                           "encoding": json.loads(self.encoding.to_json()),
                           "params": self.params.tolist()})

    @classmethod
    def from_json(cls, text: str) -> "PropensityModel":
        doc = json.loads(text)
        return cls(Encoding.from_json(json.dumps(doc["encoding"])), Settings(**doc["settings"]),
                   np.array(doc["params"]))

    def save(self, spark: SparkSession, root: str, name: str, version: str) -> str:
        """Save model, encoding and settings under ``root/name/version``; returns the path.

        One JSON document (a few tens of kilobytes), written so that it appears
        complete or not at all; an existing version is never replaced.
        """
        path = f"{root.rstrip('/')}/{name}/{version}"
        files.write_small_file(spark, f"{path}/{MODEL_FILE}", self.to_json())
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PropensityModel":
        return cls.from_json(files.read_small_file(spark, f"{path.rstrip('/')}/{MODEL_FILE}"))
