"""Feature encoding of the classifier, fitted on training rows only.

* numerics (age and the eight normalized doubles) are standardized with the
  training rows' mean and sample standard deviation;
* marital, default, housing, loan, contact, day_of_week and poutcome become
  one-hot blocks (all zeros outside the vocabulary);
* job, education and month become vocabulary indices that the network maps to
  learned vectors (-1, outside the vocabulary, maps to zeros).

The fitted encoding, a handful of numbers and the vocabularies, is kept with the model as JSON.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fennec.functions import vocab as V
from fennec.operators.bank import fit_standardization

NUMERIC = ["age"] + V.DOUBLE_FEATURES
INDICATORS = V.INDICATOR_FEATURES
EMBEDDED = V.EMBEDDING_FEATURES


@dataclass
class Encoding:
    stats: dict[str, tuple[float | None, float | None]]
    n_rows: int = 0
    vocabularies: dict[str, list[str]] = field(default_factory=lambda: V.VOCABULARIES)

    @property
    def dense_width(self) -> int:
        return len(NUMERIC) + sum(len(self.vocabularies[n]) for n in INDICATORS)

    @property
    def vocab_sizes(self) -> list[int]:
        return [len(self.vocabularies[n]) for n in EMBEDDED]

    def dense(self) -> Column:
        parts = []
        for name in NUMERIC:
            mean, std = self.stats[name]
            if mean is None or not std:
                z = F.lit(0.0)
            else:
                z = (F.col(name).cast("double") - F.lit(mean)) / F.lit(std)
            parts.append(z)
        blocks = [V.one_hot(V.vocab_index(F.col(n), self.vocabularies[n]), len(self.vocabularies[n]))
                  for n in INDICATORS]
        return F.concat(F.array(*parts), *blocks)

    def indices(self) -> Column:
        return F.array(*[V.vocab_index(F.col(n), self.vocabularies[n]) for n in EMBEDDED])

    def to_json(self) -> str:
        return json.dumps({"stats": {k: list(v) for k, v in self.stats.items()}, "n_rows": self.n_rows,
                           "vocabularies": self.vocabularies})

    @classmethod
    def from_json(cls, text: str) -> "Encoding":
        doc = json.loads(text)
        return cls({k: (v[0], v[1]) for k, v in doc["stats"].items()}, doc.get("n_rows", 0), doc["vocabularies"])


def fit_encoding(train_rows: DataFrame) -> Encoding:
    """Fit the standardization on training rows (one aggregation; nine rows return)."""
    rows = fit_standardization(train_rows, NUMERIC).collect()
    return Encoding({r["feature"]: (r["mean"], r["stddev"]) for r in rows},
                    n_rows=int(rows[0]["n"]) if rows else 0)
