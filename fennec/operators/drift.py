"""How far the features of incoming rows have moved from those a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fennec.functions import vocab as V
from fennec.operators.ordering import running_totals


def _value_counts(rows: DataFrame, side: str) -> DataFrame:
    """Each row's features as rows of their own (feature, text or number), marked with their side."""
    features = [F.struct(F.lit(name).alias("feature"),
                         (F.col(name) if name in V.TEXT_FEATURES else F.lit(None).cast("string")).alias("text"),
                         (F.lit(None) if name in V.TEXT_FEATURES else F.col(name)).cast("double").alias("number"))
                for name in V.FEATURE_COLUMNS]
    return rows.select(F.inline(F.array(*features))).select(
        "*", *[F.lit(int(s == side)).alias(s) for s in ("training", "requests")])


def input_drift(training: DataFrame, requests: DataFrame) -> DataFrame:
    """Distance between both sides' values of every feature, from 0 (alike) to 1.

    For text it is half the sum of the differences between the shares of each value; for
    numbers the largest difference between the shares of rows up to any number. Both sides
    are read once and reduced to counts of values before anything is sorted. Without rows
    on one side the distance is null. No feature of a decoded row is null.
    """
    counts = (_value_counts(training, "training").unionByName(_value_counts(requests, "requests"))
              .groupBy("feature", "text", "number").agg(F.sum("training").alias("training"),
                                                        F.sum("requests").alias("requests"))
              .checkpoint(eager=True))
    totals = {r["feature"]: r for r in counts.groupBy("feature").agg(
        F.sum("training").alias("t"), F.sum("requests").alias("r")).collect()}
    n_training, n_requests = next(((r["t"], r["r"]) for r in totals.values()), (0, 0))

    def difference(training, requests):
        return F.abs(training / F.lit(max(1, n_training)) - requests / F.lit(max(1, n_requests)))

    text = (counts.where(F.col("feature").isin(V.TEXT_FEATURES)).groupBy("feature")
            .agg((F.sum(difference(F.col("training"), F.col("requests"))) / 2).alias("distance")))
    # Every feature has all rows of both sides, so those of the features before it are easily taken off.
    numeric = sorted(set(V.FEATURE_COLUMNS) - set(V.TEXT_FEATURES))
    before = F.array_position(F.array(*[F.lit(name) for name in numeric]), F.col("feature")) - 1
    sums = running_totals(counts.where(F.col("feature").isin(numeric)), [F.col("feature"), F.col("number")],
                          {"below_t": F.col("training"), "below_r": F.col("requests")})
    number = sums.groupBy("feature").agg(F.max(difference(
        F.col("below_t") - before * n_training, F.col("below_r") - before * n_requests)).alias("distance"))
    names = counts.sparkSession.createDataFrame([(name,) for name in V.FEATURE_COLUMNS], "feature string")
    distance = F.col("distance") if n_training and n_requests else F.lit(None).cast("double")
    return names.join(text.unionByName(number), "feature", "left").select(
        "feature", F.lit(n_training).cast("long").alias("n_training"),
        F.lit(n_requests).cast("long").alias("n_requests"), distance.alias("distance"))
