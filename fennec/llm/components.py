"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fennec.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of ``edges`` (columns a and b).

    In each round every node takes the least label among itself and its neighbours, and
    then the label of that label, so paths shorten by half. A round's labels are written
    to the shared checkpoint folder; only a count of changes comes back.
    """
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")
    a, b = F.col("a"), F.col("b")
    both = edges.select(F.explode(F.array(F.struct(a, b), F.struct(b.alias("a"), a.alias("b")))).alias("e"))
    both.select("e.a", "e.b").distinct().write.parquet(f"{folder}/edges")
    links = spark.read.parquet(f"{folder}/edges")
    labels, step = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label")), 0
    while True:
        labels.select("a", "label").write.parquet(f"{folder}/labels-{step}")
        labels = spark.read.parquet(f"{folder}/labels-{step}")
        near = (links.join(labels.select(F.col("a").alias("b"), "label"), "b")
                .groupBy("a").agg(F.min("label").alias("near")))
        met = labels.join(near, "a").select("a", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        beyond = labels.select(F.col("a").alias("label"), F.col("label").alias("next"))
        moved = met.join(beyond, "label").select("a", "old", F.least("label", "next").alias("label"))
        moved.write.parquet(f"{folder}/moved-{step}")
        moved = spark.read.parquet(f"{folder}/moved-{step}")
        if moved.where("label <> old").isEmpty():
            return labels.select(F.col("a").alias("node"), F.col("label").alias("component"))
        labels, step = moved, step + 1
