"""Exact binary-classification metrics, computed distributed.

Rows are first reduced to (score, positives, negatives) per distinct score, then
running totals from the highest score down give, for every threshold t, the true
and false positives among rows scoring at least t (see ``running_totals``).

* accuracy: share of rows where (score >= 0.5) agrees with label 1;
* auc: share of (positive, negative) pairs where the positive scores higher, ties
  counting one half;
* auc_precision_recall: sum over thresholds t, highest first, of
  (R(t) - R(previous t)) x P(t), starting from R = 0; tied scores enter together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fennec.operators.ordering import global_positions, running_totals


def binary_metrics(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row: accuracy, auc, auc_precision_recall, n_rows, n_positive.

    auc and auc_precision_recall are null without both classes.
    """
    rows = scored.select(F.col(score).cast("double").alias("s"), F.col(label).cast("int").alias("y"))
    per_score = rows.groupBy("s").agg(
        F.sum(F.when(F.col("y") == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col("y") == 1, 0).otherwise(1)).cast("bigint").alias("neg"))
    cum = running_totals(per_score, [F.col("s").desc()], {"tp": F.col("pos"), "fp": F.col("neg")})
    # Pair counts grow with the square of the rows, beyond 64-bit integers for
    # billions of rows, so they are summed in double precision.
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    tp, fp = F.col("tp").cast("double"), F.col("fp").cast("double")
    row = cum.agg(
        # pairs (positive at t, negative above t) and half the pairs tied at t.
        F.sum(pos * (fp - neg)).alias("neg_above_pairs"),
        F.sum(pos * neg * F.lit(0.5)).alias("tie_pairs"),
        F.sum(pos * (tp / (tp + fp))).alias("precision_mass"),
        F.sum(F.when(F.col("s") >= 0.5, F.col("pos")).when(F.col("s") < 0.5, F.col("neg")).otherwise(0)).alias("right"),
        F.coalesce(F.sum("pos"), F.lit(0)).alias("p"), F.coalesce(F.sum("neg"), F.lit(0)).alias("q"))
    p, q = F.col("p").cast("double"), F.col("q").cast("double")
    has_both = (p > 0) & (q > 0)
    # Pairs where the positive scores higher = all pairs - pairs where it scores lower - ties.
    auc = (p * q - F.col("neg_above_pairs") - F.col("tie_pairs")) / (p * q)
    return row.select(
        F.when(p + q > 0, F.col("right") / (p + q)).alias("accuracy"),
        F.when(has_both, auc).alias("auc"),
        F.when(has_both, F.col("precision_mass") / p).alias("auc_precision_recall"),
        (F.col("p") + F.col("q")).cast("bigint").alias("n_rows"),
        F.col("p").cast("bigint").alias("n_positive"))


def gains_by_tenth(scored: DataFrame, score: str = "probability", label: str = "label_index",
                   key: str = "line_id") -> DataFrame:
    """What is reached by taking rows from the highest score down, one tenth of them after the other.

    Ties go to the smallest ``key``. One row for each tenth that has rows: tenth, n_calls (its
    rows), n_subscribed (those with label 1) and share_reached, the share of all rows with
    label 1 in this and the earlier tenths (null if there are none).
    """
    placed = global_positions(scored.select(score, label, key), [F.col(score).desc(), F.col(key)])
    n = max(placed.count(), 1)
    tenths = placed.groupBy(F.expr(f"CAST((10 * (position + 1) + {n - 1}) DIV {n} AS INT)").alias("tenth")).agg(
        F.count("*").alias("n_calls"), F.count_if(F.col(label) == 1).alias("n_subscribed"))
    # Ten rows at most.
    everything = Window.partitionBy(F.lit(0))
    reached = F.sum("n_subscribed").over(everything.orderBy("tenth"))
    total = F.sum("n_subscribed").over(everything)
    return tenths.select("tenth", "n_calls", "n_subscribed", F.when(total > 0, reached / total).alias("share_reached"))
