"""Shuffles, batches, splits and metrics against brute-force versions on made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fennec.operators import ordering as O
from fennec.operators.metrics import binary_metrics


def ids(spark, n, parts):
    return spark.range(n).select(F.col("id").alias("line_id")).repartition(parts)


def test_shuffle_positions_ignore_partitioning(spark):
    a = {r.line_id: r.position for r in O.shuffle_positions(ids(spark, 1000, 3), seed=5).collect()}
    b = {r.line_id: r.position for r in O.shuffle_positions(ids(spark, 1000, 7), seed=5).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1000))
    assert [k for k, _ in sorted(a.items(), key=lambda kv: kv[1])][:10] != list(range(10))
    c = {r.line_id: r.position for r in O.shuffle_positions(ids(spark, 1000, 3), seed=6).collect()}
    assert c != a


def test_epoch_batches(spark):
    rows = O.epoch_batches(ids(spark, 300, 4), epochs=3, batch_size=128, seed=1).collect()
    assert len(rows) == 900
    for e in (1, 2, 3):
        got = [r for r in rows if r.epoch == e]
        assert sorted(r.line_id for r in got) == list(range(300))
        sizes = {}
        for r in got:
            sizes[r.batch] = sizes.get(r.batch, 0) + 1
        assert max(sizes.values()) <= 128 and sorted(sizes) == [0, 1, 2]


def test_split_is_a_function_of_the_id(spark):
    a = {r.line_id: r.assigned for r in O.assign_split(ids(spark, 20000, 3)).collect()}
    b = {r.line_id: r.assigned for r in O.assign_split(ids(spark, 20000, 5).where("line_id % 2 = 0")).collect()}
    assert all(a[k] == v for k, v in b.items())
    share = sum(v == "eval" for v in a.values()) / len(a)
    assert abs(share - 0.2) <= 0.02


def _brute(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    acc = sum((s >= 0.5) == (y == 1) for s, y in zip(scores, labels)) / len(scores)
    auc = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
    pr, prev_r = 0.0, 0.0
    for t in sorted(set(scores), reverse=True):
        tp = sum(1 for s, y in zip(scores, labels) if s >= t and y == 1)
        n_at = sum(1 for s in scores if s >= t)
        r = tp / len(pos)
        pr += (r - prev_r) * (tp / n_at)
        prev_r = r
    return acc, auc, pr


def test_metrics_match_brute_force(spark):
    rng = random.Random(3)
    scores = [round(rng.random(), 1) for _ in range(300)]   # many ties
    labels = [1 if rng.random() < s else 0 for s in scores]
    df = spark.createDataFrame(list(zip(scores, labels)), "score double, label int")
    got = binary_metrics(df).first()
    acc, auc, pr = _brute(scores, labels)
    assert abs(got.accuracy - acc) < 1e-12 and abs(got.auc - auc) < 1e-12
    assert abs(got.auc_precision_recall - pr) < 1e-12
    assert got.n_rows == 300 and got.n_positive == sum(labels)
    one_class = binary_metrics(df.where("label = 1")).first()
    assert one_class.auc is None and one_class.auc_precision_recall is None


def test_last_known_value_reaches_across_tasks(spark):
    import random

    from fennec.operators.ordering import last_known

    # Made-up history: one key holds almost all rows and spreads over all tasks.
    rng = random.Random(3)
    rows = [("hot" if i % 20 else f"k{i % 3}", i, f"v{i}" if rng.random() < 0.01 else None) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = {(r.k, r.t): r.v for r in last_known(df, ["k"], ["t"], "v", 16).collect()}
    last, want = {}, {}
    for k, t, v in rows:
        last[k] = v or last.get(k)
        want[k, t] = last[k]
    assert got == want
    assert last_known(df.limit(0), ["k"], ["t"], "v").count() == 0
