"""The classifier: gradients, training quality, save/load and scoring laws."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fennec.ml import network as N
from fennec.ml.model import PropensityModel
from fennec.ml.trainer import Settings, train
from fennec.operators.metrics import binary_metrics
from fennec.plans import bank, propensity


def test_gradient_matches_finite_differences():
    layout = N.Layout(dense_width=5, vocab_sizes=[4, 3], embedding_size=2, hidden=[6, 3])
    flat = N.init_params(layout, 0)
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(16, 5))
    idx = np.stack([rng.integers(-1, 4, 16), rng.integers(-1, 3, 16)], axis=1)
    y = rng.integers(0, 2, 16).astype(float)
    _, grad, _ = N.loss_and_grad(layout, flat, dense, idx, y)
    frozen = layout.running_stats_mask()
    for k in rng.choice(np.flatnonzero(~frozen), 40, replace=False):
        e = np.zeros_like(flat)
        e[k] = 1e-6
        num = (N.loss_and_grad(layout, flat + e, dense, idx, y)[0]
               - N.loss_and_grad(layout, flat - e, dense, idx, y)[0]) / 2e-6
        assert abs(num - grad[k]) < 1e-5 * max(1.0, abs(num))


def test_prediction_does_not_depend_on_the_rows_beside_it():
    layout = N.Layout(dense_width=32, vocab_sizes=[12, 8, 10], embedding_size=4, hidden=[24, 16, 11])
    rng = np.random.default_rng(2)
    flat = N.init_params(layout, 0)
    dense, idx = rng.normal(size=(1000, 32)), rng.integers(-1, 8, (1000, 3))
    together = N.predict(layout, flat, dense, idx)
    for size in (1, 3, 7, 64, 501):
        apart = [N.predict(layout, flat, dense[i:i + size], idx[i:i + size]) for i in range(0, 1000, size)]
        assert np.array_equal(np.concatenate(apart), together)


def test_hidden_units():
    assert N.hidden_units(24, 3, 0.7) == [24, 16, 11]
    assert N.hidden_units(16, 4, 0.6) == [16, 9, 5, 3]


def test_training_quality_save_load_and_resume(spark, sf01, scratch):
    train_rows = bank.training_rows(spark, sf01)
    assert train_rows.count() >= 20000
    settings = Settings()
    model = train(spark, train_rows, settings, f"{scratch}/state")
    eval_rows = bank.evaluation_rows(spark, sf01)
    scored = model.score(eval_rows, ["line_id", "label_index"])
    m = binary_metrics(scored.select(F.col("probability").alias("score"),
                                     F.col("label_index").alias("label"))).first()
    assert m.auc >= 0.72
    path = model.save(spark, f"{scratch}/models", "propensity", "v1")
    loaded = PropensityModel.load(spark, path)
    a = {r.line_id: r.probability for r in scored.collect()}
    b = {r.line_id: r.probability for r in loaded.score(eval_rows, ["line_id"]).collect()}
    assert all(abs(a[k] - b[k]) <= 1e-9 * max(1.0, abs(a[k])) for k in a)
    resumed = train(spark, train_rows, settings, f"{scratch}/state")   # every round already saved
    assert np.allclose(resumed.params, model.params)


def test_json_and_csv_scores_agree(spark, sf001):
    path = propensity.trained_model_path(spark, sf001, Settings(train_steps=100))
    model = PropensityModel.load(spark, path)
    csv = bank.decoded_lines(spark, sf001).limit(50)
    body = F.to_json(F.struct(*[F.col(c) for c in bank.V.FEATURE_COLUMNS]))
    inst = csv.select(F.col("line_id").alias("instance_id"), F.lit(None).cast("timestamp").alias("received_at"),
                      body.alias("body"))
    from fennec.operators import bank as B
    js = {r.instance_id: r.probability for r in
          model.score(B.decoded_instances(B.parse_instances(inst)), ["instance_id"]).collect()}
    cs = {r.line_id: r.probability for r in model.score(csv, ["line_id"]).collect()}
    assert js.keys() == cs.keys() and all(abs(js[k] - cs[k]) < 1e-12 for k in js)
    relabelled = model.score(csv.withColumn("subscribed", F.lit("maybe")), ["line_id"])
    assert {r.line_id: r.probability for r in relabelled.collect()} == cs


def test_tuning_trials_stay_in_range():
    trials = propensity.sample_trials(4, seed=42)
    assert trials == propensity.sample_trials(4, seed=42)
    for t in trials:
        assert 16 <= t["first_layer_size"] <= 32 and 1 <= t["num_layers"] <= 4
        assert 0.6 <= t["scale_factor"] <= 0.8 and 2 <= t["embedding_size"] <= 4


def test_stopped_training_resumes_where_it_left_off(spark, sf001, scratch):
    rows = bank.training_rows(spark, sf001)
    # Small batches and rounds so the encoded rows span several slices.
    short = Settings(train_steps=12, round_steps=4, batch_size=8)
    train(spark, rows, short, f"{scratch}/state")            # stops after three rounds
    longer = Settings(train_steps=24, round_steps=4, batch_size=8)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")   # the resumed job runs elsewhere
    try:
        resumed = train(spark, rows, longer, f"{scratch}/state")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    fresh = train(spark, rows, longer, f"{scratch}/fresh")
    import os
    encoded = [d for d in os.listdir(f"{scratch}/fresh") if d.startswith("encoded-")]
    assert len(encoded) == 1
    assert len([d for d in os.listdir(f"{scratch}/fresh/{encoded[0]}") if d.startswith("slice=")]) > 1
    assert np.array_equal(resumed.params, fresh.params)


def test_rounds_read_training_rows_without_exchanging_them(spark, sf001, scratch, monkeypatch):
    from fennec.ml import trainer

    plans, average = [], trainer.average

    def seen(rows, *more):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return average(rows, *more)
    monkeypatch.setattr(trainer, "average", seen)
    train(spark, bank.training_rows(spark, sf001), Settings(train_steps=8, round_steps=4, batch_size=8), f"{scratch}/s")
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)


def test_epoch_limit_stops_early(spark, sf001, scratch):
    rows = bank.training_rows(spark, sf001)
    train(spark, rows, Settings(train_steps=1000, round_steps=4, batch_size=8, num_epochs=0.1), f"{scratch}/e")
    saved = [d for d in __import__("os").listdir(f"{scratch}/e") if d.startswith("round=") and d.endswith(".json")]
    n = rows.count()
    parts = min(8, n // (8 * 4))            # eight shuffle partitions in the test session
    assert len(saved) == max(1, -(-int(0.1 * n * 1000) // (parts * 4 * 8 * 1000)))


def test_state_folder_of_another_run_is_refused(spark, sf001, scratch):
    import pytest

    rows = bank.training_rows(spark, sf001)
    train(spark, rows, Settings(train_steps=4, round_steps=4, batch_size=8), f"{scratch}/s")
    with pytest.raises(ValueError):
        train(spark, rows, Settings(train_steps=4, round_steps=4, batch_size=8, seed=7), f"{scratch}/s")


def test_embedding_lookup_reads_learned_vectors(spark, sf001):
    model = PropensityModel.load(spark, propensity.trained_model_path(spark, sf001, Settings(train_steps=100)))
    # Made-up rows: one known value per feature and values outside the vocabularies.
    rows = spark.createDataFrame([(1, "retired", "illiterate", "dec"), (2, "freelancer", "phd", "June"),
                                  (3, None, "", "jan")], "line_id long, job string, education string, month string")
    got = {r.line_id: r for r in model.embedding_lookup(rows, ["line_id"]).collect()}
    table = model.embedding_vectors()
    assert got[1].job_embedding == table["job"][5] and got[1].month_embedding == table["month"][11]
    assert got[2].job_embedding == [0.0] * 4 and got[2].education_embedding == [0.0] * 4
    assert got[3].job_embedding == [0.0] * 4 and got[3].month_embedding == table["month"][0]
    assert any(x != 0.0 for x in got[1].education_embedding)


def test_saved_vocabularies_are_used_after_loading():
    from fennec.ml.encoding import Encoding

    own = {name: [*values, "added"] for name, values in bank.V.VOCABULARIES.items()}
    loaded = Encoding.from_json(Encoding({}, vocabularies=own).to_json())
    assert loaded.vocabularies == own and loaded.vocab_sizes[0] == len(bank.V.VOCABULARIES["job"]) + 1


def test_stopped_training_query_resumes_from_its_state_folder(spark, sf001, scratch):
    state = f"{scratch}/state"
    propensity.propensity_train(spark, sf001, train_steps=50, state=state)
    first = [n for n in __import__("os").listdir(state) if n.startswith("round=")]
    rows = propensity.propensity_train_and_evaluate(spark, sf001, train_steps=100, state=state)
    assert rows.first().n_eval_rows > 0
    names = [n for n in __import__("os").listdir(state) if n.startswith("round=") and n.endswith(".json")]
    assert set(first) < set(names) and len(names) == 2


def test_learning_curve_goes_on_where_it_stopped(spark, sf001, scratch, monkeypatch):
    from fennec.ml import epochs

    monkeypatch.setattr(epochs, "TASK_ROWS", 500)           # several tasks and slices
    n = bank.training_rows(spark, sf001).count()
    curve = lambda **more: [tuple(r) for r in propensity.propensity_learning_curve(
        spark, sf001, state=f"{scratch}/curve", batch_size=64, **more).orderBy("epoch").collect()]
    two = curve(num_epochs=2)
    assert [r[:2] for r in two] == [(1, n), (2, n)]
    monkeypatch.setattr(epochs, "average", None)            # nothing is trained again
    assert curve(num_epochs=2) == two and curve(num_epochs=1) == two[:1]
    monkeypatch.undo()
    three = curve(num_epochs=3)
    assert three[:2] == two and three[2][:2] == (3, n)
    short = propensity.propensity_learning_curve(spark, sf001, train_steps=3, batch_size=64).collect()
    assert [r.n_rows for r in short] == [short[0].n_rows] and 0 < short[0].n_rows < n


def test_learning_curve_quality(spark, sf01):
    curve = propensity.propensity_learning_curve(spark, sf01).orderBy("epoch").collect()
    assert len(curve) == 3 and curve[-1].auc >= 0.72


def test_weights_are_averaged_in_groups(spark, monkeypatch):
    from fennec.ml import trainer

    monkeypatch.setattr(trainer, "AVERAGED", 3)

    def run(batches):
        from pyspark import TaskContext

        part, n = TaskContext.get().partitionId(), sum(b.num_rows for b in batches)
        vector = np.array([part, 1.0])
        yield trainer._weights_batch(part, n, 1, {"params": vector, "m": vector, "v": vector}, 0.5)
    result = trainer.average(spark.range(0, 40, 1, 20), run, 20)
    assert result.n == 40 and np.allclose(result.params, [9.5, 1.0]) and abs(result.loss - 0.5) < 1e-9


def test_best_trial_is_deployed_and_scores_every_valid_request(spark, sf001, scratch, monkeypatch):
    trials = [t | {"train_steps": 40} for t in propensity.sample_trials()]
    monkeypatch.setattr(propensity, "sample_trials", lambda *_: trials)
    scores = propensity.propensity_tune_and_deploy(spark, sf001, root=scratch, parsed=f"{scratch}/requests").toPandas()
    best = propensity.propensity_tuning(spark, sf001).where("is_best").first()
    deployed = PropensityModel.load(spark, f"{scratch}/bank_marketing/v1")
    value = propensity._evaluate(deployed, bank.evaluation_rows(spark, sf001)).first().auc
    assert set(scores.trial) == {best.trial} and abs(value - best.metric_value) < 1e-9
    requests = spark.read.parquet(f"{scratch}/requests").groupBy("outcome").count().collect()
    counts = {r.outcome: r["count"] for r in requests}
    assert len(scores) == counts["valid"] and counts["rejected"] > 0
    assert ((scores.probability >= 0.5) == (scores.predicted_class == "yes")).all()


def test_trainings_of_other_shapes_share_the_encoded_rows(spark, sf001, scratch):
    import os

    rows = bank.training_rows(spark, sf001)
    small, large = (Settings(train_steps=50, first_layer_size=size) for size in (16, 20))
    first = train(spark, rows, small, f"{scratch}/small", encoded_dir=f"{scratch}/rows")
    shared = train(spark, rows.limit(0), large, f"{scratch}/large", encoding=first.encoding,
                   encoded_dir=f"{scratch}/rows")   # the rows themselves are not read again
    assert len(os.listdir(f"{scratch}/rows")) == 1
    assert np.array_equal(shared.params, train(spark, rows, large, f"{scratch}/alone").params)
