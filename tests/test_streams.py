"""Streams across stops and restarts equal the batch results."""

from __future__ import annotations

import os

from fennec.operators import spend as P
from fennec.sources.tables import read_stream_table, read_table
from fennec.streaming import spend as S
from fennec.plans import streams as plans


def _stage(spark, sf001, folder, parts):
    """Write the messages as several files named like the table, in arrival order."""
    msgs = read_table(spark, sf001, "spend_messages")
    chunks = msgs.randomSplit([1.0] * parts, seed=7)
    for i, chunk in enumerate(chunks):
        out = f"{folder}/stage-{i}"
        chunk.coalesce(1).write.parquet(out)
        name = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        os.rename(f"{out}/{name}", f"{folder}/spend_messages-{i:03d}.parquet")
    return msgs


def test_ingest_and_totals_survive_restart(spark, sf001, scratch):
    src = f"{scratch}/source"
    os.makedirs(src)
    msgs = _stage(spark, sf001, src, 4)
    # First run sees only the first two files, then the job stops.
    for i in (2, 3):
        os.rename(f"{src}/spend_messages-{i:03d}.parquet", f"{scratch}/held-{i}.parquet")
    for _ in range(2):
        for q in (S.start_ingest(read_stream_table(spark, src, "spend_messages", 1), f"{scratch}/spend",
                                 f"{scratch}/rejects", f"{scratch}/ck1", available_now=True),
                  S.start_hourly_totals(read_stream_table(spark, src, "spend_messages", 1), f"{scratch}/totals",
                                        f"{scratch}/ck2", available_now=True),
                  S.start_dedup_ingest(read_stream_table(spark, src, "spend_messages", 1), f"{scratch}/dedup",
                                       f"{scratch}/drej", f"{scratch}/ck3", available_now=True)):
            q.awaitTermination()
        for i in (2, 3):
            if os.path.exists(f"{scratch}/held-{i}.parquet"):
                os.rename(f"{scratch}/held-{i}.parquet", f"{src}/spend_messages-{i:03d}.parquet")
    parsed = P.parse_messages(msgs)
    want = P.spend_table(P.decoded(parsed))
    got = plans._read_batches(spark, f"{scratch}/spend", plans.SPEND_TABLE)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    rejects = plans._read_batches(spark, f"{scratch}/rejects", "message_id string, publish_time timestamp, "
                                  "data string, reason string")
    assert rejects.count() == P.rejects(parsed).count()
    totals = S.read_hourly_totals(spark, f"{scratch}/totals")
    backfill = P.hourly_totals(want)
    assert totals.exceptAll(backfill).count() == 0 and backfill.exceptAll(totals).count() == 0
    dedup = plans._read_batches(spark, f"{scratch}/dedup", plans.DEDUP_TABLE)
    assert dedup.count() == dedup.select("message_id").distinct().count()
    assert dedup.count() == P.decoded(parsed).select("message_id").distinct().count()


def test_echo_writes_nothing(spark, sf001, scratch):
    rows = plans.spend_stream_echo(spark, sf001, work=f"{scratch}/echo")
    assert rows.count() == read_table(spark, sf001, "spend_messages").count()
    assert sorted(os.listdir(f"{scratch}/echo")) == ["checkpoint"]


def test_scoring_stream_survives_restart(spark, sf001, scratch):
    from fennec.ml.model import PropensityModel
    from fennec.ml.trainer import Settings
    from fennec.operators import bank as B
    from fennec.plans import propensity
    from fennec.streaming.scoring import start_scoring

    model = PropensityModel.load(spark, propensity.trained_model_path(spark, sf001, Settings(train_steps=100)))
    src = f"{scratch}/instances"
    os.makedirs(src)
    inst = read_table(spark, sf001, "bank_instances")
    for i, chunk in enumerate(inst.randomSplit([1.0, 1.0, 1.0], seed=3)):
        out = f"{scratch}/stage-{i}"
        chunk.coalesce(1).write.parquet(out)
        name = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        target = src if i == 0 else scratch
        os.rename(f"{out}/{name}", f"{target}/bank_instances-{i:03d}.parquet")
    for step in range(2):
        start_scoring(read_stream_table(spark, src, "bank_instances", 1), model, f"{scratch}/scores",
                      f"{scratch}/rejects", f"{scratch}/ck", available_now=True).awaitTermination()
        if step == 0:
            for i in (1, 2):
                os.rename(f"{scratch}/bank_instances-{i:03d}.parquet", f"{src}/bank_instances-{i:03d}.parquet")
    got = plans._read_batches(spark, f"{scratch}/scores",
                              "instance_id bigint, received_at timestamp, predicted_class string, probability double")
    want = model.score(B.decoded_instances(B.parse_instances(inst)), ["instance_id", "received_at"]).select(
        "instance_id", "received_at", "predicted_class", "probability")
    assert got.count() == want.count() == got.select("instance_id").distinct().count()
    assert got.exceptAll(want).count() == 0


def test_dedup_with_horizon_keeps_each_id_once_within_it(spark, sf001, scratch):
    src = f"{scratch}/source"
    os.makedirs(src)
    msgs = _stage(spark, sf001, src, 2)
    S.start_dedup_ingest(read_stream_table(spark, src, "spend_messages", 1), f"{scratch}/dedup",
                         f"{scratch}/rej", f"{scratch}/ck", available_now=True, horizon="7 days").awaitTermination()
    got = plans._read_batches(spark, f"{scratch}/dedup", plans.DEDUP_TABLE)
    assert got.count() == got.select("message_id").distinct().count()
    assert got.count() == P.decoded(P.parse_messages(msgs)).select("message_id").distinct().count()


def test_echo_consumes_every_delivered_row(spark, sf001, scratch):
    query = S.start_echo(read_stream_table(spark, sf001, "spend_messages"), f"{scratch}/ck", available_now=True)
    query.awaitTermination()
    consumed = sum(p["numInputRows"] for p in query.recentProgress)
    assert consumed == read_table(spark, sf001, "spend_messages").count()
    capped = S.start_echo(read_stream_table(spark, sf001, "spend_messages"), f"{scratch}/ck2",
                          available_now=True, max_rows_per_batch=5)
    capped.awaitTermination()
    assert capped.exception() is None and capped.lastProgress is not None


def test_a_table_stored_as_a_folder_streams_like_a_file(spark, sf001, scratch):
    read_table(spark, sf001, "spend_messages").repartition(3).write.parquet(f"{scratch}/spend_messages.parquet")
    for job in (plans.spend_stream_ingest, plans.spend_stream_echo):
        want = job(spark, sf001)
        assert want.count() == job(spark, scratch).count() > 0


def test_snapshots_of_totals_replace_older_updates(spark, sf001, scratch):
    src, totals = f"{scratch}/source", f"{scratch}/totals"
    os.makedirs(src)
    msgs = _stage(spark, sf001, src, 5)
    S.start_hourly_totals(read_stream_table(spark, src, "spend_messages", 1), totals, f"{scratch}/ck",
                          available_now=True, snapshot_every=2).awaitTermination()
    assert sorted(os.listdir(f"{totals}_snapshots")) == ["1", "3"]
    want = P.hourly_totals(P.spend_table(P.decoded(P.parse_messages(msgs))))
    for _ in range(2):
        got = S.read_hourly_totals(spark, totals)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        for batch in range(4):  # the second time without the updates that the last snapshot holds
            if os.path.exists(f"{totals}/batch_id={batch}"):
                os.rename(f"{totals}/batch_id={batch}", f"{scratch}/old-{batch}")
