"""Spend decoding, times, rollups, exports and keyed writes on small made-up messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fennec.functions import clock
from fennec.operators import spend as P
from fennec.plans import spend as plans
from fennec.sources import csv_export, entity_store
from fennec.sources.tables import SPEND_MESSAGES

T0 = dt.datetime(2025, 1, 15, 10, 0, 0)

# Made-up point-of-sale payloads covering each decode outcome.
PAYLOADS = [
    ("m1", '{"timestamp": "2025-01-15 12:30:00", "location": "Helsinki", "spend": 5}', None),
    ("m2", ' {"spend":7,"location":"Jyv\\u00e4skyl\\u00e4","timestamp":"2025-01-15 12:10:00","note":"x"} ', None),
    ("m3", '{"timestamp": "2025-01-15 12:59:59", "location": null}', None),
    ("m4", '{"timestamp": "2025-01-15 12:00:00", "spend": null}', None),
    ("m5", '{"timestamp": "2025-01-15 12:00', "malformed_json"),
    ("m6", "[]", "not_object"),
    ("m7", "42", "not_object"),
    ("m8", "{}", "bad_timestamp"),
    ("m9", '{"timestamp": "2025-01-15T12:00:00", "spend": 1}', "bad_timestamp"),
    ("m10", '{"timestamp": "2025-01-15 12:00:00+02:00", "spend": 1}', "bad_timestamp"),
    ("m11", '{"timestamp": "2025-13-01 12:00:00", "spend": 1}', "bad_timestamp"),
    ("m12", '{"timestamp": null, "spend": 1}', "bad_timestamp"),
    ("m13", '{"timestamp": "2025-01-15 12:00:00", "spend": "3"}', "bad_spend"),
    ("m14", '{"timestamp": "2025-01-15 12:00:00", "spend": 3.5}', "bad_spend"),
    ("m15", '{"timestamp": "2025-01-15 12:00:00", "spend": 7.0}', "bad_spend"),
    ("m16", '{"timestamp": "2025-01-15 12:00:00", "spend": 99999999999999999999}', "bad_spend"),
    ("m17", '{"timestamp": "2025-01-15 12:00:00", "location": 5}', "bad_location"),
    ("m1", '{"timestamp": "2025-01-15 12:30:00", "location": "Helsinki", "spend": 5}', None),  # redelivery
]


def messages(spark):
    return spark.createDataFrame([(m, T0, d) for m, d, _ in PAYLOADS], SPEND_MESSAGES)


def test_decode_and_rejects_partition_all_rows(spark):
    parsed = P.parse_messages(messages(spark))
    reasons = {r["message_id"]: r["reason"] for r in parsed.collect()}
    assert reasons == {m: want for m, _, want in PAYLOADS}
    assert P.decoded(parsed).count() + P.rejects(parsed).count() == len(PAYLOADS)
    rows = {r["message_id"]: r for r in P.decoded(parsed).collect()}
    assert rows["m2"]["location"] == "Jyväskylä"
    assert rows["m2"]["spend"] == 7
    assert rows["m3"]["spend"] is None and rows["m3"]["location"] is None
    assert rows["m1"]["timestamp"] == dt.datetime(2025, 1, 15, 10, 30)


def test_offset_and_zone_readings(spark):
    cases = [("2018-11-27 12:00:00", "10:00", "10:00"), ("2018-07-01 12:00:00", "10:00", "09:00"),
             ("2018-10-28 03:30:00", "01:30", "00:30"), ("2018-03-25 03:30:00", "01:30", "01:30"),
             ("2018-11-27 01:00:00", "23:00", "23:00")]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string").select(
        F.date_format(clock.wall_time_at_offset(F.col("t")), "HH:mm").alias("o"),
        F.date_format(clock.wall_time_in_zone(F.col("t")), "HH:mm").alias("z"))
    assert [(r.o, r.z) for r in df.collect()] == [(c[1], c[2]) for c in cases]


def test_rollups(spark):
    spend = P.spend_table(P.decoded(P.parse_messages(messages(spark))))
    rollup = {r["location"]: r["total_spend"] for r in P.hourly_rollup(spend, "2025-02-01 10:45:00").collect()}
    assert rollup == {"Helsinki": 10, "Jyväskylä": 7, None: None}
    assert P.hourly_rollup(spend, "2025-02-01 10:45:00", same_day=True).count() == 0
    same = P.hourly_rollup(spend, "2025-01-15 10:45:00", same_day=True).collect()
    assert {r["location"]: r["total_spend"] for r in same} == {"Helsinki": 10, "Jyväskylä": 7, None: None}
    profile = P.hour_profile(spend).collect()
    assert sum(r["n_messages"] for r in profile) == spend.count()


def test_replay_round_trip(spark):
    decoded = P.decoded(P.parse_messages(messages(spark)))
    odd = spark.createDataFrame(
        [("r1", T0, dt.datetime(2024, 7, 1, 9, 0), 'a"b\\c\u0001​', 3),
         ("r2", T0, dt.datetime(2024, 10, 27, 0, 30), None, None)],
        "message_id string, publish_time timestamp, timestamp timestamp, location string, spend bigint")
    replay = P.replay_messages(decoded.unionByName(odd))
    data = {r["source_message_id"]: r["data"] for r in replay.collect()}
    assert data["r1"] == ('{"timestamp":"2024-07-01 12:00:00","location":"a\\"b\\\\c\\u0001​",'
                          '"spend":3}')
    assert data["r2"] == '{"timestamp":"2024-10-27 03:30:00","location":null,"spend":null}'
    back = P.parse_messages(replay.select(F.col("source_message_id").alias("message_id"),
                                          F.lit(T0).alias("publish_time"), "data"))
    assert back.where(F.col("reason").isNotNull()).count() == 0
    zoned = P.local_time_zoned(back).collect()
    assert {r["message_id"]: r["zoned_timestamp"] for r in zoned}["r1"] == dt.datetime(2024, 7, 1, 9, 0)


def test_csv_export_round_trip_and_replace(spark, scratch):
    rows = [(dt.datetime(2025, 1, 1, 0, 0, 1), v, i) for i, v in
            enumerate(["a,b", 'q"q', "line\nbreak", "", None, " lead", "trail ", "\0", "Jyväskylä​"])]
    df = spark.createDataFrame(rows, plans.SPEND_TABLE_SCHEMA)
    first = csv_export.export_csv(df, f"{scratch}/export")
    back = csv_export.read_csv_export(spark, f"{scratch}/export", plans.SPEND_TABLE_SCHEMA)
    assert sorted(back.collect(), key=lambda r: r.spend) == sorted(df.collect(), key=lambda r: r.spend)
    text = "".join(open(p).read() for p in __import__("glob").glob(f"{first}/part-*"))
    assert text.startswith("timestamp,location,spend\n")
    assert '2025-01-01 00:00:01,"",3' in text and "2025-01-01 00:00:01,,4" in text
    assert '," lead",5' in text and ',"trail ",6' in text
    csv_export.export_csv(df.limit(2), f"{scratch}/export")
    assert spark.read.option("header", True).csv(f"{scratch}/export").count() == 2   # any reader sees the last one
    assert csv_export.read_csv_export(spark, f"{scratch}/export", plans.SPEND_TABLE_SCHEMA).count() == 2


def test_an_interrupted_csv_export_is_put_in_place(spark, scratch, monkeypatch):
    import pytest

    from fennec.sources import files

    df = spark.createDataFrame([(None, "a", i) for i in range(5)], plans.SPEND_TABLE_SCHEMA)
    csv_export.export_csv(df, f"{scratch}/export")
    moves, move = [], files.move

    def stop_after_one(spark, path, target):
        if moves:
            raise OSError("stopped")
        moves.append(path)
        move(spark, path, target)
    monkeypatch.setattr(files, "move", stop_after_one)
    with pytest.raises(OSError):
        csv_export.export_csv(df.limit(3), f"{scratch}/export")
    monkeypatch.undo()
    assert csv_export.read_csv_export(spark, f"{scratch}/export", plans.SPEND_TABLE_SCHEMA).count() == 3


def test_every_scheduled_export_reads_back_even_if_the_rollup_fails(spark, sf001, scratch, monkeypatch):
    import pytest

    def fail(*_):
        raise ValueError("no rollup")
    monkeypatch.setattr(plans.S, "replay_hourly_rollups", fail)
    location = f"{scratch}/export"
    with pytest.raises(ValueError):
        plans.scheduled_hourly_transfer(spark, sf001, export_location=location)
    rows = plans.spend_payload_decode(spark, sf001).select("publish_time", "timestamp", "location", "spend").collect()
    runs = plans.S.successful_attempts(plans.read_table(spark, sf001, "schedule_runs"), plans.S.EXPORT_TASK)
    starts = sorted(r.started_at for r in runs.collect())
    for start in (starts[1000], starts[-1]):
        got = csv_export.read_export_as_of(spark, location, plans.SPEND_TABLE_SCHEMA, start).collect()
        assert sorted(map(tuple, got), key=str) == sorted((tuple(r[1:]) for r in rows if r[0] <= start), key=str)


def test_exports_of_a_growing_table(spark, scratch):
    """Made-up messages before, at, between and after exports that lie hours apart or start together."""
    at = lambda h, m=0, us=0: dt.datetime(2025, 1, 15, h, m, 0, us)
    starts = [at(5, 30), at(5, 50), at(5, 50), at(11, 10)]
    published = [at(1), at(5, 30), at(5, 30, 1), at(5, 50), at(5, 51), at(8), at(11, 10), at(11, 10, 1), at(23)]
    runs = spark.createDataFrame([(plans.S.EXPORT_TASK, "success", s) for s in starts]
                                 + [(plans.S.EXPORT_TASK, "failed", at(7))], "task_id string, state string, started_at timestamp")
    texts = ["a", "", None, 'x,"y"', "two\nlines", " b ", "c", "d", "e"]
    rows = spark.createDataFrame(list(zip(published, texts, range(9))),
                                 "publish_time timestamp, location string, spend int")
    schema = rows.select("location", "spend").schema
    for limit in (0, 100):
        seen = plans.S.first_exported(rows, runs, limit)
        csv_export.export_history(seen.drop("publish_time"), f"{scratch}/all", "since")
        for start in starts:
            got = [r.location for r in csv_export.read_export_as_of(spark, f"{scratch}/all", schema, start).collect()]
            assert sorted(got, key=str) == sorted((t for p, t in zip(published, texts) if p <= start), key=str)
    nothing = plans.S.first_exported(rows, runs.limit(0))
    csv_export.export_history(nothing.drop("publish_time"), f"{scratch}/none", "since")
    assert csv_export.read_export_as_of(spark, f"{scratch}/none", schema, at(23)).count() == 0


def test_entities_rerun_replaces(spark, sf001, scratch):
    store = f"{scratch}/store"
    first = sorted(plans.hourly_spend_entities(spark, sf001, store=store).collect())
    plans.hourly_spend_entities(spark, sf001, as_of="2025-01-16 03:00:00", store=store)
    again = sorted(plans.hourly_spend_entities(spark, sf001, store=store).collect())
    assert first == again
    everything = entity_store.read_entities(spark, store)
    assert everything.count() == len(first) + everything.where(F.col("hour") == 3).count()
    assert everything.select("entity_key").distinct().count() == everything.count()


def test_upsert_windows_in_any_order_equal_backfill(spark, sf001, scratch):
    store = f"{scratch}/upsert"
    windows = [("2024-12-01", "2025-04-02"), ("2024-09-30", "2024-12-01"), ("2024-11-20 10:30", "2024-12-03")]
    got = plans.hourly_spend_upsert(spark, sf001, windows, store=store)
    want = plans.hourly_spend_backfill(spark, sf001)
    cols = ["date", "hour", "location", "total_spend"]
    got_rows = sorted(got.select(cols).collect(), key=str)
    assert got_rows == sorted(want.select(cols).collect(), key=str)
    again = plans.hourly_spend_upsert(spark, sf001, windows[:1], store=store)
    assert sorted(again.select(cols).collect(), key=str) == got_rows


def test_rollup_from_sql_statement_matches(spark, sf001):
    spend_rows = plans._spend(spark, sf001)
    for as_of in ("2025-01-15 12:30:00", "2024-11-02 00:05:00"):
        a = sorted(P.hourly_rollup(spend_rows, as_of).collect(), key=str)
        b = sorted(P.hourly_rollup_sql(spend_rows, as_of).collect(), key=str)
        assert a == b
    before = dt.datetime.now(dt.timezone.utc)
    stamped = {(r["date"], r["hour"]) for r in P.hourly_rollup(spend_rows).collect()}
    after = dt.datetime.now(dt.timezone.utc)
    assert stamped and stamped <= {(before.date(), before.hour), (after.date(), after.hour)}


def test_zone_reading_and_strict_mode(spark, sf001):
    import pytest

    parsed = P.parse_messages(messages(spark), zone="Europe/Helsinki")
    rows = {r["message_id"]: r["timestamp"] for r in P.decoded(parsed).collect()}
    assert rows["m1"] == dt.datetime(2025, 1, 15, 10, 30)          # winter: same as +02:00
    summer = spark.createDataFrame([("s1", T0, '{"timestamp": "2024-07-01 12:00:00"}')], SPEND_MESSAGES)
    got = P.decoded(P.parse_messages(summer, zone="Europe/Helsinki")).first()["timestamp"]
    assert got == dt.datetime(2024, 7, 1, 9, 0)
    with pytest.raises(ValueError):
        plans.spend_payload_decode(spark, sf001, strict=True)


def test_replayed_messages_feed_a_stream(spark, sf001, scratch):
    out = f"{scratch}/replay"
    replayed = plans.spend_replay_messages(spark, sf001, target=out)
    stream = spark.readStream.schema("source_message_id string, data string").parquet(out)
    seen = []
    query = (stream.writeStream.option("checkpointLocation", f"{scratch}/ck")
             .foreachBatch(lambda b, _: seen.append(b.count())).trigger(availableNow=True).start())
    query.awaitTermination()
    assert sum(seen) == replayed.count()


def test_random_entity_keys_are_fresh(spark, sf001):
    rollup = P.hourly_rollup(plans._spend(spark, sf001), "2025-01-15 12:30:00")
    a = {r.entity_key for r in P.as_entities(rollup, random_keys=True).collect()}
    b = {r.entity_key for r in P.as_entities(rollup, random_keys=True).collect()}
    stable = {r.entity_key for r in P.as_entities(rollup).collect()}
    assert len(a) == len(b) == len(stable) == rollup.count()
    assert not (a & b) and stable == {r.entity_key for r in P.as_entities(rollup).collect()}


def test_only_one_complete_json_text_is_valid(spark):
    from fennec.session import prepare

    prepare(spark)
    # Made-up payloads: text behind the object, and a repeated key.
    good = '{"timestamp":"2025-01-15 12:00:00","location":"Oulu","spend":3}'
    texts = [good, good + " xyz", good + good, good + "}", good + ",", good[:-1] + ',"spend":4}', f" {good}\n", ""]
    rows = spark.createDataFrame([(str(i), None, t) for i, t in enumerate(texts)],
                                 "message_id string, publish_time timestamp, data string")
    got = {r["message_id"]: r for r in P.parse_messages(rows).collect()}
    assert [got[str(i)]["reason"] for i in range(8)] == [
        None, *["malformed_json"] * 4, None, None, "malformed_json"]
    assert got["5"]["spend"] == 4
