"""Channel paths, shard comparison, clean spend messages and call gains against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import groupby

from pyspark.sql import functions as F

from fennec.functions.places import CITIES, city, plain_name
from fennec.operators import metrics, sessions as S, spend as P
from fennec.operators.ordering import running_totals
from fennec.sources.shards import compare_shards
from fennec.sources.tables import SPEND_MESSAGES

START = dt.datetime(2024, 7, 1)
SESSION_COLUMNS = ("fullVisitorId string, visitId bigint, visitStartTime timestamp, channelGrouping string, "
                   "transactions bigint, revenue bigint")


def made_up_sessions():
    """One visitor has half of all sessions; some start at the same moment, some visitors are unknown."""
    rnd = random.Random(5)
    rows = []
    for i in range(1200):
        visitor = rnd.choice(["busy", "busy", "busy", "a", "b", None])
        bought = rnd.random() < 0.05
        rows.append((visitor, i, START + dt.timedelta(minutes=rnd.randrange(600)),
                     rnd.choice(["Direct", "Direct", "Social", "Referral"]), int(bought), 10 * i if bought else 0))
    return rows


def test_purchase_paths_when_one_visitor_spans_many_tasks_and_blocks(spark):
    rows, want = made_up_sessions(), {}
    by_visitor = {}
    for row in sorted(rows, key=lambda r: (r[2], r[1])):
        past = by_visitor.setdefault(row[0], [])
        past.append(row[3])
        if row[4]:
            steps = [row[3]] if row[0] is None else [channel for channel, _ in groupby(past)]
            n, revenue = want.get(" > ".join(steps), (0, 0))
            want[" > ".join(steps)] = n + 1, revenue + row[5]
            past.clear()
    for block_rows in (7, 100_000):
        got = S.purchase_paths(spark.createDataFrame(rows, SESSION_COLUMNS).repartition(5), block_rows).collect()
        assert {r.path: (r.purchases, r.revenue) for r in got} == want


def test_purchase_paths_of_no_sessions(spark):
    assert S.purchase_paths(spark.createDataFrame([], SESSION_COLUMNS)).collect() == []


def test_sessions_after_the_last_purchase_are_left_out_early(spark, monkeypatch):
    """Made-up visitors: one returns after buying, one never buys, one has sessions without a start time."""
    rows = [("a", 1, START, "Social", 0, 0), ("a", 2, START + dt.timedelta(hours=1), "Direct", 1, 5),
            ("a", 3, START + dt.timedelta(hours=1), "Email", 0, 0), ("a", 4, START + dt.timedelta(hours=2), "Social", 0, 0),
            ("b", 5, START, "Social", 0, 0), ("c", 6, None, "Email", 0, 0), ("c", 7, None, "Direct", 1, 7),
            ("c", 8, START, "Social", 0, 0), ("d", 9, None, "Email", 0, 0), ("d", 10, START, None, 1, 1),
            (None, 11, None, "Social", 1, 2)]
    placed = []

    def watched(visits, *args, **named):
        placed.extend(r.visitId for r in visits.collect())
        return running_totals(visits, *args, **named)

    monkeypatch.setattr(S, "running_totals", watched)
    got = S.purchase_paths(spark.createDataFrame(rows, SESSION_COLUMNS)).collect()
    assert {r.path: (r.purchases, r.revenue) for r in got} == {
        "Social > Direct": (1, 5), "Email > Direct": (1, 7), "Email": (1, 1), "Social": (1, 2)}
    assert sorted(placed) == [1, 2, 3, 6, 7, 9, 10]


def test_shard_comparison_counts_repeats_and_tells_null_records_apart(spark):
    schema = "date string, device struct<name: string, os: string>, at timestamp"
    t = dt.datetime(2024, 7, 1, 0, 0, 0, 1)
    source = spark.createDataFrame([("d1", None, t), ("d1", None, t), ("d2", ("x", None), t), ("d3", None, None)], schema)
    copy = spark.createDataFrame([("d1", None, t), ("d1", (None, None), t), ("d2", ("x", None), t.replace(microsecond=2)),
                                  ("d4", None, None)], schema)
    got = {tuple(r) for r in compare_shards(source, copy).collect()}
    assert got == {("d1", 2, 2, 1, 1), ("d2", 1, 1, 1, 1), ("d3", 1, 0, 1, 0), ("d4", 0, 1, 0, 1)}
    swapped = {(d, c, s, extra, missing) for d, s, c, missing, extra in got}
    assert {tuple(r) for r in compare_shards(copy, source).collect()} == swapped


def test_city_names_in_odd_spellings(spark):
    names = {" HELSINKI　": "Helsinki", "Jyväskylä": "Jyvaskyla", "Jyväskylä": "Jyvaskyla",
             "​Tur​ku": "Turku", "oulu\t": "Oulu", "Oulu 2": None, "": None, "Ｏulu": None, "Ou lu": None,
             "\x1cOulu": None}
    rows = spark.createDataFrame([(n,) for n in [*names, None, *CITIES]], "name string")
    got = {r.name: r.city for r in rows.select("name", city(F.col("name")).alias("city")).collect()}
    assert got == names | {None: None} | {c: c for c in CITIES}
    assert plain_name("​ É") == "e"


def test_likely_resends_equal_a_plain_comparison(spark):
    """Made-up messages with few payloads, published close together, some delivered twice."""
    rnd = random.Random(9)
    payloads = ['{"timestamp": "2025-01-15 12:30:00", "location": "%s", "spend": 5}' % c for c in ("Oulu", "oulu", "x")]
    t0 = dt.datetime(2025, 1, 15, 10)
    rows = [(f"m{i}", t0 + dt.timedelta(seconds=rnd.randrange(4000), microseconds=rnd.choice([0, 0, 1])),
             rnd.choice(payloads)) for i in range(900)]
    for seconds in (0, 10):
        want = {m: any(o != m and d == e and dt.timedelta(0) <= t - u <= dt.timedelta(seconds=seconds)
                       and (u < t or o < m) for o, u, e in rows) for m, t, d in rows}
        parsed = P.parse_messages(spark.createDataFrame(rows + rows[::7], SPEND_MESSAGES), "Europe/Helsinki")
        got = P.clean_messages(parsed, seconds).collect()
        assert len(got) == len(rows) and {r.message_id: r.likely_resend for r in got} == want
        assert 0 < sum(want.values()) < len(rows)


def test_clean_messages_of_odd_rows_and_short_payload_digests(spark):
    """Made-up messages: copies, one id with two payloads, and missing ids, publish times and payloads."""
    t = dt.datetime(2025, 1, 15, 10)
    one, two = ('{"timestamp": "2025-01-15 12:30:00", "location": "%s", "spend": 5}' % c for c in ("Oulu", "x"))
    rows = [("a", t, one), ("a", t, one), ("b", t, one), ("c", t + dt.timedelta(seconds=11), one),
            ("d", t, two), ("d", t, one.replace("5", "6")), (None, t, two), (None, t, two),
            ("e", None, one), ("f", t, None), ("g", t, "")]
    clean = P.clean_messages(P.parse_messages(spark.createDataFrame(rows, SPEND_MESSAGES), "Europe/Helsinki"))
    got = clean.collect()
    assert sorted(str(r.message_id) for r in got) == ["None", "a", "b", "c", "d"]
    assert {r.message_id: r.likely_resend for r in got if r.message_id in ("a", "b", "c")} == {"a": False, "b": True, "c": False}
    # Every message is shuffled with the digest of its payload: 16 bytes, not 32 characters.
    assert "unhex(md5(" in clean._jdf.queryExecution().executedPlan().toString()


def test_gains_by_tenth(spark):
    rnd = random.Random(3)
    for n in (0, 1, 7, 10, 203):
        rows = [(rnd.choice([0.1, 0.5, 0.5, 0.9]), int(rnd.random() < 0.3), i) for i in range(n)]
        calls, yes = Counter(), Counter()
        for rank, (_, label, _) in enumerate(sorted(rows, key=lambda r: (-r[0], r[2])), start=1):
            calls[-(-10 * rank // n)] += 1
            yes[-(-10 * rank // n)] += label
        total = sum(yes.values())
        want = [(t, calls[t], yes[t], sum(yes[u] for u in yes if u <= t) / total if total else None) for t in sorted(calls)]
        frame = spark.createDataFrame(rows, "probability double, label_index int, line_id bigint")
        assert sorted(tuple(r) for r in metrics.gains_by_tenth(frame).collect()) == want
