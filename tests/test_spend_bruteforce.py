"""The spend decoder against a plain-Python statement of the same rules on random payloads."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

from fennec.operators import spend as P
from fennec.sources.tables import SPEND_MESSAGES

WALL = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def _reject_constant(name):
    raise ValueError(name)


def expected(data: str):
    """(reason, timestamp, location, spend) by the decoding rules, in plain Python."""
    try:
        obj = json.loads(data, parse_constant=_reject_constant)
    except ValueError:
        return ("malformed_json", None, None, None)
    if not isinstance(obj, dict):
        return ("not_object", None, None, None)
    ts = obj.get("timestamp")
    wall = None
    if isinstance(ts, str) and WALL.fullmatch(ts):
        try:
            wall = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            wall = None
    if wall is None:
        return ("bad_timestamp", None, None, None)
    spend = obj.get("spend")
    if spend is not None and not (type(spend) is int and -2**63 <= spend < 2**63):
        return ("bad_spend", None, None, None)
    loc = obj.get("location")
    if loc is not None and not isinstance(loc, str):
        return ("bad_location", None, None, None)
    return (None, wall - dt.timedelta(hours=2), loc, spend)


def random_payload(rng: random.Random) -> str:
    """A made-up payload: mostly objects with the three keys, each value of a random kind."""
    def timestamp():
        if rng.random() < 0.7:
            moment = dt.datetime(2024, 10, 1) + dt.timedelta(seconds=rng.randint(0, 183 * 86400))
            return moment.strftime("%Y-%m-%d %H:%M:%S")
        return rng.choice([
            f"2024-{rng.randint(1, 13):02d}-{rng.randint(1, 31):02d} {rng.randint(0, 24):02d}:"
            f"{rng.randint(0, 59):02d}:{rng.randint(0, 59):02d}",
            "2024-10-27 03:30:00", "2025-03-30 03:30:00", "2024-11-05T10:00:00", "2024-11-05 10:00",
            "2024-11-05 10:00:00+02:00", 20241105, None, ""])

    def value():
        return rng.choice([rng.randint(-5, 25), 2**63, -2**63, 2**70, 3.5, 7.0, "3", "Helsinki",
                           "Jyväskylä​", None, True, [], {"a": 1}, -0.0])

    def usual(key):
        if key == "spend":
            return rng.randint(1, 20) if rng.random() < 0.8 else None
        return rng.choice(["Helsinki", "helsinki", " Espoo", "Jyväskylä", "Tampere​", "a\"b", None])

    obj = {}
    for key in ("timestamp", "location", "spend", "note"):
        if rng.random() < 0.85:
            if key == "timestamp":
                obj[key] = timestamp()
            elif key in ("location", "spend") and rng.random() < 0.75:
                obj[key] = usual(key)
            else:
                obj[key] = value()
    keys = list(obj)
    rng.shuffle(keys)
    text = json.dumps({k: obj[k] for k in keys}, ensure_ascii=rng.random() < 0.5,
                      separators=rng.choice([(",", ":"), (", ", ": ")]))
    roll = rng.random()
    if roll < 0.08:
        text = text[: rng.randint(0, len(text) - 1)]
    elif roll < 0.12:
        text = rng.choice(["[]", "null", '"ping"', "42", "{}", " ", "[1, 2]"])
    elif roll < 0.16:
        text = "  " + text + "\n"
    return text


def test_decoder_matches_plain_rules(spark):
    rng = random.Random(5)
    payloads = [random_payload(rng) for _ in range(1500)]
    df = spark.createDataFrame([(str(i), None, p) for i, p in enumerate(payloads)], SPEND_MESSAGES)
    got = {int(r["message_id"]): r for r in P.parse_messages(df).collect()}
    for i, data in enumerate(payloads):
        reason, ts, loc, spend = expected(data)
        row = got[i]
        assert row["reason"] == reason, data
        if reason is None:
            assert (row["timestamp"], row["location"], row["spend"]) == (ts, loc, spend), data
