"""The scoring-request decoder against a plain-Python statement of its rules."""

from __future__ import annotations

import json
import random

from fennec.functions import vocab as V
from fennec.operators import bank as B
from fennec.sources.tables import BANK_INSTANCES


def expected(body: str):
    try:
        obj = json.loads(body, parse_constant=lambda name: (_ for _ in ()).throw(ValueError(name)))
    except ValueError:
        return "malformed_json"
    if not isinstance(obj, dict):
        return "not_object"
    if any(k not in obj for k in V.FEATURE_COLUMNS):
        return "missing_field"
    if any(obj[k] is None for k in V.FEATURE_COLUMNS):
        return "null_field"
    for k in V.FEATURE_COLUMNS:
        v = obj[k]
        if k == "age":
            ok = type(v) is int and -2**31 <= v < 2**31
        elif k in V.DOUBLE_FEATURES:
            ok = type(v) in (int, float)
        else:
            ok = isinstance(v, str)
        if not ok:
            return "wrong_type"
    return None


def random_body(rng: random.Random) -> str:
    """A made-up scoring request, usually complete, sometimes with one odd value."""
    obj = {}
    for k in V.FEATURE_COLUMNS:
        if k == "age":
            obj[k] = rng.randint(17, 90)
        elif k in V.DOUBLE_FEATURES:
            obj[k] = round(rng.uniform(-3, 3), 10)
        else:
            obj[k] = rng.choice(V.VOCABULARIES[k] + ["June", "phd", ""])
    roll = rng.random()
    key = rng.choice(V.FEATURE_COLUMNS)
    if roll < 0.1:
        del obj[key]
    elif roll < 0.2:
        obj[key] = None
    elif roll < 0.45:
        obj[key] = rng.choice(["61", 61.5, 61.0, 2**31, True, [], {"a": 1}, 3, -2**31])
    elif roll < 0.5:
        obj["subscribed"] = "yes"
    text = json.dumps(obj)
    if rng.random() < 0.05:
        text = text[: rng.randint(0, len(text) - 1)]
    return text


def test_instance_decoder_matches_plain_rules(spark):
    rng = random.Random(8)
    bodies = [random_body(rng) for _ in range(1000)]
    df = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)], BANK_INSTANCES)
    parsed = {r["instance_id"]: r for r in B.parse_instances(df).collect()}
    valid = 0
    for i, body in enumerate(bodies):
        want = expected(body)
        assert parsed[i]["reason"] == want, body
        if want is None:
            valid += 1
            obj = json.loads(body)
            row = parsed[i]
            assert all(row[k] == obj[k] for k in V.FEATURE_COLUMNS), body
    assert valid > 400
