"""Bank-marketing decoding and encodings on small made-up lines and instances."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from fennec.functions import vocab as V
from fennec.operators import bank as B
from fennec.plans import bank as plans
from fennec.sources.tables import BANK_INSTANCES, BANK_LINES

# A made-up marketing record, not a real customer.
GOOD = "38,admin.,married,basic.4y,no,yes,no,telephone,apr,thu,-0.2,0.21,-0.36,nonexistent,-0.68,-0.62,-0.33,-1.08,0.05,no"


def lines(spark, texts, file_name="train/a.csv"):
    return spark.createDataFrame([(i + 1, file_name, i + 1, t) for i, t in enumerate(texts)], BANK_LINES)


def parse(spark, texts, header=False, file_name="train/a.csv"):
    return {r["line_id"]: r for r in B.parse_lines(lines(spark, texts, file_name), header).collect()}


def test_line_outcomes(spark):
    texts = [
        GOOD,
        "," * 19,                                            # all defaults
        GOOD.rsplit(",", 1)[0],                              # 19 fields
        GOOD + ",extra",                                     # 21 fields
        "forty" + GOOD[2:],                                  # non-integer age
        "41.5" + GOOD[2:],
        GOOD.replace("-0.2,", "NULL,", 1),                   # bad number
        GOOD.replace("-0.2,", "−0.2,", 1),              # Unicode minus
        '38,"a""b,c",married' + GOOD[GOOD.index(",basic"):],  # quoted field with quote and comma
        "   ",
        ",",
        "",                                                  # skipped
    ]
    got = parse(spark, texts)
    assert 12 not in got
    assert [got[i]["reason"] for i in range(1, 12)] == [
        None, None, "field_count", "field_count", "bad_age", "bad_age", "bad_number", "bad_number",
        None, "field_count", "field_count"]
    blank = got[2]
    assert blank["age"] == 0 and blank["campaign"] == 0.0 and blank["job"] == "" and blank["subscribed"] == ""
    assert got[9]["job"] == 'a"b,c'
    assert got[1]["split"] == "train"


def test_header_skips_line_one_of_every_file(spark):
    header = ",".join(V.CSV_COLUMNS)
    a = lines(spark, [header, GOOD], "train/a.csv")
    b = lines(spark, [header, GOOD], "eval/b.csv").withColumn("line_id", F.col("line_id") + 10)
    both = a.unionByName(b)
    assert B.decoded_lines(B.parse_lines(both, header=True)).count() == 2
    rejects = B.line_rejects(B.parse_lines(both, header=False)).collect()
    assert sorted(r["reason"] for r in rejects) == ["bad_age", "bad_age"]


def test_indicators_and_buckets(spark):
    rows = [GOOD.replace(",no,yes,no,", f",{d},yes,no,", 1) for d in ("yes", "no", "unknown", "")]
    decoded = B.decoded_lines(B.parse_lines(lines(spark, rows)))
    ind = {r["line_id"]: r["default_indicator"] for r in B.indicators(decoded).collect()}
    assert [ind[i] for i in range(1, 5)] == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0], [0.0, 0.0]]
    ages = [17, 18, 29, 30, 79, 80, 0]
    aged = B.decoded_lines(B.parse_lines(lines(spark, [f"{a}{GOOD[2:]}" for a in ages])))
    got = {r["age"]: (r["age_bucket"], r["age_bucket_indicator"]) for r in B.age_buckets(aged).collect()}
    assert [got[a][0] for a in ages] == [0, 1, 1, 2, 6, 7, 0]
    assert all(sum(v[1]) == 1.0 for v in got.values())


def test_feature_vector_width_and_label(spark):
    labels = ["no", "yes", "Yes", "yes ", ""]
    decoded = B.decoded_lines(B.parse_lines(lines(spark, [GOOD[:-2] + lab for lab in labels])))
    vecs = {r["line_id"]: r for r in B.feature_vectors(decoded).collect()}
    assert all(len(r["features"]) == 61 for r in vecs.values())
    assert [vecs[i]["label_index"] for i in range(1, 6)] == [0, 1, -1, -1, -1]
    assert vecs[1]["features"][0] == 38.0


def test_instance_reasons(spark):
    # Made-up scoring request: every value is drawn with a fixed seed.
    rng = random.Random(5)
    record = {name: rng.choice(V.VOCABULARIES[name]) if name in V.VOCABULARIES else round(rng.uniform(-2, 2), 2)
              for name in V.FEATURE_COLUMNS}
    record |= {"age": 61, "campaign": -0.5, "month": "aug", "emp_var_rate": -1}
    base = json.dumps(record, separators=(",", ":"))
    bodies = [base, base[:40], "null", base.replace('"age":61,', ""), base.replace('"age":61', '"age":null'),
              base.replace('"age":61', '"age":"61"'), base.replace('"age":61', '"age":61.5'),
              base.replace('"campaign":-0.5', '"campaign":"x"'),
              base[:-1] + ',"subscribed":"yes","extra":1}', base.replace('"aug"', '"June"')]
    df = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)], BANK_INSTANCES)
    got = {r["instance_id"]: r["reason"] for r in B.parse_instances(df).collect()}
    assert [got[i] for i in range(len(bodies))] == [
        None, "malformed_json", "not_object", "missing_field", "null_field", "wrong_type", "wrong_type",
        "wrong_type", None, None]
    valid = {r["instance_id"]: r for r in B.decoded_instances(B.parse_instances(df)).collect()}
    assert valid[9]["month"] == "June" and valid[0]["emp_var_rate"] == -1.0 and valid[0]["age"] == 61


def test_tokenizer_round_trips_standard_csv(spark):
    import csv
    import io
    import random

    from fennec.functions.csv_fields import split_fields

    rng = random.Random(11)
    alphabet = ['a', 'b', ',', '"', ' ', 'ä', '.', '-', '1']
    rows = []
    for _ in range(500):
        # Made-up field values; empty fields and fields of only quotes included.
        fields = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(rng.randint(1, 6))]
        out = io.StringIO()
        csv.writer(out, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
        rows.append((out.getvalue(), fields))
    df = spark.createDataFrame([(line,) for line, _ in rows], "line string")
    got = [r[0] for r in df.select(split_fields(F.col("line"))).collect()]
    for (line, fields), parsed in zip(rows, got):
        assert parsed == fields, line


def test_long_quoted_fields_decode(spark):
    from fennec.functions.csv_fields import split_fields

    # Made-up line with one very long quoted field.
    inner = 'x,""' * 75_000
    row = spark.createDataFrame([(f'a,"{inner}",b',)], "line string").select(split_fields(F.col("line"))).first()[0]
    assert row == ["a", inner.replace('""', '"'), "b"]


def test_rejects_and_statistics_are_kept_as_tables(spark, sf001, scratch):
    valid = plans.bank_csv_decode(spark, sf001, target=f"{scratch}/lines").count()
    kept = spark.read.parquet(f"{scratch}/lines/outcome=rejected")
    assert kept.count() == plans.bank_line_rejects(spark, sf001).count() > 0
    assert kept.where("reason IS NULL").count() == 0 and valid > 0
    plans.bank_json_instance_decode(spark, sf001, target=f"{scratch}/instances")
    assert spark.read.parquet(f"{scratch}/instances/outcome=rejected").count() == plans.bank_instance_rejects(spark, sf001).count()
    plans.bank_standardize(spark, sf001, stats_path=f"{scratch}/stats")
    assert (plans.fitted_stats(spark.read.parquet(f"{scratch}/stats"))
            == plans.fitted_stats(plans.bank_standardize_stats(spark, sf001)))


def test_a_line_break_is_part_of_a_field(spark):
    # Made-up corrupted values: quoted fields that end in a line break, and one followed by a line break.
    good = "38,admin.,married,basic.4y,no,yes,no,telephone,apr,thu,-0.2,0.21,-0.36,nonexistent,-0.68,-0.62,-0.33,-1.08,0.05,no"
    rows = [good.replace("38", '"41\n"'), good.replace("-0.2,", '"-0.2\n",'), good.replace("admin.", '"adm"\n')]
    parsed = B.parse_lines(lines(spark, rows))
    assert sorted(r.reason for r in B.line_rejects(parsed).collect()) == ["bad_age", "bad_number"]
    assert [r.job for r in B.decoded_lines(parsed).collect()] == ['"adm"\n']
