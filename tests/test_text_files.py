"""Reading raw CSV and JSON-lines files with exact per-file line numbers."""

from __future__ import annotations

import os

from fennec.functions import vocab as V
from fennec.operators import bank as B
from fennec.sources.text_files import read_json_instances, read_text_lines

# A made-up marketing record, not a real customer.
GOOD = "38,admin.,married,basic.4y,no,yes,no,telephone,apr,thu,-0.2,0.21,-0.36,nonexistent,-0.68,-0.62,-0.33,-1.08,0.05,no"


def write(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_line_numbers_per_file_and_header_skip(spark, scratch):
    header = ",".join(V.CSV_COLUMNS)
    write(f"{scratch}/csv/train/part-0.csv", [header, GOOD, "", GOOD.replace("38,", "41,", 1)])
    write(f"{scratch}/csv/train/part-1.csv", [GOOD] * 500)
    write(f"{scratch}/csv/eval/part-0.csv", [header, GOOD])
    lines = read_text_lines(spark, f"{scratch}/csv", root=f"{scratch}/csv")
    rows = lines.collect()
    assert len({r.line_id for r in rows}) == len(rows) == 4 + 500 + 2
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r.line_number)
    assert {k: sorted(v) for k, v in by_file.items()} == {
        "train/part-0.csv": [1, 2, 3, 4], "train/part-1.csv": list(range(1, 501)), "eval/part-0.csv": [1, 2]}
    first = {(r.file_name, r.line_number): r.line for r in rows}
    assert first[("train/part-0.csv", 4)].startswith("41,")
    decoded = B.decoded_lines(B.parse_lines(lines, header=True))
    assert decoded.count() == 2 + 499 + 1      # line 1 of every file is skipped
    assert {r.split for r in decoded.collect()} == {"train", "eval"}


def test_json_instances_from_files(spark, scratch):
    # Made-up scoring request bodies.
    write(f"{scratch}/json/a.json", ['{"age": 61}', "", '{"age": "x"}'])
    got = read_json_instances(spark, f"{scratch}/json").collect()
    assert sorted(r.body for r in got) == ['{"age": "x"}', '{"age": 61}']
    reasons = {r.body: r.reason for r in B.parse_instances(read_json_instances(spark, f"{scratch}/json")).collect()}
    assert reasons['{"age": 61}'] == "missing_field"


def test_line_numbers_across_many_splits(spark, scratch):
    write(f"{scratch}/big/part-0.csv", [f"{i},{GOOD}" for i in range(1, 3001)])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = read_text_lines(spark, f"{scratch}/big", root=f"{scratch}/big")
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 3000
    assert all(int(r.line.split(",", 1)[0]) == r.line_number for r in rows)


def test_files_are_loaded_again_without_their_old_rows(spark, scratch):
    from fennec.sources.bank_files import load_bank_files, loaded_rows, rejected_lines

    aged = lambda low, high: [f"{i},{GOOD.split(',', 1)[1]}" for i in range(low, high)]
    write(f"{scratch}/csv/train/large +1.csv", ["Calls", *aged(0, 700), "broken"])
    write(f"{scratch}/csv/eval/small.csv", ["Calls"] * 400 + aged(900, 903))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    table = f"{scratch}/table"
    ages = lambda: sorted(r.age for r in loaded_rows(spark, table).collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        load_bank_files(spark, f"{scratch}/csv", table, 400)          # the large file has several splits
        assert ages() == [*range(399, 700), *range(900, 903)]
        load_bank_files(spark, f"{scratch}/csv", table, 1)
        once = ages()
        load_bank_files(spark, f"{scratch}/csv", table, 1)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert once == ages() == [*range(700), *range(900, 903)]
    rejects = {(r.file_name, r.line_number, r.line, r.reason) for r in rejected_lines(spark, table).collect()}
    assert ("train/large +1.csv", 702, "broken", "field_count") in rejects and len(rejects) == 400
    assert {(r.file_name, r.split) for r in loaded_rows(spark, table).collect()} == {
        ("train/large +1.csv", "train"), ("eval/small.csv", "eval")}
    write(f"{scratch}/again/train/large +1.csv", ["Calls"])               # no rows any more
    load_bank_files(spark, f"{scratch}/again", table, 1)
    assert ages() == [*range(900, 903)]
