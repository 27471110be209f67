"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from fennec.operators import spend as P
from fennec.plans import bank, spend, visitors
from fennec.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_payload_is_parsed_once_per_row(spark, sf001):
    for df in (spend.spend_payload_decode(spark, sf001), spend.spend_payload_rejects(spark, sf001)):
        plan = plan_of(df)
        assert plan.count("parseJson") == 1, plan


def test_csv_lines_are_split_once_per_row(spark, sf001):
    written = bank.B.with_outcome(bank.B.parse_lines(read_table(spark, sf001, "bank_lines")))
    for df in (bank.decoded_lines(spark, sf001), written):
        plan = plan_of(df)
        assert plan.count("regexp_extract_all") == 1 and plan.count("FileScan") == 1, plan
    read_back = plan_of(bank.bank_csv_decode(spark, sf001))      # valid and rejected lines were written together
    assert "regexp_extract_all" not in read_back and "PartitionFilters: [isnotnull(outcome" in read_back, read_back


def test_no_python_in_sql_workloads(spark, sf001):
    for df in (visitors.visitor_dashboard(spark, sf001), spend.hourly_spend_backfill(spark, sf001),
               bank.bank_feature_vectors(spark, sf001), bank.bank_standardize(spark, sf001)):
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan, plan


def test_dashboard_scans_sessions_once(spark, sf001):
    plan = plan_of(visitors.visitor_dashboard(spark, sf001))
    assert plan.count("FileScan parquet") == 1, plan
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,20240701), LessThanOrEqual(date,20240731)]" in plan


def test_shard_scan_pushes_prefix_and_copy_does_not_shuffle(spark, sf001):
    plan = plan_of(visitors.session_shard_scan(spark, sf001, "2024071"))
    assert "StringStartsWith(date,2024071)" in plan
    sessions = read_table(spark, sf001, "web_sessions")
    from fennec.operators.visitors import shard_range
    assert "Exchange" not in plan_of(shard_range(sessions, "20240701", "20240731"))


def test_rollup_aggregates_map_side(spark, sf001):
    plan = plan_of(P.hourly_rollup(spend._spend(spark, sf001), "2025-01-15 12:30:00"))
    assert "partial_sum" in plan


def test_day_partitioned_sessions_are_pruned(spark, sf001, scratch):
    from fennec.sources.shards import copy_shards

    warehouse = f"{scratch}/warehouse"
    copy_shards(read_table(spark, sf001, "web_sessions"), f"{warehouse}/web_sessions.parquet", "20240601", "20240831")
    got = visitors.visitors_by_country(spark, warehouse)
    plan = plan_of(got)
    assert "PartitionFilters: [isnotnull(date" in plan and "StartsWith(date" in plan, plan
    want = visitors.visitors_by_country(spark, sf001)
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_rollups_read_only_the_payload(spark, sf001):
    for df in (spend.spend_hour_profile(spark, sf001), spend.hourly_spend_backfill(spark, sf001)):
        assert "ReadSchema: struct<data:string>" in plan_of(df)


def test_bank_decode_reads_only_what_it_uses(spark, sf001):
    plan = plan_of(bank.decoded_lines(spark, sf001))
    assert "ReadSchema: struct<line_id:bigint,file_name:string,line:string>" in plan
