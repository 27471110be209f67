"""Visitor operators on small made-up sessions with nulls, repeats and odd text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fennec.operators import sessions as S
from fennec.operators import visitors as V
from fennec.plans import visitors as plans
from fennec.sources.tables import WEB_SESSIONS

# Made-up sessions; the visitor ids belong to nobody.
ROWS = [
    # fullVisitorId, date, deviceCategory (None = null device record), country
    ("0001", "20240701", "desktop", "Finland"),
    ("0001", "20240701", "desktop", "Finland"),       # exact repeat
    ("0001", "20240702", "mobile", "Finland"),        # device switch
    ("1", "20240702", "mobile", "Curaçao"),           # differs from 0001 by leading zeros
    ("0002", "20240715", None, "Curacao"),            # null device
    (None, "20240715", "tablet", "Finland"),          # null visitor
    ("0003", "20240801", "tablet", None),             # null country
    ("0003", "20240801", "Mobile", "(not set)"),
]


def sessions(spark):
    rows = [(v, 1, 1, None, d, None if dev is None else (dev, None, None, None), ("Europe", c),
             (1, None, None, None, None, None), ("(direct)", "(none)", None), "Direct")
            for v, d, dev, c in ROWS]
    return spark.createDataFrame(rows, WEB_SESSIONS)


def collect(df, *cols):
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((x is not None, str(x)) for x in t))


def test_shard_scan_prefixes(spark):
    s = sessions(spark)
    assert V.shard_scan(s, "").count() == len(ROWS)
    assert V.shard_scan(s, "202407").count() == 6
    assert V.shard_scan(s, "2099").count() == 0
    parts = V.shard_scan(s, "2024070").count() + V.shard_scan(s, "2024071").count()
    assert parts == V.shard_scan(s, "202407").count()


def test_dimensions_keep_nulls_and_repeats(spark):
    dims = V.session_dimensions(sessions(spark))
    assert dims.columns == ["fullVisitorId", "date", "deviceCategory", "country"]
    assert dims.count() == len(ROWS)
    assert dims.where(F.col("deviceCategory").isNull()).count() == 1


def test_dimension_filter_exact_text_and_empty_lists(spark):
    dims = V.session_dimensions(sessions(spark))
    got = V.dimension_filter(dims, ["Curaçao", None], [])
    assert collect(got, "fullVisitorId") == [("1",)]
    assert V.dimension_filter(dims, [], []).count() == len(ROWS)
    assert V.dimension_filter(dims, [None], None).count() == 0


def test_distinct_counts_ignore_null_ids_and_repeats(spark):
    s = sessions(spark)
    assert V.distinct_visitors(s).first()[0] == 4
    by_country = dict(collect(V.distinct_visitors(V.session_dimensions(s), "country"),
                              "country", "number_of_visitors"))
    assert by_country["Finland"] == 1
    assert by_country[None] == 1
    assert V.distinct_visitors(s.limit(0)).first()[0] == 0


def test_dashboard_levels_and_empty_total(spark):
    dims = V.session_dimensions(sessions(spark))
    rows = collect(V.visitor_dashboard(dims), "level", "country", "deviceCategory", "number_of_visitors")
    assert ("total", None, None, 4) in rows
    assert ("country", None, None, 1) in rows          # null country, told apart by level
    assert ("device", None, None, 1) in rows            # null device record
    empty = V.visitor_dashboard(V.dimension_filter(dims, ["Nowhere"], []))
    assert [(r[0], r[1]) for r in empty.select("level", "number_of_visitors").collect()] == [("total", 0)]


def test_multi_device_law(spark):
    dims = V.session_dimensions(sessions(spark))
    multi = collect(V.multi_device_visitors(dims), "fullVisitorId", "n_device_categories", "device_categories")
    assert sorted(multi) == [("0001", 2, ["desktop", "mobile"]), ("0003", 2, ["Mobile", "tablet"])]
    per_device = V.distinct_visitors(dims.where(F.col("deviceCategory").isNotNull()), "deviceCategory")
    total_pairs = sum(r[1] for r in per_device.collect())
    with_device = dims.where(F.col("deviceCategory").isNotNull()).select("fullVisitorId").where(
        F.col("fullVisitorId").isNotNull()).distinct().count()
    assert total_pairs - with_device == sum(r[1] - 1 for r in multi)


def test_approx_within_bound(spark, sf001, sf01):
    for data in (sf001, sf01):
        approx = plans.visitors_approx_month(spark, data).first()[0]
        exact = V.distinct_visitors(V.shard_scan(plans._sessions(spark, data), "202407")).first()[0]
        assert abs(approx - exact) <= 0.05 * exact
        by_country = {r[0]: r[1] for r in plans.visitors_by_country_approx(spark, data).collect()}
        exact_c = {r[0]: r[1] for r in V.distinct_visitors(
            V.session_dimensions(plans._sessions(spark, data)), "country").collect()}
        for country, n in exact_c.items():
            assert abs(by_country[country] - n) <= 0.05 * n


def test_ten_shards_for_prefix(spark, sf001):
    days = plans.session_shard_scan(spark, sf001, "2024071").select("date").distinct().collect()
    assert sorted(r[0] for r in days) == [f"202407{d}" for d in range(10, 20)]


def test_shard_copy_is_idempotent(spark, sf001, scratch):
    target = f"{scratch}/copy"
    first = plans.session_shard_copy(spark, sf001, "20240710", "20240712", target).count()
    plans.session_shard_copy(spark, sf001, "20240710", "20240712", target)
    plans.session_shard_copy(spark, sf001, "20240801", "20240801", target)
    again = plans.session_shard_copy(spark, sf001, "20240710", "20240712", target)
    assert again.where(F.col("date") <= "20240712").count() == first
    assert again.where(F.col("date") == "20240801").count() > 0


def test_plan_prunes_columns_and_pushes_prefix(spark, sf001):
    df = plans.visitors_by_country(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(date,202407)" in plan
    assert "ReadSchema: struct<fullVisitorId:string,date:string,geoNetwork:struct<country:string>>" in plan
    assert "Python" not in plan


def test_estimates_of_small_groups_stay_close_and_ignore_partitioning(spark):
    from fennec.operators.visitors import approx_distinct_visitors

    # Made-up visitors: 2,000 groups of 15.
    rows = spark.range(30_000).selectExpr("id % 2000 AS g", "concat('v', id) AS fullVisitorId")
    one = {tuple(r) for r in approx_distinct_visitors(rows.coalesce(1), "g").collect()}
    assert one == {tuple(r) for r in approx_distinct_visitors(rows.repartition(7), "g").collect()}
    assert all(abs(n - 15) <= 0.75 for _, n in one)


def test_sessions_are_merged_with_one_exchange(spark):
    """Made-up parts: repeats, a session past midnight, unknown visitors, and a null record beside one of nulls."""
    t, none = dt.datetime(2024, 7, 1, 23, 50), (None, None, None, None)

    def part(visitor, visit, date, device, country, hits, channel, path=None):
        return (visitor, visit, 1, t, date, device, ("Europe", country), (1, hits, None, None, None, None),
                ("(direct)", "(none)", path), channel)

    rows = [part("a", 1, "20240702", ("mobile", None, None, None), "Aland", 2, "Direct"),
            part("a", 1, "20240701", none, "Finland", 3, "Social"),
            part("a", 1, "20240701", None, "Finland", 3, "Social"),           # no device record: another part
            part("a", 1, "20240701", None, "Finland", 3, "Social", "/p"),     # differs in the referral path alone
            part(None, 1, "20240701", None, None, None, "Direct"),
            part(None, 2, None, None, None, 1, None),
            part("", 1, "20240701", None, None, None, "Direct")]
    merged = S.merged_sessions(spark.createDataFrame(rows + rows[1:] + rows[:3], WEB_SESSIONS).repartition(5))
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    got = collect(merged, "fullVisitorId", "visitId", "first_date", "last_date", "n_parts", "channelGrouping", "country",
                  "deviceCategory", "hits", "revenue")
    assert got == [(None, 1, "20240701", "20240701", 1, "Direct", None, None, 0, 0),
                   (None, 2, None, None, 1, None, None, None, 1, 0),
                   ("", 1, "20240701", "20240701", 1, "Direct", None, None, 0, 0),
                   ("a", 1, "20240701", "20240702", 4, "Social", "Finland", None, 11, 0)]
    assert S.merged_sessions(spark.createDataFrame([], WEB_SESSIONS)).collect() == []
