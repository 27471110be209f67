"""Distinct-visitor analysis over nested, date-sharded web sessions.

A visitor is a non-null ``fullVisitorId`` compared as exact text (leading zeros
count). Distinct counts never add up across groups, since one visitor can appear
under several countries or devices, so every breakdown is counted on its own.

Scale notes. ``count_distinct`` plans as a two-phase aggregation: rows are first
reduced map-side to distinct (group, visitor) pairs and shuffled on both, so a
visitor holding a large share of all rows (a crawler) collapses to one row per map
task before any exchange and cannot skew a reducer. Shard filters on the ``date``
text reach the scan as ``StringStartsWith``/range predicates (partition pruning
when the sessions are stored partitioned by ``date``).
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VISITOR = "fullVisitorId"


def shard_scan(sessions: DataFrame, prefix: str = "") -> DataFrame:
    """Rows of every daily shard whose day text starts with ``prefix``; '' keeps all."""
    if not prefix:
        return sessions
    return sessions.where(F.col("date").startswith(str(prefix)))


def shard_range(sessions: DataFrame, lo: str, hi: str) -> DataFrame:
    """Rows whose shard day lies in [lo, hi] by text comparison, both ends included."""
    return sessions.where((F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(hi)))


def session_dimensions(sessions: DataFrame) -> DataFrame:
    """Visitor id, shard day, device category and country, named by their leaf fields.

    Only these four leaves are read, so Parquet scans just those nested columns.
    A null device record gives a null category.
    """
    return sessions.select(
        F.col("fullVisitorId"),
        F.col("date"),
        F.col("device.deviceCategory").alias("deviceCategory"),
        F.col("geoNetwork.country").alias("country"),
    )


def _in_values(column: str, values: list[str] | None) -> Column | None:
    if not values:
        return None
    chosen = [v for v in values if v is not None]
    if not chosen:
        return F.lit(False)
    return F.col(column).isin(chosen)


def dimension_filter(dims: DataFrame, countries: Iterable[str] | None = None,
                     devices: Iterable[str] | None = None) -> DataFrame:
    """Keep rows whose country and device category are among the chosen values.

    An empty (or missing) choice places no condition on that dimension. Matching
    is exact text; a null value never matches, and a null inside a list matches
    nothing.
    """
    for column, values in (("country", countries), ("deviceCategory", devices)):
        values = list(values) if values is not None else None
        cond = _in_values(column, values)
        if cond is not None:
            dims = dims.where(cond)
    return dims


def distinct_visitors(df: DataFrame, *by: str, alias: str = "number_of_visitors") -> DataFrame:
    """Exact distinct non-null visitors per group (one row when no group is given)."""
    agg = F.count_distinct(F.col(VISITOR)).alias(alias)
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)


def approx_distinct_visitors(df: DataFrame, *by: str, rsd: float = 0.01,
                             alias: str = "approx_visitors") -> DataFrame:
    """HyperLogLog estimate of distinct visitors per group, as a double.

    With ``rsd=0.01`` a sketch has 2^14 registers, so a 5% bound is several standard
    errors wide; groups of a few visitors are counted exactly. Every estimate comes
    from a union of four sketches, one for each hashed quarter of the visitors, so it
    does not depend on how the rows were partitioned.
    """
    size = max(4, min(21, math.ceil(2 * math.log2(1.04 / rsd))))
    quarter = F.pmod(F.xxhash64(VISITOR), F.lit(4)).alias("quarter")
    sketches = df.groupBy(*by, quarter).agg(F.hll_sketch_agg(VISITOR, size).alias("sketch"))
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).cast("double").alias(alias)
    return sketches.groupBy(*by).agg(estimate) if by else sketches.agg(estimate)


def largest_first(df: DataFrame, metric: str, *tie_keys: str) -> DataFrame:
    """Full descending sort on a metric; ties broken by the keys for a stable order."""
    return df.orderBy(F.col(metric).desc(), *[F.col(k).asc_nulls_first() for k in tie_keys])


def visitor_dashboard(dims: DataFrame) -> DataFrame:
    """Total, per-country and per-device distinct visitors in one result.

    Rows carry ``level`` (total, country, device) so a null country or category
    stays a group of its own, distinct from the total. One scan feeds all three
    levels: each row is repeated once per level (in memory, before any exchange),
    reduced map-side to distinct (level, key, visitor) and shuffled once. The
    total row is present with 0 even when no rows pass the filters.
    """
    none = F.lit(None).cast("string")
    levels = F.array(
        F.struct(F.lit("total").alias("level"), none.alias("country"), none.alias("deviceCategory")),
        F.struct(F.lit("country").alias("level"), F.col("country"), none.alias("deviceCategory")),
        F.struct(F.lit("device").alias("level"), none.alias("country"), F.col("deviceCategory")))
    expanded = dims.select(F.explode(levels).alias("g"), F.col(VISITOR)).select("g.*", VISITOR)
    # One row with no visitor keeps the total group present (count 0) on empty input.
    anchor = dims.sparkSession.createDataFrame(
        [("total", None, None, None)], "level string, country string, deviceCategory string, fullVisitorId string")
    return distinct_visitors(expanded.unionByName(anchor), "level", "country", "deviceCategory")


def daily_visitors(sessions: DataFrame) -> DataFrame:
    """Distinct visitors and stored rows for each shard day."""
    return sessions.groupBy("date").agg(
        F.count_distinct(F.col(VISITOR)).alias("number_of_visitors"),
        F.count(F.lit(1)).alias("session_rows"))


def monthly_visitors(sessions: DataFrame) -> DataFrame:
    """Distinct visitors per calendar month of shards (first six characters of the day)."""
    return distinct_visitors(sessions.select(F.substring("date", 1, 6).alias("month"), VISITOR),
                             "month")


def multi_device_visitors(dims: DataFrame) -> DataFrame:
    """Visitors seen with two or more distinct non-null device categories.

    Pairs (visitor, category) are made distinct first, so each visitor's list holds
    at most one entry per category however many rows the visitor has.
    """
    pairs = (dims.where(F.col(VISITOR).isNotNull() & F.col("deviceCategory").isNotNull())
             .select(VISITOR, "deviceCategory").distinct())
    return (pairs.groupBy(VISITOR)
            .agg(F.count(F.lit(1)).alias("n_device_categories"),
                 F.array_sort(F.collect_list("deviceCategory")).alias("device_categories"))
            .where(F.col("n_device_categories") >= 2))


SESSION_KEY = ["fullVisitorId", "visitId", "visitStartTime", "date"]


def session_totals(sessions: DataFrame, *by: str) -> DataFrame:
    """Sessions, pageviews, transactions and revenue (millionths, as decimal) per group.

    Exact repeats of exported rows count once: rows are reduced to the session
    key, the grouping columns and the totals used here, and identical ones are
    dropped (map-side first, so a heavily repeated row never reaches a reducer
    more than once per task). Rows that share a session key but differ in their
    totals - a continuation in the next shard, or sessions whose visitor id was
    lost - all count. Selecting the few columns first keeps long text such as
    referral paths out of the shuffle.
    """
    rows = sessions.select(*SESSION_KEY, *by,
                           F.col("totals.pageviews").alias("pageviews"),
                           F.col("totals.transactions").alias("transactions"),
                           F.col("totals.totalTransactionRevenue").alias("revenue")).distinct()
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("pageviews").alias("pageviews"),
        F.sum("transactions").alias("transactions"),
        # Millionths of currency: a sum over billions of sessions can pass 2^63.
        F.sum(F.col("revenue").cast("decimal(38,0)")).alias("revenue"))
