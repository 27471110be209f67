"""Visitor queries over the ``web_sessions`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fennec.operators import sessions as S
from fennec.operators import visitors as V
from fennec.session import new_work_dir, query
from fennec.sources.shards import copy_shards, read_shards
from fennec.sources.tables import WEB_SESSIONS, read_table

DEFAULT_MONTH = "202407"


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_sessions")


@query
def session_shard_scan(spark: SparkSession, data_dir: str, prefix: str = DEFAULT_MONTH) -> DataFrame:
    """Every shard whose day starts with ``prefix``, all columns unchanged."""
    return V.shard_scan(_sessions(spark, data_dir), prefix)


@query
def session_shard_copy(spark: SparkSession, data_dir: str, lo: str = "20240701",
                       hi: str = "20240731", target: str | None = None) -> DataFrame:
    """Copy shard days [lo, hi] into a separate dataset and read the copy back."""
    target = target or new_work_dir(spark, "session_shard_copy")
    copy_shards(_sessions(spark, data_dir), target, lo, hi)
    return read_shards(spark, target, WEB_SESSIONS)


@query
def session_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor id, shard day, device category and country of every stored row."""
    return V.session_dimensions(_sessions(spark, data_dir))


@query
def sessions_in_date_range(spark: SparkSession, data_dir: str, lo: str = "20240710",
                           hi: str = "20240720") -> DataFrame:
    """Session dimension rows whose shard day lies in [lo, hi]."""
    return V.session_dimensions(V.shard_range(_sessions(spark, data_dir), lo, hi))


@query
def sessions_dimension_filter(spark: SparkSession, data_dir: str,
                              countries: Sequence[str] = ("Finland", "Curaçao", "(not set)"),
                              devices: Sequence[str] = ("mobile", "tablet")) -> DataFrame:
    """Session dimension rows with a chosen country and device category."""
    return V.dimension_filter(V.session_dimensions(_sessions(spark, data_dir)),
                              list(countries), list(devices))


@query
def visitor_day_dimensions(spark: SparkSession, data_dir: str, prefix: str = DEFAULT_MONTH) -> DataFrame:
    """Distinct (visitor, day, device category, country) combinations in the shards."""
    return V.session_dimensions(V.shard_scan(_sessions(spark, data_dir), prefix)).distinct()


@query
def visitors_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors over every shard."""
    return V.distinct_visitors(_sessions(spark, data_dir))


@query
def visitors_approx_month(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                          rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors in one month of shards (relative standard error ``rsd``)."""
    return V.approx_distinct_visitors(V.shard_scan(_sessions(spark, data_dir), month), rsd=rsd)


@query
def visitors_by_country(spark: SparkSession, data_dir: str, prefix: str = DEFAULT_MONTH) -> DataFrame:
    """Distinct visitors per country, largest first."""
    dims = V.session_dimensions(V.shard_scan(_sessions(spark, data_dir), prefix))
    return V.largest_first(V.distinct_visitors(dims, "country"), "number_of_visitors", "country")


@query
def visitors_by_device(spark: SparkSession, data_dir: str, prefix: str = DEFAULT_MONTH) -> DataFrame:
    """Distinct visitors per device category, largest first."""
    dims = V.session_dimensions(V.shard_scan(_sessions(spark, data_dir), prefix))
    return V.largest_first(V.distinct_visitors(dims, "deviceCategory"), "number_of_visitors",
                           "deviceCategory")


@query
def visitors_by_country_device(spark: SparkSession, data_dir: str, prefix: str = DEFAULT_MONTH) -> DataFrame:
    """Distinct visitors per (country, device category) pair."""
    dims = V.session_dimensions(V.shard_scan(_sessions(spark, data_dir), prefix))
    return V.distinct_visitors(dims, "country", "deviceCategory")


@query
def visitors_by_country_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per country over every shard (relative standard error ``rsd``)."""
    dims = V.session_dimensions(_sessions(spark, data_dir))
    return V.approx_distinct_visitors(dims, "country", rsd=rsd)


@query
def visitor_dashboard(spark: SparkSession, data_dir: str, lo: str = "20240701", hi: str = "20240731",
                      countries: Sequence[str] = (), devices: Sequence[str] = ()) -> DataFrame:
    """Dashboard figures: total, per-country and per-device visitors under the filters."""
    dims = V.session_dimensions(V.shard_range(_sessions(spark, data_dir), lo, hi))
    dims = V.dimension_filter(dims, list(countries), list(devices))
    return V.visitor_dashboard(dims)


@query
def daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors and stored rows for each shard day."""
    return V.daily_visitors(_sessions(spark, data_dir))


@query
def monthly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors for each month of shards."""
    return V.monthly_visitors(_sessions(spark, data_dir))


@query
def multi_device_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors seen with more than one device category."""
    return V.multi_device_visitors(V.session_dimensions(_sessions(spark, data_dir)))


@query
def visitors_by_channel(spark: SparkSession, data_dir: str, prefix: str = DEFAULT_MONTH) -> DataFrame:
    """Distinct visitors per channel grouping over the shards, largest first."""
    rows = V.shard_scan(_sessions(spark, data_dir), prefix).select("channelGrouping", V.VISITOR)
    return V.largest_first(V.distinct_visitors(rows, "channelGrouping"), "number_of_visitors", "channelGrouping")


@query
def session_totals_by_country(spark: SparkSession, data_dir: str, prefix: str = DEFAULT_MONTH) -> DataFrame:
    """Sessions, pageviews, transactions and revenue per country, exact repeats removed."""
    rows = V.shard_scan(_sessions(spark, data_dir), prefix)
    return V.session_totals(rows.withColumn("country", rows["geoNetwork.country"]), "country")


@query
def sessions_merged(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The clean session table, written to ``target`` (a new folder) and read back."""
    target = target or f"{new_work_dir(spark, 'sessions_merged')}/sessions"
    S.merged_sessions(_sessions(spark, data_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


@query
def revenue_by_last_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and revenue by the channel that last brought the buyer to the shop."""
    return S.revenue_by_last_channel(_sessions(spark, data_dir))


@query
def purchase_channel_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequences of channels through which visitors came to a purchase, and what each earned."""
    return S.purchase_paths(sessions_merged(spark, data_dir))


@query
def visitor_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors by the week they were first seen, and how many return in each later week."""
    return S.weekly_retention(_sessions(spark, data_dir))


# Plain-SQL statements of the same results (views named after the tables),
# with the default parameters written in.

_DIMS = ("SELECT fullVisitorId, date, device.deviceCategory AS deviceCategory, "
         "geoNetwork.country AS country FROM web_sessions")

SESSION_DIMENSIONS_SQL = _DIMS

_SESSION_COLUMNS = ("fullVisitorId, visitId, visitNumber, timezone('UTC', visitStartTime) AS visitStartTime, "
                    "date, device, geoNetwork, totals, trafficSource, channelGrouping")

SESSION_SHARD_SCAN_SQL = f"SELECT {_SESSION_COLUMNS} FROM web_sessions WHERE starts_with(date, '202407')"

SESSION_SHARD_COPY_SQL = (f"SELECT {_SESSION_COLUMNS} FROM web_sessions "
                          "WHERE date BETWEEN '20240701' AND '20240731'")

SESSIONS_IN_DATE_RANGE_SQL = f"SELECT * FROM ({_DIMS}) WHERE date BETWEEN '20240710' AND '20240720'"

SESSIONS_DIMENSION_FILTER_SQL = (
    f"SELECT * FROM ({_DIMS}) WHERE country IN ('Finland', 'Curaçao', '(not set)') "
    "AND deviceCategory IN ('mobile', 'tablet')")

VISITOR_DAY_DIMENSIONS_SQL = f"SELECT DISTINCT * FROM ({_DIMS}) WHERE starts_with(date, '202407')"

VISITORS_TOTAL_SQL = "SELECT count(DISTINCT fullVisitorId) AS number_of_visitors FROM web_sessions"

VISITORS_BY_COUNTRY_SQL = (
    f"SELECT country, count(DISTINCT fullVisitorId) AS number_of_visitors FROM ({_DIMS}) "
    "WHERE starts_with(date, '202407') GROUP BY country ORDER BY number_of_visitors DESC")

VISITORS_BY_DEVICE_SQL = (
    f"SELECT deviceCategory, count(DISTINCT fullVisitorId) AS number_of_visitors FROM ({_DIMS}) "
    "WHERE starts_with(date, '202407') GROUP BY deviceCategory ORDER BY number_of_visitors DESC")

VISITORS_BY_COUNTRY_DEVICE_SQL = (
    f"SELECT country, deviceCategory, count(DISTINCT fullVisitorId) AS number_of_visitors "
    f"FROM ({_DIMS}) WHERE starts_with(date, '202407') GROUP BY country, deviceCategory")

VISITOR_DASHBOARD_SQL = f"""
WITH d AS (SELECT * FROM ({_DIMS}) WHERE date BETWEEN '20240701' AND '20240731')
SELECT 'total' AS level, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS deviceCategory,
       count(DISTINCT fullVisitorId) AS number_of_visitors FROM d
UNION ALL
SELECT 'country', country, NULL, count(DISTINCT fullVisitorId) FROM d GROUP BY country
UNION ALL
SELECT 'device', NULL, deviceCategory, count(DISTINCT fullVisitorId) FROM d GROUP BY deviceCategory
"""

DAILY_VISITORS_SQL = (
    "SELECT date, count(DISTINCT fullVisitorId) AS number_of_visitors, count(*) AS session_rows "
    "FROM web_sessions GROUP BY date")

MONTHLY_VISITORS_SQL = (
    "SELECT substr(date, 1, 6) AS month, count(DISTINCT fullVisitorId) AS number_of_visitors "
    "FROM web_sessions GROUP BY 1")

MULTI_DEVICE_VISITORS_SQL = f"""
SELECT fullVisitorId, count(*) AS n_device_categories,
       list_sort(list(deviceCategory)) AS device_categories
FROM (SELECT DISTINCT fullVisitorId, deviceCategory FROM ({_DIMS})
      WHERE fullVisitorId IS NOT NULL AND deviceCategory IS NOT NULL)
GROUP BY fullVisitorId HAVING count(*) >= 2
"""

VISITORS_BY_CHANNEL_SQL = (
    "SELECT channelGrouping, count(DISTINCT fullVisitorId) AS number_of_visitors FROM web_sessions "
    "WHERE starts_with(date, '202407') GROUP BY channelGrouping ORDER BY number_of_visitors DESC")

SESSION_TOTALS_BY_COUNTRY_SQL = """
SELECT country, count(*) AS sessions, sum(pageviews) AS pageviews, sum(transactions) AS transactions,
       sum(revenue) AS revenue
FROM (SELECT DISTINCT fullVisitorId, visitId, visitStartTime, date, geoNetwork.country AS country,
             totals.pageviews AS pageviews, totals.transactions AS transactions,
             totals.totalTransactionRevenue AS revenue
      FROM web_sessions WHERE starts_with(date, '202407'))
GROUP BY country
"""

SESSIONS_MERGED_SQL = """
WITH parts AS (SELECT DISTINCT * FROM web_sessions), dated AS (
  SELECT *, min(date) OVER (PARTITION BY fullVisitorId, visitId, visitStartTime) AS first_date FROM parts)
SELECT fullVisitorId, visitId, timezone('UTC', visitStartTime) AS visitStartTime, first_date, max(date) AS last_date,
       count(*) AS n_parts,
       min(channelGrouping) FILTER (WHERE date = first_date) AS channelGrouping,
       min(geoNetwork.country) FILTER (WHERE date = first_date) AS country,
       min(device.deviceCategory) FILTER (WHERE date = first_date) AS deviceCategory,
       CAST(coalesce(sum(totals.hits), 0) AS BIGINT) AS hits,
       CAST(coalesce(sum(totals.pageviews), 0) AS BIGINT) AS pageviews,
       CAST(coalesce(sum(totals.timeOnSite), 0) AS BIGINT) AS timeOnSite,
       CAST(coalesce(sum(totals.transactions), 0) AS BIGINT) AS transactions,
       CAST(coalesce(sum(totals.totalTransactionRevenue), 0) AS BIGINT) AS revenue
FROM dated GROUP BY fullVisitorId, visitId, visitStartTime, first_date
"""

REVENUE_BY_LAST_CHANNEL_SQL = """
WITH parts AS (SELECT DISTINCT * FROM web_sessions),
visits AS (SELECT fullVisitorId, visitStartTime, min(channelGrouping) AS channel FROM parts
           WHERE channelGrouping <> 'Direct' GROUP BY 1, 2),
purchases AS (SELECT * FROM parts WHERE totals.transactions > 0)
SELECT CASE WHEN p.channelGrouping = 'Direct' THEN coalesce(v.channel, 'Direct') ELSE p.channelGrouping END
         AS channelGrouping,
       CAST(sum(p.totals.transactions) AS BIGINT) AS transactions,
       CAST(coalesce(sum(p.totals.totalTransactionRevenue), 0) AS BIGINT) AS revenue
FROM purchases p ASOF LEFT JOIN visits v
  ON p.fullVisitorId = v.fullVisitorId AND p.visitStartTime >= v.visitStartTime
GROUP BY 1
"""

VISITOR_RETENTION_WEEKLY_SQL = """
WITH seen AS (SELECT DISTINCT fullVisitorId, CAST(date_trunc('week', strptime(date, '%Y%m%d')) AS DATE) AS week
              FROM web_sessions WHERE fullVisitorId IS NOT NULL),
firsts AS (SELECT *, min(week) OVER (PARTITION BY fullVisitorId) AS first_week FROM seen),
counts AS (SELECT first_week, CAST(date_diff('day', first_week, week) / 7 AS INTEGER) AS weeks_later,
                  count(*) AS n_visitors FROM firsts GROUP BY 1, 2)
SELECT *, max(n_visitors) FILTER (WHERE weeks_later = 0) OVER (PARTITION BY first_week) AS n_first FROM counts
"""

PURCHASE_CHANNEL_PATHS_SQL = f"""
WITH sessions AS ({SESSIONS_MERGED_SQL}),
numbered AS (
  SELECT *, coalesce(count(*) FILTER (WHERE transactions > 0) OVER (
    PARTITION BY fullVisitorId ORDER BY visitStartTime, visitId
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS journey
  FROM sessions WHERE fullVisitorId IS NOT NULL),
steps AS (
  SELECT *, lag(channelGrouping) OVER (PARTITION BY fullVisitorId, journey ORDER BY visitStartTime, visitId) AS previous
  FROM numbered),
paths AS (
  SELECT string_agg(channelGrouping, ' > ' ORDER BY visitStartTime, visitId)
           FILTER (WHERE previous IS DISTINCT FROM channelGrouping) AS path,
         sum(revenue) FILTER (WHERE transactions > 0) AS revenue
  FROM steps GROUP BY fullVisitorId, journey HAVING max(transactions) > 0
  UNION ALL SELECT channelGrouping, revenue FROM sessions WHERE fullVisitorId IS NULL AND transactions > 0)
SELECT path, count(*) AS purchases, CAST(sum(revenue) AS BIGINT) AS revenue FROM paths GROUP BY path
"""
