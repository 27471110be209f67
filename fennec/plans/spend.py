"""Spend queries over the ``spend_messages`` (and ``schedule_runs``) tables.

Queries that only read compute straight from the messages. Queries that write
(exports, entity stores, merges) put their output in a fresh folder under the
checkpoint root unless a location is given, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fennec.functions import clock
from fennec.functions.places import CITIES
from fennec.operators import schedule as S
from fennec.operators import spend as P
from fennec.session import new_work_dir, query
from fennec.sources import csv_export, entity_store
from fennec.sources.tables import read_table

DEFAULT_AS_OF = "2025-01-15 12:30:00"

SPEND_TABLE_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("location", T.StringType()),
    T.StructField("spend", T.LongType()),
])


def _parsed(spark: SparkSession, data_dir: str, zone: str | None = None) -> DataFrame:
    clock.require_utc(spark)
    messages = read_table(spark, data_dir, "spend_messages")
    return P.parse_messages(messages, zone)


def _spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.spend_rows(_parsed(spark, data_dir))


@query
def spend_payload_decode(spark: SparkSession, data_dir: str, zone: str | None = None,
                         strict: bool = False) -> DataFrame:
    """Valid messages decoded into typed rows, wall time read at +02:00 (or in ``zone``).

    With ``strict`` the job fails on the first invalid message instead of setting
    it aside (checked with one pass that stops at the first reject).
    """
    parsed = _parsed(spark, data_dir, zone=zone)
    if strict:
        bad = P.rejects(parsed).limit(1).collect()
        if bad:
            raise ValueError(f"invalid spend message {bad[0]['message_id']}: {bad[0]['reason']}")
    return P.decoded(parsed)


@query
def spend_payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be decoded, with the first reason each fails."""
    return P.rejects(_parsed(spark, data_dir))


@query
def spend_rejects_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per publish date and reason, to watch payload quality."""
    return P.rejects_daily(P.rejects(_parsed(spark, data_dir)))


@query
def spend_local_time_zoned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid payload's wall time read at +02:00 and in the Helsinki zone."""
    return P.local_time_zoned(_parsed(spark, data_dir))


@query
def spend_at_hour_of_day(spark: SparkSession, data_dir: str, h: int = 12) -> DataFrame:
    """Spend rows whose UTC hour of day is ``h``, on any date."""
    return P.at_hour_of_day(_spend(spark, data_dir), h)


@query
def hourly_spend_rollup(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per-location totals for the run's hour of day over all dates, stamped with the run."""
    return P.hourly_rollup(_spend(spark, data_dir), as_of)


@query
def hourly_spend_rollup_same_day(spark: SparkSession, data_dir: str,
                                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per-location totals for the run's own UTC date and hour."""
    return P.hourly_rollup(_spend(spark, data_dir), as_of, same_day=True)


@query
def hourly_spend_backfill(spark: SparkSession, data_dir: str, start: str | None = None,
                          end: str | None = None) -> DataFrame:
    """Totals for every UTC date, hour and location with rows in [start, end)."""
    return P.hourly_totals(P.in_time_range(_spend(spark, data_dir), start, end))


@query
def spend_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and message counts per UTC hour of day and location."""
    return P.hour_profile(_spend(spark, data_dir))


@query
def daily_spend_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and message counts per UTC date and location."""
    return P.daily_by_location(_spend(spark, data_dir))


@query
def late_spend_messages(spark: SparkSession, data_dir: str, threshold: int = 600) -> DataFrame:
    """Messages published more than ``threshold`` seconds after their true Helsinki time."""
    return P.late_messages(_parsed(spark, data_dir), threshold)


@query
def hourly_spend_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours whose spend was incomplete when their run began: each location's total then and now."""
    return S.hourly_corrections(P.decoded(_parsed(spark, data_dir, clock.PRODUCER_ZONE)),
                                read_table(spark, data_dir, "schedule_runs"))


@query
def spend_clean_table(spark: SparkSession, data_dir: str, resend_seconds: int = 10,
                      target: str | None = None) -> DataFrame:
    """The clean spend table, written to ``target`` (a new folder) and read back."""
    target = target or f"{new_work_dir(spark, 'spend_clean_table')}/spend"
    rows = P.clean_messages(_parsed(spark, data_dir, clock.PRODUCER_ZONE), resend_seconds)
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


@query
def spend_replay_messages(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Spend rows rendered back into JSON messages and written where a stream can read them."""
    target = target or new_work_dir(spark, "spend_replay_messages")
    P.replay_messages(P.decoded(_parsed(spark, data_dir))).write.mode("errorifexists").parquet(target)
    return spark.read.schema("source_message_id string, data string").parquet(target)


@query
def spend_csv_export(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Export the whole spend table as CSV with a header, then read the export back."""
    location = location or new_work_dir(spark, "spend_csv_export")
    csv_export.export_csv(_spend(spark, data_dir), location)
    return csv_export.read_csv_export(spark, location, SPEND_TABLE_SCHEMA)


@query
def hourly_spend_entities(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                          store: str | None = None) -> DataFrame:
    """Run the hourly rollup at ``as_of`` and save it as keyed entities; read them back.

    The rollup runs from its SQL statement, whose result feeds the entity writer.
    """
    store = store or new_work_dir(spark, "hourly_spend_entities")
    entities = P.as_entities(P.hourly_rollup_sql(_spend(spark, data_dir), as_of))
    entity_store.upsert_entities(spark, entities, store)
    run = clock.to_utc(as_of)
    return (entity_store.read_entities(spark, store)
            .where((F.col("kind") == P.ENTITY_KIND) & (F.col("date") == F.lit(run.date()))
                   & (F.col("hour") == F.lit(run.hour))))


@query
def materialize_spend_table(spark: SparkSession, data_dir: str, path: str,
                            with_publish_time: bool = False) -> DataFrame:
    """Decode the messages once into a Parquet spend table partitioned by UTC event date.

    Later jobs read the table instead of re-parsing JSON, and date filters prune
    its partitions. Messages arrive roughly in time order, so each task writes files
    for few dates.
    """
    clock.require_utc(spark)
    messages = read_table(spark, data_dir, "spend_messages")
    rows = P.decoded(P.parse_messages(messages))
    cols = ["timestamp", "location", "spend"] + (["publish_time"] if with_publish_time else [])
    rows = rows.select(*cols, F.to_date("timestamp").alias("event_date"))
    rows.write.mode("errorifexists").partitionBy("event_date").parquet(path)
    return spark.read.parquet(path)


def upsert_hourly_window(spark: SparkSession, spend: DataFrame, store: str,
                         start: str | dt.datetime, end: str | dt.datetime) -> None:
    """Merge the hourly totals of event-time window [start, end) into the keyed table.

    The window is widened to whole hours, so each hour's total is complete.
    """
    lo = clock.to_utc(start).replace(minute=0, second=0, microsecond=0)
    hi_raw = clock.to_utc(end)
    hi = hi_raw.replace(minute=0, second=0, microsecond=0)
    if hi < hi_raw:
        hi += dt.timedelta(hours=1)
    rows = spend
    if "event_date" in spend.columns:
        rows = rows.where((F.col("event_date") >= F.lit(lo.date())) & (F.col("event_date") <= F.lit(hi.date())))
    totals = P.hourly_totals(P.in_time_range(rows, lo, hi))
    entity_store.upsert_entities(spark, P.as_entities(totals), store)


def upsert_windows(spend: DataFrame) -> list[tuple[dt.datetime, dt.datetime]]:
    """Overlapping windows, out of order and one repeated, that cover every row of ``spend``."""
    low, high = spend.agg(F.min("event_date"), F.max("event_date")).first()
    if low is None:
        return []
    start = dt.datetime.combine(low, dt.time())
    days = (high - low).days + 1
    at = lambda part: start + dt.timedelta(days=-(-days * part // 4))
    return [(at(2), at(4)), (at(0), at(1)), (at(1), at(3)), (at(0), at(1))]


@query
def hourly_spend_upsert(spark: SparkSession, data_dir: str,
                        windows: Sequence[tuple[str, str]] | None = None,
                        store: str | None = None) -> DataFrame:
    """Merge hourly totals into a keyed table window by window; read the table back.

    Without ``windows``, they are taken from the data and cover all of it.
    """
    work = new_work_dir(spark, "hourly_spend_upsert")
    store = store or f"{work}/store"
    spend = materialize_spend_table(spark, data_dir, f"{work}/spend_table")
    for start, end in upsert_windows(spend) if windows is None else windows:
        upsert_hourly_window(spark, spend, store, start, end)
    return entity_store.read_entities(spark, store)


@query
def scheduled_hourly_transfer(spark: SparkSession, data_dir: str, store: str | None = None,
                              export_location: str | None = None) -> DataFrame:
    """Replay the hourly schedule: each successful rollup attempt's rows from the data it saw.

    The entities each run wrote go to the keyed store, where a later attempt for the same
    hour replaces an earlier one. The spend table is exported as CSV as of each successful
    export attempt, every row written once; ``csv_export.read_export_as_of`` reads the export
    of an attempt by the moment it started.
    """
    work = new_work_dir(spark, "scheduled_hourly_transfer")
    store = store or f"{work}/store"
    export_location = export_location or f"{work}/export"
    spend = materialize_spend_table(spark, data_dir, f"{work}/spend_table", with_publish_time=True)
    runs = read_table(spark, data_dir, "schedule_runs")
    try:
        return _rollup_runs(spark, spend, runs, store, f"{work}/result")
    finally:  # the export is a task of its own
        exported = S.first_exported(spend.select("timestamp", "location", "spend", "publish_time"), runs)
        csv_export.export_history(exported.drop("publish_time"), export_location, "since")


def _rollup_runs(spark: SparkSession, spend: DataFrame, runs: DataFrame, store: str, path: str) -> DataFrame:
    """The rows of all rollup attempts, kept in ``path``; the last ones for each hour go to the store."""
    result = S.replay_hourly_rollups(spend, runs)
    result.write.mode("errorifexists").parquet(path)
    result = spark.read.schema(result.schema).parquet(path)
    latest = (result.join(runs.select("run_id", "started_at"), "run_id")
              .withColumn("_k", P.entity_key(F.lit(P.ENTITY_KIND), F.col("date"), F.col("hour"), F.col("location"))))
    w = Window.partitionBy("_k").orderBy(F.col("started_at").desc(), F.col("run_id").desc())
    final = latest.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    entity_store.upsert_entities(spark, P.as_entities(final.select("date", "hour", "location", "total_spend")), store)
    return result


# Plain-SQL statements of the same results (DuckDB, views named after the tables).

SPEND_DECODE_CTE = r"""
WITH raw AS (
  SELECT message_id, timezone('UTC', publish_time) AS publish_time, data, json_valid(data) AS j
  FROM spend_messages
), typed AS (
  SELECT *,
    CASE WHEN j THEN json_type(data) END AS t,
    CASE WHEN j THEN json_type(data, '$.timestamp') END AS t_ts,
    CASE WHEN j THEN json_type(data, '$.spend') END AS t_spend,
    CASE WHEN j THEN json_type(data, '$.location') END AS t_loc,
    CASE WHEN j THEN data ->> '$.timestamp' END AS ts_text
  FROM raw
), checked AS (
  SELECT *, CASE
    WHEN NOT j THEN 'malformed_json'
    WHEN t <> 'OBJECT' THEN 'not_object'
    WHEN t_ts IS DISTINCT FROM 'VARCHAR'
      OR NOT regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      OR try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_timestamp'
    WHEN t_spend IS NOT NULL AND t_spend <> 'NULL'
      AND NOT (t_spend IN ('BIGINT', 'UBIGINT') AND TRY_CAST(data ->> '$.spend' AS BIGINT) IS NOT NULL)
      THEN 'bad_spend'
    WHEN t_loc IS NOT NULL AND t_loc NOT IN ('NULL', 'VARCHAR') THEN 'bad_location'
  END AS reason FROM typed
), decoded AS (
  SELECT message_id, publish_time, ts_text AS local_time,
         CAST(try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS wall,
         CAST(try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) - INTERVAL 2 HOUR AS timestamp,
         data ->> '$.location' AS location,
         CAST(data ->> '$.spend' AS BIGINT) AS spend
  FROM checked WHERE reason IS NULL
), spend AS (SELECT timestamp, location, spend FROM decoded)
"""

SPEND_PAYLOAD_DECODE_SQL = SPEND_DECODE_CTE + """
SELECT message_id, publish_time, timestamp, location, spend FROM decoded"""

SPEND_PAYLOAD_REJECTS_SQL = SPEND_DECODE_CTE + """
SELECT message_id, publish_time, data, reason FROM checked WHERE reason IS NOT NULL"""

# Helsinki wall time to an instant: the earlier of two readings in the repeated
# autumn hour, the +02:00 reading (moved forward) in the skipped spring hour.
_ZONED = ("CASE WHEN timezone('Europe/Helsinki', timezone('UTC', wall - INTERVAL 3 HOUR)) = wall "
          "THEN wall - INTERVAL 3 HOUR ELSE wall - INTERVAL 2 HOUR END")

SPEND_LOCAL_TIME_ZONED_SQL = SPEND_DECODE_CTE + f"""
SELECT message_id, local_time, timestamp AS offset_timestamp, {_ZONED} AS zoned_timestamp FROM decoded"""

SPEND_AT_HOUR_OF_DAY_SQL = SPEND_DECODE_CTE + """
SELECT * FROM spend WHERE hour(timestamp) = 12"""

HOURLY_SPEND_ROLLUP_SQL = SPEND_DECODE_CTE + """
SELECT DATE '2025-01-15' AS date, CAST(12 AS BIGINT) AS hour, location,
       CAST(sum(spend) AS BIGINT) AS total_spend
FROM spend WHERE hour(timestamp) = 12 GROUP BY location"""

HOURLY_SPEND_ROLLUP_SAME_DAY_SQL = SPEND_DECODE_CTE + """
SELECT DATE '2025-01-15' AS date, CAST(12 AS BIGINT) AS hour, location,
       CAST(sum(spend) AS BIGINT) AS total_spend
FROM spend WHERE timestamp >= TIMESTAMP '2025-01-15 12:00:00' AND timestamp < TIMESTAMP '2025-01-15 13:00:00'
GROUP BY location"""

HOURLY_SPEND_BACKFILL_SQL = SPEND_DECODE_CTE + """
SELECT CAST(timestamp AS DATE) AS date, CAST(hour(timestamp) AS BIGINT) AS hour, location,
       CAST(sum(spend) AS BIGINT) AS total_spend
FROM spend GROUP BY 1, 2, 3"""

SPEND_HOUR_PROFILE_SQL = SPEND_DECODE_CTE + """
SELECT CAST(hour(timestamp) AS BIGINT) AS hour, location, CAST(sum(spend) AS BIGINT) AS total_spend,
       count(*) AS n_messages
FROM spend GROUP BY 1, 2"""

DAILY_SPEND_BY_LOCATION_SQL = SPEND_DECODE_CTE + """
SELECT CAST(timestamp AS DATE) AS date, location, CAST(sum(spend) AS BIGINT) AS total_spend,
       count(*) AS n_messages
FROM spend GROUP BY 1, 2"""

LATE_SPEND_MESSAGES_SQL = SPEND_DECODE_CTE + f"""
SELECT DISTINCT message_id, publish_time, event_time, lag_seconds FROM (
  SELECT message_id, publish_time, {_ZONED} AS event_time,
         CAST(floor((epoch_us(publish_time) - epoch_us({_ZONED})) / 1000000) AS BIGINT)
           AS lag_seconds
  FROM decoded)
WHERE lag_seconds > 600"""

HOURLY_SPEND_CORRECTIONS_SQL = SPEND_DECODE_CTE + f"""
, runs AS (
  SELECT timezone('UTC', scheduled_for) - INTERVAL 1 HOUR AS hour_start, run_id,
         timezone('UTC', started_at) AS started_at
  FROM schedule_runs WHERE task_id = 'rollup_to_entities' AND state = 'success'
  QUALIFY row_number() OVER (PARTITION BY scheduled_for ORDER BY started_at DESC, run_id DESC) = 1),
messages AS (SELECT DISTINCT message_id, publish_time, {_ZONED} AS event_time, location, spend FROM decoded)
SELECT run_id, hour_start, location,
       CAST(coalesce(sum(spend) FILTER (WHERE publish_time <= started_at), 0) AS BIGINT) AS spend_at_run,
       CAST(coalesce(sum(spend), 0) AS BIGINT) AS spend_now,
       count(*) FILTER (WHERE publish_time > started_at) AS n_late
FROM messages JOIN runs ON event_time >= hour_start AND event_time < hour_start + INTERVAL 1 HOUR
GROUP BY 1, 2, 3 HAVING n_late > 0"""

SPEND_CLEAN_TABLE_SQL = SPEND_DECODE_CTE + f"""
, once AS (
  SELECT DISTINCT message_id, d.publish_time, data, {_ZONED} AS event_time, location, spend
  FROM decoded d JOIN (SELECT DISTINCT message_id, data FROM spend_messages) USING (message_id)),
cities AS (SELECT unnest({list(CITIES)}) AS city)
SELECT message_id, event_time, location, city, spend,
       coalesce(publish_time - lag(publish_time) OVER (PARTITION BY data ORDER BY publish_time, message_id)
                <= INTERVAL 10 SECOND, false) AS likely_resend
FROM once LEFT JOIN cities ON lower(city) = lower(regexp_replace(
  regexp_replace(strip_accents(location), '\\p{{Cf}}', '', 'g'), '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))"""

SPEND_CSV_EXPORT_SQL = SPEND_DECODE_CTE + """
SELECT timestamp, location, spend FROM spend"""


_ENTITY_KEY = ("sha256(concat_ws(chr(31), 'Hourly spend', CAST(date AS VARCHAR), CAST(hour AS VARCHAR), "
               "CASE WHEN location IS NULL THEN 'N' ELSE 'S' || location END))")

HOURLY_SPEND_ENTITIES_SQL = f"""SELECT 'Hourly spend' AS kind, {_ENTITY_KEY} AS entity_key, *
FROM ({HOURLY_SPEND_ROLLUP_SQL})"""

HOURLY_SPEND_UPSERT_SQL = f"""SELECT 'Hourly spend' AS kind, {_ENTITY_KEY} AS entity_key, *
FROM ({HOURLY_SPEND_BACKFILL_SQL})"""

SCHEDULED_HOURLY_TRANSFER_SQL = SPEND_DECODE_CTE + """
, runs AS (
  SELECT run_id, timezone('UTC', started_at) AS started_at FROM schedule_runs
  WHERE task_id = 'rollup_to_entities' AND state = 'success')
SELECT r.run_id, CAST(r.started_at AS DATE) AS date, CAST(hour(r.started_at) AS BIGINT) AS hour,
       d.location, CAST(sum(d.spend) AS BIGINT) AS total_spend
FROM runs r JOIN decoded d
  ON hour(d.timestamp) = hour(r.started_at) AND d.publish_time <= r.started_at
GROUP BY 1, 2, 3, 4"""

SPEND_STREAM_INGEST_SQL = SPEND_CSV_EXPORT_SQL

SPEND_INGEST_DEDUPLICATED_SQL = SPEND_DECODE_CTE + """
SELECT DISTINCT message_id, timestamp, location, spend FROM decoded"""

SPEND_STREAM_HOURLY_TOTALS_SQL = HOURLY_SPEND_BACKFILL_SQL

SPEND_STREAM_ECHO_SQL = "SELECT message_id, timezone('UTC', publish_time) AS publish_time, data FROM spend_messages"

SPEND_REJECTS_DAILY_SQL = SPEND_DECODE_CTE + """
SELECT CAST(publish_time AS DATE) AS publish_date, reason, count(*) AS n_messages
FROM checked WHERE reason IS NOT NULL GROUP BY 1, 2"""


def _json_string_sql(column: str) -> str:
    """SQL for a JSON string literal: backslash and quote escaped, control characters as \\u00xx."""
    expr = f"replace(replace({column}, '\\', '\\\\'), '\"', '\\\"')"
    for code in range(32):
        expr = f"replace({expr}, chr({code}), '\\u00{code:02x}')"
    return f"('\"' || {expr} || '\"')"


SPEND_REPLAY_MESSAGES_SQL = SPEND_DECODE_CTE + f"""
SELECT message_id AS source_message_id,
       '{{"timestamp":"' || strftime(timezone('Europe/Helsinki', timezone('UTC', timestamp)), '%Y-%m-%d %H:%M:%S')
       || '","location":' || coalesce({_json_string_sql("location")}, 'null')
       || ',"spend":' || coalesce(CAST(spend AS VARCHAR), 'null') || '}}' AS data
FROM decoded"""
