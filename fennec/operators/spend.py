"""Spend messages: decoding, quarantine and hourly rollups.

A message's ``data`` is JSON from a point-of-sale publisher:
``{"timestamp": "yyyy-MM-dd HH:mm:ss", "location": ..., "spend": n}`` with the
producer's wall time and no offset. The spend table keeps one row per valid
delivered message (timestamp read at +02:00, location, spend); invalid messages
go to a rejects table with the first reason they fail.

All dates and hours are UTC. Aggregations are plain ``groupBy``/``sum``: Spark
combines partial sums map-side, so a location holding most rows never reaches a
reducer as more than one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fennec.functions import clock
from fennec.functions import json_fields as J
from fennec.functions.places import city
from fennec.functions.rows import select_where

ENTITY_KIND = "Hourly spend"

# First failing check, in order.
REJECT_REASONS = ("malformed_json", "not_object", "bad_timestamp", "bad_spend", "bad_location")


def parse_messages(messages: DataFrame, zone: str | None = None) -> DataFrame:
    """Add the decoded fields and ``reason`` (null for valid messages) to every message.

    The payload's wall time is read at the producer's fixed +02:00 offset, or in
    the named ``zone`` when one is given. Validity does not depend on the zone: a
    wall time inside a skipped spring hour is moved forward by the gap, and one in
    a repeated autumn hour takes the earlier instant.
    Output: message_id, publish_time, data, reason, local_time, timestamp, location, spend.
    """
    def read_time(text: Column) -> Column:
        return clock.wall_time_at_offset(text) if zone is None else clock.wall_time_in_zone(text, zone)

    parsed = J.parse(messages, "data", "message_id", "publish_time", "data")
    typed = parsed.select(
        "message_id", "publish_time", "data", "_v",
        J.json_type(F.col("_v")).alias("_t"),
        J.json_type(F.col("_v"), "$.timestamp").alias("_t_ts"),
        J.json_type(F.col("_v"), "$.spend").alias("_t_spend"),
        J.json_type(F.col("_v"), "$.location").alias("_t_loc"),
        J.get(F.col("_v"), "$.timestamp", "string").alias("_ts_text"),
    )
    ts_ok = (J.is_string(F.col("_t_ts")) & clock.is_wall_time_text(F.col("_ts_text"))
             & clock.wall_time_at_offset(F.col("_ts_text")).isNotNull())
    spend_ok = F.col("_t_spend").isNull() | J.is_null_value(F.col("_t_spend")) | J.is_integer(F.col("_t_spend"))
    loc_ok = F.col("_t_loc").isNull() | J.is_null_value(F.col("_t_loc")) | J.is_string(F.col("_t_loc"))
    reason = (F.when(F.col("_v").isNull(), F.lit("malformed_json"))
              .when(~J.is_object(F.col("_t")), F.lit("not_object"))
              .when(~F.coalesce(ts_ok, F.lit(False)), F.lit("bad_timestamp"))
              .when(~spend_ok, F.lit("bad_spend"))
              .when(~loc_ok, F.lit("bad_location")))
    valid = reason.isNull()
    return typed.select(
        "message_id", "publish_time", "data",
        reason.alias("reason"),
        F.when(valid, F.col("_ts_text")).alias("local_time"),
        F.when(valid, read_time(F.col("_ts_text"))).alias("timestamp"),
        F.when(valid, J.get(F.col("_v"), "$.location", "string")).alias("location"),
        F.when(valid, J.get(F.col("_v"), "$.spend", "bigint")).alias("spend"),
    )


def valid_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the valid messages. Only the named columns pass the row
    selection, so columns nobody asks for are pruned from the scan."""
    return select_where(parsed, True, "reason", columns)


def decoded(parsed: DataFrame) -> DataFrame:
    """Valid messages: message_id, publish_time, timestamp, location, spend."""
    return valid_rows(parsed, ["message_id", "publish_time", "timestamp", "location", "spend"])


def rejects(parsed: DataFrame) -> DataFrame:
    """Invalid messages with their first failing reason."""
    return select_where(parsed, False, "reason", ["message_id", "publish_time", "data", "reason"])


def valid_with_local_time(parsed: DataFrame) -> DataFrame:
    """Valid messages with their payload wall-time text."""
    return select_where(parsed, True, "reason", ["message_id", "publish_time", "timestamp", "local_time"])


def spend_table(decoded_rows: DataFrame) -> DataFrame:
    """The spend table: timestamp, location, spend of every valid delivered message."""
    return decoded_rows.select("timestamp", "location", "spend")


def spend_rows(parsed: DataFrame) -> DataFrame:
    """The spend table straight from parsed messages, reading no ids or publish times."""
    return valid_rows(parsed, ["timestamp", "location", "spend"])


def local_time_zoned(parsed: DataFrame, zone: str = clock.PRODUCER_ZONE) -> DataFrame:
    """Wall time read both at the fixed +02:00 offset and in the producer's real zone."""
    return valid_with_local_time(parsed).select(
        "message_id", "local_time",
        F.col("timestamp").alias("offset_timestamp"),
        clock.wall_time_in_zone(F.col("local_time"), zone).alias("zoned_timestamp"))


def _totals(rows: DataFrame, *keys: Column, with_count: bool = False) -> DataFrame:
    aggs = [F.sum("spend").alias("total_spend")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_messages"))
    return rows.groupBy(*keys).agg(*aggs)


def utc_hour(ts: str = "timestamp") -> Column:
    return F.hour(F.col(ts)).cast("bigint")


def at_hour_of_day(spend: DataFrame, h: int) -> DataFrame:
    """Spend rows whose UTC hour of day is ``h``, on any date."""
    return spend.where(F.hour("timestamp") == F.lit(h))


def hourly_rollup(spend: DataFrame, as_of: str | dt.datetime | None = None,
                  same_day: bool = False) -> DataFrame:
    """Total spend per location for the UTC hour of ``as_of``, stamped with its date and hour.

    By default the hour is matched on any date (the run sums that hour of day over
    all history); ``same_day`` restricts rows to the run's own date and hour.
    ``as_of`` only picks the hour and the stamp; it is not a bound on event time;
    without it the run's clock is now.
    """
    run = run_clock(as_of)
    hour_start = run.replace(minute=0, second=0, microsecond=0)
    if same_day:
        rows = spend.where((F.col("timestamp") >= clock.instant_literal(hour_start))
                           & (F.col("timestamp") < clock.instant_literal(hour_start + dt.timedelta(hours=1))))
    else:
        rows = at_hour_of_day(spend, run.hour)
    return _totals(rows, F.col("location")).select(
        F.lit(run.date()).alias("date"), F.lit(run.hour).cast("bigint").alias("hour"),
        "location", "total_spend")


# The hourly rollup as a SQL statement: the run's date and hour come in as
# parameters, the spend table as a bound DataFrame.
HOURLY_ROLLUP_STATEMENT = """
SELECT :run_date AS date, CAST(:run_hour AS BIGINT) AS hour, location, SUM(spend) AS total_spend
FROM {spend}
WHERE hour(timestamp) = :run_hour
GROUP BY location
"""


def hourly_rollup_sql(spend: DataFrame, as_of: str | dt.datetime | None = None) -> DataFrame:
    """The hourly rollup run from its SQL statement (same rows as ``hourly_rollup``)."""
    from fennec.sources.sql_source import query_source

    run = run_clock(as_of)
    return query_source(spend.sparkSession, HOURLY_ROLLUP_STATEMENT,
                        {"run_date": run.date(), "run_hour": run.hour}, spend=spend)


def run_clock(as_of: str | dt.datetime | None = None) -> dt.datetime:
    """The run's instant in UTC: ``as_of`` when given, otherwise now."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc)
    return clock.to_utc(as_of)


def in_time_range(spend: DataFrame, start: str | dt.datetime | None = None,
                  end: str | dt.datetime | None = None) -> DataFrame:
    """Spend rows with start <= timestamp < end; a missing bound is open."""
    if start is not None:
        spend = spend.where(F.col("timestamp") >= clock.instant_literal(start))
    if end is not None:
        spend = spend.where(F.col("timestamp") < clock.instant_literal(end))
    return spend


def hourly_totals(spend: DataFrame) -> DataFrame:
    """Total spend per UTC date, hour and location (the hourly series)."""
    return _totals(spend, F.to_date("timestamp").alias("date"), utc_hour().alias("hour"),
                   F.col("location"))


def hour_profile(spend: DataFrame) -> DataFrame:
    """Total spend and message count per UTC hour of day and location over all dates."""
    return _totals(spend, utc_hour().alias("hour"), F.col("location"), with_count=True)


def daily_by_location(spend: DataFrame) -> DataFrame:
    """Total spend and message count per UTC date and location."""
    return _totals(spend, F.to_date("timestamp").alias("date"), F.col("location"), with_count=True)


def entity_key(kind: Column, date: Column, hour: Column, location: Column) -> Column:
    """Stable text key of an hourly entity: SHA-256 of its kind, date, hour and location.

    Parts are joined by the unit separator (U+001F); the location is prefixed with
    'S', or is 'N' when null, so a null location never collides with any text.
    """
    loc = F.when(location.isNull(), F.lit("N")).otherwise(F.concat(F.lit("S"), location))
    return F.sha2(F.concat_ws("\u001f", kind, date.cast("string"), hour.cast("string"), loc), 256)


def as_entities(rollup: DataFrame, kind: str = ENTITY_KIND, random_keys: bool = False) -> DataFrame:
    """Wrap rollup rows as keyed entities; every column becomes a property.

    Keys are stable hashes of kind, date, hour and location, so writing the same
    rows again replaces them. ``random_keys`` gives every entity a fresh UUID
    instead: each run then adds new entities, as a store keyed by random ids does.
    """
    k = F.lit(kind)
    key = F.expr("uuid()") if random_keys else entity_key(k, F.col("date"), F.col("hour"), F.col("location"))
    return rollup.select(k.alias("kind"), key.alias("entity_key"), "date", "hour", "location", "total_spend")


def late_messages(parsed: DataFrame, threshold_seconds: int = 600,
                  zone: str = clock.PRODUCER_ZONE) -> DataFrame:
    """Valid messages published more than ``threshold_seconds`` after their true event time.

    Event time reads the payload's wall time in the producer's zone. Filtering comes
    before the de-duplication shuffle, so only late rows are exchanged; copies of a
    message share its id and are identical, so one is kept.
    """
    rows = valid_with_local_time(parsed).select(
        "message_id", "publish_time",
        clock.wall_time_in_zone(F.col("local_time"), zone).alias("event_time"))
    rows = rows.select("message_id", "publish_time", "event_time",
                       F.floor((F.unix_micros("publish_time") - F.unix_micros("event_time")) / F.lit(1_000_000))
                       .cast("bigint").alias("lag_seconds"))
    return rows.where(F.col("lag_seconds") > F.lit(threshold_seconds)).dropDuplicates(["message_id"])


def _json_string(c: Column) -> Column:
    """JSON string literal for text: quote and backslash escaped, control characters as \\u00xx."""
    simple = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    per_char = F.array_join(F.transform(F.split(c, ""), lambda ch: (
        F.when(ch == F.lit("\\"), F.lit("\\\\"))
        .when(ch == F.lit('"'), F.lit('\\"'))
        .when(F.ascii(ch) < 32, F.concat(F.lit("\\u00"), F.lower(F.lpad(F.hex(F.ascii(ch)), 2, "0"))))
        .otherwise(ch))), "")
    escaped = F.when(c.rlike("[\\x00-\\x1f]"), per_char).otherwise(simple)
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def replay_messages(decoded_rows: DataFrame, zone: str = clock.PRODUCER_ZONE) -> DataFrame:
    """Render spend rows back into compact JSON messages with wall-time text in ``zone``."""
    ts_text = clock.wall_time_text(F.col("timestamp"), zone)
    data = F.concat(
        F.lit('{"timestamp":'), _json_string(ts_text),
        F.lit(',"location":'), F.coalesce(_json_string(F.col("location")), F.lit("null")),
        F.lit(',"spend":'), F.coalesce(F.col("spend").cast("string"), F.lit("null")),
        F.lit("}"))
    return decoded_rows.select(F.col("message_id").alias("source_message_id"), data.alias("data"))


def rejects_daily(rejected: DataFrame) -> DataFrame:
    """Rejected messages per UTC publish date and reason."""
    return rejected.groupBy(F.to_date("publish_time").alias("publish_date"), "reason").agg(
        F.count(F.lit(1)).alias("n_messages"))


def clean_messages(parsed: DataFrame, resend_seconds: int = 10) -> DataFrame:
    """Each valid message once, with its city recognized and likely double sendings marked.

    ``parsed`` holds messages read in the producer's zone. A message is a likely resend when
    another one with exactly the same payload was published at most ``resend_seconds`` before
    it; of two published at once, the one with the greater id is.

    Messages are compared within a payload and a period of time. Those near the end of a period
    are also looked at in the next, so that a frequent payload spreads over many tasks.
    """
    resend, period = resend_seconds * 1_000_000, max(resend_seconds, 1) * 60_000_000
    once = valid_rows(parsed, ["message_id", "publish_time", "data", "timestamp", "location", "spend"]).select(
        "message_id", F.unix_micros("publish_time").alias("published"), F.unhex(F.md5("data")).alias("payload"),
        F.col("timestamp").alias("event_time"), "location", "spend").dropDuplicates(["message_id"])
    into = F.pmod(F.col("published"), F.lit(period))
    own = F.col("published") - into
    periods = F.when(into >= period - resend, F.array(own, own + period)).otherwise(F.array(own))
    order = Window.partitionBy("payload", "period").orderBy("published", "message_id")
    seen = once.select("*", F.explode(periods).alias("period")).withColumn("before", F.lag("published").over(order))
    return seen.where(F.col("period") == own).select(
        "message_id", "event_time", "location", city(F.col("location")).alias("city"), "spend",
        F.coalesce(F.col("published") - F.col("before") <= resend, F.lit(False)).alias("likely_resend"))
