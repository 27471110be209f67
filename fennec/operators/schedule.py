"""Replay of the hourly spend schedule as one set-based job.

Every successful rollup attempt ran at ``started_at`` and saw only messages
published by then; it summed spend per location over rows whose UTC hour of day
equals the hour of ``started_at`` (on any date). Running one Spark job per attempt
would mean thousands of full scans, so the replay computes all attempts at once:

1. Spend rows are reduced to partial sums per (event hour of day, location,
   publish hour). That table is bounded by 24 x locations x hours of history, not
   by the message volume; it is checkpointed and read twice.
2. For each attempt, the sum over publish hours strictly before the attempt's own
   hour is a running total over that small table (window per hour of day and
   location, attempts interleaved as markers).
3. Rows published inside the attempt's own hour, up to ``started_at``, are added
   by joining them with the attempts on (hour of day, publish hour). The attempts
   table is small and its size is checked before it is broadcast; the join output
   is at most a few attempts per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fennec.operators.joins import join_small

ROLLUP_TASK = "rollup_to_entities"
EXPORT_TASK = "export_spend_csv"


def successful_attempts(runs: DataFrame, task_id: str) -> DataFrame:
    return runs.where((F.col("task_id") == task_id) & (F.col("state") == "success"))


def first_exported(messages: DataFrame, runs: DataFrame, broadcast_limit: int = 2_000_000) -> DataFrame:
    """Add ``since``, the start of the first successful export that could see each message.

    ``messages`` have a publish_time; those that no export saw are left out. Each message meets
    only the exports whose time since the one before touches the hour it was published in.
    """
    starts = successful_attempts(runs, EXPORT_TASK).select(F.col("started_at").alias("since")).distinct()
    first = starts.agg(F.date_trunc("hour", F.min("since")).alias("hour")).select(F.unix_micros("hour")).first()[0]
    opening = F.timestamp_micros(F.lit(first or 0))
    # One row for each attempt of an hourly schedule: a century of them fits in one task.
    before = F.lag("since").over(Window.partitionBy(F.lit(0)).orderBy("since"))
    spans = starts.select("since", before.alias("before")).withColumn("hour", F.explode(F.sequence(
        F.date_trunc("hour", F.coalesce("before", "since")), F.date_trunc("hour", "since"), F.expr("INTERVAL 1 HOUR"))))
    hours = messages.withColumn("hour", F.greatest(F.date_trunc("hour", "publish_time"), opening))
    seen = (F.col("publish_time") <= F.col("since")) & (F.col("before").isNull() | (F.col("publish_time") > F.col("before")))
    return join_small(hours, spans, ["hour", seen], broadcast_limit).select(*messages.columns, "since")


def hourly_corrections(messages: DataFrame, runs: DataFrame, broadcast_limit: int = 2_000_000) -> DataFrame:
    """Locations whose spend was incomplete when the run of their hour began, with the total then and now.

    ``messages``: message_id, publish_time, timestamp (the true event time), location, spend.
    The run of an hour is the last successful rollup attempt scheduled for its end. A
    message published after that run began is late. Redelivered messages count once; null
    spend counts as 0.
    """
    covering = (successful_attempts(runs, ROLLUP_TASK).groupBy("scheduled_for")
                .agg(F.max(F.struct("started_at", "run_id")).alias("run"))
                .select((F.col("scheduled_for") - F.expr("INTERVAL 1 HOUR")).alias("hour_start"), "run.*"))
    rows = join_small(messages.withColumn("hour_start", F.date_trunc("hour", "timestamp")), covering, ["hour_start"],
                      broadcast_limit)
    late = F.col("publish_time") > F.col("started_at")
    once = rows.select("message_id", "run_id", "hour_start", "location", late.alias("late"),
                       F.coalesce("spend", F.lit(0)).alias("spend")).dropDuplicates(["message_id"])
    return once.groupBy("run_id", "hour_start", "location").agg(
        F.sum(F.when(F.col("late"), 0).otherwise(F.col("spend"))).alias("spend_at_run"),
        F.sum("spend").alias("spend_now"), F.count_if("late").alias("n_late")).where("n_late > 0")


def replay_hourly_rollups(spend_with_publish: DataFrame, runs: DataFrame,
                          broadcast_limit: int = 2_000_000) -> DataFrame:
    """Rollup rows of every successful rollup attempt, from the data it could see.

    ``spend_with_publish``: timestamp, location, spend, publish_time.
    Output: run_id, date, hour, location, total_spend.
    """
    attempts = (successful_attempts(runs, ROLLUP_TASK)
                .select("run_id", "started_at",
                        F.hour("started_at").alias("h"),
                        F.date_trunc("hour", "started_at").alias("cut")))
    rows = spend_with_publish.select(
        F.hour("timestamp").alias("h"), "location", "spend", "publish_time",
        F.date_trunc("hour", "publish_time").alias("ph"))

    # Small (hours of history x 24 x locations) and read twice: checkpoint it once.
    per_hour = rows.groupBy("h", "location", "ph").agg(
        F.sum("spend").alias("s"), F.count("spend").alias("ns"), F.count(F.lit(1)).alias("n")
    ).checkpoint(eager=True)

    # Prefix over whole publish hours before each attempt's own hour.
    locations = per_hour.select("h", "location").distinct()
    markers = join_small(locations, attempts.select("run_id", "h", "cut"), ["h"], broadcast_limit)
    events = per_hour.select("h", "location", F.col("ph").alias("t"), F.lit(0).alias("is_marker"),
                             F.lit(None).cast("bigint").alias("run_id"), "s", "ns", "n")
    marks = markers.select("h", "location", F.col("cut").alias("t"), F.lit(1).alias("is_marker"),
                           "run_id", F.lit(None).cast("bigint").alias("s"),
                           F.lit(0).cast("bigint").alias("ns"), F.lit(0).cast("bigint").alias("n"))
    w = (Window.partitionBy("h", "location").orderBy(F.col("t"), F.col("is_marker").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prefix = (events.unionByName(marks)
              .select("run_id", "location", "is_marker",
                      F.sum("s").over(w).alias("s"), F.sum("ns").over(w).alias("ns"),
                      F.sum("n").over(w).alias("n"))
              .where(F.col("is_marker") == 1).drop("is_marker"))

    # Rows published in the attempt's own hour, up to the moment it started.
    current = (join_small(rows, attempts, ["h", F.col("ph") == F.col("cut")], broadcast_limit)
               .where(F.col("publish_time") <= F.col("started_at"))
               .groupBy("run_id", "location")
               .agg(F.sum("spend").alias("s"), F.count("spend").alias("ns"),
                    F.count(F.lit(1)).alias("n")))

    both = prefix.unionByName(current).groupBy("run_id", "location").agg(
        F.sum("s").alias("s"), F.sum("ns").alias("ns"), F.sum("n").alias("n"))
    return (both.where(F.col("n") > 0)
            .join(attempts.select("run_id", "started_at"), "run_id")
            .select("run_id",
                    F.to_date("started_at").alias("date"),
                    F.hour("started_at").cast("bigint").alias("hour"),
                    "location",
                    F.when(F.col("ns") > 0, F.col("s")).cast("bigint").alias("total_spend")))
