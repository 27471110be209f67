"""Sessions put together from their stored parts, and what follows from a visitor's history.

Exported shards hold exact repeats, and a session running past midnight is stored in two
parts. Visitors are compared as exact text. One crawler may hold a large share of all rows,
so nothing here gathers a visitor's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fennec.operators.ordering import last_known, running_totals

VISITOR = "fullVisitorId"
SESSION = [VISITOR, "visitId", "visitStartTime"]
DIRECT = "Direct"


def _first_of(value: Column) -> Column:
    """The first shard day with a value, and the least value of that day."""
    return F.min(F.when(value.isNotNull(), F.struct(F.col("date"), value.alias("value"))))


def merged_sessions(rows: DataFrame) -> DataFrame:
    """One row for each session: repeated rows dropped, parts joined.

    A session is a visitor id, visit id and start time; two null ids are equal. Channel,
    country and device category are the least values found on the session's first day.
    Totals are sums over the parts, where null counts as 0.

    Rows are shuffled once, by session: equal rows and the few parts of a session meet in the
    same task, while the sessions of one visitor spread over all of them.
    """
    totals = {"hits": "hits", "pageviews": "pageviews", "timeOnSite": "timeOnSite", "transactions": "transactions",
              "totalTransactionRevenue": "revenue"}
    dimensions = {"channelGrouping": F.col("channelGrouping"), "country": F.col("geoNetwork.country"),
                  "deviceCategory": F.col("device.deviceCategory")}
    # All other columns only tell whether rows are equal: a digest stands for them, so long referral paths stay behind.
    others = F.unhex(F.md5(F.to_json(F.struct(*[c for c in rows.columns if c not in (*SESSION, "date")]))))
    stored = rows.select(*SESSION, "date", others.alias("others"), *[c.alias(name) for name, c in dimensions.items()],
                         *[F.col(f"totals.{c}").alias(name) for c, name in totals.items()]).repartition(*SESSION)
    # Equal rows are neighbours in the order of day and digest.
    row = F.struct("date", "others")
    before = F.lag(row).over(Window.partitionBy(*SESSION).orderBy("date", "others"))
    parts = stored.withColumn("repeated", before.eqNullSafe(row)).where("NOT repeated")
    merged = parts.groupBy(*SESSION).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("n_parts"),
        *[_first_of(F.col(name)).alias(name) for name in dimensions],
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in totals.values()])
    return merged.select(
        *SESSION, "first_date", "last_date", "n_parts",
        *[F.when(F.col(f"{name}.date") == F.col("first_date"), F.col(f"{name}.value")).alias(name) for name in dimensions],
        *totals.values())


def revenue_by_last_channel(rows: DataFrame) -> DataFrame:
    """Transactions and revenue of each channel, with direct purchases credited to the channel before.

    Repeated rows count once. A purchase by a known visitor through ``Direct`` belongs to the
    channel of the visitor's latest session that started no later and wasn't direct; of
    several at the same time, to the first by name.
    """
    direct = (F.col("channelGrouping") == DIRECT) & F.col(VISITOR).isNotNull()
    purchases = rows.where(F.col("totals.transactions") > 0).distinct().select(
        VISITOR, "visitStartTime", "channelGrouping", F.col("totals.transactions").alias("transactions"),
        F.coalesce("totals.totalTransactionRevenue", F.lit(0)).alias("revenue"))
    # Visits through a channel come before purchases of the same moment.
    visits = (rows.where(F.col(VISITOR).isNotNull() & (F.col("channelGrouping") != DIRECT))
              .groupBy(VISITOR, "visitStartTime").agg(F.min("channelGrouping").alias("channel"))
              .withColumn("purchase", F.lit(False)))
    history = visits.unionByName(purchases.where(direct).drop("channelGrouping").withColumn("purchase", F.lit(True)),
                                 allowMissingColumns=True)
    credited = last_known(history, [VISITOR], ["visitStartTime", "purchase"], "channel").where("purchase").select(
        F.coalesce("channel", F.lit(DIRECT)).alias("channelGrouping"), "transactions", "revenue")
    return (purchases.where(~direct).select(*credited.columns).unionByName(credited).groupBy("channelGrouping")
            .agg(F.sum("transactions").alias("transactions"), F.sum("revenue").alias("revenue")))


def weekly_retention(rows: DataFrame) -> DataFrame:
    """How many visitors of each first week were seen in each week from then on.

    Weeks start on Monday and follow the shard day. A visitor's weeks are collected as a
    set, which has at most one entry for each week of shards, however many rows there are.
    """
    week = F.date_trunc("week", F.to_date("date", "yyyyMMdd")).cast("date")
    weeks = (rows.where(F.col(VISITOR).isNotNull()).select(VISITOR, week.alias("week"))
             .groupBy(VISITOR).agg(F.collect_set("week").alias("weeks")))
    seen = weeks.select(F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week"))
    counts = (seen.groupBy("first_week", (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later"))
              .agg(F.count("*").alias("n_visitors")))
    first = F.sum(F.when(F.col("weeks_later") == 0, F.col("n_visitors"))).over(Window.partitionBy("first_week"))
    return counts.withColumn("n_first", first)


def purchase_paths(sessions: DataFrame, block_rows: int = 100_000) -> DataFrame:
    """The sequences of channels that led to purchases: how many purchases each had, and their revenue.

    ``sessions`` are merged sessions. A path lists the channels of a visitor's sessions since the
    purchase before, up to and including this one; a channel that follows itself is listed once.
    Purchases of unknown visitors have only their own channel.

    Sessions are numbered in one sorted order of all visitors, and repeated channels are dropped
    within blocks of that order, so only changes of channel are ever gathered for a purchase.
    """
    bought, known = F.col("transactions") > 0, F.col(VISITOR).isNotNull()
    buyers = sessions.where(bought & known).groupBy(F.col(VISITOR).alias("buyer")).agg(F.max("visitStartTime").alias("last"))
    # Sessions after a visitor's last purchase lead to none. Those without a start time come first.
    start = F.col("visitStartTime")
    led = (F.col(VISITOR) == F.col("buyer")) & (start.isNull() | (start <= F.col("last")))
    visits = (sessions.where(known).select(*SESSION, "channelGrouping", "revenue", bought.cast("int").alias("bought"))
              .join(buyers, led, "left_semi"))
    placed = running_totals(visits, [F.col(VISITOR), F.col("visitStartTime"), F.col("visitId")],
                            {"place": F.lit(1), "purchases": F.col("bought")})
    # Sessions on the way to the same purchase have the same number of purchases before them.
    journeys = placed.withColumn("journey", F.col("purchases") - F.col("bought"))
    step = F.struct(VISITOR, "journey", "channelGrouping")
    order = Window.partitionBy(F.floor(F.col("place") / block_rows)).orderBy("place")
    steps = journeys.withColumn("repeated", F.lag(step).over(order).eqNullSafe(step)).where("NOT repeated OR bought = 1")
    gathered = steps.groupBy(VISITOR, "journey").agg(
        F.array_sort(F.collect_list(F.struct("place", "channelGrouping"))).alias("steps"),
        F.max("bought").alias("bought"), F.sum(F.when(F.col("bought") == 1, F.col("revenue"))).alias("revenue"))
    channels = F.col("steps.channelGrouping")
    changes = F.filter(channels, lambda channel, i: (i == 0) | (channel != F.get(channels, i - 1)))
    paths = gathered.where("bought = 1").select(F.array_join(changes, " > ").alias("path"), "revenue").unionByName(
        sessions.where(bought & ~known).select(F.col("channelGrouping").alias("path"), "revenue"))
    return paths.groupBy("path").agg(F.count("*").alias("purchases"), F.sum("revenue").alias("revenue"))
