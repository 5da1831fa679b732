"""Sessions of user activity over several topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.plans.topics import BEHAVIOR_CTE, CLICKS_WATCHES_CTE, TIMED_ORDERS_CTE, clicks, duck_topic, timed_orders, watches
from runnel.sources.decoded import PAGE_STATUS_FIELDS, behavior_events, json_topic

# What a session counts, in output order.
KINDS = ["behaviors", "pages", "clicks", "watches", "orders"]


def user_messages(spark: SparkSession, base: str) -> DataFrame:
    """The messages of five topics that name a user: user_id, time, kind and the money of orders."""
    no_money = F.lit(None).cast("int")
    sources = [
        (behavior_events(spark, base), "user_id", "ts", no_money),
        (json_topic(spark, base, "page_status", PAGE_STATUS_FIELDS), "user_id", "timestamp", no_money),
        (clicks(spark, base), "id", "timestamp", no_money),
        (watches(spark, base), "id", "timestamp", no_money),
        (timed_orders(spark, base), "userId", "timestamp", F.col("money"))]
    messages = None
    for kind, (rows, user, time, money) in zip(KINDS, sources):
        part = rows.where(F.col(user).isNotNull()).select(
            F.col(user).cast("bigint").alias("user_id"), F.col(time).alias("time"), F.lit(kind).alias("kind"), money.alias("money"))
        messages = part if messages is None else messages.unionByName(part)
    return messages


def sessions(messages: DataFrame, gap_seconds: float = 1800) -> DataFrame:
    """Sessions of each user: a message more than the gap after the one before starts a new one.

    Messages of a user in one stretch of time as long as the gap are always of one session. They are added up per
    stretch first, before the shuffle, so that however busy a user is, only one row per stretch is left to chain.
    """
    gap = round(gap_seconds * 1_000_000)
    stretch = F.floor(F.unix_micros("time") / F.lit(max(gap, 1)))
    parts = messages.groupBy("user_id", stretch.alias("stretch")).agg(
        F.min("time").alias("session_start"), F.max("time").alias("session_end"),
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in KINDS], F.sum("money").alias("money_sum"))
    in_time = Window.partitionBy("user_id").orderBy("stretch")
    waited = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(in_time))
    numbered = parts.withColumn("starts", (waited > gap).cast("int")).withColumn("session", F.coalesce(F.sum("starts").over(in_time), F.lit(0)))
    return numbered.groupBy("user_id", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        *[F.sum(kind).alias(kind) for kind in KINDS], F.coalesce(F.sum("money_sum"), F.lit(0)).alias("money_sum")).drop("session")


def user_activity_sessions(spark: SparkSession, base: str, gap_seconds: float = 1800) -> DataFrame:
    """What users did in one go over the behaviour, page, click, watch and order topics."""
    return sessions(user_messages(spark, base), gap_seconds)


USER_ACTIVITY_SESSIONS_SQL = f"""
WITH {BEHAVIOR_CTE},
{duck_topic("ps", "page_status", PAGE_STATUS_FIELDS)},
{CLICKS_WATCHES_CTE},
{TIMED_ORDERS_CTE},
m AS (SELECT user_id, ts AS t, 'b' AS kind, NULL AS money FROM behavior
      UNION ALL SELECT user_id, "timestamp", 'p', NULL FROM ps UNION ALL SELECT id, "timestamp", 'c', NULL FROM clk
      UNION ALL SELECT id, "timestamp", 'w', NULL FROM wat UNION ALL SELECT userId, "timestamp", 'o', money FROM tord),
g AS (SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 30 MINUTE AS fresh FROM m WHERE user_id IS NOT NULL),
s AS (SELECT *, COUNT(*) FILTER (fresh) OVER (PARTITION BY user_id ORDER BY t) AS session FROM g)
SELECT user_id, MIN(t) AS session_start, MAX(t) AS session_end, COUNT(*) FILTER (kind = 'b') AS behaviors,
       COUNT(*) FILTER (kind = 'p') AS pages, COUNT(*) FILTER (kind = 'c') AS clicks, COUNT(*) FILTER (kind = 'w') AS watches,
       COUNT(*) FILTER (kind = 'o') AS orders, CAST(coalesce(SUM(money), 0) AS BIGINT) AS money_sum
FROM s GROUP BY user_id, session
"""
