"""Jobs over the transfer topic: windows, running totals, lateness, quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runnel.functions.text import normalize_account, normalize_direction
from runnel.functions.time import hour_start, tumbling, utc_day
from runnel.operators.lateness import flag_late
from runnel.operators.running import running_sum
from runnel.operators.topk import top_k
from runnel.operators.trailing import trailing_range_sum
from runnel.sources.sinks import as_messages, by_key, insert_by_position, json_value, write_topic_files
from runnel.sources.transfers import MESSAGE_KEY, read_transfers, transfer_messages

HOUR = 3600
DAY = 86400


# -- trailing hour ---------------------------------------------------------------

def outgoing_trailing_hour(transfers: DataFrame) -> DataFrame:
    """Each outgoing transfer with the account's outgoing total over the hour up
    to and including its event time. ``transfers`` may hold copies of a message;
    they count once."""
    out = (transfers.where((F.col("tran_direct") == "out") & F.col("trans_date_time").isNotNull())
           .select("msg_partition", "msg_offset", "account", "trans_date_time", "amount"))
    res = trailing_range_sum(out, ["account"], "trans_date_time", "amount", HOUR,
                             "one_hour_account_amount_sum", copy_key=MESSAGE_KEY)
    return res.select("msg_partition", "msg_offset", "account", "trans_date_time",
                      "one_hour_account_amount_sum")


def trailing_hour_out_total(spark: SparkSession, base: str) -> DataFrame:
    """For each outgoing transfer, the account's trailing-hour outgoing total."""
    return outgoing_trailing_hour(read_transfers(spark, base))


TRAILING_HOUR_OUT_TOTAL_SQL = """
WITH m AS (
  SELECT DISTINCT msg_partition, msg_offset, account, trans_date_time, amount
  FROM transfers WHERE tran_direct = 'out' AND trans_date_time IS NOT NULL)
SELECT msg_partition, msg_offset, account, timezone('UTC', trans_date_time) AS trans_date_time,
  CAST(SUM(amount) OVER (PARTITION BY account ORDER BY trans_date_time
       RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS BIGINT) AS one_hour_account_amount_sum
FROM m
"""


def trailing_hour_alerts(spark: SparkSession, base: str, limit: int = 1_000_000) -> DataFrame:
    """Outgoing transfers at which the trailing-hour outgoing total exceeds ``limit``."""
    return trailing_hour_out_total(spark, base).where(F.col("one_hour_account_amount_sum") > F.lit(limit))


TRAILING_HOUR_ALERTS_SQL = (
    "SELECT * FROM (" + TRAILING_HOUR_OUT_TOTAL_SQL + ") WHERE one_hour_account_amount_sum > 1000000")


# -- tumbling windows -------------------------------------------------------------

def daily_direction_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total amount per UTC day and direction (exact text), with the day's bounds."""
    t = transfer_messages(spark, base, ["trans_date_time", "tran_direct", "amount"])
    w = tumbling("trans_date_time", DAY)
    return (t.where(F.col("trans_date_time").isNotNull())
             .groupBy(w.alias("w"), "tran_direct")
             .agg(F.sum("amount").alias("one_day_amount_sum"))
             .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "tran_direct", "one_day_amount_sum"))


DAILY_DIRECTION_TOTALS_SQL = """
WITH m AS (SELECT DISTINCT msg_partition, msg_offset, trans_date_time, tran_direct, amount
           FROM transfers WHERE trans_date_time IS NOT NULL)
SELECT date_trunc('day', timezone('UTC', trans_date_time)) AS window_start,
       date_trunc('day', timezone('UTC', trans_date_time)) + INTERVAL 1 DAY AS window_end,
       tran_direct, CAST(SUM(amount) AS BIGINT) AS one_day_amount_sum
FROM m GROUP BY ALL
"""


def daily_grouping_sets_totals(spark: SparkSession, base: str) -> DataFrame:
    """Daily counts and sums over the grouping sets direction, type id and whole day,
    with ``grouping_set`` naming the set of each row."""
    t = transfer_messages(spark, base, ["trans_date_time", "tran_direct", "tran_type_id", "amount"])
    t = t.where(F.col("trans_date_time").isNotNull()).withColumn("w", tumbling("trans_date_time", DAY))
    agg = t.groupingSets(
        [["w", "tran_direct"], ["w", "tran_type_id"], ["w"]], "w", "tran_direct", "tran_type_id"
    ).agg(F.count(F.lit(1)).alias("transfers"), F.sum("amount").alias("amount_sum"),
          F.grouping("tran_direct").alias("_gd"), F.grouping("tran_type_id").alias("_gt"))
    name = (F.when((F.col("_gd") == 0), "direction")
             .when(F.col("_gt") == 0, "type").otherwise("day"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      name.alias("grouping_set"), "tran_direct", "tran_type_id", "transfers", "amount_sum")


DAILY_GROUPING_SETS_TOTALS_SQL = """
WITH m AS (SELECT DISTINCT msg_partition, msg_offset, trans_date_time, tran_direct, tran_type_id, amount
           FROM transfers WHERE trans_date_time IS NOT NULL),
d AS (SELECT date_trunc('day', timezone('UTC', trans_date_time)) AS ws, * FROM m)
SELECT ws AS window_start, ws + INTERVAL 1 DAY AS window_end, 'direction' AS grouping_set,
       tran_direct, CAST(NULL AS INTEGER) AS tran_type_id, COUNT(*) AS transfers,
       CAST(SUM(amount) AS BIGINT) AS amount_sum FROM d GROUP BY ws, tran_direct
UNION ALL
SELECT ws, ws + INTERVAL 1 DAY, 'type', NULL, tran_type_id, COUNT(*), CAST(SUM(amount) AS BIGINT)
FROM d GROUP BY ws, tran_type_id
UNION ALL
SELECT ws, ws + INTERVAL 1 DAY, 'day', NULL, NULL, COUNT(*), CAST(SUM(amount) AS BIGINT)
FROM d GROUP BY ws
"""


def account_hourly_out_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per account and UTC hour: count, sum, max and min of outgoing amounts."""
    t = transfer_messages(spark, base, ["account", "trans_date_time", "tran_direct", "amount"])
    t = t.where((F.col("tran_direct") == "out") & F.col("trans_date_time").isNotNull())
    return (t.groupBy("account", tumbling("trans_date_time", HOUR).alias("w"))
             .agg(F.count(F.lit(1)).alias("cnt"), F.sum("amount").alias("amount_sum"),
                  F.max("amount").alias("max_amount"), F.min("amount").alias("min_amount"))
             .select("account", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "cnt", "amount_sum", "max_amount", "min_amount"))


ACCOUNT_HOURLY_OUT_STATS_SQL = """
WITH m AS (SELECT DISTINCT msg_partition, msg_offset, account, trans_date_time, amount
           FROM transfers WHERE tran_direct = 'out' AND trans_date_time IS NOT NULL)
SELECT account, date_trunc('hour', timezone('UTC', trans_date_time)) AS window_start,
       date_trunc('hour', timezone('UTC', trans_date_time)) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS cnt, CAST(SUM(amount) AS BIGINT) AS amount_sum,
       MAX(amount) AS max_amount, MIN(amount) AS min_amount
FROM m GROUP BY ALL
"""


def top_out_accounts_daily(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` accounts with the largest outgoing totals."""
    t = transfer_messages(spark, base, ["account", "trans_date_time", "tran_direct", "amount"])
    t = t.where((F.col("tran_direct") == "out") & F.col("trans_date_time").isNotNull()
                & F.col("account").isNotNull() & F.col("amount").isNotNull())
    totals = t.groupBy(utc_day(F.col("trans_date_time")).alias("day"), "account").agg(
        F.sum("amount").alias("out_total"))
    ranked = top_k(totals, ["day"], [F.col("out_total").desc(), F.col("account").asc()], k, "account")
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "account", "out_total")


TOP_OUT_ACCOUNTS_DAILY_SQL = """
WITH m AS (SELECT DISTINCT msg_partition, msg_offset, account, trans_date_time, amount
           FROM transfers WHERE tran_direct = 'out' AND trans_date_time IS NOT NULL
             AND account IS NOT NULL AND amount IS NOT NULL),
t AS (SELECT CAST(timezone('UTC', trans_date_time) AS DATE) AS day, account,
             CAST(SUM(amount) AS BIGINT) AS out_total FROM m GROUP BY ALL),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY out_total DESC, account ASC) AS INTEGER) AS rank,
             account, out_total FROM t)
SELECT * FROM r WHERE rank <= 10
"""


def daily_distinct_accounts_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct accounts per UTC day (HyperLogLog++, relative
    standard deviation ``rsd``; 5 standard deviations stay within 5%)."""
    t = transfer_messages(spark, base, ["account", "trans_date_time"])
    t = t.where(F.col("trans_date_time").isNotNull() & F.col("account").isNotNull())
    return t.groupBy(utc_day(F.col("trans_date_time")).alias("day")).agg(
        F.approx_count_distinct("account", rsd).cast("double").alias("approx_accounts"))


def amount_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile per UTC day and direction; the rank
    error is at most ``1 / accuracy`` of n. ``n`` is exact."""
    t = transfer_messages(spark, base, ["trans_date_time", "tran_direct", "amount"])
    t = t.where(F.col("trans_date_time").isNotNull() & F.col("amount").isNotNull()
                & F.col("tran_direct").isin("in", "out"))
    q = F.percentile_approx("amount", [0.5, 0.99], accuracy)
    return (t.groupBy(utc_day(F.col("trans_date_time")).alias("day"), "tran_direct")
             .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
             .select("day", "tran_direct", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99")))


def transfer_arrival_lag(spark: SparkSession, base: str) -> DataFrame:
    """How far arrivals trail event times, per partition and arrival hour."""
    t = transfer_messages(spark, base, ["trans_date_time", "msg_timestamp"])
    t = t.where(F.col("trans_date_time").isNotNull()).withColumn(
        "lag", (F.unix_micros("msg_timestamp") - F.unix_micros("trans_date_time")) / F.lit(1e6))
    return t.groupBy("msg_partition", hour_start(F.col("msg_timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.max("lag").alias("max_lag_s"),
        F.count(F.when(F.col("lag") > 10, 1)).alias("over_10s"),
        F.count(F.when(F.col("lag") > 3600, 1)).alias("over_1h"))


TRANSFER_ARRIVAL_LAG_SQL = """
WITH m AS (SELECT DISTINCT msg_partition, msg_offset, trans_date_time, msg_timestamp
           FROM transfers WHERE trans_date_time IS NOT NULL),
l AS (SELECT msg_partition, date_trunc('hour', timezone('UTC', msg_timestamp)) AS hour,
             (epoch_us(msg_timestamp) - epoch_us(trans_date_time)) / 1e6 AS lag FROM m)
SELECT msg_partition, hour, COUNT(*) AS messages, MAX(lag) AS max_lag_s,
       COUNT(*) FILTER (WHERE lag > 10) AS over_10s, COUNT(*) FILTER (WHERE lag > 3600) AS over_1h
FROM l GROUP BY ALL
"""


# -- cleaning ----------------------------------------------------------------------

def normalize_transfers(df: DataFrame) -> DataFrame:
    """Account texts NFKC-normalized, trimmed and upper-cased; direction trimmed,
    lower-cased and null unless 'in' or 'out'."""
    return (df.withColumn("account", normalize_account(F.col("account")))
              .withColumn("target_account", normalize_account(F.col("target_account")))
              .withColumn("tran_direct", normalize_direction(F.col("tran_direct"))))


def normalized_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Each transfer message once with account and direction text normalized."""
    cols = ["msg_partition", "msg_offset", "trans_id", "trans_date_time", "account", "amount",
            "tran_direct", "target_account", "tran_type_id"]
    return normalize_transfers(transfer_messages(spark, base, cols)).select(*cols)


def account_daily_net_flow(spark: SparkSession, base: str) -> DataFrame:
    """Per normalized account and UTC day: incoming, outgoing and net totals."""
    t = transfer_messages(spark, base, ["account", "tran_direct", "trans_date_time", "amount"])
    t = (t.withColumn("account", normalize_account(F.col("account")))
          .withColumn("tran_direct", normalize_direction(F.col("tran_direct")))
          .where(F.col("account").isNotNull() & F.col("tran_direct").isNotNull()
                 & F.col("trans_date_time").isNotNull()))
    agg = t.groupBy("account", utc_day(F.col("trans_date_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.coalesce(F.sum(F.when(F.col("tran_direct") == "in", F.col("amount"))), F.lit(0)).alias("in_total"),
        F.coalesce(F.sum(F.when(F.col("tran_direct") == "out", F.col("amount"))), F.lit(0)).alias("out_total"))
    return agg.withColumn("net", F.col("in_total") - F.col("out_total"))


# Validation rules of the transfer topic, in the order reasons are listed.
VALIDATION_RULES = ["missing_time", "bad_account", "bad_direction", "missing_amount", "missing_type"]
ACCOUNT_PATTERN = r"^AC[0-9]{10}\z"


def validation_reasons(df: DataFrame) -> DataFrame:
    """Add ``reasons``: the failed rules of each message, in rule order."""
    checks = [
        F.when(F.col("trans_date_time").isNull(), F.lit("missing_time")),
        F.when(F.col("account").isNull() | ~F.col("account").rlike(ACCOUNT_PATTERN), F.lit("bad_account")),
        F.when(F.col("tran_direct").isNull() | ~F.col("tran_direct").isin("in", "out"), F.lit("bad_direction")),
        F.when(F.col("amount").isNull(), F.lit("missing_amount")),
        F.when(F.col("tran_type_id").isNull(), F.lit("missing_type")),
    ]
    return df.withColumn("reasons", F.filter(F.array(*checks), lambda x: x.isNotNull()))


def transfer_validation_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Transfer messages that break a schema rule, with every failed rule."""
    t = validation_reasons(transfer_messages(spark, base))
    return t.where(F.size("reasons") > 0).select("msg_partition", "msg_offset", "trans_id", "reasons")


def split_valid(spark: SparkSession, base: str, quarantine_path: str) -> DataFrame:
    """Write failing messages with their reasons to ``quarantine_path`` and return
    the passing messages unchanged."""
    t = validation_reasons(transfer_messages(spark, base))
    t.where(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_path)
    return t.where(F.size("reasons") == 0).drop("reasons")


TRANSFER_VALIDATION_QUARANTINE_SQL = """
WITH m AS (SELECT DISTINCT msg_partition, msg_offset, trans_id, trans_date_time, account, tran_direct,
                  amount, tran_type_id FROM transfers),
r AS (SELECT msg_partition, msg_offset, trans_id, list_filter([
        CASE WHEN trans_date_time IS NULL THEN 'missing_time' END,
        CASE WHEN account IS NULL OR NOT regexp_full_match(account, 'AC[0-9]{10}') THEN 'bad_account' END,
        CASE WHEN tran_direct IS NULL OR tran_direct NOT IN ('in', 'out') THEN 'bad_direction' END,
        CASE WHEN amount IS NULL THEN 'missing_amount' END,
        CASE WHEN tran_type_id IS NULL THEN 'missing_type' END], lambda x: x IS NOT NULL) AS reasons FROM m)
SELECT * FROM r WHERE len(reasons) > 0
"""


def first_arrivals(transfers: DataFrame) -> DataFrame:
    """One row per trans_id from its first-arriving message (smallest
    msg_timestamp, msg_partition, msg_offset), with ``copies`` the number of
    distinct messages of that id.

    Copies of a message are identical rows and collapse in a ``distinct``; the
    per-id minimum and count then combine map-side before their shuffle, so an
    id resent very many times never gathers all its messages in one task.
    """
    payload = ["trans_date_time", "account", "amount", "tran_direct", "target_account", "tran_type_id", "memo"]
    per_msg = transfers.select("trans_id", *payload, "msg_partition", "msg_offset", "msg_timestamp").distinct()
    first = F.min(F.struct("msg_timestamp", "msg_partition", "msg_offset", *payload)).alias("m")
    agg = per_msg.groupBy("trans_id").agg(first, F.count(F.lit(1)).alias("copies"))
    return agg.select("trans_id", *[F.col(f"m.{c}").alias(c) for c in payload],
                      F.col("m.msg_partition").alias("msg_partition"), F.col("m.msg_offset").alias("msg_offset"),
                      F.col("m.msg_timestamp").alias("msg_timestamp"), "copies")


def transfer_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per transfer id from its first arrival, counting the copies."""
    return first_arrivals(read_transfers(spark, base))


TRANSFER_DEDUP_SQL = """
WITH m AS (SELECT DISTINCT * FROM transfers),
r AS (SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY msg_timestamp, msg_partition, msg_offset) AS rn,
             COUNT(*) OVER (PARTITION BY trans_id) AS copies FROM m)
SELECT trans_id, timezone('UTC', trans_date_time) AS trans_date_time, account, amount, tran_direct,
       target_account, tran_type_id, memo, msg_partition, msg_offset,
       timezone('UTC', msg_timestamp) AS msg_timestamp, copies
FROM r WHERE rn = 1
"""


def large_out_small_in_union(spark: SparkSession, base: str, large: int = 100_000,
                             small: int = 10) -> DataFrame:
    """Outgoing transfers above ``large`` followed by incoming ones below ``small``."""
    t = transfer_messages(spark, base, ["account", "tran_type_id", "amount", "tran_direct"])
    a = t.where((F.col("tran_direct") == "out") & (F.col("amount") > large)).withColumn("branch", F.lit("A"))
    b = t.where((F.col("tran_direct") == "in") & (F.col("amount") < small)).withColumn("branch", F.lit("B"))
    cols = ["msg_partition", "msg_offset", "branch", "account", "tran_type_id", "amount"]
    return a.select(*cols).unionAll(b.select(*cols))


LARGE_OUT_SMALL_IN_UNION_SQL = """
WITH m AS (SELECT DISTINCT msg_partition, msg_offset, account, tran_type_id, amount, tran_direct FROM transfers)
SELECT msg_partition, msg_offset, 'A' AS branch, account, tran_type_id, amount FROM m
WHERE tran_direct = 'out' AND amount > 100000
UNION ALL
SELECT msg_partition, msg_offset, 'B', account, tran_type_id, amount FROM m
WHERE tran_direct = 'in' AND amount < 10
"""


# -- changelog of running totals ---------------------------------------------------------

def running_total_changelog(transfers: DataFrame, slices: int | None = None) -> DataFrame:
    """Running total per account as a retract changelog.

    Messages of an account are ordered by trans_id, msg_timestamp, msg_partition,
    msg_offset. The first emits '+I'; each later one that changes the total
    emits '-U' (old total) and '+U' (new total) under its seq. The order is
    range-partitioned into ``slices`` so a busy account runs in many tasks.
    """
    order = ["trans_id", "msg_timestamp", "msg_partition", "msg_offset"]
    run = running_sum(transfers, ["account"], order, "amount", slices)
    first = F.col("_seq") == 1
    changed = ~first & ~F.col("_prev_total").eqNullSafe(F.col("_total"))
    rows = (F.when(first, F.array(F.struct(F.lit("+I").alias("op"), F.col("_total").alias("total"))))
             .when(changed, F.array(F.struct(F.lit("-U").alias("op"), F.col("_prev_total").alias("total")),
                                    F.struct(F.lit("+U").alias("op"), F.col("_total").alias("total"))))
             .otherwise(F.array().cast("array<struct<op:string,total:bigint>>")))
    return (run.select("account", F.col("_seq").cast("long").alias("seq"), F.explode(rows).alias("c"))
               .select("account", "seq", "c.op", "c.total"))


def running_account_total_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Per-account running total emitted as a changelog with retractions."""
    t = transfer_messages(spark, base, ["account", "trans_id", "msg_timestamp", "amount"])
    return running_total_changelog(t)


RUNNING_ACCOUNT_TOTAL_CHANGELOG_SQL = """
WITH m AS (SELECT DISTINCT msg_partition, msg_offset, account, trans_id, msg_timestamp, amount FROM transfers),
r AS (SELECT account, amount,
        row_number() OVER w AS seq,
        SUM(amount) OVER w AS total,
        COUNT(amount) OVER w AS nn
      FROM m WINDOW w AS (PARTITION BY account ORDER BY trans_id, msg_timestamp, msg_partition, msg_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
p AS (SELECT account, seq, CAST(total AS BIGINT) AS total,
        CAST(lag(total) OVER (PARTITION BY account ORDER BY seq) AS BIGINT) AS prev FROM r)
SELECT account, seq, '+I' AS op, total FROM p WHERE seq = 1
UNION ALL SELECT account, seq, '-U', prev FROM p WHERE seq > 1 AND prev IS DISTINCT FROM total
UNION ALL SELECT account, seq, '+U', total FROM p WHERE seq > 1 AND prev IS DISTINCT FROM total
"""


# -- lateness -------------------------------------------------------------------

ARRIVAL_ORDER = ["msg_timestamp", "msg_partition", "msg_offset"]


def late_transfers(spark: SparkSession, base: str, delay_seconds: int = 10, run_count: Observation | None = None) -> DataFrame:
    """Transfers that arrive at or behind the event-time watermark, with the
    watermark they missed.

    ``run_count`` gets the number of them, ``late_rows``, in the run that first reads the result.
    """
    t = transfer_messages(spark, base, ["trans_id", "trans_date_time", "msg_timestamp"])
    flagged = flag_late(t, "trans_date_time", ARRIVAL_ORDER, delay_seconds)
    late = flagged.where(F.col("_late")).select("msg_partition", "msg_offset", "trans_id",
                                                "trans_date_time", "watermark")
    return late if run_count is None else late.observe(run_count, F.count(F.lit(1)).alias("late_rows"))


LATE_TRANSFERS_SQL = """
WITH m AS (SELECT DISTINCT msg_partition, msg_offset, trans_id, trans_date_time, msg_timestamp FROM transfers),
w AS (SELECT *, MAX(trans_date_time) OVER (ORDER BY msg_timestamp, msg_partition, msg_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS wm FROM m)
SELECT msg_partition, msg_offset, trans_id, timezone('UTC', trans_date_time) AS trans_date_time,
       timezone('UTC', wm) AS watermark
FROM w WHERE trans_date_time IS NOT NULL AND trans_date_time <= wm
"""


def daily_close_corrections(spark: SparkSession, base: str, delay_seconds: int = 10) -> DataFrame:
    """Per UTC day and direction, the total known when the day closed, what arrived afterwards, and
    the corrected total. A day closes when the watermark reaches its last millisecond."""
    t = transfer_messages(spark, base, ["trans_date_time", "tran_direct", "amount", "msg_timestamp"])
    flagged = flag_late(t, "trans_date_time", ARRIVAL_ORDER, delay_seconds, window_seconds=86_400)
    return (flagged.where(F.col("trans_date_time").isNotNull())
                   .groupBy(tumbling("trans_date_time", DAY).alias("w"), "tran_direct")
                   .agg(F.sum(F.when(~F.col("_late"), F.col("amount"))).alias("closed_amount_sum"),
                        F.sum(F.when(F.col("_late"), F.col("amount"))).alias("late_amount_sum"),
                        F.sum("amount").alias("one_day_amount_sum"), F.count_if("_late").alias("late_messages"))
                   .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tran_direct",
                           "closed_amount_sum", "late_amount_sum", "one_day_amount_sum", "late_messages"))


DAILY_CLOSE_CORRECTIONS_SQL = """
WITH m AS (SELECT DISTINCT msg_partition, msg_offset, trans_date_time, tran_direct, amount, msg_timestamp FROM transfers),
w AS (SELECT *, date_trunc('day', timezone('UTC', trans_date_time)) AS window_start,
             timezone('UTC', MAX(trans_date_time) OVER (ORDER BY msg_timestamp, msg_partition, msg_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - INTERVAL 10 SECOND AS wm FROM m),
f AS (SELECT *, coalesce(window_start + INTERVAL 1 DAY - INTERVAL 1 MILLISECOND <= wm, false) AS late
      FROM w WHERE trans_date_time IS NOT NULL)
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end, tran_direct,
       CAST(SUM(amount) FILTER (NOT late) AS BIGINT) AS closed_amount_sum,
       CAST(SUM(amount) FILTER (late) AS BIGINT) AS late_amount_sum,
       CAST(SUM(amount) AS BIGINT) AS one_day_amount_sum, COUNT(*) FILTER (late) AS late_messages
FROM f GROUP BY window_start, tran_direct
"""


def on_time_transfers(transfers: DataFrame, delay_seconds: int = 10) -> DataFrame:
    """Transfer messages that a stream with a ``delay_seconds`` watermark keeps."""
    flagged = flag_late(transfers, "trans_date_time", ARRIVAL_ORDER, delay_seconds)
    return flagged.where(~F.col("_late")).drop("_late", "watermark")


def stream_trailing_hour_out(spark: SparkSession, base: str, delay_seconds: int = 10) -> DataFrame:
    """The trailing-hour outgoing total as a stream with a 10 second watermark
    computes it: late transfers are dropped before the frames are summed."""
    cols = ["account", "trans_date_time", "amount", "tran_direct", "msg_timestamp"]
    on_time = on_time_transfers(transfer_messages(spark, base, cols), delay_seconds)
    return outgoing_trailing_hour(on_time)


STREAM_TRAILING_HOUR_OUT_SQL = """
WITH m AS (SELECT DISTINCT msg_partition, msg_offset, account, trans_date_time, amount, tran_direct, msg_timestamp
           FROM transfers),
w AS (SELECT *, MAX(trans_date_time) OVER (ORDER BY msg_timestamp, msg_partition, msg_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS wm FROM m),
k AS (SELECT * FROM w WHERE NOT (trans_date_time IS NOT NULL AND wm IS NOT NULL AND trans_date_time <= wm)
        AND tran_direct = 'out' AND trans_date_time IS NOT NULL)
SELECT msg_partition, msg_offset, account, timezone('UTC', trans_date_time) AS trans_date_time,
  CAST(SUM(amount) OVER (PARTITION BY account ORDER BY trans_date_time
       RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS BIGINT) AS one_hour_account_amount_sum
FROM k
"""


# -- publishing -----------------------------------------------------------------

WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
PUBLISHED_FIELDS = ["trans_id", "trans_date_time", "account", "amount", "tran_direct", "target_account",
                    "tran_type_id"]


def transfer_wire_messages(transfers: DataFrame) -> DataFrame:
    """Transfers as messages in the topic's wire form: key is the account, value a
    JSON object of the declared fields with nulls written out."""
    value = json_value(PUBLISHED_FIELDS, WIRE_TIME_FORMAT)
    return transfers.select("msg_partition", "msg_offset", F.col("account").alias("key"), value.alias("value"))


def transfers_json_publish(spark: SparkSession, base: str) -> DataFrame:
    """Each transfer message once, re-encoded as a keyed JSON message."""
    return transfer_wire_messages(transfer_messages(spark, base, PUBLISHED_FIELDS))


# Sink of the republished transfer topic; query columns bind to it by position.
TRANSFER_TOPIC_SINK = "msg_partition int, msg_offset bigint, key string, value string"


def publish_transfers(spark: SparkSession, base: str, out_path: str, partitions: int = 12) -> DataFrame:
    """Write the transfers again as keyed JSON messages, binding the sink's
    columns by position; all messages of an account share a partition."""
    rows = insert_by_position(transfers_json_publish(spark, base), StructType.fromDDL(TRANSFER_TOPIC_SINK))
    msgs = by_key(rows, "key", partitions)
    write_topic_files(as_messages(msgs, "transfers"), out_path, "overwrite")
    return spark.read.parquet(out_path)


def publish_alerts(spark: SparkSession, base: str, out_path: str, limit: int = 1_000_000,
                   partitions: int = 4) -> DataFrame:
    """Write trailing-hour alerts as JSON messages keyed by account."""
    alerts = trailing_hour_alerts(spark, base, limit)
    msgs = alerts.select(F.col("account").alias("key"), json_value(alerts.columns).alias("value"))
    write_topic_files(as_messages(by_key(msgs, "key", partitions), "transfer_alerts"), out_path, "overwrite")
    return spark.read.parquet(out_path)


def late_transfer_counts(spark: SparkSession, base: str, delay_seconds: int = 10) -> DataFrame:
    """Number of late transfers per arrival hour: what a stream with this
    watermark would drop in each hour of its runs."""
    late = late_transfers(spark, base, delay_seconds).join(
        transfer_messages(spark, base, ["msg_timestamp"]), ["msg_partition", "msg_offset"])
    return late.groupBy(hour_start(F.col("msg_timestamp")).alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("late_rows"))
