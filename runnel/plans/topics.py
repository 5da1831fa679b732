"""Jobs over the small message topics: decoding, filters, word counts,
lateness, windowed order stats, and joins of orders, products, clicks and watches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runnel.functions.codecs import first_two_fields
from runnel.functions.time import epoch_millis, epoch_millis_to_second, hour_start, parse_utc, tumbling
from runnel.operators.asof import VERSION, asof_join, validity_intervals
from runnel.operators.joins import interval_join
from runnel.operators.lateness import flag_late
from runnel.operators.topk import top_k
from runnel.session import run_folder
from runnel.sources.decoded import (CLICK_FIELDS, ORDER_FIELDS, PAGE_STATUS_FIELDS, PRODUCT_FIELDS,
                                    TIMED_ORDER_FIELDS, WATCH_FIELDS, behavior_events, decode_json, json_topic,
                                    word_lines)
from runnel.sources.catalog import save_in_database
from runnel.sources.sinks import as_messages, by_key, insert_by_position, json_value, round_robin, write_topic_files
from runnel.sources.tables import path_exists
from runnel.sources.topics import from_offsets, offset_ranges, read_messages, read_topic


def _duck_field(name: str, dtype: str, j: str = "j") -> str:
    """DuckDB expression reading a JSON field with the same type rules as the Spark decoder."""
    path = f"'$.{name}'"
    kind = f"json_type({j}, {path})"
    text = f"json_extract_string({j}, {path})"
    if dtype == "string":
        return f"CASE WHEN {kind} = 'VARCHAR' THEN {text} END AS {name}"
    if dtype in ("int", "bigint"):
        sql_t = "INTEGER" if dtype == "int" else "BIGINT"
        return (f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS {sql_t}) "
                f"WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS {sql_t}) "
                f"END AS {name}")
    if dtype.startswith("decimal"):
        return (f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({text} AS DECIMAL(38,18)) "
                f"WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, '-?[0-9]+(\\.[0-9]+)?([eE][-+]?[0-9]+)?') "
                f"THEN TRY_CAST({text} AS DECIMAL(38,18)) END AS {name}")
    raise ValueError(dtype)


def duck_topic(cte: str, topic_name: str, fields: list[tuple[str, str]]) -> str:
    """DuckDB CTE decoding one JSON topic: envelope, object flag and fields."""
    cols = ", ".join(_duck_field(n, t) for n, t in fields)
    return f"""{cte}_raw AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", decode(value) AS v,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM topic_messages WHERE topic = '{topic_name}'),
{cte} AS (SELECT "partition", "offset", "timestamp", v, j IS NOT NULL AS is_object, {cols} FROM {cte}_raw)"""


# -- scans and decoding ----------------------------------------------------------------

def topic_scan_from_offsets(spark: SparkSession, base: str, topic_name: str = "text_pairs",
                            start="earliest") -> DataFrame:
    """A topic read as text from 'earliest', 'latest' or stored per-partition offsets."""
    msgs = from_offsets(read_topic(spark, base, topic_name), start)
    return msgs.select("partition", "offset", "timestamp", "key", "value")


TOPIC_SCAN_FROM_OFFSETS_SQL = """
SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", decode(key) AS key, decode(value) AS value
FROM topic_messages WHERE topic = 'text_pairs'
"""


OFFSETS = "topic string, partition int, next_offset long"


def incremental_topic_scan(spark: SparkSession, base: str, topic_name: str, offsets_path: str) -> DataFrame:
    """Read a topic from the offsets stored by the previous run (earliest when
    none are stored), store the next offsets for the following run, and return
    the rows read. The rows are checkpointed first, so storing the offsets does
    not change what this run returns."""
    stored = (spark.read.schema(OFFSETS).json(offsets_path).checkpoint(eager=True)
              if path_exists(spark, offsets_path) else spark.createDataFrame([], OFFSETS))
    start = {r["partition"]: r["next_offset"] for r in stored.where(F.col("topic") == topic_name).collect()} or "earliest"
    rows = from_offsets(read_topic(spark, base, topic_name), start).checkpoint(eager=True)
    if rows.take(1):
        previous = start if isinstance(start, dict) else {}
        nxt = {r["partition"]: r["next_offset"] for r in
               rows.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset")).collect()}
        merged = {**previous, **nxt}
        own = spark.createDataFrame([(topic_name, p, o) for p, o in sorted(merged.items())], OFFSETS)
        stored.where(F.col("topic") != topic_name).unionByName(own).coalesce(1).write.mode("overwrite").json(offsets_path)
    return rows.select("partition", "offset", "timestamp", "key", "value")


def json_topic_decode(spark: SparkSession, base: str, topic_name: str = "page_status",
                      fields: list[tuple[str, str]] = PAGE_STATUS_FIELDS) -> DataFrame:
    """Messages of a JSON topic whose value is an object, decoded into ``fields``."""
    d = decode_json(read_topic(spark, base, topic_name), fields)
    return d.where(F.col("_is_object")).select("partition", "offset", "timestamp", *[n for n, _ in fields])


def json_topic_quarantine(spark: SparkSession, base: str, topic_name: str = "page_status",
                          fields: list[tuple[str, str]] = PAGE_STATUS_FIELDS) -> DataFrame:
    """Messages of a JSON topic whose value is null or not a JSON object."""
    d = decode_json(read_topic(spark, base, topic_name), fields)
    return d.where(~F.col("_is_object")).select("partition", "offset", F.col("value").alias("raw"))


JSON_TOPIC_DECODE_SQL = "WITH " + duck_topic("ps", "page_status", PAGE_STATUS_FIELDS) + """
SELECT "partition", "offset", "timestamp", user_id, page_id, status FROM ps WHERE is_object
"""


def text_topic_first_two_fields(spark: SparkSession, base: str) -> DataFrame:
    """The text_pairs topic from its earliest offsets, each line as its first two fields."""
    msgs = from_offsets(read_topic(spark, base, "text_pairs"), "earliest")
    first, second = first_two_fields(F.col("value"))
    return msgs.select("partition", "offset", first.alias("first"), second.alias("second"))


TEXT_TOPIC_FIRST_TWO_FIELDS_SQL = """
WITH t AS (SELECT "partition", "offset", decode(value) AS v FROM topic_messages WHERE topic = 'text_pairs')
SELECT "partition", "offset", split_part(v, ',', 1) AS first,
       CASE WHEN contains(v, ',') THEN split_part(v, ',', 2) END AS second FROM t
"""


def behavior_csv_with_ts(spark: SparkSession, base: str) -> DataFrame:
    """The user_behavior CSV topic as typed rows with the record timestamp."""
    return behavior_events(spark, base)


BEHAVIOR_CTE = """
b_raw AS (SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, decode(value) AS v
          FROM topic_messages WHERE topic = 'user_behavior'),
b_parts AS (SELECT *, string_split(v, ',') AS p FROM b_raw WHERE v IS NOT NULL),
b_clean AS (SELECT "partition", "offset", ts, len(p) AS n,
   trim(regexp_replace(trim(p[1]), '^"(.*)"$', '\\1')) AS f1,
   trim(regexp_replace(trim(p[2]), '^"(.*)"$', '\\1')) AS f2,
   trim(regexp_replace(trim(p[3]), '^"(.*)"$', '\\1')) AS f3 FROM b_parts),
behavior AS (SELECT "partition", "offset", TRY_CAST(f1 AS BIGINT) AS user_id, TRY_CAST(f2 AS BIGINT) AS item_id,
   f3 AS behavior, ts FROM b_clean
   WHERE n = 3 AND regexp_full_match(f1, '-?[0-9]+') AND regexp_full_match(f2, '-?[0-9]+')
     AND TRY_CAST(f1 AS BIGINT) IS NOT NULL AND TRY_CAST(f2 AS BIGINT) IS NOT NULL)
"""

BEHAVIOR_CSV_WITH_TS_SQL = "WITH " + BEHAVIOR_CTE + "SELECT * FROM behavior"


def study_behavior_filter(spark: SparkSession, base: str, needle: str = "study") -> DataFrame:
    """User-behaviour events whose behaviour contains ``needle`` (case-sensitive)."""
    return behavior_events(spark, base).where(F.col("behavior").contains(needle))


STUDY_BEHAVIOR_FILTER_SQL = "WITH " + BEHAVIOR_CTE + "SELECT * FROM behavior WHERE contains(behavior, 'study')"


def behavior_hourly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events and distinct users per UTC hour of the record timestamp and behaviour."""
    b = behavior_events(spark, base)
    return b.groupBy(hour_start(F.col("ts")).alias("hour"), "behavior").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


BEHAVIOR_HOURLY_COUNTS_SQL = "WITH " + BEHAVIOR_CTE + """
SELECT date_trunc('hour', ts) AS hour, behavior, COUNT(*) AS events, COUNT(DISTINCT user_id) AS users
FROM behavior GROUP BY ALL
"""


def topic_offset_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: offsets held, messages, missing offsets and the next offset."""
    return offset_ranges(read_messages(spark, base))


TOPIC_OFFSET_RANGES_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages)
SELECT topic, "partition", MIN("offset") AS min_offset, MAX("offset") AS max_offset, COUNT(*) AS messages,
       MAX("offset") - MIN("offset") + 1 - COUNT(*) AS missing, MAX("offset") + 1 AS next_offset,
       timezone('UTC', MIN("timestamp")) AS first_timestamp, timezone('UTC', MAX("timestamp")) AS last_timestamp
FROM m GROUP BY ALL
"""


# -- page status ------------------------------------------------------------------------

def page_success_forward(spark: SparkSession, base: str) -> DataFrame:
    """Page-status messages whose status is exactly 'success'."""
    ps = json_topic(spark, base, "page_status", PAGE_STATUS_FIELDS)
    return ps.where(F.col("status") == "success").select("partition", "offset", "user_id", "page_id", "status")


PAGE_SUCCESS_FORWARD_SQL = "WITH " + duck_topic("ps", "page_status", PAGE_STATUS_FIELDS) + """
SELECT "partition", "offset", user_id, page_id, status FROM ps WHERE status = 'success'
"""


def namespaced_page_status_table(spark: SparkSession, base: str, database: str = "page_logs", table: str = "page_status",
                                 comment: str = "Decoded topics of page loads", properties: dict[str, str] | None = None) -> DataFrame:
    """Keep every page-status message, decoded, as a table of a named database, and scan it by its name."""
    rows = json_topic(spark, base, "page_status", PAGE_STATUS_FIELDS).select("partition", "offset", "user_id", "page_id", "status")
    return save_in_database(spark, rows, database, table, comment, properties or {"source": "page_status"}, run_folder(spark, "page-status"))


NAMESPACED_PAGE_STATUS_TABLE_SQL = "WITH " + duck_topic("ps", "page_status", PAGE_STATUS_FIELDS) + """
SELECT "partition", "offset", user_id, page_id, status FROM ps
"""


# -- words ------------------------------------------------------------------------------

def exactly_twice_words(spark: SparkSession, base: str) -> DataFrame:
    """Words that occur in exactly two lines of the word_lines topic."""
    w = word_lines(spark, base).where(F.col("word").isNotNull())
    return (w.groupBy("word").agg(F.count(F.lit(1)).alias("frequency"))
             .where(F.col("frequency") == 2))


WORDS_CTE = """
wl AS (SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", decode(value) AS v
       FROM topic_messages WHERE topic = 'word_lines'),
words AS (SELECT "partition", "offset", "timestamp", v,
            CASE WHEN contains(v, ',') THEN split_part(v, ',', 2) END AS word,
            CASE WHEN regexp_full_match(split_part(v, ',', 1), '-?[0-9]+')
                 THEN to_timestamp(CAST(split_part(v, ',', 1) AS BIGINT))::TIMESTAMPTZ END AS et
          FROM wl)
"""

EXACTLY_TWICE_WORDS_SQL = "WITH " + WORDS_CTE + """
SELECT word, COUNT(*) AS frequency FROM words WHERE word IS NOT NULL GROUP BY word HAVING COUNT(*) = 2
"""


def exactly_twice_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Retract stream of the exactly-twice filter in arrival order: a word is added
    by its second message and retracted by its third.

    Only a word's first three messages matter, so this is a top-3 per word that
    is first taken per (word, hash of offset) part, which keeps common words
    from landing in one task.
    """
    w = word_lines(spark, base).where(F.col("word").isNotNull())
    first3 = top_k(w, ["word"], [F.col("timestamp"), F.col("partition"), F.col("offset")], 3, "offset",
                   rank_col="seq")
    return (first3.where(F.col("seq") >= 2)
                  .select("word", F.col("seq").cast("long").alias("seq"), (F.col("seq") == 2).alias("flag"),
                          F.lit(2).cast("long").alias("frequency")))


EXACTLY_TWICE_CHANGELOG_SQL = "WITH " + WORDS_CTE + """,
r AS (SELECT word, row_number() OVER (PARTITION BY word ORDER BY "timestamp", "partition", "offset") AS seq
      FROM words WHERE word IS NOT NULL)
SELECT word, seq, seq = 2 AS flag, CAST(2 AS BIGINT) AS frequency FROM r WHERE seq IN (2, 3)
"""


def timed_words(spark: SparkSession, base: str) -> DataFrame:
    """Word lines with a whole-number epoch-second first field and a word."""
    return word_lines(spark, base).where(F.col("word").isNotNull() & F.col("event_time").isNotNull())


def word_count_10s(spark: SparkSession, base: str, window_seconds: int = 10) -> DataFrame:
    """Words per 10-second event-time window, every line counted however late."""
    w = timed_words(spark, base)
    return (w.groupBy(tumbling("event_time", window_seconds).alias("w"), "word")
             .agg(F.count(F.lit(1)).alias("cnt"))
             .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "cnt"))


WORD_COUNT_10S_SQL = "WITH " + WORDS_CTE + """
SELECT timezone('UTC', time_bucket(INTERVAL 10 SECOND, et)) AS window_start,
       timezone('UTC', time_bucket(INTERVAL 10 SECOND, et)) + INTERVAL 10 SECOND AS window_end,
       word, COUNT(*) AS cnt
FROM words WHERE word IS NOT NULL AND et IS NOT NULL GROUP BY ALL
"""

WORD_ARRIVAL = ["timestamp", "partition", "offset"]


def _flag_late_words(spark: SparkSession, base: str, window_seconds: int, delay_seconds: int) -> DataFrame:
    return flag_late(timed_words(spark, base), "event_time", WORD_ARRIVAL, delay_seconds, window_seconds)


def late_words(spark: SparkSession, base: str, window_seconds: int = 10, delay_seconds: int = 10) -> DataFrame:
    """Word lines a windowed count drops because their window had closed."""
    f = _flag_late_words(spark, base, window_seconds, delay_seconds).where(F.col("_late"))
    return f.select("partition", "offset", "word", "event_time",
                    tumbling("event_time", window_seconds).start.alias("window_start"), "watermark")


LATE_WORDS_SQL = "WITH " + WORDS_CTE + """,
v AS (SELECT * FROM words WHERE word IS NOT NULL AND et IS NOT NULL),
m AS (SELECT *, MAX(et) OVER (ORDER BY "timestamp", "partition", "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS wm FROM v)
SELECT "partition", "offset", word, timezone('UTC', et) AS event_time,
       timezone('UTC', time_bucket(INTERVAL 10 SECOND, et)) AS window_start, timezone('UTC', wm) AS watermark
FROM m WHERE time_bucket(INTERVAL 10 SECOND, et) + INTERVAL 10 SECOND - INTERVAL 1 MILLISECOND <= wm
"""


def window_word_count_on_time(spark: SparkSession, base: str, window_seconds: int = 10,
                              delay_seconds: int = 10) -> DataFrame:
    """The windowed word count as a stream finally emits it: late lines dropped."""
    f = _flag_late_words(spark, base, window_seconds, delay_seconds).where(~F.col("_late"))
    return (f.groupBy(tumbling("event_time", window_seconds).alias("w"), "word")
             .agg(F.count(F.lit(1)).alias("cnt"))
             .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "cnt"))


WINDOW_WORD_COUNT_ON_TIME_SQL = "WITH " + WORDS_CTE + """,
v AS (SELECT * FROM words WHERE word IS NOT NULL AND et IS NOT NULL),
m AS (SELECT *, MAX(et) OVER (ORDER BY "timestamp", "partition", "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS wm FROM v)
SELECT timezone('UTC', time_bucket(INTERVAL 10 SECOND, et)) AS window_start,
       timezone('UTC', time_bucket(INTERVAL 10 SECOND, et)) + INTERVAL 10 SECOND AS window_end,
       word, COUNT(*) AS cnt
FROM m WHERE NOT coalesce(time_bucket(INTERVAL 10 SECOND, et) + INTERVAL 10 SECOND - INTERVAL 1 MILLISECOND <= wm, false)
GROUP BY ALL
"""


# -- timed orders ----------------------------------------------------------------------

def timed_orders(spark: SparkSession, base: str) -> DataFrame:
    return json_topic(spark, base, "timed_orders", TIMED_ORDER_FIELDS)


def user_5s_order_stats(spark: SparkSession, base: str, window_seconds: int = 5) -> DataFrame:
    """Orders, largest and smallest amount per user and 5-second event-time window."""
    o = timed_orders(spark, base).where(F.col("createTime").isNotNull())
    return (o.groupBy("userId", tumbling(epoch_millis(F.col("createTime")), window_seconds).alias("w"))
             .agg(F.count("orderId").alias("totalCount"), F.max("money").alias("maxMoney"),
                  F.min("money").alias("minMoney"))
             .select("userId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "totalCount", "maxMoney", "minMoney"))


TIMED_ORDERS_CTE = duck_topic("tord", "timed_orders", TIMED_ORDER_FIELDS)

USER_5S_ORDER_STATS_SQL = "WITH " + TIMED_ORDERS_CTE + """
SELECT userId, make_timestamp((createTime - ((createTime % 5000) + 5000) % 5000) * 1000) AS window_start,
       make_timestamp((createTime - ((createTime % 5000) + 5000) % 5000 + 5000) * 1000) AS window_end,
       COUNT(orderId) AS totalCount, MAX(money) AS maxMoney, MIN(money) AS minMoney
FROM tord WHERE createTime IS NOT NULL GROUP BY ALL
"""


def nonnull_count_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Per user, the number of timed orders with a non-null amount."""
    return timed_orders(spark, base).groupBy("userId").agg(F.count("money").alias("cnt"))


NONNULL_COUNT_PER_USER_SQL = "WITH " + TIMED_ORDERS_CTE + """
SELECT userId, COUNT(money) AS cnt FROM tord GROUP BY userId
"""


def user_money_totals(spark: SparkSession, base: str) -> DataFrame:
    """Final per-user order count and amount total (the settled running sum)."""
    return timed_orders(spark, base).groupBy("userId").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("money").alias("money_total"))


USER_MONEY_TOTALS_SQL = "WITH " + TIMED_ORDERS_CTE + """
SELECT userId, COUNT(*) AS orders, CAST(SUM(money) AS BIGINT) AS money_total FROM tord GROUP BY userId
"""


# -- clicks and watches ------------------------------------------------------------------

def clicks(spark: SparkSession, base: str) -> DataFrame:
    return json_topic(spark, base, "click_events", CLICK_FIELDS)


def watches(spark: SparkSession, base: str) -> DataFrame:
    return json_topic(spark, base, "watch_events", WATCH_FIELDS)


def join_clicks_watches(c: DataFrame, w: DataFrame) -> DataFrame:
    """Every click paired with every watch of the same non-null id."""
    c = c.select(F.col("partition").alias("click_partition"), F.col("offset").alias("click_offset"),
                 F.col("id").alias("sourceId"))
    w = w.select(F.col("partition").alias("watch_partition"), F.col("offset").alias("watch_offset"),
                 F.col("id").alias("_wid"), "referenceName")
    return (c.join(w, c["sourceId"] == w["_wid"], "inner")
             .select("click_partition", "click_offset", "watch_partition", "watch_offset", "sourceId",
                     "referenceName"))


def click_watch_join(spark: SparkSession, base: str) -> DataFrame:
    """Every click paired with every watch of the same id, with no time bound."""
    return join_clicks_watches(clicks(spark, base), watches(spark, base))


CLICKS_WATCHES_CTE = (duck_topic("clk", "click_events", CLICK_FIELDS) + ",\n"
                      + duck_topic("wat", "watch_events", WATCH_FIELDS))

CLICK_WATCH_JOIN_SQL = "WITH " + CLICKS_WATCHES_CTE + """
SELECT clk."partition" AS click_partition, clk."offset" AS click_offset, wat."partition" AS watch_partition,
       wat."offset" AS watch_offset, clk.id AS sourceId, wat.referenceName
FROM clk JOIN wat ON clk.id = wat.id
"""


def click_watch_interval_join(spark: SparkSession, base: str, bound_seconds: float = 30) -> DataFrame:
    """Clicks and watches of the same id whose event times are within the bound."""
    c = clicks(spark, base).select(
        F.col("partition").alias("click_partition"), F.col("offset").alias("click_offset"),
        "id", epoch_millis(F.col("click_timestamp")).alias("click_time"))
    w = watches(spark, base).select(
        F.col("partition").alias("watch_partition"), F.col("offset").alias("watch_offset"),
        F.col("id").alias("_wid"), epoch_millis(F.col("watch_timestamp")).alias("watch_time"), "referenceName")
    j = interval_join(c, w, "id", "_wid", "click_time", "watch_time", bound_seconds)
    return j.select("click_partition", "click_offset", "watch_partition", "watch_offset", "id",
                    "click_time", "watch_time", "referenceName")


CLICK_WATCH_INTERVAL_JOIN_SQL = "WITH " + CLICKS_WATCHES_CTE + """
SELECT clk."partition" AS click_partition, clk."offset" AS click_offset, wat."partition" AS watch_partition,
       wat."offset" AS watch_offset, clk.id AS id, make_timestamp(clk.click_timestamp * 1000) AS click_time,
       make_timestamp(wat.watch_timestamp * 1000) AS watch_time, wat.referenceName
FROM clk JOIN wat ON clk.id = wat.id
WHERE abs(clk.click_timestamp - wat.watch_timestamp) <= 30000
"""


def click_events_with_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Click messages decoded, with the event time truncated to whole seconds."""
    c = clicks(spark, base)
    return c.select("partition", "offset", "id", "name", "click_timestamp",
                    epoch_millis_to_second(F.col("click_timestamp")).alias("ets"))


CLICK_EVENTS_WITH_EVENT_TIME_SQL = "WITH " + duck_topic("clk", "click_events", CLICK_FIELDS) + """
SELECT "partition", "offset", id, name, click_timestamp,
       make_timestamp(CAST(floor(click_timestamp / 1000) AS BIGINT) * 1000000) AS ets FROM clk
"""


# -- orders and products -------------------------------------------------------------------

def orders(spark: SparkSession, base: str) -> DataFrame:
    return json_topic(spark, base, "order_events", ORDER_FIELDS)


def products(spark: SparkSession, base: str) -> DataFrame:
    return json_topic(spark, base, "product_events", PRODUCT_FIELDS)


def order_side(o: DataFrame) -> DataFrame:
    return o.where(F.col("order_id").isNotNull()).select(
        F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"), "order_id",
        F.col("product_id").alias("_opid"), F.col("create_time").alias("order_create_time"),
        F.col("timestamp").alias("order_proctime"))


def product_side(p: DataFrame) -> DataFrame:
    return p.where(F.col("product_id").isNotNull()).select(
        F.col("partition").alias("product_partition"), F.col("offset").alias("product_offset"), "product_id",
        "price", F.col("create_time").alias("product_create_time"), F.col("timestamp").alias("product_proctime"))


DETAIL_COLUMNS = ["order_partition", "order_offset", "product_partition", "product_offset", "order_id",
                  "producer_id", "price", "order_create_time", "product_create_time"]


def order_product_detail(spark: SparkSession, base: str) -> DataFrame:
    """Orders joined to every product message of their product id, with no time bound."""
    o, p = order_side(orders(spark, base)), product_side(products(spark, base))
    j = o.join(p, o["_opid"] == p["product_id"], "inner")
    return j.select("order_partition", "order_offset", "product_partition", "product_offset", "order_id",
                    F.col("product_id").alias("producer_id"), "price", "order_create_time", "product_create_time")


ORDERS_PRODUCTS_CTE = (duck_topic("ord", "order_events", ORDER_FIELDS) + ",\n"
                       + duck_topic("prd", "product_events", PRODUCT_FIELDS))

ORDER_PRODUCT_DETAIL_SQL = "WITH " + ORDERS_PRODUCTS_CTE + """
SELECT ord."partition" AS order_partition, ord."offset" AS order_offset, prd."partition" AS product_partition,
       prd."offset" AS product_offset, ord.order_id, prd.product_id AS producer_id, prd.price,
       ord.create_time AS order_create_time, prd.create_time AS product_create_time
FROM ord JOIN prd ON ord.product_id = prd.product_id WHERE ord.order_id IS NOT NULL
"""


def order_product_within_30s(spark: SparkSession, base: str, bound_seconds: float = 30) -> DataFrame:
    """Orders joined to product messages of their product that arrived within the bound."""
    o, p = order_side(orders(spark, base)), product_side(products(spark, base))
    j = interval_join(o, p, "_opid", "product_id", "order_proctime", "product_proctime", bound_seconds)
    return j.select("order_partition", "order_offset", "product_partition", "product_offset", "order_id",
                    "product_id", "price", "order_create_time", "product_create_time", "order_proctime",
                    "product_proctime")


ORDER_PRODUCT_WITHIN_30S_SQL = "WITH " + ORDERS_PRODUCTS_CTE + """
SELECT ord."partition" AS order_partition, ord."offset" AS order_offset, prd."partition" AS product_partition,
       prd."offset" AS product_offset, ord.order_id, prd.product_id, prd.price,
       ord.create_time AS order_create_time, prd.create_time AS product_create_time,
       ord."timestamp" AS order_proctime, prd."timestamp" AS product_proctime
FROM ord JOIN prd ON ord.product_id = prd.product_id
WHERE ord.order_id IS NOT NULL AND abs(epoch_us(ord."timestamp") - epoch_us(prd."timestamp")) <= 30000000
"""


def product_latest_price(spark: SparkSession, base: str) -> DataFrame:
    """Latest known price per product id in arrival order, with its message count."""
    p = products(spark, base).where(F.col("product_id").isNotNull())
    last = F.max(F.when(F.col("price").isNotNull(),
                        F.struct("timestamp", "partition", "offset", "price", "create_time"))).alias("m")
    return (p.groupBy("product_id").agg(last, F.count(F.lit(1)).alias("messages"))
             .select("product_id", "m.price", "m.create_time", "m.partition", "m.offset", "messages"))


PRODUCT_LATEST_PRICE_SQL = "WITH " + duck_topic("prd", "product_events", PRODUCT_FIELDS) + """,
c AS (SELECT product_id, COUNT(*) AS messages FROM prd WHERE product_id IS NOT NULL GROUP BY product_id),
l AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY "timestamp" DESC, "partition" DESC,
                                   "offset" DESC) AS rn
      FROM prd WHERE product_id IS NOT NULL AND price IS NOT NULL)
SELECT c.product_id, l.price, l.create_time, l."partition", l."offset", c.messages
FROM c LEFT JOIN l ON c.product_id = l.product_id AND l.rn = 1
"""

# Text forms of create_time, read as UTC.
CREATE_TIME_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss'Z'"]


def parse_create_time(col) -> F.Column:
    return F.coalesce(*[parse_utc(col, fmt) for fmt in CREATE_TIME_FORMATS])


def order_price_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each order priced with its product's price current at the order's time."""
    o = orders(spark, base).where(F.col("order_id").isNotNull()).select(
        F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"), "order_id",
        "product_id", parse_create_time(F.col("create_time")).alias("order_time"))
    p = products(spark, base).select(
        "product_id", "price", parse_create_time(F.col("create_time")).alias("price_time"),
        "timestamp", "partition", "offset", F.lit(False).alias("deleted"))
    p = p.where(F.col("product_id").isNotNull() & F.col("price").isNotNull() & F.col("price_time").isNotNull())
    # The product topic grows with the data, so successors are found with a balanced scan.
    iv = validity_intervals(p, "product_id", "price_time", ["timestamp", "partition", "offset"], balanced=True)
    j = asof_join(o, iv, "product_id", "order_time", "product_id", ["price", "price_time"])
    found = F.col("kind") == F.lit(VERSION)
    return j.select("order_partition", "order_offset", "order_id", "product_id", "order_time",
                    F.when(found, F.col("price")).alias("price"), F.when(found, F.col("price_time")).alias("price_time"))


ORDER_PRICE_AS_OF_SQL = "WITH " + ORDERS_PRODUCTS_CTE + """,
o AS (SELECT "partition" AS order_partition, "offset" AS order_offset, order_id, product_id,
             coalesce(try_strptime(create_time, '%Y-%m-%d %H:%M:%S'), try_strptime(create_time, '%Y-%m-%dT%H:%M:%SZ')) AS order_time
      FROM ord WHERE order_id IS NOT NULL),
p AS (SELECT product_id, price, "timestamp" AS ts, "partition" AS pp, "offset" AS po,
             coalesce(try_strptime(create_time, '%Y-%m-%d %H:%M:%S'), try_strptime(create_time, '%Y-%m-%dT%H:%M:%SZ')) AS price_time
      FROM prd),
pv AS (SELECT * FROM p WHERE product_id IS NOT NULL AND price IS NOT NULL AND price_time IS NOT NULL),
c AS (SELECT o.*, pv.price, pv.price_time,
             row_number() OVER (PARTITION BY o.order_partition, o.order_offset
                                ORDER BY pv.price_time DESC, pv.ts DESC, pv.pp DESC, pv.po DESC) AS rn
      FROM o LEFT JOIN pv ON o.product_id = pv.product_id AND pv.price_time <= o.order_time)
SELECT order_partition, order_offset, order_id, product_id, order_time, price, price_time FROM c WHERE rn = 1
"""


# -- publishing and catalog jobs ----------------------------------------------------------

# Sink of order details, bound by position: the product id lands in producer_id.
ORDER_DETAIL_SINK = ("order_id string, producer_id string, price decimal(38,18), "
                     "order_create_time string, product_create_time string")


def forward_success_pages(spark: SparkSession, base: str, out_path: str, partitions: int = 4) -> DataFrame:
    """Write the 'success' page-status rows as JSON messages to an output topic,
    spread round-robin over its partitions; returns the written messages."""
    rows = page_success_forward(spark, base)
    msgs = as_messages(round_robin(rows.select(F.lit(None).cast("string").alias("key"),
                                               json_value(["user_id", "page_id", "status"]).alias("value")),
                                   partitions), "page_status_success")
    write_topic_files(msgs, out_path, "overwrite")
    return spark.read.parquet(out_path)


def publish_order_details(spark: SparkSession, base: str, out_path: str, partitions: int = 4,
                          within_seconds: float | None = None) -> DataFrame:
    """Write joined order details as JSON messages to the order_detail topic,
    inserting into the sink's columns by position."""
    if within_seconds is None:
        detail = order_product_detail(spark, base).drop(
            "order_partition", "order_offset", "product_partition", "product_offset")
        sink = StructType.fromDDL(ORDER_DETAIL_SINK)
        rows = insert_by_position(detail, sink)
    else:
        rows = order_product_within_30s(spark, base, within_seconds).drop(
            "order_partition", "order_offset", "product_partition", "product_offset")
    msgs = rows.select(F.col("order_id").alias("key"), json_value(rows.columns).alias("value"))
    write_topic_files(as_messages(by_key(msgs, "key", partitions), "order_detail"), out_path, "overwrite")
    return spark.read.parquet(out_path)


def register_click_tables(spark: SparkSession, base: str, database: str) -> None:
    """Keep the decoded click and watch topics as tables of one database."""
    save_in_database(spark, clicks(spark, base), database, "click_events")
    save_in_database(spark, watches(spark, base), database, "watch_events")


def click_watch_join_from_catalog(spark: SparkSession, database: str) -> DataFrame:
    """The click-watch join reading both topics by qualified table names."""
    return join_clicks_watches(spark.table(f"`{database}`.click_events"), spark.table(f"`{database}`.watch_events"))
