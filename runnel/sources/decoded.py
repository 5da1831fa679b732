"""Typed views of the landed topics.

Each function decodes one topic's payload with the lenient rules of
:mod:`runnel.functions.codecs` and keeps the message's partition, offset and
timestamp, so every row can be traced back to its message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.codecs import (WHOLE_NUMBER, csv_field, is_json_object, json_field, parse_json_value)
from runnel.functions.time import MAX_SECONDS
from runnel.sources.topics import read_topic

# Declared payload schemas of the JSON topics.
PAGE_STATUS_FIELDS = [("user_id", "bigint"), ("page_id", "bigint"), ("status", "string")]
ORDER_FIELDS = [("order_id", "string"), ("product_id", "string"), ("create_time", "string")]
PRODUCT_FIELDS = [("product_id", "string"), ("price", "decimal(38,18)"), ("create_time", "string")]
CLICK_FIELDS = [("id", "int"), ("name", "string"), ("click_timestamp", "bigint")]
WATCH_FIELDS = [("id", "int"), ("referenceName", "string"), ("watch_timestamp", "bigint")]
TIMED_ORDER_FIELDS = [("orderId", "string"), ("userId", "int"), ("money", "int"), ("createTime", "bigint")]
BEHAVIOR_FIELDS = [("user_id", "bigint"), ("item_id", "bigint"), ("behavior", "string")]

ENVELOPE = ["partition", "offset", "timestamp"]


def decode_json(msgs: DataFrame, fields: list[tuple[str, str]], keep: list[str] | None = None) -> DataFrame:
    """Decode JSON values into the declared ``fields``; adds ``_is_object``.

    The value is parsed once per message; each field is then read with its type
    check. A value that is not a JSON object gives nulls in every field. Where an object
    repeats a key, the last value counts.
    """
    msgs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    keep = keep if keep is not None else ENVELOPE
    parsed = msgs.select(*keep, "value", parse_json_value(F.col("value")).alias("_j"))
    obj = is_json_object(F.col("value"), F.col("_j"))
    return parsed.select(*keep, "value", obj.alias("_is_object"),
                         *[F.when(obj, json_field(F.col("_j"), n, t)).alias(n) for n, t in fields])


def json_topic(spark: SparkSession, base: str, name: str, fields: list[tuple[str, str]]) -> DataFrame:
    """One row per message of a JSON topic with its decoded fields."""
    return decode_json(read_topic(spark, base, name), fields).drop("value", "_is_object")


def decode_csv(msgs: DataFrame, fields: list[tuple[str, str]], keep: list[str] | None = None) -> DataFrame:
    """Decode comma-separated lines into ``fields``; adds ``_parsed``.

    A line parses when it has exactly as many fields as declared and every
    whole-number field holds a whole number in range. Surrounding spaces and a
    wrapping pair of double quotes are removed from each field.
    """
    keep = keep if keep is not None else ENVELOPE
    parts = F.split(F.col("value"), ",", -1)
    cols, ok = [], F.col("value").isNotNull() & (F.size(parts) == len(fields))
    for i, (name, dtype) in enumerate(fields):
        raw = csv_field(F.get(parts, i))
        if dtype in ("int", "bigint"):
            val = F.when(raw.rlike(WHOLE_NUMBER), raw.try_cast(dtype))
            ok = ok & val.isNotNull()
        else:
            val = raw
        cols.append(val.alias(name))
    return msgs.select(*keep, "value", *cols, F.coalesce(ok, F.lit(False)).alias("_parsed"))


def behavior_events(spark: SparkSession, base: str) -> DataFrame:
    """Parsed user-behaviour lines with the record timestamp as ``ts``."""
    d = decode_csv(read_topic(spark, base, "user_behavior"), BEHAVIOR_FIELDS)
    return d.where(F.col("_parsed")).select("partition", "offset", "user_id", "item_id", "behavior",
                                            F.col("timestamp").alias("ts"))


def behavior_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """User-behaviour lines that do not parse, with partition, offset and raw text."""
    d = decode_csv(read_topic(spark, base, "user_behavior"), BEHAVIOR_FIELDS)
    return d.where(~F.col("_parsed")).select("partition", "offset", "value")


def words_from_messages(msgs: DataFrame) -> DataFrame:
    """Lines ``epoch_seconds,word[,...]`` of a message table (batch or stream):
    ``word`` is the exact text after the first comma up to the next (null without
    a comma); ``event_time`` is the first field as epoch seconds when it is a
    whole number in range, else null."""
    parts = F.split(F.col("value"), ",", 3)
    word = F.when(F.size(parts) >= 2, F.get(parts, 1))
    secs = F.when(F.get(parts, 0).rlike(WHOLE_NUMBER), F.get(parts, 0).try_cast("bigint"))
    secs = F.when(F.abs(secs) <= F.lit(MAX_SECONDS), secs)
    return msgs.select("partition", "offset", "timestamp", word.alias("word"),
                       F.timestamp_seconds(secs).alias("event_time"))


def word_lines(spark: SparkSession, base: str) -> DataFrame:
    """The word_lines topic as (partition, offset, timestamp, word, event_time)."""
    return words_from_messages(read_topic(spark, base, "word_lines"))
