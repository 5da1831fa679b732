"""The upsert topic of transfer types: JSON key ``{"tran_type_id": N}``, JSON
value with the type's fields, and a null value as a delete (tombstone).

Read as a table it is the latest message per key; read as a history each
message is a version of its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.codecs import is_json_object, json_field, parse_json_value, utf8_text
from runnel.functions.time import parse_utc
from runnel.sources.tables import read_table

# Text form of update_time in the value JSON, read as UTC.
UPDATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def decode_type_messages(log: DataFrame) -> DataFrame:
    """Decode an upsert message table of types.

    Adds ``tran_type_id`` (from the key JSON), ``deleted`` (null value),
    ``tran_type_name`` and ``update_time`` (from the value JSON), keeping
    partition, offset, timestamp and the key and value as text.
    """
    df = log.select("partition", "offset", "timestamp",
                    utf8_text("key").alias("key"), utf8_text("value").alias("value"))
    df = df.withColumn("_k", parse_json_value(F.col("key"))).withColumn("_v", parse_json_value(F.col("value")))
    key_obj = is_json_object(F.col("key"), F.col("_k"))
    val_obj = is_json_object(F.col("value"), F.col("_v"))
    return (df.withColumn("tran_type_id", F.when(key_obj, json_field(F.col("_k"), "tran_type_id", "int")))
              .withColumn("deleted", F.col("value").isNull())
              .withColumn("tran_type_name", F.when(val_obj, json_field(F.col("_v"), "tran_type_name", "string")))
              .withColumn("update_time", F.when(val_obj, parse_utc(
                  json_field(F.col("_v"), "update_time", "string"), UPDATE_TIME_FORMAT)))
              .drop("_k", "_v"))


def read_type_log(spark: SparkSession, base: str, table: str = "tran_type_log") -> DataFrame:
    """Decoded messages of the type topic landed under ``base``."""
    return decode_type_messages(read_table(spark, base, table))


def latest_per_key(types: DataFrame) -> DataFrame:
    """The last message of each type id by (partition, offset), tombstones kept."""
    last = F.max(F.struct("partition", "offset", "timestamp", "key", "value", "deleted",
                          "tran_type_name", "update_time")).alias("m")
    return (types.where(F.col("tran_type_id").isNotNull()).groupBy("tran_type_id").agg(last)
                 .select("tran_type_id", "m.*"))


def type_versions(types: DataFrame) -> DataFrame:
    """Each message as a version: ``version_time`` is update_time, or the message
    timestamp for a delete."""
    return types.withColumn(
        "version_time", F.when(F.col("deleted"), F.col("timestamp")).otherwise(F.col("update_time")))
