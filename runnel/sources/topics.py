"""Message tables: the landed form of a topic.

A message table has the columns of Spark's Kafka source (``key, value, topic,
partition, offset, timestamp``), so every job here runs the same on files landed
from a broker and on ``spark.read.format("kafka")``. A message is identified by
(topic, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.codecs import utf8_text
from runnel.sources.tables import read_table

MESSAGE_TABLE = "topic_messages"


def read_messages(spark: SparkSession, base: str, table: str = MESSAGE_TABLE) -> DataFrame:
    """The landed message table."""
    return read_table(spark, base, table)


def topic(messages: DataFrame, name: str, distinct: bool = False) -> DataFrame:
    """Messages of one topic (exact name), with key and value as UTF-8 text.

    Set ``distinct`` when the landing may hold a message twice as identical rows;
    the copies then collapse in a hash aggregate that combines them map-side.
    """
    df = messages.filter(F.col("topic") == F.lit(name)).select(
        "topic", "partition", "offset", "timestamp",
        utf8_text("key").alias("key"), utf8_text("value").alias("value"))
    if distinct:
        df = df.distinct()
    return df


def read_topic(spark: SparkSession, base: str, name: str, distinct: bool = False) -> DataFrame:
    """Shorthand for :func:`topic` over the landed message table under ``base``."""
    return topic(read_messages(spark, base), name, distinct)


def from_offsets(msgs: DataFrame, start) -> DataFrame:
    """Messages from a starting point, like the ``startingOffsets`` option.

    ``start`` is ``"earliest"`` (everything), ``"latest"`` (nothing already
    present) or a mapping from partition to the first offset to read; partitions
    missing from the mapping start at the earliest offset.
    """
    if start == "earliest":
        return msgs
    if start == "latest":
        return msgs.filter(F.lit(False))
    if isinstance(start, dict):
        if not start:
            return msgs
        starts = F.create_map(*[x for p, o in sorted(start.items()) for x in (F.lit(int(p)), F.lit(int(o)))])
        first = F.element_at(starts, F.col("partition"))
        return msgs.filter(first.isNull() | (F.col("offset") >= first))
    raise ValueError(f"unknown start: {start!r}")


def next_offsets(msgs: DataFrame) -> DataFrame:
    """Per topic partition, the offset a following run starts from."""
    return msgs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))


def store_next_offsets(msgs: DataFrame, path: str) -> None:
    """Write the next offsets as a small JSON table for the following run."""
    next_offsets(msgs).coalesce(1).write.mode("overwrite").json(path)


def load_offsets(spark: SparkSession, path: str, topic_name: str) -> dict[int, int]:
    """Read offsets stored by :func:`store_next_offsets` (one row per partition)."""
    rows = spark.read.json(path).filter(F.col("topic") == topic_name).collect()
    return {int(r["partition"]): int(r["next_offset"]) for r in rows}


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Per topic partition: offsets held, message count, gaps and the next offset."""
    # Copies of a message are identical rows, so a distinct keeps one of each.
    distinct = messages.select("topic", "partition", "offset", "timestamp").distinct()
    agg = distinct.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count("*").alias("messages"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"))
    return agg.select(
        "topic", "partition", "min_offset", "max_offset", "messages",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
        (F.col("max_offset") + 1).alias("next_offset"),
        "first_timestamp", "last_timestamp")


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic_name: str, starting_offsets: str = "earliest",
               stream: bool = True) -> DataFrame:
    """A Kafka topic as a message table (stream or batch), with the same columns
    as the landed tables, so every job here runs on it unchanged.

    ``starting_offsets`` takes Kafka's forms: ``earliest``, ``latest`` or a JSON
    map of per-partition offsets. Needs the Kafka connector on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    df = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                .option("subscribe", topic_name).option("startingOffsets", starting_offsets).load())
    return df.select("key", "value", "topic", "partition", "offset", "timestamp")
