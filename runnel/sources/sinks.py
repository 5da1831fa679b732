"""Writing message tables: JSON values, positional inserts, round-robin and
keyed partitioning. The same DataFrame goes to ``write.format("kafka")`` on a
broker or to Parquet files as a landed topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def json_value(columns: list[str], time_format: str = WIRE_TIME_FORMAT):
    """JSON object of ``columns`` with nulls written out and timestamps as UTC
    text (whatever the session's time zone)."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false", "timestampFormat": time_format,
                                          "timeZone": "UTC"})


def insert_by_position(df: DataFrame, target: StructType) -> DataFrame:
    """Bind a query's columns to a target schema by position, casting to the
    target's types, as ``INSERT INTO t SELECT ...`` does."""
    if len(df.columns) != len(target.fields):
        raise ValueError(f"{len(df.columns)} columns for {len(target.fields)} target columns")
    return df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target.fields)])


def round_robin(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows over ``partitions`` topic partitions in turn.

    Each task numbers its rows and starts at a partition of its own, so small tasks
    are spread too, without any shuffle.
    """
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return df.withColumn("partition", F.pmod(row + F.spark_partition_id(), F.lit(partitions)).cast("int"))


def by_key(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Assign the topic partition from a hash of the key: all messages of a key
    land in one partition."""
    return df.withColumn("partition", F.pmod(F.xxhash64(F.col(key)), F.lit(partitions)).cast("int"))


def as_messages(df: DataFrame, topic_name: str) -> DataFrame:
    """Shape key, value and partition columns into a message table."""
    return df.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                     F.lit(topic_name).alias("topic"), F.col("partition").cast("int").alias("partition"))


def write_topic_files(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Land a message table as Parquet, one folder per topic partition."""
    messages.write.mode(mode).partitionBy("partition").parquet(path)


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic_name: str) -> None:
    """Send a message table to a Kafka topic (needs the Kafka connector on the
    classpath; the ``partition`` column picks the partition)."""
    (messages.select("key", "value", "partition").write.format("kafka")
             .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic_name).save())
