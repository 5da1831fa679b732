"""Topics that jobs write as files and that read like landed ones.

Every batch of a writer is one commit. It continues each partition's offsets where the last commit ended and then
stores where it ended itself, together with the last batch of every writer. Readers see finished commits only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.sources.tables import MESSAGE_SCHEMA, read_snapshot, write_snapshot

COMMIT = "next_offsets map<int, long>, last_batches map<string, long>"


def last_commit(spark: SparkSession, path: str) -> tuple[dict[int, int], dict[str, int]]:
    """The next offset of each partition and the last finished batch of each writer."""
    stored = read_snapshot(spark, f"{path}/commits")
    row = None if stored is None else stored.first()
    return ({}, {}) if row is None else (row["next_offsets"], row["last_batches"])


def append_to_topic(messages: DataFrame, path: str, topic_name: str, writer: str, batch: int) -> None:
    """Append ``messages`` (key, value, partition) to the topic kept at ``path``, as batch number ``batch`` of ``writer``.

    Messages get gapless offsets per partition and the time of writing. A batch that was finished before is left
    alone, and one that stopped half-way is written anew, so replays repeat nothing. Batches of different writers
    must not run at the same time.

    Messages are numbered where they lie, task by task, and never sorted: a batch may hold far more of them than fit
    into memory. They are read once for each partition of the topic.
    """
    spark = messages.sparkSession
    next_offsets, last_batches = last_commit(spark, path)
    if batch <= last_batches.get(writer, -1):
        return
    rows = messages.select("key", "value", "partition", F.spark_partition_id().alias("_task")).checkpoint()
    next_offsets, starts = dict(next_offsets), []
    for partition, task, count in rows.groupBy("partition", "_task").count().collect():
        starts.append((partition, task, next_offsets.get(partition, 0)))
        next_offsets[partition] = starts[-1][-1] + count
    numbered = spark.createDataFrame([], rows.schema).withColumn("_place", F.lit(0).cast("long"))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # the row's place in its task
    for partition in {start[0] for start in starts}:
        numbered = numbered.unionByName(rows.where(F.col("partition") == partition).withColumn("_place", place))
    starts = F.broadcast(spark.createDataFrame(starts, "partition int, _task int, start long"))
    numbered.join(starts, ["partition", "_task"]).select(
        F.col("key").cast("binary"), F.col("value").cast("binary"), F.lit(topic_name).alias("topic"), "partition",
        (F.col("start") + F.col("_place")).alias("offset"), F.current_timestamp().alias("timestamp")
    ).write.mode("overwrite").parquet(f"{path}/messages/writer={writer}/batch={batch}")
    commit = (next_offsets, last_batches | {writer: batch})
    write_snapshot(spark, spark.createDataFrame([commit], COMMIT).coalesce(1), f"{path}/commits")


def read_written_topic(spark: SparkSession, path: str) -> DataFrame:
    """The finished messages of the topic at ``path``, as a message table from the earliest offset."""
    _, last_batches = last_commit(spark, path)
    if not last_batches:
        return spark.createDataFrame([], MESSAGE_SCHEMA)
    finished = F.lit(False)
    for writer, batch in last_batches.items():
        finished = finished | ((F.col("writer") == writer) & (F.col("batch") <= batch))
    stored = spark.read.schema(f"{MESSAGE_SCHEMA}, writer string, batch long").parquet(f"{path}/messages")
    return stored.where(finished).drop("writer", "batch")
