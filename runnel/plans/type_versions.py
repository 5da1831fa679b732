"""Jobs over the upsert topic of transfer types, alone and joined to transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.functions.time import utc_day
from runnel.operators.asof import BEFORE_FIRST, DELETE, VERSION, asof_join, validity_intervals
from runnel.operators.partitioning import join_dimension
from runnel.plans.transfers import first_arrivals, normalize_transfers
from runnel.session import run_folder
from runnel.sources.tables import path_exists
from runnel.sources.transfers import read_transfers, transfer_messages
from runnel.sources.type_log import latest_per_key, read_type_log, type_versions

# DuckDB view of the type topic decoded like the Spark reader, shared by the SQL below.
TYPE_MESSAGES_CTE = """
types AS (
  SELECT "partition", "offset", "timestamp", decode(key) AS key_text, decode(value) AS value_text,
    CASE WHEN json_type(decode(key), '$.tran_type_id') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract(decode(key), '$.tran_type_id') AS INTEGER)
         WHEN json_type(decode(key), '$.tran_type_id') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(decode(key), '$.tran_type_id'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(decode(key), '$.tran_type_id') AS INTEGER) END AS tran_type_id,
    value IS NULL AS deleted,
    CASE WHEN json_type(decode(value), '$.tran_type_name') = 'VARCHAR'
         THEN json_extract_string(decode(value), '$.tran_type_name') END AS tran_type_name,
    CASE WHEN json_type(decode(value), '$.update_time') = 'VARCHAR'
         THEN try_strptime(json_extract_string(decode(value), '$.update_time'), '%Y-%m-%d %H:%M:%S.%g') END
      AS update_time
  FROM tran_type_log)
"""


def type_table_latest(spark: SparkSession, base: str) -> DataFrame:
    """The upsert topic read as a table: latest row per type id, deletes left out."""
    latest = latest_per_key(read_type_log(spark, base))
    return latest.where(~F.col("deleted")).select("tran_type_id", "tran_type_name", "update_time")


TYPE_TABLE_LATEST_SQL = "WITH " + TYPE_MESSAGES_CTE + """,
l AS (SELECT *, row_number() OVER (PARTITION BY tran_type_id ORDER BY "partition" DESC, "offset" DESC) AS rn
      FROM types WHERE tran_type_id IS NOT NULL)
SELECT tran_type_id, tran_type_name, update_time FROM l WHERE rn = 1 AND NOT deleted
"""


def type_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every message as a version of its type id with its validity interval."""
    v = type_versions(read_type_log(spark, base)).where(F.col("tran_type_id").isNotNull())
    order = Window.partitionBy("tran_type_id").orderBy("version_time", "partition", "offset")
    return v.select("tran_type_id", "partition", "offset",
                    F.col("version_time").alias("valid_from"),
                    F.lead("version_time").over(order).alias("valid_to"),
                    "deleted", F.when(~F.col("deleted"), F.col("tran_type_name")).alias("tran_type_name"))


TYPE_VERSION_HISTORY_SQL = "WITH " + TYPE_MESSAGES_CTE + """,
v AS (SELECT *, CASE WHEN deleted THEN timezone('UTC', "timestamp") ELSE update_time END AS vt
      FROM types WHERE tran_type_id IS NOT NULL)
SELECT tran_type_id, "partition", "offset", vt AS valid_from,
       lead(vt) OVER (PARTITION BY tran_type_id ORDER BY vt NULLS FIRST, "partition", "offset") AS valid_to,
       deleted, CASE WHEN NOT deleted THEN tran_type_name END AS tran_type_name
FROM v
"""


def type_topic_compaction(spark: SparkSession, base: str) -> DataFrame:
    """The type topic compacted to the last message per key, tombstones kept."""
    latest = latest_per_key(read_type_log(spark, base))
    return latest.select("tran_type_id", "partition", "offset", "timestamp", "key", "value")


def write_compacted_topic(spark: SparkSession, base: str, out_path: str) -> None:
    """Write the compacted messages as a new message table with the same keys
    and partitions (one folder per partition)."""
    log = read_type_log(spark, base)
    compacted = latest_per_key(log).select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("tran_type_table").alias("topic"), "partition", "offset", "timestamp")
    compacted.repartition("partition").sortWithinPartitions("offset").write.mode("overwrite") \
        .partitionBy("partition").parquet(out_path)


TYPE_TOPIC_COMPACTION_SQL = "WITH " + TYPE_MESSAGES_CTE + """,
l AS (SELECT *, row_number() OVER (PARTITION BY tran_type_id ORDER BY "partition" DESC, "offset" DESC) AS rn
      FROM types WHERE tran_type_id IS NOT NULL)
SELECT tran_type_id, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       key_text AS key, value_text AS value FROM l WHERE rn = 1
"""


# -- transfers with their type --------------------------------------------------------

FACT_COLUMNS = ["msg_partition", "msg_offset", "trans_id", "tran_type_id", "trans_date_time"]


def transfer_type_latest(spark: SparkSession, base: str) -> DataFrame:
    """Each transfer with the current version of its type, whatever its time."""
    facts = transfer_messages(spark, base, ["trans_id", "tran_type_id"])
    latest = (latest_per_key(read_type_log(spark, base)).where(~F.col("deleted"))
              .select(F.col("tran_type_id").alias("_id"), "tran_type_name", "update_time"))
    joined = join_dimension(facts, latest, facts["tran_type_id"] == latest["_id"], "left")
    return joined.select("msg_partition", "msg_offset", "trans_id", "tran_type_id",
                         "tran_type_name", "update_time")


TRANSFER_TYPE_LATEST_SQL = "WITH " + TYPE_MESSAGES_CTE + """,
l AS (SELECT *, row_number() OVER (PARTITION BY tran_type_id ORDER BY "partition" DESC, "offset" DESC) AS rn
      FROM types WHERE tran_type_id IS NOT NULL),
cur AS (SELECT tran_type_id, tran_type_name, update_time FROM l WHERE rn = 1 AND NOT deleted),
f AS (SELECT DISTINCT msg_partition, msg_offset, trans_id, tran_type_id FROM transfers)
SELECT f.msg_partition, f.msg_offset, f.trans_id, f.tran_type_id, cur.tran_type_name, cur.update_time
FROM f LEFT JOIN cur ON f.tran_type_id = cur.tran_type_id
"""


def type_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Validity intervals of every type id, including the stretch before its
    first version for ids the topic knows."""
    log = read_type_log(spark, base)
    versions = type_versions(log)
    return validity_intervals(versions, "tran_type_id", "version_time", ["partition", "offset"],
                              known_keys=log.select("tran_type_id"))


def with_type_as_of(facts: DataFrame, intervals: DataFrame) -> DataFrame:
    """Facts with ``kind`` and the type version valid at their trans_date_time."""
    return asof_join(facts, intervals, "tran_type_id", "trans_date_time", "tran_type_id",
                     ["tran_type_name", "update_time"])


def transfer_type_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each transfer with the type version valid at its event time."""
    facts = transfer_messages(spark, base, ["trans_id", "tran_type_id", "trans_date_time"])
    j = with_type_as_of(facts, type_intervals(spark, base))
    found = F.col("kind") == F.lit(VERSION)
    return j.select(*FACT_COLUMNS,
                    F.when(found, F.col("tran_type_id")).alias("type_id"),
                    F.when(found, F.col("tran_type_name")).alias("tran_type_name"),
                    F.when(found, F.col("update_time")).alias("update_time"))


TYPE_AS_OF_CTE = "WITH " + TYPE_MESSAGES_CTE + """,
v AS (SELECT tran_type_id, "partition" AS p, "offset" AS o, deleted, tran_type_name, update_time,
             CASE WHEN deleted THEN timezone('UTC', "timestamp") ELSE update_time END AS vt
      FROM types WHERE tran_type_id IS NOT NULL),
f AS (SELECT DISTINCT msg_partition, msg_offset, trans_id, tran_type_id, trans_date_time, tran_direct, amount
      FROM transfers),
c AS (SELECT f.*, v.deleted, v.tran_type_name, v.update_time, v.vt,
             row_number() OVER (PARTITION BY f.msg_partition, f.msg_offset ORDER BY v.vt DESC, v.p DESC, v.o DESC) AS rn
      FROM f LEFT JOIN v ON f.tran_type_id = v.tran_type_id AND v.vt <= timezone('UTC', f.trans_date_time)),
a AS (SELECT *, vt IS NOT NULL AND NOT deleted AS found FROM c WHERE rn = 1)
"""

TRANSFER_TYPE_AS_OF_SQL = TYPE_AS_OF_CTE + """
SELECT msg_partition, msg_offset, trans_id, tran_type_id, timezone('UTC', trans_date_time) AS trans_date_time,
       CASE WHEN found THEN tran_type_id END AS type_id,
       CASE WHEN found THEN tran_type_name END AS tran_type_name,
       CASE WHEN found THEN update_time END AS update_time
FROM a
"""


def daily_type_name_totals(spark: SparkSession, base: str) -> DataFrame:
    """Daily totals per direction and per the type name valid at each transfer's time."""
    facts = transfer_messages(spark, base, ["tran_type_id", "trans_date_time", "tran_direct", "amount"])
    facts = facts.where(F.col("trans_date_time").isNotNull())
    j = with_type_as_of(facts, type_intervals(spark, base))
    name = F.when(F.col("kind") == F.lit(VERSION), F.col("tran_type_name"))
    return (j.groupBy(utc_day(F.col("trans_date_time")).alias("day"), "tran_direct", name.alias("tran_type_name"))
             .agg(F.count(F.lit(1)).alias("transfers"), F.sum("amount").alias("amount_sum")))


DAILY_TYPE_NAME_TOTALS_SQL = TYPE_AS_OF_CTE + """
SELECT CAST(timezone('UTC', trans_date_time) AS DATE) AS day, tran_direct,
       CASE WHEN found THEN tran_type_name END AS tran_type_name,
       COUNT(*) AS transfers, CAST(SUM(amount) AS BIGINT) AS amount_sum
FROM a WHERE trans_date_time IS NOT NULL GROUP BY ALL
"""


def orphan_type_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Transfers that find no valid type version at their time, with the reason."""
    facts = transfer_messages(spark, base, ["trans_id", "tran_type_id", "trans_date_time"])
    j = with_type_as_of(facts, type_intervals(spark, base))
    reason = (F.when(F.col("tran_type_id").isNull(), F.lit("null_type"))
               .when(F.col("trans_date_time").isNull(), F.lit("null_time"))
               .when(F.col("kind").isNull(), F.lit("unknown_type"))
               .when(F.col("kind") == F.lit(BEFORE_FIRST), F.lit("before_first_version"))
               .when(F.col("kind") == F.lit(DELETE), F.lit("deleted")))
    return j.select(*FACT_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


ORPHAN_TYPE_TRANSFERS_SQL = TYPE_AS_OF_CTE + """,
known AS (SELECT DISTINCT tran_type_id FROM types WHERE tran_type_id IS NOT NULL),
r AS (SELECT a.*, CASE
        WHEN a.tran_type_id IS NULL THEN 'null_type'
        WHEN a.trans_date_time IS NULL THEN 'null_time'
        WHEN a.tran_type_id NOT IN (SELECT tran_type_id FROM known) THEN 'unknown_type'
        WHEN a.vt IS NULL THEN 'before_first_version'
        WHEN a.deleted THEN 'deleted' END AS reason FROM a)
SELECT msg_partition, msg_offset, trans_id, tran_type_id, timezone('UTC', trans_date_time) AS trans_date_time, reason
FROM r WHERE reason IS NOT NULL
"""


# -- ledger ----------------------------------------------------------------------------

LEDGER_DETAILS = ["event_date", "trans_date_time", "account", "tran_direct", "amount", "target_account",
                  "tran_type_id", "tran_type_name"]
LEDGER_COLUMNS = ["trans_id", *LEDGER_DETAILS, "copies"]
# With every row the ledger stores when its message arrived, and per topic partition the last message
# of the id that ``copies`` counts.
LEDGER_STATE = ["arrival", "counted"]
# Declared, as a ledger without transfers has no file to take it from.
LEDGER_SCHEMA = ("trans_id bigint, trans_date_time timestamp, account string, tran_direct string, amount bigint, "
                 "target_account string, tran_type_id int, tran_type_name string, copies bigint, "
                 "arrival struct<msg_timestamp:timestamp,msg_partition:int,msg_offset:bigint>, "
                 "counted map<int,bigint>, event_date date")


def enriched_ledger(spark: SparkSession, base: str, messages: DataFrame) -> DataFrame:
    """One row per transfer id from its first arrival among ``messages``, account and direction
    normalized, the type name valid at its time, and its UTC event date."""
    firsts = (first_arrivals(messages).withColumn("_target", F.col("target_account"))
              .transform(normalize_transfers)
              .withColumn("target_account", F.col("_target")).drop("_target")
              .withColumn("arrival", F.struct("msg_timestamp", "msg_partition", "msg_offset")))
    j = with_type_as_of(firsts, type_intervals(spark, base))
    rows = j.select(
        "trans_id", utc_day(F.col("trans_date_time")).alias("event_date"), "trans_date_time", "account",
        "tran_direct", "amount", "target_account", "tran_type_id",
        F.when(F.col("kind") == F.lit(VERSION), F.col("tran_type_name")).alias("tran_type_name"), "copies", "arrival")
    last = (messages.groupBy(F.col("trans_id").alias("_id"), "msg_partition").agg(F.max("msg_offset").alias("last"))
            .groupBy("_id").agg(F.map_from_entries(F.collect_list(F.struct("msg_partition", "last"))).alias("counted")))
    return rows.join(last, F.col("trans_id").eqNullSafe(F.col("_id"))).drop("_id")


def enriched_transfer_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Build the daily-partitioned transfer ledger in a new folder and return its rows (see :func:`merge_ledger`)."""
    return merge_ledger(spark, base, f"{run_folder(spark, 'ledger')}/table")


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The rows of a stored ledger."""
    return _stored_ledger(spark, ledger_path).select(*LEDGER_COLUMNS)


def _stored_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    # A row without copies only keeps the partition of a day whose last transfer moved to another day.
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(F.col("copies").isNotNull())


def merge_ledger(spark: SparkSession, base: str, ledger_path: str) -> DataFrame:
    """Merge the transfers of ``base`` into the table at ``ledger_path``, which is partitioned by
    event_date and has one row per trans_id.

    The first arrival of an id gives its row, whichever run brings it, and ``copies`` adds up over
    runs. Messages that the ledger has counted are left out first, so a repeated run changes
    nothing; this takes the messages of a topic partition to land in the order of their offsets.
    Only the days of new messages, and of stored rows with their ids, are rewritten. The merged
    rows are checkpointed first, so the write never reads the files it replaces.
    """
    messages = read_transfers(spark, base)
    if not path_exists(spark, ledger_path):
        merged = enriched_ledger(spark, base, messages)
        days = []
    else:
        stored = _stored_ledger(spark, ledger_path)
        counted = stored.select(F.col("trans_id").alias("_id"), "counted")
        fresh = (messages.join(counted, F.col("trans_id").eqNullSafe(F.col("_id")), "left")
                 .where(F.coalesce(F.col("counted")[F.col("msg_partition")], F.lit(-1)) < F.col("msg_offset"))
                 .select(messages.columns))
        new = enriched_ledger(spark, base, fresh).checkpoint(eager=True)
        ids = new.select(F.col("trans_id").alias("_id"))
        moved = stored.join(ids, F.col("trans_id").eqNullSafe(F.col("_id")), "left_semi")
        days = [r[0] for r in new.select("event_date").union(moved.select("event_date")).distinct().collect()]
        touched = F.col("event_date").isin([d for d in days if d is not None])
        if None in days:
            touched = touched | F.col("event_date").isNull()
        merged = _merged_rows(stored.where(touched), new).checkpoint(eager=True)
    kept_days = spark.createDataFrame([(d,) for d in days], "event_date date")
    (merged.select(*LEDGER_COLUMNS, *LEDGER_STATE).unionByName(kept_days, allowMissingColumns=True)
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("event_date").parquet(ledger_path))
    return read_ledger(spark, ledger_path)


def _merged_rows(stored: DataFrame, new: DataFrame) -> DataFrame:
    """One row per id of either side: that of the earlier arrival, with the copies of both."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col("trans_id").alias(f"{name}_id"), F.struct("arrival", *LEDGER_DETAILS).alias(f"{name}_row"),
                           F.col("copies").alias(f"{name}_copies"), F.col("counted").alias(f"{name}_counted"))

    nothing = F.create_map().cast("map<int,bigint>")
    both = side(stored, "old").join(side(new, "new"), F.col("old_id").eqNullSafe(F.col("new_id")), "full_outer")
    return both.select(
        F.coalesce("old_id", "new_id").alias("trans_id"), F.least("old_row", "new_row").alias("row"),
        (F.coalesce("old_copies", F.lit(0)) + F.coalesce("new_copies", F.lit(0))).alias("copies"),
        F.map_zip_with(F.coalesce("old_counted", nothing), F.coalesce("new_counted", nothing),
                       lambda _, old, new: F.greatest(old, new)).alias("counted")).select("trans_id", "row.*", "copies", "counted")


def type_version_usage(spark: SparkSession, base: str) -> DataFrame:
    """For each version of each transfer type (one upsert message), how many
    transfer messages it was the valid version for, with their amount total:
    shows which versions were in force for real traffic. Versions that no
    transfer met, and deletes, are left out."""
    facts = transfer_messages(spark, base, ["tran_type_id", "trans_date_time", "amount"])
    log = read_type_log(spark, base)
    intervals = validity_intervals(type_versions(log), "tran_type_id", "version_time", ["partition", "offset"],
                                   known_keys=log.select("tran_type_id"))
    j = asof_join(facts, intervals, "tran_type_id", "trans_date_time", "tran_type_id",
                  ["partition", "offset", "tran_type_name"])
    return (j.where(F.col("kind") == F.lit(VERSION))
             .groupBy("tran_type_id", "partition", "offset")
             .agg(F.first("tran_type_name").alias("tran_type_name"), F.count(F.lit(1)).alias("transfers"),
                  F.sum("amount").alias("amount_sum")))


TYPE_VERSION_USAGE_SQL = "WITH " + TYPE_MESSAGES_CTE + """,
v AS (SELECT tran_type_id, "partition" AS p, "offset" AS o, deleted, tran_type_name,
             CASE WHEN deleted THEN timezone('UTC', "timestamp") ELSE update_time END AS vt
      FROM types WHERE tran_type_id IS NOT NULL),
f AS (SELECT DISTINCT msg_partition, msg_offset, tran_type_id, trans_date_time, amount FROM transfers),
c AS (SELECT f.*, v.p, v.o, v.deleted, v.tran_type_name, v.vt,
             row_number() OVER (PARTITION BY f.msg_partition, f.msg_offset ORDER BY v.vt DESC, v.p DESC, v.o DESC) AS rn
      FROM f JOIN v ON f.tran_type_id = v.tran_type_id AND v.vt <= timezone('UTC', f.trans_date_time))
SELECT tran_type_id, p AS "partition", o AS "offset", any_value(tran_type_name) AS tran_type_name,
       COUNT(*) AS transfers, CAST(SUM(amount) AS BIGINT) AS amount_sum
FROM c WHERE rn = 1 AND NOT deleted GROUP BY tran_type_id, p, o
"""
