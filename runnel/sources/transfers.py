"""The transfer topic, landed one row per message with its payload fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runnel.sources.tables import read_table

# Declared payload schema of the transfer topic, then the message envelope.
PAYLOAD_COLUMNS = ["trans_id", "trans_date_time", "account", "amount", "tran_direct",
                   "target_account", "tran_type_id", "memo"]
MESSAGE_COLUMNS = ["msg_partition", "msg_offset", "msg_timestamp"]
MESSAGE_KEY = ["msg_partition", "msg_offset"]


def read_transfers(spark: SparkSession, base: str, table: str = "transfers") -> DataFrame:
    """All landed transfer rows, copies included."""
    return read_table(spark, base, table)


def distinct_transfers(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per message: rows equal in (msg_partition, msg_offset) are copies.

    Copies are identical rows, so a ``distinct`` over the pruned columns keeps
    one per message: it runs as a hash aggregate with map-side combining, and
    later filters are pushed below it into the scan. Columns are pruned first so
    the shuffle carries only what the job needs.
    """
    cols = list(dict.fromkeys((columns or PAYLOAD_COLUMNS + MESSAGE_COLUMNS) + MESSAGE_KEY))
    return df.select(*cols).distinct()


def transfer_messages(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """Read the transfer table and keep each message once."""
    return distinct_transfers(read_transfers(spark, base), columns)
