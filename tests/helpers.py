"""Small table builders for tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

EPOCH = dt.datetime(1970, 1, 1)


def ts(seconds: float) -> dt.datetime:
    """A naive UTC timestamp ``seconds`` after the epoch."""
    return EPOCH + dt.timedelta(seconds=seconds)


def write_tables(spark: SparkSession, base: str, tables: dict[str, DataFrame]) -> str:
    """Write each DataFrame as ``base/<name>.parquet`` so jobs can read it like landed tables."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(base, f"{name}.parquet"))
    return base


TRANSFER_DDL = ("trans_id bigint, trans_date_time timestamp, account string, amount bigint, tran_direct string, "
                "target_account string, tran_type_id int, memo string, msg_partition int, msg_offset bigint, "
                "msg_timestamp timestamp")

MESSAGE_DDL = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"


def transfer(trans_id, t, account, amount, direct="out", type_id=1, partition=0, offset=None, arrival=None,
             target=None, memo=None):
    return (trans_id, None if t is None else ts(t), account, amount, direct, target, type_id, memo, partition,
            trans_id if offset is None else offset, ts(arrival if arrival is not None else (t or 0)))


def _bytes(text):
    return None if text is None else bytearray(text.encode("utf-8"))


def message(topic, partition, offset, arrival, value, key=None):
    return (topic, partition, offset, ts(arrival), _bytes(key), _bytes(value))


CHANGE_DDL = ("id bigint, file string, pos bigint, row int, op string, ts_ms bigint, "
              "after struct<name:string,email:string,tier:string,balance:bigint,note:string>")


def change(id, pos, op, ts_ms):
    """A change event of a row, as the change readers flatten it."""
    return (id, "log.1", pos, 0, op, ts_ms, None if op == "d" else (f"name at {pos}", None, None, pos, None))
