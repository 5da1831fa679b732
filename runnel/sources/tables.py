"""Locating and reading the landed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


# Declared schemas of the landed tables. Reading with them keeps jobs on the
# types they were written for, whatever the files were written with.
MESSAGE_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
ROW_IMAGE = ("struct<id:bigint,name:string,email:string,tier:string,balance:bigint,updated_at:timestamp,"
             "note:string>")
SCHEMAS = {
    "transfers": ("trans_id bigint, trans_date_time timestamp, account string, amount bigint, tran_direct string, "
                  "target_account string, tran_type_id int, memo string, msg_partition int, msg_offset bigint, "
                  "msg_timestamp timestamp"),
    "tran_type_log": MESSAGE_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "row_changes": (f"before {ROW_IMAGE}, after {ROW_IMAGE}, "
                    "source struct<db:string,table:string,file:string,pos:bigint,row:int,snapshot:string>, "
                    "op string, ts_ms bigint"),
}


SNAPSHOT = "snapshot-"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``, on whatever file system it names."""
    system, place = _file_system(spark, path)
    return system.exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder rather than one file."""
    system, place = _file_system(spark, path)
    return system.getFileStatus(place).isDirectory()


def _snapshots(spark: SparkSession, path: str) -> list[int]:
    """The numbers of the snapshots at ``path``, the newest first."""
    system, place = _file_system(spark, path)
    if not system.exists(place):
        return []
    names = [f.getPath().getName() for f in system.listStatus(place)]
    return sorted((int(name.removeprefix(SNAPSHOT)) for name in names if name.startswith(SNAPSHOT)), reverse=True)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete snapshot of the table at ``path``; None if there is none."""
    for number in _snapshots(spark, path):
        if path_exists(spark, f"{path}/{SNAPSHOT}{number}/_SUCCESS"):
            return spark.read.parquet(f"{path}/{SNAPSHOT}{number}")
    return None


def write_snapshot(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Write ``rows`` as the next snapshot of the table at ``path``; older ones stay."""
    rows.write.parquet(f"{path}/{SNAPSHOT}{max(_snapshots(spark, path), default=0) + 1}")


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base`` with its declared schema when it has one;
    columns are pruned by later selects."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))
