"""Tables kept under a named database: create it with a comment and
properties, save a table in it, scan by qualified name and list the namespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, comment: str = "",
                    properties: dict[str, str] | None = None) -> None:
    """Create the database with a comment and properties if it does not exist."""
    props = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in (properties or {}).items())
    sql = f"CREATE DATABASE IF NOT EXISTS `{database}` COMMENT {_quote(comment)}"
    if props:
        sql += f" WITH DBPROPERTIES ({props})"
    spark.sql(sql)


def save_in_database(spark: SparkSession, df: DataFrame, database: str, table: str, comment: str = "",
                     properties: dict[str, str] | None = None, folder: str | None = None) -> DataFrame:
    """Save ``df`` as ``database.table`` (replacing it) and read it back by its
    qualified name. The files lie in ``folder``, or else with the database."""
    create_database(spark, database, comment, properties)
    writer = df.write.mode("overwrite")
    (writer.option("path", folder) if folder else writer).saveAsTable(f"`{database}`.`{table}`")
    return spark.table(f"`{database}`.`{table}`")


def list_namespace(spark: SparkSession, database: str) -> dict[str, list[str]]:
    """Databases of the current catalog and the tables of ``database``."""
    return {"databases": [d.name for d in spark.catalog.listDatabases()],
            "tables": [t.name for t in spark.catalog.listTables(database)]}
