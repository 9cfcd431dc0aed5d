"""Register a Parquet folder in Spark's catalog for all sessions that share the catalog.

A session caches a table's file listing until the table is refreshed in that session. To avoid stale reads, the
published name is a view, which is resolved on every query. It points to an external table in the
``<database>_files`` database that gets a new name whenever the folder has changed. No data is copied or deleted.
"""

import hashlib

from kerbside import folders
from kerbside.sinks.append_table import AppendTable


def _quote_identifier(*names: str) -> str:
    return ".".join(f"`{name.replace('`', '``')}`" for name in names)


def publish_table(table: AppendTable, database: str, name: str) -> None:
    """Publish the table's current rows as the view ``database.name``. Do nothing if the view is up to date."""
    spark = table.spark
    backing_database = f"{database}_files"
    location = folders.qualify_path(spark, table.path)
    size = (
        folders.size_in_bytes(spark, location) if folders.exists(spark, location) else 0
    )
    versioned_name = (
        f"{name}__{hashlib.sha256(f'{location} {size}'.encode()).hexdigest()[:16]}"
    )
    external_table = _quote_identifier(backing_database, versioned_name)
    view = _quote_identifier(database, name)
    if (
        spark.catalog.tableExists(view)
        and spark.catalog.getTable(view).description == versioned_name
    ):
        return

    for database_name in (database, backing_database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database_name)}")
    partition_clause = f"PARTITIONED BY ({table.partition})" if table.partition else ""
    escaped_location = location.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({table.schema.toDDL()}) "
        f"USING parquet {partition_clause} LOCATION '{escaped_location}'"
    )
    if table.partition and size:
        spark.catalog.recoverPartitions(external_table)
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} COMMENT '{versioned_name}' AS SELECT * FROM {external_table}"
    )
    for existing_table in spark.sql(
        f"SHOW TABLES IN {_quote_identifier(backing_database)} LIKE '{name}__*'"
    ).collect():
        if existing_table.tableName != versioned_name:
            spark.sql(
                f"DROP TABLE {_quote_identifier(backing_database, existing_table.tableName)}"
            )
