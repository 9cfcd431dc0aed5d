"""Publish the star schema to the catalog and check what is visible from a separate Spark session."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.frames import create_local_df
from kerbside.functions.times import timestamp_literal
from kerbside.plans.replays import FIRST_CUTOFF
from kerbside.plans.warehouse import Warehouse
from kerbside.sources.tables import read_feeds
from kerbside.star.registry import TABLES

_OVERVIEW_SCHEMA = """
    run_no int, published_name string, stored_rows bigint, min_id string, max_id string,
    first_time_id int, last_time_id int
"""


def summarize_published_tables(spark: SparkSession) -> DataFrame:
    """Return the row count, id range and time id range of each star schema table in the session's catalog."""

    def build_query(name: str, columns: dict[str, str]) -> str:
        time_id_expr = next(
            (column for column in ("time_id", "start_time_id") if column in columns),
            "int(NULL)",
        )
        return f"""
            SELECT '{name}' AS published_name, count(*) AS stored_rows, min(id) AS min_id, max(id) AS max_id,
                   min({time_id_expr}) AS first_time_id, max({time_id_expr}) AS last_time_id
            FROM {name}
        """

    return spark.sql(
        " UNION ALL ".join(
            build_query(f"{feed}_{table.name}", table.columns) for feed, table in TABLES
        )
    )


def publish_star_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
    cutoff: datetime = FIRST_CUTOFF,
) -> DataFrame:
    """Load up to ``cutoff`` and then in full, summarizing the published tables from another session after each load.

    Creates a new database if ``database`` is not given.
    """
    warehouse = Warehouse.for_job(
        spark, output, database=database or f"star_{uuid.uuid4().hex}"
    )
    full_feeds = read_feeds(spark, data_dir)
    reader_session = spark.newSession()
    summary_rows = []
    feeds_before_cutoff = {
        feed: df.filter(F.col("landed_at") < timestamp_literal(cutoff))
        for feed, df in full_feeds.items()
    }
    for run_no, feeds in enumerate([feeds_before_cutoff, full_feeds], start=1):
        warehouse.load(feeds, run_no)
        reader_session.catalog.setCurrentDatabase(warehouse.database)
        summary_rows += [
            (run_no, *row)
            for row in summarize_published_tables(reader_session).collect()
        ]
    return create_local_df(spark, _OVERVIEW_SCHEMA, summary_rows)
