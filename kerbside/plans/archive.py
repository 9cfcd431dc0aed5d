"""Compact the raw layer's small files into a typed Parquet archive, with one table per feed partitioned by landing date.

``<lake>/archive`` is a data directory containing the three feed tables, so every report and model can run on it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside import scratch
from kerbside.frames import as_struct
from kerbside.functions.times import HOUR, period_start
from kerbside.operators.reshape import union_all
from kerbside.sinks.append_table import AppendTable
from kerbside.sources import raw_layer
from kerbside.sources.feeds import FEEDS, Feed
from kerbside.sources.tables import read_raw_file_table
from kerbside.steps import run_concurrently

_PROVENANCE_SCHEMA = "file_path string, record_no int, stop_id string, landed_at timestamp_ntz, landing_date date"


def archive_table(spark: SparkSession, lake: str, feed: Feed) -> AppendTable:
    """Return a feed's archive table, which stores each record with its source file and position."""
    path = f"{lake}/archive/{feed.table}.parquet"
    key_columns = ["file_path", "record_no"]
    schema = StructType([*feed.schema, *as_struct(_PROVENANCE_SCHEMA)])
    return AppendTable(
        spark, path, schema, key_columns, partition="landing_date", time="landed_at"
    )


def archive_files(files_df: DataFrame, lake: str) -> None:
    """Archive the records of all readable files, deduplicating on file path and record number."""
    spark = files_df.sparkSession
    located_df = raw_layer.locate(files_df)

    def archive_feed(feed: Feed) -> None:
        with raw_layer.cached_records(located_df, feed) as df:
            if df is not None:
                archive_table(spark, lake, feed).append_new(
                    df.withColumn("landing_date", F.to_date("landed_at"))
                )

    run_concurrently(spark, FEEDS, archive_feed)


def summarize_archive(spark: SparkSession, lake: str) -> DataFrame:
    """Count the archive's source files, records and distinct record keys per feed and landing hour."""
    records_df = union_all(
        archive_table(spark, lake, feed)
        .read()
        .select(
            F.lit(feed.name).alias("feed"),
            "landed_at",
            "record_no",
            F.col(feed.record_key).alias("key"),
        )
        for feed in FEEDS
    )
    return records_df.groupBy(
        "feed", period_start("landed_at", HOUR).alias("landing_hour")
    ).agg(
        F.count_if(F.col("record_no") == 1).alias("source_files"),
        F.count("*").alias("records"),
        F.count_distinct("key").alias("distinct_keys"),
    )


def compact_raw_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the raw file table to the lake at ``output`` and return a summary of the whole archive."""
    lake = output or scratch.new_scratch_path(spark, "lake")
    archive_files(read_raw_file_table(spark, data_dir), lake)
    return summarize_archive(spark, lake)
