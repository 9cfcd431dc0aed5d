"""Backfill the hourly bike counts table with new and late-arriving rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.cleaning.bikes import (
    COUNTS,
    validate_readings,
    filter_valid_readings,
    get_latest_per_hour,
    merge_parts,
    extract_partial_readings,
)
from kerbside.functions.times import timestamp_literal, parse_timestamp
from kerbside.operators.matching import change_type, diff_tables
from kerbside.plans.replays import FIRST_CUTOFF
from kerbside.sinks import parquet
from kerbside.sinks.keyed_table import KeyedTable
from kerbside.sources.feeds import BIKES
from kerbside.sources.tables import read_feed


def hourly_table(spark: SparkSession, path: str) -> KeyedTable:
    counts_ddl = ", ".join(f"{name} int" for name in COUNTS)
    schema = f"station_id string, hour_start timestamp_ntz, {counts_ddl}, date date"
    return KeyedTable(
        spark, path, schema, ["station_id", "hour_start", "date"], partition="date"
    )


def _build_facts(partial_df: DataFrame) -> DataFrame:
    return get_latest_per_hour(
        filter_valid_readings(validate_readings(merge_parts(partial_df)))
    ).withColumn("date", F.to_date("hour_start"))


def rebuild(table: KeyedTable, feed_df: DataFrame) -> None:
    """Overwrite the table with the hourly counts computed from ``feed_df``."""
    table.replace(_build_facts(extract_partial_readings(feed_df)))


def backfill(
    table: KeyedTable, feed_df: DataFrame, landed_since: datetime
) -> DataFrame:
    """Apply the rows that landed at or after ``landed_since`` and return the changed facts.

    ``feed_df`` must also contain the earlier rows, because a late row can complete or invalidate their readings.
    Only the date partitions affected by the new rows are recomputed and compared.
    """
    report_date = F.to_date(parse_timestamp("modified"))
    new_reports_df = feed_df.filter(
        F.col("landed_at") >= timestamp_literal(landed_since)
    ).select(
        F.explode(F.array_distinct("additional_properties.modified")).alias("modified")
    )
    affected_dates = parquet.collect_distinct_dates(
        new_reports_df.withColumn("date", report_date), "date"
    )
    date_filter = parquet.date_partition_filter("date", affected_dates - {None})

    recomputed_df = _build_facts(
        extract_partial_readings(feed_df)
        .withColumn("date", report_date)
        .filter(date_filter)
    )
    changes_df, change_count = scratch.materialize_with_count(
        diff_tables(table.current().filter(date_filter), recomputed_df, table.keys)
    )
    if change_count:
        table.apply(changes_df)
    return changes_df.select(
        "station_id",
        "hour_start",
        change_type().alias("change_type"),
        F.col("old.bikes").alias("old_bikes"),
        F.col("new.bikes").alias("new_bikes"),
    )


def bike_fact_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = FIRST_CUTOFF,
) -> DataFrame:
    """Build the hourly counts table as of ``cutoff`` if it is missing, backfill it and return the changes."""
    feed_df = read_feed(spark, data_dir, BIKES)
    table = hourly_table(spark, output or scratch.new_scratch_path(spark, "bike_hours"))
    if not table.exists():
        rebuild(table, feed_df.filter(F.col("landed_at") < timestamp_literal(cutoff)))
    return backfill(table, feed_df, cutoff)
