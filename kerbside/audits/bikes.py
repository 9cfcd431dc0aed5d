"""Audits of the bike feed: validation failures and station data freshness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import scratch
from kerbside.cleaning.bikes import (
    READING_KEY,
    validate_readings,
    merge_parts,
    extract_partial_readings,
)
from kerbside.functions.times import parse_timestamp, seconds_between
from kerbside.sinks.keyed_table import publish
from kerbside.sources.feeds import BIKES
from kerbside.sources.tables import read_feed

STALE_AFTER_SECONDS = 7200


def get_rejected_readings(feed: DataFrame) -> DataFrame:
    """Return readings excluded from the star schema, each with its first failed validation rule and raw values."""
    rejected = validate_readings(merge_parts(extract_partial_readings(feed))).filter(
        F.col("broken_rule").isNotNull()
    )
    return rejected.select(
        *READING_KEY, "broken_rule", "first_landed_at", "last_landed_at", "raw_values"
    )


def compute_report_ages(
    feed: DataFrame, stale_after_seconds: int = STALE_AFTER_SECONDS
) -> DataFrame:
    """Aggregate the latest report's age at poll time per station and day. Polls with no report count as blank."""
    reports = feed.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("station_id"),
        "landed_at",
        F.explode_outer(F.array_distinct("additional_properties.modified")).alias(
            "modified"
        ),
    )
    polls = reports.groupBy("station_id", "landed_at").agg(
        F.max(parse_timestamp("modified")).alias("reported_at")
    )
    return (
        polls.withColumn("age", seconds_between("reported_at", "landed_at"))
        .groupBy("station_id", F.to_date("landed_at").alias("landing_date"))
        .agg(
            F.count("*").alias("polls"),
            F.count_if(F.col("reported_at").isNull()).alias("blank_polls"),
            F.count_if(F.col("age") > stale_after_seconds).alias("stale_polls"),
            F.count_distinct("reported_at").alias("reports"),
            F.max("age").alias("max_age_seconds"),
        )
    )


def bike_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write rejected bike readings to a quarantine table and return them with the rejection reason."""
    rejected = get_rejected_readings(read_feed(spark, data_dir, BIKES))
    return publish(
        rejected,
        output or scratch.new_scratch_path(spark, "bike_quarantine"),
        READING_KEY,
    ).drop("raw_values")


def bike_station_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily data freshness per docking station, to identify stations that have stopped updating."""
    return compute_report_ages(read_feed(spark, data_dir, BIKES))
